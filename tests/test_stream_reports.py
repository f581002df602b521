"""Streamed reports equal batch results, whatever arrives late. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow.parquet as pq
import pytest

from panelcast.operators import ingest, store
from panelcast.operators.bursts import news_bursts
from panelcast.sources.schemas import SCHEMAS
from panelcast.streaming import bursts, missing_bars, news

UTC = dt.timezone.utc


def _land(spark, folder, number, rows, table):
    """Land rows as one file, later than the ones before."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{number}.parquet")
    pq.write_table(spark.createDataFrame(rows, SCHEMAS[table]).toArrow(), path)
    when = dt.datetime(2023, 5, 1, 0, number, tzinfo=UTC).timestamp()
    os.utime(path, (when, when))


def _bar(symbol, day, received, close=5.0):
    at = dt.datetime(2023, 3, day, 5)
    return (symbol, at, 5.0, 6.0, 4.0, close, 1.0, 1, 5.0, "iex", received)


def _march(day, hour=0, minute=0):
    return dt.datetime(2023, 3, day, hour, minute)


UNIVERSE = [(s, s, None, "X", s == "IDX", None, None, dt.date(*first), last and dt.date(*last)) for s, first, last in [
    ("IDX", (2000, 1, 1), None), ("AAA", (2000, 1, 1), None), ("BBB", (2023, 3, 2), None),
    ("CCC", (2000, 1, 1), (2023, 3, 3)), ("NEVER", (2023, 3, 3), None)]]


def test_missing_bars_are_reported_once_and_never_changed(spark, tmp_path, monkeypatch):
    landed, path, progress = (str(tmp_path / n) for n in ("landed", "bars", "progress"))
    universe = spark.createDataFrame(UNIVERSE, SCHEMAS["universe"])
    _land(spark, landed, 0, [_bar("IDX", 1, _march(1, 22)), _bar("aaa ", 1, _march(1, 22)), _bar("CCC", 1, _march(2, 6))],
          "daily_bars")
    # CCC is late for day 2, AAA has an invalid bar, and BBB's bar is withdrawn after the deadline.
    _land(spark, landed, 1, [_bar("IDX", 2, _march(2, 22)), _bar("AAA", 2, _march(2, 22), None), _bar("BBB", 2, _march(2, 23))],
          "daily_bars")
    _land(spark, landed, 2, [_bar("CCC", 2, _march(3, 6, 1)), _bar("BBB", 2, _march(3, 7), None), _bar("AAA", 3, _march(3, 22)),
                             _bar("IDX", 3, _march(3, 22))], "daily_bars")
    want = {("AAA", 2, True), ("CCC", 2, False), ("BBB", 3, False), ("NEVER", 3, False)}

    report = missing_bars.report_missing

    def stop_after_reporting(*args, **options):
        report(*args, **options)
        raise RuntimeError("stopped by the test")

    monkeypatch.setattr(missing_bars, "report_missing", stop_after_reporting)
    for _ in range(2):
        query = missing_bars.start_missing_bar_stream(spark, landed, universe, path, progress, max_files_per_trigger=1)
        with pytest.raises(Exception, match="stopped by the test"):
            query.awaitTermination()
    monkeypatch.setattr(missing_bars, "report_missing", report)
    for _ in range(2):
        found = missing_bars.run_missing_bar_stream(spark, landed, universe, path, progress, max_files_per_trigger=1).collect()
        assert len(found) == len(want)
        assert {(r.symbol, r.bar_date.day, r.rejected) for r in found} == want
        assert all(r.deadline == dt.datetime.combine(r.bar_date, dt.time()) + dt.timedelta(hours=30) for r in found)


def _item(rng, number, fetch):
    """One of few items, whose edits move it in time or take its headline away."""
    at = dt.datetime(2023, 3, 1) + dt.timedelta(minutes=20 * rng.randrange(144))
    headline = rng.choice(["a", "b", "c", "a", "b", None, " "])
    return (number, rng.choice(["AAA", "BBB"]), at, _march(10, fetch), rng.choice("xyz"), "C", headline, None, "u")


def test_bursts_equal_the_batch_result_after_every_delivery(spark, tmp_path):
    rng = random.Random(8)
    landed, items, runs, progress = (str(tmp_path / n) for n in ("landed", "news", "runs", "progress"))
    rows = []
    for fetch in range(4):
        rows += (new := [_item(rng, number, fetch) for number in rng.sample(range(120), 120 if fetch == 0 else 15)])
        _land(spark, landed, fetch, new, "news_items")
        got = bursts.run_burst_stream(spark, landed, items, runs, progress)
        want = news_bursts(ingest.clean_news(spark.createDataFrame(rows, SCHEMAS["news_items"])))
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
        assert want.count() > 3


def test_a_repeated_merge_names_the_days_that_items_left(spark, tmp_path):
    path, counts = str(tmp_path / "news"), str(tmp_path / "counts")
    first, second = ([(1, "AAA", _march(day), _march(10, day), "x", "C", "a", None, "u")] for day in (1, 4))
    days = store.merge_news_items(spark, spark.createDataFrame(first, SCHEMAS["news_items"]), path)
    news.refresh_counts(spark, path, counts, days)
    moved = spark.createDataFrame(second, SCHEMAS["news_items"])
    store.merge_news_items(spark, moved, path)  # Stopped here, before the counts.
    news.refresh_counts(spark, path, counts, store.merge_news_items(spark, moved, path))
    assert [(r.news_date.day, r["items"]) for r in news.read_counts(spark, counts).collect()] == [(4, 1)]
