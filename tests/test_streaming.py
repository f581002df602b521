"""Streamed state equals the batch jobs over everything delivered, batch by batch."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import numpy as np
import pandas as pd
import pytest

from panelcast.operators import ingest
from panelcast.operators import news as nw
from panelcast.operators import store
from panelcast.operators.ewm import ewm
from panelcast.sources import read_news_responses
from panelcast.sources.schemas import SCHEMAS
from panelcast.streaming import bars as sb
from panelcast.streaming import ewm_state as se
from panelcast.streaming import news as sn

UTC = dt.timezone.utc
DAY0 = dt.datetime(2023, 1, 2)


def _bars(symbol, days, received, close_shift=0.0, rng=None):
    rng = rng or np.random.default_rng(len(days))
    close = 50 + np.arange(len(days)) + close_shift + rng.uniform(0, 1, len(days))
    return pd.DataFrame({
        "symbol": symbol, "timestamp": [DAY0 + dt.timedelta(days=d) for d in days],
        "open": close - 0.5, "high": close + 1.0, "low": close - 1.0, "close": close,
        "volume": 1000.0, "trade_count": np.int64(10), "vwap": close, "feed": "iex",
        "received_at": received})


def _land(folder, name, pdf, when):
    path = os.path.join(folder, name)
    pdf = pdf.astype({"timestamp": "datetime64[us]", "received_at": "datetime64[us]"})
    pdf.to_parquet(path, index=False)
    ts = when.replace(tzinfo=UTC).timestamp()
    os.utime(path, (ts, ts))
    return pdf


def _deliveries(folder):
    """Three landed batches: new bars, a late restatement and a copy, an ambiguous bar."""
    r1, r2, r3 = (dt.datetime(2023, 3, d) for d in (1, 2, 3))
    b1 = pd.concat([_bars("AAA", range(30), r1), _bars("BBB", range(30), r1)])
    restated = _bars("BBB", [10], r2, close_shift=7.0)
    b2 = pd.concat([_bars("AAA", range(30, 40), r2), restated, b1.iloc[[3]]])
    amb = _bars("AAA", [45, 45], r3, rng=np.random.default_rng(5))
    b3 = pd.concat([amb, _bars("BBB", [31, 32], r3), _bars("aaa ", [41], r3)])
    return [_land(folder, f"b{i}.parquet", b, dt.datetime(2023, 3, 10, 0, i))
            for i, b in enumerate((b1, b2, b3))]


def test_streamed_bars_and_averages_equal_batch_results(spark, tmp_path):
    src = str(tmp_path / "landed")
    os.makedirs(src)
    batches = _deliveries(src)
    everything = spark.createDataFrame(pd.concat(batches)).select(*ingest.BAR_COLUMNS)
    want = ingest.clean_bars(everything).toPandas().sort_values(["symbol", "timestamp"])

    got = sb.run_bar_stream(spark, src, str(tmp_path / "bars"), str(tmp_path / "ck1"),
                            max_files_per_trigger=1).toPandas()
    got = got.sort_values(["symbol", "timestamp"])
    assert len(got) == len(want) == 30 + 10 + 1 + 32
    for c in ("symbol", "timestamp", "close", "received_at"):
        assert got[c].tolist() == want[c].tolist()
    assert 45 not in [(t - DAY0).days for t in got.loc[got.symbol == "AAA", "timestamp"]]

    state = se.run_ewm_stream(spark, src, str(tmp_path / "bars2"), str(tmp_path / "ewm"),
                              str(tmp_path / "ck2"), max_files_per_trigger=1).toPandas()
    full = ewm(ingest.clean_bars(everything), "close", se.SPANS).toPandas()
    last = full.sort_values("timestamp").groupby("symbol").tail(1).set_index("symbol")
    state = state.set_index("symbol").sort_index()
    assert state.index.tolist() == ["AAA", "BBB"]
    for sym in state.index:
        assert state.loc[sym, "last_timestamp"] == last.loc[sym, "timestamp"]
        for c in se.SPANS:
            assert np.isclose(state.loc[sym, c], last.loc[sym, c], rtol=1e-12)


def test_a_merge_that_stops_leaves_the_table_and_can_be_repeated(spark, tmp_path):
    src, path = str(tmp_path / "landed"), str(tmp_path / "bars")
    os.makedirs(src)
    first, second, _ = (spark.createDataFrame(b) for b in _deliveries(src))
    store.merge_bar_deliveries(spark, first, path)
    store.merge_bar_deliveries(spark, second, path)
    # The second merge again, as it looks when it stopped between moving two of its days.
    os.remove(os.path.join(path, "v=1", "_SUCCESS"))
    day = min(n for n in os.listdir(os.path.join(path, "v=1")) if n.startswith("bar_date="))
    for name in os.listdir(os.path.join(path, "v=1", day)):
        os.remove(os.path.join(path, "v=1", day, name))
    assert store.read_clean_bars(spark, path).count() == 60

    store.merge_bar_deliveries(spark, second, path)
    want = ingest.clean_bars(first.unionByName(second))
    got = store.read_clean_bars(spark, path)
    assert got.count() == want.count() == 70
    assert got.exceptAll(want).isEmpty()


def test_a_stream_that_fails_after_a_merge_resumes_without_losing_or_doubling(spark, tmp_path):
    src, path, progress = (str(tmp_path / n) for n in ("landed", "bars", "progress"))
    os.makedirs(src)
    everything = spark.createDataFrame(pd.concat(_deliveries(src)))

    def fail(batch, days):
        raise RuntimeError("stopped by the test")

    query = sb.start_bar_stream(spark, src, path, progress, max_files_per_trigger=2, on_batch=fail)
    with pytest.raises(Exception, match="stopped by the test"):
        query.awaitTermination()
    got = sb.run_bar_stream(spark, src, path, progress, max_files_per_trigger=2)
    want = ingest.clean_bars(everything)
    assert got.count() == want.count()
    assert got.exceptAll(want).isEmpty()


def test_replayed_batch_gives_the_same_averages(spark, tmp_path):
    src, path, averages = (str(tmp_path / n) for n in ("landed", "bars", "ewm"))
    os.makedirs(src)
    batches = [spark.createDataFrame(b) for b in _deliveries(src)]
    for number in (0, 1, 1, 2, 2):
        days = store.merge_bar_deliveries(spark, batches[number], path)
        se.update_state(spark, batches[number], path, averages, number, days)
    got = {r.symbol: r for r in se.read_state(spark, averages).collect()}
    everything = batches[0].unionByName(batches[1]).unionByName(batches[2])
    full = ewm(ingest.clean_bars(everything), "close", se.SPANS).toPandas()
    last = full.sort_values("timestamp").groupby("symbol").tail(1)
    assert set(got) == set(last.symbol)
    for row in last.itertuples():
        assert got[row.symbol].last_timestamp == row.timestamp
        assert got[row.symbol].ewm_12 == pytest.approx(row.ewm_12, rel=1e-12)
        assert got[row.symbol].ewm_26 == pytest.approx(row.ewm_26, rel=1e-12)


def _news(spark, *items):
    """Fetched items from (id, day of January, hour of the fetch, headline)."""
    rows = [(i, "AAA", dt.datetime(2023, 1, day), dt.datetime(2023, 2, 1, hour), "S", "C", text, None, "u")
            for i, day, hour, text in items]
    return spark.createDataFrame(rows, SCHEMAS["news_items"])


def test_a_news_merge_reads_only_the_index_and_the_touched_days(spark, tmp_path):
    path = str(tmp_path / "news")
    first = _news(spark, *[(k, k % 9 + 1, 1, f"Item {k}") for k in range(50)], (900_000, 20, 1, "Far id"))
    store.merge_news_items(spark, first, path)
    # Days and id ranges that the next merge has no business with can no longer be read.
    untouched = glob.glob(f"{path}/v=0/news_date=2023-01-0[4-9]/*.parquet") + glob.glob(
        f"{path}/ids/v=0/id_range=9/*.parquet")
    assert len(untouched) >= 7
    kept = {name: open(name, "rb").read() for name in untouched}
    for name in untouched:
        os.chmod(name, 0o600)
        with open(name, "wb") as file:
            file.write(b"unreadable")
        if os.path.exists(crc := os.path.join(os.path.dirname(name), f".{os.path.basename(name)}.crc")):
            os.rename(crc, crc + "-kept")
    second = _news(spark, (0, 2, 2, "Moved"), (9, 1, 2, None), (1, 3, 0, "Late and old"), (60, 1, 2, "New"))
    touched = store.merge_news_items(spark, second, path)
    assert sorted(touched) == [dt.date(2023, 1, day) for day in (1, 2, 3)]
    for name, content in kept.items():
        with open(name, "wb") as file:
            file.write(content)
    want = ingest.clean_news(first.unionByName(second))
    got = store.read_clean_news(spark, path)
    assert got.count() == want.count() == 51
    assert got.exceptAll(want).isEmpty()


def test_a_news_merge_that_stops_before_its_index_can_be_repeated(spark, tmp_path):
    path = str(tmp_path / "news")
    batches = [_news(spark, (1, 1, 1, "A"), (2, 1, 1, "B")), _news(spark, (1, 5, 2, "A moved")),
               _news(spark, (1, 7, 3, "A moved again"), (2, 1, 3, "B edited"))]
    store.merge_news_items(spark, batches[0], path)
    store.merge_news_items(spark, batches[1], path)
    os.remove(f"{path}/ids/v=1/_SUCCESS")
    store.merge_news_items(spark, batches[1], path)
    store.merge_news_items(spark, batches[2], path)
    want = ingest.clean_news(batches[0].unionByName(batches[1]).unionByName(batches[2]))
    assert store.read_clean_news(spark, path).exceptAll(want).isEmpty()
    assert store.read_clean_news(spark, path).count() == 2


def test_state_without_any_delivery_is_an_empty_table(spark, tmp_path):
    nothing = str(tmp_path / "nothing")
    assert store.read_clean_bars(spark, nothing).count() == 0
    assert store.read_clean_news(spark, nothing).count() == 0
    assert sn.read_counts(spark, nothing).count() == 0


def _land_json(folder, name, items, when):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        json.dump(items, fh)
    ts = when.replace(tzinfo=UTC).timestamp()
    os.utime(path, (ts, ts))


def test_streamed_news_responses_equal_batch_results(spark, tmp_path):
    src = str(tmp_path / "responses")
    os.makedirs(src)
    d1 = int(dt.datetime(2023, 6, 1, 12, tzinfo=UTC).timestamp())
    d2 = int(dt.datetime(2023, 6, 2, 12, tzinfo=UTC).timestamp())
    # Made-up API responses for the test: a re-fetch moves item 1 to the next day and
    # edits it, item 3's current version has a blank headline.
    _land_json(src, "r1.json", [
        {"id": 1, "related": "AAA", "datetime": d1, "headline": "A rises", "source": "S1"},
        {"id": 2, "related": "AAA", "datetime": d1, "headline": "A rises", "source": "S2"},
        {"id": 3, "related": "BBB", "datetime": d1, "headline": "B falls", "source": "S1"},
    ], dt.datetime(2023, 6, 3, 8))
    _land_json(src, "r2.json", [
        {"id": 1, "related": "AAA", "datetime": d2, "headline": "A rises again", "source": "S1"},
        {"id": 3, "related": "BBB", "datetime": d1, "headline": "  ", "source": "S1"},
    ], dt.datetime(2023, 6, 3, 9))

    raw = read_news_responses(spark, src)
    want_news = ingest.clean_news(raw).toPandas().sort_values("news_id")
    want_counts = nw.news_daily_counts(ingest.clean_news(raw)).toPandas()

    got_news = sn.run_news_stream(spark, src, str(tmp_path / "news"), str(tmp_path / "ck"),
                                  counts_path=str(tmp_path / "counts"),
                                  max_files_per_trigger=1, source_format="json")
    got_news = got_news.toPandas().sort_values("news_id")
    assert got_news["news_id"].tolist() == want_news["news_id"].tolist() == [1, 2]
    assert got_news["headline"].tolist() == want_news["headline"].tolist()
    assert got_news["news_date"].tolist() == want_news["news_date"].tolist()

    got_counts = sn.read_counts(spark, str(tmp_path / "counts")).toPandas()
    key = ["symbol", "news_date"]
    got_counts = got_counts.sort_values(key).reset_index(drop=True)
    want_counts = want_counts.sort_values(key).reset_index(drop=True)
    assert got_counts.values.tolist() == want_counts[got_counts.columns].values.tolist()
    assert len(got_counts) == 2
