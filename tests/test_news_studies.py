"""Mentions, reactions and reach of news, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from panelcast.operators import reach, reaction

NEWS = "news_id bigint, symbol string, published_at timestamp_ntz, news_date date, headline string"
UNIVERSE = "symbol string, is_index boolean, news_keywords array<string>"


def _news(spark, *items):
    return spark.createDataFrame([(k, s, t, t.date(), text) for k, (s, t, text) in enumerate(items)], NEWS)


def test_reactions_span_the_closes_around_an_item(spark):
    def day(n, hour=5, minute=0):
        return dt.datetime(2023, 1, n, hour, minute)

    bars = spark.createDataFrame(
        [("AAA", day(2), 10.0), ("AAA", day(3), 11.0), ("AAA", day(9), 22.0), ("IDX", day(3), 100.0), ("IDX", day(9), 90.0),
         ("ONE", day(4), 5.0)], "symbol string, timestamp timestamp_ntz, close double")
    universe = spark.createDataFrame([("AAA", False, None), ("idx", True, None)], UNIVERSE)
    news = _news(spark, ("AAA", day(1), "before all"), ("AAA", day(2, 21), "at the close"), ("AAA", day(6), "no bar that day"),
                 ("AAA", day(9, 20, 59), "just before"), ("AAA", day(20), "after all"), ("ONE", day(4, 20), "a"),
                 ("ONE", day(4, 22), "b"), ("NOBARS", day(4), "c"))
    got = {r.news_id: (r.before_bar, r.after_bar, r.reaction, r.index_reaction)
           for r in reaction.news_reaction(news, bars, universe).collect()}
    jump = (day(3), day(9), pytest.approx(1.0), pytest.approx(-0.1))
    assert got == {
        0: (None, day(2), None, None), 1: (day(2), day(3), pytest.approx(0.1), None), 2: jump, 3: jump,
        4: (day(9), None, None, None), 5: (None, day(4), None, None), 6: (day(4), None, None, None),
        7: (None, None, None, None),
    }


def test_reach_of_any_range_comes_from_the_summaries(spark, tmp_path):
    start = dt.datetime(2023, 1, 1)
    # Three of four texts return on other days.
    texts = spark.range(60_000).selectExpr(
        "id AS news_id", "IF(id % 10 = 0, 'FEW', 'MANY') AS symbol", "CAST(id % 30 AS int) AS day",
        "concat('text ', IF(id % 4 = 0, id, pmod(xxhash64(id), 9000))) AS headline")
    news = texts.selectExpr("news_id", "symbol", "date_add(DATE'2023-01-01', day) AS news_date", "headline")
    path = str(tmp_path / "reach")
    assert reach.headline_reach(reach.read_summaries(spark, path), start.date(), start.date()).count() == 0
    reach.refresh_summaries(spark, news, path)
    rows = news.toPandas()
    for first, last in ((1, 30), (5, 5), (10, 24)):
        a, b = dt.date(2023, 1, first), dt.date(2023, 1, last)
        want = rows[(rows.news_date >= a) & (rows.news_date <= b)].groupby("symbol").headline.agg(["size", "nunique"])
        got = reach.headline_reach(reach.read_summaries(spark, path), a, b).toPandas().set_index("symbol")
        assert sorted(got.index) == sorted(want.index)
        for symbol in want.index:
            assert got["items"][symbol] == want["size"][symbol]
            assert got["distinct_headlines"][symbol] == pytest.approx(want["nunique"][symbol], rel=0.05, abs=1)


def test_changed_days_replace_their_summaries(spark, tmp_path):
    path, day = str(tmp_path / "reach"), dt.datetime(2023, 1, 2)
    before = _news(spark, ("AAA", day, "a"), ("BBB", day, "b"), ("AAA", day + dt.timedelta(1), "c"))
    reach.refresh_summaries(spark, before, path)
    reach.refresh_summaries(spark, before.where("symbol != 'BBB'"), path, days=[day.date()])
    got = reach.headline_reach(reach.read_summaries(spark, path), day.date(), dt.date(2023, 2, 1))
    assert [tuple(r) for r in got.collect()] == [("AAA", 2, 2)]
