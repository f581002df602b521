"""Steps that read large tables for a few rows: right rows, and no more of them moved than needed."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.operators import split as sp
from panelcast.operators.models import materialize
from panelcast.operators.windows import period_returns
from panelcast.plans import common, models
from panelcast.sources import SCHEMAS, write_features


def _store(spark, folder, name, rows):
    schema = SCHEMAS[name]
    full = [tuple(row.get(field) for field in schema.fieldNames()) for row in rows]
    spark.createDataFrame(full, schema).write.parquet(f"{folder}/{name}.parquet")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _bar(symbol, day, close):
    return {"symbol": symbol, "timestamp": dt.datetime.combine(day, dt.time(5)), "open": 5.0, "high": 9.0,
            "low": 1.0, "close": close, "volume": 10.0, "vwap": 5.0, "received_at": dt.datetime(2024, 2, 1)}


@pytest.fixture
def bar_folder(spark, tmp_path):
    day = dt.date(2023, 12, 28)
    old = dt.date(2021, 3, 1)
    _store(spark, str(tmp_path), "daily_bars", [
        _bar("new", day, 2.0), _bar("NEW", old, 3.0), _bar("NEW", day + dt.timedelta(1), 4.0),
        _bar("OLD", old, 5.0), _bar("OLD", old - dt.timedelta(1), 6.0), _bar("OLD", day, None),
        _bar("LATER", day + dt.timedelta(1), 7.0), _bar("EDGE", day - dt.timedelta(30), 8.0),
        _bar("PAST", day - dt.timedelta(31), 1.5), _bar("OTHER", day, 9.0)])
    return str(tmp_path)


def test_last_close_may_lie_far_back(spark, bar_folder):
    stocks = spark.createDataFrame([(s,) for s in ("NEW", "OLD", "LATER", "EDGE", "PAST", "NONE")], "symbol string")
    got = models.last_closes(spark, bar_folder, stocks, dt.date(2023, 12, 28)).collect()
    assert sorted(map(tuple, got)) == [("EDGE", 8.0), ("NEW", 2.0), ("OLD", 5.0), ("PAST", 1.5)]


def test_bars_before_a_start_are_not_moved(spark, bar_folder):
    starts = materialize(spark.createDataFrame([("NEW", dt.datetime(2023, 12, 28, 5)), ("PAST", dt.datetime(2023, 12, 28))],
                                               "symbol string, timestamp timestamp_ntz"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the stored bars were many
    try:
        found = common.bars_from(spark, bar_folder, starts)
        assert sorted(row.close for row in found.collect()) == [2.0, 4.0]
        assert "SortMergeJoin" not in _plan(found)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_news_of_a_window_counts_versions_of_other_days(spark, tmp_path):
    def item(news_id, published, fetched, headline="text"):
        return {"news_id": news_id, "symbol": "AAA", "published_at": dt.datetime(2023, 12, published, 23, 59),
                "fetched_at": dt.datetime(2024, 1, fetched), "source": "s", "headline": headline, "url": "u"}

    _store(spark, str(tmp_path), "news_items", [
        item(1, 20, 1), item(2, 20, 1), item(2, 10, 2, "moved out"), item(3, 10, 1), item(3, 21, 2, "moved in"),
        item(4, 22, 1), item(5, 20, 1), item(5, 20, 2, " "), item(6, 19, 1), item(7, 21, 2, "kept"), item(7, 10, 1)])
    found = common.news(spark, str(tmp_path), dt.date(2023, 12, 20), dt.date(2023, 12, 21))
    want = common.news(spark, str(tmp_path)).where("news_date between '2023-12-20' and '2023-12-21'")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert {row.news_id: row.headline for row in found.collect()} == {1: "text", 3: "moved in", 7: "kept"}
    assert "Join" not in _plan(found)


def _split_rows(spark):
    rng = np.random.default_rng(3)
    rows = pd.DataFrame({"symbol": np.repeat(["A", "B", "C"], [12, 11, 6]),
                         "timestamp": [*pd.date_range("2023-01-01", periods=12), *pd.date_range("2023-01-01", periods=11),
                                       *pd.date_range("2023-01-01", periods=6)],
                         "x": rng.normal(size=29), "y": 4.0, "target": rng.integers(0, 2, 29)})
    frame = spark.createDataFrame(rows).withColumn("target", F.when(F.col("timestamp") != "2023-01-03", F.col("target")))
    return sp.time_split(frame, 10)


def test_stored_rows_are_scaled_and_weighted_alike(spark, tmp_path):
    split = _split_rows(spark)
    split.write.parquet(str(tmp_path / "rows"))
    stored = spark.read.parquet(str(tmp_path / "rows"))
    want = sp.scaled_wide(sp.with_class_weight(split), ["x", "y"])
    got = sp.scaled_stored(sp.stored_with_class_weight(stored), ["x", "y"])
    assert got.columns == want.columns and "Window" not in _plan(sp.scaled_stored(stored, ["x", "y"]))
    # Training rows without a target are not used.
    used = "split = 'test' or target is not null"
    want, got = (d.where(used).toPandas().sort_values(["symbol", "timestamp"], ignore_index=True) for d in (want, got))
    pd.testing.assert_frame_equal(got, want)
    assert len(got) == 20 and set(got.symbol) == {"A", "B"}


def test_features_are_written_from_where_they_were_computed(spark, tmp_path):
    bars = materialize(_split_rows(spark).select("symbol", "timestamp", F.col("x").alias("close")))
    spark.sparkContext.setJobGroup("write-features", "features of three symbols")
    try:
        write_features(period_returns(bars), str(tmp_path / "features"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # One job deals out the bars, the next computes and writes.
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("write-features")) == 2
    assert spark.read.parquet(str(tmp_path / "features")).count() == 29
