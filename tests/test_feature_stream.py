"""The maintained feature table equals a full computation. All bars are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from panelcast.operators import features, ingest, panel, store
from panelcast.operators import universe as uni
from panelcast.sources.schemas import SCHEMAS
from panelcast.streaming.features import COLUMNS, read_features, update_features

STOCKS = ["AAA", "BBB", "007"]
UNIVERSE = [(s, s, None, "X", s == "IDX", None, ["Regression"], None, None) for s in ["IDX", *STOCKS]]


def _bar(rng, symbol, day, received):
    close = rng.uniform(5, 6)
    at = dt.datetime(2023, 1, 1, 5) + dt.timedelta(day)
    when = dt.datetime(2023, 6, 1, received)
    return (symbol, at, close, close + 1, close - 1, close, rng.uniform(1, 9), 1, close, "iex", when)


def test_the_table_follows_every_delivery(spark, tmp_path):
    rng = random.Random(4)
    universe = spark.createDataFrame(UNIVERSE, SCHEMAS["universe"]).cache()
    state, path = str(tmp_path / "bars"), str(tmp_path / "features")
    days = [d for d in range(36) if d != 30]
    bad = _bar(rng, "AAA", 10, 5)
    deliveries = [
        ([_bar(rng, s, d, 1) for s in ["IDX", *STOCKS] for d in days], ["007", "AAA", "BBB"]),
        ([_bar(rng, "bbb ", 35, 2), _bar(rng, "OTHER", 35, 2)], ["BBB"]),  # A restatement of the last bar.
        ([_bar(rng, "IDX", 30, 3), _bar(rng, "AAA", 30, 3)], None),  # Late bars, one of them of the index.
        ([(*bad[:5], None, *bad[6:])], ["AAA"]),  # A later delivery makes an old bar invalid.
        ([_bar(rng, "OTHER", 36, 6)], []),
    ]
    rows = []
    for new, written in deliveries:
        rows += new
        batch = spark.createDataFrame(new, SCHEMAS["daily_bars"])
        store.merge_bar_deliveries(spark, batch, state)
        got = update_features(spark, batch, universe, state, path, n=32)
        assert written is None or got == written
        clean = ingest.clean_bars(spark.createDataFrame(rows, SCHEMAS["daily_bars"]))
        members = uni.stock_symbols(universe)
        want = features.features_regression(panel.panel_with_benchmark(clean, universe, 32, members)).select(*COLUMNS)
        table = read_features(spark, path).collect()
        assert len(table) > 20
        for a, b in zip(sorted(table, key=lambda r: r[:2]), sorted(want.collect(), key=lambda r: r[:2]), strict=True):
            assert a[:2] == b[:2]
            assert [x is None for x in a] == [x is None for x in b]
            assert [x for x in a[2:] if x is not None] == pytest.approx([x for x in b[2:] if x is not None], rel=1e-9, abs=1e-9)
    every = spark.createDataFrame(rows, SCHEMAS["daily_bars"])
    assert update_features(spark, every, universe, state, path, n=32) == []  # A repeated batch changes nothing.
