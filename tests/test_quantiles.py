"""Approximate return quantiles hold their rank guarantee against exact ranks."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from panelcast.operators.quantiles import return_quantiles
from panelcast.plans import bars

PROBS = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def _check(got: pd.DataFrame, returns: pd.DataFrame):
    """Every value is a return of the symbol ranked within 1% of n of ceil(q * n)."""
    exact = returns.dropna(subset=["ret_1"]).groupby("symbol")["ret_1"]
    assert sorted(got["symbol"]) == sorted(exact.groups)
    for row in got.itertuples():
        values = np.sort(exact.get_group(row.symbol).to_numpy())
        n = len(values)
        assert row.n == n
        for name, q in PROBS.items():
            v = getattr(row, name)
            first = np.searchsorted(values, v, side="left") + 1
            last = np.searchsorted(values, v, side="right")
            assert last >= first, f"{row.symbol} {name}: {v} is not one of its returns"
            target = math.ceil(q * n)
            gap = 0 if first <= target <= last else min(abs(first - target), abs(last - target))
            assert gap <= 0.01 * n, (row.symbol, name, gap, n)
        assert row.p05 <= row.p50 <= row.p95


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_on_tables(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = bars.return_quantiles_approx(spark, folder).toPandas()
    returns = bars.period_returns(spark, folder).select("symbol", "ret_1").toPandas()
    _check(got, returns)


def test_quantiles_with_one_hot_symbol(spark):
    rng = np.random.default_rng(3)
    hot = pd.DataFrame({"symbol": "HOT", "ret_1": rng.standard_t(3, 60_000) / 100})
    cold = pd.DataFrame({"symbol": np.repeat(["C1", "C2", "C3"], 7),
                         "ret_1": rng.normal(0, 0.01, 21)})
    ties = pd.DataFrame({"symbol": "TIE", "ret_1": [0.0] * 50 + [0.01] * 3 + [None] * 4})
    returns = pd.concat([hot, cold, ties], ignore_index=True)
    df = spark.createDataFrame(returns).repartition(8)
    _check(return_quantiles(df).toPandas(), returns)
