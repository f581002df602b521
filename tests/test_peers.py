"""Peers by correlation across several blocks. The prices are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np

from panelcast.operators import peers
from panelcast.sources.schemas import SCHEMAS


def test_peers_match_brute_force_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(peers, "BLOCK", 5)
    rng = np.random.default_rng(2)
    days, common = 40, rng.normal(0, 0.01, (3, 40))
    closes = {"IDX": np.linspace(50, 60, days)}
    for k in range(18):
        closes[f"S{k:02}"] = 50 * np.cumprod(1 + common[k % 3] + rng.normal(0, 0.01, days))
    closes["FLAT"], closes["TWIN"] = np.full(days, 7.0), closes["S03"]
    first = dt.datetime(2023, 3, 1, 5)
    known = {s: np.ones(days, bool) if s in ("IDX", "FLAT") else rng.random(days) > 0.1 for s in closes}
    known["TWIN"], known["S05"] = known["S03"], np.arange(days) < 12
    rows = [(s, first + dt.timedelta(d), float(c)) for s, series in closes.items() for d, c in enumerate(series) if known[s][d]]
    universe = [(s, s, None, "X", s == "IDX", None, None, None, None) for s in closes]
    found = peers.correlated_peers(
        spark.createDataFrame(rows, "symbol string, timestamp timestamp_ntz, close double"),
        spark.createDataFrame(universe, SCHEMAS["universe"]), days=30, min_shared=20, k=4).collect()

    returns = {}
    for s in closes:
        at = np.flatnonzero(known[s])
        returns[s] = {d: closes[s][d] / closes[s][p] - 1 for p, d in zip(at, at[1:]) if d >= days - 30}
    want = []
    for s in sorted(set(closes) - {"IDX"}):
        pairs = []
        for p in sorted(set(closes) - {"IDX", s}):
            shared = sorted(returns[s].keys() & returns[p].keys())
            a, b = [returns[s][d] for d in shared], [returns[p][d] for d in shared]
            if len(shared) >= 20 and np.ptp(a) > 0 and np.ptp(b) > 0:
                pairs.append((-round(float(np.corrcoef(a, b)[0, 1]), 10), p))
        want += [(s, p, k) for k, (_, p) in enumerate(sorted(pairs)[:4], 1)]
    assert sorted((r.symbol, r.peer, r["rank"]) for r in found) == sorted(want)
    assert len(want) == 4 * 18
