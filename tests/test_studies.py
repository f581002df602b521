"""Studies of the models: what trains, what is tested, and how the results are counted."""

from __future__ import annotations

import datetime as dt
import itertools
from functools import partial

import numpy as np
import pandas as pd
import pytest
from panelcast.operators import features as feat
from panelcast.operators import models as mdl
from panelcast.plans import bars, models
from panelcast.plans.features import feature_panel


@pytest.fixture
def small_models(monkeypatch):
    """Models of a few shallow trees: these tests check the rows, not the fit."""
    for name, size in {"fit_rf_regressor": {"num_trees": 2, "max_depth": 2},
                       "fit_rf_classifier": {"num_trees": 5, "max_depth": 3},
                       "fit_gbt_regressor": {"rounds": 2, "max_depth": 2}}.items():
        monkeypatch.setattr(mdl, name, partial(getattr(mdl, name), **size))


@pytest.fixture(scope="module")
def history(spark, sf_small):
    """Feature rows with a target over all bars, with the date of the next panel bar."""
    panel = feature_panel(spark, sf_small, "regression", n=None)
    days = panel.select("symbol", "timestamp").toPandas().sort_values(["symbol", "timestamp"])
    days["next"] = days.groupby("symbol")["timestamp"].shift(-1)
    rows = feat.features_regression(panel).where("target is not null").select(
        "symbol", "timestamp", "target").toPandas()
    return rows.merge(days, on=["symbol", "timestamp"])


def _known_and_tested(history, day, end=None):
    """Training and test rows of the symbols with at least 250 targets known before a day."""
    known = history[history.next < day]
    ready = known.groupby("symbol").size()
    ready = set(ready[ready >= 250].index)
    tested = history[(history.timestamp >= day) & history.symbol.isin(ready)]
    return known[known.symbol.isin(ready)], tested if end is None else tested[tested.timestamp < end]


def test_outlook_explains_every_missing_prediction(spark, sf_small, tmp_path, small_models):
    out = str(tmp_path / "run")
    day = dt.date(2023, 12, 20)
    got = models.stock_outlook(spark, sf_small, day, out).toPandas().set_index("symbol")
    members = bars.watch_list_members(spark, sf_small).where("not is_index").toPandas()
    assert sorted(got.index) == sorted(set(members.symbol))
    lists = members.groupby("watch_list")["symbol"].apply(set)
    for watch_list, status, value in (("regression", "return_status", "predicted_return"),
                                      ("classification", "direction_status", "probability")):
        assert set(got.index[got[status] != "not_requested"]) == lists[watch_list]
        assert (got[value].notna() == (got[status] == "predicted")).all()
        assert (got[status] == "predicted").any()
    assert set(got.index[got.verdict.notna()]) == lists["sentiment"]
    clean = bars.ingest_bars(spark, sf_small).select("symbol", "timestamp", "close").toPandas()
    last = clean[clean.timestamp < "2023-12-21"].sort_values("timestamp").groupby("symbol").close.last()
    assert got.close.dropna().to_dict() == last[last.index.isin(got.index)].to_dict()
    for report in ("return/errors", "direction/accuracy", "news/annotated", "outlook"):
        assert spark.read.parquet(f"{out}/{report}").count()
