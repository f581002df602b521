"""Model operators: held-out accuracy on planted signals, and per-symbol fits against a
brute-force local fit."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from panelcast.operators import models as mdl
from panelcast.operators import split as sp

FEATS = ["x1", "x2", "x3"]
DAY0 = dt.datetime(2022, 1, 3)


def _panel(n, seed, classify=False):
    rng = np.random.default_rng(seed)
    x = rng.normal(0, 1, (n, 3))
    if classify:
        y = (x[:, 0] > 1.0).astype(float)  # about 16% positives
    else:
        y = 2.0 * x[:, 0] + rng.normal(0, 0.05, n)
    return pd.DataFrame({"symbol": np.where(np.arange(n) % 2 == 0, "AAA", "BBB"),
                         "timestamp": [DAY0 + dt.timedelta(days=i) for i in range(n)],
                         "x1": x[:, 0], "x2": x[:, 1], "x3": x[:, 2], "target": y})


def _vectors(spark, pdf):
    return VectorAssembler(inputCols=FEATS, outputCol=mdl.VECTOR).transform(
        spark.createDataFrame(pdf))


def test_panel_forest_learns_planted_signal(spark):
    train, test = _panel(1500, 1), _panel(300, 2)
    model = mdl.fit_rf_regressor(_vectors(spark, train), max_depth=6, num_trees=20)
    pred = mdl.predict_values(model, _vectors(spark, test)).toPandas()
    got = pred.merge(test, on=["symbol", "timestamp"])
    assert len(got) == len(test)
    assert np.corrcoef(got["prediction"], got["target"])[0, 1] > 0.95

    imp = mdl.feature_importance(model, spark, FEATS)
    top = mdl.top_features(imp, 2).toPandas()
    assert top["rank"].tolist() == [1, 2]
    assert top["feature"].iloc[0] == "x1"
    assert top["importance"].is_monotonic_decreasing
    assert abs(imp.toPandas()["importance"].sum() - 1.0) < 1e-9


def test_boosted_trees_learn_planted_signal(spark):
    train, test = _panel(800, 11), _panel(200, 12)
    model = mdl.fit_gbt_regressor(_vectors(spark, train), rounds=10, max_depth=4)
    got = mdl.predict_values(model, _vectors(spark, test)).toPandas().merge(test, on=["symbol", "timestamp"])
    assert len(got) == len(test)
    assert np.corrcoef(got["prediction"], got["target"])[0, 1] > 0.95


def test_weighted_classifier_finds_rare_class(spark):
    train, test = _panel(2000, 3, classify=True), _panel(400, 4, classify=True)
    pos = train["target"].mean()
    train["weight"] = np.where(train["target"] == 1, 0.5 / pos, 0.5 / (1 - pos))
    model = mdl.fit_rf_classifier(_vectors(spark, train), max_depth=6, num_trees=20)
    pred = mdl.predict_classes(model, _vectors(spark, test), 0.45).toPandas()
    got = pred.merge(test, on=["symbol", "timestamp"])
    assert ((got["predicted"] == got["target"]).mean()) > 0.93
    assert got.loc[got["target"] == 1, "predicted"].mean() > 0.8
    assert got["probability"].between(0, 1).all()


class LeastSquares:
    """Deterministic estimator for the test: ordinary least squares with an intercept."""

    def fit(self, x, y):
        self.coef = np.linalg.lstsq(np.c_[np.ones(len(x)), x], y, rcond=None)[0]
        return self

    def predict(self, x):
        return np.c_[np.ones(len(x)), x] @ self.coef


def test_per_symbol_models_equal_local_fits(spark):
    pdf = _panel(200, 5)
    pdf["split"] = "train"
    last = pdf.groupby("symbol")["timestamp"].transform("max") == pdf["timestamp"]
    pdf.loc[last, "split"] = "test"
    pdf.loc[pdf.index[:4], "x2"] = np.nan  # rows with a missing feature are not trained on
    got = mdl.train_per_symbol(spark.createDataFrame(pdf), FEATS, LeastSquares).toPandas()
    assert sorted(got["symbol"]) == ["AAA", "BBB"]
    for sym, rows in pdf.groupby("symbol"):
        train = rows[rows["split"] == "train"].dropna(subset=FEATS)
        test = rows[rows["split"] == "test"]
        want = LeastSquares().fit(train[FEATS].to_numpy(), train["target"].to_numpy()).predict(
            test[FEATS].to_numpy())
        assert np.isclose(got.loc[got.symbol == sym, "prediction"].iloc[0], want[0], rtol=1e-9)


def _keyword_factory():
    """Made-up pretrained model for the test: 'up' means positive, 'down' negative."""
    def predict(texts):
        labels = np.array(["positive" if "up" in str(t) else "negative" if "down" in str(t)
                           else "neutral" for t in texts], dtype=object)
        return {"label": labels, "score": np.full(len(texts), 0.9)}
    return predict


def test_sentiment_by_day_matches_pandas(spark):
    from panelcast.operators import sentiment as se
    # Made-up classifier output for the test, with a label in other case and a
    # collected row whose classification is missing.
    capped = pd.DataFrame({"symbol": ["AAA"] * 5 + ["BBB"] * 2, "seq": [1, 2, 3, 4, 5, 1, 2],
                           "news_date": [dt.date(2023, 12, d) for d in (29, 29, 28, 28, 27, 29, 28)]})
    classified = pd.DataFrame({"symbol": ["AAA"] * 4 + ["BBB"] * 2, "seq": [1, 2, 3, 4, 1, 2],
                               "label": ["positive", "Negative", "neutral", "positive",
                                         "negative", "neutral"],
                               "score": [0.9, 0.6, 0.8, 0.7, 0.5, 0.99]})
    got = se.sentiment_by_day(spark.createDataFrame(classified),
                              spark.createDataFrame(capped)).toPandas()
    j = classified.merge(capped, on=["symbol", "seq"])
    lab = j["label"].str.lower()
    j["signed"] = np.where(lab == "positive", j["score"], np.where(lab == "negative", -j["score"], 0.0))
    want = j.assign(pos=lab == "positive", neg=lab == "negative", neu=lab == "neutral").groupby(
        ["symbol", "news_date"]).agg(headlines=("seq", "size"), pos=("pos", "sum"),
                                     neg=("neg", "sum"), neu=("neu", "sum"),
                                     net_score=("signed", "mean")).reset_index()
    key = ["symbol", "news_date"]
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    assert got[key].values.tolist() == want[key].values.tolist()
    for c in ("headlines", "pos", "neg", "neu"):
        assert got[c].tolist() == want[c].astype(int).tolist()
    assert np.allclose(got["net_score"], want["net_score"], rtol=1e-12)


def test_fits_without_training_rows_or_with_one_class(spark):
    test = _vectors(spark, _panel(20, 8))
    empty = _vectors(spark, _panel(20, 9)).where(F.lit(False))
    assert mdl.fit_rf_regressor(empty, num_trees=5) is None
    assert mdl.predict_values(None, test).columns == ["symbol", "timestamp", "prediction"]
    assert mdl.predict_values(None, test).count() == 0
    assert mdl.predict_classes(None, test).count() == 0
    assert mdl.feature_importance(None, spark, FEATS).count() == 0

    one_class = _panel(200, 10)
    one_class["target"] = 0.0
    one_class["weight"] = 1.0
    model = mdl.fit_rf_classifier(_vectors(spark, one_class), num_trees=5, max_depth=3)
    pred = mdl.predict_classes(model, test).toPandas()
    assert len(pred) == 20
    assert (pred["probability"] == 0.0).all() and (pred["predicted"] == 0).all()


def test_fit_uses_no_more_partitions_than_it_needs(spark, monkeypatch):
    rows = spark.range(1000).repartition(40)
    assert mdl.dealt_for_fit(rows).rdd.getNumPartitions() == 1
    monkeypatch.setattr(mdl, "FEWEST_ROWS", 10)
    cores = spark.sparkContext.defaultParallelism
    assert mdl.dealt_for_fit(rows).rdd.getNumPartitions() == cores
    assert mdl.dealt_for_fit(rows.coalesce(1)).rdd.getNumPartitions() == cores
    assert mdl.dealt_for_fit(rows, at_once=cores).rdd.getNumPartitions() == 1
    monkeypatch.setattr(mdl, "MOST_ROWS", 50)
    assert mdl.dealt_for_fit(rows).rdd.getNumPartitions() == 20
    assert mdl.dealt_for_fit(rows).count() == 1000


def test_forest_moves_no_more_as_cores_are_added():
    few, many = mdl.forest_shares(300_000, 100, 4), mdl.forest_shares(300_000, 100, 12)
    assert few == (1, [25] * 4)
    assert many[0] == 1 and len(many[1]) == 12 and sum(many[1]) == 100
    assert mdl.forest_shares(10_000_000, 100, 12) == (20, [100])
    assert mdl.forest_shares(100, 5, 12) == (1, [5])


def test_forest_partitions_fill_the_cores_once():
    for rows in (600_000, 1_100_000, 2_200_000, 3_300_000):
        for cores in (8, 12):
            partitions, trees = mdl.forest_shares(rows, 100, cores)
            assert partitions >= rows / mdl.FOREST_ROWS and sum(trees) == 100
            assert cores - len(trees) < partitions * len(trees) <= cores


def test_forest_shares_predict_as_one(spark):
    train, test = _vectors(spark, _panel(600, 21)), _vectors(spark, _panel(50, 22))
    model = mdl.fit_rf_regressor(train, max_depth=4, num_trees=17)
    assert sorted(model.trees) == [8, 9]
    trees = [tree for share in model.shares for tree in share.trees]
    assert len({tree.toDebugString.split("\n", 1)[1] for tree in trees}) == 17
    features = [r[0] for r in test.select(mdl.VECTOR).collect()]
    want = [np.mean([tree.predict(x) for tree in trees]) for x in features]
    got = [r.prediction for r in model.transform(test).collect()]
    assert np.allclose(got, want, rtol=1e-9)
    assert abs(model.featureImportances.toArray().sum() - 1.0) < 1e-9


def test_scaler_computes_each_deviation_once(spark):
    rows = spark.createDataFrame([("AAA", "train", 1.0), ("AAA", "train", 3.0), ("AAA", "test", 9.0)],
                                 "symbol string, split string, x1 double")
    found = sp.with_train_stats(rows, ["x1"])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("stddev_pop(") == 1
    assert {(r._mean_x1, r._std_x1, r._scale_x1) for r in found.collect()} == {(2.0, 1.0, 1.0)}
