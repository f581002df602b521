"""Model queries and the end-to-end prediction and news jobs.

A query function fits its model when called and returns the predictions. The whole jobs also
write what a run is judged by: features, metrics, importances and what was left out. These
tables go to the folder given as ``reports``, or to a new one under the checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions import pct_change
from panelcast.operators import evaluation as ev
from panelcast.operators import features as feat
from panelcast.operators import ingest
from panelcast.operators import models as mdl
from panelcast.operators import panel as pan
from panelcast.operators import sentiment as se
from panelcast.operators import split as sp
from panelcast.operators import text_model as tm
from panelcast.operators import universe as uni
from panelcast.plans.common import bars, bars_from, table
from panelcast.plans.features import feature_panel
from panelcast.plans.news import capped_headlines
from panelcast.session import scratch_path
from panelcast.sources import write_features

DAYS = 250
JOB_AS_OF = dt.date(2023, 12, 28)
NEWS_AS_OF = dt.date(2023, 12, 29)


# ---------------------------------------------------------------------------------------
# Panel inputs


def _list_members(universe: DataFrame, watch_list: str) -> DataFrame:
    return uni.list_symbols(universe, watch_list).join(uni.stock_symbols(universe), "symbol",
                                                       "left_semi")


def cut_bars(spark: SparkSession, folder: str, watch_list: str, as_of: dt.date,
             days: int = DAYS) -> DataFrame:
    """Stored bars of a watch list and the index, cut at ``as_of``: the last days + 21 of each
    symbol within 2 * days calendar days."""
    universe = table(spark, folder, "universe")
    loaded = bars(spark, folder, uni.panel_symbols(universe, watch_list, include_index=True))
    return mdl.materialize(pan.panel_bars(loaded, universe, watch_list, days, as_of))


def regression_scaled(spark: SparkSession, folder: str, panel: DataFrame | None = None,
                      days: int = DAYS) -> DataFrame:
    """Train/test regression rows with features standardised per symbol."""
    panel = feature_panel(spark, folder, "regression") if panel is None else panel
    split = sp.time_split(feat.features_regression(panel), days)
    return sp.scaled_wide(split)


def classification_scaled(spark: SparkSession, folder: str, panel: DataFrame | None = None,
                          days: int = DAYS) -> DataFrame:
    """Train/test classification rows, standardised, with balanced class weights."""
    panel = feature_panel(spark, folder, "classification") if panel is None else panel
    split = sp.with_class_weight(sp.time_split(feat.features_classification(panel), days))
    return sp.scaled_wide(split)


# ---------------------------------------------------------------------------------------
# Panel models


def fit_return_model(spark, folder, panel=None):
    train, test = mdl.model_rows(regression_scaled(spark, folder, panel))
    return mdl.fit_rf_regressor(train), test


def rf_regress(spark, folder):
    """One random forest on every regression symbol's training rows; test-row predictions."""
    model, test = fit_return_model(spark, folder)
    return mdl.predict_values(model, test)


def gbt_regress(spark, folder):
    """Gradient-boosted trees on the panel's training rows; test-row predictions."""
    train, test = mdl.model_rows(regression_scaled(spark, folder))
    return mdl.predict_values(mdl.fit_gbt_regressor(train), test)


def rf_classify(spark, folder):
    """Class-weighted random forest classifier; probability of a higher next close."""
    train, test = mdl.model_rows(classification_scaled(spark, folder))
    return mdl.predict_classes(mdl.fit_rf_classifier(train), test, 0.45)


def feature_importance(spark, folder):
    """Importance of each of the 37 features in the fitted return forest."""
    model, _ = fit_return_model(spark, folder)
    return mdl.feature_importance(model, spark)


def top_features(spark, folder, k: int = 10):
    """The ``k`` most important features of the fitted return forest."""
    return mdl.top_features(feature_importance(spark, folder), k)


# ---------------------------------------------------------------------------------------
# Whole jobs


def _kept(df: DataFrame, reports: str, name: str) -> DataFrame:
    """Write one table of a run and read it back, so that later steps do not compute it again."""
    df.write.parquet(f"{reports}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{reports}/{name}")


def next_bar_outcome(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    """For one (symbol, timestamp) row per symbol: return and direction of the next clean bar."""
    w = Window.partitionBy("symbol").orderBy("timestamp")
    nxt = bars_from(spark, folder, rows).select("symbol", "timestamp", "close",
                                                F.lead("close").over(w).alias("_next"))
    j = rows.select("symbol", "timestamp").join(nxt, ["symbol", "timestamp"], "left")
    up = F.when(F.col("_next").isNotNull(), (F.col("_next") > F.col("close")).cast("int"))
    return j.select("symbol", "timestamp",
                    pct_change(F.col("_next"), F.col("close")).alias("next_return"),
                    up.alias("next_up"))


def skipped_symbols(members: DataFrame, traded: DataFrame, split_rows: DataFrame,
                    predictions: DataFrame) -> DataFrame:
    """Members of a watch list without a prediction, their feature rows and the reason.

    ``no_bars``: not among the ``traded`` symbols of the date range; ``too_short``: no row left to predict after the
    training rows; ``null_test_feature``: the row to predict lacks a feature.
    """
    rows = split_rows.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"),
                                            F.max(F.col("split") == "test").alias("_test"))
    d = (members.join(predictions, "symbol", "left_anti").join(rows, "symbol", "left")
         .join(traded.select("symbol", F.lit(True).alias("_bars")).distinct(), "symbol", "left"))
    reason = (F.when(F.col("_bars").isNull(), "no_bars")
              .when(F.col("_test"), "null_test_feature").otherwise("too_short"))
    return d.select("symbol", F.coalesce("rows", F.lit(0)).alias("rows"), reason.alias("reason"))


def _job_tables(spark, folder, make_features, watch_list, as_of, days, reports):
    """Feature rows with their split, the last bar of each symbol and the bars of one run."""
    universe = table(spark, folder, "universe")
    cut = cut_bars(spark, folder, watch_list, as_of, days)
    panel = mdl.materialize(pan.panel_with_benchmark(cut, universe, days + 21,
                                                     _list_members(universe, watch_list)))
    split = sp.time_split(make_features(panel), days)
    write_features(split, f"{reports}/features")
    stored = spark.read.schema(split.schema).parquet(f"{reports}/features")
    return stored, ev.last_return(panel), cut


def return_regression(spark, folder, as_of: dt.date = JOB_AS_OF, days: int = DAYS,
                      watch_list: str = "regression", threshold: float = 0.0,
                      reports: str | None = None):
    """Bars cut at ``as_of`` → features → split → scaling → panel forest → adjusted
    prediction, next-bar actual and the last return of each symbol.

    Reports: features, predictions, errors, directional_accuracy, importances, skipped_symbols.
    """
    reports = reports or scratch_path(spark, "return-regression")
    split, last, cut = _job_tables(spark, folder, feat.features_regression, watch_list, as_of,
                                   days, reports)
    train, test = mdl.model_rows(sp.scaled_stored(split))
    model = mdl.fit_rf_regressor(train)
    pred = mdl.predict_values(model, test).withColumnRenamed("prediction", "predicted")
    adjusted = ev.magnitude_adjust(pred, threshold).select("symbol", "adjusted")
    actual = next_bar_outcome(spark, folder, test).select("symbol", "next_return")
    result = (pred.select("symbol", "timestamp").join(adjusted, "symbol")
              .join(actual, "symbol", "left").join(last.drop("timestamp"), "symbol", "left")
              .select("symbol", "timestamp", F.col("adjusted").alias("predicted"),
                      F.col("next_return").alias("actual"), "last_return"))
    result = _kept(result, reports, "predictions")
    _kept(ev.regression_errors(result), reports, "errors")
    _kept(ev.directional_accuracy(result), reports, "directional_accuracy")
    _kept(mdl.feature_importance(model, spark), reports, "importances")
    members = _list_members(table(spark, folder, "universe"), watch_list)
    _kept(skipped_symbols(members, cut, split, result), reports, "skipped_symbols")
    return result


def direction_classification(spark, folder, as_of: dt.date = JOB_AS_OF, days: int = DAYS,
                             watch_list: str = "classification", threshold: float = 0.45,
                             reports: str | None = None):
    """Classification features cut at ``as_of`` → weighted forest → probability,
    predicted direction and the next bar's actual direction.

    Reports: features, predictions, accuracy, correctness, confusion_matrix, importances,
    skipped_symbols. A symbol without a prediction counts as wrong in the accuracy.
    """
    reports = reports or scratch_path(spark, "direction-classification")
    split, last, cut = _job_tables(spark, folder, feat.features_classification, watch_list, as_of,
                                   days, reports)
    train, test = mdl.model_rows(sp.scaled_stored(sp.stored_with_class_weight(split)))
    model = mdl.fit_rf_classifier(train)
    pred = mdl.predict_classes(model, test, threshold)
    asked = last.join(test.select("symbol", F.col("timestamp").alias("_test")), "symbol", "left")
    asked = mdl.materialize(asked.select("symbol", F.coalesce("_test", "timestamp").alias("timestamp")))
    actual = mdl.materialize(next_bar_outcome(spark, folder, asked).select(
        "symbol", F.col("next_up").alias("actual")))
    result = _kept(pred.join(actual, "symbol", "left").select(
        "symbol", "timestamp", "probability", "predicted", "actual"), reports, "predictions")
    _kept(ev.classification_accuracy(actual, result), reports, "accuracy")
    _kept(ev.correctness_table(actual, result), reports, "correctness")
    _kept(ev.confusion_matrix(actual, result), reports, "confusion_matrix")
    _kept(mdl.feature_importance(model, spark), reports, "importances")
    members = _list_members(table(spark, folder, "universe"), watch_list)
    _kept(skipped_symbols(members, cut, split, result), reports, "skipped_symbols")
    return result


def single_symbol(spark: SparkSession, folder: str, symbol: str, days: int = 300,
                  as_of: dt.date = JOB_AS_OF) -> DataFrame:
    """One symbol's next-bar return from its own 34 features (no market inputs)."""
    mine = bars(spark, folder).where(F.col("symbol") == symbol.strip().upper())
    recent = pan.date_window(mine, None, as_of)
    tail = pan.tail_bars(recent, days + 21).select(*pan.PANEL_COLUMNS)
    rows = sp.scaled_wide(sp.time_split(feat.features_single(tail), days),
                          feat.FEATURES_NO_MARKET)
    train, test = mdl.model_rows(rows, feat.FEATURES_NO_MARKET)
    model = mdl.fit_rf_regressor(train)
    pred = mdl.predict_values(model, test)
    actual = next_bar_outcome(spark, folder, test)
    return pred.join(actual.select("symbol", F.col("next_return").alias("actual")), "symbol",
                     "left").select("symbol", "timestamp", "prediction", "actual")


def busiest_symbol(spark: SparkSession, folder: str, watch_list: str = "regression") -> str:
    """The watch-list stock with the most clean bars (ties by name)."""
    members = _list_members(table(spark, folder, "universe"), watch_list)
    counts = bars(spark, folder).join(members, "symbol", "left_semi").groupBy("symbol").count()
    row = counts.orderBy(F.col("count").desc(), F.col("symbol")).first()
    return row.symbol


def single_symbol_regression(spark, folder, symbol: str | None = None, days: int = 300,
                             as_of: dt.date = JOB_AS_OF):
    """Single-symbol regression, by default for the regression stock with the most bars."""
    return single_symbol(spark, folder, symbol or busiest_symbol(spark, folder), days, as_of)


# ---------------------------------------------------------------------------------------
# News sentiment


def classify_headlines(spark, folder, as_of: dt.date = NEWS_AS_OF, days: int = 7, limit: int = 35):
    """Headline classifier trained on the labelled headlines, applied to the collection."""
    model = tm.train_headline_classifier(table(spark, folder, "headline_labels"))
    return tm.classify_headlines(capped_headlines(spark, folder, as_of, days, limit), model)


def pretrained_headline_sentiment(spark, folder, make_predict_fn=tm.lexicon_factory,
                                  as_of: dt.date = NEWS_AS_OF, days: int = 7, limit: int = 35):
    """Collected headlines labelled by a pretrained model.

    ``make_predict_fn`` loads the caller's model on a worker and returns its prediction
    function; without one a small word-list model stands in.
    """
    return tm.pretrained_sentiment(capped_headlines(spark, folder, as_of, days, limit),
                                   make_predict_fn)


def sentiment_by_day(spark, folder, as_of: dt.date = NEWS_AS_OF, days: int = 7, limit: int = 35):
    """Daily label counts and mean signed confidence of each symbol's collected headlines,
    labelled by the classifier trained on the labelled headlines."""
    capped = mdl.materialize(capped_headlines(spark, folder, as_of, days, limit))
    model = tm.train_headline_classifier(table(spark, folder, "headline_labels"))
    return se.sentiment_by_day(tm.classify_headlines(capped, model), capped)


def news_sentiment(spark, folder, as_of: dt.date = NEWS_AS_OF, days: int = 7, limit: int = 35,
                   reports: str | None = None, make_predict_fn=None):
    """Collect → classify → weighted verdict per sentiment member.

    ``make_predict_fn`` loads a pretrained model that labels the headlines instead of the
    classifier trained on the labelled ones.
    Reports: classified headlines, annotated listing, label distribution, failed_fetch_days.
    """
    reports = reports or scratch_path(spark, "news-sentiment")
    if make_predict_fn is None:
        labelled = classify_headlines(spark, folder, as_of, days, limit)
    else:
        labelled = pretrained_headline_sentiment(spark, folder, make_predict_fn, as_of, days, limit)
    classified = _kept(labelled, reports, "classified")
    _kept(se.annotated_headlines(classified), reports, "annotated")
    _kept(se.sentiment_distribution(classified), reports, "distribution")
    failed = ingest.failed_fetch_days(table(spark, folder, "news_fetch_log"))
    _kept(failed, reports, "failed_fetch_days")
    members = uni.list_symbols(table(spark, folder, "universe"), "sentiment")
    return se.sentiment_score(classified, members).select(
        "symbol", "total", "pos", "neg", "neu", "avg_score", "verdict")


# ---------------------------------------------------------------------------------------
# All jobs of a run date


#: What the outlook calls the reasons for which a job skips a symbol.
SKIP_STATUS = {"no_bars": "no_bars", "too_short": "too_short", "null_test_feature": "incomplete"}


def _statuses(spark: SparkSession, members: DataFrame, predictions: DataFrame,
              reports: str) -> DataFrame:
    """(symbol, status) of every member of a job's watch list."""
    skipped = spark.read.parquet(f"{reports}/skipped_symbols")
    names = F.create_map(*[F.lit(x) for pair in SKIP_STATUS.items() for x in pair])
    reasons = skipped.select("symbol", names[F.col("reason")].alias("status"))
    done = predictions.select("symbol", F.lit("predicted").alias("status"))
    return members.join(reasons.unionByName(done), "symbol")


def last_closes(spark: SparkSession, folder: str, stocks: DataFrame, as_of: dt.date,
                recent: int = 30) -> DataFrame:
    """Each stock's last clean close dated up to ``as_of``; stocks without one are left out.

    Most stocks traded in the ``recent`` days before. Only the others' older bars are cleaned.
    """
    def closes(symbols, first, last):
        return pan.date_window(bars(spark, folder, symbols), first, last).groupBy("symbol").agg(
            F.max_by("close", "timestamp").alias("close"))

    start = as_of - dt.timedelta(days=recent)
    found = mdl.materialize(closes(stocks, start, as_of))
    others = mdl.materialize(stocks.join(found, "symbol", "left_anti"))
    return found.unionByName(closes(F.broadcast(others), None, start - dt.timedelta(days=1)))


def stock_outlook(spark, folder, as_of: dt.date = JOB_AS_OF, reports: str | None = None,
                  make_predict_fn=None):
    """The whole run of a date: each listed stock's predicted return, predicted direction and
    news verdict, or why a prediction is missing.

    Runs the return, direction and news jobs for ``as_of``. Their reports go to the folders
    ``return``, ``direction`` and ``news`` under ``reports``, the result to ``outlook``.
    """
    reports = reports or scratch_path(spark, "outlook")
    universe = table(spark, folder, "universe")
    returns = return_regression(spark, folder, as_of, reports=f"{reports}/return")
    directions = direction_classification(spark, folder, as_of, reports=f"{reports}/direction")
    verdicts = news_sentiment(spark, folder, as_of, reports=f"{reports}/news",
                              make_predict_fn=make_predict_fn)

    stocks = (uni.watch_list_members(universe).select("symbol").distinct()
              .join(uni.stock_symbols(universe), "symbol", "left_semi"))
    closes = last_closes(spark, folder, stocks, as_of)
    return_status = _statuses(spark, _list_members(universe, "regression"), returns,
                              f"{reports}/return").withColumnRenamed("status", "return_status")
    direction_status = _statuses(spark, _list_members(universe, "classification"), directions,
                                 f"{reports}/direction").withColumnRenamed("status", "direction_status")
    tables = [closes, return_status, direction_status,
              returns.select("symbol", F.col("predicted").alias("predicted_return")),
              directions.select("symbol", "probability", F.col("predicted").alias("predicted_direction")),
              verdicts.select("symbol", F.col("total").alias("headlines"), "avg_score", "verdict")]
    outlook = stocks
    for part in tables:
        outlook = outlook.join(part, "symbol", "left")
    outlook = outlook.fillna("not_requested", ["return_status", "direction_status"]).select(
        "symbol", "close", "return_status", "predicted_return", "direction_status", "probability",
        "predicted_direction", "headlines", "avg_score", "verdict")
    return _kept(outlook, reports, "outlook")
