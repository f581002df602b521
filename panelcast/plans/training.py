"""Queries preparing model training: split, scaler, class weights and actual outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import evaluation as ev
from panelcast.operators import features as feat
from panelcast.operators import split as sp
from panelcast.plans.bars import BENCH_CTES, PANEL_CTES, TAIL_CTES
from panelcast.plans.common import CLEAN_BARS_CTES, UNIVERSE_CTES, with_ctes
from panelcast.plans.features import (CLASSIFICATION_FEATURES_CTES, REGRESSION_FEATURES_CTES,
                                      feature_panel, list_panel_cte)

DAYS = 250


def regression_split(spark: SparkSession, folder: str, days: int = DAYS) -> DataFrame:
    """Regression feature rows with row_idx and split."""
    return sp.time_split(feat.features_regression(feature_panel(spark, folder, "regression")),
                         days)


def classification_split(spark: SparkSession, folder: str, days: int = DAYS) -> DataFrame:
    return sp.time_split(
        feat.features_classification(feature_panel(spark, folder, "classification")), days)


def time_split(spark, folder):
    """Split label per regression feature row: train, test, unused or too_short."""
    return regression_split(spark, folder).select("symbol", "timestamp", "row_idx", "split")


SPLIT_CTE = """split_rows AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY timestamp) - 1 AS INTEGER)
              AS row_idx,
         count(*) OVER (PARTITION BY symbol) AS n_rows
  FROM {src})"""

SPLIT_LABEL = """CASE WHEN n_rows <= 250 THEN 'too_short' WHEN row_idx < 250 THEN 'train'
            WHEN row_idx = 250 THEN 'test' ELSE 'unused' END"""

TIME_SPLIT_SQL = with_ctes(*REGRESSION_FEATURES_CTES,
                           SPLIT_CTE.format(src="features_regression"),
                           f"SELECT symbol, timestamp, row_idx, {SPLIT_LABEL} AS split "
                           "FROM split_rows", recursive=True)


def scaler_stats(spark, folder):
    """Per-symbol training mean, population std and scale of each of the 37 features."""
    return sp.scaler_stats(regression_split(spark, folder))


def _long_train_sql() -> str:
    parts = [f"""SELECT symbol, timestamp, '{f}' AS feature, "{f}" AS value, split
  FROM labelled""" for f in feat.FEATURES]
    return "long_rows AS (\n" + "\n  UNION ALL ".join(parts) + ")"


_LABELLED = f"labelled AS (SELECT *, {SPLIT_LABEL} AS split FROM split_rows)"
_STATS = """stats AS (
  SELECT symbol, feature, avg(value) AS mean, stddev_pop(value) AS std_pop,
         CASE WHEN stddev_pop(value) = 0 THEN 1.0 ELSE stddev_pop(value) END AS scale
  FROM long_rows WHERE split = 'train' GROUP BY symbol, feature)"""

SCALER_STATS_SQL = with_ctes(*REGRESSION_FEATURES_CTES,
                             SPLIT_CTE.format(src="features_regression"), _LABELLED,
                             _long_train_sql(), _STATS, "SELECT * FROM stats", recursive=True)


def scaled_features(spark, folder):
    """Raw and standardised value of every feature on train and test rows."""
    return sp.scaled_features(regression_split(spark, folder))


SCALED_FEATURES_SQL = with_ctes(*REGRESSION_FEATURES_CTES,
                                SPLIT_CTE.format(src="features_regression"), _LABELLED,
                                _long_train_sql(), _STATS, """
SELECT l.symbol, l.timestamp, l.split, l.feature, l.value, (l.value - s.mean) / s.scale AS scaled
FROM long_rows l JOIN stats s USING (symbol, feature) WHERE l.split IN ('train', 'test')""",
                                recursive=True)


def class_weights(spark, folder):
    """Balanced class weights per symbol from the classification training rows."""
    return sp.class_weights(classification_split(spark, folder))


CLASS_WEIGHTS_SQL = with_ctes(*CLASSIFICATION_FEATURES_CTES,
                              SPLIT_CTE.format(src="features_classification"), _LABELLED, """
c AS (SELECT symbol, target AS class, count(*) AS rows FROM labelled
      WHERE split = 'train' AND target IS NOT NULL GROUP BY symbol, target)""", """
SELECT symbol, CAST(class AS INTEGER) AS class, rows,
       sum(rows) OVER (PARTITION BY symbol) / (count(*) OVER (PARTITION BY symbol) * rows)
         AS weight
FROM c""", recursive=True)


def last_return(spark, folder):
    """Latest one-day close return per regression symbol over its feature panel rows."""
    return ev.last_return(feature_panel(spark, folder, "regression"))


def _last_return_ctes(watch_list: str) -> list[str]:
    return [*CLEAN_BARS_CTES, *UNIVERSE_CTES, *TAIL_CTES, *BENCH_CTES, *PANEL_CTES,
            list_panel_cte(watch_list), """
lr AS (SELECT symbol, timestamp,
              close / nullif(lag(close) OVER w, 0) - 1 AS last_return,
              lead(timestamp) OVER w IS NULL AS is_last
       FROM list_panel WINDOW w AS (PARTITION BY symbol ORDER BY timestamp))"""]


LAST_RETURN_SQL = with_ctes(*_last_return_ctes("regression"),
                            "SELECT symbol, timestamp, last_return FROM lr WHERE is_last")


def last_direction(spark, folder):
    """Latest up (1, including flat) or down (0) day per classification symbol."""
    return ev.last_direction(feature_panel(spark, folder, "classification"))


LAST_DIRECTION_SQL = with_ctes(*_last_return_ctes("classification"), """
SELECT symbol, timestamp,
       CAST(CASE WHEN last_return < 0 THEN 0 WHEN last_return >= 0 THEN 1 END AS INTEGER) AS actual
FROM lr WHERE is_last""")
