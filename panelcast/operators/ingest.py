"""Cleaning of landed bar deliveries, news fetches and the news fetch log.

Bars: a bar is keyed by (symbol, timestamp). Exact repeats of a delivery count once; the
delivery with the greatest ``received_at`` decides the bar, and it must be unambiguous
and valid, otherwise the bar is quarantined with a reason.

Plan shape: exact repeats are collapsed by a map-side partial aggregation, then the
distinct deliveries are hash-partitioned once by symbol; every per-bar window and every
later per-symbol window (tails, features) runs inside those partitions. A symbol holds
at most one bar per trading day, so no partition grows beyond its calendar.

News: an item is keyed by ``news_id``; the fetch with the greatest ``fetched_at`` is
current. ``row_number() = 1`` per id is planned as a partial ``WindowGroupLimit`` before
the shuffle, so only one candidate per id and input partition crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import norm_symbol, trim_ws

BAR_KEY = ["symbol", "timestamp"]
BAR_COLUMNS = ["symbol", "timestamp", "open", "high", "low", "close", "volume",
               "trade_count", "vwap", "feed", "received_at"]
REQUIRED_BAR_FIELDS = ["open", "high", "low", "close", "volume", "vwap"]
PRICE_FIELDS = ["open", "high", "low", "close"]

NEWS_COLUMNS = ["news_id", "symbol", "published_at", "news_date", "fetched_at", "source",
                "category", "headline", "summary", "url"]


def normalize_bars(raw: DataFrame) -> DataFrame:
    """Raw deliveries with the symbol trimmed and upper-cased."""
    return raw.select(*[norm_symbol("symbol").alias("symbol") if c == "symbol" else F.col(c)
                        for c in BAR_COLUMNS])


def bar_invalid_reason() -> F.Column:
    """First failing rule of a single latest delivery, NULL when the bar is valid."""
    null_field = None
    for c in REQUIRED_BAR_FIELDS:
        cond = F.col(c).isNull()
        null_field = cond if null_field is None else (null_field | cond)
    nonpositive = None
    for c in PRICE_FIELDS:
        cond = F.col(c) <= 0
        nonpositive = cond if nonpositive is None else (nonpositive | cond)
    return (F.when(null_field, F.lit("null_field"))
            .when(nonpositive, F.lit("nonpositive_price"))
            .when(F.col("high") < F.col("low"), F.lit("high_below_low")))


def distinct_bar_deliveries(raw: DataFrame) -> DataFrame:
    """Distinct normalised deliveries, hash-partitioned by symbol.

    Exact repeats are removed first: the de-duplication aggregates map-side, so even a
    very large group of copies collapses before it crosses the network. The result is
    then partitioned by symbol, which satisfies the per-bar windows here and every
    per-symbol window of the feature jobs, so no later operator shuffles the bars again.
    """
    return normalize_bars(raw).dropDuplicates().repartition("symbol")


def latest_bar_deliveries(raw: DataFrame) -> DataFrame:
    """Distinct deliveries at each bar's greatest ``received_at``.

    Adds ``deliveries`` (distinct rows delivered for the bar), ``n_latest`` (distinct rows
    sharing the latest time; more than one makes the bar ambiguous) and ``reason``.
    """
    key = Window.partitionBy(*BAR_KEY)
    d = (distinct_bar_deliveries(raw)
         .withColumn("deliveries", F.count(F.lit(1)).over(key))
         .withColumn("_last", F.max("received_at").over(key)))
    latest = d.where(F.col("received_at") == F.col("_last")).drop("_last")
    latest = latest.withColumn("n_latest", F.count(F.lit(1)).over(key))
    return latest.withColumn(
        "reason",
        F.when(F.col("n_latest") > 1, F.lit("ambiguous_latest")).otherwise(bar_invalid_reason()))


def clean_bars(raw: DataFrame) -> DataFrame:
    """One valid bar per (symbol, timestamp): the clean bar table every job reads."""
    return (latest_bar_deliveries(raw)
            .where(F.col("reason").isNull())
            .select(*BAR_COLUMNS))


def bar_quarantine(raw: DataFrame) -> DataFrame:
    """Bars whose latest delivery is ambiguous or invalid, with the first failing reason."""
    rejected = latest_bar_deliveries(raw).where(F.col("reason").isNotNull())
    # An ambiguous bar has several latest rows with equal key, time, count and reason.
    return (rejected.select(*BAR_KEY, "received_at", "reason",
                            F.col("deliveries").cast("bigint").alias("deliveries"))
            .dropDuplicates(BAR_KEY))


def bar_restatements(raw: DataFrame) -> DataFrame:
    """Bars delivered with at least two distinct rows: first and final close.

    A close is only reported when one distinct row holds the least (or greatest)
    ``received_at``; a tie leaves it NULL.
    """
    key = Window.partitionBy(*BAR_KEY)
    d = (distinct_bar_deliveries(raw)
         .withColumn("_first", F.min("received_at").over(key))
         .withColumn("_last", F.max("received_at").over(key)))
    is_first = F.col("received_at") == F.col("_first")
    is_last = F.col("received_at") == F.col("_last")
    agg = d.groupBy(*BAR_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count_if(is_first).alias("_n_first"),
        F.count_if(is_last).alias("_n_last"),
        F.max(F.when(is_first, F.col("close"))).alias("_first_close"),
        F.max(F.when(is_last, F.col("close"))).alias("_last_close"),
    ).where(F.col("versions") >= 2)
    first_close = F.when(F.col("_n_first") == 1, F.col("_first_close"))
    last_close = F.when(F.col("_n_last") == 1, F.col("_last_close"))
    return agg.select(
        *BAR_KEY, F.col("versions").cast("bigint").alias("versions"),
        "first_received_at", "last_received_at",
        first_close.alias("first_close"), last_close.alias("last_close"),
        (last_close - first_close).alias("close_change"))


# ---------------------------------------------------------------------------------------
# News


def current_news(raw: DataFrame) -> DataFrame:
    """The current (latest ``fetched_at``) row of every news id, symbol normalised.

    Rows equal in (news_id, fetched_at) are copies of one fetch, so the latest fetch is
    unique per id.
    """
    w = Window.partitionBy("news_id").orderBy(F.col("fetched_at").desc())
    latest = (raw.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1).drop("_rn"))
    return latest.select(
        "news_id", norm_symbol("symbol").alias("symbol"), "published_at",
        F.to_date("published_at").alias("news_date"), "fetched_at", "source", "category",
        "headline", "summary", "url")


def news_headline_problem() -> F.Column:
    """Why a current headline is unusable, NULL when it is usable."""
    return (F.when(F.col("headline").isNull(), F.lit("missing_headline"))
            .when(trim_ws("headline") == "", F.lit("blank_headline")))


def clean_news(raw: DataFrame) -> DataFrame:
    """One current item per news id whose headline is present and not blank."""
    cur = current_news(raw)
    return cur.where(news_headline_problem().isNull()).select(*NEWS_COLUMNS)


def news_quarantine(raw: DataFrame) -> DataFrame:
    """News ids whose current headline is missing or blank."""
    cur = current_news(raw).withColumn("reason", news_headline_problem())
    return cur.where(F.col("reason").isNotNull()).select("news_id", "symbol", "fetched_at",
                                                          "reason")


def news_fetch_outcomes(log: DataFrame) -> DataFrame:
    """Final outcome of the news requests per symbol and requested day.

    One aggregation: the final attempt is the greatest (requested_at, log_id) pair and the
    latest successful one the greatest pair among status 200 rows; ``max_by`` on a packed
    struct keeps both in one pass with map-side partial aggregation.
    """
    order_key = F.struct("requested_at", "log_id")
    ok = F.col("status") == 200
    return (log.withColumn("symbol", norm_symbol("symbol"))
            .groupBy("symbol", "request_date")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.max_by("status", order_key).alias("final_status"),
                 F.max(ok).alias("succeeded"),
                 F.max_by(F.when(ok, F.col("item_count")),
                          F.when(ok, order_key)).alias("items"))
            .select("symbol", "request_date", F.col("attempts").cast("bigint"),
                    F.col("final_status").cast("int"), F.col("succeeded").cast("boolean"),
                    F.col("items").cast("int")))


def failed_fetch_days(log: DataFrame) -> DataFrame:
    """Requested days without any successful fetch, for the news job's report."""
    return news_fetch_outcomes(log).where(~F.col("succeeded"))
