"""State tables of bars and news with exact merges that can be repeated after a stop.

Bar state (by ``bar_date``): for every (symbol, timestamp) the distinct delivered rows at the
greatest ``received_at`` with the reason the bar is rejected (NULL when valid). A bar never
changes day, so a merge writes exactly the days its updates touch. The clean bar table is the
state's valid rows.

News state (by ``news_date``): the current row of every news id with the reason it is
quarantined (NULL when usable). A re-fetch may move an item to another day; the day it leaves
then keeps a ``superseded`` marker row, so that this day is written anew even if it has no
other item. An index beside the state, cut by ranges of ids, tells the day of every item, so a
merge reads the ranges of the ids it brings and the days they are on, however long the history.
Vendors number items in order, so these are few.

A merge combines the touched days with the updates and writes them as a new version (see
``panelcast.sources.versions``). Applying the same updates twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators import ingest
from panelcast.sources.schemas import SCHEMAS
from panelcast.sources.versions import on_days, read_days, write_days

BAR_STATE_COLUMNS = [*ingest.BAR_COLUMNS, "reason", "bar_date"]
NEWS_STATE_COLUMNS = [*ingest.NEWS_COLUMNS, "reason"]
SUPERSEDED = "superseded"
INDEX_COLUMNS = ["news_id", "news_date", "fetched_at", "came_from", "id_range"]
#: News ids in one range of the index.
RANGE_IDS = 100_000


def _dates(df: DataFrame, col: str) -> list:
    """Distinct partition values touched by a merge (bounded by the calendar)."""
    return [r[0] for r in df.select(col).distinct().collect()]


# ---------------------------------------------------------------------------------------
# Bars


def bar_state(deliveries: DataFrame) -> DataFrame:
    """State rows for a set of raw or normalised deliveries."""
    latest = ingest.latest_bar_deliveries(deliveries)
    return latest.withColumn("bar_date", F.to_date("timestamp")).select(*BAR_STATE_COLUMNS)


def read_bar_state(spark: SparkSession, path: str) -> DataFrame:
    """The bar state at ``path``; no rows before the first merge."""
    state = read_days(spark, path, "bar_date")
    return bar_state(spark.createDataFrame([], SCHEMAS["daily_bars"])) if state is None else state


def merge_bar_deliveries(spark: SparkSession, updates: DataFrame, path: str) -> list:
    """Merge new deliveries into the bar state at ``path``; returns the touched days."""
    upd = ingest.normalize_bars(updates)
    days = _dates(upd.select(F.to_date("timestamp").alias("d")), "d")
    if days:
        old = read_bar_state(spark, path).where(on_days("bar_date", days)).select(*ingest.BAR_COLUMNS)
        write_days(bar_state(old.unionByName(upd)), path, "bar_date")
    return days


def read_clean_bars(spark: SparkSession, path: str, days: list | None = None) -> DataFrame:
    """The clean bar table kept in the bar state at ``path``, or only some days of it."""
    state = read_bar_state(spark, path)
    if days is not None:
        state = state.where(on_days("bar_date", days))
    return state.where(F.col("reason").isNull()).select(*ingest.BAR_COLUMNS)


def read_bar_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return (read_bar_state(spark, path).where(F.col("reason").isNotNull())
            .select(*ingest.BAR_KEY, "received_at", "reason").dropDuplicates(ingest.BAR_KEY))


# ---------------------------------------------------------------------------------------
# News


def news_state(raw: DataFrame) -> DataFrame:
    cur = ingest.current_news(raw)
    return cur.withColumn("reason", ingest.news_headline_problem()).select(*NEWS_STATE_COLUMNS)


def read_news_state(spark: SparkSession, path: str) -> DataFrame:
    """The news state at ``path``; no rows before the first merge."""
    state = read_days(spark, path, "news_date")
    return news_state(spark.createDataFrame([], SCHEMAS["news_items"])) if state is None else state


def _index_rows(news: DataFrame) -> DataFrame:
    """Day and fetch of every item's current row, and the day that its last edit moved it from."""
    return news.select("news_id", "news_date", "fetched_at", F.lit(None).cast("date").alias("came_from"),
                       F.floor(F.col("news_id") / RANGE_IDS).alias("id_range"))


def _updated_index(known: DataFrame, brought: DataFrame) -> DataFrame:
    """``known`` with the items that ``brought`` adds or replaces."""
    old, new = known.alias("old"), brought.alias("new")
    both = old.join(new, F.col("old.news_id").eqNullSafe(F.col("new.news_id")), "full")
    newer = F.col("old.fetched_at").isNull() | (F.col("new.fetched_at") > F.col("old.fetched_at"))
    replaced = F.struct("new.news_id", "new.news_date", "new.fetched_at", F.col("old.news_date").alias("came_from"),
                        "new.id_range")
    return both.select(F.when(newer, replaced).otherwise(F.struct("old.*")).alias("row")).select("row.*")


def merge_news_items(spark: SparkSession, updates: DataFrame, path: str) -> list:
    """Merge fetched items into the news state at ``path``; returns the touched days.

    The state is written before its index. If the merge stops in between, the index still names
    the days that the items came from, so the same merge can be run again. It also returns the
    same days when it is repeated, for tables that are derived from them.
    """
    upd = news_state(updates)
    brought = _index_rows(upd)
    ranges = _dates(brought, "id_range")
    if not ranges:
        return []
    state, index = read_news_state(spark, path), read_days(spark, f"{path}/ids", "id_range")
    if index is None:  # A state written before it had an index gets one from its rows.
        known = _index_rows(state.where(F.coalesce("reason", F.lit("")) != SUPERSEDED))
    else:
        known = index.where(on_days("id_range", ranges)).select(*INDEX_COLUMNS)
    met = known.join(brought.select("news_id"), "news_id", "left_semi")
    moved_from = met.select("came_from").where("came_from IS NOT NULL").unionAll(met.select("news_date"))
    days = _dates(brought.select("news_date").unionAll(moved_from), "news_date")
    part = state.where(on_days("news_date", days)).select(*NEWS_STATE_COLUMNS)
    part_live = part.where(F.coalesce(F.col("reason"), F.lit("")) != SUPERSEDED)
    marks = part.where(F.col("reason") == SUPERSEDED)
    cand = part_live.unionByName(upd).distinct()
    w = Window.partitionBy("news_id").orderBy(F.col("fetched_at").desc())
    ranked = cand.withColumn("_rn", F.row_number().over(w)).withColumn(
        "_cur_date", F.first("news_date").over(w.rowsBetween(Window.unboundedPreceding,
                                                              Window.unboundedFollowing)))
    current = ranked.where(F.col("_rn") == 1).select(*NEWS_STATE_COLUMNS)
    left_days = (ranked.where((F.col("_rn") > 1) & (F.col("news_date") != F.col("_cur_date")))
                 .select(*[F.col(c) if c != "reason" else F.lit(SUPERSEDED).alias("reason")
                           for c in NEWS_STATE_COLUMNS]))
    superseded = marks.unionByName(left_days).join(current.select("news_id", "news_date"),
                                                   ["news_id", "news_date"], "left_anti")
    merged = current.unionByName(superseded).dropDuplicates(["news_id", "news_date", "reason"])
    write_days(merged, path, "news_date")
    write_days(_updated_index(known, brought), f"{path}/ids", "id_range")
    return days


def read_clean_news(spark: SparkSession, path: str) -> DataFrame:
    return (read_news_state(spark, path).where(F.col("reason").isNull())
            .select(*ingest.NEWS_COLUMNS))


def read_news_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return (read_news_state(spark, path)
            .where(F.col("reason").isin("missing_headline", "blank_headline"))
            .select("news_id", "symbol", "fetched_at", "reason"))
