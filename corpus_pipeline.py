"""From raw documents to a training mix: five stages, each written before the next reads it.

Low-quality texts go first, then repeated runs of lines, near duplicates and documents that
hold benchmark passages; what is left is mixed to target weights. Every stage works on all
documents that its predecessor kept. Rows with a NULL text have no words: they count as empty texts,
which the mix leaves out. An empty table stays empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import queries
from panelcast.llm.decontaminate import find_benchmark_text
from panelcast.llm.lines import remove_repeated_lines
from panelcast.llm.mixing import mix_sources
from panelcast.llm.near_duplicates import near_duplicate_components
from panelcast.llm.quality import score_quality
from panelcast.llm.scratch import stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network accepts."""
    scored = score_quality(docs, queries.quality_model(spark, sf_dir), score_col="_quality")
    return scored.where(F.col("_quality") >= queries.MIN_QUALITY).drop("_quality")


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without runs of lines seen before; one that has nothing else goes."""
    kept = remove_repeated_lines(docs).where("n_removed = 0 or text != ''")
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates."""
    copies = near_duplicate_components(docs).where("component_id < doc_id").select("doc_id").distinct()
    return _without(docs, copies, "copies")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no ten-word passage with a benchmark item."""
    found = find_benchmark_text(docs, queries.read(spark, sf_dir, "benchmark"))
    return _without(docs, found.where("n_hit > 0").select("doc_id"), "contaminated")


def _without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """Documents whose id is not in ``ids``. These are stored first: knowing their size, Spark sends
    a short list to the documents instead of moving every text to meet it."""
    return docs.join(stored(ids, name), "doc_id", "left_anti").select(docs.columns)


def target_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A mix of the documents by target weights, with the epoch that each row belongs to."""
    return mix_sources(docs, queries.mix_levels(), queries.MIX_WEIGHTS, epochs=queries.MIX_EPOCHS)


STAGES = [
    ("quality", good_quality),
    ("line_dedup", new_lines),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("mixing", target_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is stored for the next stage."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def stage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents and words that reach each stage and that it removes, by language and source.

    A stage is listed for every pair of these in the documents, also where it removes nothing.
    Words cut from a document that stays count as removed; further epochs of a document do not
    count.
    """
    docs = queries.read(spark, sf_dir, "documents")
    volumes = [_volume(docs, 0)]
    for number, (name, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, sf_dir)
        if number < len(STAGES):  # nothing but the count reads what the last stage leaves
            docs = stored(docs, name)
        volumes.append(_volume(docs.where("epoch = 1") if "epoch" in docs.columns else docs, number))

    def after(column: str, number: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("after") == number, F.col(column))), F.lit(0))

    steps = range(len(volumes))
    totals = reduce(DataFrame.unionAll, volumes).groupBy("lang", "source").agg(
        F.array(*[F.struct(after("documents", k).alias("documents"), after("words", k).alias("words")) for k in steps]).alias("left")
    )
    rows = [
        F.struct(
            F.lit(number).alias("stage_no"),
            F.lit(name).alias("stage"),
            F.col("left")[number - 1]["documents"].alias("documents_in"),
            F.col("left")[number - 1]["words"].alias("words_in"),
            (F.col("left")[number - 1]["documents"] - F.col("left")[number]["documents"]).alias("documents_removed"),
            (F.col("left")[number - 1]["words"] - F.col("left")[number]["words"]).alias("words_removed"),
        )
        for number, (name, _) in enumerate(STAGES, 1)
    ]
    report = totals.select("lang", "source", F.inline(F.array(*rows)))
    return report.select(
        "stage_no", "stage", "lang", "source", "documents_in", "words_in", "documents_removed", "words_removed"
    )


def _volume(docs: DataFrame, after: int) -> DataFrame:
    """Documents and words by language and source; ``after`` is the number of the last stage."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"(?U)\S+")), F.lit(0))
    return docs.groupBy("lang", "source").agg(
        F.lit(after).alias("after"), F.count("*").alias("documents"), F.sum(words).alias("words")
    )
