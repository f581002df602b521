"""Corpus operators as jobs over the tables of a folder, each with its production parameters."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import (
    decontaminate,
    fingerprints,
    languages,
    lines,
    mixing,
    packing,
    quality,
    ranking,
    secrets,
    substrings,
    urls,
)
from panelcast.llm.near_duplicates import near_duplicate_components

#: A text of at least this probability of good quality is kept.
MIN_QUALITY = 0.7
#: Labelled documents of either label that the quality network may learn from.
LABELLED_TEXTS = 1500
#: The longest rule that fits a URL decides on it.
URL_RULES = (
    urls.UrlRule("net/", "block"),
    urls.UrlRule("example.net/en/", "allow"),
    urls.UrlRule("example.com/de/", "block"),
    urls.UrlRule("org/fr/", "allow"),
)
#: Weights of branches among their siblings: three fifths web, English and German preferred.
MIX_WEIGHTS = {
    ("web",): 0.6,
    ("curated",): 0.4,
    ("web", "en"): 0.5,
    ("web", "de"): 0.2,
    ("web", "fr"): 0.15,
    ("web", "es"): 0.15,
    ("curated", "en"): 0.4,
    ("curated", "de"): 0.2,
    ("curated", "fr"): 0.2,
    ("curated", "es"): 0.2,
}
MIX_EPOCHS = 2


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fold(id_col: str, n: int) -> Column:
    """Fold of a row, from the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string")) % n


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Words left of every document without passages of 13 words that an earlier document has."""
    kept = substrings.remove_repeated_passages(read(spark, folder, "documents"), size=13)
    return kept.select("doc_id", "n_words", "n_removed", sha256(F.col("kept_text")).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, held against an edited version and the next document.

    The edited version has its last quarter replaced by the beginning of the next document.
    """
    texts = fingerprints.with_next_text(read(spark, folder, "documents"))
    n_chars = F.length("text").cast("bigint")
    tail = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), (n_chars - tail).cast("int")), F.substr("next_text", F.lit(1), tail))
    versions = texts.withColumns({"n_chars": n_chars, "edited": edited}).withColumnRenamed("next_text", "next")
    compared = fingerprints.fingerprint_versions(versions, others=("edited", "next"))
    digest = sha256(F.col("edited")).alias("edited_sha256")
    return compared.select(
        "doc_id", "n_chars", digest, "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and which items those are."""
    found = decontaminate.find_benchmark_text(
        read(spark, folder, "documents"), read(spark, folder, "benchmark"), size=10
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        sha256(F.array_join("items", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """The quality network, learned from labelled documents outside the held-out fold."""
    labels = read(spark, folder, "labels").where(fold("doc_id", 4) != 2).select("doc_id", "quality")
    picked = [
        labels.where(F.col("quality") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_TEXTS) for k in (0, 1)
    ]
    # A few thousand ids at most, so only their texts leave the scan.
    sample = F.broadcast(picked[0].unionAll(picked[1]))
    return quality.train_quality(read(spark, folder, "documents").select("doc_id", "text").join(sample, "doc_id"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality of every document, and whether it is kept."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_model(spark, folder))
    return scored.select(
        "doc_id",
        (fold("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the page of each URL may be used, and the rule that says so."""
    judged = urls.judge_urls(read(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without runs of three lines or 50 words that occurred before."""
    kept = lines.remove_repeated_lines(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_removed", "text")


def mix_levels() -> dict[str, Column]:
    """Domain, language and source of a document; sources numbered below 10 are web crawls."""
    number = F.try_to_number(F.regexp_extract("source", r"^src(\d{1,6})$", 1), F.lit("999999"))
    domain = F.when(number < 10, "web").when(number >= 10, "curated").otherwise("other")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a training mix as large as the corpus that follows the target weights."""
    docs = read(spark, folder, "documents")
    mixed = mixing.mix_sources(docs, mix_levels(), MIX_WEIGHTS, epochs=MIX_EPOCHS)
    return mixed.select("doc_id", "lang", "source", "epoch")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind and the spans of all of them."""
    found = secrets.find_secrets(read(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))

    def n(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def spans(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        n("assign"),
        n("access"),
        n("hex"),
        sha256(spans(base)).alias("base_sha256"),
        spans(F.col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by its text alone, learned outside the held-out fold."""
    docs = read(spark, folder, "documents")
    model = languages.train_languages(docs.where(fold("doc_id", 3) != 1))
    # Every text with a letter gets a language, however far it is from all that are known.
    found = languages.identify_languages(docs.select("doc_id", "text"), model, min_cosine=0.0)
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document under links of at least 80 percent shared five-word shingles."""
    return near_duplicate_components(read(spark, folder, "documents"), size=5, percent=80)


def training_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pieces of all documents in full training sequences of up to 2,048 tokens.

    ``tokenizer`` is the path of the tokenizer file, by default ``word_bpe_49k.json`` in the folder
    that the environment variable ``TOKENIZER_DIR`` names. Only the Spark driver reads it.
    """
    path = Path(tokenizer) if tokenizer else Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(read(spark, folder, "documents"), path.read_text(encoding="utf-8"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "context",
        "step_id",
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that answer best to the words of each benchmark item."""
    return ranking.rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"), k=50)
