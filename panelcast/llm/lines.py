"""Removal of runs of lines that occurred before, in this document or an earlier one.

Lines are hashed, and of every window of consecutive lines the smallest hash is its fingerprint
(winnowing): two texts that share a window share its fingerprint. Only lines that are the
fingerprint of a window are kept, by position. A fingerprint that occurs only once rules out
every window around it. Around the others the windows are grouped by a hash of their content, so
the work grows with the repeated lines and not with the pairs among them. A longer repeated run
is the union of its windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.scratch import stored


def remove_repeated_lines(
    docs: DataFrame, size: int = 3, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Delete every run of lines that also starts earlier, if it has ``size`` lines or ``min_words`` words.

    Earlier means in a row with a smaller id, or at a smaller position of the same id. Lines end
    at ``\\n`` and blank ones count; words are runs of anything but white space. Copies of whole
    texts of fewer than ``size`` lines go too, however short. Returns the input with the text
    replaced, empty where every line went, and adds n_lines and n_removed, replacing columns of
    those names. A NULL text stays NULL with no lines; a NULL id comes before all others. Rows
    that share an id count as one document.
    """
    key = [F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row")]
    lines = F.transform(
        F.split(text_col, "\n"),
        lambda line: F.struct(F.xxhash64(line).alias("hash"), F.regexp_count(line, F.lit(r"\S+")).alias("words")),
    )
    hashed = docs.where(F.col(text_col).isNotNull()).select(*key, lines.alias("lines"))
    hashed = hashed.select("id", "row", F.col("lines.hash").alias("hashes"), F.col("lines.words").alias("words"))
    minima = hashed.select("id", "row", F.explode(_minima(size, min_words)).alias("minimum"))
    minima = stored(minima.select("id", "row", "minimum.*").where(F.size("windows") > 0), "lines")
    repeated = minima.groupBy("fingerprint").agg(F.count("*").alias("n")).where("n > 1")
    around = minima.join(repeated.select("fingerprint"), "fingerprint", "left_semi")
    matches = around.select("id", "row", F.explode("windows").alias("window")).select("id", "row", "window.*")
    first = matches.groupBy("high", "low").agg(F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("n"))
    later = matches.join(first.where("n > 1").drop("n"), ["high", "low"]).where(F.struct("id", "start") > F.col("first"))
    runs = later.groupBy("id", "row").agg(F.collect_set(F.struct("start", "length")).alias("runs"))
    return _without_lines(docs, runs, id_col, text_col)


def _minima(size: int, min_words: int) -> Column:
    """For each of the ``hashes``: itself as fingerprint, and the windows of which it is the smallest.

    Windows have ``size`` lines, or fewer if these are the whole text or have ``min_words``. Each
    has its start, its length and a 96-bit hash of its content.
    """
    n_lines = F.size("hashes")

    def minimum(own: Column, index: Column) -> Column:
        spans = F.array(
            *(
                F.struct((index + 1 - back).alias("start"), F.lit(length).alias("length"))
                for length in range(1, size + 1)
                for back in range(length)
            )
        )
        inside = F.filter(spans, lambda w: (w["start"] >= 1) & (w["start"] + w["length"] <= n_lines + 1))
        chosen = F.filter(inside, lambda w: (F.array_min(_under("hashes", w)) == own) & long_enough(w))
        return F.struct(own.alias("fingerprint"), F.transform(chosen, window).alias("windows"))

    def long_enough(w: Column) -> Column:
        n_words = F.aggregate(_under("words", w), F.lit(0), lambda total, n: total + n)
        return (w["length"] == F.least(n_lines, F.lit(size))) | (n_words >= min_words)

    def window(w: Column) -> Column:
        content = _under("hashes", w)
        return F.struct(w["start"], w["length"], F.xxhash64(content).alias("high"), F.hash(content).alias("low"))

    return F.transform("hashes", minimum)


def _under(column: str, window: Column) -> Column:
    return F.slice(column, window["start"], window["length"])


def _without_lines(docs: DataFrame, runs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Delete the lines under the ``runs`` of each row."""
    names = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    own = docs.select(F.struct(*(docs[c] for c in names)).alias("doc"))
    own = own.withColumn("key", F.xxhash64(F.col("doc").getField(id_col), F.col("doc").getField(text_col)))
    joined = own.join(
        runs, own["key"].eqNullSafe(runs["row"]) & F.col("doc").getField(id_col).eqNullSafe(runs["id"]), "left"
    )
    text = F.col("doc").getField(text_col)
    lines = F.split(text, "\n")
    covered = F.flatten(F.transform("runs", lambda r: F.sequence(r["start"], r["start"] + r["length"] - 1)))
    kept = F.array_except(F.sequence(F.lit(1), F.size(lines)), covered)
    shorter = F.array_join(F.transform(kept, lambda k: F.element_at(lines, k)), "\n")
    n_lines = F.when(text.isNull(), 0).otherwise(F.size(lines))
    return joined.select(
        *(
            (F.when(F.col("runs").isNull(), text).otherwise(shorter) if c == text_col else F.col("doc").getField(c)).alias(c)
            for c in names
        ),
        n_lines.cast("bigint").alias("n_lines"),
        F.when(F.col("runs").isNull(), 0).otherwise(n_lines - F.size(kept)).cast("bigint").alias("n_removed"),
    )
