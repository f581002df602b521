"""Language of a text by the nearest of several centroids per language.

Texts become TF-IDF vectors of hashed byte trigrams, scaled to length one. Spherical k-means
splits each language's training texts into clusters, so one language may hold several styles.
A text takes the language of the centroid with the largest cosine.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.scratch import bounded_piece, stored
from panelcast.llm.words import LOWER, text_buffer

BUCKETS = 4096
#: Bytes as trigrams see them: A-Z lower-cased, everything that is no letter as a space.
FOLDED = np.where((LOWER >= 0x61) & (LOWER <= 0x7A) | (LOWER >= 0x80), LOWER, 0x20).astype(np.uint32)
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")
_ROWS = 128
_TEXT_BYTES = 4 << 20


class LanguageModel(NamedTuple):
    """Centroids with the language of each, and the weight of every trigram bucket."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray


def trigram_counts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Row by bucket: how often trigrams with a letter in the middle occur, none across rows."""
    counts = np.zeros((len(bounds) - 1, BUCKETS), dtype=np.float32)
    for row, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
        for low in range(start, end, _TEXT_BYTES):
            text = FOLDED[data[low : min(end, low + _TEXT_BYTES + 2)]]
            codes = (text[:-2] * 40503 + text[1:-1] * 10007 + text[2:] * 1237) >> 3
            counts[row] += np.bincount(codes[text[1:-1] != 0x20] % BUCKETS, minlength=BUCKETS)
    return counts


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def train_languages(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 400,
    clusters: int = 3,
    piece_chars: int = 1 << 15,
) -> LanguageModel:
    """Fit centroids on at most ``per_language`` different texts of every language.

    A text longer than ``piece_chars`` is learned from in part. The sample is the same on every
    run. Each language is clustered in a task of its own; only centroids reach the driver. Rows
    with a NULL language or no text are left out. Without any row the model knows no language.
    """
    lang, text = F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    usable = docs.select(lang, text).where("lang IS NOT NULL AND text != ''").withColumn("hash", F.xxhash64("text"))
    # Hashes are ranked first, so that only the texts of the sample leave their partition.
    in_language = Window.partitionBy("lang").orderBy("hash")
    picked = usable.select("lang", "hash").distinct().withColumn("rank", F.row_number().over(in_language))
    picked = stored(picked.where(F.col("rank") <= per_language).drop("rank"), "language-hashes")
    pieces = usable.join(picked, ["lang", "hash"]).groupBy("lang", "hash")
    sample = stored(pieces.agg(F.first(bounded_piece(F.col("text"), piece_chars)).alias("text")), "language-sample")

    def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for low in range(0, batch.num_rows, _ROWS):
                seen[:-1] += (trigram_counts(*text_buffer(batch.column(0).slice(low, _ROWS))) > 0).sum(axis=0)
            seen[-1] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(seen)], ["bucket", "n"])

    totals = sample.select("text").mapInArrow(count_texts, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n"))
    seen = np.zeros(BUCKETS + 1)
    for bucket, n in totals.collect():
        seen[bucket] = n
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])).astype(np.float32) + np.float32(0.1)

    def centres(texts: pa.Table) -> pa.Table:
        texts = texts.sort_by("hash")
        own = _clusters(_unit(np.log1p(trigram_counts(*text_buffer(texts["text"]))) * idf), clusters)
        return pa.table({"lang": texts["lang"][: len(own)], "centre": [row.astype(np.float32).tobytes() for row in own]})

    found = sorted(sample.groupBy("lang").applyInArrow(centres, "lang string, centre binary").collect())
    centroids = np.frombuffer(b"".join(row.centre for row in found), np.float32).reshape(-1, BUCKETS)
    return LanguageModel([row.lang for row in found], centroids, idf)


def _clusters(vectors: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means from evenly spaced rows; empty clusters go."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(k, len(vectors))).astype(int)]
    for _ in range(10):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = _unit(np.stack([vectors[nearest == c].sum(axis=0) for c in np.unique(nearest)]))
    return centres


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", min_cosine: float = 0.08
) -> DataFrame:
    """Add lang_pred and score, the cosine to the nearest centroid between 0 and 1.

    A NULL text, one without a letter, and one farther from every centroid than ``min_cosine``
    get ``und``; without a letter the score is 0. By default texts are rejected that share next to
    no trigrams with any language learned. Columns of these names are replaced.
    """

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for low in range(0, len(texts), _ROWS):
            part = texts.slice(low, _ROWS)
            vectors = _unit(np.log1p(trigram_counts(*text_buffer(part))) * model.idf)
            cosines = vectors @ model.centroids.T if model.languages else np.zeros((len(part), 1))
            best = cosines.argmax(axis=1)
            for text, k, score in zip(part, best, cosines.max(axis=1)):
                known = bool(model.languages) and _LETTER.search(text.as_py() or "") is not None
                scores.append(min(1.0, max(0.0, float(score))) if known else 0.0)
                langs.append(model.languages[k] if known and scores[-1] >= min_cosine else UNKNOWN)
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"]
        )

    found = docs.withColumn("lang_pred", predict(F.col(text_col)))
    return found.withColumns({"lang_pred": F.col("lang_pred.lang"), "score": F.col("lang_pred.score")})
