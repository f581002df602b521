"""Text quality from a small convolutional network over bytes, trained and run with numpy.

A text is cut into overlapping chunks that cover all of it. Learned filters slide over each
chunk's bytes, every filter keeps its strongest response in the chunk (max-pooling), and the
chunks' responses are averaged and maximised over the text before one logistic unit gives the
probability of good quality.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.scratch import bounded_piece
from panelcast.llm.words import text_buffer

CHUNK, STEP = 512, 448
WIDTH, STRIDE = 8, 4
FILTERS = 24
_CHUNKS_AT_ONCE = 256


def _byte_codes() -> np.ndarray:
    """What the filters see of a byte: its character class, and two seeded values of its own."""
    byte = np.arange(256)
    classes = [
        (byte >= 97) & (byte <= 122),
        (byte >= 65) & (byte <= 90),
        (byte >= 48) & (byte <= 57),
        (byte <= 32) & (byte > 0),
        byte >= 128,
        (byte > 32) & (byte < 128) & ~np.char.isalnum(np.array([chr(b) for b in byte])),
    ]
    own = np.random.default_rng(7).normal(0, 0.7, (256, 2)) * (byte > 0)[:, None]
    return np.concatenate([np.stack(classes, axis=1), own], axis=1).astype(np.float32)


CODES = _byte_codes()


class QualityModel(NamedTuple):
    """Filters with their offsets, and the weights of the logistic unit, its last the offset."""

    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray


def _chunks(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every chunk and its row; an empty text has one chunk of padding."""
    n = np.maximum(1, -(-(np.diff(bounds) - (CHUNK - STEP)) // STEP))
    row = np.repeat(np.arange(len(n)), n)
    return bounds[row] + (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)) * STEP, row


def _windows(data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Chunk by position by WIDTH bytes' codes; zeros beyond the end of the text."""
    at = starts[:, None] + np.arange(CHUNK)
    inside = at < bounds[row + 1][:, None]
    codes = CODES[np.where(inside, data[np.minimum(at, max(0, len(data) - 1))] if len(data) else 0, 0)]
    view = np.lib.stride_tricks.sliding_window_view(codes, WIDTH, axis=1)[:, ::STRIDE]
    return np.ascontiguousarray(view.transpose(0, 1, 3, 2)).reshape(len(starts), -1, WIDTH * CODES.shape[1])


def _pool(peaks: np.ndarray, row: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and maximum of the chunks' peaks for each text."""
    first = np.searchsorted(row, np.arange(n_rows))
    fill = np.bincount(row, minlength=n_rows)[:, None]
    return np.add.reduceat(peaks, first, axis=0) / fill, np.maximum.reduceat(peaks, first, axis=0)


def score_texts(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """Probability of good quality for each text; NULL counts as empty."""
    if not len(texts):
        return np.zeros(0)
    data, bounds = text_buffer(texts)
    starts, row = _chunks(data, bounds)
    peaks = np.empty((len(starts), FILTERS), dtype=np.float32)
    for low in range(0, len(starts), _CHUNKS_AT_ONCE):
        part = slice(low, low + _CHUNKS_AT_ONCE)
        windows = _windows(data, bounds, starts[part], row[part])
        peaks[part] = (windows @ model.filters).max(axis=1) + model.offsets
    pooled = np.concatenate(_pool(np.maximum(peaks, 0), row, len(texts)), axis=1)
    return 1 / (1 + np.exp(-(pooled @ model.weights[:-1] + model.weights[-1]).astype(np.float64)))


def train_quality(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "quality",
    sample: int = 2000,
    epochs: int = 10,
    seed: int = 11,
    piece_chars: int = 1 << 15,
) -> QualityModel:
    """Fit the network on at most ``sample`` labelled texts.

    Half of the sample at most comes from each label, so a rare label is still learned; the
    loss weighs both alike. A text longer than ``piece_chars`` is learned from in part, and a
    short piece of every text is learned from as well. The sample and the fit are the same on
    every run. Rows without a label or text are left out; with one label only, or none, every
    text scores the same.
    """
    text, label = F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")
    usable = labelled.select(text, label).where("text != ''").withColumn("hash", F.xxhash64("text"))
    pieces = usable.select(bounded_piece(F.col("text"), piece_chars).alias("text"), "label", "hash")
    tables = [
        pieces.where(F.col("label") == k).orderBy("hash", "text").limit(sample // 2).drop("hash").toArrow()
        for k in (0, 1)
    ]
    rng = np.random.default_rng(seed)
    rows = pa.concat_tables([*tables, *(_cut_short(x, rng) for x in tables)])
    inputs = WIDTH * CODES.shape[1]
    filters = rng.normal(0, inputs**-0.5, (inputs, FILTERS)).astype(np.float32)
    offsets, weights = np.zeros(FILTERS, np.float32), np.zeros(2 * FILTERS + 1, np.float32)
    if not all(map(len, tables)):
        weights[-1] = 4.0 if len(tables[1]) else -4.0 if len(tables[0]) else 0.0
        return QualityModel(filters, offsets, weights)
    labels = rows["label"].to_numpy()
    share = np.where(labels == 1, 0.5 / sum(labels == 1), 0.5 / sum(labels == 0)) * len(labels)
    state = [[np.zeros_like(x), np.zeros_like(x)] for x in (filters, offsets, weights)]
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(labels))
        for low in range(0, len(order), 48):
            pick = order[low : low + 48]
            step += 1
            slopes = _gradients(rows["text"].take(pick), labels[pick], share[pick], filters, offsets, weights)
            for value, slope, (mean, square) in zip((filters, offsets, weights), slopes, state):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                rate = 0.01 * (1 - epoch / epochs)
                value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return QualityModel(filters, offsets, weights)


def _cut_short(rows: pa.Table, rng: np.random.Generator) -> pa.Table:
    """A random piece of 10 to 300 characters of each text, since few labelled texts are short."""
    sizes = np.exp(rng.uniform(np.log(10), np.log(300), len(rows))).astype(int)
    texts = rows["text"].to_pylist()
    starts = [int(rng.integers(0, max(1, len(t) - n))) for t, n in zip(texts, sizes)]
    return rows.set_column(0, "text", pa.array([t[a : a + n] for t, a, n in zip(texts, starts, sizes)], pa.string()))


def _gradients(texts, labels, share, filters, offsets, weights):
    """Slopes of the weighted log loss by filters, offsets and weights over one small batch."""
    data, bounds = text_buffer(texts)
    starts, row = _chunks(data, bounds)
    peaks, best = [], []
    for low in range(0, len(starts), _CHUNKS_AT_ONCE):
        part = slice(low, low + _CHUNKS_AT_ONCE)
        windows = _windows(data, bounds, starts[part], row[part])
        responses = windows @ filters
        at = responses.argmax(axis=1)
        peaks.append(np.take_along_axis(responses, at[:, None], axis=1)[:, 0] + offsets)
        best.append(windows[np.arange(len(at))[:, None], at])
    peaks, best = np.concatenate(peaks), np.concatenate(best)
    live = np.maximum(peaks, 0)
    mean, top = _pool(live, row, len(labels))
    pooled = np.concatenate([mean, top], axis=1)
    error = share * (1 / (1 + np.exp(-(pooled @ weights[:-1] + weights[-1]))) - labels) / len(labels)
    fill = np.bincount(row)[row][:, None]
    back = weights[:FILTERS] / fill + weights[FILTERS:-1] * (live == top[row])
    back = (error[row][:, None] * back * (peaks > 0)).astype(np.float32)
    by_weight = np.append(error @ pooled, error.sum()) + 1e-4 * weights
    return np.einsum("cf,cfi->if", back, best), back.sum(axis=0), by_weight


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability of good quality of every whole text; NULL counts as empty.

    A column named ``score_col`` is replaced; every other column stays.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(texts, model))

    return docs.withColumn(score_col, score(F.col(text_col)))
