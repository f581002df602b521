"""Documents that contain passages of benchmark items.

Every item is cut into windows of consecutive words. A window can only occur in a document
that has its rarest word, so the corpus is searched for that word alone and the whole window is
compared where it turns up at the right distance from both ends of the text. Items are taken in
blocks of bounded size; each block is broadcast and held against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.words import ALPHANUMERIC, find_words, sort_order, text_buffer

#: Most bytes of item texts in one block; a longer item is a block of its own.
BLOCK_BYTES = 4 << 20
_SLICE_ROWS = 256
_HITS = "id bigint, n_words bigint, hits array<int>, items array<string>"


class Windows(NamedTuple):
    """Windows of one block of items: word hashes, number of words, and the item of each."""

    words: np.ndarray
    length: np.ndarray
    item: np.ndarray
    names: list[str]


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    size: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Per document id: n_words, n_hit (words inside any found window) and items (ids as strings).

    Words are runs of ASCII letters and digits and of non-ASCII characters, A-Z lower-cased. A
    window is ``size`` consecutive words of an item; a shorter item is one window. Items are
    sorted as strings, each once however often it repeats. NULL texts have no words, items
    without words or with a NULL id are left out, and an empty benchmark hits nothing. Rows
    that share an id count as one document of the longest row's n_words.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    found = None
    for windows in _blocks(items.dropna(), size):
        hits = rows.mapInArrow(_matcher(windows, _rarest_words(rows, windows)), _HITS)
        found = hits if found is None else found.unionAll(hits)
    per_doc = found.groupBy("id").agg(
        F.max("n_words").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.collect_list("hits")))).cast("bigint").alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return per_doc.withColumnRenamed("id", id_col)


def _blocks(items: DataFrame, size: int) -> Iterator[Windows]:
    """Items in blocks of bounded text; one empty block where there are none."""
    names, texts, held, any_block = [], [], 0, False
    for row in items.toLocalIterator():
        if texts and held + len(row["text"]) > BLOCK_BYTES:
            yield _cut_items(names, texts, size)
            names, texts, held, any_block = [], [], 0, True
        names.append(row["item"])
        texts.append(row["text"])
        held += len(row["text"])
    if texts or not any_block:
        yield _cut_items(names, texts, size)


def _cut_items(names: list[str], texts: list[str], size: int) -> Windows:
    words = find_words(*text_buffer(pa.array(texts, pa.string())), ALPHANUMERIC, lower=True)
    n_words = np.bincount(words.row, minlength=len(texts))
    first = np.cumsum(n_words) - n_words
    n_windows = np.where(n_words > 0, np.maximum(n_words - size, 0) + 1, 0)
    item = np.repeat(np.arange(len(texts)), n_windows)
    start = first[item] + np.arange(len(item)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
    length = np.minimum(n_words[item], size)
    at = start[:, None] + np.arange(size)
    inside = np.arange(size) < length[:, None]
    padded = np.append(words.hash, np.zeros(1, np.uint64))
    return Windows(np.where(inside, padded[np.minimum(at, len(words.hash))], np.uint64(0)), length, item, names)


def _rarest_words(rows: DataFrame, windows: Windows) -> np.ndarray:
    """Position of each window's rarest word by its count over all documents."""
    vocabulary = np.unique(windows.words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary), dtype=np.int64)
        for batch in batches:
            for low in range(0, len(batch), _SLICE_ROWS):
                words = find_words(*text_buffer(batch["text"].slice(low, _SLICE_ROWS)), ALPHANUMERIC, lower=True)
                at, known = _look_up(vocabulary, words.hash)
                totals += np.bincount(at[known], minlength=len(vocabulary))
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["word", "n"])

    counts = np.zeros(len(vocabulary), dtype=np.int64)
    if len(vocabulary):
        summed = rows.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
        table = summed.toArrow()
        counts[table["word"].to_numpy()] = table["n"].to_numpy()
    size = windows.words.shape[1]
    by_word = counts[np.searchsorted(vocabulary, windows.words)] if len(vocabulary) else np.zeros((0, size), np.int64)
    outside = np.arange(size) >= windows.length[:, None]
    return np.where(outside, np.iinfo(np.int64).max, by_word).argmin(axis=1)


def _look_up(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each hash among the sorted known ones, and whether it is there.

    A table over the top 16 bits leaves out most words before the binary search.
    """
    near = np.zeros(1 << 16, dtype=bool)
    near[known >> np.uint64(48)] = True
    at, found = np.zeros(len(hashes), dtype=np.int64), near[hashes >> np.uint64(48)]
    maybe = np.flatnonzero(found)
    if len(maybe):
        at[maybe] = np.minimum(np.searchsorted(known, hashes[maybe]), len(known) - 1)
        found[maybe] = known[at[maybe]] == hashes[maybe]
    return at, found


def _matcher(windows: Windows, rarest: np.ndarray):
    """Finds the windows in batches of documents."""
    anchors = windows.words[np.arange(len(rarest)), rarest]
    order = sort_order(anchors)
    anchors, n_same = np.unique(anchors, return_counts=True)
    first = np.cumsum(n_same) - n_same

    def match(texts: pa.Array) -> tuple[np.ndarray, list, list]:
        words = find_words(*text_buffer(texts), ALPHANUMERIC, lower=True)
        fill = np.bincount(words.row, minlength=len(texts))
        begin = np.cumsum(fill) - fill
        at, known = _look_up(anchors, words.hash)
        place = np.flatnonzero(known)
        n = n_same[at[place]]
        place, at = np.repeat(place, n), np.repeat(at[place], n)
        which = order[first[at] + np.arange(len(at)) - np.repeat(np.cumsum(n) - n, n)]
        start = place - rarest[which]
        row, length = words.row[place], windows.length[which]
        fits = (start >= begin[row]) & (start + length <= begin[row] + fill[row])
        start, which, row, length = start[fits], which[fits], row[fits], length[fits]
        same = np.ones(len(start), dtype=bool)
        for k in range(windows.words.shape[1]):
            left = np.flatnonzero(same & (k < length))
            same[left] = words.hash[start[left] + k] == windows.words[which[left], k]
        start, which, row, length = start[same], which[same], row[same], length[same]
        hits, items = [[] for _ in range(len(texts))], [[] for _ in range(len(texts))]
        for k in np.unique(row):
            own = row == k
            spans = [np.arange(a, a + b) for a, b in zip(start[own] - begin[k], length[own])]
            hits[k] = np.unique(np.concatenate(spans))
            items[k] = sorted({windows.names[i] for i in windows.item[which[own]]})
        return fill, hits, items

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), _SLICE_ROWS):
                part = batch.slice(low, _SLICE_ROWS)
                fill, hits, items = match(part["text"])
                columns = [part["id"], pa.array(fill, pa.int64())]
                columns += [pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "hits", "items"])

    return find
