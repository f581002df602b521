"""Removal of word passages that an earlier document already has, exact to the word.

A passage counts as repeated when a window of ``size`` consecutive words also starts in a
document with a smaller id. Three passes over the text do it: a count-min sketch estimates
which windows occur more than once, digests of only those windows are grouped to find each
one's first document, and the words under windows with an earlier first document go.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.llm.sketch import Estimates, deal_parts, estimate_counts
from panelcast.llm.words import (
    NON_SPACE,
    WINDOW_BASES,
    find_words,
    run_starts,
    sort_order,
    text_buffer,
    whole_windows,
    window_hashes,
)

#: Stands for a NULL id: such a document counts as earlier than all others.
NULL_ID = -(1 << 63)
_DIGESTS = "part bigint, digests int, high binary, low binary, ids array<bigint>, fill array<int>"
_COVERED = "part bigint, high binary"
_RESULT = "id bigint, n_words bigint, n_removed bigint, kept_text string"


def remove_repeated_passages(
    docs: DataFrame, size: int = 13, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: id, n_words, n_removed and kept_text, the kept words joined by one space.

    Words are runs of anything but ASCII white space. Windows are judged on the texts as they
    came in, not on what is left of them. A NULL or blank text has no words and an empty
    kept_text; a text of fewer than ``size`` words keeps them all. A NULL id counts as smaller
    than every other id, and rows that share an id never remove each other's words. Columns
    other than the two named are ignored.
    """
    parts = deal_parts(docs, id_col, text_col)
    bits, ranges = parts.slot_bits, max(1, parts.n_parts // 2)

    def hashes(rows: pa.Table) -> np.ndarray:
        words = find_words(*text_buffer(rows["text"]), NON_SPACE)
        return window_hashes(words.hash, size)[whole_windows(words.row, size)]

    def digest(key, rows: pa.Table, counts: pa.Table) -> pa.Table:
        words, ids, starts, high = _sorted_windows(rows, size)
        first = run_starts(high)
        first = first[Estimates(counts, bits)(high[first]) > 1]
        low = window_hashes(words.hash, size, WINDOW_BASES[1])[starts[first]].astype(np.uint32)
        return _digest_rows(key[0].as_py(), ranges, high[first], low, ids[words.row[starts[first]]])

    def settle(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        high = np.concatenate([np.frombuffer(r["high"], np.uint64) for r in rows])
        low = np.concatenate([np.frombuffer(r["low"], np.uint32) for r in rows])
        ids = np.concatenate([np.repeat(np.array(r["ids"], np.int64), r["fill"]) for r in rows])
        order = np.lexsort((ids, low, high))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)
        earliest = np.empty_like(ids)
        earliest[order] = ids[order][new][np.cumsum(new) - 1]
        covered = earliest < ids
        cuts = np.cumsum([0] + [len(r["high"]) // 8 for r in rows])
        found = [high[a:b][covered[a:b]].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.table({"part": pa.array([r["part"] for r in rows], pa.int64()), "high": pa.array(found, pa.binary())})

    def remove(rows: pa.Table, covered: pa.Table) -> pa.Table:
        words, ids, starts, high = _sorted_windows(rows, size)
        first = run_starts(high)
        own = ids[words.row[starts]]
        earliest = own[first]
        elsewhere = [np.frombuffer(x, np.uint64) for x in covered["high"].to_pylist()]
        earlier = _among(high[first], np.sort(np.concatenate([*elsewhere, high[:0]])))
        fill = np.diff(first, append=len(high))
        gone = np.repeat(earlier, fill) | (np.repeat(earliest, fill) < own)
        return _kept(rows, words, _under(starts[gone], size, len(words.row)))

    counts = estimate_counts(parts, hashes)
    digests = (
        parts.docs.groupBy("part").cogroup(counts.groupBy("part")).applyInArrow(digest, _DIGESTS)
    )
    covered = digests.groupBy("digests").applyInArrow(settle, _COVERED)
    kept = parts.docs.groupBy("part").cogroup(covered.groupBy("part")).applyInArrow(remove, _RESULT)
    return kept.withColumnRenamed("id", id_col)


def _sorted_windows(rows: pa.Table, size: int):
    """Words and ids of a part by ascending id; its windows' first words and hashes, by hash."""
    words = find_words(*text_buffer(_by_id(rows)["text"]), NON_SPACE)
    starts = np.flatnonzero(whole_windows(words.row, size))
    high = window_hashes(words.hash, size)[starts]
    order = sort_order(high)
    return words, np.sort(rows["id"].fill_null(NULL_ID).to_numpy()), starts[order], high[order]


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of the sorted values are among the sorted known ones."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _by_id(rows: pa.Table) -> pa.Table:
    return rows.take(np.argsort(rows["id"].fill_null(NULL_ID).to_numpy(), kind="stable"))


def _digest_rows(part: int, ranges: int, high, low, ids) -> pa.Table:
    """A row for each range of digests, ordered by first document so that ids come once."""
    group = (high >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    order = np.lexsort((ids, group))
    high, low, ids, group = high[order], low[order], ids[order], group[order]
    cuts = np.searchsorted(group, np.arange(ranges + 1))
    rows = []
    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        if a < b:
            own, fill = np.unique(ids[a:b], return_counts=True)
            rows.append((part, k, high[a:b].tobytes(), low[a:b].tobytes(), own, fill.astype(np.int32)))
    kinds = (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32()))
    names = ("part", "digests", "high", "low", "ids", "fill")
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.table({n: pa.array(list(c), t) for n, c, t in zip(names, columns, kinds)})


def _under(starts: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Which words lie under windows that begin at ``starts``."""
    edges = np.zeros(n_words + 1, dtype=np.int64)
    edges[starts] += 1
    edges[starts + size] -= 1
    return np.cumsum(edges)[:n_words] > 0


def _kept(rows: pa.Table, words, gone: np.ndarray) -> pa.Table:
    rows = _by_id(rows)
    cuts = np.searchsorted(words.row, np.arange(len(rows) + 1))
    removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[cuts])
    texts = []
    for text, a, b in zip(rows["text"].to_pylist(), cuts[:-1], cuts[1:]):
        own = (text or "").encode().split()
        texts.append(b" ".join(compress(own, ~gone[a:b])).decode())
    return pa.table(
        {"id": rows["id"], "n_words": np.diff(cuts), "n_removed": removed, "kept_text": pa.array(texts, pa.string())}
    )
