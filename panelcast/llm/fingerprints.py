"""Fingerprints of documents that can be subtracted to find the paragraphs that differ.

A text's paragraphs are hashed into the cells of an invertible Bloom lookup table. Subtracting
the tables of two versions cancels what they share; peeling the rest recovers the digests that
only one of them has. Where a table is too small for the difference, a larger one is built.
"""

from __future__ import annotations

import base64
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.words import NON_SPACE, WORD_BASE, find_words, mix, powers, sort_order, text_buffer

#: Cells of the fingerprint itself; a multiple of HASHES.
CELLS = 24
HASHES = 3
RANGE_BYTES = 32 << 20
_ROWS = 256
_SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


class Digests(NamedTuple):
    """Paragraph digests of a batch of texts and the batch row of each."""

    row: np.ndarray
    key: np.ndarray


def paragraph_digests(texts: pa.Array, seed: int = 0x5851F42D4C957F2D) -> Digests:
    """Digests of the paragraphs of each text; the words count, not the space between them.

    A paragraph ends with its line. Long lines are also cut after every word whose hash is a
    multiple of 8, so that an edit within a line leaves the rest of it alike. The second copy of
    a paragraph within a text has a digest of its own, and so has the third.
    """
    data, bounds = text_buffer(texts)
    words = find_words(data, bounds, NON_SPACE)
    if not len(words.row):
        return Digests(words.row, words.hash)
    lines = np.searchsorted(np.flatnonzero(data == 0x0A), words.start)
    ends = np.ones(len(words.row), dtype=bool)
    ends[:-1] = (words.hash[:-1] & np.uint64(7) == 0) | (np.diff(lines) > 0) | (np.diff(words.row) > 0)
    last = np.flatnonzero(ends)
    first = np.append(0, last[:-1] + 1)
    sums = np.append(np.uint64(0), np.cumsum(words.hash * powers(WORD_BASE, len(words.hash))))
    key = mix((sums[last + 1] - sums[first]) * powers(pow(WORD_BASE, -1, 1 << 64), len(words.hash))[first])
    row = words.row[last]
    tagged = mix(key + row.astype(np.uint64) * np.uint64(seed))
    order = sort_order(tagged)
    new = np.ones(len(order), dtype=bool)
    new[1:] = tagged[order][1:] != tagged[order][:-1]
    copy = np.empty(len(order), dtype=np.uint64)
    copy[order] = np.arange(len(order)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    return Digests(row, np.where(copy > 0, mix(key + copy * np.uint64(seed)), key))


class Tables:
    """A lookup table for each text of a batch: count, sum of keys and sum of checks per cell."""

    def __init__(self, sizes: np.ndarray):
        self.part = np.maximum(1, sizes // HASHES)
        self.first = np.append(0, np.cumsum(self.part * HASHES))
        self.count = np.zeros(self.first[-1], dtype=np.int64)
        self.keys = np.zeros(self.first[-1], dtype=np.uint64)
        self.checks = np.zeros(self.first[-1], dtype=np.uint64)

    def add(self, row: np.ndarray, key: np.ndarray, sign: np.ndarray | int) -> None:
        check, times = _check(key), np.broadcast_to(np.int64(sign), key.shape)
        keys, checks = key * times.astype(np.uint64), check * times.astype(np.uint64)
        part = self.part[row]
        for k in range(HASHES):
            place = (check * _SPREAD[k] >> np.uint64(32)) * part.astype(np.uint64) >> np.uint64(32)
            at = self.first[row] + k * part + place.astype(np.int64)
            np.add.at(self.count, at, times)
            np.add.at(self.keys, at, keys)
            np.add.at(self.checks, at, checks)

    def minus(self, other: Tables) -> Tables:
        """What is left when another version's tables of the same sizes are subtracted."""
        rest = Tables(self.part * HASHES)
        rest.count, rest.keys, rest.checks = self.count - other.count, self.keys - other.keys, self.checks - other.checks
        return rest

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Take out every digest that can be recovered: its row, key, and 1 or -1 by its side."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        at = np.flatnonzero(abs(self.count) == 1)
        while True:
            sign = self.count[at]
            key = self.keys[at] * sign.astype(np.uint64)
            pure = _check(key) == self.checks[at] * sign.astype(np.uint64)
            at, key, sign = at[pure], key[pure], sign[pure]
            if not len(at):
                return tuple(np.concatenate(x) for x in zip(*found))
            row = np.searchsorted(self.first, at, side="right") - 1
            _, once = np.unique(mix(key + row.astype(np.uint64)), return_index=True)
            found.append((row[once], key[once], sign[once]))
            self.add(row[once], key[once], -sign[once])
            at = np.flatnonzero(abs(self.count) == 1)

    def solved(self) -> np.ndarray:
        """Which rows have nothing left in them."""
        return ~np.logical_or.reduceat((self.count != 0) | (self.keys != 0), self.first[:-1])

    def estimate(self) -> np.ndarray:
        """About how many digests each row holds, from how unevenly its cells are filled."""
        size = self.part * HASHES
        mean = np.add.reduceat(self.count, self.first[:-1]) / size
        squares = np.add.reduceat(self.count**2, self.first[:-1]) - size * mean**2
        return np.ceil(squares / (HASHES * (1 - 1 / np.maximum(2, self.part)))).astype(np.int64)

    def text(self) -> list[str]:
        """Each row's cells as base64: counts, then keys, then checks, little-endian."""
        cells = (self.count.astype("<i4"), self.keys.astype("<u8"), (self.checks >> np.uint64(32)).astype("<u4"))
        spans = zip(self.first[:-1].tolist(), self.first[1:].tolist())
        return [base64.b64encode(b"".join(x[a:b].tobytes() for x in cells)).decode() for a, b in spans]


def _check(key: np.ndarray) -> np.ndarray:
    return mix(key ^ np.uint64(WORD_BASE))


def fingerprint_tables(digests: Digests, n_rows: int) -> Tables:
    tables = Tables(np.full(n_rows, CELLS))
    tables.add(digests.row, digests.key, 1)
    return tables


def differing(
    left: Digests, right: Digests, rest: Tables
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digests that one of two versions lacks: row, key, and 1 (left has it) or -1 (right).

    ``rest`` is the difference of the two fingerprints. Where it cannot be peeled to the end,
    larger tables are built, first by its estimate of the difference and then ever larger.
    """
    n_rows = len(rest.part)
    found, open_rows, sizes = [], np.arange(n_rows), CELLS + 2 * rest.estimate()
    while True:
        row, key, sign = rest.peel()
        done = rest.solved()
        found.append((open_rows[row[done[row]]], key[done[row]], sign[done[row]]))
        open_rows, sizes = open_rows[~done], sizes[~done]
        if not len(open_rows):
            return tuple(np.concatenate(x) for x in zip(*found))
        place = np.full(n_rows, -1)
        place[open_rows] = np.arange(len(open_rows))
        rest = Tables(sizes)
        for side, side_sign in ((left, 1), (right, -1)):
            own = place[side.row]
            rest.add(own[own >= 0], side.key[own >= 0], side_sign)
        sizes = sizes * 2 + CELLS


def likeness(left: Digests, right: Digests, rest: Tables) -> np.ndarray:
    """Shared paragraphs over all paragraphs of each pair of texts; 1 where both have none."""
    row, _, sign = differing(left, right, rest)
    n_rows = len(rest.part)
    n_left = np.bincount(left.row, minlength=n_rows)
    only_left = np.bincount(row[sign > 0], minlength=n_rows)
    only_right = np.bincount(row[sign < 0], minlength=n_rows)
    both = n_left - only_left
    return np.where(both + only_left + only_right > 0, both / np.maximum(both + only_left + only_right, 1), 1.0)


def fingerprint_versions(versions: DataFrame, text_col: str = "text", others: tuple[str, ...] = ("edited",)) -> DataFrame:
    """Add the fingerprint of a text and, for each other version of it, fingerprint and likeness.

    For a column ``edited`` these are ``edited_fingerprint`` and ``near_edited``, between 0 and
    1. NULL counts as empty. Texts with the same words in the same lines have the same
    fingerprint. Columns of the added names are replaced.
    """
    fields = ["fingerprint:string", *(f"{c}_fingerprint:string,near_{c}:double" for c in others)]

    def compare(text: pa.Array, *versions: pa.Array) -> pa.Array:
        columns: list[list] = [[] for _ in range(1 + 2 * len(versions))]
        for low in range(0, len(text), _ROWS):
            own, n = paragraph_digests(text.slice(low, _ROWS)), min(_ROWS, len(text) - low)
            tables = fingerprint_tables(own, n)
            columns[0] += tables.text()
            for k, version in enumerate(versions):
                other = paragraph_digests(version.slice(low, _ROWS))
                others = fingerprint_tables(other, n)
                columns[2 * k + 1] += others.text()
                columns[2 * k + 2] += likeness(own, other, tables.minus(others)).tolist()
        names = [f.split(":")[0] for f in ",".join(fields).split(",")]
        kinds = [pa.string(), *(pa.string(), pa.float64()) * len(versions)]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    compared = F.arrow_udf(compare, f"struct<{','.join(fields)}>")(text_col, *others)
    names = [f.split(":")[0] for f in ",".join(fields).split(",")]
    found = versions.drop(*names).withColumn("_compared", compared)
    return found.withColumns({n: F.col("_compared").getField(n) for n in names}).drop("_compared")


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, text and next_text, the text of the row with the next larger id; the first follows the last.

    Rows are cut into ranges of ids that hold some megabytes of text each, and the first row of
    every range also goes to the end of the range before. A NULL text counts as empty; a NULL id
    comes first, and rows that share an id follow each other by their text.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = int(size // RANGE_BYTES) + 1
    cuts = rows.agg(F.percentile_approx("id", [k / n for k in range(1, n)] or [0.5], 100 * n)).first()[0] or []
    bounds = np.unique(np.array(cuts if n > 1 else [], dtype=np.int64))

    def place(ids: pa.Array) -> pa.Array:
        values = ids.fill_null(-(1 << 63)).to_numpy(zero_copy_only=False)
        return pa.array(np.searchsorted(bounds, values, side="right"), pa.int32())

    placed = rows.withColumn("range", F.arrow_udf(place, "int")(F.col("id").cast("bigint")))
    order = [F.col("guest"), F.col("id").asc_nulls_first(), F.col("text")]
    firsts = placed.groupBy("range").agg(F.min(F.struct(F.col("id").isNotNull().alias("known"), "id", "text")).alias("row"))
    before = F.lag("range").over(Window.orderBy("range"))
    last = F.max("range").over(Window.partitionBy())
    guests = firsts.select(F.coalesce(before, last).alias("range"), "row.id", "row.text", F.lit(True).alias("guest"))
    both = placed.select("range", "id", "text", F.lit(False).alias("guest")).unionByName(guests)
    following = F.lead("text").over(Window.partitionBy("range").orderBy(*order))
    return both.withColumn("next_text", following).where(~F.col("guest")).select(
        F.col("id").alias(id_col), F.col("text").alias(text_col), "next_text"
    )
