"""Count-min estimates of how often hashed tokens occur across a whole corpus.

Documents are dealt to parts of a few megabytes of text. Each part counts its own tokens in a
sparse sketch, the sketches are merged slot range by slot range, and every part gets back the
merged counts of its own slots. Nothing passes through the driver or a broadcast, and the
number of slots follows the corpus, so estimates stay sharp at any size. A slot adds up every
token that falls on it: counts can come out too high, never too low.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.words import run_starts

PART_BYTES = 8 << 20
#: Slots of one merging task, as a power of two; its counters take a byte each.
RANGE_BITS = 26
SLOTS_PER_TOKEN = 16
_SPARSE = "part bigint, slots int, fill binary, low binary, seen binary"


class Parts(NamedTuple):
    """Documents as (part, id, text), and the size of the sketch that suits them."""

    docs: DataFrame
    slot_bits: int
    n_parts: int


def deal_parts(docs: DataFrame, id_col: str, text_col: str, part_bytes: int = PART_BYTES) -> Parts:
    """Deal documents to parts by a hash of their id, about ``part_bytes`` of text each."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n_parts = max(1, math.ceil(size / part_bytes))
    rows = docs.select(
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(n_parts)).alias("part"),
        F.col(id_col).cast("bigint").alias("id"),
        F.col(text_col).alias("text"),
    )
    # A token has some six bytes of text.
    slot_bits = max(RANGE_BITS, math.ceil(math.log2(max(1, size / 6) * SLOTS_PER_TOKEN)))
    return Parts(rows, slot_bits, n_parts)


def estimate_counts(parts: Parts, tokens: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Merged counts of each part's slots that were hit at least twice in the corpus.

    ``tokens`` gives the 64-bit token hashes of a part's rows. ``Estimates`` reads the result.
    """
    bits = parts.slot_bits

    def count(rows: pa.Table) -> pa.Table:
        return part_sketch(rows["part"][0].as_py(), tokens(rows), bits)

    def merge(sketches: pa.Table) -> pa.Table:
        totals = np.zeros(1 << RANGE_BITS, dtype=np.uint8)
        rows = [_unpack(row) for row in sketches.to_pylist()]
        for _, _, slots, seen in rows:
            totals[slots] = np.minimum(totals[slots].astype(np.uint16) + seen, 255)
        return _sparse((p, k, s[totals[s] > 1], totals[s[totals[s] > 1]]) for p, k, s, _ in rows)

    return (
        parts.docs.groupBy("part")
        .applyInArrow(count, _SPARSE)
        .groupBy("slots")
        .applyInArrow(merge, _SPARSE)
    )


def part_sketch(part: int, hashes: np.ndarray, slot_bits: int) -> pa.Table:
    """Counts of a part's own tokens by slot, one row for each range of slots that they hit."""
    slots = np.sort(hashes >> np.uint64(64 - slot_bits))
    first = run_starts(slots)
    slots, seen = slots[first], np.diff(first, append=len(slots))
    ranges = slots >> np.uint64(RANGE_BITS)
    cuts = np.append(run_starts(ranges), len(slots))
    return _sparse(
        (part, int(ranges[a]), slots[a:b] & np.uint64((1 << RANGE_BITS) - 1), seen[a:b])
        for a, b in zip(cuts[:-1], cuts[1:])
    )


class Estimates:
    """Looks up token hashes of a part in the merged counts it got back."""

    def __init__(self, merged: pa.Table, slot_bits: int):
        rows = sorted((_unpack(row) for row in merged.to_pylist()), key=lambda row: row[1])
        self._shift = np.uint64(64 - slot_bits)
        self._slots = np.concatenate(
            [s.astype(np.uint64) + np.uint64(k << RANGE_BITS) for _, k, s, _ in rows] or [np.zeros(0, np.uint64)]
        )
        self._seen = np.concatenate([seen for *_, seen in rows] or [np.zeros(0, np.uint8)])

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """Estimated count of each hash, up to 255; 1 where nothing else hit its slot.

        Right in any order, and many times as fast for sorted hashes.
        """
        if not len(self._slots):
            return np.ones(len(hashes), dtype=np.uint8)
        slots = hashes >> self._shift
        at = np.minimum(np.searchsorted(self._slots, slots), len(self._slots) - 1)
        return np.where(self._slots[at] == slots, self._seen[at], np.uint8(1))


def _sparse(rows) -> pa.Table:
    """Rows of sorted slots: how many lie in each run of 65,536, their low 16 bits, and counts.

    A row of few slots has them as they are, in 4 bytes each, so that a part's rows stay small
    when a large corpus spreads its tokens over many ranges.
    """
    columns: list[list] = [[], [], [], [], []]
    for part, k, slots, seen in rows:
        n_runs = 1 << (RANGE_BITS - 16)
        if 2 * len(slots) < 4 * n_runs:
            places = np.zeros(0, np.uint32), slots.astype(np.uint32)
        else:
            fill = np.bincount((slots >> np.uint64(16)).astype(np.int64), minlength=n_runs)
            places = fill.astype(np.uint32), slots.astype(np.uint16)
        packed = (*places, np.minimum(seen, 255).astype(np.uint8))
        for column, value in zip(columns, (part, k, *(x.tobytes() for x in packed))):
            column.append(value)
    kinds = (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
    names = ("part", "slots", "fill", "low", "seen")
    return pa.table({n: pa.array(c, t) for n, c, t in zip(names, columns, kinds)})


def _unpack(row: dict) -> tuple[int, int, np.ndarray, np.ndarray]:
    seen = np.frombuffer(row["seen"], np.uint8)
    if not row["fill"]:
        return row["part"], row["slots"], np.frombuffer(row["low"], np.uint32), seen
    fill = np.frombuffer(row["fill"], np.uint32)
    high = np.repeat(np.arange(len(fill), dtype=np.uint32) << np.uint32(16), fill)
    return row["part"], row["slots"], high | np.frombuffer(row["low"], np.uint16), seen
