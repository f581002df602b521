"""Words of whole texts as numpy arrays: byte spans and 64-bit hashes for a batch of rows at once.

Python tasks of the text operators receive Arrow batches. The helpers here read the UTF-8
buffer of a text column directly, so hashing every word of a batch costs a few array
operations and no Python object per word. Long buffers are handled in blocks cut between
words, which bounds the memory beside the text to a few dozen megabytes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 15
WORD_BASE = 0x9E3779B97F4A7C15
WINDOW_BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def byte_class(words: bytes | range | set[int]) -> np.ndarray:
    """256 flags: which byte values belong to words."""
    flags = np.zeros(256, dtype=bool)
    flags[list(words)] = True
    return flags


#: Words are runs of anything but ASCII white space.
NON_SPACE = byte_class(set(range(256)) - {0x20, *range(0x09, 0x0E)})
#: Words are runs of ASCII digits, lower-case ASCII letters and every non-ASCII character.
ALPHANUMERIC = byte_class({*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)})
#: Byte values with A-Z lower-cased.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


class Words(NamedTuple):
    """Words of a batch in text order; ``row`` is the batch row each belongs to."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(WORD_BASE))
_INVERSE_BASE = pow(WORD_BASE, -1, 1 << 64)
_TABLES: dict[str, np.ndarray] = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_TABLES.get("up", ())) < n:
        _TABLES["up"], _TABLES["down"] = powers(WORD_BASE, n), powers(_INVERSE_BASE, n)
    return _TABLES["up"], _TABLES["down"]


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n+1 row offsets into them; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return values[bounds[0] : bounds[-1]], bounds - bounds[0]


def find_words(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray, lower: bool = False) -> Words:
    """Every word of every row: runs of ``word_bytes``, which never cross a row's end."""
    if lower:
        data = LOWER[data]
    parts, low = [], 0
    while low < len(data):
        high = _cut(data, word_bytes, low)
        rows = bounds[np.searchsorted(bounds, low) : np.searchsorted(bounds, high)] - low
        parts.append(_block(data[low:high], rows, word_bytes, low))
        low = high
    start, end, hashes = (
        np.concatenate(x) if parts else np.zeros(0, kind)
        for x, kind in zip(zip(*parts) if parts else ((), (), ()), (np.int64, np.int64, np.uint64))
    )
    fill = np.diff(np.searchsorted(start, bounds))
    return Words(start, end, np.repeat(np.arange(len(fill)), fill), hashes)


def _cut(data: np.ndarray, word_bytes: np.ndarray, low: int) -> int:
    """End of a block from ``low`` that does not split a word."""
    high, look = low + BLOCK_BYTES, 256
    while high < len(data):
        gaps = np.flatnonzero(~word_bytes[data[high - look : high]])
        if len(gaps):
            return high - look + int(gaps[-1]) + 1
        high, look = high + BLOCK_BYTES, BLOCK_BYTES
    return len(data)


def _block(data, row_starts, word_bytes, low):
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    row_starts = row_starts[row_starts < len(data)]
    touching = row_starts[inside[row_starts] & inside[row_starts + 1]]
    opens[touching] = closes[touching] = True
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    up, down = _tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return start + low, end + low, mix((sums[end] - sums[start]) * down[start])


def window_hashes(hashes: np.ndarray, size: int, base: int = WINDOW_BASES[0]) -> np.ndarray:
    """Hash of the ``size`` consecutive words from each word on; shorter by size-1.

    Windows of 1, 2, 4, ... words are joined to the wanted size, as in fast exponentiation.
    """
    n = max(0, len(hashes) - size + 1)
    out, done, run, width = np.zeros(n, dtype=np.uint64), 0, hashes, 1
    while n and done < size:
        if size & width:
            out = out * np.uint64(pow(base, width, 1 << 64)) + run[done : done + n]
            done += width
        if done < size:
            run = run[:-width] * np.uint64(pow(base, width, 1 << 64)) + run[width:]
            width *= 2
    return mix(out)


def whole_windows(row: np.ndarray, size: int) -> np.ndarray:
    """Which window starts keep all their words within one row."""
    n = max(0, len(row) - size + 1)
    return row[:n] == row[size - 1 : size - 1 + n]


def sort_order(hashes: np.ndarray) -> np.ndarray:
    """Indices that sort 64-bit hashes, equal ones in their order of appearance.

    Sorts the hashes with their positions in the lowest bits, which is several times as fast as
    an argsort, then puts right the few places where different hashes share all other bits.
    """
    low = np.uint64((1 << max(1, len(hashes)).bit_length()) - 1)
    order = (np.sort((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)) & low).astype(np.int64)
    ordered = hashes[order]
    mixed = np.flatnonzero(ordered[1:] < ordered[:-1])
    if len(mixed):
        high = ordered | low
        firsts, lasts = (np.searchsorted(high, high[mixed], side=side) for side in ("left", "right"))
    for first, last in {*zip(firsts.tolist(), lasts.tolist())} if len(mixed) else ():
        run = order[first:last]
        order[first:last] = run[np.argsort(hashes[run], kind="stable")]
    return order


def run_starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins in a sorted array."""
    new = np.ones(len(ordered), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(new)
