"""URL rules as glob patterns, matched all at once by a bit-parallel automaton.

Every rule becomes a run of bits in a few 64-bit words. Reading one character of a URL moves
all rules forward with a shift and a mask (Shift-And), so the cost per URL depends on its
length and the number of words, not on the number of rules. A batch of URLs is read in step,
one character position at a time, with numpy.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.words import text_buffer


class UrlRule(NamedTuple):
    """``pattern`` is host and path prefix; ``*`` stands for any run without a slash."""

    pattern: str
    verdict: str


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow", url_col: str = "url") -> DataFrame:
    """Add host, path, rule and verdict to every row.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z
    lower-cased; the path goes on to ``?``, ``#`` or the end. A NULL URL and one without
    ``://`` have neither. A rule fits its host and all subdomains where the path starts with
    the rule's path. Of several that fit, the longest wins, then the first listed; where none
    fits, rule is NULL and the verdict is ``default``. Columns of these four names are replaced.
    """
    rest = F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"(?s)^[^?#]*", 0)
    ranked = sorted(rules, key=lambda rule: -len(rule.pattern))
    names = F.array(*(F.lit(r.pattern) for r in ranked)) if ranked else F.array().cast("array<string>")
    verdicts = F.array(*(F.lit(r.verdict) for r in ranked)) if ranked else F.array().cast("array<string>")
    first = _first_match([r.pattern for r in ranked])
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    own = pages.withColumns({"host": lowered, "path": path})
    at: Column = first(F.concat(F.lit("."), F.col("host"), F.col("path")))
    return (
        own.withColumn("rule", at)
        .withColumn("verdict", F.coalesce(F.get(verdicts, F.col("rule")), F.lit(default)))
        .withColumn("rule", F.get(names, F.col("rule")))
    )


def _first_match(patterns: Sequence[str]):
    """A function of ``.host/path`` that gives the index of the first pattern that fits."""
    automaton = GlobAutomaton([f"*.{p}" for p in patterns])

    @F.arrow_udf("int")
    def first(urls: pa.Array) -> pa.Array:
        hits = automaton.prefixes(*text_buffer(urls))
        found = hits.any(axis=1)
        return pa.array(hits.argmax(axis=1) if hits.shape[1] else np.zeros(len(found)), pa.int32(), mask=~found)

    return first


class GlobAutomaton:
    """Shift-And masks of glob patterns over UTF-8 bytes, packed into 64-bit words."""

    def __init__(self, patterns: Sequence[str]):
        steps: list[tuple[int | None, bool]] = []  # byte that leads here, and whether a star waits here
        starts, ends = [], []
        for pattern in patterns:
            starts.append(len(steps))
            steps.append((None, False))
            for byte in pattern.encode():
                if byte == ord("*"):
                    steps[-1] = (steps[-1][0], True)
                else:
                    steps.append((byte, False))
            ends.append(len(steps) - 1)
        self.n_words = len(steps) // 64 + 1
        self._enter = np.zeros((256, self.n_words), dtype=np.uint64)
        self._stay = np.zeros((256, self.n_words), dtype=np.uint64)
        any_but_slash = np.arange(256) != ord("/")
        for k, (byte, star) in enumerate(steps):
            bit = np.uint64(1 << k % 64)
            if byte is not None:
                self._enter[byte, k // 64] |= bit
            if star:
                self._stay[any_but_slash, k // 64] |= bit
        self._ends = np.array(ends, dtype=np.int64)
        self._begin = np.zeros(self.n_words, dtype=np.uint64)
        for k in starts:
            self._begin[k // 64] |= np.uint64(1 << k % 64)

    def prefixes(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Row by pattern: whether the pattern fits the row from its start to any point."""
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        state = np.tile(self._begin, (len(lengths), 1))
        seen = state.copy()
        reading = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
        for k, n in enumerate(reading):
            byte = data[bounds[order[:n]] + k]
            moved = state[:n] << np.uint64(1)
            moved[:, 1:] |= state[:n, :-1] >> np.uint64(63)
            state[:n] = (moved & self._enter[byte]) | (state[:n] & self._stay[byte])
            seen[:n] |= state[:n]
            if not state[:n].any():
                break
        hits = np.empty((len(lengths), len(self._ends)), dtype=bool)
        hits[order] = seen[:, self._ends // 64] >> (self._ends % 64).astype(np.uint64) & np.uint64(1) != 0
        return hits
