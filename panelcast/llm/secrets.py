"""Secrets in texts: passwords and keys in assignments, access keys, hex runs, checked tokens.

An Aho-Corasick automaton finds every keyword of a text in one pass; a regular expression is
tried only at those places. Tokens that carry a checksum count only where it is right.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of spans in the order in which ties at one start are listed.
KINDS = ("assign", "access", "hex", "github", "npm")
_BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_ASSIGN = re.compile(
    rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE
)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]{16,}")
_GITHUB = re.compile(rb"gh[pousr]_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
_NPM = re.compile(rb"npm_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
_KEYWORDS = {
    **dict.fromkeys(("password", "passwd", "secret", "token", "api_key", "apikey"), "assign"),
    **dict.fromkeys(("akia",), "access"),
    **dict.fromkeys(("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), "github"),
    "npm_": "npm",
}


def _long_value(match: re.Match) -> bool:
    return len(match[1]) >= 12


def _long_key(match: re.Match) -> bool:
    return len(match[0]) >= 18


def checksum_fits(match: re.Match) -> bool:
    """Whether the last six characters are the base-62 CRC-32 of the thirty before them."""
    value, digits = zlib.crc32(match[1]), b""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit : digit + 1] + digits
    return digits == match[2]


_RULES = {
    "assign": (_ASSIGN, _long_value),
    "access": (_ACCESS, _long_key),
    "github": (_GITHUB, checksum_fits),
    "npm": (_NPM, checksum_fits),
}


@lru_cache(maxsize=1)
def _automaton():
    """The keywords as an automaton; only tasks that search for secrets need its package."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for word, kind in _KEYWORDS.items():
        automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def secret_spans(text: str | None) -> list[dict]:
    """Spans of one text as kind, start and end (exclusive) in code points, by start.

    Matches of one kind are the leftmost that do not overlap. One that is too short or has a
    wrong checksum is dropped, and what it covers is not searched again.
    """
    if not text:
        return []
    raw = text.encode("utf-8", "replace")
    found = [("hex", m.start(), m.end()) for m in _HEX.finditer(raw)]
    # Latin-1 keeps one character per byte, so positions in the lower-cased copy are the text's.
    hits = sorted((end + 1 - size, kind) for end, (kind, size) in _automaton().iter(raw.lower().decode("latin-1")))
    free = dict.fromkeys(_RULES, 0)
    for start, kind in hits:
        pattern, holds = _RULES[kind]
        if start >= free[kind] and (match := pattern.match(raw, start)):
            free[kind] = match.end()
            if holds(match):
                found.append((kind, start, match.end()))
    if found and not text.isascii():
        place, before, n = {}, 0, 0
        for cut in sorted({cut for _, *span in found for cut in span}):
            n += len(raw[before:cut].decode("utf-8"))
            place[cut], before = n, cut
        found = [(kind, place[start], place[end]) for kind, start, end in found]
    return [
        {"kind": kind, "start": start, "end": end}
        for kind, start, end in sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))
    ]


def _spans(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    return pa.array((secret_spans(text.as_py()) for text in texts), kind)


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``secrets``, the array of spans of each row's text; empty for a NULL or empty text.

    A column named ``secrets`` is replaced; every other column stays.
    """
    spans = F.arrow_udf(_spans, "array<struct<kind:string,start:bigint,end:bigint>>")
    return docs.withColumn("secrets", spans(F.col(text_col)))
