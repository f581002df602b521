"""Passages, lines and near duplicates against brute force on small made-up corpora."""

from __future__ import annotations

import random

import pytest

from panelcast.llm import near_duplicates
from panelcast.llm.lines import remove_repeated_lines
from panelcast.llm.near_duplicates import near_duplicate_components
from panelcast.llm.substrings import remove_repeated_passages

SCHEMA = "doc_id bigint, text string, part string, words string"


def corpus(seed=1, n=60):
    """Made-up texts with shared passages, copies, edited copies, odd white space and gaps."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)] + ["Été", "straße", "日本"]
    passage = " ".join(rng.choices(vocabulary, k=40))
    rows = []
    for k in range(n):
        text = " ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 3, 12, 13, 60, 200])))
        if k % 5 == 0:
            text = f"{text}\n{passage}\t{text[:50]}"
        if k % 7 == 0 and rows:
            words = (rows[-1][1] or "").split(" ")
            words[rng.randrange(len(words))] = "Edited"
            text = " ".join(words)
        rows.append((k * 3 + 1, text, "x", None))
    return [*rows, (500, rows[4][1], None, None), (501, None, None, None), (502, " \n ", "", ""), (503, rows[4][1], "", "")]


def passages_by_hand(rows, size):
    first, texts = {}, {}
    for doc, text in sorted((r[0], r[1]) for r in rows):
        texts[doc] = words = (text or "").encode().split()
        for k in range(len(words) - size + 1):
            first.setdefault(tuple(words[k : k + size]), doc)
    out = {}
    for doc, words in texts.items():
        gone = {k + j for k in range(len(words) - size + 1) if first[tuple(words[k : k + size])] < doc for j in range(size)}
        out[doc] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    return out


def test_repeated_passages_match_brute_force(spark):
    rows = corpus()
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), size=13).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == passages_by_hand(rows, 13)


def test_repeated_passages_of_odd_rows(spark):
    text = " ".join(f"v{k}" for k in range(20))
    rows = [(None, text, "", ""), (1, text, "", ""), (1, text, "", ""), (0, "v" * 400_000, "", "")]
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id is None, r.n_removed) for r in found) == [(False, 0), (False, 20), (False, 20), (True, 0)]
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def shingles(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def components_by_hand(rows, size, percent):
    sets = {r[0]: shingles(r[1], size) for r in rows}
    group = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {doc: new if g == old else g for doc, g in group.items()}
    return {doc: (len(sets[doc]), group[doc]) for doc in sets}


@pytest.mark.parametrize("group_size", [128, 4])
def test_near_duplicates_match_brute_force(spark, monkeypatch, group_size):
    monkeypatch.setattr(near_duplicates, "GROUP_SIZE", group_size)
    monkeypatch.setattr(near_duplicates, "MATRIX_GROUP_SIZE", group_size)
    monkeypatch.setattr(near_duplicates, "ASKING", group_size)
    rng = random.Random(3)
    base = [f"u{k}" for k in range(60)]
    # A made-up chain of versions: each edits one more word, so its ends do not link directly.
    chain = []
    for k in range(40):
        base = [*base]
        base[rng.randrange(60)] = f"new{k}"
        chain.append((1000 - k, " ".join(base), "", ""))
    rows = corpus() + chain
    found = near_duplicate_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components_by_hand(rows, 5, 80)


def test_near_duplicates_of_odd_rows(spark):
    rows = [(None, "a b c", "", ""), (2, "a b c", "", ""), (2, "a b c", "", ""), (1, "A b  c", "", "")]
    found = near_duplicate_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(str(r.component_id) for r in found) == ["1", "1", "1", "None"]
    assert near_duplicate_components(spark.createDataFrame([], SCHEMA)).count() == 0


def lines_by_hand(rows, size):
    first, texts = {}, {}
    for doc, text in sorted((r[0], r[1]) for r in rows if r[1] is not None):
        texts[doc] = lines = text.split("\n")
        for k in range(max(1, len(lines) - size + 1)):
            first.setdefault(tuple(lines[k : k + size]), (doc, k))
    out = {r[0]: None for r in rows}
    for doc, lines in texts.items():
        starts = [k for k in range(max(1, len(lines) - size + 1)) if first[tuple(lines[k : k + size])] < (doc, k)]
        gone = {k + j for k in starts for j in range(size)}
        out[doc] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    return out


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(5)
    block = ["license line", "second line", "", "last line"]
    rows = []
    for k in range(80):
        lines = [f"line {rng.randrange(300)}" for _ in range(rng.choice([1, 2, 8, 30]))]
        if k % 3 == 0:
            lines[len(lines) // 2 : len(lines) // 2] = block[: rng.choice([2, 3, 4])]
        rows.append((k, "\n".join(lines), "x", None))
    rows += [(100, rows[3][1], "", ""), (101, None, "", ""), (102, "", "", ""), (103, "", "", "")]
    found = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.text for r in found} == lines_by_hand(rows, 3)
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_long_lines_go_without_a_run_of_three(spark):
    def words(name, n):
        return " ".join(f"{name}{k}" for k in range(n))

    long, half, other, short = words("a", 50), words("b", 30), words("c", 20), words("d", 49)
    rows = [
        (1, "\n".join(["one", long, "two", half, other, "three", short, "end"])),
        (2, "\n".join(["four", long, "five"])),
        (3, "\n".join(["six", half, other, "seven", other, half])),
        (4, "\n".join(["eight", short, "nine", "two", half])),
        (5, "\n".join(["ten", long, "two", "eleven", long])),
        (6, long),
    ]
    docs = spark.createDataFrame([(*row, "", "") for row in rows], SCHEMA)
    found = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(docs).collect()}
    assert found == {
        1: (rows[0][1], 0),
        2: ("four\nfive", 1),
        3: ("\n".join(["six", "seven", other, half]), 2),
        4: (rows[3][1], 0),
        5: ("ten\neleven", 3),
        6: ("", 1),
    }
