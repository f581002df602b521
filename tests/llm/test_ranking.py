"""Ranked search against a brute-force version, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from panelcast.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs: list[tuple], queries: dict, k: int) -> set[tuple]:
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    found = set()
    for query, text in queries.items():
        scores = []
        for doc, own in counts:
            length = 50 + 50 * sum(own.values()) * n_docs // max(1, total)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 20 * length))
                for t in {*terms(text)} & own.keys()
            )
            scores += [(-score, doc)] if score else []
        found |= {(query, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.mark.parametrize("block_docs, depth, query_bytes", [(1 << 14, 64, 1 << 20), (7, 1, 50)])
def test_best_documents_match_brute_force(spark, monkeypatch, block_docs, depth, query_bytes):
    monkeypatch.setattr(ranking, "FIRST_DEPTH", depth)
    monkeypatch.setattr(ranking, "BLOCK_DOCS", block_docs)
    rng = random.Random(5)
    pool = [f"t{k}" for k in range(40)] + ["É", "日本", "Ab"]

    def text(n):
        return rng.choice([" ", ", "]).join(rng.choices(pool, weights=[1 / (k + 1) for k in range(len(pool))], k=n))

    docs = [(k, text(rng.choice([1, 5, 60]))) for k in range(150)]
    docs += [(k + 200, "t3 t3 t7") for k in range(30)] + [(900, None), (901, ""), (902, "?!"), (903, "t1 " * 30_000)]
    queries = [(f"q{k}", text(rng.choice([1, 4, 30]))) for k in range(12)]
    odd = [("none", None), ("blank", " - "), ("unknown", "zzz"), ("q1", queries[1][1]), ("two", "t3"), ("two", "T7"), ("long", "t9 " * 9000)]
    found = ranking.rank_documents(
        spark.createDataFrame([(k, t, 1.5) for k, t in docs], "doc_id bigint, text string, score double").repartition(3),
        spark.createDataFrame([(k, t, 0) for k, t in queries + odd], "item_id string, text string, rank int"),
        k=10,
        query_bytes=query_bytes,
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    want = brute_force(docs, dict([*queries, ("unknown", "zzz"), ("two", "t3 t7"), ("long", "t9")]), 10)
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_reading_stops_early_when_the_best_are_known():
    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, key):
            if isinstance(key, np.ndarray) and key.size > 1:
                Counted.read = max(Counted.read, key.size)
            return super().__getitem__(key)

    docs = np.arange(10_000)
    impact = 10_000 - docs
    lists = ranking.sort_postings(docs, np.zeros(10_000, int), impact, 10_000, 1)
    found, scores = ranking.search(lists._replace(doc=lists.doc.view(Counted)), np.array([0]), 5, np.zeros(0, int))
    assert scores[np.argsort(-scores)][:5].tolist() == [10_000, 9_999, 9_998, 9_997, 9_996]
    assert Counted.read <= 64


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert ranking.rank_documents(docs.limit(0), items).collect() == []
    assert ranking.rank_documents(docs, items.limit(0)).collect() == []
    assert ranking.rank_documents(docs.withColumn("text", docs.text.substr(9, 1)), items).collect() == []
