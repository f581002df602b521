"""The corpus pipeline over a small folder of tables made up for the tests."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelcast.llm.scratch import stored

DOCS = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("lang", pa.string()), ("source", pa.string()),
                  ("n_chars", pa.int64())])


def _write(folder, docs, items, labels):
    rows = [(k, t, lang, source, len(t or "")) for k, t, lang, source in docs]
    columns = list(zip(*rows)) or [()] * 5
    pq.write_table(pa.table([pa.array(c, t) for c, t in zip(columns, DOCS.types)], schema=DOCS), folder / "documents.parquet")
    pq.write_table(pa.table({"item_id": pa.array([k for k, _ in items], pa.int64()),
                             "text": pa.array([t for _, t in items], pa.string())}), folder / "benchmark.parquet")
    pq.write_table(pa.table({"doc_id": pa.array([k for k, _ in labels], pa.int64()),
                             "quality": pa.array([q for _, q in labels], pa.int32())}), folder / "labels.parquet")


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    rng = random.Random(9)

    def prose(n=120):
        return " ".join("".join(rng.choices(["ka", "lo", "mi", "tu", "re", "so"], k=3)) for _ in range(n)) + "."

    docs = [(k, prose(), "en", f"src{k % 4 * 5}") for k in range(120)]
    docs += [(k, "".join(rng.choices("#$%{}<>;|0123", k=700)), "en", "src0") for k in range(200, 260)]  # Junk.
    item = prose(30)
    docs += [(300, docs[5][1], "en", "src5"), (301, docs[6][1].replace("ka", "lo", 1), "de", "src5"),
             (302, f"{prose()} {item} {prose()}", "en", "src5"), (303, None, None, None), (304, "", "en", None)]
    labels = [(k, 1) for k in range(0, 120, 2)] + [(k, 0) for k in range(200, 260, 2)] + [(303, None)]
    _write(folder, docs, [(1, item), (2, None)], labels)
    return str(folder)


def test_stages_remove_junk_copies_and_benchmarks_only(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, corpus), name)
        assert docs.columns == columns
    kept = {r.doc_id for r in docs.collect()}
    assert not kept & {*range(200, 260), 300, 301, 302}
    assert len(set(range(120)) - kept) <= 3, "clean documents are lost"
    mixed = {r.doc_id for r in corpus_pipeline.STAGES[-1][1](spark, docs, corpus).collect()}
    assert mixed <= kept - {303, 304} and len(mixed) > 90


def test_report_follows_the_stages(spark, corpus):
    rows = corpus_pipeline.stage_report(spark, corpus).collect()
    groups = {(r.lang, r.source) for r in rows}
    assert (None, None) in groups and ("de", "src5") in groups
    assert len(rows) == len(groups) * len(corpus_pipeline.STAGES)
    by_stage = {(r.lang, r.source, r.stage_no): r for r in rows}
    for lang, source in groups:
        for number in range(2, 6):
            before, row = by_stage[lang, source, number - 1], by_stage[lang, source, number]
            assert row.documents_in == before.documents_in - before.documents_removed >= 0
            assert row.words_in == before.words_in - before.words_removed >= 0
    removed = {name: sum(r.documents_removed for r in rows if r.stage == name) for name, _ in corpus_pipeline.STAGES}
    assert sum(r.documents_in for r in rows if r.stage_no == 1) == 185
    assert removed["quality"] >= 60 and removed["decontamination"] == 1


def test_an_empty_corpus_stays_empty(spark, tmp_path):
    _write(tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_texts_stay_in_place_when_few_documents_go(spark):
    docs = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    gone = docs.repartition(3).groupBy("doc_id").count().where("doc_id % 10 = 0").select("doc_id")
    kept = corpus_pipeline._without(docs, gone, "gone")
    assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
    assert kept.count() == 90
