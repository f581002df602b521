"""Packing into training sequences, on texts made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from panelcast.llm.packing import Piece, deal_steps, pack_documents, pack_pieces, word_ids

SCHEMA = "doc_id bigint, text string, length string, ids int"


@pytest.fixture(scope="module")
def tokenizer_json() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(folder, "word_bpe_49k.json").read_text(encoding="utf-8")


def whole_text_ids(tokenizer_json: str, text: str) -> list[int]:
    return word_ids(tokenizer_json).tokenizer.encode(text, add_special_tokens=False).ids


def test_ids_of_words_are_those_of_the_text(tokenizer_json):
    rng = random.Random(1)
    parts = ["don't", "RE-used", "été", "́", "  ", "\t", "\r\n", " ", " x", "\x1c", "\x85", "3,14", "…»,'s", "ΣΑΣ", "日本", "'"]
    for _ in range(300):
        text = "".join(rng.choice(parts) + rng.choice(["", " ", "\n"]) for _ in range(12))
        ids = np.frombuffer(word_ids(tokenizer_json).of_text(text), "<u4").tolist()
        assert ids == whole_text_ids(tokenizer_json, text), repr(text)


def test_every_token_lies_in_one_piece_of_a_full_sequence(spark, tokenizer_json):
    rng = random.Random(2)
    texts = [None, "", " \n", *[" ".join(f"w{rng.randrange(999)}" for _ in range(rng.choice([1, 9, 80, 700]))) for _ in range(60)]]
    texts.append("very long " * 9000)
    rows = [(k, text, "clash", 0) for k, text in enumerate(texts)]
    packed = pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), tokenizer_json, end_id=7).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packed:
        assert len(row.ids) == 4 * row.length > 0
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for k, text in enumerate(texts):
        own = sorted(pieces[k], key=lambda row: row.start)
        want = [*whole_text_ids(tokenizer_json, text or ""), 7]
        assert np.frombuffer(b"".join(row.ids for row in own), "<u4").tolist() == want
        assert [row.start for row in own] == np.cumsum([0] + [row.length for row in own])[:-1].tolist()
        assert {row.doc_tokens for row in own} == {len(want)}
    for own in sequences.values():
        own.sort(key=lambda row: row.offset)
        assert [row.offset for row in own] == np.cumsum([0] + [row.length for row in own])[:-1].tolist()
        assert {row.context for row in own} == {sum(row.length for row in own)}
        assert len({row.step_id for row in own}) == 1
        assert own[0].context.bit_count() == 1


def test_short_documents_stay_whole_and_fill_gaps():
    lengths = [1500, 548, 700, 300, 24, 256]
    documents = [Piece(k, 0, b"\0" * 4 * n, n) for k, n in enumerate(lengths)]
    windows = [(size, sorted(p.doc for p in window)) for size, step in pack_pieces(iter(documents)) for window in step]
    assert sorted(windows) == [(256, [5]), (1024, [2, 3, 4]), (2048, [0, 1])]


def test_steps_are_balanced():
    rng = random.Random(3)
    windows = [[Piece(0, 0, b"\0" * 4 * n, n) for n in rng.choice([[64], [32, 32], [16] * 4])] for _ in range(50)]
    steps = deal_steps(windows, 8)
    assert sorted(map(len, steps)) == [7] * 6 + [8]
    work = [sum(p.tokens**2 for window in step for p in window) / len(step) for step in steps]
    assert max(work) < 1.4 * min(work)


def test_memory_of_a_task_is_bounded():
    given, packed = 0, 0

    def documents():
        nonlocal given
        for k in range(3000):
            given += k % 900 + 1
            yield Piece(k, 0, b"\0" * 4 * (k % 900 + 1), k % 900 + 1)

    for size, step in pack_pieces(documents(), step_tokens=4096, pool_tokens=20_000):
        assert given - packed < 2 * 20_000 + 4 * 12 * 4096
        packed += size * len(step)
    assert packed == given


def test_an_empty_table_gives_no_rows(spark, tokenizer_json):
    assert pack_documents(spark.createDataFrame([], SCHEMA), tokenizer_json).collect() == []


def test_contexts_must_be_powers_of_two(spark, tokenizer_json):
    with pytest.raises(ValueError, match="powers of two"):
        pack_documents(spark.createDataFrame([], SCHEMA), tokenizer_json, contexts=(1000,))
