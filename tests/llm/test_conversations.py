"""Repair of conversations against a search through all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict

from panelcast.llm import conversations
from panelcast.llm.conversations import repair_conversations, report_repairs

SCHEMA = "conv_id bigint, turn int, role string, text string, fault string"
NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def cheapest(turns: list[tuple]) -> tuple[int, str, tuple]:
    """Cost, edits and turns of the best repair: the first complete one by cost, then by edits."""
    heap = [(0, "", 0, "", ())]
    while True:
        cost, edits, i, last, out = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, edits, out
        role = NEXT[last]
        if not edits.endswith("II"):
            heapq.heappush(heap, (cost + 5, edits + "I", i, role[0], (*out, (role, ""))))
        if i < len(turns):
            own, text, fault = turns[i]
            heapq.heappush(heap, (cost + 2, edits + "D", i + 1, last, out))
            if fault not in ("blank", "duplicate"):
                more = 5 if fault else 0
                heapq.heappush(heap, (cost + more + 1, edits + "R", i + 1, role[0], (*out, (role, text))))
                if own[:1] == role[0] or (last == "" and own[:1] == "s"):
                    heapq.heappush(heap, (cost + more, edits + "K", i + 1, own[0], (*out, (own, text))))


def brute_force(rows: list[tuple]) -> dict:
    talks, found = defaultdict(list), {}
    for conv, turn, role, text, _ in rows:
        talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    for conv, turns in talks.items():
        seen, judged, numbers = set(), [], {n for known, n, _, _ in turns if known}
        for _, _, role, text in sorted(turns):
            rest = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
            fault = "blank" if not rest else "duplicate" if (role, text) in seen else None if rest[-1] in ".!?" else "truncated"
            seen.add((role, text))
            judged.append((role, text, fault))
        faults = Counter(fault for _, _, fault in judged)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        cost, edits, out = cheapest(judged)
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()
        found[conv] = (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, edits, digest), out
    return found


def made_up_rows() -> list[tuple]:
    rng = random.Random(6)
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "cut", " \n", None, "Ends. \t", "é?", "日本"]
    rows = []
    for conv in [*range(150), None]:
        for turn in range(rng.randrange(1, 8)):
            role = rng.choice(roles) if rng.random() < 0.4 else ("user", "assistant")[turn % 2]
            text = rng.choice(texts) if rng.random() < 0.5 else f"Turn {turn}."
            number = None if rng.random() < 0.1 else turn * rng.choice([1, 1, 2])
            rows += [(conv, number, role, text, "clash")] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


def test_repairs_match_a_search_through_all_edits(spark):
    rows = made_up_rows()
    turns = spark.createDataFrame(rows, SCHEMA)
    want = brute_force(rows)
    reports = report_repairs(turns).collect()
    assert {row.conv_id: tuple(row)[1:] for row in reports} == {conv: report for conv, (report, _) in want.items()}
    assert len(reports) == len(want)
    repaired = defaultdict(list)
    for row in repair_conversations(turns).orderBy("position").collect():
        assert row.position == len(repaired[row.conv_id]) and row.edit in "KRI"
        repaired[row.conv_id].append((row.role, row.text))
    assert repaired == {conv: list(out) for conv, (_, out) in want.items() if out}


def test_a_long_conversation_spills_and_spans_batches(spark, monkeypatch):
    rows = [(5, k, ("user", "assistant")[k % 2], f"Text {k}. " + "x! " * (k % 50), None) for k in range(3000) if k % 97]
    monkeypatch.setattr(conversations, "MEMORY_BYTES", 10_000)
    monkeypatch.setattr(conversations.Conversation.__init__, "__defaults__", (10_000,))
    batches = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        turns = spark.createDataFrame(rows, SCHEMA)
        report = report_repairs(turns).first()
        text = [(row.role, row.text) for row in repair_conversations(turns).orderBy("position").collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batches)
    assert report.gaps == sum(k % 97 == 0 for k in range(1, 2999))
    assert len(report.audit.replace("I", "")) == len(rows)
    assert [role for role, _ in text] == ["user", "assistant"] * (len(text) // 2)
    assert report.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in text).encode()).hexdigest()


def test_an_empty_table_gives_no_rows(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert report_repairs(turns).collect() == repair_conversations(turns).collect() == []
