"""Repair of conversations whose turns were lost, emptied, repeated, cut off or mislabelled.

A repaired conversation may open with a system turn and then alternates between user and
assistant, ending with the assistant. The cheapest edits that lead there are found in one pass:
turns are brought together by conversation and sorted from the last one back, and tasks carry the
least cost of completing the conversation from each state across Arrow batches. Each turn leaves
behind the best edit for every state. Read back from the first turn on, these give the edits in
order, and the alphabetically least ones among equally cheap ones.

A conversation of any length needs bounded memory: turns that wait for its first one spill to a
temporary file of the task. Only the string of its edits grows with it.
"""

from __future__ import annotations

import functools
import hashlib
import pickle
import tempfile
from collections import Counter
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
RELABEL_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
#: Size of the turns of a conversation that a task keeps in memory.
MEMORY_BYTES = 16 << 20

#: States by what the conversation has so far: nothing, a system turn, a user turn last, an assistant turn last.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that continues each state, and the state after it.
NEXT_ROLE = ("user", "user", "assistant", "user")
NEXT_STATE = (USER, USER, ASSISTANT, USER)
#: Cost of ending the conversation in each state, and whether that takes an insertion.
END_COSTS = (0, 2 * INSERT_COST, INSERT_COST, 0)
END_EDITS = " II "


def _kept(state: int, initial: str) -> int | None:
    """State after a turn whose role has this initial; None if it may not come here."""
    if initial == NEXT_ROLE[state][0]:
        return NEXT_STATE[state]
    return SYSTEM if initial == "s" and state == START else None


@functools.cache
def best_edits(initial: str, fault: str | None, later: tuple[int, ...]) -> tuple[str, tuple[int, ...]]:
    """Best edit of a turn for every state before it, and the costs from there to the end.

    ``later`` has the costs after the turn. Edits are Delete, Insert a turn before this one, Keep
    and Relabel; the first in the alphabet wins among equal costs.
    """
    options = []
    for state in range(4):
        costs = {"D": DELETE_COST + later[state]}
        if fault not in ("blank", "duplicate"):
            whole = TRUNCATED_COST if fault == "truncated" else 0
            kept = _kept(state, initial)
            if kept is not None:
                costs["K"] = whole + later[kept]
            costs["R"] = RELABEL_COST + whole + later[NEXT_STATE[state]]
        options.append(costs)
    costs = [min(o.values()) for o in options]
    for _ in range(2):  # At most two insertions lead from any state to any other.
        costs = [min(c, INSERT_COST + costs[after]) for c, after in zip(costs, NEXT_STATE)]
    for state, option in enumerate(options):
        option["I"] = INSERT_COST + costs[NEXT_STATE[state]]
    edits = "".join(min(e for e, c in o.items() if c == cost) for o, cost in zip(options, costs))
    return edits, tuple(costs)


class Backlog:
    """Turns that are read back in reverse; all but the newest wait in a temporary file."""

    def __init__(self, memory_bytes: int):
        self.memory_bytes = memory_bytes
        self.recent: list[tuple] = []
        self.size = 0
        self.file: BinaryIO | None = None
        self.chunks: list[int] = []

    def push(self, edits: str, role: str, text: str) -> None:
        self.recent.append((edits, role, text))
        self.size += 64 + len(role) + len(text)
        if self.size > self.memory_bytes:
            self.file = self.file or tempfile.TemporaryFile()
            self.chunks.append(self.file.tell())
            pickle.dump(self.recent, self.file)
            self.recent, self.size = [], 0

    def drain(self) -> Iterator[tuple]:
        yield from reversed(self.recent)
        while self.chunks:
            self.file.seek(self.chunks.pop())
            yield from reversed(pickle.load(self.file))
        if self.file:
            self.file.close()


class Conversation:
    """Turns of one conversation, added from the last one back."""

    def __init__(self, key: object, memory_bytes: int = MEMORY_BYTES):
        self.key = key
        self.turns = Backlog(memory_bytes)
        self.faults = Counter()
        self.illegal = 0
        self.costs, self.base = END_COSTS, 0
        self.later_initial: str | None = None
        self.last_turn = self.first_turn = None
        self.distinct_turns = 0

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        initial = role[:1]
        if self.later_initial is not None:
            self.illegal += initial + self.later_initial not in ("su", "ua", "au")
        self.later_initial = initial
        self.faults[fault] += 1
        if turn is not None and turn != self.first_turn:
            self.last_turn = turn if self.last_turn is None else self.last_turn
            self.first_turn = turn
            self.distinct_turns += 1
        edits, costs = best_edits(initial if initial in ("s", "u", "a") else "", fault, self.costs)
        # Only differences matter for the edits, so few different costs are ever looked up.
        least = min(costs)
        self.costs, self.base = tuple(c - least for c in costs), self.base + least
        self.turns.push(edits, role, text)

    @property
    def cost(self) -> int:
        return self.base + self.costs[START]

    @property
    def gaps(self) -> int:
        return 0 if self.last_turn is None else self.last_turn - self.first_turn + 1 - self.distinct_turns

    def repaired(self) -> Iterator[tuple[str, str, str]]:
        """(edit, role, text) from the first turn on, deleted turns included. Can be read once."""
        state = START
        for edits, role, text in self.turns.drain():
            while edits[state] == "I":
                yield "I", NEXT_ROLE[state], ""
                state = NEXT_STATE[state]
            edit = edits[state]
            if edit == "R":
                role = NEXT_ROLE[state]
            yield edit, role, text
            if edit != "D":
                state = _kept(state, role[:1])
        while END_EDITS[state] == "I":
            yield "I", NEXT_ROLE[state], ""
            state = NEXT_STATE[state]


def _sorted_turns(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns by conversation from the last one back, each with its first fault.

    Repeated turns are found by a window over equal ones, so that no task remembers all texts of
    a conversation.
    """
    rows = turns.select(
        F.col(id_col).alias("id"),
        F.col(turn_col).cast("bigint").alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    same = Window.partitionBy("id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~end.isin(*SENTENCE_ENDS), "truncated")
    judged = rows.withColumn("copy", F.row_number().over(same)).withColumn("fault", fault)
    order = [F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"), F.desc("copy")]
    return judged.repartition("id").sortWithinPartitions("id", *order).drop("copy")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Conversation]:
    current = None
    for batch in batches:
        for key, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or key != current.key:
                if current is not None:
                    yield current
                current = Conversation(key)
            current.add(*turn)
    if current is not None:
        yield current


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size."""
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += 64 + sum(len(value) for value in row if isinstance(value, str))
        if size > MEMORY_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), schema.types)], schema=schema)
            waiting, size = [], 0
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), schema.types)], schema=schema)


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """The turns of every conversation after its cheapest repair.

    Blank turns and repetitions of an earlier turn's role and text are deleted. Other turns may be
    deleted, take another role, or stay although their last sentence has no end; empty turns may be
    inserted. Columns: the id, ``position`` from 0, the role, the text, and ``edit``: Keep,
    Relabel or Insert by initial.

    Turns without a number come first, and turns of one number are ordered by role and text. NULL
    texts are blank and NULL roles fit nowhere. Rows without an id are one conversation. One of which
    nothing is left, like an empty table, gives no rows. Other columns are ignored.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches, first = _with_type(batches)
        rows = (
            (talk.key, position, role, text, edit)
            for talk in _conversations(batches)
            for position, (edit, role, text) in enumerate(t for t in talk.repaired() if t[0] != "D")
        )
        names = ["id", "position", "role", "text", "edit"]
        types = [first, pa.int64(), pa.string(), pa.string(), pa.string()]
        yield from _batches(rows, pa.schema(zip(names, types)))

    key = f"`{id_col}` {turns.schema[id_col].dataType.simpleString()}"
    ordered = _sorted_turns(turns, id_col, turn_col, role_col, text_col)
    return ordered.mapInArrow(repair, f"{key}, position bigint, `{role_col}` string, `{text_col}` string, edit string")


def report_repairs(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """What is wrong with every conversation, and what ``repair_conversations`` does about it.

    Columns: the id; ``gaps``, turn numbers that are missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated``, turns by their first fault; ``illegal``, neighbours
    whose roles may not follow each other; ``cost``; ``audit``, the initials of all edits in order;
    ``repaired_sha256`` of the repaired turns as lines ``role:text``.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches, first = _with_type(batches)
        names = ["id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
        types = [first, *[pa.int64()] * 6, pa.string(), pa.string()]
        yield from _batches(map(_report, _conversations(batches)), pa.schema(zip(names, types)))

    key = f"`{id_col}` {turns.schema[id_col].dataType.simpleString()}"
    ordered = _sorted_turns(turns, id_col, turn_col, role_col, text_col)
    return ordered.mapInArrow(
        report,
        f"{key}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
        "audit string, repaired_sha256 string",
    )


def _report(talk: Conversation) -> tuple:
    digest, audit, separator = hashlib.sha256(), bytearray(), ""
    for edit, role, text in talk.repaired():
        audit += edit.encode()
        if edit != "D":
            digest.update(f"{separator}{role}:{text}".encode())
            separator = "\n"
    faults = [talk.faults[fault] for fault in ("blank", "duplicate", "truncated")]
    return talk.key, talk.gaps, *faults, talk.illegal, talk.cost, audit.decode(), digest.hexdigest()


def _with_type(batches: Iterator[pa.RecordBatch]) -> tuple[Iterator[pa.RecordBatch], pa.DataType]:
    """The batches, and the Arrow type of their first column."""
    first = next(batches, None)
    if first is None:
        return iter(()), pa.null()
    return (batch for part in ([first], batches) for batch in part), first.schema.types[0]
