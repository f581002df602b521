"""Packing of tokenised documents into training sequences of several context lengths.

Every document is routed to the shortest context that holds it; the part of a long document that
fills whole windows of the longest context is cut off first. Windows are opened for the longest
documents that wait. Their gaps take the longest documents of the shorter tiers that still fit,
and what then stays open is closed with the beginning of a waiting document. So every sequence
is full, and there is about one cut for each. The sequences of a context length are dealt to
steps that hold as many tokens and about as much attention work as each other.

Each partition of the input packs its own documents from a pool of bounded size: texts are not
shuffled and a frequent source or a very long text asks for no more memory. At the end of a
partition the rest of its pool goes into ever shorter windows, again without padding.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: Context lengths, powers of two.
CONTEXTS = (2048, 1024, 512, 256)
#: Tokens of one training step.
STEP_TOKENS = 1 << 16
#: Tokens that wait in a task before it packs, and those it then leaves waiting.
POOL_TOKENS = 1 << 20
CACHED_WORDS = 1 << 20
CACHED_LENGTH = 64


class WordIds(dict):
    """Token ids of words as little-endian 32-bit numbers, looked up in the tokenizer once.

    For vocabularies that drop white space, so that a text's ids are those of its words.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_WORD_IDS: dict[str, WordIds] = {}


def word_ids(tokenizer_json: str) -> WordIds:
    """The lookup of a tokenizer, kept for later tasks of the same Python worker."""
    if tokenizer_json not in _WORD_IDS:
        _WORD_IDS.clear()
        _WORD_IDS[tokenizer_json] = WordIds(tokenizer_json)
    return _WORD_IDS[tokenizer_json]


class Piece(NamedTuple):
    """Consecutive tokens of one document; ``ids`` has four bytes for each."""

    doc: object
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def tokens(self) -> int:
        return len(self.ids) // 4

    def part(self, first: int, last: int) -> Piece:
        """The tokens from ``first`` to before ``last`` of this piece."""
        return self._replace(start=self.start + first, ids=self.ids[4 * first : 4 * last])


class Pool:
    """Pieces that wait for a window, by length. Bit n of ``lengths`` says whether one has n tokens."""

    def __init__(self):
        self.pieces: dict[int, list[Piece]] = defaultdict(list)
        self.lengths = 0
        self.tokens = 0

    def add(self, piece: Piece) -> None:
        self.pieces[piece.tokens].append(piece)
        self.lengths |= 1 << piece.tokens
        self.tokens += piece.tokens

    def longest(self, at_most: int | None = None) -> int:
        """Length of the longest waiting piece, or of the longest one that fits; 0 if none does."""
        lengths = self.lengths if at_most is None else self.lengths & ((2 << at_most) - 1)
        return max(0, lengths.bit_length() - 1)

    def take(self, n: int) -> Piece:
        piece = self.pieces[n].pop()
        if not self.pieces[n]:
            self.lengths ^= 1 << n
        self.tokens -= n
        return piece

    def window(self, size: int) -> list[Piece]:
        """Pieces of exactly ``size`` tokens in all; the pool must hold as many."""
        placed, gap = [], size
        while gap:
            fits = self.longest(gap)
            if fits:
                placed.append(self.take(fits))
            else:
                document = self.take(self.longest())
                placed.append(document.part(0, gap))
                self.add(document.part(gap, document.tokens))
            gap -= placed[-1].tokens
        return placed


def deal_steps(windows: list[list[Piece]], per_step: int) -> list[list[list[Piece]]]:
    """Windows of one length as steps of at most ``per_step``, whose sizes differ by one at most.

    The windows with the longest pieces, which cost the most attention, are dealt first and in
    turns of alternating direction.
    """
    n = -(-len(windows) // per_step)
    steps = [[] for _ in range(n)]
    windows = sorted(windows, key=lambda w: -sum(piece.tokens**2 for piece in w))
    for i, window in enumerate(windows):
        turn, place = divmod(i, n)
        steps[n - 1 - place if turn % 2 else place].append(window)
    return steps


def pack_pieces(documents: Iterator[Piece], contexts=CONTEXTS, step_tokens: int = STEP_TOKENS,
                pool_tokens: int = POOL_TOKENS) -> Iterator[tuple[int, list[list[Piece]]]]:
    """Steps of full sequences from whole documents: (context length, sequences)."""
    contexts = sorted(contexts)
    longest, pool = contexts[-1], Pool()
    waiting: dict[int, list[list[Piece]]] = defaultdict(list)

    def pack(keep: int) -> None:
        while pool.tokens > keep:
            size = next(c for c in contexts if c >= pool.longest())
            if size > pool.tokens:
                size = 1 << (pool.tokens.bit_length() - 1)
            waiting[size].append(pool.window(size))

    for document in documents:
        whole = document.tokens - document.tokens % longest
        waiting[longest] += [[document.part(i, i + longest)] for i in range(0, whole, longest)]
        if whole < document.tokens:
            pool.add(document.part(whole, document.tokens))
        if pool.tokens >= 2 * pool_tokens:
            pack(pool_tokens)
        for size, windows in waiting.items():
            per_step = max(1, step_tokens // size)
            if len(windows) >= 8 * per_step:
                waiting[size] = []
                yield from ((size, step) for step in deal_steps(windows, per_step))
    pack(0)
    for size, windows in waiting.items():
        yield from ((size, step) for step in deal_steps(windows, max(1, step_tokens // size)))


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 1, contexts=CONTEXTS,
                   step_tokens: int = STEP_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    ``tokenizer_json`` is the content of a tokenizer file whose vocabulary drops white space.
    Every document ends with ``end_id``. Columns: the id; ``start``, tokens of the document
    before the piece; ``length``; ``ids``, little-endian 32-bit token ids; ``doc_tokens``;
    ``sequence_id`` and ``offset`` in it; ``context``, the length of the sequence; ``step_id``.

    A sequence is as long as its context. The last ones of a partition may be shorter powers of
    two. NULL and empty texts are documents of one token. Rows that share an id are packed as
    documents of their own; other columns are ignored. An empty table gives no rows. The result
    depends on how the input is partitioned: store a shuffled table before packing it.
    """
    if any(c & (c - 1) or c < 1 for c in contexts):
        raise ValueError(f"context lengths must be powers of two, got {contexts}")
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (f"`{id_col}` {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, "
              "sequence_id bigint, offset bigint, context int, step_id bigint")
    end = array("I", [end_id]).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = word_ids(tokenizer_json)
        kinds: list[pa.DataType] = []

        def documents() -> Iterator[Piece]:
            for batch in batches:
                kinds[:] = [batch.column(0).type]
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    tokens = ids.of_text(text.as_py() or "") + end
                    yield Piece(doc, 0, tokens, len(tokens) // 4)

        # Partitions number their sequences and steps apart from each other.
        sequence = step_id = TaskContext.get().partitionId() << 36
        rows: list[tuple] = []
        for context, step in pack_pieces(documents(), contexts, step_tokens):
            for window in step:
                offset = 0
                for piece in window:
                    rows.append((piece.doc, piece.start, piece.tokens, piece.ids, piece.doc_tokens,
                                 sequence, offset, context, step_id))
                    offset += piece.tokens
                sequence += 1
            step_id += 1
            if len(rows) >= 10_000:
                yield _batch(rows, kinds[0])
                rows = []
        if rows:
            yield _batch(rows, kinds[0])

    return docs.select(id_col, text_col).mapInArrow(pack, schema)


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    names = ["doc", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "context", "step_id"]
    big = pa.int64()
    types = [id_type, big, big, pa.binary(), big, big, big, pa.int32(), big]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
