"""Best documents for each query by word statistics, found without reading whole postings.

One scan counts the query terms of every document and stores them. Tasks then turn blocks of
documents into posting lists sorted by impact, the score a term adds to a document, and read the
lists of a query from the top, all equally deep. What was read of a document bounds its score from
below; adding the last impact read from each of its other lists bounds it from above. Reading goes
on until every document whose upper bound reaches the k-th best lower bound has equal bounds, so
membership, ties and scores are final. The best of one block raise the bar for the next one.

No posting crosses the network: only the k best documents of each query and task do.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.scratch import stored
from panelcast.llm.words import ALPHANUMERIC, find_words, text_buffer

#: Text of queries that are searched at once; more are searched in further passes.
QUERY_BYTES = 8 << 20
#: Documents and postings of one block of posting lists.
BLOCK_DOCS = 1 << 14
BLOCK_POSTINGS = 1 << 22
#: Postings read from each list at first; every further step reads four times as deep.
FIRST_DEPTH = 64
#: Groups into which the results of tasks are reduced before the last ranking of a query.
RANK_GROUPS = 32


class Queries(NamedTuple):
    """Terms of a set of queries: ``vocabulary`` holds their sorted hashes, ``terms`` indices into it."""

    ids: list
    terms: list[np.ndarray]
    vocabulary: np.ndarray


class Postings(NamedTuple):
    """Lists of a block, one after another: those of term t lie from ``start[t]`` to ``start[t + 1]``."""

    start: np.ndarray
    doc: np.ndarray
    impact: np.ndarray
    docs: int


def query_blocks(queries: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[Queries]:
    """Queries with at least one term, in blocks of bounded text. Rows that share an id are one query."""
    texts, size = {}, 0
    ordered = queries.select(id_col, text_col).where(F.col(text_col).isNotNull()).orderBy(id_col, text_col)
    for query, text in ordered.toLocalIterator():
        if size > block_bytes and query not in texts:
            yield from _query_block(texts)
            texts, size = {}, 0
        texts[query] = f"{texts[query]} {text}" if query in texts else text
        size += len(text)
    yield from _query_block(texts)


def _query_block(texts: dict) -> Iterator[Queries]:
    words = find_words(*text_buffer(pa.array(list(texts.values()), pa.string())), ALPHANUMERIC, lower=True)
    vocabulary, index = np.unique(words.hash, return_inverse=True)
    terms = [np.unique(part) for part in np.split(index, np.searchsorted(words.row, np.arange(1, len(texts))))]
    held = [i for i, part in enumerate(terms) if len(part)]
    if held:
        ids = list(texts)
        yield Queries([ids[i] for i in held], [terms[i] for i in held], vocabulary)


def count_terms(docs: DataFrame, vocabulary: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """Per document its id, ``n`` terms with repeats, and ``term`` and ``tf`` of those in the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = find_words(*text_buffer(batch.column(1)), ALPHANUMERIC, lower=True)
            place = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1)
            known = vocabulary[place] == words.hash
            keys, tf = np.unique(words.row[known] * len(vocabulary) + place[known], return_counts=True)
            row, term = np.divmod(keys, len(vocabulary))
            offsets = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.bincount(words.row, minlength=batch.num_rows), pa.int64()),
                    pa.ListArray.from_arrays(offsets, pa.array(term, pa.int32())),
                    pa.ListArray.from_arrays(offsets, pa.array(tf, pa.int64())),
                ],
                ["doc", "n", "term", "tf"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(count, f"doc {kind}, n bigint, term array<int>, tf array<bigint>")


def term_weights(document_counts: dict[int, int], n_docs: int, n_terms: int) -> np.ndarray:
    """Weight of each term by the number of documents that hold it, in thousandths."""
    weights = np.zeros(n_terms, dtype=np.int64)
    for term, held in document_counts.items():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))
    return weights


def sort_postings(doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_docs: int, n_terms: int) -> Postings:
    order = np.lexsort((doc, -impact, term))
    start = np.searchsorted(term[order], np.arange(n_terms + 1))
    return Postings(start, doc[order], impact[order], n_docs)


def search(postings: Postings, terms: np.ndarray, k: int, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a block that may be among the k best of a query, with their final scores.

    ``found`` holds the scores of the best documents of earlier blocks.
    """
    start, stop = postings.start[terms], postings.start[terms + 1]
    terms_held = stop > start
    start, stop = start[terms_held], stop[terms_held]
    depth = FIRST_DEPTH
    while True:
        end = np.minimum(start + depth, stop)
        # The next impact of each list bounds what it can still add to a document.
        ahead = np.where(end < stop, postings.impact[np.minimum(end, len(postings.impact) - 1)], 0)
        length = end - start
        read = np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)
        lower = np.zeros(postings.docs, dtype=np.int64)
        np.add.at(lower, postings.doc[read], postings.impact[read])
        upper = lower + ahead.sum()
        np.subtract.at(upper, postings.doc[read], np.repeat(ahead, length))
        bounds = np.concatenate([found, lower])
        bar = max(1, np.partition(bounds, -k)[-k]) if len(bounds) >= k else 1
        able = np.flatnonzero(upper >= bar)
        if (lower[able] == upper[able]).all():
            return able, lower[able]
        depth *= 4


def best_documents(counts: DataFrame, queries: Queries, query_type: str, weights: np.ndarray, n_docs: int,
                   n_terms: int, k: int) -> DataFrame:
    """The k best documents of every query within each partition: ``query``, ``doc`` and ``score``."""
    doc_type = counts.schema["doc"].dataType.simpleString()

    def impacts(n: np.ndarray, term: np.ndarray, tf: np.ndarray) -> np.ndarray:
        length = 50 + (50 * n * n_docs) // n_terms
        return weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 20 * length))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, pa.Table] = {}
        nothing = np.zeros(0, np.int64)
        for table in _blocks(batches):
            row = np.repeat(np.arange(len(table)), np.diff(table["term"].combine_chunks().offsets.to_numpy()))
            term, tf = (table[c].combine_chunks().flatten().to_numpy() for c in ("term", "tf"))
            impact = impacts(table["n"].to_numpy()[row], term, tf)
            postings = sort_postings(row, term, impact, len(table), len(weights))
            for i, terms in enumerate(queries.terms):
                docs, scores = search(postings, terms, k, best[i]["score"].to_numpy() if i in best else nothing)
                if len(docs):
                    able = pa.table({"doc": table["doc"].take(pa.array(docs)), "score": scores})
                    able = pa.concat_tables([best[i], able]) if i in best else able
                    best[i] = able.sort_by([("score", "descending"), ("doc", "ascending")])[:k]
        for i, table in best.items():
            query = pa.array([queries.ids[i]]).take(pa.array(np.zeros(len(table), np.int64)))
            yield from table.add_column(0, "query", query).combine_chunks().to_batches()

    return counts.mapInArrow(rank, f"query {query_type}, doc {doc_type}, score bigint")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Arrow batches joined to blocks of bounded documents and postings."""
    waiting, docs, postings = [], 0, 0
    for batch in batches:
        waiting.append(batch)
        docs += batch.num_rows
        postings += len(batch.column("term").flatten())
        if docs >= BLOCK_DOCS or postings >= BLOCK_POSTINGS:
            yield pa.Table.from_batches(waiting)
            waiting, docs, postings = [], 0, 0
    if docs:
        yield pa.Table.from_batches(waiting)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   query_id_col: str = "item_id", query_text_col: str = "text",
                   query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every query.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are
    lower-cased. A term counts once for a query. Its weight falls with the number of documents that
    hold it, and its share in a document rises with its frequency against the document's length.

    Columns: the query's id, ``rank`` from 1, the document's id and ``score``; equal scores rank by
    ascending document id. NULL and empty texts have no terms: such queries give no rows, and such
    documents are never found. Query rows that share an id are one query; documents that share an
    id are ranked each on its own. Without documents or queries there are no rows. Other columns
    are ignored.
    """
    query_type = queries.schema[query_id_col].dataType.simpleString()
    doc_type = docs.schema[id_col].dataType.simpleString()
    ranked = docs.sparkSession.createDataFrame(
        [], f"`{query_id_col}` {query_type}, rank int, `{id_col}` {doc_type}, score bigint"
    )
    for block in query_blocks(queries, query_id_col, query_text_col, query_bytes):
        counts = stored(count_terms(docs, block.vocabulary, id_col, text_col), "term-counts")
        n_docs, n_terms = counts.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        if not n_docs:
            break
        # One row for each query term.
        held = dict(counts.select(F.explode("term").alias("term")).groupBy("term").count().collect())
        weights = term_weights(held, n_docs, len(block.vocabulary))
        ranks = best_documents(counts, block, query_type, weights, n_docs, n_terms, k)
        ranks = ranks.withColumn("part", F.spark_partition_id() % RANK_GROUPS)
        for keys in (["query", "part"], ["query"]):
            order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc"))
            ranks = ranks.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked = ranked.unionAll(ranks.select("query", "rank", "doc", "score"))
    return ranked
