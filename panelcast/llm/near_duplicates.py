"""Documents whose sets of word shingles are nearly the same, and the groups they form.

Two documents link when their shingle sets have a Jaccard similarity of at least a percentage.
Documents that could have a partner are partitioned into groups of similar ones, and a token
matrix holds the union of tokens of each group. A document is then held against the groups: the
tokens that it shares with a group's union bound its similarity to every member, and only groups
that pass are opened. Links inside one component change nothing, so groups of a document's own
component stay closed, which keeps large families of copies from being compared pair by pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.scratch import stored
from panelcast.llm.sketch import Estimates, deal_parts, estimate_counts
from panelcast.llm.words import (
    NON_SPACE,
    WINDOW_BASES,
    find_words,
    mix,
    run_starts,
    sort_order,
    text_buffer,
    whole_windows,
    window_hashes,
)

#: Most documents of a group while groups are searched for links inside.
GROUP_SIZE = 128
#: Most documents of a group that others are held against, and most of those at a time.
MATRIX_GROUP_SIZE = 1024
ASKING = 2048
#: Groups are handled in bundles of about this many documents to a task.
BUNDLE_SIZE = 1024
#: Ways of partitioning the documents before the groups are held against each other.
PARTITIONINGS = 2
_SETS = "id bigint, n bigint, high bigint, low bigint, tokens array<bigint>"


def near_duplicate_components(
    docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: id, n_shingles, and component_id, the smallest id it is linked to by a chain.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A set holds the
    distinct runs of ``size`` words; a shorter text is one run. Two documents link when 100
    times the shared runs are at least ``percent`` times all runs of both. A NULL or blank text
    has an empty set and links with nothing, nor does a NULL id, whose component_id is NULL.
    Rows that share an id share its component.
    """
    sets = stored(_shingle_sets(docs, size, percent, id_col, text_col), "sets")
    linkable = sets.where("tokens is not null and id is not null")
    # Equal sets are one: only the smallest id of each goes on.
    same = linkable.groupBy("n", "high", "low").agg(F.min("id").alias("first"), F.min_by("tokens", "id").alias("tokens"))
    kept = stored(same.withColumnRenamed("first", "id"), "kept")
    copies = linkable.select("id", "n", "high", "low").join(kept.select("n", "high", "low", F.col("id").alias("b")), ["n", "high", "low"])
    links = copies.select(F.col("id").alias("a"), "b").where("a != b")

    near = None
    for k in range(PARTITIONINGS):
        found = _links_within_groups(kept, k, percent)
        near = found if near is None else near.unionAll(found)
    near = stored(near, "near")
    families = connected_components(near)
    labelled = stored(
        kept.drop("high", "low").join(families, "id", "left").withColumn("component", F.coalesce("component", "id")),
        "labelled",
    )
    across = _links_between_groups(labelled, percent)
    component = connected_components(links.unionAll(near).unionAll(across))
    return sets.join(component, "id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def _shingle_sets(docs: DataFrame, size: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """Per document: size of its shingle set, and its tokens if it could link with any other.

    Shared tokens occur at least twice in the corpus. A document with too few of those by their
    estimated counts, which are never too low, has no partner and its tokens are NULL. The
    others keep their repeated tokens, rarest first; all documents order them alike. ``high``
    and ``low`` are equal for equal sets and for them only.
    """
    parts = deal_parts(docs, id_col, text_col)
    bits = parts.slot_bits

    def tokens(rows: pa.Table) -> np.ndarray:
        return _shingles(rows["text"], size)[1]

    def select(rows: pa.Table, counts: pa.Table) -> pa.Table:
        row, token = _shingles(rows["text"], size)
        order = sort_order(token)
        row, token = row[order], token[order]
        seen = Estimates(counts, bits)(token)
        n = np.bincount(row, minlength=len(rows))
        repeated = np.bincount(row[seen > 1], minlength=len(rows))
        linkable = (100 * repeated >= percent * n) & (n > 0)
        keep = np.flatnonzero((seen > 1) & linkable[row])
        keep = keep[np.lexsort((seen[keep], row[keep]))]
        row, token = row[keep], token[keep]
        bounds = np.searchsorted(row, np.arange(len(rows) + 1))
        whole = np.where(repeated == n, 0, rows["id"].fill_null(0).to_numpy()).astype(np.uint64)
        digests = [
            np.diff(np.append(np.uint64(0), np.cumsum(mix(token ^ np.uint64(base))))[bounds]) + mix(whole) for base in WINDOW_BASES
        ]
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(token.view(np.int64)))
        lists = pa.compute.if_else(pa.array(linkable), lists, pa.scalar(None, lists.type))
        columns = [rows["id"], n, *(d.view(np.int64) for d in digests), lists]
        return pa.table(columns, ["id", "n", "high", "low", "tokens"])

    counts = estimate_counts(parts, tokens)
    return parts.docs.groupBy("part").cogroup(counts.groupBy("part")).applyInArrow(select, _SETS)


def _shingles(texts: pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each distinct shingle of every text."""
    words = find_words(*text_buffer(texts), NON_SPACE, lower=True)
    whole = whole_windows(words.row, size)
    rows, tokens = [words.row[: len(whole)][whole]], [window_hashes(words.hash, size)[whole]]
    n_words = np.bincount(words.row, minlength=len(texts))
    for k in range(1, size):
        short = np.flatnonzero(n_words == k)
        at = np.cumsum(n_words)[short] - k
        token = np.full(len(short), k, dtype=np.uint64)
        for j in range(k):
            token = mix(token * np.uint64(WINDOW_BASES[1]) + words.hash[at + j])
        rows.append(short)
        tokens.append(token)
    row, token = np.concatenate(rows), np.concatenate(tokens)
    tagged = mix(token + row.astype(np.uint64) * np.uint64(WINDOW_BASES[1]))
    order = sort_order(tagged)
    once = np.sort(order[run_starts(tagged[order])])
    return row[once], token[once]


def _grouped(docs: DataFrame, key: Column, seed: int, size: int) -> DataFrame:
    """Add ``group``: documents with one ``key``, dealt to groups of about ``size`` where more."""
    keyed = docs.withColumn("key", key)
    large = keyed.groupBy("key").agg(F.count("*").alias("members")).where(F.col("members") > size)
    deal = F.pmod(F.xxhash64("id", F.lit(seed)), F.ceil(F.coalesce("members", F.lit(1)) / size))
    return keyed.join(large, "key", "left").withColumn("group", F.xxhash64("key", deal)).drop("members", "key")


def _bundle(docs: DataFrame, n_docs: int) -> DataFrame:
    return docs.withColumn("bundle", F.pmod("group", F.lit(n_docs // BUNDLE_SIZE + 1)))


def _links_within_groups(docs: DataFrame, seed: int, percent: int) -> DataFrame:
    """Links found inside groups of documents that share their smallest token by a seeded hash.

    Each group is searched from pivots: the first document without a link is held against all.
    """
    smallest = F.array_min(F.transform("tokens", lambda token: F.xxhash64(token, F.lit(seed))))
    groups = _bundle(_grouped(docs.select("id", "n", "tokens"), smallest, seed, GROUP_SIZE), docs.count())

    def link(rows: pa.Table) -> pa.Table:
        found = []
        for members in _by_group(rows):
            left = np.ones(len(members.ids), dtype=bool)
            while left.sum() > 1:
                pivot = int(left.argmax())
                near = members.linked(members.tokens_of(pivot), members.n[pivot], percent)
                near[pivot] = False
                left[near] = False
                left[pivot] = False
                found += [(members.ids[pivot], other) for other in members.ids[near]]
        return _links(found)

    return groups.groupBy("bundle").applyInArrow(link, "a bigint, b bigint")


class _Members:
    """Documents of one group with their tokens end to end."""

    def __init__(self, ids: np.ndarray, n: np.ndarray, tokens: np.ndarray, bounds: np.ndarray):
        self.ids, self.n, self._tokens, self._bounds = ids, n, tokens, bounds
        self._owner = np.repeat(np.arange(len(ids)), np.diff(bounds))
        self._sorted = None

    def tokens_of(self, k: int) -> np.ndarray:
        return self._tokens[self._bounds[k] : self._bounds[k + 1]]

    def _shared(self, tokens: np.ndarray) -> tuple[int, np.ndarray]:
        """Tokens in the union of the group, and how many each member has."""
        if self._sorted is None:
            order = np.argsort(self._tokens, kind="stable")
            self._sorted = self._tokens[order], self._owner[order]
        known, owner = self._sorted
        tokens = np.sort(tokens)
        low, high = np.searchsorted(known, tokens), np.searchsorted(known, tokens, side="right")
        fill = high - low
        at = np.repeat(low, fill) + np.arange(fill.sum()) - np.repeat(np.cumsum(fill) - fill, fill)
        return int((fill > 0).sum()), owner[at]

    def linked(self, tokens: np.ndarray, n: int, percent: int) -> np.ndarray:
        """Which members link with a document of these repeated tokens and ``n`` shingles."""
        in_union, owners = self._shared(tokens)
        if 100 * in_union < percent * n:
            return np.zeros(len(self.ids), dtype=bool)
        both = np.bincount(owners, minlength=len(self.ids))
        return 100 * both >= percent * (self.n + n - both)


def _by_group(rows: pa.Table):
    rows = rows.combine_chunks().sort_by([("group", "ascending"), ("id", "ascending")]).combine_chunks()
    group, ids, n = (rows[c].to_numpy() for c in ("group", "id", "n"))
    lists = rows["tokens"].combine_chunks()
    offsets, tokens = lists.offsets.to_numpy(), lists.values.to_numpy()
    cuts = np.append(run_starts(group), len(group))
    for a, b in zip(cuts[:-1], cuts[1:]):
        members = _Members(ids[a:b], n[a:b], tokens[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        members.group = group[a]
        yield members


def _links(found: list[tuple[int, int]]) -> pa.Table:
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links_between_groups(docs: DataFrame, percent: int) -> DataFrame:
    """Links between documents of different components that grouping has not found.

    Two sets that link share a token among the first of each, so many that the rest could not
    reach the needed overlap alone. These tokens lead from a document to the groups of smaller
    components, whose sizes and later tokens must allow a link too. One link to a group is enough.
    """
    groups = stored(_grouped(docs, F.col("component"), 0, MATRIX_GROUP_SIZE), "groups")
    needed = F.ceil(F.col("n") * percent / 100)
    first = F.slice("tokens", F.lit(1), F.greatest(F.lit(0), F.size("tokens") - needed + 1).cast("int"))
    # The first shared token of a pair leaves room for no more shared ones than follow it.
    room = (F.size("tokens") - F.col("place")).alias("room")
    postings = groups.select("id", "n", "component", "group", "tokens", F.posexplode(first).alias("place", "token"))
    postings = postings.select("id", "n", "component", "group", "token", room)
    mixed = postings.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    postings = stored(postings.join(mixed.where("low < high").select("token"), "token", "left_semi"), "postings")
    matrix = postings.groupBy("token", F.col("group").alias("other"), F.col("component").alias("smaller")).agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.max("room").alias("most_room")
    )
    most_shared = F.least("room", "most_room")
    near = (
        (F.col("smaller") < F.col("component"))
        & (F.col("least") * percent <= F.col("n") * 100)
        & (F.col("n") * percent <= F.col("most") * 100)
        & (most_shared * (100 + percent) >= (F.col("n") + F.col("least")) * percent)
    )
    pairs = postings.select("token", "id", "n", "component", "room").join(matrix, "token").where(near).select("id", "other").distinct()
    pairs = stored(pairs, "pairs")
    columns = ["group", "id", "n", "tokens"]
    # A group that many documents ask is opened once for each part of them.
    asked = pairs.groupBy("other").agg(F.ceil(F.count("*") / ASKING).alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    asking = pairs.join(asked, "other").select("id", F.xxhash64("other", part).alias("opened")).join(groups.drop("group"), "id")
    asking = asking.withColumnRenamed("opened", "group").select(columns)
    part = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))
    opened = asked.select(F.col("other").alias("group"), "parts", part.alias("part")).join(groups.select(columns).toDF(*columns), "group")
    opened = opened.withColumn("group", F.xxhash64("group", "part")).select(columns)
    n_pairs = pairs.count()

    def open_groups(questions: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(questions) and len(rows):
            waiting = {x.group: x for x in _by_group(questions)}
            for group in _by_group(rows):
                own = waiting.get(group.group)
                for k in range(len(own.ids) if own else 0):
                    near = group.linked(own.tokens_of(k), own.n[k], percent)
                    if near.any():
                        found.append((own.ids[k], group.ids[near.argmax()]))
        return _links(found)

    bundles = _bundle(asking, n_pairs).groupBy("bundle").cogroup(_bundle(opened, n_pairs).groupBy("bundle"))
    return bundles.applyInArrow(open_groups, "a bigint, b bigint")
