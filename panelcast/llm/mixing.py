"""A training mix that follows target weights over a tree of domains, languages and sources.

A token budget runs down the tree by weight. A branch that cannot fill its share passes the
rest to its siblings first; only what a whole family lacks goes to the families beside it. Each
leaf then gives documents in a seeded order, over several epochs where it may repeat.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.scratch import stored

#: Slices of each leaf's seeded order; only the slice that the budget ends in is sorted.
SLICES = 4096


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple[str, ...], float], tokens: int, epochs: int = 1
) -> DataFrame:
    """Add ``budget`` to rows of leaves that hold their ``tokens``.

    ``weights`` gives a branch by its path from the top, such as ("web", "en"), its weight
    among its siblings; others weigh 1. A leaf gives at most ``epochs`` times its tokens. The
    budgets add up to ``tokens``, or to all that the branches with a weight over 0 can give.
    """
    paths = [levels[:depth] for depth in range(1, len(levels) + 1)]
    # What lies below a branch of weight 0 adds nothing to the capacity of the branches above it.
    gives = functools.reduce(and_, [_weight(path, weights) > 0 for path in paths])
    table = leaves.withColumn("gives", F.when(gives, F.col("tokens")).otherwise(0))
    table = table.withColumn("budget", F.lit(float(tokens)))
    for path in paths:
        table = _share(table, path, weights, epochs)
    return table.drop("gives")


def _weight(path: Sequence[str], weights: Mapping[tuple[str, ...], float]) -> Column:
    """Weight of the branch at the end of ``path`` among its siblings."""
    weight = F.lit(1.0)
    for branch, value in weights.items():
        if len(branch) == len(path):
            same = [F.col(column).eqNullSafe(F.lit(name)) for column, name in zip(path, branch)]
            weight = F.when(functools.reduce(and_, same), F.lit(float(value))).otherwise(weight)
    return weight


def _share(table: DataFrame, path: Sequence[str], weights: Mapping[tuple[str, ...], float], epochs: int) -> DataFrame:
    """Share the parents' budgets among the branches at the end of ``path``.

    Branches are filled in the order of capacity by weight: while a branch's capacity lies under
    its share of what is left it is full, and the others divide the rest by weight.
    """
    inputs = table.columns
    branches = (
        table.groupBy(*path)
        .agg((F.sum("gives") * epochs).cast("double").alias("capacity"), F.first("budget").alias("above"))
        .withColumn("weight", _weight(path, weights))
        .where("weight > 0 and capacity > 0")
    )
    family = Window.partitionBy(*(path[:-1] or [F.lit(0)]))
    before = family.orderBy(F.col("capacity") / F.col("weight"), path[-1]).rowsBetween(Window.unboundedPreceding, -1)
    filled = F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(family) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    full = F.col("capacity") * weight_left <= F.col("weight") * (F.col("above") - filled)
    branches = branches.withColumn("full", full)
    rest = F.col("above") - F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(family)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(family)
    share = F.when(F.col("full"), F.col("capacity")).otherwise(F.greatest(rest, F.lit(0.0)) * F.col("weight") / open_weight)
    shares = branches.select(*(F.col(c).alias(f"_{c}") for c in path), share.alias("_share"))
    same = F.lit(True)
    for column in path:
        same = same & F.col(column).eqNullSafe(F.col(f"_{column}"))
    joined = table.join(shares, same, "left")
    return joined.select(*(c for c in inputs if c != "budget"), F.coalesce("_share", F.lit(0.0)).alias("budget"))


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[tuple[str, ...], float],
    tokens: int | None = None,
    epochs: int = 1,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Choose documents so that each branch gets its weighted share of ``tokens`` words.

    ``levels`` names the levels of the tree from the top, each with the column that gives a
    document's branch; NULL is a branch too. ``tokens`` defaults to the words of all documents.
    A document comes once for each epoch that reaches it, with ``epoch`` from 1 on added or
    replaced. Within an epoch the documents follow a seeded hash of their id, and the leaf ends
    before the one that would exceed its budget. Documents without words are never chosen.
    """
    names = [f"level_{k}" for k in range(len(levels))]
    order = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    own = docs.select(
        F.struct(*(docs[c] for c in docs.columns if c != "epoch")).alias("doc"),
        *(column.cast("string").alias(name) for name, column in zip(names, levels.values())),
        order.alias("place"),
        F.pmod(order, F.lit(SLICES)).alias("slice"),
        F.col(text_col).alias("text"),
    ).where(F.rlike("text", F.lit(r"\S")))
    # Words are counted once; all budgets follow from a few numbers per leaf.
    counts = own.groupBy(*names, "slice").agg(F.sum(F.regexp_count("text", F.lit(r"\S+"))).alias("n"))
    slices = stored(counts, "mix-slices")
    leaves = slices.groupBy(*names).agg(F.sum("n").alias("tokens"))
    total = tokens if tokens is not None else leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = leaf_budgets(leaves, names, weights, total, epochs)
    # In whole tokens; a budget that rounding put just under its number still counts as that number.
    budgets = budgets.withColumn("budget", F.floor(F.col("budget") + F.lit(0.01)))
    rest = F.col("budget") % F.col("tokens")
    budgets = budgets.withColumn("rest", rest).withColumn("whole", F.floor((F.col("budget") - rest) / F.col("tokens")))
    # A row per leaf. Once written, its size is known and the documents need not be shuffled to it.
    ends = stored(_last_slices(slices, budgets, names), "mix-ends")
    return _chosen(own, ends, names, docs.columns)


def _last_slices(slices: DataFrame, budgets: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per leaf: whole epochs, the slice that its last epoch ends in, and the tokens left for it."""
    joined = slices.join(budgets.select(*(F.col(c).alias(f"_{c}") for c in names), "whole", "rest"), _same(names))
    before = Window.partitionBy(*names).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    reached = joined.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    last = reached.where(F.col("before") <= F.col("rest")).groupBy(*(F.col(c).alias(f"_{c}") for c in names))
    return last.agg(
        F.first("whole").alias("whole"),
        F.max("slice").alias("end"),
        F.max(F.struct("slice", (F.col("rest") - F.col("before")).alias("left")))["left"].alias("left"),
    )


def _same(names: Sequence[str]) -> Column:
    same = F.lit(True)
    for name in names:
        same = same & F.col(name).eqNullSafe(F.col(f"_{name}"))
    return same


def _chosen(own: DataFrame, ends: DataFrame, names: Sequence[str], columns: Sequence[str]) -> DataFrame:
    joined = own.join(ends, _same(names))
    epochs = F.col("whole") + F.when(F.col("slice") < F.col("end"), 1).otherwise(0)
    early = joined.where(epochs > 0).withColumn("epoch", F.explode(F.sequence(F.lit(1), epochs.cast("int"))))
    running = Window.partitionBy(*names).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    late = joined.where("slice = end").withColumn("n", F.regexp_count("text", F.lit(r"\S+")))
    late = late.withColumn("sum", F.sum("n").over(running)).where(F.col("sum") <= F.col("left"))
    late = late.withColumn("epoch", (F.col("whole") + 1).cast("int"))
    fields = [F.col("doc").getField(c).alias(c) for c in columns if c != "epoch"]
    return early.select(*fields, "epoch").unionAll(late.select(*fields, "epoch"))
