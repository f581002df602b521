"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.scratch import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked node ``id``: ``component``, the smallest node it can be reached from.

    ``links`` has the columns ``a`` and ``b``. In each step every node points to its smallest
    neighbour and the links are drawn between those, until none is left; the number of steps
    grows with the logarithm of the longest path. Links of a node to itself and NULLs are
    ignored.
    """
    links = stored(links.select("a", "b").where("a != b").distinct(), "links")
    steps = []
    while not links.isEmpty():
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "step")
        steps.append(step)
        ends = links.join(step, "a").select(F.col("to").alias("x"), F.col("b").alias("a")).join(step, "a")
        links = stored(ends.select(F.col("x").alias("a"), F.col("to").alias("b")).where("a != b").distinct(), "links")
    if not steps:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = steps[-1].select(F.col("a").alias("id"), F.col("to").alias("component"))
    for step in reversed(steps[:-1]):
        later = found.select(F.col("id").alias("to"), "component")
        found = step.join(later, "to", "left").select(F.col("a").alias("id"), F.coalesce("component", "to").alias("component"))
    return found
