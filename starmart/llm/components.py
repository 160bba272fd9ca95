"""Connected components of a link table, by repeated contraction.

Each round points every node at the smallest neighbour (or itself), follows
these pointers a few steps, and replaces both ends of every link by the node
they now point at. Links within one node disappear, so the table shrinks
quickly; what remains is written to the shared folder each round, which cuts
the lineage and survives lost executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import new_run_dir
from starmart.sources.sinks import stored_copy


def components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (a, b) to the smallest node that it is connected to: (node, component)."""
    folder = new_run_dir(links.sparkSession, "components")
    links = links.select("a", "b").where("a != b")
    moves: list[DataFrame] = []
    while True:
        links = stored_copy(links, f"{folder}/links-{len(moves)}")
        if links.isEmpty():
            break
        both = links.union(links.select("b", "a"))
        to = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
        to = to.select("node", F.least("node", "b").alias("component"))
        for _ in range(2):
            to = _followed(to, to)
        to = stored_copy(to, f"{folder}/moves-{len(moves)}")
        moves.append(to)
        for end in ("a", "b"):
            links = links.join(to.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("component", end)
        links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct()
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return reduce(_followed, moves)


def _followed(nodes: DataFrame, to: DataFrame) -> DataFrame:
    """Replace each node's component by what ``to`` maps that component to, if anything."""
    step = to.select(F.col("node").alias("component"), F.col("component").alias("next"))
    return nodes.join(step, "component", "left").select("node", F.coalesce("next", "component").alias("component"))
