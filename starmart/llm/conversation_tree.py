"""The prefix tree of conversations: which openings are shared, by how many, and what sharing them saves.

A node stands for the first turns that some conversations have in common.
Equal conversations are collapsed first into one sequence with a weight and a
list of the conversations that end there; sequences that others continue are
told from leaves by an anti-join; then the weighted prefixes of the distinct
sequences are added up. An opening is known by a 128-bit fingerprint, the
exclusive or of a hash per turn and place, so no text is shuffled and no step
walks the tree level by level. The turns of one conversation are put in order
by one task, which spills to disk where they are many.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import common_keys, lookup
from starmart.session import new_run_dir
from starmart.sources.sinks import stored_copy

_NODE = ["depth", "a", "b"]
_AS_NODE = ["parent_depth AS depth", "parent_a AS a", "parent_b AS b"]


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every prefix of every conversation, with that of the whole and the bytes from its last turn on."""
    said = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    turns = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(*said).alias("x"), F.xxhash64(F.lit(1), *said).alias("y"), F.octet_length(said[1]).cast("long").alias("bytes")
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    turns = turns.withColumn("depth", F.row_number().over(order).cast("long"))
    turns = turns.withColumn("x", F.xxhash64("depth", "x", "y")).withColumn("y", F.xxhash64("y", "depth", "x"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("conv_id")
    turns = turns.select(
        "*",
        F.bit_xor("x").over(so_far).alias("a"),
        F.bit_xor("y").over(so_far).alias("b"),
        F.count(F.lit(1)).over(whole).alias("length"),
        (F.sum("bytes").over(whole) - F.sum("bytes").over(so_far) + F.col("bytes")).alias("bytes_on"),
    )
    parent = [(F.col("depth") - 1).alias("parent_depth"), F.expr("a ^ x").alias("parent_a"), F.expr("b ^ y").alias("parent_b")]
    return turns.select("conv_id", *_NODE, *parent, "length", "bytes_on")


def _ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined, ascending conversation ids of every node that some end at; ids stream by."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha, done = None, None, []

        def rows() -> pa.RecordBatch:
            columns = zip(*done, strict=True) if done else ([], [], [], [])
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
            arrays = [pa.array(list(c), type=t) for c, t in zip(columns, types, strict=True)]
            return pa.RecordBatch.from_arrays(arrays, names=[*_NODE, "ends_sha256"])

        for batch in batches:
            for *at, conv_id in zip(*(batch.column(c).to_pylist() for c in [*_NODE, "conv_id"]), strict=True):
                if at != node:
                    if node is not None:
                        done.append((*node, sha.hexdigest()))
                    node, sha = at, hashlib.sha256(str(conv_id).encode())
                else:
                    sha.update(f",{conv_id}".encode())
            yield rows()
            done.clear()
        if node is not None:
            done.append((*node, sha.hexdigest()))
        yield rows()

    ordered = ends.select(*_NODE, "conv_id").repartition(*_NODE).sortWithinPartitions(*_NODE, "conv_id")
    return ordered.mapInArrow(digest, "depth long, a long, b long, ends_sha256 string")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix tree of ``turns`` (conv_id: a whole number, turn, role, text).

    Turns are ordered by ``turn``, NULL first; equal ones by a hash of role and
    text. A NULL role or text counts as empty, repeated rows are turns of their own, and turns
    without conv_id are left out. ``conversations`` (conv_id) may name further
    conversations that have no turn.

    Returns one row per node, from the root (depth 0, no turn) on: conv_id (the smallest
    conversation that begins with the node's turns), depth, parent_conv_id
    (NULL for the root), n_convs (how many begin so), n_children, n_leaves
    (nodes without children in its subtree, itself included), saved_tokens
    (bytes of text that need no second pass in its subtree, if every node's last turn is
    processed once instead of once per conversation) and ends_sha256
    (SHA-256 of the comma-joined ids of the conversations that end there). No conversations, no rows.
    """
    folder = new_run_dir(turns.sparkSession, "conversation_tree")
    prefixes = stored_copy(_prefixes(turns), f"{folder}/prefixes")
    whole = prefixes.where("depth = length").select("conv_id", *_NODE)
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct()
        silent = silent.join(whole, "conv_id", "left_anti")
        nothing = [F.lit(0).cast("long").alias(c) for c in _NODE]
        whole = whole.unionByName(silent.select("conv_id", *nothing))
    whole = stored_copy(whole, f"{folder}/whole")

    sequences = whole.groupBy(*_NODE).agg(F.count(F.lit(1)).alias("weight"), F.min("conv_id").alias("conv_id"))
    paths = prefixes.join(sequences.select("conv_id", "weight"), "conv_id")
    paths = stored_copy(paths, f"{folder}/paths")
    continued = paths.selectExpr(*_AS_NODE).distinct()
    leaves = sequences.join(continued, _NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))

    first = paths.groupBy(*_NODE).agg(F.min("conv_id").alias("conv_id"))
    # The smallest conversation of a node is so for all nodes below that it passes: it counts their bytes, once.
    own = first.groupBy("conv_id").agg(F.min("depth").alias("own_depth"))
    own = own.join(paths.select("conv_id", F.col("depth").alias("own_depth"), F.col("bytes_on").alias("own_bytes")), ["conv_id", "own_depth"])
    paths = paths.join(leaves, "conv_id", "left").join(own, "conv_id", "left")
    once = F.when(F.col("own_bytes").isNull(), 0).otherwise(F.least("bytes_on", "own_bytes"))
    figures = [
        F.min("conv_id").alias("conv_id"),
        F.sum("weight").alias("n_convs"),
        F.count("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * F.col("bytes_on") - once).alias("saved_tokens"),
    ]
    parents = [F.min(f"parent_{c}").alias(f"parent_{c}") for c in _NODE]
    nodes = paths.groupBy(*_NODE).agg(*figures, *parents)
    nodes = stored_copy(nodes, f"{folder}/nodes")

    top = nodes.where("depth = 1").agg(
        F.greatest(F.coalesce(F.sum("n_leaves"), F.lit(0)), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens"),
    )
    root = whole.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    # Both sides are a single row.
    root = root.join(top, F.lit(True)).select("*", *[F.lit(0).cast("long").alias(c) for c in _NODE])
    tree = nodes.unionByName(root, allowMissingColumns=True)

    children = nodes.selectExpr(*_AS_NODE).groupBy(*_NODE).agg(F.count(F.lit(1)).alias("n_children"))
    named = tree.select(*[F.col(c).alias(f"parent_{c}") for c in _NODE], F.col("conv_id").alias("parent_conv_id"))
    key = [f"parent_{c}" for c in _NODE]
    tree = lookup(tree, named, key, common=common_keys(nodes, key))
    tree = tree.join(children, _NODE, "left").join(_ends(whole), _NODE, "left")
    return tree.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
