"""Merkle manifests: one digest for a whole table, and a short proof for each of its rows.

Rows are the leaves of a tree for each group, and the groups' roots are the leaves of one tree
above them. Two neighbours are joined by the digest of both, and a last single node by its own.
Only every tenth level is stored. The levels between are made again from the stored nodes below
them, one small aligned subtree at a time, when proofs are asked for.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256
from itertools import zip_longest
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Levels from one stored level to the next: a subtree of 2**STEP nodes is worked on at once.
STEP = 10

_SIDES = T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())])
PATH = T.StructField("path", T.ArrayType(_SIDES))


def leaf(*columns: Column) -> Column:
    """Digest of a row: of each column's length in bytes, a colon and its text, or ``-`` for a null."""
    texts = [x.cast("string") for x in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x), F.lit(":"), x), F.lit("-")) for x in texts]), 256)


def folded(node: Column, path: Column) -> Column:
    """The root that a node and its path give: equal to the stored root only if nothing was changed."""
    return F.aggregate(path, node, lambda below, side: F.sha2(F.concat(side["before"], below, side["after"]), 256))


class Forest(NamedTuple):
    """The stored levels of many trees, leaves first: tree, height, position and node (the digest).

    ``height`` is that of the whole tree. The leaves have all columns of the rows.
    """

    levels: list[DataFrame]
    step: int

    def roots(self) -> DataFrame:
        """``tree, node`` of each tree's root."""
        tops = [x.where(_is_root(k, self.step)).select("tree", "node") for k, x in enumerate(self.levels)]
        found = tops[0]
        for top in tops[1:]:
            found = found.union(top)
        return found


def _is_root(stored: int, step: int) -> Column:
    """Whether a node of the so-manieth stored level is the root of its tree."""
    return F.col("height").between((stored - 1) * step + 1 if stored else 0, stored * step)


def subtree(nodes: list[str], steps: int) -> list[list[str]]:
    """The nodes of an aligned subtree level by level, from the given ones up."""
    levels = [nodes]
    for _ in range(steps):
        pairs = zip_longest(levels[-1][::2], levels[-1][1::2], fillvalue="")
        levels.append([sha256((a + b).encode()).hexdigest() for a, b in pairs])
    return levels


def _leaves(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """Stores the rows in order and numbers them within their trees.

    Rows are dealt out by ranges, so a tree that holds most rows is spread over many tasks. Only
    one row for each range and tree tells how many leaves come before.
    """
    spark, by = rows.sparkSession, ["tree", *order, "node"]
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    rows.repartitionByRange(*by).sortWithinPartitions(*by).select("*", F.spark_partition_id().alias("_range"), place.alias("_place")).write.parquet(f"{path}/ordered")
    ordered = spark.read.parquet(f"{path}/ordered")
    runs = ordered.groupBy("tree", "_range").agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("_n").over(tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    leaves = F.sum("_n").over(tree)
    height = F.when(leaves > 1, F.length(F.bin(leaves - 1))).otherwise(0)
    runs.select("tree", "_range", (before - F.col("_first")).alias("_start"), height.alias("height")).write.parquet(f"{path}/runs")
    runs = spark.read.parquet(f"{path}/runs")  # its size is known, so Spark broadcasts it only while it is small
    return ordered.join(runs, ["tree", "_range"]).select(*rows.columns, "height", (F.col("_start") + F.col("_place")).alias("position"))


def _tops(low: int, step: int) -> Callable[[pa.Table], pa.Table]:
    """Makes the top node of an aligned subtree from its nodes of level ``low``."""

    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        first = block.slice(0, 1).to_pylist()[0]
        node = subtree(block["node"].to_pylist(), min(step, first["height"] - low))[-1][0]
        return pa.Table.from_pylist([first | {"position": first["position"] >> step, "node": node}], block.schema)

    return top


def grow(rows: DataFrame, order: list[str], path: str, step: int = STEP) -> Forest:
    """Builds a tree for each ``tree`` of the rows, with their ``node`` as leaves, and stores it in the new folder ``path``.

    Leaves are in the given order; equal ones are in the order of their digests. ``tree`` is not
    null. An empty table gives a forest without trees.
    """
    spark = rows.sparkSession
    levels = [_leaves(rows, order, path)]
    highest = spark.read.parquet(f"{path}/runs").agg(F.max("height")).first()[0] or 0
    for low in range(0, highest, step):
        nodes = levels[-1].where(F.col("height") > low).select("tree", "height", "position", "node")
        blocks = nodes.groupBy("tree", F.shiftright("position", step).alias("block"))
        blocks.applyInArrow(_tops(low, step), "tree string, height int, position bigint, node string").write.parquet(f"{path}/level={low + step}")
        levels.append(spark.read.parquet(f"{path}/level={low + step}"))
    return Forest(levels, step)


def _paths(low: int, step: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Adds to the nodes of an aligned subtree their paths to its top, followed by the top's own path."""

    def with_paths(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        steps = min(step, block["height"][0].as_py() - low)
        levels = subtree(block["node"].to_pylist(), steps)
        rest = above["path"][0].as_py()
        before, after = [], []
        for place in range(len(block)):
            for nodes in levels[:-1]:
                before.append(nodes[place - 1] if place % 2 else "")
                after.append(nodes[place + 1] if place % 2 == 0 and place + 1 < len(nodes) else "")
                place //= 2
            before += [x["before"] for x in rest]
            after += [x["after"] for x in rest]
        sides = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
        ends = pa.array(range(0, len(before) + 1, steps + len(rest)), pa.int32())
        return block.append_column("path", pa.ListArray.from_arrays(ends, sides))

    return with_paths


def proofs(forest: Forest, above: DataFrame | None = None) -> DataFrame:
    """All leaves with ``path``: what stands before and after the node at each level up to the root.

    ``above`` (tree, path) has the paths that go on from the trees' roots; else they end there.
    """
    if above is None:
        above = forest.roots().select("tree", F.array().cast(PATH.dataType).alias("path"))
    found = None
    for stored, nodes in reversed(list(enumerate(forest.levels))):
        paths = nodes.where(_is_root(stored, forest.step)).join(above, "tree").select(*nodes.columns, "path")
        if found is not None:
            low, step = stored * forest.step, forest.step
            inner = nodes.where(F.col("height") > low).groupBy("tree", F.shiftright("position", step).alias("block"))
            parents = found.select("tree", "position", "path").groupBy("tree", "position")
            paths = paths.union(inner.cogroup(parents).applyInArrow(_paths(low, step), T.StructType([*nodes.schema.fields, PATH])))
        found = paths
    return found


def with_proofs(rows: DataFrame, group: str, order: list[str], path: str, step: int = STEP) -> DataFrame:
    """The rows with ``subroot`` of their group, ``root`` of the whole table and the ``path`` of their ``node`` to it.

    Groups are in the order of their text's bytes, null first. Nulls in ``order`` come first.
    Repeated rows are leaves each. The trees are stored in the new folder ``path``. Columns
    named tree, height or position are replaced, and an empty table gives an empty result.
    """
    spark = rows.sparkSession
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    groups = grow(rows.drop("height", "position").withColumn("tree", tree), order, f"{path}/groups", step)
    groups.roots().write.parquet(f"{path}/subroots")
    subroots = spark.read.parquet(f"{path}/subroots")
    whole = grow(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node"), ["group"], f"{path}/whole", step)
    root = whole.roots().select(F.col("node").alias("root"))
    proofs(whole).select(F.col("group").alias("tree"), F.col("node").alias("subroot"), "path").crossJoin(root).write.parquet(f"{path}/roots")  # one root
    tops = spark.read.parquet(f"{path}/roots")
    found = proofs(groups, tops.select("tree", "path"))
    return found.join(tops.drop("path"), "tree").drop("tree", "height", "position")
