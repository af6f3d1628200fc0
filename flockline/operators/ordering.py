"""Order-dependent operators: gap-free row indexes, runs of near-equal values, top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flockline.session import intermediate_table

_PART_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def _in_order(df: DataFrame, cols: Sequence[Column]) -> DataFrame:
    """A written table of the rows with the range ``__part`` they fall into and their place ``__at`` in it.

    Ranges are sampled anew whenever a plan runs, so the rows are stored for later passes.
    """
    ranged = df.repartitionByRange(*cols).sortWithinPartitions(*cols).withColumn("__at", F.monotonically_increasing_id())
    return intermediate_table(ranged.withColumn("__part", F.shiftright("__at", _PART_BITS)), "ordered")


def _earlier_parts() -> WindowSpec:
    """The rows of all earlier parts, in a table with one row for each part."""
    return Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)


def with_row_index(df: DataFrame, order_by: Sequence[Column | str], name: str = "row_index") -> DataFrame:
    """Number rows 0, 1, 2, ... without gaps in the given order, without a global window.

    Rows are range-partitioned and sorted on ``order_by`` (a hot prefix of the key is split
    across partitions by the range sampler), each row gets its position inside its
    partition, and a prefix sum over the per-partition counts (one row per partition, a
    bounded table) gives the offset of each partition.
    """
    ranged = _in_order(df, [F.col(c) if isinstance(c, str) else c for c in order_by])
    counts = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = F.sum("__n").over(_earlier_parts())
    offsets = counts.select("__part", F.coalesce(before, F.lit(0)).alias("__offset"))
    local = F.col("__at") - F.shiftleft(F.col("__part"), _PART_BITS)
    return (
        ranged.join(F.broadcast(offsets), "__part")
        .withColumn(name, F.col("__offset") + local)
        .drop("__at", "__part", "__offset")
    )


def with_tie_value(df: DataFrame, value: str, tolerance: float = 1e-12) -> DataFrame:
    """Adds ``tie_value``: the highest value of the run of near-equal values that a row is in.

    A run ends where the next lower value is more than ``tolerance`` times smaller. Runs are found
    in the sorted rows themselves, so rows that share one value are spread over many tasks; each
    part of the rows learns from a table with one row per part how the part before it ended.
    A null value has a null ``tie_value``.
    """
    v = F.col(value)
    rows = _in_order(df, [F.desc_nulls_last(value), F.xxhash64(*df.columns)])
    ends = rows.groupBy("__part").agg(F.min(value).alias("low"))
    ends = ends.select("__part", F.last("low").over(_earlier_parts()).alias("__before"))
    in_part = Window.partitionBy("__part").orderBy("__at")
    rows = rows.join(F.broadcast(ends), "__part").withColumn("__above", F.coalesce(F.lag(value).over(in_part), F.col("__before")))
    is_start = F.col("__above").isNull() | (F.col("__above") - v > tolerance * F.abs("__above"))
    rows = rows.withColumn("__head", F.last(F.when(is_start, v), ignorenulls=True).over(in_part))
    heads = rows.groupBy("__part").agg(F.min("__head").alias("head"))
    earlier = F.last("head", ignorenulls=True).over(_earlier_parts())
    heads = heads.select("__part", earlier.alias("__carried"))
    found = rows.join(F.broadcast(heads), "__part")
    return found.select(*df.columns, F.when(v.isNotNull(), F.coalesce("__head", "__carried")).alias("tie_value"))


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    position: str = "position",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.

    ``row_number() <= k`` lets Spark insert a partial window-group limit before the shuffle,
    so every map task forwards at most ``k`` rows per group: a hot group costs no more than
    a cold one.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)
