"""Cheaper answers to counting questions over the follower graph."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockline.session import intermediate_table


def approx_account_count(edges: DataFrame, rsd: float = 0.005) -> DataFrame:
    """``n_accounts``: HyperLogLog++ estimate of the distinct ids at either end of an edge.

    One pass with fixed-size sketches merged map-side; ``rsd`` 0.005 keeps the estimate
    well within 2% of the exact count.
    """
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.agg(F.approx_count_distinct("id", rsd).cast("double").alias("n_accounts"))


def top_followed(edges: DataFrame, n: int = 100, broadcast_limit: int = 100_000) -> DataFrame:
    """The ``n`` accounts with the most distinct followers: ``id, followers_estimate``.

    Avoids de-duplicating every (follower, followee) pair of the graph. Line counts per
    followee (one partially aggregated pass) bound the follower counts from above. The
    exact follower counts of the ``n`` accounts with the most lines give a lower bound
    ``L`` for the n-th largest follower count, so only followees with at least ``L`` lines
    can belong to the top ``n``; only their edges are de-duplicated. The result is exact.
    """
    edges = edges.select("src", "dst").persist(StorageLevel.MEMORY_AND_DISK)
    lines = edges.groupBy("dst").agg(F.count(F.lit(1)).alias("lines")).persist(StorageLevel.MEMORY_AND_DISK)
    probe = lines.orderBy(F.desc("lines"), F.asc("dst")).limit(n)  # n rows
    probe_counts = (
        edges.join(F.broadcast(probe.select("dst")), "dst", "left_semi")
        .select("dst", "src").distinct()
        .groupBy("dst").agg(F.count(F.lit(1)).alias("followers"))
    )
    bound_row = probe_counts.orderBy(F.desc("followers")).limit(n).agg(F.min("followers").alias("b")).first()
    bound = int(bound_row["b"] or 0) if bound_row else 0
    candidates = lines.where(F.col("lines") >= bound).select("dst")
    n_candidates = candidates.count()
    side = F.broadcast(candidates) if n_candidates <= broadcast_limit else candidates
    followers = (
        edges.join(side, "dst", "left_semi")
        .select("dst", "src").distinct()
        .groupBy("dst").agg(F.count(F.lit(1)).alias("followers"))
    )
    top = followers.orderBy(F.desc("followers"), F.asc("dst")).limit(n)
    top = top.select(F.col("dst").alias("id"), F.col("followers").cast("double").alias("followers_estimate"))
    found = intermediate_table(top, "top-followed")
    lines.unpersist()
    edges.unpersist()
    return found
