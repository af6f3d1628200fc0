"""Tests of follow recommenders on follows that came later than those they know."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockline.operators.communities import community_sizes
from flockline.operators.skew import HotKeySplit


def later_follows(known: DataFrame, later: DataFrame) -> DataFrame:
    """``src, dst``: the distinct follows among ``later`` that ``known`` lacks, without self-follows."""
    pairs = later.select("src", "dst").where("src != dst").distinct()
    return pairs.join(known.select("src", "dst").distinct(), ["src", "dst"], "left_anti")


def suggested_follows(follows: DataFrame, labels: DataFrame, suggestions: DataFrame) -> DataFrame:
    """``src, dst, by_community, position``: which recommender had suggested each of ``follows``.

    ``labels`` are the communities (``id, community``), whose members are suggested to each other,
    and ``suggestions`` the ranked ones (``user, position, id``). Follows of or by accounts
    without a community are left out. No community is spread out into pairs of its members.
    """
    home = lambda name: labels.select("id", F.col("community").alias(name))
    by_src = HotKeySplit(follows, "src").join(home("src_home"), "id").select("src", "dst", "src_home")
    both = HotKeySplit(by_src, "dst").join(home("dst_home"), "id")
    pairs = both.select("src", "dst", (F.col("src_home") == F.col("dst_home")).alias("by_community"))
    ranked = suggestions.select(F.col("user").alias("src"), F.col("id").alias("dst"), F.col("position").cast("int"))
    return pairs.join(ranked, ["src", "dst"], "left")


def recommender_report(found: DataFrame, known: DataFrame, labels: DataFrame, suggestions: DataFrame) -> DataFrame:
    """``recommender, suggestions, share``: suggestions to all accounts, and the share of later follows among them.

    Communities suggest every member to every other who does not follow it yet, which is counted
    from their sizes. The share is null where no follow was tested.
    """
    sizes = community_sizes(labels, known.where("src != dst"))
    made = {
        "community": sizes.agg(F.sum(F.expr("members * (members - 1) - internal_edges")).alias("suggestions")),
        "followees": suggestions.agg(F.count(F.lit(1)).alias("suggestions")),
    }
    hits = found.agg(F.avg(F.col("by_community").cast("int")).alias("community"), F.avg(F.col("position").isNotNull().cast("int")).alias("followees"))
    rows = [n.crossJoin(hits).select(F.lit(name).alias("recommender"), "suggestions", F.col(name).alias("share")) for name, n in made.items()]
    return rows[0].union(rows[1])
