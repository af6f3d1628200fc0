"""Relational helpers over posts, lines and corpora."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_contains(df: DataFrame, col: str, needle: str) -> DataFrame:
    """Rows whose ``col`` contains ``needle`` as a literal, case-sensitive substring."""
    return df.where(F.col(col).contains(F.lit(needle)))


def count_matching_lines(df: DataFrame, col: str = "value", needles: Sequence[str] = ("a", "b")) -> DataFrame:
    """``needle, n_lines``: lines containing each needle, counted once per line, in one pass."""
    counts = df.agg(
        *[F.count_if(F.col(col).contains(F.lit(n))).alias(f"n{i}") for i, n in enumerate(needles)]
    )
    stacked = F.array(*[
        F.struct(F.lit(n).alias("needle"), F.col(f"n{i}").alias("n_lines")) for i, n in enumerate(needles)
    ])
    return counts.select(F.inline(stacked))


def corpus_term_totals(docs: DataFrame) -> DataFrame:
    """``term_index, total, doc_rows`` over ``label, indices, values`` rows (repeats count)."""
    entries = docs.select(F.inline(F.arrays_zip(F.col("indices").alias("term_index"), F.col("values").alias("v"))))
    return entries.groupBy("term_index").agg(
        F.sum("v").alias("total"), F.count(F.lit(1)).alias("doc_rows")
    ).select(F.col("term_index").cast("int"), "total", "doc_rows")


def post_id_conflicts(posts: DataFrame) -> DataFrame:
    """``label, n_versions, n_rows`` for ids seen with at least two distinct texts.

    Two aggregations (per id and text, then per id) instead of a distinct count, so a hot id
    is pre-aggregated map-side in both.
    """
    versions = posts.groupBy("label", "content").agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_versions"), F.sum("n").alias("n_rows")
    )
    return per_id.where(F.col("n_versions") >= 2)


def latest_versions(versions: DataFrame, key: str, order: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row that is greatest in ``order`` (nulls smallest).

    A ``max`` over a struct is a partially aggregated reduction, so a hot key is combined
    map-side instead of being sorted in one task.
    """
    ranked = F.struct(
        *[F.col(c).alias(f"__order_{i}") for i, c in enumerate(order)],
        *[F.col(c).alias(f"__keep_{c}") for c in keep],
    )
    best = versions.groupBy(key).agg(F.max(ranked).alias("__best"))
    return best.select(key, *[F.col(f"__best.__keep_{c}").alias(c) for c in keep])
