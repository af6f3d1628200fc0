"""Exact duplicates by sorting texts: equal texts become neighbours and are compared in full."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A text with more than one in this many rows is grouped before the shuffle, not sorted.
HOT_SHARE = 200

RESULTS = ["keep_id", "group_size", "kept", "text_sha256"]


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def folded(text: Column) -> Column:
    """All letters in lower case: the same for equal texts, and faster than ``normalised``."""
    return F.lower(F.coalesce(text, F.lit("")))


def outline(text: Column) -> Column:
    """A cheap hash that equal texts share: of the length in bytes and both ends."""
    text = F.coalesce(text, F.lit(""))
    return F.xxhash64(F.octet_length(text), folded(F.left(text, F.lit(40))), folded(F.right(text, F.lit(40))))


def hot_outlines(documents: DataFrame) -> list[int]:
    """Outlines of more than one row in HOT_SHARE: fewer than HOT_SHARE values at any size."""
    counts = documents.groupBy(outline(F.col("text")).alias("outline")).count()
    limit = documents.count() // HOT_SHARE
    return [x.outline for x in counts.where(F.col("count") > max(limit, 1)).collect()]


def mark_copies(documents: DataFrame, keep: str = "smallest") -> DataFrame:
    """Adds to every row its group of equal texts: keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty. The
    row with the smallest ``doc_id`` of a group is ``kept``, or the largest if ``keep`` says
    so; of rows that repeat that id, each one is. Columns of the result's names are replaced,
    and an empty table gives an empty result.

    Sampled splitters deal the rows out by the beginning of the text and a hash of the whole,
    so that splitters stay short. Each part is then sorted on disk as needed, and whole
    texts are compared between neighbours. A text that makes up much of the table would fill
    one part: its rows are counted where they are read, and only their SHA-256 is joined.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    rows = documents.drop(*RESULTS).select(F.struct("*").alias("row"))
    text = F.col("row.text")
    hot = hot_outlines(documents)
    is_hot = outline(text).isin(hot) if hot else F.lit(False)

    spread = rows.where(~is_hot).withColumn("head", folded(F.left(text, F.lit(16)))).withColumn("digest", F.xxhash64(folded(text)))
    equal = Window.partitionBy("head", "digest", "same")
    marked = (
        spread.repartitionByRange("head", "digest")
        .withColumn("same", normalised(text))
        .select("row", best("row.doc_id").over(equal).alias("keep_id"), F.count("*").over(equal).alias("group_size"), F.sha2("same", 256).alias("text_sha256"))
    )
    if hot:
        copies = rows.where(is_hot).withColumn("text_sha256", F.sha2(normalised(text), 256))
        groups = copies.groupBy("text_sha256").agg(best("row.doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        marked = marked.unionByName(copies.join(groups, "text_sha256").select(*marked.columns))
    return marked.select("row.*", "keep_id", "group_size", (F.col("row.doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
