"""Audit of delivered files: their sizes, unusable lines and repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DIGEST_PARTS = 8


def summarise_files(checked: DataFrame) -> DataFrame:
    """One row per file of parsed lines (``reason`` null if usable), with a digest of its content.

    ``file_name, landed_at, n_lines, n_rejected, content``. The digest adds up the SHA-256
    of all numbered lines in 32-bit parts, so a large file is summed by many tasks and never
    gathered. Files have equal digests when they hold the same lines at the same places.
    """
    hashed = checked.select(
        "file_name", "landed_at", "reason",
        F.sha2(F.concat_ws(":", F.col("line_no").cast("string"), "value").cast("binary"), 256).alias("sha"))
    parts = [F.sum(F.conv(F.substring("sha", 1 + 8 * i, 8), 16, 10).cast("bigint")) for i in range(_DIGEST_PARTS)]
    return hashed.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("n_rejected"),
        F.array(*parts).alias("content"),
    )


def name_copies(files: DataFrame) -> DataFrame:
    """Replaces ``content`` by ``copy_of``: the first file of the same table and content, null for that file.

    The first file landed earliest (an unknown time counts as oldest); ties go by name.
    """
    arrival = F.struct(F.col("landed_at").isNotNull(), "landed_at", "file_name")
    first = files.groupBy("table_name", "content").agg(F.min(arrival)["file_name"].alias("first"))
    return files.join(first, ["table_name", "content"]).select(
        "table_name", "file_name", "landed_at", "n_lines", "n_rejected",
        F.when(F.col("first") != F.col("file_name"), F.col("first")).alias("copy_of"))
