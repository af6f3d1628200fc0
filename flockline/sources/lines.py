"""Line tables: the common input of every parser."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flockline.functions.text import strip_cr


def load_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a line table stored as Parquet."""
    return spark.read.parquet(path)


def load_text_files(spark: SparkSession, folder: str, numbered: bool = False) -> DataFrame:
    """Read every file under ``folder`` as lines, split at LF only.

    CRLF lines keep their trailing CR, as in a stored line table. The file path stands in
    for ``file_name`` and the file's modification time for ``landed_at``. ``line_no`` is the
    line's position in its file if ``numbered``, which reads the files twice, and else null.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(folder)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
        )
    )
    if not numbered:
        return raw.select("file_name", F.lit(None).cast("bigint").alias("line_no"), "value", "landed_at")
    # Places rise by one within a split, so each split needs only the number of lines before it.
    splits = raw.groupBy("file_name", "start").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    shifts = splits.select(
        "file_name", "start", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    # One row for each split of the input files.
    return raw.join(F.broadcast(shifts), ["file_name", "start"]).select(
        "file_name", (F.col("place") + F.col("shift")).alias("line_no"), "value", "landed_at")


def read_lines(lines: DataFrame) -> DataFrame:
    """One row per line with one trailing CR removed; nothing else changes."""
    return lines.select(strip_cr(F.col("value")).alias("value"))


def apply_error_policy(parsed: DataFrame, what: str, on_error: str) -> DataFrame:
    """With ``on_error='fail'`` a rejected line raises inside the task that meets it.

    ``parsed`` carries a ``reason`` column that is null for valid lines. With
    ``on_error='drop'`` it is returned unchanged and the caller filters.
    """
    if on_error == "drop":
        return parsed
    if on_error != "fail":
        raise ValueError("on_error must be 'drop' or 'fail'")
    message = F.concat(
        F.lit(f"malformed {what} line "), F.coalesce(F.col("file_name"), F.lit("?")),
        F.lit(":"), F.coalesce(F.col("line_no").cast("string"), F.lit("?")),
        F.lit(" ("), F.col("reason"), F.lit(")"),
    )
    return parsed.withColumn(
        "reason", F.when(F.col("reason").isNotNull(), F.raise_error(message)).cast("string")
    )


def land_in_order(lines: DataFrame, landing: str, waves: int, landed: Callable[[], None] | None = None) -> None:
    """Writes a line table to new folders under ``landing``, in the order in which its files landed.

    A file lands at its earliest ``landed_at``; files without one come last, and ties go by name.
    The files are dealt into ``waves`` deliveries of about as many files, one after the other, so a
    stream that takes the oldest first gets them in that order. ``landed`` is called after each delivery,
    which then has a file from every task; without it a delivery is one file, for streams that take
    one file at a time.
    """
    order = Window.orderBy(F.col("landed").isNull(), "landed", "file_name")  # one row for each file
    files = lines.groupBy("file_name").agg(F.min("landed_at").alias("landed"))
    dealt = files.select("file_name", F.ntile(waves).over(order).alias("wave")).persist()
    for wave in range(1, waves + 1):
        # The names are broadcast, so a large file stays spread over the tasks that read it.
        names = F.broadcast(dealt.where(F.col("wave") == wave).select("file_name"))
        delivery = lines.join(names, "file_name", "left_semi")
        (delivery if landed else delivery.repartition(1)).write.parquet(f"{landing}/wave={wave:04d}")
        if landed:
            landed()
    dealt.unpersist()
