"""Merges of deliveries into keyed tables; only the buckets that a delivery touches are rewritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockline.sources.bucketed import BucketedTable
from flockline.sources.sinks import latest_posts

POSTS = "label double, content string, file_name string, line_no bigint, landed_at timestamp"
SIGHTINGS = "src bigint, dst bigint, first_landed timestamp, last_landed timestamp, n_files bigint"


def merge_posts_latest(versions: DataFrame, table_path: str) -> DataFrame:
    """Upsert post versions (``label, content, file_name, line_no, landed_at``) by label.

    The table keeps, per label, the version with the latest ``landed_at`` (null oldest),
    then the larger ``file_name``, then the larger ``line_no``. Merging the same files
    again picks the same rows, so re-runs change nothing.
    """
    return BucketedTable(versions.sparkSession, table_path, ["label"], POSTS).update(versions, latest_posts)


def _ledger(spark: SparkSession, table_path: str) -> BucketedTable:
    return BucketedTable(spark, f"{table_path.rstrip('/')}/_files", ["file_name"], "file_name string", buckets=1)


def merge_follow_edges(edges: DataFrame, table_path: str) -> DataFrame:
    """Upsert edges (``src, dst, file_name, landed_at``) keyed by ``(src, dst)``.

    Keeps ``first_landed`` / ``last_landed`` (non-null extremes) and ``n_files`` (distinct
    files holding the pair). Files already merged are skipped by the table's list of files,
    so re-merging a file changes nothing. The list is written last, with the number of the
    merge: after a stop between the two, the next merge replaces the unfinished one.
    """
    spark = edges.sparkSession
    table, files = BucketedTable(spark, table_path, ["src", "dst"], SIGHTINGS), _ledger(spark, table_path)
    version = files.version() + 1
    fresh = edges.join(files.read(), "file_name", "left_anti")
    per_file = fresh.groupBy("src", "dst", "file_name").agg(
        F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"))
    sums = [F.min("first_landed").alias("first_landed"), F.max("last_landed").alias("last_landed"), F.sum("n_files").alias("n_files")]
    table.update(per_file.withColumn("n_files", F.lit(1)), lambda rows: rows.groupBy("src", "dst").agg(*sums), version)
    files.update(fresh.select("file_name").distinct(), lambda rows: rows.distinct(), version)
    return table.read()
