"""Keyed tables that are updated in place of a table format: an update rewrites only the buckets it touches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockline.sources.sinks import read_if_written

#: Buckets of a new table. A larger table wants more, so that an update can leave most of them alone.
BUCKETS = 16


class BucketedTable:
    """Rows dealt into buckets by a hash of their key.

    Each update writes new files for its buckets and then one row for each of them in ``_committed``,
    all in one file. Until then, readers see the buckets as they were. An update with the number
    of an earlier one replaces all of it and starts from the state before, so a repeated delivery
    counts once.
    """

    def __init__(self, spark: SparkSession, path: str, key: list[str], schema: str, buckets: int = BUCKETS):
        self.spark, self.path, self.key, self.schema, self.buckets = spark, path.rstrip("/"), key, schema, buckets

    def _places(self, before: int | None = None) -> dict[int, tuple[int, int, bool]]:
        """The newest update of each bucket, its attempt and whether it has rows, of the updates before the given one."""
        marks = read_if_written(self.spark, f"{self.path}/_committed")
        if marks is None:
            return {}
        marks = marks if before is None else marks.where(F.col("version") < before)
        newest = marks.groupBy("bucket").agg(F.max(F.struct("version", "attempt", "filled")).alias("newest")).collect()
        return {x.bucket: tuple(x.newest) for x in newest}

    def _folder(self, version: int, attempt: int) -> str:
        return f"{self.path}/v={version:09d}-{attempt}"

    def version(self) -> int:
        """The number of the last update, or 0."""
        return max((x[0] for x in self._places().values()), default=0)

    def read(self, before: int | None = None, only: set[int] | None = None) -> DataFrame:
        """The rows now, or as they were before an update; ``only`` takes some buckets."""
        places = [f"{self._folder(version, attempt)}/bucket={b}"
                  for b, (version, attempt, filled) in sorted(self._places(before).items()) if filled and (only is None or b in only)]
        return self.spark.read.schema(self.schema).parquet(*places) if places else self.spark.createDataFrame([], self.schema)

    def update(self, rows: DataFrame, merge: Callable[[DataFrame], DataFrame], version: int | None = None) -> DataFrame:
        """Adds rows to their buckets and keeps what ``merge`` makes of old and new rows together.

        ``merge`` gets all old rows of the touched buckets and the new ones, and returns one row for
        each key. Without rows nothing is written. Returns the whole table.
        """
        version = version or self.version() + 1
        replaced = {b: attempt for b, (v, attempt, _) in self._places().items() if v >= version}
        attempt = max(replaced.values(), default=0) + 1
        bucket = F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")
        rows = rows.select(*self.spark.createDataFrame([], self.schema).columns)
        touched = {x.bucket for x in rows.select(bucket.alias("bucket")).distinct().collect()} | set(replaced)  # at most ``buckets``
        if touched:
            merged = merge(self.read(version, touched).unionByName(rows)).withColumn("bucket", bucket)
            folder = self._folder(version, attempt)
            # A large bucket is written by several tasks.
            merged.hint("rebalance", F.col("bucket")).write.mode("overwrite").partitionBy("bucket").parquet(folder)
            # What a replaced update alone had filled may be empty now, and then has no folder.
            filled = self.spark.read.schema(f"{self.schema}, bucket int").parquet(folder).select("bucket").distinct()
            filled = {x.bucket for x in filled.collect()} if replaced else touched
            marks = self.spark.createDataFrame([(version, attempt, x, x in filled) for x in sorted(touched)], "version int, attempt int, bucket int, filled boolean")
            marks.coalesce(1).write.mode("append").parquet(f"{self.path}/_committed")
        return self.read()
