"""Parquet sinks, and the latest version of each post."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from flockline.operators.relational import latest_versions


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet (failing if ``path`` exists unless ``mode`` says otherwise)
    and return the written table."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or nothing if that path does not exist; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


POST_VERSION_ORDER = ("has_landed", "landed_at", "file_name", "line_no")


def latest_posts(versions: DataFrame, keep: Sequence[str] = ("content", "file_name", "line_no", "landed_at")) -> DataFrame:
    """The version of each post that landed last (no time counts as oldest), then by file name and line: ``label, *keep``."""
    versions = versions.withColumn("has_landed", F.col("landed_at").isNotNull())
    return latest_versions(versions, "label", POST_VERSION_ORDER, keep)
