"""Session helpers: a shared work folder for written state and a local session for tests."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder that holds checkpoints and written intermediate tables.

    The folder comes from ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the context). On a cluster it must be set by the caller: a machine-local folder would
    vanish with its executor. Only a local-mode session without a setting gets a fresh
    temporary folder, which becomes its checkpoint folder.
    """
    found = spark.conf.get(_CHECKPOINT_KEY, None)
    if not found:
        found = spark.sparkContext.getCheckpointDir()
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_KEY} to a shared folder; a cluster job cannot keep state "
            "in a machine-local folder"
        )
    folder = tempfile.mkdtemp(prefix="flockline-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder for one run's output."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def intermediate_table(rows: DataFrame, name: str) -> DataFrame:
    """The rows as a table under the work folder, which is deleted when the session's process ends.

    They are computed once, keep their order within files, and are safe from lost executors.
    """
    spark = rows.sparkSession
    where = fresh_path(spark, name)
    rows.write.parquet(where)
    path = spark._jvm.org.apache.hadoop.fs.Path(where)
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(where)


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "flockline") -> SparkSession:
    """A local session configured the way the library expects (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
