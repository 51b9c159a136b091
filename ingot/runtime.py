"""Session settings and the shared folder that jobs write to.

Jobs never use a machine-local temporary folder.  Intermediate results that must be frozen
(to cut lineage or to make a non-deterministic numbering repeatable) go to the cluster's
checkpoint folder (``spark.checkpoint.dir``); when a session has none, to the SQL warehouse
folder (``spark.sql.warehouse.dir``), which a cluster also shares.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter at scale: adaptive execution re-plans joins, merges small shuffle
# partitions toward the advisory size and splits skewed ones at runtime; scan splits of
# 256 MB keep task counts reasonable on very large extracts; streaming state lives in
# RocksDB rather than on the JVM heap; a fixed UTC session zone keeps date arithmetic
# repeatable.  Size spark.sql.shuffle.partitions to the largest shuffle / ~200 MB.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "ingot",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings.

    ``checkpoint_dir`` is only applied when given; on a cluster it should name shared storage.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_folder(spark: SparkSession) -> str | None:
    """The checkpoint folder named by the session, if any."""
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    return spark.conf.get("spark.checkpoint.dir", None) or None


def shared_folder(spark: SparkSession) -> str:
    """Shared folder for tables the library writes on its own account."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir")
    return folder.rstrip("/")


# Version of the on-storage layout of job roots (tables, release records, stream
# checkpoints).  Raised whenever that layout changes, so state written by an older layout is
# never resumed by code that reads it differently.
LAYOUT_VERSION = "layout-2"


def job_root(spark: SparkSession, source_dir: str, purpose: str = "warehouse") -> str:
    """A new root for tables a job derives from ``source_dir``.

    Every call gets its own, so a job without a root of the caller never takes up old state.
    """
    key = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_folder(spark)}/ingot/{LAYOUT_VERSION}/{purpose}/{key}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Freeze a DataFrame so later reads see exactly the same rows and partitions.

    Uses a reliable checkpoint when the session has a checkpoint folder, else writes parquet
    to the shared folder and reads it back.  Never a local checkpoint: an executor lost after
    the write would take the frozen data with it.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = f"{shared_folder(spark)}/ingot/_frozen/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
