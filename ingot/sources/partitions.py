"""Ordinary partitioned tables that merges keep current.

A merge replaces whole partitions.  Their new rows are first written aside; Spark's dynamic partition
overwrite then exchanges the partitions.  A run that stopped in between finds the rows again and
exchanges them once more, so nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


# Partitions that a task writes side by side.  With more of them it sorts its rows first, all in memory.
OPEN_PARTITIONS = 64


def write_partitions(rows: DataFrame, path: str, by: list[str], **options: str) -> None:
    """Overwrite ``path`` with rows partitioned by the columns ``by``, without sorting each task's rows."""
    conf, setting = rows.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, str(OPEN_PARTITIONS))
    try:
        rows.write.mode("overwrite").options(**options).partitionBy(*by).parquet(path)
    finally:
        conf.set(setting, before)


class PartitionedTable:
    """A parquet table at ``path``, partitioned by the columns ``by``."""

    def __init__(self, spark: SparkSession, path: str, schema: str, by: list[str]):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.by = by

    def read(self) -> DataFrame:
        """All rows; none if nothing was written yet."""
        try:
            return self.spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, step: str) -> None:
        """Replace the partitions that ``rows`` has; they must hold all rows these partitions keep.

        ``step`` names the change: after a stop, ``resume`` completes the one of the same name.
        """
        aside = f"{self.path}-changes/{step}"
        rows.write.mode("overwrite").parquet(aside)
        self._exchange(aside)
        # Without its mark the folder is never taken for a complete change, even half removed.
        self._files(f"{aside}/_SUCCESS", "delete")
        self._files(aside, "delete")

    def resume(self, step: str) -> bool:
        """Complete a change that was stopped after its rows were written; False if there is none."""
        aside = f"{self.path}-changes/{step}"
        if not self._files(f"{aside}/_SUCCESS", "exists"):
            return False
        self._exchange(aside)
        return True

    def _exchange(self, aside: str) -> None:
        rows = self.spark.read.schema(self.schema).parquet(aside)
        write_partitions(rows, self.path, self.by, partitionOverwriteMode="dynamic")

    def _files(self, path: str, action: str) -> bool:
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        files = target.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return files.exists(target) if action == "exists" else files.delete(target, True)
