"""Streaming reads of extract folders and running a stream to completion.

New extract files landing in a folder are picked up as micro-batches.  Streams run with an
``availableNow`` trigger: everything present is processed (split by ``max_files_per_trigger``)
and the query stops; the next call continues from the checkpoint, so a stopped or failed run
is resumed without losing or repeating input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

# State of streaming de-duplication and aggregation grows with the data; RocksDB keeps it
# on local disk of the executors (with checkpointed snapshots) instead of the JVM heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_extract_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files of ``folder`` matching ``file_glob`` with a declared schema.

    A match may be a file or a folder of part files.  Without any match the read fails.
    """
    reader = spark.readStream.schema(schema)
    path = f"{folder.rstrip('/')}/{file_glob}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        return reader.option("header", True).option("mode", "FAILFAST").csv(path)
    return reader.parquet(path)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def run_available(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> None:
    """Process all available input, then stop; raises if the stream failed."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
