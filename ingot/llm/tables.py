"""Tables that a job writes between its steps, and the readers of the corpus tables.

Steps that must see the same rows twice read them from a table in the cluster's shared folder,
so a lost executor costs a reread of files and never a different result.
"""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.runtime import shared_folder

_made: list[tuple[SparkSession, str]] = []


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def keep(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back; removed when Python exits."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/ingot-steps/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    _made.append((spark, path))
    return spark.read.schema(df.schema).parquet(path)


def number_rows(docs: DataFrame, unique: str | None = None, **derived: Column) -> DataFrame:
    """``row_id``, ``text``, the derived columns, and all other columns as one struct ``carried``.

    So repeated rows and null ids stay apart, and no name can clash with an operator's own.  The id
    is the long column ``unique`` if the caller vouches for one; else rows are numbered in a stored copy.
    """
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(
        (F.col(unique) if unique else F.monotonically_increasing_id()).alias("row_id"),
        "text",
        (F.struct(*others) if others else F.struct(F.lit(0).alias("none"))).alias("carried"),
        *(value.alias(name) for name, value in derived.items()),
    )
    return rows if unique else keep(rows)


def restore_columns(rows: DataFrame, columns: list[str], *added: str) -> DataFrame:
    """The columns that number_rows carried, in their order, then the added ones, which win a clash."""
    own = [F.col("text") if c == "text" else F.col("carried")[c].alias(c) for c in columns if c not in added]
    return rows.select(*own, *added)


@atexit.register
def drop_tables(but_for: DataFrame | None = None) -> None:
    """Remove the tables that ``keep`` wrote, but for those that the given DataFrame still reads."""
    read = " ".join(but_for.inputFiles()) if but_for is not None else ""
    dropped = [made for made in _made if made[1].rsplit("/", 1)[1] not in read]
    _made[:] = [made for made in _made if made not in dropped]
    for spark, path in dropped:
        try:
            target = spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
        except Exception:  # the session has ended; the folder's retention policy takes over
            return
