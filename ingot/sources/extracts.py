"""Reading extracts with their declared schemas.

An extract lives in a folder as ``<name>.parquet`` or ``<name>.csv``.  Reads always pass the
declared schema, so nothing is inferred and a file that does not match fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingot.sources.schemas import ALL_EXTRACTS

# What an empty CSV field is taken for before it becomes NULL; so it differs from empty text.
NO_VALUE = "\u0001\u0001"


def extract_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def read_extract(
    spark: SparkSession,
    source_dir: str,
    name: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read one extract with its declared schema.

    CSV is read the way a bulk load binds it: header skipped, fields by position, empty fields as
    NULL but ``""`` as empty text, padding kept, and the first malformed row fails the read.
    ``multiline`` as in read_csv.
    """
    schema = schema or ALL_EXTRACTS[name]
    path = extract_path(source_dir, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_csv(spark, path, schema, multiline=multiline)
    raise ValueError(f"unsupported extract format: {fmt}")


def breaks_inside_text(spark: SparkSession, path: str) -> bool:
    """Whether a record of a CSV file may go on over a line break: some line leaves a quotation open."""
    lines = spark.read.option("lineSep", "\n").text(path)
    marks = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    # A carriage return that does not end its line stands inside a text, too.
    return bool(lines.agg(F.bool_or((marks % 2 == 1) | F.col("value").rlike(r"\r(?!$)|\r\r"))).first()[0])


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType, header: bool = True, multiline: bool = False
) -> DataFrame:
    """Strict CSV read: fixed schema, no trimming, quotes doubled inside quoted fields, malformed rows fail.

    Set ``multiline`` if quoted text may hold line breaks.  Only where some text does, one task reads a file
    whole; let such extracts come as folders of several files.  All others are split among tasks.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("multiLine", multiline and breaks_inside_text(spark, path))
        .option("nullValue", NO_VALUE)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", True)
        .csv(path)
    )


class Extracts:
    """The extracts of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet", multiline: bool = False):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt
        self.multiline = multiline

    def __getitem__(self, name: str) -> DataFrame:
        return read_extract(self.spark, self.source_dir, name, self.fmt, multiline=self.multiline)

    def path(self, name: str) -> str:
        return extract_path(self.source_dir, name, self.fmt)
