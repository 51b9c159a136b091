"""Landing of the healthcare extracts.

* ``load_medical_services``: constrained load; every column required, patient id unique.
* ``load_heart_data``: the 56-column admissions register landed as text with three integer
  columns, values unchanged; a row whose integer fields are not integers fails the load.

Both publish through the versioned store, so a rejected or failed load keeps the previous
table.  CSV extracts are read strictly (FAILFAST, no trimming, empty field as NULL).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ingot.runtime import job_root
from ingot.sources.extracts import extract_path, read_extract
from ingot.sources.loaders import constrained_load, land_table, read_by_position
from ingot.sources.schemas import HEART_DATA, MEDICAL_SERVICES
from ingot.sources.store import TableStore


def load_medical_services(
    spark: SparkSession, source_dir: str, root: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Constrained load of the medical services extract (columns bound by position)."""
    store = TableStore(spark, root or job_root(spark, source_dir, "healthcare"))
    df = read_by_position(spark, extract_path(source_dir, "medical_services", fmt), MEDICAL_SERVICES, fmt)
    columns = [f.name for f in MEDICAL_SERVICES.fields]
    return constrained_load(df, store, "landed", "medical_services", columns, ["patient_id"], uuid.uuid4().hex)


def load_heart_data(spark: SparkSession, source_dir: str, root: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Land the admissions register with its declared 56-column schema, values unchanged."""
    store = TableStore(spark, root or job_root(spark, source_dir, "healthcare"))
    df = read_extract(spark, source_dir, "heart_data", fmt, HEART_DATA)
    return land_table(df, store, "landed", "heart_data", uuid.uuid4().hex)
