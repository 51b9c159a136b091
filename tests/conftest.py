"""Shared fixtures: one local Spark session, the test data folder, DuckDB comparisons."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from ingot.runtime import build_session

EXTRACTS = [
    "crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101",
    "erp_px_cat_g1v2", "hospital_staffing", "heart_data", "patient", "medical_services",
]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[8]",
        app_name="ingot-tests",
        shuffle_partitions=8,
        checkpoint_dir=f"{scratch}/checkpoints",
        extra={"spark.sql.warehouse.dir": f"{scratch}/warehouse", "spark.driver.memory": "8g"},
    )
    yield session
    session.stop()


@pytest.fixture
def scratch() -> str:
    """A fresh folder for one test's tables."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def as_rows(values) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in values), key=repr)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in EXTRACTS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql)
    return [d[0] for d in res.description], as_rows(res.fetchall())
