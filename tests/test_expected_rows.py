"""Silver and gold tables of a few made-up extract rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from ingot.functions.text import fingerprint, is_decimal_text
from ingot.sources.extracts import read_csv
from ingot.sources.schemas import ALL_EXTRACTS

DAY = dt.date(2024, 1, 1)
ROWS = {
    "crm_cust_info": [
        (1, "AW1", " Ann ", "Lee", " s ", "f", dt.date(2020, 1, 1)),
        (1, "AW1", "Anna", "Lee", "M", "F", dt.date(2021, 1, 1)),
        (2, "AW2", "Bo", "Ray", "X", None, None),
        (None, "junk", "No", "Id", "M", "M", DAY),
    ],
    "crm_prd_info": [
        (10, "CO-RF-FR-1", "Frame", None, "R ", dt.datetime(2011, 7, 1), dt.datetime(2007, 1, 1)),
        (11, "CO-RF-FR-1", "Frame", 12, "m", dt.datetime(2012, 7, 1), None),
    ],
    "crm_sales_details": [
        ("SO1", "FR-1", 1, 20130115, 20130120, 0, 0, 2, 5),
        ("SO2", "FR-1", 9, 20131301, 5, None, 9, 2, -4),
        ("SO3", "none", 2, 20130115, 20130120, 20130125, 7, None, None),
    ],
    "erp_cust_az12": [("NASAW1", dt.date(1980, 2, 3), "Male"), ("AW2", dt.date(2999, 1, 1), " female")],
    "erp_loc_a101": [("AW-1", "DE"), ("AW-2", " ")],
    "erp_px_cat_g1v2": [("CO_RF", "Components", " Road Frames", "Yes")],
}


@pytest.fixture
def extracts(spark, scratch):
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, ALL_EXTRACTS[name]).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def _rows(df):
    return sorted((tuple(r) for r in df.drop("dwh_create_time").collect()), key=repr)


def test_fingerprints_and_numbers(spark):
    df = spark.createDataFrame([("Klinik Große", "12\n"), ("KLINIK GROSSE", "12.5")], "name string, number string")
    assert df.select(fingerprint("name")).distinct().count() == 1
    assert [r[0] for r in df.select(is_decimal_text("number")).collect()] == [False, True]


def test_csv_quotes_and_commas(spark, scratch):
    with open(f"{scratch}/x.csv", "w") as file:
        file.write('id,cat,subcat,maintenance\nA,"He said ""hi"", ok",b,Yes\n')
    rows = read_csv(spark, f"{scratch}/x.csv", ALL_EXTRACTS["erp_px_cat_g1v2"]).collect()
    assert [tuple(r) for r in rows] == [("A", 'He said "hi", ok', "b", "Yes")]


def test_only_csv_with_breaks_inside_text_is_read_whole(spark, scratch):
    schema = ALL_EXTRACTS["erp_loc_a101"]
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        for name, text, tasks in (("plain", 'a, ""b""', 2), ("broken", "two\nlines", 1), ("returned", "two\rlines", 1)):
            with open(f"{scratch}/{name}.csv", "w", newline="") as file:
                file.write("cid,cntry\r\n" + "".join(f'{i},"{text}"\r\n' for i in range(2000)))
            rows = read_csv(spark, f"{scratch}/{name}.csv", schema, multiline=True)
            assert min(rows.rdd.getNumPartitions(), 2) == tasks
            assert {tuple(r) for r in rows.collect()} == {(str(i), text.replace('""', '"')) for i in range(2000)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
