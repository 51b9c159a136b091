"""Hand-worked cases for the cleaning rules, on small rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ingot.functions.codes import COUNTRY, CRM_GENDER, ERP_GENDER, MARITAL_STATUS, PRODUCT_LINE
from ingot.functions.dates import int_date, mdy_text_date
from ingot.functions.measures import repaired_amount, repaired_unit_price
from ingot.functions.text import (
    canonicalize,
    decode,
    decode_synonyms,
    fingerprint,
    has_end_spaces,
    is_decimal_text,
    normalize_passthrough,
    remove_all,
    strip_prefix,
    trimmed,
)
from ingot.operators.cleaning import survivorship
from ingot.operators.quality import zscore_outliers
from ingot.plans.admissions import duplicate_flags


def test_sales_repair_truth_table(spark):
    # (sales, quantity, price) -> (sales, price)
    cases = [
        ((100, 2, 50), (100, 50)),
        ((None, 2, 50), (100, 50)),
        ((0, 2, 50), (100, 50)),
        ((90, 2, 50), (100, 50)),
        ((100, 2, -50), (100, 50)),
        ((90, 2, -50), (100, 45)),
        ((101, 2, None), (101, 50)),
        ((100, 2, 0), (0, 50)),
        ((100, 0, None), (100, None)),
        ((100, None, 50), (100, 50)),
        ((None, 2, None), (None, None)),
        ((-7, 2, None), (None, -3)),
    ]
    df = spark.createDataFrame([c[0] for c in cases], "s int, q int, p int")
    out = df.select(
        "s", "q", "p",
        repaired_amount("s", "q", "p").alias("rs"),
        repaired_unit_price("s", "q", "p").alias("rp"),
    ).collect()
    got = {(r.s, r.q, r.p): (r.rs, r.rp) for r in out}
    for inp, want in cases:
        assert got[inp] == want, inp


def test_int_dates(spark):
    df = spark.createDataFrame([(20110105,), (0,), (5489,), (-1,), (None,), (20231399,), (20230229,), (-1234567,)], "d int")
    got = [r.x for r in df.select(int_date("d").alias("x")).collect()]
    assert got == [dt.date(2011, 1, 5), None, None, None, None, None, None, None]


def test_int_dates_agree_with_calendar(spark):
    import random

    rnd = random.Random(5)
    values = [rnd.randint(10000000, 99999999) for _ in range(3000)]
    values += [19000229, 20000229, 20240229, 20230229, 20231231, 20231301, 20230100, 99991231, 10000101, 100000000, 9999999]
    values += [y * 10000 + m * 100 + d for y in (1999, 2000, 2100) for m in range(0, 14) for d in (0, 1, 28, 29, 30, 31, 32)]
    df = spark.createDataFrame([(v,) for v in values], "d int")
    got = {r.d: r.x for r in df.select("d", int_date("d").alias("x")).collect()}

    def expected(v):
        if not 10000000 <= v <= 99999999:
            return None
        try:
            return dt.date(v // 10000, v // 100 % 100, v % 100)
        except ValueError:
            return None

    assert all(got[v] == expected(v) for v in values)


def test_text_dates(spark):
    values = ["5/7/2018", "05/07/2018", "12/31/2019", "2/30/2018", "NA", "0/0/0", "1/31/18", "31/1/2018", None, "1/5/2018 "]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.x for r in df.select(mdy_text_date("t").alias("x")).collect()]
    assert got == [dt.date(2018, 5, 7), dt.date(2018, 5, 7), dt.date(2019, 12, 31), None, None, None, None, None, None, None]


def test_code_maps(spark):
    df = spark.createDataFrame([(" s ",), ("Single",), ("",), (None,), ("m",), ("X",)], "c string")
    got = [r.x for r in df.select(decode("c", MARITAL_STATUS).alias("x")).collect()]
    assert got == ["Single", "n/a", "n/a", "n/a", "Married", "n/a"]
    lines = spark.createDataFrame([("R ",), ("t",), (None,), ("S",), ("Q",)], "c string")
    assert [r.x for r in lines.select(decode("c", PRODUCT_LINE).alias("x")).collect()] == [
        "Road", "Touring", "n/a", "Other Sales", "n/a"
    ]
    genders = spark.createDataFrame([("F",), (" female",), ("Female",), ("MALE",), ("Male ",), ("",), (None,)], "c string")
    assert [r.x for r in genders.select(decode_synonyms("c", ERP_GENDER).alias("x")).collect()] == [
        "Female", "Female", "Female", "Male", "Male", "n/a", "n/a"
    ]
    crm = spark.createDataFrame([("f ",), ("M",), (" ",)], "c string")
    assert [r.x for r in crm.select(decode("c", CRM_GENDER).alias("x")).collect()] == ["Female", "Male", "n/a"]


def test_country_and_keys(spark):
    df = spark.createDataFrame([("DE",), ("USA ",), (" ",), (None,), (" France",), ("us",), ("Österreich ",)], "c string")
    got = [r.x for r in df.select(normalize_passthrough("c", COUNTRY).alias("x")).collect()]
    assert got == ["Germany", "United States", "n/a", "n/a", "France", "United States", "Österreich"]
    keys = spark.createDataFrame([("NASAW001",), ("nasAW002",), ("AW-001",), ("AW003",)], "k string")
    out = keys.select(strip_prefix("k", "NAS").alias("a"), remove_all("k", "-").alias("b")).collect()
    assert [r.a for r in out] == ["AW001", "AW002", "AW-001", "AW003"]
    assert [r.b for r in out] == ["NASAW001", "nasAW002", "AW001", "AW003"]


def test_trimming_keeps_tabs_and_null(spark):
    df = spark.createDataFrame([(" a ",), ("\ta\t",), ("a b",), (None,)], "s string")
    out = df.select(trimmed("s").alias("t"), has_end_spaces("s").alias("h")).collect()
    assert [r.t for r in out] == ["a", "\ta\t", "a b", None]
    assert [r.h for r in out] == [True, False, False, None]


def test_fingerprint_and_numbers(spark):
    df = spark.createDataFrame([("Southwest Healthcare System-Murrieta",), ("SOUTHWEST HEALTHCARE SYSTEM - MURRIETA ",), ("Med Ctr",), ("---",)], "s string")
    fps = [r.f for r in df.select(fingerprint("s").alias("f")).collect()]
    assert fps[0] == fps[1] == "SOUTHWESTHEALTHCARESYSTEMMURRIETA"
    assert fps[2] == "MEDCTR" and fps[3] == ""
    nums = spark.createDataFrame([("12.5",), (" 7 ",), ("EMPTY",), ("",), ("1.",), (".5",), ("1e3",)], "s string")
    assert [r.n for r in nums.select(is_decimal_text("s").alias("n")).collect()] == [True, True, False, False, False, False, False]


def test_prefix_rules_apply_in_order(spark):
    df = spark.createDataFrame([("SOUTHWEST A",), ("SOUTH B",), ("NORTH",)], "s string")
    rules = [("SOUTH", "SOUTHERN"), ("SOUTHERN", "S")]
    assert [r.x for r in df.select(canonicalize("s", rules).alias("x")).collect()] == ["S", "S", "NORTH"]


def test_survivorship(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)], "m string, s string")
    assert [r.x for r in df.select(survivorship(F.col("m"), F.col("s")).alias("x")).collect()] == ["Male", "Female", "n/a"]


def test_duplicate_flags_order_sno_as_text(spark):
    df = spark.createDataFrame(
        [("2", "m1", "1/1/2018", "1/2/2018"), ("10", "m1", "1/1/2018", "1/2/2018"), ("3", None, None, None), ("4", None, None, None)],
        "sno string, mrd_no string, doa string, dod string",
    )
    got = {r.sno: r.duplicate_status for r in duplicate_flags(df).collect()}
    assert got == {"10": "Unique", "2": "Duplicate", "3": "Unique", "4": "Duplicate"}


def test_zscore_outliers(spark):
    df = spark.createDataFrame([(i, 1) for i in range(20)] + [(20, 100)], "id int, v int")
    out = zscore_outliers(df, "v").collect()
    assert [r.id for r in out] == [20]
    assert abs(out[0].z_score - 4.364) < 1e-3
    constant = spark.createDataFrame([(i, 5) for i in range(10)], "id int, v int")
    assert zscore_outliers(constant, "v").count() == 0
    single = spark.createDataFrame([(1, 5), (2, None)], "id int, v int")
    assert zscore_outliers(single, "v").count() == 0
