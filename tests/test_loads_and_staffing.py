"""Constrained and landed loads, and the staffing cleaning job."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingot.functions.columns import conform
from ingot.plans import landing, staffing
from ingot.sources.extracts import Extracts
from ingot.sources.loaders import ConstraintViolation, constrained_load
from ingot.sources.schemas import HEART_DATA, MEDICAL_SERVICES
from ingot.sources.store import TableStore

SERVICE_COLUMNS = [f.name for f in MEDICAL_SERVICES.fields]


def _services(spark, rows):
    return spark.createDataFrame(rows, MEDICAL_SERVICES)


def test_constrained_load_rejects_and_keeps_previous(spark, scratch):
    store = TableStore(spark, scratch)
    good = [("PT1", "MRI") + ("No",) * 9, ("PT2", " CT Scan") + ("",) * 9]
    loaded = constrained_load(_services(spark, good), store, "landed", "ms", SERVICE_COLUMNS, ["patient_id"])
    assert sorted(map(tuple, loaded.collect())) == sorted(good)
    with pytest.raises(ConstraintViolation) as repeated:
        constrained_load(_services(spark, good + [good[0]]), store, "landed", "ms", SERVICE_COLUMNS, ["patient_id"])
    assert repeated.value.rule == "PRIMARY KEY" and repeated.value.key == "PT1"
    with_null = good + [("PT3", None) + ("No",) * 9]
    with pytest.raises(ConstraintViolation) as missing:
        constrained_load(_services(spark, with_null), store, "landed", "ms", SERVICE_COLUMNS, ["patient_id"])
    assert missing.value.rule == "NOT NULL" and missing.value.key == "PT3"
    assert sorted(map(tuple, store.read("landed", "ms").collect())) == sorted(good)


def test_load_medical_services_from_extracts(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    out = landing.load_medical_services(spark, source, root=scratch)
    assert Counter(map(tuple, out.collect())) == Counter(map(tuple, Extracts(spark, source)["medical_services"].collect()))


def test_heart_data_csv_lands_unchanged_or_fails_whole(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    original = Extracts(spark, source)["heart_data"]
    csv_dir = f"{scratch}/csv"
    (original.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("emptyValue", "").csv(f"{csv_dir}/heart_data.csv"))
    landed = landing.load_heart_data(spark, csv_dir, root=f"{scratch}/store", fmt="csv")
    assert landed.schema == HEART_DATA
    assert landed.count() == original.count()
    # A register whose integer column holds text: the load fails and publishes nothing new.
    bad_dir = f"{scratch}/bad"
    os.makedirs(f"{bad_dir}/heart_data.csv")
    header = ",".join(f.name for f in HEART_DATA.fields)
    fields = ["1", "m1", "1/1/2018", "1/2/2018", "old"] + ["0"] * (len(HEART_DATA.fields) - 5)
    with open(f"{bad_dir}/heart_data.csv/part-0.csv", "w") as fh:
        fh.write(header + "\n" + ",".join(fields) + "\n")
    store = TableStore(spark, f"{scratch}/store")
    before = store.current("landed", "heart_data")
    with pytest.raises(Exception):
        landing.load_heart_data(spark, bad_dir, root=f"{scratch}/store", fmt="csv")
    assert store.current("landed", "heart_data") == before


def test_clean_staffing_with_rules_writes_reports(spark, data_root, scratch):
    source = f"{data_root}/odd"
    raw = Extracts(spark, source)["hospital_staffing"]
    rules = [("Southwest", "SOUTHWEST HEALTHCARE SYSTEM-MURRIETA")]
    cleaned = staffing.clean_staffing(spark, source, rules=rules, root=scratch)
    plain = staffing.clean_staffing_rows(raw)
    assert cleaned.count() == raw.distinct().count() == plain.count()
    names = [r.facility_name for r in cleaned.select("facility_name").collect() if r.facility_name]
    assert all(n == n.strip(" ") for n in names)
    store = TableStore(spark, scratch)
    for report in ("duplicate_rows", "blank_facility_names", "unexplained_nulls", "totals_reconciliation"):
        assert store.exists("reports", report)
    assert store.read("reports", "duplicate_rows").count() == raw.count() - raw.distinct().count()
    assert Counter(map(tuple, store.read("staging", "hospital_staffing").collect())) == Counter(map(tuple, raw.collect()))
    assert staffing.find_duplicate_staffing_rows(spark, source).count() > 0


def test_type_of_control_prediction_held_out(spark):
    # Made-up facilities: facilities f and f + 10 (f < 20) share a name and a control; the
    # others have unique names, and their county decides the control.
    rows = []
    for f in range(40):
        control = "District" if f % 2 else "Investor"
        name = f"Hospital {f % 10}" if f < 20 else f"Clinic {f}"
        county = "North" if f % 2 else "South"
        for year in (2010, 2011):
            rows.append((year, 1000 + f, name, None, None, county, control, "Nursing", 10, 1.0))
    df = spark.createDataFrame(rows, "year int, facility_number bigint, facility_name string, begin_date date, end_date date, county_name string, type_of_control string, hours_type string, productive_hours bigint, productive_hours_per_adjusted_patient_day double")
    held_out = {1000 + f for f in range(0, 40, 5)}
    truth = {r.facility_number: r.type_of_control for r in df.select("facility_number", "type_of_control").distinct().collect()}
    hidden = df.withColumn("type_of_control", F.when(F.col("facility_number").isin(list(held_out)), None).otherwise(F.col("type_of_control")))
    out = {r.facility_number: r for r in staffing.predict_type_of_control(hidden).collect()}
    assert set(out) == held_out
    correct = sum(out[f].predicted_type_of_control == truth[f] for f in held_out)
    assert correct / len(held_out) >= 0.75


def test_length_limit_and_conform(spark, scratch):
    store = TableStore(spark, scratch)
    long_name = [("PT9", "x" * 51) + ("No",) * 9]
    with pytest.raises(ConstraintViolation) as too_long:
        constrained_load(_services(spark, long_name), store, "landed", "ms", SERVICE_COLUMNS, ["patient_id"],
                         max_length={"services": 50})
    assert too_long.value.key == "PT9" and "services" in too_long.value.rule
    df = spark.createDataFrame([("2", "a")], "b string, a string")
    target = T.StructType([MEDICAL_SERVICES["patient_id"], MEDICAL_SERVICES["services"]])
    out = conform(df, target, {"services": "none"})
    assert out.columns == ["patient_id", "services"] and out.collect()[0].services == "none"
