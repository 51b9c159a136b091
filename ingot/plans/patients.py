"""Patients and their medical services: the readmission cohort and its extension to all
recorded conditions, and the key overlap between the two sources.

Flags are compared exactly: 'YES', ' Yes' and 'yes' do not count as 'Yes'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.functions.codes import CONDITION_COLUMNS
from ingot.operators.quality import key_overlap
from ingot.sources.extracts import Extracts


def _inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    extracts = Extracts(spark, source_dir)
    return extracts["patient"], extracts["medical_services"]


def readmission_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readmitted patients with back pain, with age, youngest first (NULL ages last)."""
    patient, services = _inputs(spark, source_dir)
    joined = patient.join(services, "patient_id", "inner")
    cohort = joined.filter((F.col("readmis") == "Yes") & (F.col("back_pain") == "Yes"))
    return cohort.select("patient_id", "age", "readmis", "back_pain").orderBy(F.col("age").asc_nulls_last())


def readmitted_patients_by_condition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per condition: patients with it, how many of them were readmitted, and the rate.

    One aggregation over the joined rows computes all conditions; the one-row result is
    turned into one row per condition.
    """
    patient, services = _inputs(spark, source_dir)
    joined = patient.join(services, "patient_id", "inner")
    readmitted = F.col("readmis") == "Yes"
    aggs = []
    for c in CONDITION_COLUMNS:
        has = F.col(c) == "Yes"
        aggs.append(F.count_if(has).alias(f"{c}__with"))
        aggs.append(F.count_if(has & readmitted).alias(f"{c}__readmitted"))
    totals = joined.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("condition"),
            F.col(f"{c}__with").alias("patients_with"),
            F.col(f"{c}__readmitted").alias("readmitted_with"),
        )
        for c in CONDITION_COLUMNS
    ])
    per_condition = totals.select(F.inline(rows))
    rate = F.when(F.col("patients_with") > 0, F.col("readmitted_with") / F.col("patients_with"))
    return per_condition.withColumn("readmission_rate", rate.cast("double"))


READMITTED_PATIENTS_BY_CONDITION_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS condition, count_if(m.{c} = 'Yes') AS patients_with, "
    f"count_if(m.{c} = 'Yes' AND p.readmis = 'Yes') AS readmitted_with, "
    f"CASE WHEN count_if(m.{c} = 'Yes') > 0 THEN count_if(m.{c} = 'Yes' AND p.readmis = 'Yes') / count_if(m.{c} = 'Yes') END AS readmission_rate "
    f"FROM patient p JOIN medical_services m ON p.patient_id = m.patient_id"
    for c in CONDITION_COLUMNS
)


def check_patient_service_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients with service records, and records and patients lacking their counterpart."""
    patient, services = _inputs(spark, source_dir)
    counts = key_overlap(patient.select(F.col("patient_id").alias("k")), services.select(F.col("patient_id").alias("k")))
    return counts.select(
        "matched", F.col("left_only").alias("patient_only"), F.col("right_only").alias("services_only")
    )


CHECK_PATIENT_SERVICE_OVERLAP_SQL = """
WITH p AS (SELECT DISTINCT patient_id FROM patient WHERE patient_id IS NOT NULL),
     m AS (SELECT DISTINCT patient_id FROM medical_services WHERE patient_id IS NOT NULL)
SELECT (SELECT count(*) FROM p WHERE patient_id IN (SELECT patient_id FROM m)) AS matched,
       (SELECT count(*) FROM p WHERE patient_id NOT IN (SELECT patient_id FROM m)) AS patient_only,
       (SELECT count(*) FROM m WHERE patient_id NOT IN (SELECT patient_id FROM p)) AS services_only
"""
