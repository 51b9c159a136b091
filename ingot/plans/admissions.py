"""Cardiac admissions register: duplicate flags, NULL and domain profiles, stay outliers,
laboratory and date checks, one combined quality report, and the typed table for analysis.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingot.functions.codes import HEART_COLUMNS, HEART_FLAG_COLUMNS, HEART_LAB_COLUMNS, HEART_PROFILED_COLUMNS
from ingot.functions.dates import mdy_text_date
from ingot.functions.text import is_decimal_text
from ingot.operators.quality import null_profile, value_profile, zscore_outliers
from ingot.runtime import job_root
from ingot.sources.extracts import Extracts
from ingot.sources.loaders import land_table
from ingot.sources.store import TableStore

TABLE = "heart_data"
DUPLICATE_KEY = ["mrd_no", "doa", "dod"]


def _admissions(spark: SparkSession, source_dir: str) -> DataFrame:
    return Extracts(spark, source_dir)[TABLE]


def first_admissions(df: DataFrame) -> DataFrame:
    """``sno`` of the first row, compared as text, of every (mrd_no, doa, dod); NULLs are equal."""
    return df.groupBy(*DUPLICATE_KEY).agg(F.min("sno").alias("first_sno")).select("first_sno")


def duplicate_flags(df: DataFrame) -> DataFrame:
    """``sno, mrd_no, doa, dod, duplicate_status``: the first row per (mrd_no, doa, dod) by
    ``sno`` (unique, compared as text) is 'Unique', every later one 'Duplicate'."""
    flagged = df.join(first_admissions(df), F.col("sno") == F.col("first_sno"), "left")
    status = F.when(F.col("first_sno").isNotNull(), "Unique").otherwise("Duplicate")
    return flagged.select("sno", *DUPLICATE_KEY, status.alias("duplicate_status"))


def flag_admission_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label each admission Unique or Duplicate by record number, admission and discharge date."""
    return duplicate_flags(_admissions(spark, source_dir))


def typed_admissions(df: DataFrame) -> DataFrame:
    """One row per admission with real dates, lab numbers and flags; values that are none become NULL."""

    def typed(name: str) -> Column:
        if name in ("doa", "dod"):
            return mdy_text_date(name)
        if name in HEART_LAB_COLUMNS:
            return F.when(is_decimal_text(name), F.trim(name).try_cast("double"))
        if name in HEART_FLAG_COLUMNS:
            return F.when(F.col(name) == "1", True).when(F.col(name) == "0", False)
        return F.col(name)

    unique = df.join(first_admissions(df), F.col("sno") == F.col("first_sno"), "left_semi")
    return unique.select(*(typed(name).alias(name) for name in HEART_COLUMNS))


def clean_admissions(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write the typed register without duplicate admissions, and return it; the extract stays as it is."""
    store = TableStore(spark, root or job_root(spark, source_dir, "healthcare"))
    return land_table(typed_admissions(_admissions(spark, source_dir)), store, "clean", TABLE)


def known_stays(df: DataFrame) -> DataFrame:
    """Typed admissions with both dates known and in order."""
    return typed_admissions(df.select(*HEART_COLUMNS)).where("dod >= doa")


def previous_discharges(stays: DataFrame, days: int = 30) -> DataFrame:
    """Latest earlier discharge of each stay's patient, and whether it was at most ``days`` before.

    Stays are not compared with each other: discharges are counted per patient and day, and one
    ordered pass over these days finds the last one before each.  So a record number that many rows
    share has no more rows to order than there are days.
    """
    discharge = stays.select("mrd_no", F.col("dod").alias("day"), F.lit(1).alias("discharged"))
    admission = stays.select("mrd_no", F.col("doa").alias("day"), F.lit(0).alias("discharged"))
    by_day = discharge.unionByName(admission).groupBy("mrd_no", "day").agg(F.sum("discharged").alias("discharged"))
    earlier = Window.partitionBy("mrd_no").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col("discharged") > 0, F.col("day"))).over(earlier)
    found = by_day.select(F.col("mrd_no").alias("patient"), F.col("day").alias("doa_day"), "discharged", last.alias("last_before"))
    # A stay of one day is itself among the discharges of its day.
    others = F.col("discharged") - (F.col("dod") == F.col("doa")).cast("int")
    previous = F.when(others > 0, F.col("doa")).otherwise(F.col("last_before"))
    since = F.date_diff("doa", "previous_dod")
    return (
        stays.select("sno", "mrd_no", "doa", "dod")
        .join(found, (F.col("mrd_no") == F.col("patient")) & (F.col("doa") == F.col("doa_day")))
        .select("sno", "mrd_no", "doa", previous.alias("previous_dod"))
        .withColumns({"days_since": since, "readmitted": F.coalesce(since <= days, F.lit(False))})
    )


def find_readmissions(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    """Every admission with the patient's previous discharge; a readmission if within ``days``."""
    return previous_discharges(known_stays(_admissions(spark, source_dir)), days)


def census(stays: DataFrame) -> DataFrame:
    """Patients in hospital, admissions and discharges on every day from the first to the last.

    A patient whose stays overlap counts once: each stay is cut back to the days after those that
    earlier ones cover.  Then only the first and the last day of a stay matter, however long it is.
    """
    longest = stays.groupBy("mrd_no", "doa").agg(F.max("dod").alias("dod"))
    earlier = Window.partitionBy("mrd_no").orderBy("doa").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.max("dod").over(earlier)
    own = longest.withColumn("start", F.greatest("doa", F.date_add(covered, 1))).where("start <= dod")
    zero = F.lit(0)
    change = lambda df, day, patients, admissions, discharges: df.select(
        day.alias("day"), patients.alias("change"), admissions.alias("admissions"), discharges.alias("discharges")
    )
    changes = (
        change(own, F.col("start"), F.lit(1), zero, zero)
        .unionByName(change(own, F.date_add("dod", 1), F.lit(-1), zero, zero))
        .unionByName(change(stays, F.col("doa"), zero, F.lit(1), zero))
        .unionByName(change(stays, F.col("dod"), zero, zero, F.lit(1)))
    )
    span = stays.agg(F.min("doa").alias("first"), F.max("dod").alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    names = ["change", "admissions", "discharges"]
    by_day = changes.groupBy("day").agg(*(F.sum(name).alias(name) for name in names))
    # One row per calendar day, so a single task can add them up.
    so_far = Window.orderBy("day")
    filled = days.join(by_day, "day", "left").select("day", *(F.coalesce(name, F.lit(0)).alias(name) for name in names))
    return filled.select("day", F.sum("change").over(so_far).alias("patients"), "admissions", "discharges")


def daily_hospital_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many patients were in hospital on every day, with that day's admissions and discharges."""
    return census(known_stays(_admissions(spark, source_dir)))


def profile_admission_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count of every column of the admissions register, in one pass."""
    return null_profile(_admissions(spark, source_dir))


PROFILE_ADMISSION_NULLS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL) AS null_count FROM heart_data" for c in HEART_COLUMNS
)


def profile_admission_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct values with counts of the columns checked for bad codes and extremes."""
    return value_profile(_admissions(spark, source_dir), HEART_PROFILED_COLUMNS)


PROFILE_ADMISSION_DOMAINS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS row_count FROM heart_data GROUP BY 2"
    for c in HEART_PROFILED_COLUMNS
)


def stay_outliers(df: DataFrame) -> DataFrame:
    out = zscore_outliers(df.select("sno", "duration_of_stay"), "duration_of_stay", 3.0, "z_score")
    return out.select("sno", "duration_of_stay", "z_score")


def zscore_stay_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admissions whose stay lies more than three sample standard deviations from the mean."""
    return stay_outliers(_admissions(spark, source_dir))


ZSCORE_STAY_OUTLIERS_SQL = """
SELECT sno, duration_of_stay, z_score FROM (
  SELECT sno, duration_of_stay,
    (duration_of_stay - (SELECT avg(duration_of_stay) FROM heart_data))
      / nullif((SELECT stddev_samp(duration_of_stay) FROM heart_data), 0) AS z_score
  FROM heart_data) t
WHERE abs(z_score) > 3
"""


def check_lab_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Laboratory values that are not numbers, per lab column, with counts."""
    labs = _admissions(spark, source_dir).select(*HEART_LAB_COLUMNS)
    stacked = labs.unpivot([], list(HEART_LAB_COLUMNS), "column_name", "value")
    bad = stacked.filter(F.col("value").isNotNull() & ~is_decimal_text("value"))
    return bad.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


CHECK_LAB_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS row_count FROM heart_data "
    f"WHERE {c} IS NOT NULL AND NOT regexp_full_match(trim({c}), '[0-9]+(\\.[0-9]+)?') GROUP BY 2"
    for c in HEART_LAB_COLUMNS
)


def check_admission_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admissions with unreadable dates, or discharged before they were admitted."""
    df = _admissions(spark, source_dir)
    doa, dod = mdy_text_date("doa"), mdy_text_date("dod")
    problem = F.when(doa.isNull() | dod.isNull(), "unreadable").when(dod < doa, "discharge_before_admission")
    return df.select("sno", "doa", "dod", problem.alias("problem")).filter(F.col("problem").isNotNull())


def _duck_mdy(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"
    )


CHECK_ADMISSION_DATES_SQL = f"""
SELECT sno, doa, dod, problem FROM (
  SELECT sno, doa, dod,
    CASE WHEN a IS NULL OR d IS NULL THEN 'unreadable'
         WHEN d < a THEN 'discharge_before_admission' END AS problem
  FROM (SELECT *, {_duck_mdy('doa')} AS a, {_duck_mdy('dod')} AS d FROM heart_data) t) u
WHERE problem IS NOT NULL
"""


def admissions_report(df: DataFrame) -> DataFrame:
    """``check_name, column_name, value, row_count`` rows of the combined quality report."""
    # Every row after the first of its (mrd_no, doa, dod) group is flagged Duplicate, so the
    # count is the sum of (group size - 1): one partial aggregation, no per-row numbering.
    groups = df.groupBy(*DUPLICATE_KEY).agg(F.count(F.lit(1)).alias("_n"))
    duplicates = groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("row_count"))
    duplicates = duplicates.select(
        F.lit("duplicate").alias("check_name"),
        F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("string").alias("value"),
        "row_count",
    )
    nulls = null_profile(df, HEART_PROFILED_COLUMNS).select(
        F.lit("null").alias("check_name"), "column_name", F.lit(None).cast("string").alias("value"),
        F.col("null_count").alias("row_count"),
    )
    domains = value_profile(df, HEART_PROFILED_COLUMNS).select(
        F.lit("domain").alias("check_name"), "column_name", "value", "row_count"
    )
    outliers = stay_outliers(df).groupBy(F.col("duration_of_stay").cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("row_count")
    ).select(F.lit("outlier").alias("check_name"), F.lit("duration_of_stay").alias("column_name"), "value", "row_count")
    return duplicates.unionByName(nulls).unionByName(domains).unionByName(outliers)


def profile_admissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One report: duplicates, NULLs, value domains and stay outliers of the register."""
    return admissions_report(_admissions(spark, source_dir))


PROFILE_ADMISSIONS_SQL = f"""
SELECT 'duplicate' AS check_name, CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS VARCHAR) AS value,
  CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS row_count
FROM (SELECT count(*) AS n FROM heart_data GROUP BY mrd_no, doa, dod) g
UNION ALL
{" UNION ALL ".join(f"SELECT 'null', '{c}', NULL, count_if({c} IS NULL) FROM heart_data" for c in HEART_PROFILED_COLUMNS)}
UNION ALL
{" UNION ALL ".join(f"SELECT 'domain', '{c}', CAST({c} AS VARCHAR), count(*) FROM heart_data GROUP BY 3" for c in HEART_PROFILED_COLUMNS)}
UNION ALL
SELECT 'outlier', 'duration_of_stay', CAST(duration_of_stay AS VARCHAR), count(*) FROM ({ZSCORE_STAY_OUTLIERS_SQL}) o GROUP BY 3
"""
