"""Hospital staffing report: cleaning, duplicate and NULL analysis, total reconciliation,
facility identity and type-of-control imputation.

The report mixes facility detail rows with embedded ``Statewide`` total rows (NULL facility
number, name, dates and control).  Detail means a non-NULL county other than ``Statewide``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.functions.codes import STATEWIDE
from ingot.functions.columns import conform
from ingot.functions.text import canonicalize, fingerprint, trimmed
from ingot.operators.cleaning import dedup_exact
from ingot.operators.graph import connected_components
from ingot.operators.imputation import mode_by_group
from ingot.operators.joins import lookup_join
from ingot.operators.quality import duplicate_surplus, null_profile, reconcile_totals
from ingot.runtime import job_root, materialize
from ingot.sources.extracts import Extracts
from ingot.sources.loaders import land_table
from ingot.sources.store import TableStore

TABLE = "hospital_staffing"


def is_total_row() -> Column:
    return F.col("county_name") == F.lit(STATEWIDE)


def is_detail_row() -> Column:
    return F.col("county_name").isNotNull() & (F.col("county_name") != F.lit(STATEWIDE))


def clean_staffing_rows(df: DataFrame, rules: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Exact copies removed, facility names trimmed, then prefix rules applied in order."""
    distinct = dedup_exact(df)
    name = canonicalize(trimmed("facility_name"), rules)
    return distinct.withColumn("facility_name", name)


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Surplus copies of rows equal in all columns, numbered 2..n within their group."""
    return duplicate_surplus(df, df.columns, "row_num")


def blank_names(df: DataFrame) -> DataFrame:
    """Rows whose facility name is NULL or exactly empty."""
    return df.filter(F.col("facility_name").isNull() | (F.col("facility_name") == ""))


def unexplained_nulls(df: DataFrame) -> DataFrame:
    """Detail rows missing their type of control."""
    return df.filter(F.col("type_of_control").isNull() & F.coalesce(is_detail_row(), F.lit(False)))


def totals_reconciliation(df: DataFrame) -> DataFrame:
    """Per year and hours type: detail sum, Statewide total and total - detail."""
    return reconcile_totals(df, ["year", "hours_type"], "productive_hours", is_total_row(), is_detail_row())


def clean_staffing(
    spark: SparkSession,
    source_dir: str,
    rules: Sequence[tuple[str, str]] = (),
    root: str | None = None,
) -> DataFrame:
    """Clean the staffing report and publish it with its quality reports.

    Steps: a staging copy of the raw table is written (the source is never modified); the
    duplicate, blank-name, unexplained-NULL and total reconciliation reports are written from
    the staging copy; the cleaned table (exact copies removed, names trimmed and rewritten by
    ``rules``) is written and returned.
    """
    store = TableStore(spark, root or job_root(spark, source_dir, "staffing"))
    run_id = uuid.uuid4().hex
    store.write(Extracts(spark, source_dir)[TABLE], "staging", TABLE, run_id)
    staging = store.read("staging", TABLE)
    outputs = {
        ("reports", "duplicate_rows"): duplicate_rows(staging),
        ("reports", "blank_facility_names"): blank_names(staging),
        ("reports", "unexplained_nulls"): unexplained_nulls(staging),
        ("reports", "totals_reconciliation"): totals_reconciliation(staging),
        ("clean", TABLE): clean_staffing_rows(staging, rules),
    }
    # The reports and the cleaned table only read the staging copy: write them concurrently.
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        futures = [pool.submit(store.write, df, layer, name, run_id) for (layer, name), df in outputs.items()]
        for future in futures:
            future.result()
    return store.read("clean", TABLE)


def _staffing(spark: SparkSession, source_dir: str) -> DataFrame:
    return Extracts(spark, source_dir)[TABLE]


def find_duplicate_staffing_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus copies of staffing rows repeated in every column."""
    return duplicate_rows(_staffing(spark, source_dir))


FIND_DUPLICATE_STAFFING_ROWS_SQL = """
SELECT * EXCLUDE (rn), CAST(rn AS INTEGER) AS row_num FROM (
  SELECT *, row_number() OVER (PARTITION BY year, facility_number, facility_name, begin_date, end_date,
    county_name, type_of_control, hours_type, productive_hours, productive_hours_per_adjusted_patient_day) AS rn
  FROM hospital_staffing) t
WHERE rn > 1
"""


def check_blank_facility_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staffing rows whose facility name is missing or empty."""
    return blank_names(_staffing(spark, source_dir))


CHECK_BLANK_FACILITY_NAMES_SQL = """
SELECT * FROM hospital_staffing WHERE facility_name IS NULL OR facility_name = ''
"""


def check_unexplained_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detail staffing rows missing their type of control."""
    return unexplained_nulls(_staffing(spark, source_dir))


CHECK_UNEXPLAINED_NULLS_SQL = """
SELECT * FROM hospital_staffing
WHERE type_of_control IS NULL AND county_name IS NOT NULL AND county_name <> 'Statewide'
"""


def reconcile_staffing_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detail sums beside embedded Statewide totals for every year and hours type."""
    return totals_reconciliation(_staffing(spark, source_dir))


RECONCILE_STAFFING_TOTALS_SQL = """
SELECT year, hours_type, detail_hours, total_hours, total_hours - detail_hours AS difference FROM (
  SELECT year, hours_type,
    CAST(sum(CASE WHEN county_name <> 'Statewide' THEN productive_hours END) AS BIGINT) AS detail_hours,
    CAST(sum(CASE WHEN county_name = 'Statewide' THEN productive_hours END) AS BIGINT) AS total_hours
  FROM hospital_staffing GROUP BY year, hours_type) t
"""


def find_facility_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facility name spellings that differ only in case, spacing or punctuation."""
    rows = _staffing(spark, source_dir).filter(F.col("facility_name").isNotNull())
    spellings = rows.groupBy(fingerprint("facility_name").alias("fingerprint"), "facility_name").agg(
        F.count(F.lit(1)).alias("row_count")
    ).filter(F.col("fingerprint") != "")
    variants = spellings.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("_spellings")).filter("_spellings > 1")
    return spellings.join(variants.select("fingerprint"), "fingerprint").select("fingerprint", "facility_name", "row_count")


FIND_FACILITY_NAME_VARIANTS_SQL = """
WITH s AS (
  SELECT upper(regexp_replace(facility_name, '[^A-Za-z0-9]', '', 'g')) AS fingerprint, facility_name, count(*) AS row_count
  FROM hospital_staffing WHERE facility_name IS NOT NULL GROUP BY 1, 2)
SELECT fingerprint, facility_name, row_count FROM s
WHERE fingerprint <> '' AND fingerprint IN (SELECT fingerprint FROM s GROUP BY 1 HAVING count(*) > 1)
"""


def profile_staffing_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count of every column of the staffing report, with the table's row count."""
    df = _staffing(spark, source_dir)
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
    )
    nulls = counts.unpivot(["_rows"], df.columns, "column_name", "null_count")
    return nulls.select("column_name", "null_count", F.col("_rows").alias("row_count"))


PROFILE_STAFFING_NULLS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL) AS null_count, (SELECT count(*) FROM hospital_staffing) AS row_count "
    f"FROM hospital_staffing"
    for c in (
        "year", "facility_number", "facility_name", "begin_date", "end_date", "county_name",
        "type_of_control", "hours_type", "productive_hours", "productive_hours_per_adjusted_patient_day",
    )
)


def staffing_hours_by_county_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Productive hours and reporting facilities per county and year after cleaning."""
    detail = clean_staffing_rows(_staffing(spark, source_dir)).filter(is_detail_row())
    return detail.groupBy("county_name", "year").agg(
        F.count_distinct("facility_number").alias("facilities"),
        F.sum("productive_hours").cast("bigint").alias("productive_hours"),
    )


STAFFING_HOURS_BY_COUNTY_YEAR_SQL = """
SELECT county_name, year, count(DISTINCT facility_number) AS facilities,
  CAST(sum(productive_hours) AS BIGINT) AS productive_hours
FROM (SELECT DISTINCT * FROM hospital_staffing) t
WHERE county_name IS NOT NULL AND county_name <> 'Statewide'
GROUP BY county_name, year
"""


def facility_hours_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each facility's yearly productive hours beside the previous year's."""
    cleaned = clean_staffing_rows(_staffing(spark, source_dir)).filter(F.col("facility_number").isNotNull())
    hours = cleaned.groupBy("facility_number", "year").agg(F.sum("productive_hours").cast("bigint").alias("hours"))
    previous = hours.select(
        "facility_number", (F.col("year") + 1).alias("year"), F.col("hours").alias("prev_hours")
    )
    joined = hours.join(previous, ["facility_number", "year"], "left")
    return joined.select(
        "facility_number", "year", "hours", "prev_hours", (F.col("hours") - F.col("prev_hours")).alias("change")
    )


FACILITY_HOURS_YEAR_OVER_YEAR_SQL = """
WITH h AS (
  SELECT facility_number, year, CAST(sum(productive_hours) AS BIGINT) AS hours
  FROM (SELECT DISTINCT * FROM hospital_staffing) t WHERE facility_number IS NOT NULL GROUP BY 1, 2)
SELECT a.facility_number, a.year, a.hours, b.hours AS prev_hours, a.hours - b.hours AS change
FROM h a LEFT JOIN h b ON a.facility_number = b.facility_number AND b.year = a.year - 1
"""


def impute_type_of_control(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing type of control filled from the value the same facility reports most often."""
    df = _staffing(spark, source_dir)
    control = mode_by_group(df.filter(F.col("facility_number").isNotNull()), ["facility_number"], "type_of_control", "imputed_type_of_control")
    missing = df.filter(F.col("type_of_control").isNull() & F.col("facility_number").isNotNull())
    lookup = control.withColumnRenamed("facility_number", "_facility")
    return lookup_join(missing, lookup, "facility_number", "_facility").select(
        "year", "facility_number", "hours_type", "imputed_type_of_control"
    )


IMPUTE_TYPE_OF_CONTROL_SQL = """
WITH votes AS (
  SELECT facility_number, type_of_control, count(*) AS n FROM hospital_staffing
  WHERE facility_number IS NOT NULL AND type_of_control IS NOT NULL GROUP BY 1, 2),
best AS (
  SELECT facility_number, type_of_control FROM (
    SELECT *, row_number() OVER (PARTITION BY facility_number ORDER BY n DESC, type_of_control) AS r FROM votes) t
  WHERE r = 1)
SELECT h.year, h.facility_number, h.hours_type, b.type_of_control AS imputed_type_of_control
FROM hospital_staffing h LEFT JOIN best b ON h.facility_number = b.facility_number
WHERE h.type_of_control IS NULL AND h.facility_number IS NOT NULL
"""


def facility_links(df: DataFrame) -> DataFrame:
    """(facility_number, fingerprint) links of detail rows; empty fingerprints link nothing."""
    fp = fingerprint("facility_name")
    rows = df.filter(F.col("facility_number").isNotNull())
    return rows.select("facility_number", F.when(fp != "", fp).alias("fingerprint"))


def facility_clusters(df: DataFrame) -> DataFrame:
    """``facility_number, cluster_id, cluster_size, name_count`` for every facility number."""
    links = facility_links(df)
    labels = connected_components(links, "facility_number", "fingerprint", entities=links)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    names = (
        links.filter(F.col("fingerprint").isNotNull())
        .join(labels, "facility_number")
        .groupBy("component")
        .agg(F.count_distinct("fingerprint").alias("name_count"))
    )
    return (
        labels.join(sizes, "component")
        .join(names, "component", "left")
        .select(
            "facility_number",
            F.col("component").alias("cluster_id"),
            "cluster_size",
            F.coalesce(F.col("name_count"), F.lit(0)).cast("bigint").alias("name_count"),
        )
    )


def facility_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facility numbers grouped when linked, directly or through chains, by a shared name."""
    return facility_clusters(_staffing(spark, source_dir))


# Reachability over shared fingerprints (pairs within a fingerprint are fine for checking
# small extracts; the Spark job never builds them).
FACILITY_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT facility_number AS f,
    CASE WHEN upper(regexp_replace(facility_name, '[^A-Za-z0-9]', '', 'g')) <> ''
         THEN upper(regexp_replace(facility_name, '[^A-Za-z0-9]', '', 'g')) END AS fp
  FROM hospital_staffing WHERE facility_number IS NOT NULL),
edges AS (SELECT DISTINCT a.f AS src, b.f AS dst FROM links a JOIN links b ON a.fp = b.fp),
reach(src, dst) AS (
  SELECT DISTINCT f, f FROM links
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src),
comp AS (SELECT src AS f, min(dst) AS cluster_id FROM reach GROUP BY src),
sizes AS (SELECT cluster_id, count(*) AS cluster_size FROM comp GROUP BY 1),
names AS (SELECT c.cluster_id, count(DISTINCT l.fp) AS name_count FROM comp c JOIN links l ON l.f = c.f GROUP BY 1)
SELECT comp.f AS facility_number, comp.cluster_id, sizes.cluster_size, coalesce(names.name_count, 0) AS name_count
FROM comp JOIN sizes USING (cluster_id) LEFT JOIN names USING (cluster_id)
"""


def predict_type_of_control(df: DataFrame) -> DataFrame:
    """Predict the type of control of facilities that never report one, from similar ones.

    Similar facilities, in order of preference:

    1. ``cluster``: facilities of the same identity cluster (linked by shared names) that
       report a control; the most common of their controls wins.
    2. ``county``: reporting facilities of the facility's most frequent county.
    3. ``overall``: all reporting facilities.

    Each reporting facility votes once, with its own most frequent control; ties go to the
    alphabetically first value.  Returns ``facility_number, predicted_type_of_control, basis,
    support`` where ``support`` is the number of facilities backing the prediction.
    """
    facilities = df.filter(F.col("facility_number").isNotNull())
    reported = mode_by_group(facilities, ["facility_number"], "type_of_control", "control")
    targets = facilities.select("facility_number").distinct().join(reported, "facility_number", "left_anti")
    county = mode_by_group(facilities, ["facility_number"], "county_name", "county")
    clusters = facility_clusters(df).select("facility_number", F.col("cluster_id"))

    by_cluster = mode_by_group(reported.join(clusters, "facility_number"), ["cluster_id"], "control", "c_pred", "c_support")
    by_county = mode_by_group(reported.join(county, "facility_number"), ["county"], "control", "k_pred", "k_support")
    # One winner over all reporting facilities: a single row, applied as literals.
    overall = mode_by_group(reported.withColumn("_all", F.lit(1)), ["_all"], "control", "o_pred", "o_support").collect()
    o_pred = overall[0].o_pred if overall else None
    o_support = overall[0].o_support if overall else None

    scored = (
        targets.join(clusters, "facility_number", "left")
        .join(county, "facility_number", "left")
        .join(by_cluster, "cluster_id", "left")
        .join(by_county, "county", "left")
        .withColumn("o_pred", F.lit(o_pred).cast("string"))
        .withColumn("o_support", F.lit(o_support).cast("bigint"))
    )
    basis = F.when(F.col("c_pred").isNotNull(), "cluster").when(F.col("k_pred").isNotNull(), "county").when(
        F.col("o_pred").isNotNull(), "overall"
    )
    return scored.select(
        "facility_number",
        F.coalesce("c_pred", "k_pred", "o_pred").alias("predicted_type_of_control"),
        basis.alias("basis"),
        F.coalesce("c_support", "k_support", "o_support").cast("bigint").alias("support"),
    )


def impute_type_of_control_similar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type of control predicted from similar facilities for facilities that never report one."""
    return predict_type_of_control(_staffing(spark, source_dir))


def merge_delivery(report: DataFrame, delivery: DataFrame) -> DataFrame:
    """The cleaned report with a cleaned delivery taken in, missing types of control completed.

    A facility's year that the delivery restates is replaced.  Columns that the delivery lacks become
    NULL.  A missing type of control is the one that the facility reports most; for a facility that
    reports none, ``similar_control`` holds that of similar facilities.
    """
    restated = delivery.select("facility_number", "year").distinct()
    rows = report.join(restated, ["facility_number", "year"], "left_anti").select(*report.columns)
    rows = materialize(rows.unionByName(conform(delivery, report.schema)))
    facilities = rows.where("facility_number IS NOT NULL")
    reported = mode_by_group(facilities, ["facility_number"], "type_of_control", "reported")
    similar = predict_type_of_control(rows).select("facility_number", F.col("predicted_type_of_control").alias("similar"))
    known = reported.join(similar, "facility_number", "full").withColumnRenamed("facility_number", "_facility")
    joined = lookup_join(rows, known, "facility_number", "_facility")
    control = F.coalesce("type_of_control", "reported")
    filled = {"type_of_control": control, "similar_control": F.when(control.isNull(), F.col("similar"))}
    return joined.withColumns(filled).select(*report.columns, "similar_control")


def merge_staffing_delivery(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write and return the staffing report with the next delivery taken in; both extracts stay as they are."""
    extracts = Extracts(spark, source_dir)
    delivery = conform(extracts["staffing_delivery"], extracts[TABLE].schema)
    merged = merge_delivery(clean_staffing_rows(extracts[TABLE]), clean_staffing_rows(delivery))
    return land_table(merged, TableStore(spark, root or job_root(spark, source_dir, "staffing")), "merged", TABLE)
