"""Summary (gold) tables over the current patient history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import history as H
from strata.operators import marts as M
from strata.operators import comparison, cube, privacy, series
from strata.plans.cleaning import clean_rows
from strata.plans.history import change_batches, stored_history
from strata.operators.history import latest_rows_by_name
from strata.plans.sqlparts import ATTRS, CURRENT_CTE, LATEST_ORDER, cleaning_ctes, exact_money, merge_ctes, rounded_mean, rounded_total, summary_sql
from strata.session import run_folder
from strata.sources.layers import publish, store_in_new_run, write_layer


def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.current(stored_history(spark, data_dir))


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per current patient, without doctor and validity columns."""
    return M.patient_summary(current_rows(spark, data_dir))


def hospital_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current patients per hospital: count, mean age, total and mean billing."""
    return M.most_first(M.hospital_analytics(current_rows(spark, data_dir)), "total_patients", "hospital")


def condition_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current patients per medical condition: count, mean age, total and mean billing."""
    return M.most_first(M.condition_analytics(current_rows(spark, data_dir)), "total_patients", "medical_condition")


def doctor_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current patients per doctor: count, mean age, total and mean billing."""
    return M.most_first(M.doctor_analytics(current_rows(spark, data_dir)), "total_patients", "doctor")


def insurance_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current patients per insurance provider: count, total and mean billing."""
    return M.most_first(M.insurance_analytics(current_rows(spark, data_dir)), "total_patients", "insurance_provider")


def monthly_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current patients by month of their current admission."""
    return M.in_order(M.monthly_admissions(current_rows(spark, data_dir)), "admission_month")


def admission_type_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current patients per admission type: count, total and mean billing."""
    return M.most_first(M.admission_type_analytics(current_rows(spark, data_dir)), "total_patients", "admission_type")


def month_end_summary_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients and billing per condition, insurer and admission type at every month-end of the history."""
    return series.month_end_summaries(stored_history(spark, data_dir))


def deidentified_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current patients for research: no identifying columns, and nobody whose traits are rare; stored apart."""
    return store_in_new_run(privacy.deidentify(current_rows(spark, data_dir)), "research", "current_patients")


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions, patients and billing per condition, insurer, admission type and month, with all subtotals; stored for a dashboard."""
    return store_in_new_run(cube.admission_cube(clean_rows(spark, data_dir)), "dashboard", "admission_cube")


def summary_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary figures that merging the change batches alters, to be reviewed before new summaries replace the old."""
    history = stored_history(spark, data_dir)
    merged = H.merge(history, change_batches(spark, data_dir))
    return comparison.summary_changes(H.current(history), H.current(merged))


def stored_hospitals(current: DataFrame) -> DataFrame:
    """The hospital summary, aggregated once for a ranking, which reads it twice."""
    return store_in_new_run(M.hospital_analytics(current), "hospitals", "hospital_analytics")


def hospital_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospitals densely ranked by current patients, every hospital kept."""
    return M.in_order(M.hospital_ranking(stored_hospitals(current_rows(spark, data_dir))), "hospital_rank", "hospital")


def gold_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each summary table accounts for exactly the current patients."""
    return M.consistency(current_rows(spark, data_dir))


def raw_condition_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw admissions to the condition summary of each patient's latest admission.

    The key kind does not change the result, so patients are grouped by
    normalized name directly and no keys are assigned.
    """
    latest = latest_rows_by_name(clean_rows(spark, data_dir))
    return M.condition_analytics(latest)


def post_merge_hospital_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital ranking over the current rows after merging all change batches."""
    merged = H.merge(stored_history(spark, data_dir), change_batches(spark, data_dir))
    return M.hospital_ranking(stored_hospitals(H.current(merged)))


def publish_gold(current: DataFrame, root: str) -> DataFrame:
    """Write the seven summary tables under ``root`` and count what was stored; the ranking reads the stored hospitals."""
    name = "hospital_analytics"
    path = write_layer(M.hospital_analytics(current), f"{root.rstrip('/')}/{name}")
    return publish(M.gold_tables(current, current.sparkSession.read.parquet(path)), root, stored={name})


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven summary tables, stored under one new root, with stored row counts."""
    return publish_gold(current_rows(spark, data_dir), run_folder(spark, "gold"))


# Checking SQL (DuckDB) stating what the reports above return.
PATIENT_SUMMARY_SQL = f"""SELECT patient_key, {ATTRS.replace("doctor, ", "")} FROM patient_history WHERE is_current"""

HOSPITAL_ANALYTICS_SQL = summary_sql(CURRENT_CTE, "cur", "hospital", "hospital", "total_patients", True)

CONDITION_ANALYTICS_SQL = summary_sql(
    CURRENT_CTE, "cur", "medical_condition", "medical_condition", "total_patients", True
)

DOCTOR_ANALYTICS_SQL = summary_sql(CURRENT_CTE, "cur", "doctor", "doctor", "total_patients", True)

INSURANCE_ANALYTICS_SQL = summary_sql(
    CURRENT_CTE, "cur", "insurance_provider", "insurance_provider", "total_patients", False
)

MONTHLY_ADMISSIONS_SQL = summary_sql(
    CURRENT_CTE, "cur", "strftime(admission_date, '%Y-%m')", "admission_month", "total_admissions", False
)

ADMISSION_TYPE_ANALYTICS_SQL = summary_sql(
    CURRENT_CTE, "cur", "admission_type", "admission_type", "total_patients", False
)


def _ranking(hospitals_sql: str) -> str:
    return f"""SELECT CAST(dense_rank() OVER (ORDER BY total_patients DESC) AS INTEGER) AS hospital_rank,
  hospital, total_patients, total_billing, average_billing, average_age FROM ({hospitals_sql}) h"""


HOSPITAL_RANKING_SQL = _ranking(HOSPITAL_ANALYTICS_SQL)

_GOLD_COUNTS = {
    "patient_summary": ("count(*)", f"({PATIENT_SUMMARY_SQL})"),
    "hospital_analytics": ("sum(total_patients)", f"({HOSPITAL_ANALYTICS_SQL})"),
    "condition_analytics": ("sum(total_patients)", f"({CONDITION_ANALYTICS_SQL})"),
    "insurance_analytics": ("sum(total_patients)", f"({INSURANCE_ANALYTICS_SQL})"),
    "monthly_admission": ("sum(total_admissions)", f"({MONTHLY_ADMISSIONS_SQL})"),
    "admission_type": ("sum(total_patients)", f"({ADMISSION_TYPE_ANALYTICS_SQL})"),
    "hospital_ranking": ("sum(total_patients)", f"({HOSPITAL_RANKING_SQL})"),
}

GOLD_CONSISTENCY_CHECK_SQL = (
    "WITH t AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, coalesce({summed}, 0)::BIGINT AS summed_count, count(*) AS groups FROM {src} x"
        for name, (summed, src) in _GOLD_COUNTS.items()
    )
    + """),
c AS (SELECT count(*) AS current_rows FROM patient_history WHERE is_current),
h AS (SELECT groups AS hospital_groups FROM t WHERE table_name = 'hospital_analytics')
SELECT table_name, summed_count, groups, current_rows,
  summed_count = current_rows AND (table_name <> 'hospital_ranking' OR groups = hospital_groups) AS consistent
FROM t, c, h"""
)

GOLD_PUBLISH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {src} x" for name, (_, src) in _GOLD_COUNTS.items()
)

RAW_CONDITION_ANALYTICS_SQL = summary_sql(
    f"""{cleaning_ctes()},
latest AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY lower(trim(name, ' ')) ORDER BY {LATEST_ORDER}) AS rn FROM clean)
  WHERE rn = 1)""",
    "latest",
    "medical_condition",
    "medical_condition",
    "total_patients",
    True,
)

POST_MERGE_HOSPITAL_RANKING_SQL = _ranking(
    summary_sql(
        f"""{merge_ctes('patient_history', 'patient_changes')},
merged_current AS (SELECT * FROM m_out WHERE is_current)""",
        "merged_current",
        "hospital",
        "hospital",
        "total_patients",
        True,
    )
)

MONTH_END_SUMMARY_SERIES_SQL = f"""WITH bounds AS (
  SELECT date_trunc('month', min(effective_start_date)) AS a, date_trunc('month', max(effective_start_date)) AS b FROM patient_history),
dates AS (SELECT last_day(unnest(generate_series(a, b, INTERVAL 1 MONTH))::DATE) AS snapshot_date FROM bounds),
rows AS (SELECT * FROM dates JOIN patient_history ON snapshot_date BETWEEN effective_start_date AND effective_end_date),
long AS (
  SELECT snapshot_date, 'medical_condition' AS dimension, medical_condition AS group_value, billing_amount FROM rows
  UNION ALL SELECT snapshot_date, 'insurance_provider', insurance_provider, billing_amount FROM rows
  UNION ALL SELECT snapshot_date, 'admission_type', admission_type, billing_amount FROM rows),
g AS (
  SELECT snapshot_date, dimension, group_value, count(*) AS n, sum({exact_money('billing_amount')}) AS s,
    count({exact_money('billing_amount')}) AS bills FROM long GROUP BY ALL)
SELECT snapshot_date, dimension, group_value, n AS total_patients, {rounded_total('s')} AS total_billing,
  {rounded_mean('s', 'bills')} AS average_billing FROM g"""

DEIDENTIFIED_EXTRACT_SQL = f"""WITH {CURRENT_CTE},
traits AS (
  SELECT *, CASE WHEN age >= 90 THEN 90 ELSE CAST(floor(age / 10) * 10 AS INTEGER) END AS age_decade,
    CAST(year(admission_date) AS INTEGER) AS admission_year FROM cur),
shared AS (
  SELECT gender, blood_type, age_decade, admission_year FROM traits GROUP BY ALL HAVING count(DISTINCT patient_key) >= 5)
SELECT t.gender, t.blood_type, t.age_decade, t.admission_year, medical_condition, insurance_provider, admission_type,
  medication, test_results
FROM traits t WHERE EXISTS (
  SELECT 1 FROM shared s WHERE s.gender IS NOT DISTINCT FROM t.gender AND s.blood_type IS NOT DISTINCT FROM t.blood_type
    AND s.age_decade IS NOT DISTINCT FROM t.age_decade AND s.admission_year IS NOT DISTINCT FROM t.admission_year)"""

_CUBED = ", ".join(cube.DIMENSIONS)

DASHBOARD_CUBE_SQL = f"""WITH {cleaning_ctes()},
rows AS (SELECT *, strftime(admission_date, '%Y-%m') AS admission_month FROM clean)
SELECT {_CUBED}, count(*) AS admissions, count(DISTINCT lower(trim(name, ' '))) AS patients,
  {rounded_total(f"sum({exact_money('billing_amount')})")} AS total_billing
FROM rows GROUP BY CUBE ({_CUBED}) HAVING count(*) > 0"""


def _groups(rows: str) -> str:
    values = {d: "strftime(admission_date, '%Y-%m')" if d == "admission_month" else d for d in comparison.SUMMARIES}
    union = " UNION ALL ".join(f"SELECT '{d}' AS dimension, {value} AS group_value, billing_amount FROM {rows}" for d, value in values.items())
    total = rounded_total(f"sum({exact_money('billing_amount')})")
    return f"SELECT dimension, group_value, count(*) AS patients, {total} AS billing FROM ({union}) GROUP BY ALL"


SUMMARY_CHANGE_REPORT_SQL = f"""WITH {merge_ctes('patient_history', 'patient_changes')}, {CURRENT_CTE},
merged AS (SELECT * FROM m_out WHERE is_current),
b AS ({_groups('cur')}), a AS ({_groups('merged')})
SELECT coalesce(b.dimension, a.dimension) AS dimension, coalesce(b.group_value, a.group_value) AS group_value,
  coalesce(b.patients, 0) AS patients_before, coalesce(a.patients, 0) AS patients_after, b.billing AS billing_before, a.billing AS billing_after
FROM b FULL JOIN a ON a.dimension = b.dimension AND a.group_value IS NOT DISTINCT FROM b.group_value
WHERE b.patients IS DISTINCT FROM a.patients OR b.billing IS DISTINCT FROM a.billing"""
