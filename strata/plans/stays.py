"""Reports on hospital stays and admissions: their length, readmissions, beds taken, and the facts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import facts
from strata.operators import keys as K
from strata.operators import readmission, stays
from strata.plans.cleaning import clean_rows, stored_clean_rows
from strata.plans.gold import current_rows
from strata.plans.history import stored_history
from strata.plans.sqlparts import ATTRIBUTES, CURRENT_CTE, NORMALIZED, cleaning_ctes, exact_money, rounded_mean, rounded_total
from strata.schema import KEY, NORMALIZED_NAME
from strata.sources.layers import store_in_new_run
from strata.sources.tables import read_table


def length_of_stay_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stay length of each current patient's admission, per medical condition."""
    return stays.length_of_stay(current_rows(spark, data_dir))


def readmission_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients readmitted within 30 days of a discharge, with readable keys."""
    clean = stored_clean_rows(spark, data_dir)
    counted = stays.readmissions(clean)
    return counted.join(K.key_map(clean), NORMALIZED_NAME).select(KEY, "admissions", "readmissions")


def hospital_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hospital's busiest day, the beds taken then, and those over all days."""
    return stays.peak_occupancy(clean_rows(spark, data_dir))


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's continuous episodes of care, with transfers between hospitals as one episode."""
    return stays.episodes(clean_rows(spark, data_dir))


def admission_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored facts table: every clean admission with its patient's key and the version in force on its day."""
    keys = read_table(spark, data_dir, "patient_key_map")
    built = facts.admission_facts(stored_clean_rows(spark, data_dir), keys, stored_history(spark, data_dir))
    return store_in_new_run(built, "facts", "admission_facts")


def readmission_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely the patient of each admission since 2024 is readmitted within 30 days of discharge.

    Learnt from admissions discharged by 2023-12-01, whose outcomes were known before 2024.
    """
    described = store_in_new_run(readmission.described(stored_clean_rows(spark, data_dir)), "readmission", "described_admissions")
    known = F.col("discharge_date") <= F.lit("2023-12-01").cast("date")
    return readmission.risk(described, known, F.col("admission_date") >= F.lit("2024-01-01").cast("date"))


# Checking SQL (DuckDB) stating what the reports above return.
LENGTH_OF_STAY_BY_CONDITION_SQL = f"""WITH {CURRENT_CTE},
g AS (
  SELECT medical_condition, count(*) AS total_patients,
    sum(CASE WHEN discharge_date - admission_date >= 0 THEN discharge_date - admission_date END) AS s,
    count(CASE WHEN discharge_date - admission_date >= 0 THEN 1 END) AS n,
    max(CASE WHEN discharge_date - admission_date >= 0 THEN discharge_date - admission_date END) AS longest_stay_days,
    count_if(discharge_date - admission_date = 0) AS same_day_stays,
    count_if(discharge_date - admission_date < 0) AS inverted_stays
  FROM cur GROUP BY 1)
SELECT medical_condition, total_patients, {rounded_mean('s', 'n')} AS average_stay_days,
  CAST(longest_stay_days AS INTEGER) AS longest_stay_days, same_day_stays::BIGINT AS same_day_stays,
  inverted_stays::BIGINT AS inverted_stays
FROM g"""

READMISSION_COUNTS_SQL = f"""WITH {cleaning_ctes()},
keymap AS (
  SELECT normalized_name, printf('P%05d', row_number() OVER (ORDER BY normalized_name)) AS patient_key
  FROM (SELECT DISTINCT {NORMALIZED} AS normalized_name FROM clean)),
per_day AS (
  SELECT {NORMALIZED} AS normalized_name, admission_date, count(*) AS n, max(discharge_date) AS last_discharge
  FROM clean GROUP BY 1, 2),
flagged AS (
  SELECT *, admission_date - max(last_discharge) OVER (
      PARTITION BY normalized_name ORDER BY admission_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap
  FROM per_day),
per_patient AS (
  SELECT normalized_name, sum(n)::BIGINT AS admissions,
    coalesce(sum(CASE WHEN gap BETWEEN 0 AND 30 THEN n END), 0)::BIGINT AS readmissions
  FROM flagged GROUP BY 1)
SELECT k.patient_key, p.admissions, p.readmissions
FROM per_patient p JOIN keymap k USING (normalized_name) WHERE p.readmissions > 0"""

HOSPITAL_PEAK_OCCUPANCY_SQL = f"""WITH {cleaning_ctes()},
days AS (
  SELECT hospital, unnest(generate_series(admission_date, discharge_date, INTERVAL 1 DAY))::DATE AS day
  FROM clean WHERE discharge_date >= admission_date),
beds AS (SELECT hospital, day, count(*) AS beds FROM days GROUP BY ALL)
SELECT hospital, max(beds) AS peak_beds, arg_min(day, (-beds, day)) AS peak_day, sum(beds)::BIGINT AS bed_days
FROM beds GROUP BY 1"""

CARE_EPISODES_SQL = f"""WITH {cleaning_ctes()},
stay AS (SELECT {NORMALIZED} AS normalized_name, * FROM clean WHERE discharge_date >= admission_date),
days AS (
  SELECT DISTINCT normalized_name, unnest(generate_series(admission_date, discharge_date, INTERVAL 1 DAY))::DATE AS day
  FROM stay),
runs AS (
  SELECT *, day - row_number() OVER (PARTITION BY normalized_name ORDER BY day)::INTEGER AS run FROM days),
episode AS (
  SELECT normalized_name, min(day) AS episode_start, max(day) AS episode_end FROM runs GROUP BY normalized_name, run)
SELECT e.normalized_name, e.episode_start, e.episode_end, count(*) AS stays,
  count(DISTINCT s.hospital) AS hospitals, {rounded_total(f"sum({exact_money('s.billing_amount')})")} AS total_billing
FROM episode e JOIN stay s ON s.normalized_name = e.normalized_name
  AND s.admission_date BETWEEN e.episode_start AND e.episode_end
GROUP BY ALL"""

ADMISSION_FACT_BUILD_SQL = f"""WITH {cleaning_ctes()},
names AS (SELECT normalized_name, min(patient_key) AS patient_key FROM patient_key_map GROUP BY 1),
days AS (
  SELECT n.patient_key, c.admission_date, max(h.effective_start_date) AS version_start
  FROM clean c JOIN names n ON n.normalized_name = {NORMALIZED}
  JOIN patient_history h ON h.patient_key = n.patient_key
    AND c.admission_date BETWEEN h.effective_start_date AND h.effective_end_date
  GROUP BY 1, 2)
SELECT n.patient_key, d.version_start, {', '.join(f'c.{a}' for a in ATTRIBUTES)}
FROM clean c LEFT JOIN names n ON n.normalized_name = {NORMALIZED}
LEFT JOIN days d ON d.patient_key = n.patient_key AND d.admission_date = c.admission_date"""
