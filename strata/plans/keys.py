"""Patient keys built from the clean admissions and the stored key map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.names import normalize_name
from strata.operators import keys as K
from strata.operators.history import latest_rows_by_name
from strata.plans.cleaning import clean_rows, stored_clean_rows
from strata.plans.sqlparts import ATTRS, KEYED_CTES, LATEST_CTE, cleaning_ctes
from strata.schema import ATTRIBUTES, KEY, NORMALIZED_NAME
from strata.sources.layers import store_in_new_run
from strata.sources.tables import read_table

KEY_MAP_TABLE = "patient_key_map"
FEED_TABLE = "admission_feed"
LOOKUP_NAME = " MARIT QUADE "


def hash_patient_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean admissions with a SHA-256 key of the normalized name first."""
    return K.hash_keys(clean_rows(spark, data_dir))


def key_map_from_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One readable key per distinct normalized name, numbered alphabetically (stored)."""
    return store_in_new_run(K.key_map(clean_rows(spark, data_dir)), "key-map", KEY_MAP_TABLE)


def readable_patient_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean admissions with ``patient_key, normalized_name`` first."""
    return K.readable_keys(stored_clean_rows(spark, data_dir))


def key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct names and distinct keys of the keyed admissions.

    Rows are counted by name first, so that a very frequent name is one row when
    it meets its key.
    """
    clean = stored_clean_rows(spark, data_dir)
    names = clean.groupBy(normalize_name(F.col("name")).alias(NORMALIZED_NAME)).agg(F.count(F.lit(1)).alias("_rows"))
    return names.join(K.key_map(clean), NORMALIZED_NAME, "left").agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
        F.countDistinct(NORMALIZED_NAME).alias("distinct_names"),
        F.countDistinct(KEY).alias("distinct_keys"),
    )


def first_keyed_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 keyed admissions in key order, as a review sample.

    Every key has an admission, so those of the first 20 keys are enough to find them.
    """
    clean = stored_clean_rows(spark, data_dir)
    first_keys = F.broadcast(K.key_map(clean).orderBy(KEY).limit(20))
    rows = clean.join(first_keys, normalize_name(F.col("name")) == F.col(NORMALIZED_NAME)).drop(NORMALIZED_NAME)
    return K.first_keyed(rows, 20)


def latest_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's latest clean admission with its readable key."""
    clean = stored_clean_rows(spark, data_dir)
    latest = latest_rows_by_name(clean)
    keyed = latest.join(K.key_map(clean), NORMALIZED_NAME)
    return keyed.select(KEY, *ATTRIBUTES)


def latest_date_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients whose latest admission date is shared by several clean rows.

    Rows are first counted per (name, date), which bounds each patient's
    groups by the number of days; the latest date per patient is then found
    by a window over those counts, and only tied patients meet the key map.
    """
    clean = stored_clean_rows(spark, data_dir)
    per_day = clean.groupBy(normalize_name(F.col("name")).alias(NORMALIZED_NAME), "admission_date").agg(
        F.count(F.lit(1)).alias("tied_rows")
    )
    latest = latest_day(per_day)
    ties = latest.filter(F.col("tied_rows") >= 2)
    return ties.join(K.key_map(clean), NORMALIZED_NAME).select(
        KEY, F.col("admission_date").alias("latest_admission_date"), F.col("tied_rows").cast("long")
    )


def latest_day(per_day: DataFrame) -> DataFrame:
    from pyspark.sql import Window

    w = Window.partitionBy(NORMALIZED_NAME).orderBy(F.col("admission_date").desc())
    return per_day.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def clean_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's 15 raw columns cleaned as the raw admissions are."""
    from strata.operators.cleaning import clean, type_admissions

    return clean(type_admissions(read_table(spark, data_dir, FEED_TABLE)))


def incremental_key_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored key map extended with the new names of the feed (stored anew)."""
    stored = read_table(spark, data_dir, KEY_MAP_TABLE)
    names = clean_feed_rows(spark, data_dir).select(normalize_name(F.col("name")).alias(NORMALIZED_NAME))
    return store_in_new_run(K.extend_key_map(stored, names), "key-map-extended", KEY_MAP_TABLE)


def key_map_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks over the stored key map."""
    return K.key_map_integrity(read_table(spark, data_dir, KEY_MAP_TABLE))


def patient_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored key of the patient typed as ' MARIT QUADE '."""
    return K.lookup_key(read_table(spark, data_dir, KEY_MAP_TABLE), LOOKUP_NAME)


# Checking SQL (DuckDB) stating what the reports above return.
_KEYED = f"{cleaning_ctes()},\n{KEYED_CTES}"

HASH_PATIENT_KEYS_SQL = f"WITH {cleaning_ctes()} SELECT sha256(lower(trim(name, ' '))) AS patient_key, * FROM clean"

KEY_MAP_FROM_ADMISSIONS_SQL = f"WITH {_KEYED} SELECT normalized_name, patient_key FROM keymap"

READABLE_PATIENT_KEYS_SQL = f"WITH {_KEYED} SELECT patient_key, normalized_name, {ATTRS} FROM keyed"

KEY_COUNTS_SQL = f"""WITH {_KEYED}
SELECT count(*) AS rows, count(DISTINCT normalized_name) AS distinct_names, count(DISTINCT patient_key) AS distinct_keys
FROM keyed"""

_REST = [c for c in ATTRIBUTES if c not in ("admission_date", "name", "age", "hospital")]
FIRST_KEYED_ADMISSIONS_SQL = f"""WITH {_KEYED}
SELECT patient_key, name, age, hospital, admission_date FROM keyed
ORDER BY patient_key, admission_date, name, age, hospital, {", ".join(_REST)} LIMIT 20"""

LATEST_ADMISSION_SQL = f"WITH {_KEYED},\n{LATEST_CTE} SELECT * FROM latest"

LATEST_DATE_TIES_SQL = f"""WITH {_KEYED},
top AS (SELECT patient_key, max(admission_date) AS d FROM keyed GROUP BY 1)
SELECT k.patient_key, k.admission_date AS latest_admission_date, count(*) AS tied_rows
FROM keyed k JOIN top t ON k.patient_key = t.patient_key AND k.admission_date = t.d
GROUP BY 1, 2 HAVING count(*) >= 2"""

INCREMENTAL_KEY_ASSIGNMENT_SQL = f"""WITH {cleaning_ctes("admission_feed")},
new_names AS (
  SELECT DISTINCT lower(trim(name, ' ')) AS normalized_name FROM clean
  WHERE lower(trim(name, ' ')) NOT IN (SELECT normalized_name FROM patient_key_map)),
top AS (SELECT coalesce(max(TRY_CAST(regexp_extract(patient_key, '^P([0-9]{{5,}})$', 1) AS BIGINT)), 0) AS m
        FROM patient_key_map)
SELECT normalized_name, patient_key, FALSE AS is_new FROM patient_key_map
UNION ALL
SELECT normalized_name, printf('P%05d', top.m + row_number() OVER (ORDER BY normalized_name)), TRUE
FROM new_names, top"""

KEY_MAP_INTEGRITY_SQL = """SELECT count(*) AS rows,
  (SELECT count(*) FROM (SELECT normalized_name FROM patient_key_map GROUP BY 1 HAVING count(*) > 1)) AS repeated_names,
  (SELECT count(*) FROM (SELECT patient_key FROM patient_key_map GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
  count_if(NOT regexp_full_match(patient_key, 'P[0-9]{5,}'))::BIGINT AS malformed_keys,
  count_if(normalized_name IS DISTINCT FROM lower(trim(normalized_name, ' ')))::BIGINT AS unnormalized_names,
  max(CASE WHEN regexp_full_match(patient_key, 'P[0-9]{5,}') THEN TRY_CAST(substr(patient_key, 2) AS BIGINT) END)
    AS max_key_number
FROM patient_key_map"""

PATIENT_KEY_LOOKUP_SQL = f"""SELECT normalized_name, patient_key FROM patient_key_map
WHERE normalized_name = lower(trim('{LOOKUP_NAME}', ' '))"""
