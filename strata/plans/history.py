"""Type 2 patient history: building, merging, replaying and inspecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import history as H
from strata.operators import keys as K
from strata.plans.cleaning import stored_clean_rows
from strata.operators.history import latest_rows_by_name
from strata.plans.sqlparts import ATTRS, HISTORY_COLS, KEYED_CTES, LATEST_CTE, LATEST_ORDER, cleaning_ctes, merge_ctes
from strata.schema import ATTRIBUTES, HISTORY_COLUMNS, KEY, NORMALIZED_NAME, START
from strata.sources.layers import store_in_new_run
from strata.sources.tables import read_table

HISTORY_TABLE = "patient_history"
CHANGES_TABLE = "patient_changes"
REVIEWED_KEY = "P00001"
AS_OF_DAY = "2023-01-01"
SPLIT_DAY = "2023-01-01"
PREVIEW_ROWS = 20


def stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HISTORY_TABLE)


def change_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CHANGES_TABLE)


def _stored(df: DataFrame, label: str, name: str) -> DataFrame:
    return store_in_new_run(df, label, name)


def initial_history(clean: DataFrame) -> DataFrame:
    """First history from clean admissions: latest row per patient, readable keys."""
    latest = latest_rows_by_name(clean)
    keyed = latest.join(K.key_map(clean), NORMALIZED_NAME).select(KEY, *ATTRIBUTES)
    return H.initial_load(keyed)


def scd2_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's latest clean admission as an open, current version (stored)."""
    return _stored(initial_history(stored_clean_rows(spark, data_dir)), "initial-load", HISTORY_TABLE)


def scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history with all change batches applied as one (stored anew)."""
    merged = H.merge(stored_history(spark, data_dir), change_batches(spark, data_dir))
    return _stored(merged, "merge", HISTORY_TABLE)


def scd2_merge_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes refused because they start on or before the key's current version."""
    return H.merge_rejects(stored_history(spark, data_dir), change_batches(spark, data_dir))


def scd2_merge_keep_unchanged(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`scd2_merge`, but unchanged changes still become versions."""
    return H.merge(stored_history(spark, data_dir), change_batches(spark, data_dir), skip_unchanged=False)


def scd2_batches_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history after merging each batch alone, in ascending batch order."""
    return H.replay_batches(stored_history(spark, data_dir), change_batches(spark, data_dir))


def scd2_merge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every change of a merge was used: stale, tie loser, unchanged or applied."""
    return H.merge_summary(stored_history(spark, data_dir), change_batches(spark, data_dir))


def split_replay(clean: DataFrame, split_day: str) -> DataFrame:
    """History from admissions before ``split_day``, then each patient's later
    latest admission merged as a change starting on its admission date."""
    keyed = K.readable_keys(clean)
    before = keyed.filter(F.col("admission_date") < F.lit(split_day).cast("date"))
    after = keyed.filter(F.col("admission_date") >= F.lit(split_day).cast("date"))
    initial = H.initial_load(H.latest_per_key(before, KEY).select(KEY, *ATTRIBUTES))
    changes = H.latest_per_key(after, KEY).select(KEY, *ATTRIBUTES, F.col("admission_date").alias(START))
    return H.merge(initial, changes)


def scd2_split_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-step history (before and after 2023-01-01) of the clean admissions."""
    return split_replay(stored_clean_rows(spark, data_dir), SPLIT_DAY)


def current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every patient."""
    return H.current(stored_history(spark, data_dir)).select(*HISTORY_COLUMNS)


def history_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows, current rows, expired versions and patient keys."""
    return H.row_counts(stored_history(spark, data_dir))


def scd2_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored version of patient P00001, oldest first."""
    return H.versions(stored_history(spark, data_dir), REVIEWED_KEY)


def current_patient_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of patient P00001."""
    hist = stored_history(spark, data_dir)
    return H.current(hist).filter(F.col(KEY) == F.lit(REVIEWED_KEY)).select(*HISTORY_COLUMNS)


def history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's version valid on 2023-01-01."""
    return H.as_of(stored_history(spark, data_dir), AS_OF_DAY).select(*HISTORY_COLUMNS)


def history_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients whose stored history breaks Type 2 rules."""
    return H.integrity(stored_history(spark, data_dir))


def attribute_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each attribute changes between consecutive stored versions."""
    return H.attribute_changes(stored_history(spark, data_dir))


def changed_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients with more than one stored version."""
    return H.changed_keys(stored_history(spark, data_dir))


def preview_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in an unordered 20-row preview of the history."""
    preview = stored_history(spark, data_dir).limit(PREVIEW_ROWS)
    return preview.agg(F.count(F.lit(1)).alias("row_count"))


# Checking SQL (DuckDB) stating what the reports above return.
_KEYED = f"{cleaning_ctes()},\n{KEYED_CTES}"

CURRENT_SNAPSHOT_SQL = f"SELECT {HISTORY_COLS} FROM patient_history WHERE is_current"

HISTORY_ROW_COUNTS_SQL = """SELECT count(*) AS total_rows, count_if(is_current)::BIGINT AS current_rows,
  count_if(NOT is_current)::BIGINT AS expired_rows, count(DISTINCT patient_key) AS patient_keys FROM patient_history"""

SCD2_VERSION_HISTORY_SQL = f"""SELECT patient_key, name, billing_amount, effective_start_date, effective_end_date, is_current
FROM patient_history WHERE patient_key = '{REVIEWED_KEY}' ORDER BY effective_start_date"""

CURRENT_PATIENT_LOOKUP_SQL = f"SELECT {HISTORY_COLS} FROM patient_history WHERE is_current AND patient_key = '{REVIEWED_KEY}'"

HISTORY_AS_OF_SQL = f"""SELECT {HISTORY_COLS} FROM patient_history
WHERE effective_start_date <= DATE '{AS_OF_DAY}' AND DATE '{AS_OF_DAY}' <= effective_end_date"""

_KINDS = ("end_before_start", "overlap", "gap", "open_not_last", "last_not_open")
HISTORY_INTEGRITY_CHECK_SQL = """WITH f AS (
  SELECT patient_key, is_current, effective_start_date, effective_end_date,
         lead(effective_start_date) OVER w AS nxt, lead(TRUE) OVER w IS NULL AS is_last
  FROM patient_history
  WINDOW w AS (PARTITION BY patient_key ORDER BY effective_start_date, effective_end_date, is_current)),
k AS (
  SELECT patient_key, count_if(is_current) AS current_count,
    count_if(effective_end_date < effective_start_date) AS end_before_start,
    count_if(nxt IS NOT NULL AND effective_end_date >= nxt) AS overlap,
    count_if(nxt IS NOT NULL AND effective_end_date < nxt - 1) AS gap,
    count_if(NOT is_last AND (effective_end_date = DATE '9999-12-31' OR is_current)) AS open_not_last,
    count_if(is_last AND (effective_end_date <> DATE '9999-12-31' OR NOT is_current)) AS last_not_open
  FROM f GROUP BY 1)
SELECT patient_key, 'current_count' AS violation, current_count::BIGINT AS rows FROM k WHERE current_count <> 1
""" + "".join(
    f"UNION ALL SELECT patient_key, '{k}', {k}::BIGINT FROM k WHERE {k} > 0\n" for k in _KINDS
)

CHANGED_PATIENTS_SQL = """SELECT patient_key, count(*) AS versions, min(effective_start_date) AS first_start,
  max(CASE WHEN is_current THEN effective_start_date END) AS current_start
FROM patient_history GROUP BY 1 HAVING count(*) >= 2"""

PREVIEW_ROW_COUNT_SQL = f"SELECT count(*) AS row_count FROM (SELECT * FROM patient_history LIMIT {PREVIEW_ROWS})"

SCD2_INITIAL_LOAD_SQL = f"""WITH {_KEYED},
{LATEST_CTE}
SELECT patient_key, {ATTRS}, admission_date AS effective_start_date, DATE '9999-12-31' AS effective_end_date,
       TRUE AS is_current FROM latest"""

SCD2_MERGE_SQL = f"WITH {merge_ctes('patient_history', 'patient_changes')} SELECT * FROM m_out"

SCD2_MERGE_KEEP_UNCHANGED_SQL = (
    f"WITH {merge_ctes('patient_history', 'patient_changes', skip_unchanged=False)} SELECT * FROM m_out"
)

SCD2_MERGE_REJECTS_SQL = """WITH s AS (
  SELECT patient_key, max(effective_start_date) AS current_start_date FROM patient_history WHERE is_current GROUP BY 1)
SELECT c.patient_key, c.effective_start_date, s.current_start_date,
  CASE WHEN c.effective_start_date = s.current_start_date THEN 'same_day' ELSE 'stale' END AS reason,
  count(*) AS rejected_rows
FROM patient_changes c JOIN s USING (patient_key)
WHERE c.effective_start_date <= s.current_start_date GROUP BY 1, 2, 3, 4"""

SCD2_MERGE_SUMMARY_SQL = f"""WITH {merge_ctes('patient_history', 'patient_changes')}
SELECT
  (SELECT count(*) FROM patient_changes) AS change_rows,
  (SELECT count(*) FROM m_ranked) AS distinct_changes,
  (SELECT count(*) FROM m_ranked r JOIN m_s0 s USING (patient_key) WHERE r.effective_start_date <= s.s0) AS stale,
  (SELECT count(*) FROM m_ranked r LEFT JOIN m_s0 s USING (patient_key)
     WHERE r.rk > 1 AND (s.s0 IS NULL OR r.effective_start_date > s.s0)) AS tie_losers,
  (SELECT count(*) FROM m_seq WHERE is_change AND same) AS unchanged,
  (SELECT count(*) FROM m_kept WHERE is_change) AS applied,
  (SELECT count(DISTINCT patient_key) FROM m_kept
     WHERE is_change AND patient_key NOT IN (SELECT patient_key FROM patient_history)) AS new_keys,
  (SELECT count(*) FROM m_out WHERE NOT is_current)
    - (SELECT count(*) FROM patient_history WHERE NOT is_current) AS expired_versions"""

SCD2_SPLIT_REPLAY_SQL = f"""WITH {_KEYED},
ranked_before AS (
  SELECT *, row_number() OVER (PARTITION BY patient_key ORDER BY {LATEST_ORDER}) AS rn
  FROM keyed WHERE admission_date < DATE '{SPLIT_DAY}'),
ranked_after AS (
  SELECT *, row_number() OVER (PARTITION BY patient_key ORDER BY {LATEST_ORDER}) AS rn
  FROM keyed WHERE admission_date >= DATE '{SPLIT_DAY}'),
init AS (
  SELECT patient_key, {ATTRS}, admission_date AS effective_start_date, DATE '9999-12-31' AS effective_end_date,
         TRUE AS is_current FROM ranked_before WHERE rn = 1),
chg AS (SELECT patient_key, {ATTRS}, admission_date AS effective_start_date FROM ranked_after WHERE rn = 1),
{merge_ctes('init', 'chg')}
SELECT * FROM m_out"""

ATTRIBUTE_CHANGE_COUNTS_SQL = f"""WITH s AS (
  SELECT lag(TRUE) OVER w IS NOT NULL AS pair,
    {", ".join(f"(lag(TRUE) OVER w IS NOT NULL AND {c} IS DISTINCT FROM lag({c}) OVER w) AS {c}" for c in ATTRIBUTES)}
  FROM patient_history
  WINDOW w AS (PARTITION BY patient_key ORDER BY effective_start_date, effective_end_date, is_current)),
t AS (SELECT count_if(pair)::BIGINT AS version_pairs, {", ".join(f"count_if({c})::BIGINT AS {c}" for c in ATTRIBUTES)} FROM s)
""" + "\nUNION ALL\n".join(f"SELECT '{c}' AS attribute, {c} AS changed_pairs, version_pairs FROM t" for c in ATTRIBUTES)
