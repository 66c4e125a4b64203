"""Reports on the raw admissions file: typing, cleaning and quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import cleaning, comparison, quality
from strata.operators.marts import most_first
from strata.plans.sqlparts import (
    ATTRS,
    COMPLETE_PREDICATE,
    NORMALIZED,
    cleaning_ctes,
    exact_mean_double,
    sql_date,
    sql_double,
    sql_int,
    typed_select,
    unscaled_money_sum,
)
from strata.schema import ADMISSION_SPEC, RAW_COLUMNS, SOURCE_FILE
from strata.session import run_folder
from strata.sources.layers import write_layer, write_layers
from strata.sources.layers import store_in_new_run
from strata.sources.tables import read_table

RAW_TABLE = "admission_records"


def raw_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_TABLE)


def typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.type_admissions(raw_admissions(spark, data_dir))


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.complete_rows(typed_rows(spark, data_dir))


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean(typed_rows(spark, data_dir))


def stored_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean admissions, typed and deduplicated once for all that is made of them."""
    return store_in_new_run(clean_rows(spark, data_dir), "clean", "clean_admissions")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and column names of the raw admissions table."""
    return quality.table_shape(raw_admissions(spark, data_dir))


def raw_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 expected headers and any other column, with presence flags.

    The report is stored first; then the run fails if an expected header is missing.
    """
    raw = raw_admissions(spark, data_dir)
    report = store_in_new_run(quality.header_check(raw), "header-check", "raw_header_check")
    quality.require_headers(raw)
    return report


def typed_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows typed and renamed; values that do not parse are NULL."""
    return typed_rows(spark, data_dir)


def untypable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present raw texts that type to NULL, per parsed column, with row counts."""
    return quality.untypable_values(raw_admissions(spark, data_dir))


def deduplicated_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each identical typed row."""
    return cleaning.deduplicate(typed_rows(spark, data_dir))


def clean_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct typed rows with no missing value and a non-negative bill."""
    return clean_rows(spark, data_dir)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts through deduplication, completeness and the billing rule."""
    return cleaning.funnel(typed_rows(spark, data_dir))


def feed_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning funnel of each landing file of the feed, to find the files that bring most rejected rows."""
    feed = read_table(spark, data_dir, "admission_feed")
    typed = cleaning.type_admissions(feed, (*ADMISSION_SPEC, (SOURCE_FILE, SOURCE_FILE, "text")))
    return cleaning.funnel_from_counts(cleaning.copy_counts(typed, [SOURCE_FILE]), [SOURCE_FILE])


def feed_drift_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each week's arriving admissions differ in their mix of values from those on file."""
    return comparison.weekly_drift(read_table(spark, data_dir, "admission_feed"), raw_admissions(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count per typed column, before incomplete rows are dropped."""
    return quality.null_profile(deduplicated_admissions(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and mean of age and billing over complete rows."""
    return quality.numeric_profile(complete_rows(spark, data_dir))


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows breaking each rule: inverted dates and negative bills."""
    return quality.rule_counts(complete_rows(spark, data_dir))


def negative_billing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows the billing rule removes, with review fields."""
    return quality.negative_billing_rows(complete_rows(spark, data_dir))


def inverted_date_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows discharged before admission (kept, reported)."""
    return quality.inverted_date_rows(complete_rows(spark, data_dir))


def separate(typed: DataFrame, out_root: str) -> DataFrame:
    """Store the clean rows and, beside them, every removed row with its reason.

    The typed rows are counted per distinct row once (stored as a stage), and
    both tables are read off that count.  Returns the stored quarantine.
    """
    counted_path = f"{out_root}/stage/distinct_admissions"
    write_layer(cleaning.copy_counts(typed), counted_path)
    counted = typed.sparkSession.read.parquet(counted_path)
    write_layers(
        {
            f"{out_root}/clean_admissions": cleaning.clean_from_counts(counted),
            f"{out_root}/quarantined_admissions": cleaning.quarantine_from_counts(counted),
        }
    )
    return typed.sparkSession.read.parquet(f"{out_root}/quarantined_admissions")


def quarantined_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed row cleaning removes, with the reason, stored beside the clean rows."""
    return separate(typed_rows(spark, data_dir), run_folder(spark, "quarantine"))


def repeated_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized names on more than one clean admission."""
    return most_first(quality.repeated_names(clean_rows(spark, data_dir)), "count", "normalized_name")


def patient_identity_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that seem to belong to several people, or of which one person seems to have several."""
    return quality.identity_issues(clean_rows(spark, data_dir))


def name_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized names spelled in more than one raw way."""
    return quality.spelling_variants(clean_rows(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patients, hospitals and doctors (within 2%)."""
    return quality.approx_distinct(clean_rows(spark, data_dir))


# Checking SQL (DuckDB) stating what the reports above return.

_CLEANING = cleaning_ctes()

TYPED_ADMISSIONS_SQL = f"WITH {_CLEANING} SELECT * FROM typed"

DEDUPLICATED_ADMISSIONS_SQL = f"WITH {_CLEANING} SELECT * FROM dedup"

CLEAN_ADMISSIONS_SQL = f"WITH {_CLEANING} SELECT * FROM clean"

CLEANING_FUNNEL_SQL = f"""WITH {_CLEANING},
n AS (SELECT (SELECT count(*) FROM typed) AS r, (SELECT count(*) FROM dedup) AS d,
             (SELECT count(*) FROM complete) AS c, (SELECT count(*) FROM clean) AS k)
SELECT r AS raw_rows, d AS distinct_rows, r - d AS duplicates_removed, c AS complete_rows,
       d - c AS incomplete_removed, c - k AS negative_billing_removed, k AS clean_rows FROM n"""

NULL_PROFILE_SQL = f"""WITH {_CLEANING}
SELECT {", ".join(f"count_if({c} IS NULL)::BIGINT AS {c}" for c in ATTRS.split(", "))} FROM dedup"""

NUMERIC_PROFILE_SQL = f"""WITH {_CLEANING},
s AS (
  SELECT min(age) AS minimum_age, max(age) AS maximum_age,
         CAST(sum(age) AS HUGEINT) * CAST(1000000000000000000 AS HUGEINT) AS age_u, count(age) AS age_n,
         min(billing_amount) AS minimum_billing, max(billing_amount) AS maximum_billing,
         {unscaled_money_sum("billing_amount")} AS bill_u, count(billing_amount) AS bill_n
  FROM complete)
SELECT minimum_age, maximum_age, {exact_mean_double("age_u", "age_n")} AS average_age,
       minimum_billing, maximum_billing, {exact_mean_double("bill_u", "bill_n")} AS average_billing
FROM s"""

RULE_VIOLATION_COUNTS_SQL = f"""WITH {_CLEANING}
SELECT count_if(discharge_date < admission_date)::BIGINT AS inverted_dates,
       count_if(billing_amount < 0)::BIGINT AS negative_billing FROM complete"""

NEGATIVE_BILLING_ROWS_SQL = f"""WITH {_CLEANING}
SELECT name, age, hospital, medical_condition, billing_amount, admission_date, discharge_date
FROM complete WHERE billing_amount < 0"""

INVERTED_DATE_ROWS_SQL = f"WITH {_CLEANING} SELECT * FROM complete WHERE discharge_date < admission_date"

QUARANTINED_ADMISSIONS_SQL = f"""WITH {_CLEANING},
g AS (SELECT *, count(*) AS n FROM typed GROUP BY ALL)
SELECT * FROM (
  SELECT {ATTRS}, CASE WHEN NOT ({COMPLETE_PREDICATE}) THEN 'incomplete'
                       WHEN billing_amount < 0 THEN 'negative_billing' END AS reason FROM g
  UNION ALL
  SELECT {ATTRS}, 'duplicate' FROM (SELECT *, unnest(range(n - 1)) FROM g)
) WHERE reason IS NOT NULL"""

REPEATED_NAMES_SQL = f"""WITH {_CLEANING}
SELECT lower(trim(name, ' ')) AS normalized_name, count(*) AS count FROM clean GROUP BY 1 HAVING count(*) > 1"""

FEED_QUALITY_BY_FILE_SQL = f"""WITH typed AS ({typed_select('admission_feed').replace('SELECT name', 'SELECT source_file, name')}),
dedup AS (SELECT DISTINCT * FROM typed),
raw AS (SELECT source_file, count(*) AS r FROM typed GROUP BY 1),
kept AS (
  SELECT source_file, count(*) AS d, count_if({COMPLETE_PREDICATE}) AS c,
    count_if({COMPLETE_PREDICATE} AND billing_amount < 0) AS n FROM dedup GROUP BY 1)
SELECT source_file, r AS raw_rows, d AS distinct_rows, r - d AS duplicates_removed, c::BIGINT AS complete_rows,
  (d - c)::BIGINT AS incomplete_removed, n::BIGINT AS negative_billing_removed, (c - n)::BIGINT AS clean_rows
FROM raw JOIN kept USING (source_file)"""

PATIENT_IDENTITY_REVIEW_SQL = f"""WITH {cleaning_ctes()},
names AS (SELECT {NORMALIZED} AS normalized_name, count(DISTINCT blood_type) AS blood_types FROM clean GROUP BY 1),
alike AS (
  SELECT *, count(*) OVER (PARTITION BY trim(regexp_replace(normalized_name, '[\\t-\\r \\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+', ' ', 'g'), ' ')) AS names
  FROM names)
SELECT 'shared_name' AS issue, normalized_name, blood_types AS variants FROM alike WHERE blood_types >= 2
UNION ALL SELECT 'split_name', normalized_name, names FROM alike WHERE names >= 2"""

NAME_SPELLING_VARIANTS_SQL = f"""WITH {_CLEANING}
SELECT lower(trim(name, ' ')) AS normalized_name, count(DISTINCT name) AS spellings, count(*) AS rows
FROM clean GROUP BY 1 HAVING count(DISTINCT name) >= 2"""

_PARSED = [("age", "age", sql_int), ("room_number", "room_number", sql_int), ("billing_amount", "billing_amount", sql_double),
           ("date_of_admission", "admission_date", sql_date), ("discharge_date", "discharge_date", sql_date)]

UNTYPABLE_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{typed}' AS column_name, {raw} AS raw_value, count(*) AS rows FROM admission_records "
    f"WHERE {raw} IS NOT NULL AND ({parse(raw)}) IS NULL GROUP BY 2"
    for raw, typed, parse in _PARSED
)

TABLE_SHAPE_SQL = """SELECT (SELECT count(*) FROM admission_records) AS row_count,
  (SELECT count(*)::INTEGER FROM information_schema.columns WHERE table_name = 'admission_records') AS column_count,
  (SELECT list(column_name ORDER BY ordinal_position) FROM information_schema.columns
   WHERE table_name = 'admission_records') AS column_names"""

RAW_HEADER_CHECK_SQL = f"""WITH expected(column_name) AS (VALUES {", ".join(f"('{c}')" for c in RAW_COLUMNS)}),
present AS (SELECT column_name FROM information_schema.columns WHERE table_name = 'admission_records')
SELECT e.column_name, TRUE AS expected, p.column_name IS NOT NULL AS present
FROM expected e LEFT JOIN present p USING (column_name)
UNION ALL
SELECT column_name, FALSE, TRUE FROM present WHERE column_name NOT IN (SELECT column_name FROM expected)"""


def _mixed(table: str, week: str) -> str:
    return " UNION ALL ".join(f"SELECT {week} AS week_start, '{c}' AS column_name, {c} AS value FROM {table}" for c in comparison.MIXED_COLUMNS)


FEED_DRIFT_BY_WEEK_SQL = f"""WITH f AS (SELECT *, count(*) AS n FROM ({_mixed('admission_feed', "date_trunc('week', arrived_at AT TIME ZONE 'UTC')::DATE")}) GROUP BY ALL),
r AS (SELECT column_name, value, count(*) AS m FROM ({_mixed('admission_records', 'NULL')}) GROUP BY ALL),
weeks AS (SELECT week_start, column_name, sum(n) AS feed_rows FROM f GROUP BY ALL),
total AS (SELECT count(*) AS filed_rows FROM admission_records),
every AS (SELECT week_start, column_name, value FROM f UNION SELECT week_start, column_name, value FROM weeks JOIN r USING (column_name)),
met AS (
  SELECT e.*, coalesce(n, 0) AS n, coalesce(m, 0) AS m FROM every e
  LEFT JOIN f ON f.week_start = e.week_start AND f.column_name = e.column_name AND f.value IS NOT DISTINCT FROM e.value
  LEFT JOIN r ON r.column_name = e.column_name AND r.value IS NOT DISTINCT FROM e.value)
SELECT week_start, column_name, feed_rows::BIGINT AS feed_rows,
  CASE WHEN filed_rows > 0 THEN sum(abs(n * filed_rows - m * feed_rows))::DOUBLE / (2 * feed_rows * filed_rows)::DOUBLE END AS drift,
  count(*) FILTER (WHERE m = 0 AND value IS NOT NULL) AS new_values
FROM met JOIN weeks USING (week_start, column_name), total GROUP BY week_start, column_name, feed_rows, filed_rows"""
