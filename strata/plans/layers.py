"""The layered jobs: raw ingest, history build and merge, summary publish,
a full refresh from CSV, and the incremental load of later file drops.

Each job writes every table it produces under one output root and returns
what it stored, read back from storage.  Jobs never overwrite a table they
read: a merged history always goes to a new location.  The incremental load
is resumable: a stage whose output was committed (Spark's ``_SUCCESS``
marker) is not run again, so a rerun after a stop continues where it
stopped and produces the same tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import cleaning, quality
from strata.operators import history as H
from strata.operators import keys as K
from strata.operators.feed import clean_feed, extended_keys, latest_changes
from strata.operators.history import latest_rows_by_name
from strata.plans.gold import publish_gold
from strata.plans.history import SCD2_INITIAL_LOAD_SQL, SCD2_MERGE_SQL
from strata.plans.sqlparts import ATTRS, LATEST_ORDER, NORMALIZED, cleaning_ctes, merge_ctes
from strata.schema import ATTRIBUTES, KEY, NORMALIZED_NAME, RAW_COLUMNS, SOURCE_FILE
from strata.session import run_folder
from strata.sources.csvfiles import read_raw_csv
from strata.sources.layers import layer_complete, write_layer, write_layers
from strata.sources.tables import read_table

RAW_LAYER = "raw_admissions"
KEY_MAP = "patient_key_map"
HISTORY = "patient_history"
REJECTS = "merge_rejects"
REPORTS = "reports"
# A feed row in the ledger: its file, and two digests of its raw values.
ROW_DIGEST = "row_digest"
ROW_TEXT_DIGEST = "row_text_digest"


def _path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def _store(df: DataFrame, path: str) -> DataFrame:
    write_layer(df, path)
    return df.sparkSession.read.parquet(path)


def _stage(spark: SparkSession, path: str, build) -> DataFrame:
    """Reuse a committed stage output, or build and store it."""
    if not layer_complete(spark, path):
        write_layer(build(), path)
    return spark.read.parquet(path)


def _same_inputs(inputs: dict[str, DataFrame], path: str) -> None:
    """Note which rows a run's stages are made from; fail if they were made from others."""
    noted = []
    for name, rows in inputs.items():
        digest = F.coalesce(F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")), F.lit(0)).cast("string")
        noted.append(rows.agg(F.count(F.lit(1)).alias("rows"), digest.alias("digest")).select(F.lit(name).alias("input"), "rows", "digest"))
    found = reduce(DataFrame.unionByName, noted)
    spark = found.sparkSession
    if not layer_complete(spark, path):
        write_layer(found, path)
        return
    before, now = ({row["input"]: row for row in table.collect()} for table in (spark.read.parquet(path), found))
    other = [name for name in {**before, **now} if before.get(name) != now.get(name)]
    if other:
        raise ValueError(f"{path} is of another input ({', '.join(other)}): choose a new output folder")


def bronze(spark: SparkSession, csv_path: str, out_root: str, multiline: bool = False) -> DataFrame:
    """Ingest headed CSV files into the raw layer, every column a string.

    Writes ``raw_admissions`` (overwriting) and ``reports/raw_shape`` (row
    count, column count and column names of the stored layer).  Returns the
    stored raw layer.  ``multiline`` is for files whose quoted fields contain
    line breaks (such files cannot be split across tasks).
    """
    raw = read_raw_csv(spark, csv_path, multiline=multiline)
    stored = _store(raw, _path(out_root, RAW_LAYER))
    write_layer(quality.table_shape(stored), _path(out_root, REPORTS, "raw_shape"))
    return stored


def silver_build(spark: SparkSession, raw: DataFrame, out_root: str) -> DataFrame:
    """Raw layer to stored patient history, with the key map and quality reports.

    Columns are matched by header; case and spaces don't matter ('Blood Type' is
    ``blood_type``).  Fails when an expected header is missing.  The typed rows are counted per
    distinct row once and stored; the funnel, null profile, numeric profile
    and rule counts are all read off that table, and the clean rows feed the
    key map and the first history (each patient's latest admission).
    """
    raw = quality.match_headers(raw)
    quality.require_headers(raw)
    counted = _store(cleaning.copy_counts_in_place(cleaning.type_admissions(raw)), _path(out_root, "stage", "distinct_admissions"))
    complete = counted.filter(cleaning.is_complete())
    write_layers(
        {
            _path(out_root, REPORTS, "cleaning_funnel"): cleaning.funnel_from_counts(counted),
            _path(out_root, REPORTS, "null_profile"): quality.null_profile(counted, ATTRIBUTES),
            _path(out_root, REPORTS, "numeric_profile"): quality.numeric_profile(complete),
            _path(out_root, REPORTS, "rule_violation_counts"): quality.rule_counts(complete),
        }
    )
    clean = complete.filter(cleaning.non_negative_bill()).select(*ATTRIBUTES)
    key_map = _store(K.key_map(clean), _path(out_root, KEY_MAP))
    latest = latest_rows_by_name(clean)
    history = H.initial_load(latest.join(key_map, NORMALIZED_NAME).select(KEY, *ATTRIBUTES))
    return _store(history, _path(out_root, HISTORY))


def silver_merge(spark: SparkSession, history: DataFrame, changes: DataFrame, out_root: str) -> DataFrame:
    """Merge a change batch into the stored history; store merged rows and rejects.

    The merged history goes to ``out_root/patient_history`` (never over the
    input, which stays unchanged) and the stale changes to
    ``out_root/merge_rejects``.
    """
    write_layer(H.merge_rejects(history, changes), _path(out_root, REJECTS))
    return _store(H.merge(history, changes), _path(out_root, HISTORY))


def gold(spark: SparkSession, history: DataFrame, out_root: str) -> DataFrame:
    """Publish the seven summary tables from the current rows; count what was stored."""
    return publish_gold(H.current(history), _path(out_root, "gold"))


def full_refresh(spark: SparkSession, csv_path: str, out_root: str, multiline: bool = False) -> DataFrame:
    """CSV to raw layer to history to summary tables; rows of every stored table."""
    raw = bronze(spark, csv_path, out_root, multiline)
    history = silver_build(spark, raw, out_root)
    gold_counts = gold(spark, history, out_root)
    stored = [
        (RAW_LAYER, _path(out_root, RAW_LAYER)),
        (KEY_MAP, _path(out_root, KEY_MAP)),
        (HISTORY, _path(out_root, HISTORY)),
    ]
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, path in stored
    ]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result.unionByName(gold_counts)


def incremental_load(
    spark: SparkSession,
    feed: DataFrame,
    key_map: DataFrame,
    history: DataFrame,
    out_root: str,
    applied_files: DataFrame | None = None,
) -> DataFrame:
    """Load later raw file drops into the history; resumable and idempotent.

    Stages (each stored under ``out_root`` and skipped when already committed):
    the feed's clean rows, the extended key map, the feed's changes, the merged history with its
    rejects, and finally the ledger of applied rows.  Rows listed in
    ``applied_files`` (a previous run's ledger) are not applied again; rows that
    came late for a file are new.  The new ledger has the earlier entries too.
    Fails when ``out_root`` holds the stages of another feed, key map, history or ledger.
    """
    row = [SOURCE_FILE, F.xxhash64(*RAW_COLUMNS).alias(ROW_DIGEST), F.md5(F.to_json(F.struct(*RAW_COLUMNS))).alias(ROW_TEXT_DIGEST)]
    keys = [SOURCE_FILE, ROW_DIGEST, ROW_TEXT_DIGEST]
    inputs = {"feed": feed.select(*row), "key map": key_map, "history": history}
    if applied_files is not None:
        inputs["applied files"] = applied_files.select(*keys)
    _same_inputs(inputs, _path(out_root, "stage", "inputs"))
    applied = feed.select(*row).distinct()
    if applied_files is not None:
        feed = feed.select("*", *row[1:]).join(applied_files.select(*keys), keys, "left_anti").drop(*keys[1:])
        applied = applied.unionByName(applied_files.select(*keys)).distinct()
    clean = _stage(spark, _path(out_root, "stage", "clean_feed"), lambda: clean_feed(feed))
    stored_map = _stage(spark, _path(out_root, KEY_MAP), lambda: extended_keys(clean, key_map))
    stored_changes = _stage(spark, _path(out_root, "stage", "feed_changes"), lambda: latest_changes(clean, stored_map))
    _stage(spark, _path(out_root, REJECTS), lambda: H.merge_rejects(history, stored_changes))
    merged = _stage(spark, _path(out_root, HISTORY), lambda: H.merge(history, stored_changes))
    _stage(spark, _path(out_root, "applied_files"), lambda: applied)
    return merged


# (spark, data_dir) entry points over the input tables -----------------------


def silver_history_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored history built from the raw admissions table used as the raw layer."""
    return silver_build(spark, read_table(spark, data_dir, "admission_records"), run_folder(spark, "silver-build"))


def complete_history_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored history of every admission of the raw table and the feed, with the key map extended by their new names."""
    root = run_folder(spark, "complete-history")
    raw = reduce(DataFrame.union, [read_table(spark, data_dir, name).select(*RAW_COLUMNS) for name in ("admission_records", "admission_feed")])
    clean = _store(cleaning.clean(cleaning.type_admissions(raw)), _path(root, "stage", "clean_admissions"))
    key_map = _store(extended_keys(clean, read_table(spark, data_dir, KEY_MAP)), _path(root, KEY_MAP))
    return _store(H.all_admissions(clean, key_map), _path(root, HISTORY))


def silver_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored history with all change batches merged, written to a new location."""
    return silver_merge(
        spark,
        read_table(spark, data_dir, "patient_history"),
        read_table(spark, data_dir, "patient_changes"),
        run_folder(spark, "silver-merge"),
    )


def incremental_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history after loading the landing feed through the stored key map."""
    return incremental_load(
        spark,
        read_table(spark, data_dir, "admission_feed"),
        read_table(spark, data_dir, "patient_key_map"),
        read_table(spark, data_dir, "patient_history"),
        run_folder(spark, "incremental"),
    )


# Checking SQL (DuckDB) stating what the jobs above return.
SILVER_HISTORY_BUILD_SQL = SCD2_INITIAL_LOAD_SQL

SILVER_HISTORY_MERGE_SQL = SCD2_MERGE_SQL

INCREMENTAL_FEED_LOAD_SQL = f"""WITH feed_once AS (SELECT DISTINCT * EXCLUDE (arrived_at) FROM admission_feed),
{cleaning_ctes("feed_once")},
new_names AS (
  SELECT DISTINCT lower(trim(name, ' ')) AS normalized_name FROM clean
  WHERE lower(trim(name, ' ')) NOT IN (SELECT normalized_name FROM patient_key_map)),
top AS (SELECT coalesce(max(TRY_CAST(regexp_extract(patient_key, '^P([0-9]{{5,}})$', 1) AS BIGINT)), 0) AS m
        FROM patient_key_map),
extended AS (
  SELECT normalized_name, patient_key FROM patient_key_map
  UNION ALL
  SELECT normalized_name, printf('P%05d', top.m + row_number() OVER (ORDER BY normalized_name)) FROM new_names, top),
latest AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY lower(trim(name, ' ')) ORDER BY {LATEST_ORDER}) AS rn FROM clean)
  WHERE rn = 1),
chg AS (
  SELECT e.patient_key, {", ".join("l." + c for c in ATTRS.split(", "))}, l.admission_date AS effective_start_date
  FROM latest l JOIN extended e ON lower(trim(l.name, ' ')) = e.normalized_name),
{merge_ctes("patient_history", "chg")}
SELECT * FROM m_out"""

_BOTH_TABLES = f"(SELECT {', '.join(RAW_COLUMNS)} FROM admission_records UNION ALL SELECT {', '.join(RAW_COLUMNS)} FROM admission_feed)"

COMPLETE_HISTORY_BUILD_SQL = f"""WITH {cleaning_ctes(_BOTH_TABLES)},
largest AS (SELECT max(TRY_CAST(substr(patient_key, 2) AS BIGINT)) AS m FROM patient_key_map),
added AS (SELECT DISTINCT {NORMALIZED} AS normalized_name FROM clean EXCEPT SELECT normalized_name FROM patient_key_map),
keys AS (
  SELECT normalized_name, patient_key FROM patient_key_map
  UNION ALL SELECT normalized_name, printf('P%05d', coalesce(m, 0) + row_number() OVER (ORDER BY normalized_name)) FROM added, largest),
days AS (
  SELECT k.patient_key, c.*, row_number() OVER (PARTITION BY k.patient_key, admission_date ORDER BY {LATEST_ORDER}) AS place
  FROM clean c JOIN keys k ON k.normalized_name = {NORMALIZED}),
next AS (SELECT *, lead(admission_date) OVER (PARTITION BY patient_key ORDER BY admission_date) AS later FROM days WHERE place = 1)
SELECT patient_key, {ATTRS}, admission_date AS effective_start_date,
  coalesce(later - 1, DATE '9999-12-31')::DATE AS effective_end_date, later IS NULL AS is_current FROM next"""
