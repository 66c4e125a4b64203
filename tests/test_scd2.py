"""Type 2 merge rules on small hand-made histories, replay against a brute force,
and laws on the given tables."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from strata.operators import history as H
from strata.schema import ATTRIBUTES, BATCH, HISTORY_COLUMNS, KEY, START
from tests.conftest import data_dir, spark_rows

D = datetime.date
OPEN = D(9999, 12, 31)
HISTORY_DDL = (
    "patient_key string, name string, age int, gender string, blood_type string, medical_condition string, "
    "admission_date date, doctor string, hospital string, insurance_provider string, billing_amount double, "
    "room_number int, admission_type string, discharge_date date, medication string, test_results string, "
    "effective_start_date date, effective_end_date date, is_current boolean"
)
CHANGES_DDL = (
    "patient_key string, name string, age int, gender string, blood_type string, medical_condition string, "
    "admission_date date, doctor string, hospital string, insurance_provider string, billing_amount double, "
    "room_number int, admission_type string, discharge_date date, medication string, test_results string, "
    "effective_start_date date, batch_id long"
)


def attrs(bill, day=D(2024, 1, 1)):
    return ("Ada", 30, "F", "A+", "Flu", day, "Dr", "North", "Acme", bill, 101, "Urgent", day, "MedA", "Normal")


def history_row(key, bill, start, end=OPEN, current=True):
    return (key, *attrs(bill), start, end, current)


def change(key, bill, start, batch=1):
    return (key, *attrs(bill), start, batch)


@pytest.fixture()
def base(spark):
    return spark.createDataFrame([history_row("P00001", 100.0, D(2024, 1, 1))], HISTORY_DDL)


def versions(df):
    return sorted(
        ((r[KEY], r["billing_amount"], r[START], r["effective_end_date"], r["is_current"]) for r in df.collect()),
        key=repr,
    )


def changes_df(spark, rows):
    return spark.createDataFrame(rows, CHANGES_DDL)


def test_ordinary_change(spark, base):
    out = H.merge(base, changes_df(spark, [change("P00001", 150.0, D(2024, 3, 1))]))
    assert versions(out) == sorted(
        [
            ("P00001", 100.0, D(2024, 1, 1), D(2024, 2, 29), False),
            ("P00001", 150.0, D(2024, 3, 1), OPEN, True),
        ],
        key=repr,
    )


def test_replay_and_idempotence(spark, base):
    ch = changes_df(spark, [change("P00001", 150.0, D(2024, 3, 1))] * 2)
    once = H.merge(base, ch)
    assert versions(once) == versions(H.merge(base, ch.limit(1)))
    assert versions(H.merge(once, ch)) == versions(once)


def test_new_key_inserted_once(spark, base):
    out = H.merge(base, changes_df(spark, [change("P00002", 70.0, D(2024, 3, 1))] * 2))
    assert versions(out) == sorted(
        [("P00001", 100.0, D(2024, 1, 1), OPEN, True), ("P00002", 70.0, D(2024, 3, 1), OPEN, True)], key=repr
    )


def test_unchanged_is_skipped_unless_asked(spark, base):
    ch = changes_df(spark, [change("P00001", 100.0, D(2024, 3, 1))])
    assert versions(H.merge(base, ch)) == versions(base)
    kept = H.merge(base, ch, skip_unchanged=False)
    assert versions(kept) == sorted(
        [("P00001", 100.0, D(2024, 1, 1), D(2024, 2, 29), False), ("P00001", 100.0, D(2024, 3, 1), OPEN, True)],
        key=repr,
    )


@pytest.mark.parametrize("start,reason", [(D(2023, 12, 1), "stale"), (D(2024, 1, 1), "same_day")])
def test_stale_and_same_day_are_rejected(spark, base, start, reason):
    ch = changes_df(spark, [change("P00001", 150.0, start)])
    assert versions(H.merge(base, ch)) == versions(base)
    rejects = H.merge_rejects(base, ch).collect()
    assert [(r[KEY], r[START], r["current_start_date"], r["reason"], r["rejected_rows"]) for r in rejects] == [
        ("P00001", start, D(2024, 1, 1), reason, 1)
    ]


def test_two_changes_in_one_batch(spark, base):
    ch = changes_df(spark, [change("P00001", 150.0, D(2024, 2, 1)), change("P00001", 100.0, D(2024, 3, 1))])
    assert versions(H.merge(base, ch)) == sorted(
        [
            ("P00001", 100.0, D(2024, 1, 1), D(2024, 1, 31), False),
            ("P00001", 150.0, D(2024, 2, 1), D(2024, 2, 29), False),
            ("P00001", 100.0, D(2024, 3, 1), OPEN, True),
        ],
        key=repr,
    )


def test_value_becoming_null_is_a_change(spark, base):
    out = H.merge(base, changes_df(spark, [change("P00001", None, D(2024, 3, 1))]))
    assert ("P00001", None, D(2024, 3, 1), OPEN, True) in versions(out)
    assert len(versions(out)) == 2


def test_empty_batch(spark, base):
    assert versions(H.merge(base, changes_df(spark, []))) == versions(base)


def test_equal_starts_keep_latest_admission(spark, base):
    late = change("P00001", 10.0, D(2024, 3, 1))
    late = late[:6] + (D(2024, 2, 20),) + late[7:]
    early = change("P00001", 99.0, D(2024, 3, 1))
    out = versions(H.merge(base, changes_df(spark, [early, late])))
    assert ("P00001", 10.0, D(2024, 3, 1), OPEN, True) in out and len(out) == 2


def test_summary_accounts_for_every_change(spark, base):
    ch = changes_df(
        spark,
        [
            change("P00001", 150.0, D(2023, 1, 1)),
            change("P00001", 100.0, D(2024, 2, 1)),
            change("P00001", 120.0, D(2024, 3, 1)),
            change("P00001", 121.0, D(2024, 3, 1)),
            change("P00002", 5.0, D(2024, 3, 1)),
            change("P00002", 5.0, D(2024, 3, 1), batch=2),
        ],
    )
    row = H.merge_summary(base, ch).first().asDict()
    assert row == {
        "change_rows": 6,
        "distinct_changes": 5,
        "stale": 1,
        "tie_losers": 1,
        "unchanged": 1,
        "applied": 2,
        "new_keys": 1,
        "expired_versions": 1,
    }


def brute_force_replay(spark, hist, changes):
    """Merge each batch alone, in order, with the single-batch merge."""
    batches = sorted(r[BATCH] for r in changes.select(BATCH).distinct().collect())
    for b in batches:
        hist = H.merge(hist, changes.filter(F.col(BATCH) == b))
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    return hist


def test_replay_batches_on_hand_made_rows(spark, base):
    ch = changes_df(
        spark,
        [
            change("P00001", 200.0, D(2024, 5, 1), batch=1),
            change("P00001", 150.0, D(2024, 3, 1), batch=2),
            change("P00001", 300.0, D(2024, 6, 1), batch=2),
            change("P00003", 1.0, D(2024, 6, 1), batch=2),
        ],
    )
    replayed = H.replay_batches(base, ch)
    assert versions(replayed) == versions(brute_force_replay(spark, base, ch))
    assert ("P00001", 150.0, D(2024, 3, 1), OPEN, True) not in versions(replayed)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_matches_brute_force_on_tables(spark, folder):
    d = data_dir(folder)
    hist = spark.read.parquet(f"{d}/patient_history.parquet")
    changes = spark.read.parquet(f"{d}/patient_changes.parquet")
    assert spark_rows(H.replay_batches(hist, changes)) == spark_rows(brute_force_replay(spark, hist, changes))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_laws_on_tables(spark, folder):
    d = data_dir(folder)
    hist = spark.read.parquet(f"{d}/patient_history.parquet")
    changes = spark.read.parquet(f"{d}/patient_changes.parquet")
    merged = H.merge(hist, changes)
    merged = spark.createDataFrame(merged.collect(), merged.schema)
    assert spark_rows(H.merge(merged, changes)) == spark_rows(merged)
    assert H.integrity(merged).count() == 0
    assert merged.filter("is_current").groupBy(KEY).count().filter("count > 1").count() == 0
    single = H.replay_batches(hist, changes.withColumn(BATCH, F.lit(1).cast("long")))
    assert spark_rows(single) == spark_rows(merged)


def test_integrity_flags_broken_history(spark):
    rows = [
        history_row("P1", 1.0, D(2024, 1, 1), D(2024, 2, 10), False),
        history_row("P1", 2.0, D(2024, 2, 1), OPEN, True),
        history_row("P2", 1.0, D(2024, 1, 1), D(2024, 1, 10), False),
        history_row("P2", 2.0, D(2024, 2, 1), D(2024, 3, 1), False),
        history_row("P3", 1.0, D(2024, 5, 1), D(2024, 4, 1), True),
    ]
    found = {(r[KEY], r["violation"]): r["rows"] for r in H.integrity(spark.createDataFrame(rows, HISTORY_DDL)).collect()}
    assert found == {
        ("P1", "overlap"): 1,
        ("P2", "gap"): 1,
        ("P2", "current_count"): 0,
        ("P2", "last_not_open"): 1,
        ("P3", "end_before_start"): 1,
        ("P3", "last_not_open"): 1,
    }


def test_history_columns_and_order(spark, base):
    out = H.merge(base, changes_df(spark, [change("P00001", 150.0, D(2024, 3, 1))]))
    assert tuple(out.columns) == HISTORY_COLUMNS
    assert tuple(H.initial_load(base.select(KEY, *ATTRIBUTES)).columns) == HISTORY_COLUMNS


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_broadcast_and_shuffled_joins_agree(spark, folder):
    d = data_dir(folder)
    hist = spark.read.parquet(f"{d}/patient_history.parquet")
    changes = spark.read.parquet(f"{d}/patient_changes.parquet")
    jobs = (H.merge, H.replay_batches, H.merge_summary, lambda h, c: H.merge(h, c, skip_unchanged=False))
    found = [spark_rows(job(hist, changes)) for job in jobs]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert found == [spark_rows(job(hist, changes)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_as_of_bounds_and_changed_keys_edges(spark):
    rows = [
        history_row("P1", 1.0, D(2022, 1, 1), D(2022, 12, 31), False),
        history_row("P1", 2.0, D(2023, 1, 1), OPEN, True),
        history_row("P2", 1.0, D(2022, 6, 1), D(2023, 1, 1), False),
        history_row("P2", 2.0, D(2023, 1, 2), D(2023, 5, 1), False),
        history_row("P3", 1.0, D(2021, 1, 1), OPEN, True),
        history_row("P3", 2.0, D(2023, 2, 1), OPEN, True),
        history_row("P4", 1.0, D(2024, 1, 1), OPEN, True),
    ]
    hist = spark.createDataFrame(rows, HISTORY_DDL)
    valid = sorted((r[KEY], r[START]) for r in H.as_of(hist, "2023-01-01").collect())
    assert valid == [("P1", D(2023, 1, 1)), ("P2", D(2022, 6, 1)), ("P3", D(2021, 1, 1))]
    changed = {r[KEY]: (r["versions"], r["first_start"], r["current_start"]) for r in H.changed_keys(hist).collect()}
    assert changed == {
        "P1": (2, D(2022, 1, 1), D(2023, 1, 1)),
        "P2": (2, D(2022, 6, 1), None),
        "P3": (2, D(2021, 1, 1), D(2023, 2, 1)),
    }
    found = {(r[KEY], r["violation"]): r["rows"] for r in H.integrity(hist).collect()}
    assert found[("P3", "current_count")] == 2 and found[("P3", "open_not_last")] == 1
    assert ("P1", "gap") not in found and ("P4", "current_count") not in found
