"""Key numbering at scale, cleaning laws, estimates and plan shapes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.operators import cleaning, keys, marts, quality
from strata.plans import cleaning as cleaning_plans
from strata.plans import gold, keys as key_plans
from strata.schema import KEY, NORMALIZED_NAME
from tests.conftest import data_dir


def test_numbering_is_dense_and_ordered_across_many_partitions(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        n = 120_000
        names = spark.range(n).select(F.format_string("name %07d", (F.col("id") * 7919) % n).alias("v"))
        numbered = keys.number_in_order(names.union(names), "v")
        stats = numbered.agg(F.count(F.lit(1)), F.countDistinct("number"), F.min("number"), F.max("number")).first()
        assert tuple(stats) == (n, n, 1, n)
        mismatches = numbered.filter(F.col("number") != F.substring("v", 6, 7).cast("long") + 1).count()
        assert mismatches == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_keys_widen_past_five_digits(spark):
    df = spark.createDataFrame([(1,), (99999,), (100000,), (123456,)], "n long")
    from strata.functions.keys import format_key, key_number

    got = [r[0] for r in df.select(format_key(F.col("n"))).collect()]
    assert got == ["P00001", "P99999", "P100000", "P123456"]
    back = [r[0] for r in df.select(key_number(format_key(F.col("n")))).collect()]
    assert back == [1, 99999, 100000, 123456]


def test_extended_map_keeps_old_keys_and_reruns_add_nothing(spark):
    d = data_dir("sf0.01")
    extended = key_plans.incremental_key_assignment(spark, d)
    stored = spark.read.parquet(f"{d}/patient_key_map.parquet")
    assert extended.filter(~F.col("is_new")).count() == stored.count()
    assert extended.join(stored, [NORMALIZED_NAME, KEY], "left_anti").filter(~F.col("is_new")).count() == 0
    names = extended.filter("is_new").select(NORMALIZED_NAME)
    again = keys.extend_key_map(extended.drop("is_new"), names)
    assert again.filter("is_new").count() == 0
    assert quality_ok(keys.key_map_integrity(extended.drop("is_new")))


def quality_ok(report) -> bool:
    row = report.first()
    return row["repeated_names"] == 0 and row["repeated_keys"] == 0 and row["malformed_keys"] == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_and_funnel_account_for_every_row(spark, folder):
    d = data_dir(folder)
    typed = cleaning_plans.typed_rows(spark, d)
    funnel = cleaning.funnel(typed).first()
    reasons = {r["reason"]: r["count"] for r in cleaning.quarantine(typed).groupBy("reason").count().collect()}
    assert reasons.get("duplicate", 0) == funnel["duplicates_removed"]
    assert reasons.get("incomplete", 0) == funnel["incomplete_removed"]
    assert reasons.get("negative_billing", 0) == funnel["negative_billing_removed"]
    assert funnel["raw_rows"] == funnel["clean_rows"] + sum(reasons.values())


def test_expanding_a_hot_row_spreads_copies(spark):
    df = spark.createDataFrame([("hot", 10_000), ("cold", 3), ("none", 0)], "k string, n long")
    out = cleaning.expand_copies(df, "n", chunk=1000)
    assert {r["k"]: r["count"] for r in out.groupBy("k").count().collect()} == {"hot": 10_000, "cold": 3}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_estimates_within_two_percent(spark, folder):
    clean = cleaning_plans.clean_rows(spark, data_dir(folder))
    est = quality.approx_distinct(clean).first()
    exact = clean.agg(
        F.countDistinct(F.lower(F.trim("name"))), F.countDistinct("hospital"), F.countDistinct("doctor")
    ).first()
    for e, x in zip(est, exact):
        assert abs(e - x) <= 0.02 * x


def test_numeric_profile_means_are_exact(spark):
    d = data_dir("sf0.01")
    complete = cleaning_plans.complete_rows(spark, d)
    row = quality.numeric_profile(complete).first()
    from decimal import Decimal

    rows = complete.select("age", "billing_amount").collect()
    age_mean = Decimal(sum(r[0] for r in rows)) / Decimal(len(rows))
    bill_mean = sum(Decimal(repr(r[1])) for r in rows) / Decimal(len(rows))
    assert row["average_age"] == pytest.approx(float(age_mean), rel=1e-15)
    assert row["average_billing"] == pytest.approx(float(bill_mean), rel=1e-15)


def test_results_do_not_depend_on_partitioning(spark):
    d = data_dir("sf0.01")
    first = sorted(map(tuple, gold.hospital_ranking(spark, d).collect()), key=repr)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = sorted(map(tuple, gold.hospital_ranking(spark, d).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranking_ranks_distinct_counts_and_broadcasts_them(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(gold.hospital_ranking(spark, data_dir("sf0.01")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_latest_pick_is_limited_before_the_shuffle(spark):
    plan = key_plans.latest_admission(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_no_python_in_cleaning_and_summaries(spark):
    d = data_dir("sf0.01")
    for df in (cleaning_plans.clean_admissions(spark, d), gold.hospital_analytics(spark, d), marts.consistency(gold.current_rows(spark, d))):
        plan = _plan(df)
        assert "Python" not in plan


def test_merge_keys_and_funnel_do_not_depend_on_partitioning(spark):
    from strata.operators import history as H

    d = data_dir("odd")
    hist = spark.read.parquet(f"{d}/patient_history.parquet")
    changes = spark.read.parquet(f"{d}/patient_changes.parquet")

    def results():
        typed = cleaning_plans.typed_rows(spark, d)
        return (
            sorted(map(tuple, H.merge(hist, changes).collect()), key=repr),
            sorted(map(tuple, keys.key_map(cleaning.clean(typed)).collect()), key=repr),
            cleaning.funnel(typed).first(),
        )

    first = results()
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        second = results()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert first == second


def test_integrity_of_a_broken_key_map(spark):
    # Made-up map rows: a repeated name, a repeated key, malformed keys and an unnormalized name.
    rows = [
        ("ada", "P00001"),
        ("ada", "P00002"),
        ("bo", "P00002"),
        ("cy", "P123"),
        ("di", "p00009"),
        (" Ed", "P100001"),
    ]
    report = keys.key_map_integrity(spark.createDataFrame(rows, "normalized_name string, patient_key string")).first()
    assert report.asDict() == {
        "rows": 6,
        "repeated_names": 1,
        "repeated_keys": 1,
        "malformed_keys": 2,
        "unnormalized_names": 1,
        "max_key_number": 100001,
    }


def test_untypable_values_keep_the_raw_text(spark):
    from strata.schema import RAW_COLUMNS

    base = {c: "x" for c in RAW_COLUMNS}
    rows = []
    for age, bill, day in [("abc", "NaN", "2024-1-5"), ("abc", "12k", "2024-01-05"), (" 30 ", "1e3", "2023-02-29")]:
        row = dict(base, age=age, billing_amount=bill, date_of_admission=day, room_number="101", discharge_date="2024-01-06")
        rows.append(tuple(row[c] for c in RAW_COLUMNS))
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))
    got = {(r["column_name"], r["raw_value"]): r["rows"] for r in quality.untypable_values(raw).collect()}
    assert got == {
        ("age", "abc"): 2,
        ("billing_amount", "12k"): 1,
        ("admission_date", "2024-1-5"): 1,
        ("admission_date", "2023-02-29"): 1,
    }
