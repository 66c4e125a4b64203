"""Dashboard subtotals, changed summaries, drift of the feed and erasure, on made-up rows with known results."""

from __future__ import annotations

import datetime
import itertools
import random

import pytest
from pyspark.sql import functions as F

from strata.operators import comparison, cube, erasure
from strata.plans.erasure import erase_patients
from strata.schema import HISTORY_COLUMNS
from strata.session import run_folder
from tests.test_new_reports import day, with_columns


def test_cube_equals_counting_each_subset(spark):
    draw = random.Random(3)
    names = ["Ann", " ann", "ANN ", "Bo", "Cy\t", "Cy"]
    rows = [(draw.choice(names), draw.choice("xy"), draw.choice("pqr"), draw.choice("u"), day(draw.randrange(90)), draw.randrange(1000) / 8) for _ in range(200)]
    clean = spark.createDataFrame(rows, "name string, medical_condition string, insurance_provider string, admission_type string, admission_date date, billing_amount double")
    expected = {}
    for name, *dims, on, bill in rows:
        dims.append(f"{on:%Y-%m}")
        for kept in itertools.product([True, False], repeat=4):
            group = expected.setdefault(tuple(d if k else None for d, k in zip(dims, kept)), [0, set(), 0])
            group[0] += 1
            group[1].add(name.strip(" ").lower())
            group[2] += round(bill * 1000)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in cube.admission_cube(clean.repartition(5)).collect()}
    assert found == {k: (n, len(who), (total + 5) // 10 / 100) for k, (n, who, total) in expected.items()}
    assert cube.admission_cube(clean.limit(0)).count() == 0


def test_cube_makes_subsets_of_sums_alone(spark):
    """Rows of patients aren't multiplied by the number of subsets: these are made after patients are counted."""
    schema = "name string, medical_condition string, insurance_provider string, admission_type string, admission_date date, billing_amount double"
    plan = cube.admission_cube(spark.createDataFrame([], schema))._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("Generate") < plan.index("Window")


def test_only_changed_groups_are_reported(spark):
    schema = "hospital string, medical_condition string, billing_amount double, admission_date date"
    before = [("A", "flu", 10.0, day(0)), ("B", "flu", 5.0, day(0)), (None, "flu", None, day(0)), ("Same", "flu", 1.0, day(0))]
    after = [("A", "flu", 10.004, day(0)), ("B", "flu", 6.0, day(0)), (None, "flu", 2.0, day(0)), ("New", "flu", None, day(0)), ("Same", "flu", 1.0, day(0))]
    before, after = (with_columns(spark, rows, schema, [*schema.replace(",", "").split()[::2], "insurance_provider", "admission_type"]) for rows in (before, after))
    found = {tuple(r) for r in comparison.summary_changes(before, after).collect()}
    assert {r[1:] for r in found if r[0] == "hospital"} == {("B", 1, 1, 5.0, 6.0), (None, 1, 1, None, 2.0), ("New", 0, 1, None, None)}
    assert {r for r in found if r[0] != "hospital"} == {
        (d, value, 4, 5, 16.0, 19.0)
        for d, value in [("medical_condition", "flu"), ("insurance_provider", None), ("admission_type", None), ("admission_month", "2024-01")]
    }
    assert comparison.summary_changes(after, after).count() == 0


def test_drift_from_the_same_mix_to_no_common_value(spark):
    at = lambda number: datetime.datetime(2024, 1, 1, 23, 59) + datetime.timedelta(number)
    filed = spark.createDataFrame([("f",), ("f",), ("m",), (None,)], "gender string")
    feed = [("f", at(0)), ("f", at(6)), ("m", at(3)), (None, at(3))] + [("F", at(7)), ("x", at(8)), ("x", at(13))] + [(None, at(14)), ("f", at(15))]
    feed = spark.createDataFrame(feed, "gender string, arrived_at timestamp")
    found = lambda on_file: {tuple(r) for r in comparison.weekly_drift(feed, on_file, ("gender",)).collect()}
    assert found(filed) == {(day(0), "gender", 4, 0.0, 0), (day(7), "gender", 3, 1.0, 2), (day(14), "gender", 2, 0.25, 0)}
    assert found(filed.limit(0)) == {(day(0), "gender", 4, None, 2), (day(7), "gender", 3, None, 2), (day(14), "gender", 2, None, 1)}


@pytest.fixture
def patient_tables(spark):
    """Ann goes under several spellings and under two keys, one of which a row has beside another name."""
    history = [("P1", "Ann  Lee", True), ("P2", "Bo", True), ("P1", "Ann Married", False), (None, None, None), ("P4", None, True)]
    return {
        "patient_history": with_columns(spark, history, "patient_key string, name string, is_current boolean", HISTORY_COLUMNS)
        .withColumns({"admission_date": F.lit(day(0)), "billing_amount": F.lit(1.0), "age": F.lit(30)}),
        "patient_key_map": spark.createDataFrame([("ann lee", "P1"), ("ann lee", "P3"), ("bo", "P2")], "normalized_name string, patient_key string"),
        "admission_records": spark.createDataFrame([("\tANN lee ",), ("AnnLee",), ("Bo",), ("Bo",), (None,)], "name string"),
        "patient_changes": spark.createDataFrame([("P3", "Someone"), ("P2", "Bo"), (None, "ann lee")], "patient_key string, name string"),
    }


def test_patients_are_erased_under_every_spelling_and_key(spark, patient_tables):
    names = spark.createDataFrame([("Ann Lee",), (None,)], "name string")
    root = run_folder(spark, "erasure-test")
    found = {tuple(r) for r in erase_patients(patient_tables, names, root).collect()}
    assert found == {("patient_history", 5, 2), ("patient_key_map", 3, 2), ("admission_records", 5, 1), ("patient_changes", 3, 2)}
    left = {name: spark.read.parquet(f"{root}/{name}") for name in patient_tables}
    assert sorted(str(r["name"]) for r in left["admission_records"].collect()) == ["AnnLee", "Bo", "Bo", "None"]
    assert spark.read.parquet(f"{root}/summaries/patient_summary").count() == 2
    again = erase_patients(left, names, run_folder(spark, "erasure-test"))
    assert [r["rows_erased"] for r in again.collect()] == [0] * 4


def test_tables_are_not_shuffled_for_few_requests(spark, patient_tables):
    requests = erasure.shared(erasure.requested_names(spark.createDataFrame([("ANN LEE",)], "name string")))
    keys = erasure.shared(erasure.keys_of(requests, patient_tables))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As if Spark took the requests for too many by itself.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = erasure.without(patient_tables["patient_history"], requests, keys)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("BroadcastHashJoin") == 2 and "hashpartitioning" not in plan


def test_what_is_left_is_noticed(spark, patient_tables):
    requests = erasure.requested_names(spark.createDataFrame([("ANN LEE",)], "name string"))
    keys = erasure.keys_of(requests, patient_tables)
    assert {r[0] for r in keys.collect()} == {"P1", "P3"}
    assert all(erasure.holds_any(table, requests, keys) for table in patient_tables.values())
    assert erasure.holds_any(patient_tables["patient_changes"].where("name = 'Someone'"), requests, keys)
    assert not erasure.holds_any(patient_tables["patient_history"].where("name = 'Bo' OR name IS NULL"), requests, keys)
