"""Reports on six made-up admissions, with results worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from strata.plans import cleaning, gold, history, keys, stays
from strata.schema import RAW_COLUMNS

# Ann is spelled in two ways and comes back 12 days after her discharge; Bo is there twice and leaves
# before coming; Cy's bill is negative and Di's age unknown, so that both are cleaned away.
ROWS = [
    ("Ann Lee", "40", "Female", "A+", "Asthma", "2024-01-05", "Dr. A", "North", "Acme", "100.005", "101", "Urgent", "2024-01-08", "Aspirin", "Normal"),
    (" ann lee", "41", "Female", "A+", "Asthma", "2024-01-20", "Dr. B", "North", "Acme", "50", "102", "Urgent", "2024-01-20", "Aspirin", "Normal"),
    ("Bo Ray", "30", "Male", "B-", "Flu", "2024-03-10", "Dr. A", "South", "Best", "20", "103", "Elective", "2024-03-09", "Aspirin", "Normal"),
    ("Bo Ray", "30", "Male", "B-", "Flu", "2024-03-10", "Dr. A", "South", "Best", "20.0", "103", "Elective", "2024-03-09", "Aspirin", "Normal"),
    ("Cy Fox", "50", "Male", "B-", "Flu", "2024-04-01", "Dr. C", "South", "Best", "-5", "104", "Elective", "2024-04-02", "Aspirin", "Normal"),
    ("Di Oak", None, "Female", "O+", "Flu", "2024-04-01", "Dr. C", "South", "Best", "7", "105", "Elective", "2024-04-02", "Aspirin", "Normal"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("reports"))
    spark.createDataFrame(ROWS, ", ".join(f"{c} string" for c in RAW_COLUMNS)).write.parquet(f"{root}/admission_records.parquet")
    history.scd2_initial_load(spark, root).write.parquet(f"{root}/patient_history.parquet")
    return root


@pytest.mark.parametrize("report, expected", [
    (cleaning.table_shape, {(6, 15, RAW_COLUMNS)}),
    (cleaning.null_profile, {(0, 1, *[0] * 13)}),
    (cleaning.negative_billing_rows, {("Cy Fox", 50, "South", "Flu", -5.0, datetime.date(2024, 4, 1), datetime.date(2024, 4, 2))}),
    (cleaning.repeated_names, {("ann lee", 2)}),
    (cleaning.name_spelling_variants, {("ann lee", 2, 2)}),
    (cleaning.numeric_profile, {(30, 50, 40.25, -5.0, 100.005, 41.25125)}),
    (keys.key_counts, {(3, 2, 2)}),
    (keys.first_keyed_admissions, {
        ("P00001", "Ann Lee", 40, "North", datetime.date(2024, 1, 5)),
        ("P00001", " ann lee", 41, "North", datetime.date(2024, 1, 20)),
        ("P00002", "Bo Ray", 30, "South", datetime.date(2024, 3, 10)),
    }),
    (keys.latest_date_ties, set()),
    (stays.readmission_counts, {("P00001", 2, 1)}),
    (stays.length_of_stay_by_condition, {("Flu", 1, None, None, 0, 1), ("Asthma", 1, 0.0, 0, 1, 0)}),
    (gold.raw_condition_analytics, {("Flu", 1, 30.0, 20.0, 20.0), ("Asthma", 1, 41.0, 50.0, 50.0)}),
    (gold.insurance_analytics, {("Acme", 1, 50.0, 50.0), ("Best", 1, 20.0, 20.0)}),
    (gold.admission_type_analytics, {("Elective", 1, 20.0, 20.0), ("Urgent", 1, 50.0, 50.0)}),
    (gold.doctor_analytics, {("Dr. A", 1, 30.0, 20.0, 20.0), ("Dr. B", 1, 41.0, 50.0, 50.0)}),
    (history.history_row_counts, {(2, 2, 0, 2)}),
], ids=lambda x: getattr(x, "__name__", ""))
def test_report(spark, folder, report, expected):
    found = [tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in report(spark, folder).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_bo_is_discharged_before_admission(spark, folder):
    rows = cleaning.inverted_date_rows(spark, folder).collect()
    assert [(r["name"], r["admission_date"].day, r["discharge_date"].day) for r in rows] == [("Bo Ray", 10, 9)]
