"""Hand-written admissions (made up for the test) through typing, cleaning, keys and ranking."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from strata.operators import cleaning, keys, marts, quality
from strata.operators import history as H
from strata.operators.history import latest_rows_by_name
from strata.schema import ATTRIBUTES, KEY, NORMALIZED_NAME
from strata.sources.csvfiles import read_raw_csv

HEADER = (
    "name,age,gender,blood_type,medical_condition,date_of_admission,doctor,hospital,insurance_provider,"
    "billing_amount,room_number,admission_type,discharge_date,medication,test_results"
)
ROWS = [
    'Ada Park,30,Female,A+,Flu,2024-01-05,Dr One,"North, Inc",Acme,100.00,101,Urgent,2024-01-07,MedA,Normal',
    'Ada Park,30,Female,A+,Flu,2024-01-05,Dr One,"North, Inc",Acme,100.0,101,Urgent,2024-01-07,MedA,Normal',
    '" ADA PARK ",31,Female,A+,Asthma,2024-03-01,Dr Two,"North, Inc",Acme,200.01,102,Elective,2024-03-02,MedB,Normal',
    "Bo Lin,40,Male,B+,Flu,2024-02-01,Dr One,South,Beta,-5.00,103,Urgent,2024-02-03,MedA,Normal",
    "Cy Roy,50,Male,O-,Flu,2024-02-10,,South,Beta,50.00,104,Urgent,2024-02-11,MedA,Normal",
    'Di Wu,60,Female,AB+,Flu,2024-02-15,Dr Two,"North, Inc",Beta,0.00,105,Emergency,2024-02-14,MedB,Abnormal',
    "Ed Ito,70,Male,A-,Asthma,2024-03-05,Dr One,South,Acme,10.00,106,Urgent,2024-03-06,MedA,Normal",
    "Ed Ito,70,Male,A-,Asthma,2024-03-05,Dr One,East,Acme,20.00,107,Urgent,2024-03-09,MedA,Normal",
    "Fay Oz,20,Female,B-,Flu,2024-03-20,Dr Two,South,Beta,1.005,108,Elective,2024-03-21,MedB,Normal",
]


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("csv") / "admissions.csv"
    path.write_text("\n".join([HEADER, *ROWS]) + "\n", encoding="utf-8")
    return read_raw_csv(spark, str(path))


def test_csv_keeps_padding_and_commas(raw):
    names = sorted(r["name"] for r in raw.select("name").collect())
    assert " ADA PARK " in names
    assert raw.filter(F.col("hospital") == "North, Inc").count() == 4
    assert raw.filter(F.col("doctor").isNull()).count() == 1


def test_funnel_counts(raw):
    row = cleaning.funnel(cleaning.type_admissions(raw)).first().asDict()
    assert row == {
        "raw_rows": 9,
        "distinct_rows": 8,
        "duplicates_removed": 1,
        "complete_rows": 7,
        "incomplete_removed": 1,
        "negative_billing_removed": 1,
        "clean_rows": 6,
    }


def test_inverted_dates_are_counted_not_removed(raw):
    complete = cleaning.complete_rows(cleaning.type_admissions(raw))
    assert quality.rule_counts(complete).first().asDict() == {"inverted_dates": 1, "negative_billing": 1}
    clean = cleaning.clean(cleaning.type_admissions(raw))
    assert clean.filter(F.col("name") == "Di Wu").count() == 1


def test_readable_keys(raw):
    clean = cleaning.clean(cleaning.type_admissions(raw))
    got = {r[NORMALIZED_NAME]: r[KEY] for r in keys.key_map(clean).collect()}
    assert got == {"ada park": "P00001", "di wu": "P00002", "ed ito": "P00003", "fay oz": "P00004"}


def test_latest_breaks_ties_on_discharge(raw):
    clean = cleaning.clean(cleaning.type_admissions(raw))
    latest = {r[NORMALIZED_NAME]: r for r in latest_rows_by_name(clean).collect()}
    assert latest["ed ito"]["hospital"] == "East"
    assert latest["ada park"]["name"] == " ADA PARK "


def test_hospital_ranking_and_half_cent(raw):
    clean = cleaning.clean(cleaning.type_admissions(raw))
    latest = latest_rows_by_name(clean).join(keys.key_map(clean), NORMALIZED_NAME).select(KEY, *ATTRIBUTES)
    current = H.initial_load(latest)
    ranking = {r["hospital"]: r.asDict() for r in marts.hospital_ranking(marts.hospital_analytics(current)).collect()}
    assert ranking["North, Inc"] == {
        "hospital_rank": 1,
        "hospital": "North, Inc",
        "total_patients": 2,
        "total_billing": 200.01,
        "average_billing": 100.01,
        "average_age": 45.5,
    }
    assert ranking["East"]["hospital_rank"] == 2 and ranking["East"]["total_billing"] == 20.0
    assert ranking["South"]["hospital_rank"] == 2 and ranking["South"]["total_billing"] == 1.01


def test_malformed_values_type_to_null(spark):
    rows = [
        ("30", "2024-01-05", "1.5", "101"),
        ("abc", "2024-1-5", "NaN", "12B"),
        ("30.0", "2024-02-30", "$1,200.00", "3.5"),
        (" 45", "2023-02-29", "12k", " 7 "),
        ("99999999999", "2024-02-29", "-0.25e2", None),
    ]
    raw = spark.createDataFrame(rows, "age string, date_of_admission string, billing_amount string, room_number string")
    for c in ATTRIBUTES:
        source = "date_of_admission" if c == "admission_date" else c
        if source not in raw.columns:
            raw = raw.withColumn(source, F.lit("x"))
    typed = cleaning.type_admissions(raw).select("age", "admission_date", "billing_amount", "room_number").collect()
    assert typed[0] == (30, datetime.date(2024, 1, 5), 1.5, 101)
    assert typed[1][0] is None and typed[1][1] is None and typed[1][2] != typed[1][2] and typed[1][3] is None
    assert typed[2] == (None, None, None, None)
    assert typed[3] == (45, None, None, 7)
    assert typed[4] == (None, datetime.date(2024, 2, 29), -25.0, None)


def test_empty_input(spark, tmp_path):
    path = tmp_path / "empty.csv"
    path.write_text(HEADER + "\n", encoding="utf-8")
    raw = read_raw_csv(spark, str(path))
    typed = cleaning.type_admissions(raw)
    assert cleaning.funnel(typed).first()["raw_rows"] == 0
    assert keys.key_map(cleaning.clean(typed)).count() == 0


def test_missing_header_fails(spark):
    raw = spark.createDataFrame([("a",)], "name string")
    with pytest.raises(ValueError):
        quality.require_headers(raw)
    with pytest.raises(ValueError):
        cleaning.type_admissions(raw)


def test_csv_round_trip_of_awkward_text(spark, tmp_path):
    # Made-up values: separators, quotes, tabs, no-break spaces, empty text and NULL.
    from strata.sources.csvfiles import write_raw_csv

    values = [("a,b", 'say "hi"'), ("\tlead", "trail "), ("", None), ("  two  spaces ", "x\ny")]
    df = spark.createDataFrame(values, "first string, second string")
    out = os.path.join(str(tmp_path), "roundtrip")
    write_raw_csv(df, out)
    back = read_raw_csv(spark, out, multiline=True)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(values, key=repr)


def test_typing_can_fail_on_bad_values(spark, raw):
    assert cleaning.type_admissions(raw, on_error="raise").count() == 9
    bad = raw.withColumn("age", F.when(F.col("name") == "Bo Lin", F.lit("abc")).otherwise(F.col("age")))
    with pytest.raises(ValueError):
        cleaning.type_admissions(bad, on_error="raise")
    assert cleaning.type_admissions(bad).filter(F.col("age").isNull()).count() == 1


def test_full_refresh_from_the_command_line(spark, tmp_path, capsys):
    from strata.__main__ import main

    csv_dir = tmp_path / "landing"
    csv_dir.mkdir()
    (csv_dir / "admissions.csv").write_text("\n".join([HEADER, *ROWS]) + "\n", encoding="utf-8")
    assert main(["full-refresh", "--csv", str(csv_dir), "--out", str(tmp_path / "run")]) == 0
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert printed["raw_admissions"] == "9"
    assert printed["patient_key_map"] == printed["patient_history"] == printed["patient_summary"] == "4"
    assert printed["hospital_analytics"] == printed["hospital_ranking"] == "3"
    funnel = spark.read.parquet(str(tmp_path / "run" / "reports" / "cleaning_funnel")).first()
    assert (funnel["raw_rows"], funnel["clean_rows"]) == (9, 6)


def test_unknown_error_mode_is_rejected(raw):
    with pytest.raises(ValueError):
        cleaning.type_admissions(raw, on_error="skip")
