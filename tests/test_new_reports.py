"""Facts, bed use, month-end series, research extract and identity review on made-up rows with known results."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from strata.operators import facts, privacy, quality, series, stays
from strata.schema import ATTRIBUTES, HISTORY_COLUMNS


def day(number: int) -> datetime.date:
    return datetime.date(2024, 1, 1) + datetime.timedelta(number)


def with_columns(spark, rows, schema, columns):
    """The rows, with null in every other of ``columns``."""
    made = spark.createDataFrame(rows, schema)
    return made.select(*[F.col(c) if c in made.columns else F.lit(None).cast("string").alias(c) for c in columns])


def test_version_in_force_equals_search(spark):
    draw = random.Random(8)
    versions = {(f"P{draw.randrange(6)}", start): start + draw.choice([-3, 0, 2, 9, 40, 90]) for start in draw.choices(range(100), k=120)}
    versions[("P9", 5)] = 7
    history = spark.createDataFrame([(k, day(s), day(e)) for (k, s), e in versions.items()], "patient_key string, effective_start_date date, effective_end_date date")
    asked = [(f"P{k}", day(d)) for k in (*range(6), 8, 9) for d in range(-5, 200, 3)]
    found = facts.version_on(spark.createDataFrame(asked, "patient_key string, day date").repartition(5), history, "day").collect()
    expected = {
        (key, on): max((day(s) for (k, s), e in versions.items() if k == key and day(s) <= on <= day(e)), default=None) for key, on in asked
    }
    assert {(r["patient_key"], r["day"]): r["version_start"] for r in found} == expected and len(found) == len(asked)


def test_every_admission_is_a_fact_once(spark):
    admissions = [("Ann", day(3)), (" ANN ", day(3)), ("ann", day(20)), ("Bo", day(3)), ("Unknown", day(3)), ("Unknown", day(3))]
    rows = with_columns(spark, admissions, "name string, admission_date date", ATTRIBUTES)
    keys = spark.createDataFrame([("P1", "ann"), ("P7", "ann"), ("P2", "bo")], "patient_key string, normalized_name string")
    # Ann's second version lies within the first; on day 20 there is a gap.
    history = spark.createDataFrame(
        [("P1", day(0), day(10)), ("P1", day(2), day(4)), ("P1", day(30), day(60)), ("P2", day(4), day(9))],
        "patient_key string, effective_start_date date, effective_end_date date",
    )
    found = sorted(map(str, [tuple(r)[:3] for r in facts.admission_facts(rows, keys, history).collect()]))
    assert found == sorted(map(str, [
        ("P1", day(2), "Ann"), ("P1", day(2), " ANN "), ("P1", None, "ann"), ("P2", None, "Bo"), (None, None, "Unknown"), (None, None, "Unknown"),
    ]))


def test_beds_taken_equal_counting_days(spark):
    draw = random.Random(2)
    rows = [(f"H{draw.randrange(5)}", start, start + draw.choice([-2, 0, 0, 1, 5, 30])) for start in draw.choices(range(60), k=150)] + [("Only inverted", 5, 4)]
    beds: dict[str, dict[int, int]] = {}
    for hospital, first, last in rows:
        for taken in range(first, last + 1):
            beds.setdefault(hospital, {}).setdefault(taken, 0)
            beds[hospital][taken] += 1
    expected = set()
    for hospital, days in beds.items():
        peak = max(days.values())
        expected.add((hospital, peak, day(min(d for d, n in days.items() if n == peak)), sum(days.values())))
    table = spark.createDataFrame([(h, day(a), day(b)) for h, a, b in rows], "hospital string, admission_date date, discharge_date date")
    assert {tuple(r) for r in stays.peak_occupancy(table).collect()} == expected


def test_month_ends_of_three_versions(spark):
    date = datetime.date
    # The second version ends on a month-end, the third begins and ends between two of them.
    rows = [("Flu", "A", None, 10.005, date(2024, 1, 31), date(9999, 12, 31)), ("Flu", "B", None, None, date(2024, 1, 5), date(2024, 2, 29)),
            ("Flu", "A", None, 99.0, date(2024, 4, 2), date(2024, 4, 29))]
    history = spark.createDataFrame(rows, "medical_condition string, insurance_provider string, admission_type string, billing_amount double, effective_start_date date, effective_end_date date")
    found = {(r[0].month, r[1], r[2]): tuple(r)[3:] for r in series.month_end_summaries(history).collect()}
    both, one = (2, 10.01, 10.01), (1, 10.01, 10.01)
    expected = {(1, "medical_condition", "Flu"): both, (2, "medical_condition", "Flu"): both, (1, "insurance_provider", "B"): (1, None, None),
                (2, "insurance_provider", "B"): (1, None, None), (1, "admission_type", None): both, (2, "admission_type", None): both}
    expected |= {(m, "insurance_provider", "A"): one for m in (1, 2, 3, 4)} | {(m, d, v): one for m in (3, 4) for d, v in (("medical_condition", "Flu"), ("admission_type", None))}
    assert found == expected
    assert series.month_end_summaries(history.limit(0)).count() == 0


def test_rare_traits_are_withheld(spark):
    made = lambda count, first, *traits: [(f"P{first + k}", *traits) for k in range(count)]
    rows = [*made(5, 0, "Female", "A+", 42), *made(4, 10, "Male", "A+", 42), ("P10", "Male", "A+", 49), *made(5, 20, None, None, None), *made(4, 30, None, "A+", None), *made(3, 40, "Male", "B-", 90), *made(2, 50, "Male", "B-", 104)]
    table = spark.createDataFrame(rows, "patient_key string, gender string, blood_type string, age int")
    table = table.select("*", *[F.lit(None).cast("date" if c == "admission_date" else "string").alias(c) for c in HISTORY_COLUMNS if c not in table.columns])
    found = privacy.deidentify(table)
    assert sorted(map(str, (tuple(r)[:4] for r in found.collect()))) == sorted(map(str, [("Female", "A+", 40, None)] * 5 + [(None,) * 4] * 5 + [("Male", "B-", 90, None)] * 5))
    assert not {"patient_key", "name", "doctor", "hospital", "age", "admission_date"} & set(found.columns)


def test_names_with_odd_spaces(spark):
    rows = [("Ann Lee", "A+"), ("ann lee\t", "A+"), ("ANN  LEE", "B-"), (" ann lee ", "O+"), ("Bo", "A+"), ("Bo", "A+"), ("Bó", "A+")]
    found = quality.identity_issues(spark.createDataFrame(rows, "name string, blood_type string"))
    assert {tuple(r) for r in found.collect()} == {
        ("shared_name", "ann lee", 2), ("split_name", "ann lee", 3), ("split_name", "ann lee\t", 3), ("split_name", "ann  lee", 3),
    }


def test_stays_that_touch_are_one_episode(spark):
    stays_made = [
        # A transfer on the next day, and a short stay within the first.
        ("Ann", "A", day(0), day(9), 0.005), (" ANN ", "B", day(10), day(12), 1.0), ("ann", "A", day(2), day(3), 2.0),
        # One free day lies between; a repeated stay counts; the last has its dates inverted.
        ("ann", "B", day(14), day(14), 4.0), ("ann", "B", day(14), day(14), 4.0), ("ann", "C", day(15), day(13), 8.0),
        # Too large an amount for exact sums.
        ("Bo", "A", day(0), day(1), 1e30),
    ]
    rows = spark.createDataFrame(stays_made, "name string, hospital string, admission_date date, discharge_date date, billing_amount double")
    assert sorted(map(tuple, stays.episodes(rows.repartition(4)).collect())) == [
        ("ann", day(0), day(12), 3, 2, 3.01),
        ("ann", day(14), day(14), 2, 1, 8.0),
        ("bo", day(0), day(1), 1, 1, 1e30),
    ]
    assert stays.episodes(rows.limit(0)).count() == 0
