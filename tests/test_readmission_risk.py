"""Predicted readmissions: how well they order admissions, and that nothing later is used."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from strata.operators import readmission
from strata.plans import cleaning, stays
from strata.schema import ATTRIBUTES
from tests.conftest import data_dir


def test_features_and_outcomes_of_one_patient(spark):
    day = lambda text: datetime.date.fromisoformat(text)
    rows = [("Ann", "2024-01-01", "2024-01-10"), ("ann ", "2024-01-10", "2024-01-10"), ("ANN", "2024-02-09", "2024-02-20"),
            ("Ann", "2024-02-09", "2024-02-08"), ("Ann", "2024-03-22", "2024-03-22"), ("Bo", "2024-03-23", "2024-03-23")]
    table = spark.createDataFrame([(n, 50, day(a), day(d)) for n, a, d in rows], "name string, age int, admission_date date, discharge_date date")
    found = readmission.described(table).select("admission_date", F.round(F.expm1("_earlier_all")), F.round(F.expm1("_earlier_30")), "_readmitted")
    # The stay of 8 February ends before it starts, but is an earlier admission all the same.
    assert {(str(r[0]), *map(int, r[1:])) for r in found.collect()} == {
        ("2024-01-01", 0, 0, 1), ("2024-01-10", 1, 1, 1), ("2024-02-09", 2, 1, 0), ("2024-03-22", 4, 0, 0), ("2024-03-23", 0, 0, 0),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_readmitted_patients_have_higher_risks(spark, folder):
    scored = stays.readmission_risk(spark, data_dir(folder)).where("discharge_date <= '2024-05-31'").toPandas()
    clean = cleaning.clean_rows(spark, data_dir(folder)).select("name", "admission_date").toPandas()
    assert scored["risk"].between(0, 1).all()
    admitted: dict[str, set] = {}
    for name, on in clean.itertuples(index=False):
        admitted.setdefault(name.strip(" ").lower(), set()).add(on)
    after = [{left + datetime.timedelta(k) for k in range(1, 31)} for left in scored["discharge_date"]]
    scored["readmitted"] = [bool(admitted[name.strip(" ").lower()] & days) for name, days in zip(scored["name"], after)]
    ranks, positive = scored["risk"].rank(), scored["readmitted"].sum()
    right = ranks[scored["readmitted"]].sum() - positive * (positive + 1) / 2
    assert positive >= 5 and right / (positive * (len(scored) - positive)) >= 0.7


def test_later_admissions_change_no_score(spark):
    clean = cleaning.clean_rows(spark, data_dir("sf0.01"))
    known, wanted = F.expr("discharge_date <= DATE '2023-12-01'"), F.expr("admission_date BETWEEN DATE '2024-01-01' AND DATE '2024-02-01'")
    scores = lambda rows: {tuple(r)[:-1]: r["risk"] for r in readmission.risk(readmission.described(rows), known, wanted).collect()}
    before, everything = scores(clean.where("admission_date <= DATE '2024-02-01'")), scores(clean)
    assert before.keys() == everything.keys() and max(abs(before[row] - everything[row]) for row in before) < 1e-9


def test_without_known_readmissions_all_are_equal(spark):
    clean = cleaning.clean_rows(spark, data_dir("sf0.001")).limit(50)
    found = readmission.risk(readmission.described(clean), F.lit(False), F.lit(True))
    assert found.columns == [*ATTRIBUTES, "risk"] and {r["risk"] for r in found.collect()} == {0.5}
