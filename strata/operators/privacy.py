"""Publishing patients without making them recognizable."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.schema import KEY

# Traits that others may know of a patient, and the patients who must share them.
TRAITS = ("gender", "blood_type", "age_decade", "admission_year")
LEAST_PATIENTS = 5
PUBLISHED = ("medical_condition", "insurance_provider", "admission_type", "medication", "test_results")


def deidentify(current_rows: DataFrame, least_patients: int = LEAST_PATIENTS) -> DataFrame:
    """Traits and medical columns of the rows whose combination of traits enough patients share.

    Ages become decades (90 from there on) and dates years.  A combination counts the different patient keys that have
    it, and null is a value like others.  Everything else of the patient stays out.

    Keys are made distinct per combination before they are counted, so no combination is held in one task.
    """
    rows = current_rows.select(
        KEY, "gender", "blood_type",
        F.when(F.col("age").isNotNull(), F.least((F.floor(F.col("age") / 10) * 10).cast("int"), F.lit(90))).alias("age_decade"),
        F.year("admission_date").alias("admission_year"),
        *PUBLISHED,
    )
    patients = rows.select(KEY, *TRAITS).distinct().groupBy(*TRAITS).agg(F.count(KEY).alias("patients"))
    shared = patients.where(F.col("patients") >= least_patients).select(*[F.col(c).alias(f"_{c}") for c in TRAITS])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in TRAITS])
    return rows.join(shared, same, "left_semi").select(*TRAITS, *PUBLISHED)
