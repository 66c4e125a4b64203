"""Results stay whole and correct when one patient holds a third of the rows."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from strata.operators import cleaning, keys
from strata.operators import history as H
from strata.operators.history import latest_rows_by_name
from strata.schema import ATTRIBUTES, KEY, NORMALIZED_NAME
from tests.test_scd2 import HISTORY_DDL, OPEN, attrs


def _admissions(spark, n):
    # Made-up admissions: every third row belongs to the same patient, on many days.
    ids = spark.range(n)
    hot = (F.col("id") % 3) == 0
    return ids.select(
        F.when(hot, F.lit(" Hot Patient ")).otherwise(F.format_string("Patient %06d", F.col("id"))).alias("name"),
        (F.col("id") % 80 + 10).cast("int").alias("age"),
        F.lit("F").alias("gender"),
        F.lit("A+").alias("blood_type"),
        F.lit("Flu").alias("medical_condition"),
        F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") % 1500).cast("int")).alias("admission_date"),
        F.lit("Dr").alias("doctor"),
        F.format_string("Hospital %d", F.col("id") % 17).alias("hospital"),
        F.lit("Acme").alias("insurance_provider"),
        (F.col("id") % 1000 + 0.5).alias("billing_amount"),
        (F.col("id") % 400 + 101).cast("int").alias("room_number"),
        F.lit("Urgent").alias("admission_type"),
        F.date_add(F.lit("2020-01-05").cast("date"), (F.col("id") % 1500).cast("int")).alias("discharge_date"),
        F.lit("MedA").alias("medication"),
        F.lit("Normal").alias("test_results"),
    )


def test_hot_patient_keys_and_latest_row(spark):
    rows = _admissions(spark, 30_000)
    clean = cleaning.clean(rows)
    keyed = keys.readable_keys(clean)
    assert keyed.count() == 30_000
    assert keyed.filter(F.col(NORMALIZED_NAME) == "hot patient").select(KEY).distinct().count() == 1
    latest = latest_rows_by_name(clean).filter(F.col(NORMALIZED_NAME) == "hot patient").collect()
    assert len(latest) == 1
    top = rows.filter(F.col("name") == " Hot Patient ").agg(F.max("admission_date")).first()[0]
    assert latest[0]["admission_date"] == top


def test_hot_key_merge_chains_every_day(spark):
    hist = spark.createDataFrame([("P1", *attrs(1.0), datetime.date(2019, 1, 1), OPEN, True)], HISTORY_DDL)
    days = spark.range(9_000).select(
        F.lit("P1").alias(KEY),
        *[F.lit(v).alias(c) for c, v in zip(ATTRIBUTES, attrs(0.0))],
        F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") % 900).cast("int")).alias("effective_start_date"),
        F.lit(1).cast("long").alias("batch_id"),
    )
    changes = days.withColumn("billing_amount", (F.unix_date("effective_start_date") % 2).cast("double"))
    merged = H.merge(hist, changes)
    assert H.integrity(merged).count() == 0
    assert merged.filter("is_current").count() == 1
    assert merged.count() == 1 + 900
