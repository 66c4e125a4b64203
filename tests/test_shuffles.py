"""How often whole rows are shuffled: what decides the network and disk that large tables need."""

from __future__ import annotations

import contextlib
import datetime
import io
import re
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators import cleaning
from strata.operators import history as H
from strata.operators import keys as K
from strata.operators import readmission
from strata.plans import layers
from strata.schema import ADMISSION_SPEC, ATTRIBUTES, KEY, START
from tests.test_skew import _admissions


@pytest.fixture
def whole_row_shuffles(spark):
    """Counts a plan's shuffles of whole admissions, without those that are read again."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)

    def count(df):
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            df.explain("formatted")
        return len(re.findall(r"\) Exchange\nInput \[\d+\]: \[.*hospital", plan.getvalue()))

    yield count
    for name, value in before.items():
        spark.conf.set(name, value)


def test_complete_history_picks_each_day_in_one_shuffle(spark, whole_row_shuffles):
    clean = _admissions(spark, 1_000)
    # The second one is of days that names with the same key share.
    assert whole_row_shuffles(H.all_admissions(clean, K.hash_keys(clean).select(F.lower(F.trim("name")).alias("normalized_name"), KEY).distinct())) == 2


def test_names_with_one_key_share_a_history(spark):
    day = datetime.date.fromisoformat
    rows = _admissions(spark, 5).drop("name", "admission_date")
    named = [("Ann", "2024-01-01", 0), ("ANNE", "2024-01-01", 1), ("Anne", "2024-03-01", 2), ("Bo", "2024-01-01", 3), ("ann", "2024-02-01", 4)]
    own = spark.createDataFrame([(n, day(d), 100 + k) for n, d, k in named], "name string, admission_date date, room_number int")
    clean = rows.drop("room_number").limit(1).crossJoin(own).select(*ATTRIBUTES)
    keys = spark.createDataFrame([("ann", "P00001"), ("anne", "P00001"), ("bo", "P00002")], "normalized_name string, patient_key string")
    found = H.all_admissions(clean, keys).select(KEY, "name", START, "effective_end_date", "is_current").collect()
    assert sorted((r[0], r[1], str(r[2]), str(r[3]), r[4]) for r in found) == [
        ("P00001", "ANNE", "2024-01-01", "2024-01-31", False),
        ("P00001", "Anne", "2024-03-01", "9999-12-31", True),
        ("P00001", "ann", "2024-02-01", "2024-02-29", False),
        ("P00002", "Bo", "2024-01-01", "9999-12-31", True),
    ]


def test_readmissions_are_told_in_one_shuffle(spark, whole_row_shuffles):
    assert whole_row_shuffles(readmission.described(_admissions(spark, 1_000))) == 1


def test_merge_parts_touched_from_other_versions_in_one_shuffle(spark, whole_row_shuffles):
    history = H.initial_load(K.hash_keys(_admissions(spark, 1_000)))
    changes = history.where("room_number < 200").select(KEY, *ATTRIBUTES, START)
    touched, untouched = H.split_current(history, changes.select(KEY))
    assert whole_row_shuffles(touched.unionByName(untouched)) == 1
    unkeyed = history.limit(1).withColumn(KEY, F.lit(None).cast("string"))
    touched, untouched = H.split_current(history.unionByName(unkeyed), changes.unionByName(unkeyed.select(*changes.columns)))
    assert touched.count() + untouched.count() == 1_001 and untouched.where(F.col(KEY).isNull()).count() == 1


def _sorted(df):
    return sorted(map(str, df.collect()))


def test_copies_are_counted_in_place_as_in_a_grouping(spark):
    rows = _admissions(spark, 300)
    odd = rows.limit(3).withColumn("name", F.lit(None).cast("string"))
    # Copies in several tasks; minus zero equals zero, and a bill that isn't a number equals another one.
    bills = [rows.limit(4).withColumn("billing_amount", F.lit(bill)) for bill in (0.0, -0.0, float("nan"), float("nan"))]
    table = reduce(DataFrame.unionByName, [rows, rows.limit(20), odd, odd, *bills, rows.limit(1).withColumn("billing_amount", F.lit(-0.0))])
    counted = _sorted(cleaning.copy_counts(table))
    assert _sorted(cleaning.copy_counts_in_place(table)) == counted
    assert _sorted(cleaning.copy_counts_in_place(table, most_recurring=3)) == counted


def test_unequal_rows_with_one_digest_stay_apart(spark):
    # The digest skips missing values, so these two have the same.
    row = _admissions(spark, 1)
    text = F.lit("A"), F.lit(None).cast("string")
    pair = row.withColumns({"doctor": text[0], "hospital": text[1]}).unionByName(row.withColumns({"doctor": text[1], "hospital": text[0]}))
    assert pair.select(F.xxhash64(*ATTRIBUTES)).distinct().count() == 1
    assert [r[cleaning.COPIES] for r in cleaning.copy_counts_in_place(pair).collect()] == [1, 1]


def test_history_build_leaves_rows_without_copies_in_their_order(spark, tmp_path):
    typed = _admissions(spark, 300)
    raw = typed.select(*[F.col(name).cast("string").alias(header) for header, name, _ in ADMISSION_SPEC])
    raw.unionByName(raw.where("room_number = '107'")).coalesce(1).write.parquet(str(tmp_path / "raw"))
    layers.silver_build(spark, spark.read.parquet(str(tmp_path / "raw")), str(tmp_path))
    stored = spark.read.parquet(str(tmp_path / "stage" / "distinct_admissions"))
    # Rooms are numbered in the order of the rows.
    assert [r["room_number"] for r in stored.where("_copies = 1").collect()] == [n for n in range(101, 401) if n != 107]
    assert [r["room_number"] for r in stored.where("_copies = 2").collect()] == [107]
