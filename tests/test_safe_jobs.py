"""Jobs on input that once lost rows or went wrong in silence; all rows are made up for the tests."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from strata.functions.money import exact_mean, rounded_mean, rounded_sum
from strata.functions.parsing import parse_date, parse_double
from strata.plans import cleaning, layers
from strata.schema import RAW_COLUMNS
from strata.sources.csvfiles import read_raw_csv
from strata.sources.layers import write_layer

HEADERS = "Name,Age,Gender,Blood Type,Medical Condition,Date of Admission,Doctor,Hospital,Insurance Provider,Billing Amount,Room Number,Admission Type,Discharge Date,Medication,Test Results"
LINE = "{name},40,Female,A+,Asthma,{day},Dr. A,North,Acme,{bill},101,Urgent,{day},Aspirin,Normal"


def feed_row(name, day, file="a.csv", bill="10.5"):
    return (*LINE.format(name=name, day=day, bill=bill).split(","), file, "2024-08-01 00:00:00")


def feed(spark, rows):
    schema = ", ".join(f"{c} string" for c in (*RAW_COLUMNS, "source_file", "arrived_at"))
    return spark.createDataFrame(rows, schema).withColumn("arrived_at", F.col("arrived_at").cast("timestamp"))


@pytest.mark.parametrize("amounts, total, mean", [
    ([1e20, 5.0], 1e20, 5e19), ([9e19, 9e19], 1.8e20, 9e19), ([math.inf, 1.0], math.inf, math.inf),
    ([1.005, float("nan"), None], 1.01, 1.01), ([None], None, None),
])
def test_no_amount_is_left_out(spark, amounts, total, mean):
    table = spark.createDataFrame([(a,) for a in amounts], "amount double")
    found = table.agg(rounded_sum(F.col("amount")), rounded_mean(F.col("amount")), exact_mean(F.col("amount")).cast("double")).first()
    assert found[0] == total and found[1] == mean
    assert found[2] == (1.005 if mean == 1.01 else mean)


def test_text_that_ends_in_a_line_break_is_not_typed(spark):
    table = spark.createDataFrame([("1.5\n", "2024-01-05\n"), ("1.5", "2024-01-05")], "number string, day string")
    found = table.select(parse_double(F.col("number")), parse_date(F.col("day")).cast("string")).collect()
    assert [tuple(r) for r in found] == [(None, None), (1.5, "2024-01-05")]


def test_a_table_is_never_written_over_itself(spark, tmp_path, monkeypatch):
    target = tmp_path / "with space%20"
    spark.range(5).write.parquet(str(target))
    monkeypatch.chdir(tmp_path)
    relative = os.path.relpath(target, spark.sparkContext._jvm.java.lang.System.getProperty("user.dir"))
    for path in (str(target), f"file:{target}", relative):
        with pytest.raises(ValueError, match="refusing"):
            write_layer(spark.read.parquet(str(target)), path)
    assert spark.read.parquet(str(target)).count() == 5


def test_files_with_another_column_order_are_refused(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_raw_csv(spark, str(tmp_path)).collect()


def test_original_headers_go_through_all_layers(spark, tmp_path):
    lines = [LINE.format(name="Ann Lee", day="2024-01-05", bill="10.5"), LINE.format(name="Bo Ray", day="2024-01-06", bill="20")]
    (tmp_path / "in.csv").write_text("\n".join([HEADERS, *lines]) + "\n")
    stored = {r["table_name"]: r["row_count"] for r in layers.full_refresh(spark, str(tmp_path / "in.csv"), str(tmp_path / "out")).collect()}
    assert stored["patient_history"] == stored["patient_summary"] == 2
    assert spark.read.parquet(str(tmp_path / "out" / "raw_admissions")).columns == HEADERS.split(",")


def test_header_report_fails_when_a_header_is_missing(spark, tmp_path):
    spark.createDataFrame([("x",)], "name string").write.parquet(str(tmp_path / "admission_records.parquet"))
    with pytest.raises(ValueError, match="blood_type"):
        cleaning.raw_header_check(spark, str(tmp_path))


def test_late_rows_of_an_applied_file_are_loaded(spark, tmp_path):
    first = [feed_row("Ann Lee", "2024-01-05"), feed_row("Bo Ray", "2024-01-06", "b.csv")]
    late = feed_row("Cy Fox", "2024-01-07")
    keys = spark.createDataFrame([("P00001", "marit quade")], "patient_key string, normalized_name string")
    history = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "patient_history.parquet")).limit(0)
    run = lambda rows, name, keys, history, ledger: layers.incremental_load(spark, feed(spark, rows), keys, history, str(tmp_path / name), ledger)
    stored = lambda name, table: spark.read.parquet(str(tmp_path / name / table))

    history = run(first, "1", keys, history, None)
    history = run([*first, late], "2", stored("1", "patient_key_map").drop("is_new"), history, stored("1", "applied_files"))
    assert {r["name"] for r in history.collect()} == {"Ann Lee", "Bo Ray", "Cy Fox"}
    third = run([*first, late], "3", stored("2", "patient_key_map").drop("is_new"), history, stored("2", "applied_files"))
    assert third.count() == 3 and stored("3", "stage/feed_changes").count() == 0
    with pytest.raises(ValueError, match="another input"):
        run([late], "1", keys, history, None)


def test_an_output_folder_serves_one_set_of_inputs(spark, tmp_path):
    """Another history, key map or ledger with an old output folder is refused, instead of returning the old result."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    keys, history = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("patient_key_map", "patient_history"))
    rows, out = feed(spark, [feed_row("Ann Lee", "2024-01-05")]), str(tmp_path / "out")
    loaded = layers.incremental_load(spark, rows, keys, history, out).count()
    assert layers.incremental_load(spark, rows, keys, history, out).count() == loaded
    ledger = spark.read.parquet(f"{out}/applied_files")
    for inputs, name in (((keys, history.limit(0)), "history"), ((keys.limit(3), history), "key map"), ((keys, history, ledger), "applied files")):
        with pytest.raises(ValueError, match=name):
            layers.incremental_load(spark, rows, *inputs[:2], out, *inputs[2:])


def test_one_frequent_key_is_counted_before_it_meets_others(spark, tmp_path):
    """Half of the changes are of one key and start: its window gets the winner alone."""
    from strata.operators import history as H
    from strata.schema import ATTRIBUTES

    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "patient_changes.parquet"))
    one = table.limit(1).drop("age")
    tied = one.crossJoin(spark.range(50).select(F.col("id").cast("int").alias("age"))).select(table.columns)
    later = tied.where("age = 0").withColumn("effective_start_date", F.date_add("effective_start_date", 9)).withColumn("billing_amount", F.lit(float("nan")))
    history = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "patient_history.parquet")).limit(0)
    changes = tied.unionByName(later).unionByName(later)
    summary = H.merge_summary(history, changes).first().asDict()
    assert summary == {"change_rows": 52, "distinct_changes": 51, "stale": 0, "tie_losers": 49, "unchanged": 0, "applied": 2, "new_keys": 1, "expired_versions": 1}
    # A bill that isn't a number stays one, however the changes are merged.
    for found in (H.merge(history, changes), H.replay_batches(history, changes)):
        assert [math.isnan(r["billing_amount"]) for r in found.where("is_current").collect()] == [True]
        assert len(found.select(*ATTRIBUTES).collect()) == 2


def test_layers_are_stored_densely(spark, tmp_path):
    rows = spark.range(2_000).select(F.sha2(F.col("id").cast("string"), 256).alias("text"))
    path = write_layer(rows, str(tmp_path / "layer"))
    files = [name for name in os.listdir(path) if name.startswith("part-")]
    assert files and all(name.endswith(".zstd.parquet") for name in files)
    assert spark.read.parquet(path).exceptAll(rows).isEmpty()
