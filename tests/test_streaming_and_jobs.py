"""Streaming feed jobs across a restart, and the resumable layered jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from strata.operators import cleaning
from strata.operators import history as H
from strata.operators.feed import feed_changes
from strata.plans import layers
from strata.streaming import feed as S
from tests.conftest import data_dir, spark_rows


@pytest.fixture(scope="module")
def feed(spark):
    return spark.read.parquet(os.path.join(data_dir("odd"), "admission_feed.parquet"))


def _land_in_two_waves(feed, landing):
    files = sorted(r[0] for r in feed.select("source_file").distinct().collect())
    half = set(files[: len(files) // 2])
    first = feed.filter(F.col("source_file").isin(list(half)))
    second = feed.filter(~F.col("source_file").isin(list(half)))
    return [(first, f"{landing}/wave0"), (second, f"{landing}/wave1")]


def _run(spark, feed, root, start):
    for rows, path in _land_in_two_waves(feed, f"{root}/landing"):
        rows.repartition(3).write.parquet(path)
        queries = start(S.read_feed(spark, f"{root}/landing/*", files_per_trigger=1), root)
        for q in queries if isinstance(queries, tuple) else (queries,):
            q.awaitTermination()


def test_raw_stream_keeps_every_row_once(spark, feed, tmp_path):
    root = str(tmp_path)
    _run(spark, feed, root, lambda s, r: S.append_raw(s, f"{r}/raw", f"{r}/ckpt"))
    assert spark_rows(spark.read.parquet(f"{root}/raw")) == spark_rows(feed)


def test_clean_stream_deduplicates_across_batches(spark, feed, tmp_path):
    root = str(tmp_path)
    _run(spark, feed, root, lambda s, r: S.start_clean(s, f"{r}/clean", f"{r}/ckpt"))
    expected = cleaning.clean(cleaning.type_admissions(feed))
    assert spark_rows(spark.read.parquet(f"{root}/clean")) == spark_rows(expected)


def test_running_funnel_equals_batch_funnel(spark, feed, tmp_path):
    root = str(tmp_path)
    _run(spark, feed, root, lambda s, r: S.start_funnel(s, f"{r}/sinks", f"{r}/ckpt"))
    expected = cleaning.funnel(cleaning.type_admissions(feed))
    assert spark_rows(S.running_funnel(spark, f"{root}/sinks")) == spark_rows(expected)


def test_history_upsert_keeps_type2_rules(spark, feed, tmp_path):
    root = str(tmp_path)
    d = data_dir("odd")
    hist_path, map_path = f"{d}/patient_history.parquet", f"{d}/patient_key_map.parquet"
    _run(
        spark,
        feed,
        root,
        lambda s, r: S.start_history_upsert(s, f"{r}/versions", f"{r}/ckpt", hist_path, map_path),
    )
    history = S.current_history(spark, f"{root}/versions", hist_path)
    assert H.integrity(history).count() == 0
    assert history.count() > spark.read.parquet(hist_path).count()


def test_upsert_equals_merging_file_after_file(spark, feed, tmp_path):
    root, folder = str(tmp_path), data_dir("odd")
    hist_path, map_path = f"{folder}/patient_history.parquet", f"{folder}/patient_key_map.parquet"
    expected, keys = spark.read.parquet(hist_path), spark.read.parquet(map_path)
    for number in range(3):
        landed = feed.where(F.crc32(F.col("source_file").cast("binary")) % 3 == number)
        landed.coalesce(1).write.parquet(f"{root}/landing/{number}")
        # Every run is a restart of the same query.
        S.start_history_upsert(S.read_feed(spark, f"{root}/landing/*"), f"{root}/out", f"{root}/ckpt", hist_path, map_path).awaitTermination()
        keys, changes = feed_changes(landed, keys)
        expected, keys = H.merge(expected, changes).checkpoint(), keys.drop("is_new").checkpoint()
    assert spark_rows(S.current_history(spark, f"{root}/out", hist_path)) == spark_rows(expected)
    # Expired versions are written once, by the micro-batch that ends them.
    written = spark.read.parquet(f"{root}/out/patient_history").where("NOT is_current").select("patient_key", "effective_start_date")
    stored = spark.read.parquet(hist_path).where("NOT is_current").select(written.columns)
    assert written.count() == written.distinct().count() > 0 == written.intersect(stored).count()


def test_incremental_load_resumes_to_the_same_history(spark, tmp_path):
    d = data_dir("odd")
    feed = spark.read.parquet(f"{d}/admission_feed.parquet")
    key_map = spark.read.parquet(f"{d}/patient_key_map.parquet")
    history = spark.read.parquet(f"{d}/patient_history.parquet")
    fresh = spark_rows(layers.incremental_load(spark, feed, key_map, history, str(tmp_path / "fresh")))
    # A run stopped after its first stage: only the extended key map was committed.
    stopped = str(tmp_path / "stopped")
    extended, _ = feed_changes(feed, key_map)
    extended.write.parquet(f"{stopped}/patient_key_map")
    resumed = spark_rows(layers.incremental_load(spark, feed, key_map, history, stopped))
    assert resumed == fresh
    again = spark_rows(layers.incremental_load(spark, feed, key_map, history, stopped))
    assert again == fresh
    ledger = spark.read.parquet(f"{stopped}/applied_files")
    assert ledger.select("source_file").distinct().count() == feed.select("source_file").distinct().count()
    nothing_new = layers.incremental_load(spark, feed, key_map, history, str(tmp_path / "later"), applied_files=ledger)
    assert spark_rows(nothing_new) == spark_rows(history)


def test_merged_history_is_never_written_over_its_input(spark, tmp_path):
    d = data_dir("sf0.001")
    target = str(tmp_path / "history")
    spark.read.parquet(f"{d}/patient_history.parquet").write.parquet(target)
    history = spark.read.parquet(target)
    changes = spark.read.parquet(f"{d}/patient_changes.parquet")
    with pytest.raises(ValueError):
        layers.write_layer(H.merge(history, changes), target)
    assert spark.read.parquet(target).count() == spark.read.parquet(f"{d}/patient_history.parquet").count()


def test_silver_build_fails_without_headers(spark, tmp_path):
    raw = spark.read.parquet(os.path.join(data_dir("sf0.001"), "admission_records.parquet")).drop("hospital")
    with pytest.raises(ValueError):
        layers.silver_build(spark, raw, str(tmp_path))


def test_command_line_runs_the_gold_job(spark, tmp_path, capsys):
    from strata.__main__ import main

    history = os.path.join(data_dir("sf0.001"), "patient_history.parquet")
    assert main(["gold", "--history", history, "--out", str(tmp_path)]) == 0
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    current = spark.read.parquet(history).filter("is_current").count()
    assert int(printed["patient_summary"]) == current
    assert printed["hospital_ranking"] == printed["hospital_analytics"]
