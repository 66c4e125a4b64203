"""Streaming versions of the feed jobs.

Landing files arrive in a folder; each job reads them as a file stream and
commits its progress to a checkpoint, so a stopped job restarts where it
stopped without losing or repeating rows:

* :func:`append_raw`     every arriving raw row appended to the raw layer;
* :func:`start_clean`    typed, complete rows deduplicated across the whole
  stream (state kept in the state store, keyed by the full row);
* :func:`start_funnel`   running cleaning-funnel counts (raw rows per
  micro-batch, and the distinct typed rows with their flags);
* :func:`start_history_upsert`  each micro-batch merged into the Type 2
  history, of which only current versions are written again.

No watermark is used: lateness never drops a row, and deduplication spans
the whole stream.  Use a state store that spills to disk (RocksDB) when the
set of distinct rows is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.operators import cleaning
from strata.operators import history as H
from strata.operators.feed import clean_feed, extended_keys, latest_changes
from strata.schema import ARRIVED_AT, ATTRIBUTES, CURRENT, HISTORY_COLUMNS, KEY, NORMALIZED_NAME, RAW_COLUMNS, SOURCE_FILE
from strata.sources.layers import layer_complete, write_layer

FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS]
    + [T.StructField(SOURCE_FILE, T.StringType(), True), T.StructField(ARRIVED_AT, T.TimestampType(), True)]
)


def read_feed(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of raw feed rows (Parquet files)."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(landing)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def append_raw(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every raw row, unchanged, to the raw layer (exactly once per row)."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now).start(sink)


def clean_stream(stream: DataFrame) -> DataFrame:
    """Typed, complete, non-negative rows, each distinct row emitted once for the whole stream.

    Rows are filtered before deduplication (the filters depend on the row
    only), so the state holds only clean rows.
    """
    typed = cleaning.type_admissions(stream)
    kept = typed.filter(cleaning.is_complete() & cleaning.non_negative_bill())
    return kept.dropDuplicates(list(ATTRIBUTES))


def start_clean(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = clean_stream(stream).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return _trigger(writer.outputMode("append"), available_now).start(sink)


def _raw_count_writer(sink: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        # One small file per micro-batch; a replayed batch overwrites its own file.
        counted = batch.agg(F.count(F.lit(1)).alias("raw_rows")).withColumn("epoch", F.lit(epoch_id))
        counted.coalesce(1).write.mode("overwrite").parquet(f"{sink}/epoch={epoch_id}")

    return write


def start_funnel(stream: DataFrame, sink_root: str, checkpoint_root: str, available_now: bool = True):
    """Two checkpointed queries whose sinks give the running funnel (see :func:`running_funnel`)."""
    typed = cleaning.type_admissions(stream)
    flagged = typed.dropDuplicates(list(ATTRIBUTES)).select(
        cleaning.is_complete().alias("complete"),
        (F.col("billing_amount") < 0).alias("negative"),
    )
    distinct_q = _trigger(
        flagged.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_root}/distinct")
        .outputMode("append"),
        available_now,
    ).start(f"{sink_root}/distinct_rows")
    raw_q = _trigger(
        stream.writeStream.option("checkpointLocation", f"{checkpoint_root}/raw").foreachBatch(
            _raw_count_writer(f"{sink_root}/raw_counts")
        ),
        available_now,
    ).start()
    return distinct_q, raw_q


def running_funnel(spark: SparkSession, sink_root: str) -> DataFrame:
    """The cleaning funnel so far, from the sinks of :func:`start_funnel`."""
    raw = spark.read.parquet(f"{sink_root}/raw_counts").agg(F.sum("raw_rows").cast("long").alias("raw_rows"))
    flags = spark.read.parquet(f"{sink_root}/distinct_rows").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("complete")).alias("complete_rows"),
        F.count_if(F.col("complete") & F.col("negative")).alias("negative_billing_removed"),
    )
    # Two single-row aggregates side by side: union them and take each column's value.
    names = ["raw_rows", "distinct_rows", "complete_rows", "negative_billing_removed"]
    parts = [
        df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast("long").alias(c) for c in names])
        for df in (raw, flags)
    ]
    row = parts[0].unionByName(parts[1]).agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in names])
    return row.select(
        "raw_rows",
        "distinct_rows",
        (F.col("raw_rows") - F.col("distinct_rows")).alias("duplicates_removed"),
        "complete_rows",
        (F.col("distinct_rows") - F.col("complete_rows")).alias("incomplete_removed"),
        "negative_billing_removed",
        (F.col("complete_rows") - F.col("negative_billing_removed")).alias("clean_rows"),
    )


# History upsert ------------------------------------------------------------

_HISTORY, _NEW_KEYS, _BATCH = "patient_history", "new_keys", "v"


def _batches(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the committed micro-batches, in order."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{root}/{_HISTORY}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    numbers = [int(name[2:]) for name in names if name.startswith(f"{_BATCH}=") and name[2:].isdigit()]
    return sorted(n for n in numbers if layer_complete(spark, f"{root}/{_HISTORY}/{_BATCH}={n}"))


def _history(spark: SparkSession, root: str, history_path: str, before: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Current and expired versions after the last micro-batch (of those numbered below ``before``)."""
    stored = spark.read.parquet(history_path).select(*HISTORY_COLUMNS)
    done = [n for n in _batches(spark, root) if before is None or n < before]
    if not done:
        return H.current(stored), stored.where(~F.col(CURRENT))
    # Versions are laid out by micro-batch and by being current, so other folders aren't read.
    written = spark.read.schema(T.StructType([*stored.schema, T.StructField(_BATCH, T.IntegerType())])).parquet(f"{root}/{_HISTORY}")
    rows = lambda condition: written.where(condition).select(*HISTORY_COLUMNS)
    latest = rows(F.col(CURRENT) & (F.col(_BATCH) == done[-1]))
    return latest, stored.where(~F.col(CURRENT)).union(rows(~F.col(CURRENT) & (F.col(_BATCH) <= done[-1])))


def _keys(spark: SparkSession, root: str, key_map_path: str, before: int) -> DataFrame:
    """The stored key map, and the keys that micro-batches below ``before`` have added."""
    stored = spark.read.parquet(key_map_path).select(NORMALIZED_NAME, KEY)
    if not any(n < before for n in _batches(spark, root)):
        return stored
    added = spark.read.schema(f"{NORMALIZED_NAME} string, {KEY} string, {_BATCH} int").parquet(f"{root}/{_NEW_KEYS}")
    return stored.union(added.where(F.col(_BATCH) < before).select(NORMALIZED_NAME, KEY))


def start_history_upsert(
    stream: DataFrame,
    root: str,
    checkpoint: str,
    history_path: str,
    key_map_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge each micro-batch of feed rows into the Type 2 history.

    Under ``root`` every micro-batch adds the keys of new names, the versions that it
    expired, and the current versions after it.  Expired versions never change again, so they are
    written once, and a micro-batch reads and writes current versions only.  The stored inputs stay as they are.

    A replayed micro-batch rewrites its own folders from what was there before it, so restarts give the same
    history.  :func:`current_history` puts the versions together.
    """
    def upsert(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        # New names and changes are both taken from the clean rows; keep them once.
        clean = clean_feed(batch).persist()
        try:
            keys = _keys(spark, root, key_map_path, epoch_id)
            added = f"{root}/{_NEW_KEYS}/{_BATCH}={epoch_id}"
            write_layer(extended_keys(clean, keys).where("is_new").select(NORMALIZED_NAME, KEY), added)
            changes = latest_changes(clean, keys.union(spark.read.parquet(added)))
            open_versions, _ = _history(spark, root, history_path, epoch_id)
            merged = H.merge(open_versions, changes)
            # The folder's own commit marks the micro-batch as done.
            merged.write.mode("overwrite").partitionBy(CURRENT).parquet(f"{root}/{_HISTORY}/{_BATCH}={epoch_id}")
        finally:
            clean.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return _trigger(writer, available_now).start()


def current_history(spark: SparkSession, root: str, history_path: str) -> DataFrame:
    """The whole history after the newest committed micro-batch (the stored input if there is none yet)."""
    latest, expired = _history(spark, root, history_path)
    return latest.union(expired)
