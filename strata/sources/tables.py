"""Input tables stored as Parquet, one per name under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    The scan is lazy and columnar: later projections and filters are pushed
    into it, so a report that needs three columns reads three columns.
    Timestamps are read as stored (UTC instants).
    """
    return spark.read.parquet(table_location(data_dir, name))
