"""Stored layers (Parquet folders) and publishing several tables at once."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _location(spark: SparkSession, path, encoded: bool = False) -> tuple[str, str, str]:
    """Scheme, authority and plain path that the file system gives to ``path``.

    Relative paths, and those without a scheme, are completed as a write would do it.
    ``encoded`` is for the URIs that Spark reports for input files.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(path) if encoded else path)
    file_system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getScheme() or "", uri.getAuthority() or "", uri.getPath().rstrip("/")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path))


def _reads_from(df: DataFrame, path: str) -> bool:
    """Whether the plan reads files at or under ``path``.

    A folder that does not exist yet cannot be an input, so the (possibly long)
    list of input files is only consulted when the target already exists.  One
    file of each folder is looked at, as the others have the same location.
    """
    spark = df.sparkSession
    if not _exists(spark, path):
        return False
    scheme, authority, target = _location(spark, path)
    for file in {f.rpartition("/")[0]: f for f in df.inputFiles()}.values():
        own_scheme, own_authority, own = _location(spark, file, encoded=True)
        if (own_scheme, own_authority) == (scheme, authority) and f"{own}/".startswith(f"{target}/"):
            return True
    return False


def write_layer(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write a layer as Parquet, refusing to overwrite a table the plan reads.

    Overwriting the folder a plan is reading deletes its input before the
    rows are read; the merged history is therefore always written to a new
    location.  The write is a Spark job commit: either every file of the
    layer is in place with a ``_SUCCESS`` marker, or the job failed.  Files are
    compressed with Zstandard, as layers are written once and take much disk.
    """
    if mode == "overwrite" and _reads_from(df, path):
        raise ValueError(f"refusing to overwrite {path}: the plan reads from it")
    df.write.mode(mode).option("compression", "zstd").parquet(path)
    return path


def store_in_new_run(df: DataFrame, label: str, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` in a fresh run folder of the shared root; return the stored rows."""
    from strata.session import run_folder

    path = f"{run_folder(df.sparkSession, label)}/{name}"
    write_layer(df, path)
    return df.sparkSession.read.parquet(path)


def write_layers(tables: Mapping[str, DataFrame], max_parallel: int = 8) -> None:
    """Write independent layers (``{path: df}``) as concurrent Spark jobs.

    Small tables then share the executors instead of waiting for each other;
    each write is still its own committed job, and the first failure is raised.
    """
    items = list(tables.items())
    if len(items) <= 1 or max_parallel <= 1:
        for path, df in items:
            write_layer(df, path)
        return
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(items))) as pool:
        for _ in pool.map(lambda item: write_layer(item[1], item[0]), items):
            pass


def read_layer(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def layer_complete(spark: SparkSession, path: str) -> bool:
    """True when a finished job commit left its ``_SUCCESS`` marker at ``path``."""
    return _exists(spark, path.rstrip("/") + "/_SUCCESS")


def stored_row_count(spark: SparkSession, path: str) -> int:
    """Row count of a stored Parquet layer (answered from file footers)."""
    return spark.read.parquet(path).count()


def publish(tables: Mapping[str, DataFrame], root: str, stored: Collection[str] = ()) -> DataFrame:
    """Overwrite each table under ``root/<name>``, but for those ``stored`` there already, and count what is there.

    Returns one row per table, ``table_name`` and ``row_count``, counted by
    reading the stored table back rather than trusting the DataFrame.
    """
    spark = next(iter(tables.values())).sparkSession
    paths = {name: f"{root.rstrip('/')}/{name}" for name in tables}
    write_layers({paths[name]: df for name, df in tables.items() if name not in stored})
    counts = []
    for name, path in paths.items():
        counts.append(
            spark.read.parquet(path)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count")
        )
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result
