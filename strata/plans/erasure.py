"""The job that erases patients who ask for it."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators import erasure
from strata.operators.history import current
from strata.plans.gold import publish_gold
from strata.plans.layers import HISTORY
from strata.sources.layers import write_layers


def erase_patients(tables: Mapping[str, DataFrame], names: DataFrame, out_root: str) -> DataFrame:
    """Store the tables under ``out_root`` without the patients in ``names``, and publish the summaries anew.

    ``names`` has a ``name`` or ``normalized_name``.  A patient goes under every spelling that differs in case or white space
    alone, and with every key that a table has beside such a name.  ``tables`` include the history, of which the
    summaries are made (under ``out_root/summaries``).  The tables given are left as they are: remove them once the new ones
    are in use.  Before anything is published, the written tables are read back, and the job fails if
    one still holds a requested name or an erased key.

    Returns ``table_name``, ``rows_before`` and ``rows_erased``.
    """
    spark, root = names.sparkSession, out_root.rstrip("/")
    requests = erasure.shared(erasure.requested_names(names))
    keys = erasure.shared(erasure.keys_of(requests, tables))
    write_layers({f"{root}/{name}": erasure.without(table, requests, keys) for name, table in tables.items()})
    stored = {name: spark.read.parquet(f"{root}/{name}") for name in tables}
    left = [name for name, table in stored.items() if erasure.holds_any(table, requests, keys)]
    if left:
        raise RuntimeError(f"patients to be erased are still in {', '.join(left)}")
    publish_gold(current(stored[HISTORY]), f"{root}/summaries")
    count = lambda table, kind: table.agg(F.count("*").alias("n")).select(F.lit(kind).alias("kind"), "n")
    counts = [count(table, "before").union(count(stored[name], "after")).select(F.lit(name).alias("table_name"), "kind", "n") for name, table in tables.items()]
    rows = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("n")))
    return reduce(DataFrame.union, counts).groupBy("table_name").agg(rows("before").alias("rows_before"), (rows("before") - rows("after")).alias("rows_erased"))
