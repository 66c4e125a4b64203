"""Erasing patients from tables, under every spelling of their names."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.names import fold_spaces
from strata.schema import KEY, NORMALIZED_NAME
from strata.session import materialize


# Requests or keys up to which every task gets them all, so that no table has to be shuffled.
BROADCAST_ROWS = 1_000_000


def shared(rows: DataFrame) -> DataFrame:
    """The stored rows, marked to be sent to every task if they are few enough for that."""
    stored = materialize(rows)
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored


def _spelling(table: DataFrame) -> Column:
    """A table's patient names without differences in case and white space."""
    return fold_spaces(F.lower(NORMALIZED_NAME if NORMALIZED_NAME in table.columns else "name"))


def requested_names(names: DataFrame) -> DataFrame:
    """The distinct ``spelling`` of the names of patients who asked to be erased."""
    return names.select(_spelling(names).alias("spelling")).where("spelling IS NOT NULL").distinct()


def keys_of(requests: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every patient key that a table has beside a requested name, as ``erased_key``."""
    keyed = [t.select(F.col(KEY).alias("erased_key"), _spelling(t).alias("spelling")) for t in tables.values() if KEY in t.columns]
    return reduce(DataFrame.union, keyed).where("erased_key IS NOT NULL").join(requests, "spelling", "left_semi").select("erased_key").distinct()


def without(table: DataFrame, requests: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows that have neither a requested name nor an erased key, unchanged; null matches nothing."""
    kept = table.join(requests, _spelling(table) == F.col("spelling"), "left_anti")
    return kept.join(keys, F.col(KEY) == F.col("erased_key"), "left_anti") if KEY in table.columns else kept


def holds_any(table: DataFrame, requests: DataFrame, keys: DataFrame) -> bool:
    """Whether a requested name or an erased key is left in the table."""
    found = [table.join(requests, _spelling(table) == F.col("spelling"), "left_semi")]
    if KEY in table.columns:
        found.append(table.join(keys, F.col(KEY) == F.col("erased_key"), "left_semi"))
    return any(not rows.isEmpty() for rows in found)
