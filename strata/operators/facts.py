"""Admissions as facts: each one linked to the patient version in force on its day."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.names import normalize_name
from strata.schema import END, KEY, NORMALIZED_NAME, START

VERSION_START = "version_start"
_DAY, _UNTIL = "_day", "_until"


def in_force(history: DataFrame) -> DataFrame:
    """Days on which each version is the one in force: ``patient_key``, ``_day`` to ``_until``, ``version_start``.

    Of versions that cover the same day, the one that started last is in force; when it ends, an
    earlier one that is still open comes back.  The periods of a key don't overlap, and days that no
    version covers are in none.  Versions that end before they start never apply.

    A key has at most one version per start day, so its versions are few however often the patient
    was admitted.  They are read in order, with those still open on a stack.
    """

    def periods(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, day, open_versions = None, None, []

        def close(before) -> Iterator[tuple]:
            """Periods of the open versions up to the day before ``before`` (all of them, without one)."""
            nonlocal day
            while open_versions and (before is None or day < before):
                start, end = open_versions[-1]
                until = end if before is None or end < before else before - 1
                if until >= day:
                    yield key, day, until, start
                    day = until + 1
                if end > until:
                    break
                open_versions.pop()

        for batch in batches:
            found = []
            for own, start, end in batch.itertuples(index=False, name=None):
                if own != key:
                    found += close(None)
                    key, open_versions = own, []
                found += close(start)
                day = start
                open_versions.append((start, end))
            yield pd.DataFrame(found, columns=[KEY, _DAY, _UNTIL, VERSION_START])
        yield pd.DataFrame([*close(None)], columns=[KEY, _DAY, _UNTIL, VERSION_START])

    days = history.where(F.col(END) >= F.col(START)).groupBy(KEY, F.unix_date(START).alias(START)).agg(F.max(F.unix_date(END)).alias(END))
    ordered = days.repartition(KEY).sortWithinPartitions(KEY, START)
    dates = [F.date_from_unix_date(c).alias(c) for c in (_DAY, _UNTIL, VERSION_START)]
    return ordered.mapInPandas(periods, f"{KEY} string, {_DAY} int, {_UNTIL} int, {VERSION_START} int").select(KEY, *dates)


def version_on(days: DataFrame, history: DataFrame, day: str) -> DataFrame:
    """``days`` (different pairs of ``patient_key`` and ``day``) with the ``version_start`` in force, or null.

    An interval join without comparing every day with every version: the periods' first days and the asked ones
    are put in order for each key, and the last period is carried on to the days after it.
    """
    asked = days.select(KEY, F.col(day).alias(_DAY), F.lit(None).cast("date").alias(_UNTIL), F.lit(None).cast("date").alias(VERSION_START), F.lit(True).alias("_asked"))
    both = asked.unionByName(in_force(history).withColumn("_asked", F.lit(False)))
    so_far = Window.partitionBy(KEY).orderBy(_DAY, "_asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.last(F.when(~F.col("_asked"), F.struct(_UNTIL, VERSION_START)), ignorenulls=True).over(so_far)
    found = both.withColumn("_last", last).where("_asked")
    return found.select(KEY, F.col(_DAY).alias(day), F.when(F.col("_last")[_UNTIL] >= F.col(_DAY), F.col("_last")[VERSION_START]).alias(VERSION_START))


def admission_facts(clean_rows: DataFrame, keys: DataFrame, history: DataFrame) -> DataFrame:
    """Every clean admission once, with ``patient_key`` and ``version_start`` first.

    Both are null for a name that the key map lacks, and ``version_start`` also on days that no version
    covers.  A name with several keys in the map gets the first of them.

    Versions are looked up once for each patient and day, so a patient with very many
    admissions adds no more than the calendar's days to one window.
    """
    rows = clean_rows.withColumn(NORMALIZED_NAME, normalize_name(F.col("name")))
    days = rows.select(NORMALIZED_NAME, "admission_date").distinct()
    named = days.join(keys.groupBy(NORMALIZED_NAME).agg(F.min(KEY).alias(KEY)), NORMALIZED_NAME)
    # Two names can share a key where a map has been damaged.
    versions = version_on(named.select(KEY, "admission_date").distinct(), history, "admission_date")
    found = named.join(versions, [KEY, "admission_date"])
    return rows.join(found, [NORMALIZED_NAME, "admission_date"], "left").select(KEY, VERSION_START, *clean_rows.columns)
