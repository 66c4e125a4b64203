"""Differences between two states of the data: summaries before and after a merge, and the mix of arriving values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.money import rounded_sum
from strata.schema import ARRIVED_AT

SUMMARIES = ("hospital", "medical_condition", "insurance_provider", "admission_type", "admission_month")
MIXED_COLUMNS = ("gender", "blood_type", "medical_condition", "insurance_provider", "admission_type", "medication", "test_results")
# Row counts up to 10^18, whose products fit a decimal.
COUNT = "decimal(18,0)"


def summary_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Groups of the summaries whose patients or billing differ between two sets of current versions.

    Null is a group of its own.  A group that one side lacks has 0 patients and null billing there.  Both sides
    meet in one aggregate, which combines before the shuffle, instead of two that are joined.
    """
    month = F.date_format("admission_date", "yyyy-MM")
    groups = F.array(*[F.struct(F.lit(d).alias("dimension"), (month if d == "admission_month" else F.col(d)).alias("group_value")) for d in SUMMARIES])
    side = lambda rows, name: rows.select(F.lit(name).alias("side"), F.explode(groups).alias("group"), "billing_amount").select("side", "group.*", "billing_amount")
    measures = []
    for name in ("before", "after"):
        own = F.col("side") == name
        measures += [F.count_if(own).alias(f"patients_{name}"), rounded_sum(F.when(own, F.col("billing_amount"))).alias(f"billing_{name}")]
    both = side(before, "before").union(side(after, "after")).groupBy("dimension", "group_value").agg(*measures)
    same = F.col("patients_before").eqNullSafe(F.col("patients_after")) & F.col("billing_before").eqNullSafe(F.col("billing_after"))
    return both.where(~same).select("dimension", "group_value", "patients_before", "patients_after", "billing_before", "billing_after")


def _value_counts(rows: DataFrame, by: list, columns: tuple[str, ...]) -> DataFrame:
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    names = [*by, "column_name", "value"]
    return rows.select(*by, F.inline(values)).groupBy(*names).agg(F.count("*").alias("n"))


def weekly_drift(feed: DataFrame, filed: DataFrame, columns: tuple[str, ...] = MIXED_COLUMNS) -> DataFrame:
    """How far the mix of each week's arriving values is from that of the rows on file.

    ``drift`` is half the sum of the differences between a value's share of the week and its share of the rows
    on file: 0 for the same mix, 1 for no common value, null if nothing is on file.  ``new_values`` counts the texts that
    only the week has.  Null is a value, but no new one.  Weeks begin on Monday, by the session's time zone.

    Values that a week lacks needn't be listed for it: their shares are what its own values leave of the
    rows on file.  The differences are summed as whole numbers, so that the order of rows doesn't matter.
    """
    arrived = feed.select(F.trunc(F.to_date(ARRIVED_AT), "week").alias("week_start"), *columns)
    weekly = _value_counts(arrived, ["week_start"], columns)
    sizes = arrived.groupBy("week_start").agg(F.count("*").alias("feed_rows"))
    on_file = _value_counts(filed, [], columns).withColumnsRenamed({"column_name": "of", "value": "known", "n": "m"})
    total = filed.agg(F.count("*").alias("filed_rows"))
    met = weekly.join(on_file, (F.col("column_name") == F.col("of")) & F.col("value").eqNullSafe(F.col("known")), "left")
    # One row for each week, and a single one with the rows on file.
    met = met.join(sizes, "week_start").join(F.broadcast(total), F.lit(True))
    n, m, feed_rows, filed_rows = (F.coalesce(c, F.lit(0)).cast(COUNT) for c in ("n", "m", "feed_rows", "filed_rows"))
    found = met.groupBy("week_start", "column_name", "feed_rows", "filed_rows").agg(
        F.sum(F.abs(n * filed_rows - m * feed_rows)).cast("double").alias("apart"),
        F.sum(F.coalesce("m", F.lit(0))).alias("met"),
        F.count_if(F.col("value").isNotNull() & F.col("m").isNull()).alias("new_values"),
    )
    rest = ((F.col("filed_rows") - F.col("met")).cast(COUNT) * feed_rows).cast("double")
    drift = F.when(F.col("filed_rows") > 0, (F.col("apart") + rest) / (2 * feed_rows * filed_rows).cast("double"))
    return found.select("week_start", "column_name", "feed_rows", drift.alias("drift"), "new_values")
