"""Summaries of the patient history at every month-end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.money import COUNT_TYPE, MONEY_TYPE
from strata.schema import END, START

DIMENSIONS = ("medical_condition", "insurance_provider", "admission_type")


def month_end_summaries(history: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Versions and their bills per month-end, dimension and value, as of that day.

    Covers the month-ends from the first to the last version start.  A version counts on those within its validity;
    ``is_current`` isn't consulted.  Null values are a group, groups without versions are absent, and bills
    that are null, or beyond the decimal range, are left out of the amounts.

    A version isn't repeated for each month: it enters at one month-end and leaves at another.  These changes are
    summed per group and month, which combines before the shuffle, and running sums make the snapshots.
    The rows from there on are as many as groups and months, whatever the size of the history.
    """
    bounds = history.agg(F.last_day(F.min(START)).alias("first"), F.last_day(F.max(START)).alias("last")).first()
    last = F.lit(bounds["last"]).cast("date")
    leaves = F.when(F.col(END) < last, F.last_day(F.date_add(END, 1)))
    rows = history.select(*dimensions, F.col("billing_amount").try_cast(MONEY_TYPE).alias("bill"), F.last_day(START).alias("enters"), leaves.alias("leaves"))
    rows = rows.where("leaves IS NULL OR leaves > enters")
    groups = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("group_value")) for d in dimensions])
    change = lambda day, sign: F.struct(F.col(day).alias("snapshot_date"), F.lit(sign).alias("sign"))
    changes = rows.withColumn("change", F.explode(F.array(change("enters", 1), change("leaves", -1)))).where("change.snapshot_date IS NOT NULL")
    changes = changes.withColumn("group", F.explode(groups)).select("group.*", "change.*", "bill")
    by = ["dimension", "group_value"]
    summed = changes.groupBy(*by, "snapshot_date").agg(
        F.sum("sign").alias("patients"),
        F.sum(F.when(F.col("bill").isNotNull(), F.col("sign"))).alias("bills"),
        F.try_sum(F.when(F.col("sign") > 0, F.col("bill")).otherwise(-F.col("bill"))).alias("billing"),
    )
    in_order = Window.partitionBy(*by).orderBy("snapshot_date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = summed.select(
        *by, "snapshot_date", F.add_months(F.lead("snapshot_date").over(in_order), -1).alias("until"),
        *[F.coalesce(F.try_sum(c).over(so_far), F.lit(0)).alias(c) for c in ("patients", "bills", "billing")],
    ).where("patients > 0")
    # What holds at one month-end holds at those up to the next change.
    until = F.last_day(F.coalesce("until", last))
    months = F.transform(F.sequence(F.trunc("snapshot_date", "month"), F.trunc(until, "month"), F.expr("INTERVAL 1 MONTH")), F.last_day)
    billing = F.col("billing").try_cast(MONEY_TYPE)
    known = lambda value: F.when(F.col("bills") > 0, F.round(value, 2).cast("double"))
    return running.withColumn("snapshot_date", F.explode(months)).select(
        "snapshot_date", *by, F.col("patients").alias("total_patients"),
        known(billing).alias("total_billing"), known(billing / F.col("bills").cast(COUNT_TYPE)).alias("average_billing"),
    )
