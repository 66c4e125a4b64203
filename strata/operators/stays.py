"""Hospital stays: length of stay, readmissions, beds taken and episodes of care."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.money import MONEY_TYPE, exact_sum, rounded_int_mean
from strata.functions.names import normalize_name
from strata.schema import NORMALIZED_NAME

READMISSION_DAYS = 30


def stay_days():
    return F.datediff(F.col("discharge_date"), F.col("admission_date"))


def length_of_stay(rows: DataFrame, by: str = "medical_condition") -> DataFrame:
    """Per group: patients, mean and longest stay in days, same-day and inverted stays.

    Stays with a discharge before admission are counted as inverted and left
    out of the mean and maximum; rows without both dates count only as patients.
    """
    days = stay_days()
    valid = F.when(days >= 0, days)
    return rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("total_patients"),
        rounded_int_mean(valid).alias("average_stay_days"),
        F.max(valid).alias("longest_stay_days"),
        F.count_if(days == 0).alias("same_day_stays"),
        F.count_if(days < 0).alias("inverted_stays"),
    )


def readmissions(clean_rows: DataFrame, within_days: int = READMISSION_DAYS) -> DataFrame:
    """Per patient (normalized name): admissions, and those that are readmissions.

    An admission is a readmission when it starts 0 to ``within_days`` days after
    the latest discharge of the patient's admissions that started on an earlier
    day.  Rows are first counted per patient and admission day, so a patient's
    sequence is bounded by the number of days however many rows the patient has.
    """
    per_day = clean_rows.groupBy(normalize_name(F.col("name")).alias(NORMALIZED_NAME), "admission_date").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("discharge_date").alias("_last_discharge")
    )
    earlier = Window.partitionBy(NORMALIZED_NAME).orderBy("admission_date").rowsBetween(Window.unboundedPreceding, -1)
    gap = F.datediff(F.col("admission_date"), F.max("_last_discharge").over(earlier))
    flagged = per_day.withColumn("_readmit", F.coalesce((gap >= 0) & (gap <= within_days), F.lit(False)))
    return (
        flagged.groupBy(NORMALIZED_NAME)
        .agg(
            F.sum("_rows").cast("long").alias("admissions"),
            F.coalesce(F.sum(F.when(F.col("_readmit"), F.col("_rows"))), F.lit(0)).cast("long").alias("readmissions"),
        )
        .filter(F.col("readmissions") > 0)
    )


def peak_occupancy(clean_rows: DataFrame) -> DataFrame:
    """Per hospital: most beds taken on one day, the first such day, and beds taken over all days.

    A stay takes a bed from admission to discharge, both days included.  Stays with a
    discharge before admission take none.

    Stays aren't spread over their days: each adds a bed on its first day and frees it on the day after its
    last.  These changes are summed per hospital and day before the shuffle, and a running sum over the
    days, as few as the calendar has, gives the beds taken.
    """
    stays = clean_rows.where(F.col("discharge_date") >= F.col("admission_date")).select("hospital", "admission_date", "discharge_date")
    taken = F.struct(F.col("admission_date").alias("day"), F.lit(1).alias("beds"), (stay_days() + 1).cast("long").alias("bed_days"))
    freed = F.struct(F.date_add("discharge_date", 1).alias("day"), F.lit(-1).alias("beds"), F.lit(0).cast("long").alias("bed_days"))
    changes = stays.select("hospital", F.explode(F.array(taken, freed)).alias("change"))
    per_day = changes.groupBy("hospital", "change.day").agg(F.sum("change.beds").alias("change"), F.sum("change.bed_days").alias("bed_days"))
    so_far = Window.partitionBy("hospital").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    beds = per_day.withColumn("beds", F.sum("change").over(so_far))
    fullest = F.min(F.struct((-F.col("beds")).alias("free"), "day"))
    found = beds.groupBy("hospital").agg(fullest.alias("peak"), F.sum("bed_days").alias("bed_days"))
    return found.select("hospital", (-F.col("peak.free")).alias("peak_beds"), F.col("peak.day").alias("peak_day"), "bed_days")


def episodes(clean_rows: DataFrame) -> DataFrame:
    """Continuous episodes of care: stays of a patient (normalized name) that overlap or adjoin are one.

    A transfer is filed as an admission of its own, so that one episode can have several stays and hospitals.
    A stay covers the days from admission to discharge, both included, and joins one that ended on the day
    before.  Stays with a discharge before admission are left out.

    Stays are summed per patient, day and hospital before the shuffle, so a name that very many rows share
    brings no more rows to its window than it has such days.  An episode starts where no earlier stay reaches.
    """
    bill = F.col("billing_amount")
    stays = clean_rows.where(F.col("discharge_date") >= F.col("admission_date"))
    per_day = stays.groupBy(normalize_name(F.col("name")).alias(NORMALIZED_NAME), "admission_date", "hospital").agg(
        F.count(F.lit(1)).alias("stays"),
        F.max("discharge_date").alias("last_day"),
        F.when(F.count(bill.try_cast(MONEY_TYPE)) == F.count(bill), exact_sum(bill)).alias("exact"),
        F.sum(bill.cast("double")).alias("inexact"),
    )
    in_order = Window.partitionBy(NORMALIZED_NAME).orderBy("admission_date", "hospital")
    reached = F.max("last_day").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("admission_date") > F.date_add("reached", 1), F.lit(True))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = per_day.withColumn("reached", reached).withColumn("first_day", F.when(starts, F.col("admission_date")))
    # Amounts that decimals can't hold are summed in double precision.
    billing = F.when(F.count("exact") == F.count(F.lit(1)), F.round(F.try_sum("exact"), 2).cast("double"))
    return placed.withColumn("episode_start", F.max("first_day").over(so_far)).groupBy(NORMALIZED_NAME, "episode_start").agg(
        F.max("last_day").alias("episode_end"),
        F.sum("stays").alias("stays"),
        F.count_distinct("hospital").alias("hospitals"),
        F.coalesce(billing, F.sum("inexact")).alias("total_billing"),
    )
