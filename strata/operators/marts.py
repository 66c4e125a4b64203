"""Summary (gold) tables over the current history rows.

Money and ages are aggregated exactly (decimal sums, exact means, rounded
half up to two decimals) so results do not depend on partitioning.  Sorting
is left to presentation: a stored table has no row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.money import rounded_int_mean, rounded_mean, rounded_sum
from strata.schema import ATTRIBUTES, GOLD_TABLES, KEY


def summarize(base: DataFrame, by, count_name: str = "total_patients", with_age: bool = True) -> DataFrame:
    """Per group: row count, optional mean age, total and mean billing.

    NULL bills count as rows but not in sums or means; a group without any
    bill gets NULL.  One hash aggregate with partial aggregation, so a large
    group costs one partial row per task.
    """
    measures = [F.count(F.lit(1)).alias(count_name)]
    if with_age:
        measures.append(rounded_int_mean(F.col("age")).alias("average_age"))
    measures += [
        rounded_sum(F.col("billing_amount")).alias("total_billing"),
        rounded_mean(F.col("billing_amount")).alias("average_billing"),
    ]
    return base.groupBy(by).agg(*measures)


def most_first(df: DataFrame, measure: str, key: str) -> DataFrame:
    """Presentation order: largest ``measure`` first, ties by ``key`` (NULL last).

    A range-partitioned sort; used only for reports that are read, never for
    stored tables, which have no row order.
    """
    return df.orderBy(F.col(measure).desc(), F.col(key).asc_nulls_last())


def in_order(df: DataFrame, *columns: str) -> DataFrame:
    """Presentation order: ascending by ``columns`` (NULL last)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in columns])


def patient_summary(current_rows: DataFrame) -> DataFrame:
    """One row per current patient: the key and every attribute except the doctor."""
    return current_rows.select(KEY, *[c for c in ATTRIBUTES if c != "doctor"])


def hospital_analytics(current_rows: DataFrame) -> DataFrame:
    return summarize(current_rows, "hospital").select(
        "hospital", "total_patients", "average_age", "total_billing", "average_billing"
    )


def condition_analytics(current_rows: DataFrame) -> DataFrame:
    return summarize(current_rows, "medical_condition").select(
        "medical_condition", "total_patients", "average_age", "total_billing", "average_billing"
    )


def doctor_analytics(current_rows: DataFrame) -> DataFrame:
    return summarize(current_rows, "doctor").select(
        "doctor", "total_patients", "average_age", "total_billing", "average_billing"
    )


def insurance_analytics(current_rows: DataFrame) -> DataFrame:
    return summarize(current_rows, "insurance_provider", with_age=False)


def monthly_admissions(current_rows: DataFrame) -> DataFrame:
    """Patients by the month (``yyyy-MM``) of their current admission; empty months are absent."""
    month = F.date_format(F.col("admission_date"), "yyyy-MM").alias("admission_month")
    return summarize(current_rows, month, count_name="total_admissions", with_age=False)


def admission_type_analytics(current_rows: DataFrame) -> DataFrame:
    return summarize(current_rows, "admission_type", with_age=False)


def dense_ranked(df: DataFrame, measure: str, rank_name: str) -> DataFrame:
    """Dense rank by ``measure`` descending (ties share a rank, no gaps), no cut-off.

    Only the distinct measure values are ranked.  For counts that sum to N
    there are fewer than sqrt(2N) distinct values (1 + 2 + ... + k <= N), a
    bound that grows far slower than the data (under 45,000 for a billion
    rows), so the ranked values are ranked in one small task and broadcast
    back instead of funnelling every row through one partition.
    """
    values = df.select(measure).distinct()
    ranks = values.select(measure, F.dense_rank().over(Window.orderBy(F.col(measure).desc())).alias(rank_name))
    return df.join(F.broadcast(ranks), measure)


def hospital_ranking(hospitals: DataFrame) -> DataFrame:
    ranked = dense_ranked(hospitals, "total_patients", "hospital_rank")
    return ranked.select(
        F.col("hospital_rank").cast("int"),
        "hospital",
        "total_patients",
        "total_billing",
        "average_billing",
        "average_age",
    )


def gold_tables(current_rows: DataFrame, hospitals: DataFrame | None = None) -> dict[str, DataFrame]:
    """The seven published tables, by their stored names.

    The ranking needs the hospital summary more than once: pass a stored one to aggregate only once.
    """
    hospitals = hospital_analytics(current_rows) if hospitals is None else hospitals
    tables = {
        "patient_summary": patient_summary(current_rows),
        "hospital_analytics": hospitals,
        "condition_analytics": condition_analytics(current_rows),
        "insurance_analytics": insurance_analytics(current_rows),
        "monthly_admission": monthly_admissions(current_rows),
        "admission_type": admission_type_analytics(current_rows),
        "hospital_ranking": hospital_ranking(hospitals),
    }
    assert tuple(tables) == GOLD_TABLES
    return tables


def consistency(current_rows: DataFrame) -> DataFrame:
    """Check that each summary accounts for exactly the current patients.

    One row per table: the summed counts, the number of groups, the current
    rows and whether they agree (the ranking must also keep every hospital).
    """
    tables = gold_tables(current_rows)
    parts = []
    for name, table in tables.items():
        if name == "patient_summary":
            summed = F.count(F.lit(1))
        elif name == "monthly_admission":
            summed = F.sum("total_admissions")
        else:
            summed = F.sum("total_patients")
        parts.append(
            table.agg(
                F.coalesce(summed, F.lit(0)).cast("long").alias("summed_count"),
                F.count(F.lit(1)).alias("groups"),
            ).select(F.lit(name).alias("table_name"), "summed_count", "groups")
        )
    parts.append(
        current_rows.agg(F.count(F.lit(1)).alias("summed_count")).select(
            F.lit(None).cast("string").alias("table_name"), "summed_count", F.lit(None).cast("long").alias("groups")
        )
    )
    per_table = parts[0]
    for part in parts[1:]:
        per_table = per_table.unionByName(part)
    # Eight rows in all: spread the current count and the hospital groups to each.
    everything = Window.partitionBy()
    with_totals = per_table.select(
        "*",
        F.max(F.when(F.col("table_name").isNull(), F.col("summed_count"))).over(everything).alias("current_rows"),
        F.max(F.when(F.col("table_name") == "hospital_analytics", F.col("groups"))).over(everything).alias("_hospitals"),
    ).filter(F.col("table_name").isNotNull())
    ok = (F.col("summed_count") == F.col("current_rows")) & (
        (F.col("table_name") != "hospital_ranking") | (F.col("groups") == F.col("_hospitals"))
    )
    return with_totals.select("table_name", "summed_count", "groups", "current_rows", ok.alias("consistent"))
