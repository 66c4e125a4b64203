"""All subtotals of the admissions, for dashboards."""

from __future__ import annotations

from itertools import accumulate, permutations
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.money import MONEY_TYPE
from strata.functions.names import normalize_name
from strata.schema import NORMALIZED_NAME

DIMENSIONS = ("medical_condition", "insurance_provider", "admission_type", "admission_month")


def _orders() -> list[tuple[tuple[str, ...], list[int]]]:
    """Few orders of the dimensions whose beginnings are all their subsets, and these subsets as bits."""
    found, missing = [], set(range(1, 2 ** len(DIMENSIONS)))
    beginnings = lambda order: [*accumulate((1 << DIMENSIONS.index(d) for d in order), or_)]
    while missing:
        order = max(permutations(DIMENSIONS), key=lambda o: len(missing.intersection(beginnings(o))))
        missing.difference_update(beginnings(order))
        found.append((order, beginnings(order)))
    return found


def admission_cube(clean: DataFrame) -> DataFrame:
    """Admissions, patients and billing for every subset of the dimensions; null in a dimension means all its values.

    ``clean`` has no nulls.  Patients are distinct normalized names.  Bills beyond the decimal range are left out.

    Distinct patients can't be added up from smaller groups.  So admissions are first summed per patient and
    combination, and a patient's combinations brought together and sorted.  The first one in each group stands for the
    patient there, and counts can be added up from then on: no subset is made before a row stands for a
    whole combination of values.
    """
    month = F.date_format("admission_date", "yyyy-MM").alias("admission_month")
    rows = clean.select(normalize_name(F.col("name")).alias(NORMALIZED_NAME), *DIMENSIONS[:-1], month, F.col("billing_amount").try_cast(MONEY_TYPE).alias("bill"))
    sums = lambda count: (count.alias("admissions"), F.try_sum("bill").alias("bill"))
    patients = rows.groupBy(NORMALIZED_NAME, *DIMENSIONS).agg(*sums(F.count("*"))).repartition(NORMALIZED_NAME)
    stands = {0: "_first_0"}
    for order, subsets in _orders():
        before = F.lag(F.struct(*order)).over(Window.partitionBy(NORMALIZED_NAME).orderBy(*order))
        patients = patients.withColumn("_before", before)
        is_new = F.col("_before").isNull()
        firsts = {"_first_0": is_new}
        for subset, dimension in zip(subsets, order):
            is_new = is_new | (F.col(dimension) != F.col("_before")[dimension])
            stands[subset] = f"_first_{subset}"
            firsts[stands[subset]] = is_new
        patients = patients.withColumns({name: first for name, first in firsts.items() if name not in patients.columns}).drop("_before")
    counts = F.array(*[F.count_if(stands[subset]) for subset in sorted(stands)])
    cells = patients.groupBy(*DIMENSIONS).agg(*sums(F.sum("admissions")), counts.alias("patients"))
    cells = cells.select("*", F.posexplode("patients").alias("subset", "_patients"))
    chosen = [F.when(F.col("subset").bitwiseAND(1 << k) > 0, F.col(d)).alias(d) for k, d in enumerate(DIMENSIONS)]
    cube = cells.select("subset", *chosen, "admissions", "bill", "_patients").groupBy("subset", *DIMENSIONS)
    cube = cube.agg(*sums(F.sum("admissions")), F.sum("_patients").alias("patients"))
    return cube.select(*DIMENSIONS, "admissions", "patients", F.round("bill", 2).cast("double").alias("total_billing"))
