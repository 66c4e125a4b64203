"""Predicting readmissions from what is known when a patient is admitted."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.names import normalize_name
from strata.operators.stays import READMISSION_DAYS, stay_days
from strata.schema import NORMALIZED_NAME

# Days before an admission within which the patient's earlier ones are counted; none: all of them.
PERIODS = (30, 90, 365, None)
FEATURES = (*[f"_earlier_{days or 'all'}" for days in PERIODS], "_since_last", "_age", "_stay")
OUTCOME = "_readmitted"


def _by_dates(rows: DataFrame) -> DataFrame:
    """For each patient and pair of admission and discharge day: what came before and what follows.

    That is the admissions on earlier days, by period, the days since the last one, and ``_next``, the first admission
    after the day of discharge, or null.
    """
    dates = rows.groupBy(NORMALIZED_NAME, "admission_date", "discharge_date").agg(F.count("*").alias("_rows"))
    in_order = Window.partitionBy(NORMALIZED_NAME).orderBy(F.unix_date("admission_date"))
    before = lambda days: in_order.rangeBetween(-days if days else Window.unboundedPreceding, -1)
    earlier = [F.log1p(F.coalesce(F.sum("_rows").over(before(days)), F.lit(0))).alias(name) for days, name in zip(PERIODS, FEATURES)]
    # A first admission counts as one long after the last.
    since = F.datediff("admission_date", F.max("admission_date").over(before(None)))
    known = dates.select(NORMALIZED_NAME, "admission_date", "discharge_date", *earlier, F.log1p(F.coalesce(since, F.lit(3650))).alias("_since_last"))
    # Latest day first, and discharges before admissions of the same day: the last admission met is the next one.
    admitted = F.struct(F.col("admission_date").alias("date"), F.col("admission_date").alias("start"))
    discharged = F.struct(F.col("discharge_date").alias("date"), F.lit(None).cast("date").alias("start"))
    later = Window.partitionBy(NORMALIZED_NAME).orderBy(F.desc("_event.date"), F.asc_nulls_first("_event.start")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    events = known.withColumn("_event", F.explode(F.array(admitted, discharged)))
    return events.withColumn("_next", F.last("_event.start", ignorenulls=True).over(later)).where("_event.start IS NULL").drop("_event")


def described(clean_rows: DataFrame, within_days: int = READMISSION_DAYS) -> DataFrame:
    """Admissions that don't end before they start, with ``FEATURES`` and whether a readmission followed.

    Features come from the row itself and from the patient's admissions on earlier days.  They
    and the outcome are worked out once for each patient and pair of dates, so that a patient with a great many
    admissions adds no more than such pairs to one window, and whole admissions are shuffled once.
    """
    rows = clean_rows.withColumn(NORMALIZED_NAME, normalize_name(F.col("name")))
    stays = rows.where(F.col("discharge_date") >= F.col("admission_date"))
    stays = stays.join(_by_dates(rows), [NORMALIZED_NAME, "admission_date", "discharge_date"])
    readmitted = F.coalesce(F.datediff("_next", "discharge_date") <= within_days, F.lit(False))
    own = (F.col("age") / 100).alias("_age"), F.log1p(stay_days()).alias("_stay")
    return stays.select(*clean_rows.columns, *FEATURES[:-2], *own, readmitted.cast("int").alias(OUTCOME))


def risk(rows: DataFrame, known: Column, wanted: Column, risk_col: str = "risk") -> DataFrame:
    """The ``wanted`` ones of :func:`described` rows with the chance of a readmission, learnt from the ``known`` ones.

    Where no readmission is known, or nothing else, all rows get the same chance.
    """
    training = rows.where(known)
    seen = training.agg(F.count("*").alias("rows"), F.coalesce(F.sum(OUTCOME), F.lit(0)).alias("readmitted")).first()
    columns = [c for c in rows.columns if c not in (*FEATURES, OUTCOME)]
    if not 0 < seen["readmitted"] < seen["rows"]:
        return rows.where(wanted).select(*columns, F.lit((seen["readmitted"] + 1) / (seen["rows"] + 2)).alias(risk_col))
    assembler = VectorAssembler(inputCols=[*FEATURES], outputCol="_features")
    regression = LogisticRegression(featuresCol="_features", labelCol=OUTCOME, probabilityCol="_chance", regParam=1e-4)
    model = regression.fit(assembler.transform(training))
    scored = model.transform(assembler.transform(rows.where(wanted)))
    return scored.select(*columns, vector_to_array("_chance")[1].alias(risk_col))
