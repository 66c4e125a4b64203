"""Data-quality reports as DataFrames: shape, headers, profiles and rule checks.

Each report computes all of its measures in one aggregate, so a report costs
one pass over its input instead of one job per number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.names import fold_spaces, normalize_name
from strata.functions.parsing import PARSERS
from strata.schema import ADMISSION_SPEC, ATTRIBUTES, NORMALIZED_NAME, RAW_COLUMNS


def table_shape(df: DataFrame) -> DataFrame:
    """Row count, column count and column names (in table order)."""
    names = F.array(*[F.lit(c) for c in df.columns]) if df.columns else F.array().cast("array<string>")
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        names.alias("column_names"),
    )


def header_check(df: DataFrame, expected=RAW_COLUMNS) -> DataFrame:
    """One row per expected header and per unexpected column (exact match)."""
    spark = df.sparkSession
    present = set(df.columns)
    rows = [(c, True, c in present) for c in expected]
    rows += [(c, False, True) for c in df.columns if c not in set(expected)]
    return spark.createDataFrame(rows, "column_name string, expected boolean, present boolean")


def match_headers(df: DataFrame, expected=RAW_COLUMNS) -> DataFrame:
    """Rename columns that are an expected header but for case and spaces, as 'Blood Type' is.

    Fails when two columns stand for the same header.
    """
    plain = {c: "_".join(c.lower().split()) for c in df.columns}
    found = [name for name in plain.values() if name in expected]
    if len(found) > len(set(found)):
        raise ValueError(f"several columns stand for the same header: {df.columns}")
    return df.toDF(*[name if name in expected else c for c, name in plain.items()])


def require_headers(df: DataFrame, expected=RAW_COLUMNS) -> None:
    """Fail the run when any expected header is absent."""
    missing = [c for c in expected if c not in df.columns]
    if missing:
        raise ValueError(f"raw table lacks expected headers: {missing}")


def null_profile(df: DataFrame, columns=None) -> DataFrame:
    """Number of NULL values per column, one row.  NaN is not NULL."""
    columns = list(columns or df.columns)
    return df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in columns])


def numeric_profile(complete: DataFrame) -> DataFrame:
    """Unrounded minimum, maximum and mean of age and billing, one row.

    Means are exact: the sum is taken in decimal and divided once, then
    converted to the nearest double.
    """
    from strata.functions.money import COUNT_TYPE, exact_mean

    return complete.agg(
        F.min("age").alias("minimum_age"),
        F.max("age").alias("maximum_age"),
        exact_mean(F.col("age"), COUNT_TYPE).cast("double").alias("average_age"),
        F.min("billing_amount").alias("minimum_billing"),
        F.max("billing_amount").alias("maximum_billing"),
        exact_mean(F.col("billing_amount")).cast("double").alias("average_billing"),
    )


def inverted_dates():
    return F.col("discharge_date") < F.col("admission_date")


def negative_billing():
    return F.col("billing_amount") < 0


def rule_counts(complete: DataFrame) -> DataFrame:
    """Rows breaking each validation rule: inverted dates (warn) and negative bills (drop)."""
    return complete.agg(
        F.count_if(inverted_dates()).alias("inverted_dates"),
        F.count_if(negative_billing()).alias("negative_billing"),
    )


def negative_billing_rows(complete: DataFrame) -> DataFrame:
    """The rows the billing rule rejects, with the fields needed to review them."""
    return complete.filter(negative_billing()).select(
        "name", "age", "hospital", "medical_condition", "billing_amount", "admission_date", "discharge_date"
    )


def inverted_date_rows(complete: DataFrame) -> DataFrame:
    """Complete rows discharged before admission; reported, not removed."""
    return complete.filter(inverted_dates()).select(*ATTRIBUTES)


def untypable_values(raw: DataFrame, spec=ADMISSION_SPEC) -> DataFrame:
    """Raw texts that are present but type to NULL, per parsed column, with row counts.

    The five parsed columns are unpivoted in one projection and counted in
    one aggregate; partial aggregation keeps a frequent bad value cheap.
    """
    parsed = [(r, t, kind) for r, t, kind in spec if kind != "text"]
    entries = F.array(
        *[
            F.when(
                F.col(f"`{r}`").isNotNull() & PARSERS[kind](F.col(f"`{r}`")).isNull(),
                F.struct(F.lit(t).alias("column_name"), F.col(f"`{r}`").alias("raw_value")),
            )
            for r, t, kind in parsed
        ]
    )
    bad = raw.select(F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
    return bad.groupBy(F.col("e.column_name").alias("column_name"), F.col("e.raw_value").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def repeated_names(clean_rows: DataFrame) -> DataFrame:
    """Normalized names on more than one clean admission, with their counts."""
    return (
        clean_rows.groupBy(normalize_name(F.col("name")).alias(NORMALIZED_NAME))
        .agg(F.count(F.lit(1)).alias("count"))
        .filter(F.col("count") > 1)
    )


def spelling_variants(clean_rows: DataFrame) -> DataFrame:
    """Normalized names written in more than one raw way, with spellings and rows.

    Counting per (normalized, raw) pair first keeps both aggregates partial,
    so a very frequent patient does not funnel its rows into one task.
    """
    per_spelling = clean_rows.groupBy(
        normalize_name(F.col("name")).alias(NORMALIZED_NAME), F.col("name")
    ).agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_spelling.groupBy(NORMALIZED_NAME)
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("_rows").cast("long").alias("rows"))
        .filter(F.col("spellings") >= 2)
    )


def identity_issues(clean_rows: DataFrame) -> DataFrame:
    """Names where identity by name looks wrong: ``issue``, ``normalized_name`` and ``variants``.

    ``shared_name`` is a name whose rows have several blood types, as if it were several people's.  ``split_name`` is
    one of several names that differ in white space alone, as if one person had them all.  ``variants`` counts
    the blood types, or the names.  A name can have both issues.

    Rows are made distinct first, so that a frequent patient costs no more than a rare one.
    """
    names = clean_rows.select(normalize_name(F.col("name")).alias(NORMALIZED_NAME), "blood_type").distinct()
    per_name = names.groupBy(NORMALIZED_NAME).agg(F.count("blood_type").alias("blood_types"))
    alike = Window.partitionBy(fold_spaces(F.col(NORMALIZED_NAME)))
    counted = per_name.withColumn("names", F.count("*").over(alike))
    issue = lambda name, variants: F.struct(F.lit(name).alias("issue"), F.col(variants).alias("variants"))
    found = counted.select(NORMALIZED_NAME, F.explode(F.array(issue("shared_name", "blood_types"), issue("split_name", "names"))).alias("found"))
    return found.where("found.variants >= 2").select("found.issue", NORMALIZED_NAME, "found.variants")


def approx_distinct(clean_rows: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """HyperLogLog estimates of distinct patients, hospitals and doctors.

    Uses mergeable HLL sketches with 2^16 buckets: a relative standard error
    near 0.4% keeps each estimate well inside 2% of the exact count, while
    each task holds at most a 64 KiB sketch per column instead of the values.
    """

    def estimate(c):
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k)).cast("double")

    return clean_rows.agg(
        estimate(normalize_name(F.col("name"))).alias("approx_patients"),
        estimate(F.col("hospital")).alias("approx_hospitals"),
        estimate(F.col("doctor")).alias("approx_doctors"),
    )
