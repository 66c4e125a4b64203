"""Patient keys: stable hashes and readable, alphabetically numbered keys.

Readable keys number the distinct normalized names 1..N in code-point order.
A global ``row_number()`` over an unpartitioned window would pull every name
into one task; instead :func:`number_in_order` range-partitions the names,
counts each partition and adds a running offset from a table with one row
per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.keys import KEY_PATTERN, format_key, key_number
from strata.functions.names import normalize_name
from strata.schema import ATTRIBUTES, KEY, NORMALIZED_NAME
from strata.session import materialize

_PARTITION = "_part"
_POSITION = "_pos"


def hash_keys(df: DataFrame, name: str = "name", key: str = KEY) -> DataFrame:
    """Key first: SHA-256 (64 lowercase hex digits) of the normalized name.

    Depends on nothing but the row itself, so it needs no shuffle and is
    stable across runs.
    """
    return df.select(F.sha2(normalize_name(F.col(name)), 256).alias(key), *[c for c in df.columns if c != key])


def number_in_order(values: DataFrame, column: str, first: int = 1, number: str = "number") -> DataFrame:
    """Number the distinct values of ``column`` first, first+1, ... in ascending order.

    Works for any number of values without a single-partition step:

    1. sort the distinct values (a range-partitioned shuffle),
    2. tag each row with its partition and position, and checkpoint so the
       sampled range bounds cannot change between the two uses below,
    3. count rows per partition (one row per partition) and turn the counts
       into running offsets,
    4. add offset and position; the offsets table has one row per partition,
       a bound that does not grow with the data, so it is broadcast.
    """
    ordered = values.select(column).distinct().orderBy(column)
    tagged = materialize(
        ordered.select(
            column,
            F.spark_partition_id().alias(_PARTITION),
            F.monotonically_increasing_id().alias(_POSITION),
        )
    )
    sizes = tagged.groupBy(_PARTITION).agg(F.count(F.lit(1)).alias("_rows"))
    running = Window.orderBy(_PARTITION).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PARTITION, F.coalesce(F.sum("_rows").over(running), F.lit(0)).alias("_offset"))
    # Position within the partition: monotonically_increasing_id puts the
    # partition index in the upper 31 bits and the row index in the lower 33.
    local = F.col(_POSITION) - F.shiftleft(F.col(_PARTITION).cast("long"), 33)
    return tagged.join(F.broadcast(offsets), _PARTITION).select(
        column, (F.lit(first) + F.col("_offset") + local).cast("long").alias(number)
    )


def key_map(clean_rows: DataFrame, name: str = "name") -> DataFrame:
    """One readable key per distinct normalized name: ``normalized_name, patient_key``."""
    names = clean_rows.select(normalize_name(F.col(name)).alias(NORMALIZED_NAME))
    numbered = number_in_order(names, NORMALIZED_NAME)
    return numbered.select(NORMALIZED_NAME, format_key(F.col("number")).alias(KEY))


def attach_keys(rows: DataFrame, keys: DataFrame, name: str = "name") -> DataFrame:
    """``patient_key, normalized_name`` and the row's columns, joined through the key map.

    A left join, so a row whose name is missing from the map keeps a NULL
    key.  The join is sort-merge on the name; adaptive execution splits the
    partition of a very frequent name.
    """
    with_name = rows.withColumn(NORMALIZED_NAME, normalize_name(F.col(name)))
    joined = with_name.join(keys.select(NORMALIZED_NAME, KEY), NORMALIZED_NAME, "left")
    return joined.select(KEY, NORMALIZED_NAME, *[c for c in rows.columns if c not in (KEY, NORMALIZED_NAME)])


def readable_keys(clean_rows: DataFrame) -> DataFrame:
    """Clean rows with ``patient_key, normalized_name`` first, keys numbered alphabetically."""
    return attach_keys(clean_rows, key_map(clean_rows))


def extend_key_map(existing: DataFrame, names: DataFrame, name_column: str = NORMALIZED_NAME) -> DataFrame:
    """Add the new normalized names to a stored key map, keeping every old key.

    New names (those not in the map) get M+1, M+2, ... in code-point order,
    where M is the largest key number in the map.  Output: the map rows with
    ``is_new`` false and the new names with ``is_new`` true.
    """
    candidates = names.select(F.col(name_column).alias(NORMALIZED_NAME)).distinct()
    new_names = candidates.join(existing.select(NORMALIZED_NAME), NORMALIZED_NAME, "left_anti")
    largest = existing.agg(F.max(key_number(F.col(KEY))).alias("m")).first()["m"] or 0
    numbered = number_in_order(new_names, NORMALIZED_NAME, first=int(largest) + 1)
    added = numbered.select(NORMALIZED_NAME, format_key(F.col("number")).alias(KEY), F.lit(True).alias("is_new"))
    kept = existing.select(NORMALIZED_NAME, KEY, F.lit(False).alias("is_new"))
    return kept.unionByName(added)


def key_map_integrity(keys: DataFrame) -> DataFrame:
    """One row of checks over a key map: repeats, malformed keys, unnormalized names.

    Names and keys are unpivoted into one column and counted per distinct
    value in a single aggregate; every check is a conditional sum over those
    counts, so the map is shuffled once.
    """
    values = keys.select(
        F.explode(
            F.array(
                F.struct(F.lit("name").alias("kind"), F.col(NORMALIZED_NAME).alias("value")),
                F.struct(F.lit("key").alias("kind"), F.col(KEY).alias("value")),
            )
        ).alias("v")
    ).select("v.kind", "v.value")
    per_value = values.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("n"))
    is_name = F.col("kind") == "name"
    is_key = F.col("kind") == "key"
    return per_value.agg(
        F.coalesce(F.sum(F.when(is_key, F.col("n"))), F.lit(0)).cast("long").alias("rows"),
        F.count_if(is_name & (F.col("n") > 1)).alias("repeated_names"),
        F.count_if(is_key & (F.col("n") > 1)).alias("repeated_keys"),
        F.coalesce(F.sum(F.when(is_key & ~F.col("value").rlike(KEY_PATTERN), F.col("n"))), F.lit(0))
        .cast("long")
        .alias("malformed_keys"),
        F.coalesce(
            F.sum(F.when(is_name & ~F.col("value").eqNullSafe(normalize_name(F.col("value"))), F.col("n"))),
            F.lit(0),
        )
        .cast("long")
        .alias("unnormalized_names"),
        F.max(F.when(is_key, key_number(F.col("value")))).alias("max_key_number"),
    )


def lookup_key(keys: DataFrame, typed_name: str) -> DataFrame:
    """Map rows for a name as typed by a user, normalized the same way as stored names."""
    return keys.filter(F.col(NORMALIZED_NAME) == normalize_name(F.lit(typed_name))).select(NORMALIZED_NAME, KEY)


def first_keyed(keyed: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` keyed rows by key text, then date, name, age, hospital and the rest."""
    rest = [c for c in ATTRIBUTES if c not in ("admission_date", "name", "age", "hospital")]
    order = [KEY, "admission_date", "name", "age", "hospital", *rest]
    return keyed.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(k).select(
        KEY, "name", "age", "hospital", "admission_date"
    )
