"""Typing and cleaning of raw admissions.

Order matters and follows the layered design: type first, then remove exact
duplicates of typed rows (so ``100.0`` and ``100.00`` collapse, while names
that differ in case or blanks do not), then drop incomplete rows, then apply
the billing rule.  Inverted dates are reported, never removed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.parsing import PARSERS
from strata.schema import ADMISSION_SPEC, ATTRIBUTES
from strata.session import materialize


def type_admissions(raw: DataFrame, spec=ADMISSION_SPEC, on_error: str = "null") -> DataFrame:
    """Type and rename the raw text columns.

    One output row per raw row (repeats stay).  With ``on_error="null"`` text
    that does not parse becomes NULL (and cleaning then drops the row as
    incomplete); with ``on_error="raise"`` the call fails if any present value
    does not parse, after a check that stops at the first such row.  Raises
    when an expected raw column is missing, so typing never runs on a
    malformed file.
    """
    if on_error not in ("null", "raise"):
        raise ValueError(f"on_error must be 'null' or 'raise', not {on_error!r}")
    missing = [r for r, _, _ in spec if r not in raw.columns]
    if missing:
        raise ValueError(f"raw table lacks expected columns: {missing}")
    if on_error == "raise":
        failed = [
            F.col(f"`{r}`").isNotNull() & PARSERS[kind](F.col(f"`{r}`")).isNull() for r, _, kind in spec if kind != "text"
        ]
        if failed and raw.filter(reduce(lambda a, b: a | b, failed)).limit(1).count():
            raise ValueError("raw values that do not parse were found; see the untypable values report")
    return raw.select(*[PARSERS[kind](F.col(f"`{r}`")).alias(t) for r, t, kind in spec])


def is_complete(columns=ATTRIBUTES) -> Column:
    """No NULL in any column and no NaN bill (NaN would pass ``>= 0``)."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    return present & ~F.isnan(F.col("billing_amount"))


def non_negative_bill() -> Column:
    return F.col("billing_amount") >= 0


def deduplicate(typed: DataFrame) -> DataFrame:
    """One copy of each identical typed row (NULL equals NULL, NaN equals NaN).

    A hash aggregate over all columns: partial aggregation collapses copies
    before the shuffle, so a row repeated millions of times costs one row per
    map task.
    """
    return typed.distinct()


def complete_rows(typed: DataFrame) -> DataFrame:
    """Distinct typed rows with every value present (negative bills included)."""
    return deduplicate(typed).filter(is_complete())


def clean(typed: DataFrame) -> DataFrame:
    """Distinct, complete rows with a non-negative bill.

    Both filters refer only to the deduplicated columns, so Catalyst applies
    them below the aggregate and fewer rows are shuffled.
    """
    return deduplicate(typed).filter(is_complete() & non_negative_bill())


COPIES = "_copies"
_DIGEST = "_digest"
# Digests of repeated rows that are sent to every task: a few hundred MB in each executor at most.
MOST_RECURRING = 4_000_000


def copy_counts(typed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct typed rows (within ``by``) with ``_copies``, the number of raw rows equal to each.

    Every cleaning figure can be read off this one aggregate, so jobs that
    need several of them shuffle the raw rows once.
    """
    return typed.groupBy(*by, *ATTRIBUTES).agg(F.count(F.lit(1)).alias(COPIES))


def copy_counts_in_place(typed: DataFrame, most_recurring: int = MOST_RECURRING) -> DataFrame:
    """What :func:`copy_counts` returns, without shuffling the rows that have no copy.

    A digest of each row is counted first.  A row whose digest is its own has no
    copy and stays in its task; only the others (copies, and the rare unequal
    rows with one digest) are shuffled and compared as a whole.  The recurring
    digests go to every task; if there are more than ``most_recurring``, all rows
    are shuffled instead.
    """
    # As in a grouping, minus zero becomes zero.
    rows = typed.withColumn("billing_amount", F.col("billing_amount") + F.lit(0.0)).withColumn(_DIGEST, F.xxhash64(*ATTRIBUTES))
    counted = rows.groupBy(_DIGEST).agg(F.count(F.lit(1)).alias(COPIES))
    recurring = materialize(counted.filter(F.col(COPIES) > 1).select(_DIGEST))
    if recurring.count() > most_recurring:
        return copy_counts(typed)
    single = rows.join(F.broadcast(recurring), _DIGEST, "left_anti").select(*ATTRIBUTES, F.lit(1).cast("long").alias(COPIES))
    return single.unionByName(copy_counts(rows.join(F.broadcast(recurring), _DIGEST, "left_semi")))


def funnel_from_counts(counted: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cleaning funnel from :func:`copy_counts` output, one row for each ``by``."""
    flagged = counted.select(
        *by,
        COPIES,
        is_complete().alias("_complete"),
        (F.col("billing_amount") < 0).alias("_negative"),
    )
    totals = flagged.groupBy(*by).agg(
        F.coalesce(F.sum(COPIES), F.lit(0)).cast("long").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("_complete")).alias("complete_rows"),
        F.count_if(F.col("_complete") & F.col("_negative")).alias("negative_billing_removed"),
    )
    return totals.select(
        *by,
        "raw_rows",
        "distinct_rows",
        (F.col("raw_rows") - F.col("distinct_rows")).alias("duplicates_removed"),
        "complete_rows",
        (F.col("distinct_rows") - F.col("complete_rows")).alias("incomplete_removed"),
        "negative_billing_removed",
        (F.col("complete_rows") - F.col("negative_billing_removed")).alias("clean_rows"),
    )


def funnel(typed: DataFrame) -> DataFrame:
    """Row counts through the cleaning stages, in one pass over the data.

    Grouping by every column once gives both the raw count (sum of group
    sizes) and the distinct count (number of groups); the later stages are
    conditional counts over the groups.
    """
    return funnel_from_counts(copy_counts(typed))


def expand_copies(df: DataFrame, copies: str, chunk: int = 4096) -> DataFrame:
    """Repeat each row ``copies`` times without piling a hot row into one task.

    A row standing for millions of copies is first split into chunk rows,
    which are spread over tasks by a round-robin repartition; each task then
    expands at most ``chunk`` copies per chunk row.
    """
    pieces = F.sequence(F.lit(0), F.ceil(F.col(copies) / F.lit(chunk)).cast("int") - 1)
    chunked = (
        df.filter(F.col(copies) > 0)
        .withColumn("_piece", F.explode(pieces))
        .withColumn(
            "_piece_rows",
            F.least(F.lit(chunk), F.col(copies) - F.col("_piece") * F.lit(chunk)),
        )
    )
    spread = chunked.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_piece_rows").cast("int")))).drop(
        "_piece", "_piece_rows", "_copy"
    )


def quarantine_from_counts(counted: DataFrame) -> DataFrame:
    """Quarantined rows from :func:`copy_counts` output (see :func:`quarantine`)."""
    reason = (
        F.when(~is_complete(), F.lit("incomplete"))
        .when(F.col("billing_amount") < 0, F.lit("negative_billing"))
    )
    survivors = counted.select(*ATTRIBUTES, reason.alias("reason")).filter(F.col("reason").isNotNull())
    duplicates = expand_copies(
        counted.select(*ATTRIBUTES, (F.col(COPIES) - 1).alias("_extra")), "_extra"
    ).select(*ATTRIBUTES, F.lit("duplicate").alias("reason"))
    return survivors.unionByName(duplicates)


def clean_from_counts(counted: DataFrame) -> DataFrame:
    """Clean rows from :func:`copy_counts` output."""
    return counted.filter(is_complete() & non_negative_bill()).select(*ATTRIBUTES)


def quarantine(typed: DataFrame) -> DataFrame:
    """Every typed row that cleaning removes, with the reason.

    Of each group of n identical rows, n-1 are ``duplicate``; the remaining
    copy is ``incomplete`` (a NULL or NaN bill), ``negative_billing``, or
    clean and not listed.  Together with the clean rows this accounts for
    every raw row.
    """
    return quarantine_from_counts(copy_counts(typed))
