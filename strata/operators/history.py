"""Type 2 slowly changing dimension of patients.

A version is one row with ``effective_start_date`` and an inclusive
``effective_end_date``; the open version ends on 9999-12-31 and is current.

Why key-partitioned windows are safe here even for a very frequent patient:
validity is kept at day grain and a key has at most one version per start
day, so after changes are reduced to one per (key, start) a key's sequence
is bounded by the number of days in the data, not by the number of rows.
The reduction itself (``row_number() == 1`` per key and start) runs as a
partial top-1 on each map task before the shuffle.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.names import normalize_name
from strata.schema import ATTRIBUTES, BATCH, CURRENT, END, HISTORY_COLUMNS, KEY, NORMALIZED_NAME, OPEN_END, START

_CHANGE = "_is_change"
_TIE = "_tie_rank"
_STATUS = "_status"
_LEADING = ("admission_date", "discharge_date", "billing_amount")


def latest_order() -> list[Column]:
    """Latest admission first: admission, discharge and bill descending, then the
    remaining columns ascending in schema order, NULLs last.  A total order on
    distinct rows, so the chosen row never depends on partitioning."""
    first = [F.col(c).desc_nulls_last() for c in _LEADING]
    rest = [F.col(c).asc_nulls_last() for c in ATTRIBUTES if c not in _LEADING]
    return first + rest


def latest_per_key(rows: DataFrame, key: str | list[str]) -> DataFrame:
    """Each key's first row in :func:`latest_order`.

    ``row_number() == 1`` is planned as a top-1 per key that also runs on
    each map task before the shuffle, so a key with millions of rows sends
    one row per task.
    """
    w = Window.partitionBy(key).orderBy(*latest_order())
    return rows.withColumn("_latest", F.row_number().over(w)).filter(F.col("_latest") == 1).drop("_latest")


def latest_rows_by_name(clean: DataFrame) -> DataFrame:
    """Each patient's latest clean admission, chosen per normalized name.

    Picking the row per name before attaching keys means a later key join
    sees one row per patient, so a very frequent patient never skews it.
    """
    return latest_per_key(clean.withColumn(NORMALIZED_NAME, normalize_name(F.col("name"))), NORMALIZED_NAME)


def initial_load(latest: DataFrame) -> DataFrame:
    """First history: each key's latest admission as an open, current version."""
    return latest.select(
        KEY,
        *ATTRIBUTES,
        F.col("admission_date").alias(START),
        F.lit(OPEN_END).cast("date").alias(END),
        F.lit(True).alias(CURRENT),
    )


def all_admissions(clean: DataFrame, keys: DataFrame) -> DataFrame:
    """History with a version for each key and admission day, not only the latest.

    ``keys`` has the key of each normalized name.  Of several rows of a day the first in :func:`latest_order`
    counts.  Each version ends the day before the next one starts; the last stays open.

    Keys and ends are worked out on names and days alone.  Whole rows are shuffled once, when a row for each name
    and day is picked, and again only where names share a key and a day.
    """
    day = [NORMALIZED_NAME, "admission_date"]
    named = clean.withColumn(NORMALIZED_NAME, normalize_name(F.col("name")))
    # Latest day first: what came before a row in this order starts later.
    by_day = Window.partitionBy(KEY).orderBy(-F.unix_date("admission_date"))
    days = named.select(*day).distinct().join(keys.select(NORMALIZED_NAME, KEY), NORMALIZED_NAME).select(
        *day,
        KEY,
        F.min("admission_date").over(by_day.rangeBetween(Window.unboundedPreceding, -1)).alias("_next_start"),
        (F.count(F.lit(1)).over(by_day.rangeBetween(Window.currentRow, Window.currentRow)) > 1).alias("_shared"),
    )
    per_day = latest_per_key(named, day).join(days, day)
    per_day = per_day.where(~F.col("_shared")).unionByName(latest_per_key(per_day.where("_shared"), [KEY, "admission_date"]))
    return per_day.select(
        KEY,
        *ATTRIBUTES,
        F.col("admission_date").alias(START),
        F.coalesce(F.date_sub("_next_start", 1), F.lit(OPEN_END).cast("date")).alias(END),
        F.col("_next_start").isNull().alias(CURRENT),
    )


def current(history: DataFrame) -> DataFrame:
    """The current version of every key (the base of every summary)."""
    return history.filter(F.col(CURRENT))


def versions(history: DataFrame, key_value: str) -> DataFrame:
    """All versions of one key, oldest first, with the columns needed to review billing."""
    return (
        history.filter(F.col(KEY) == F.lit(key_value))
        .select(KEY, "name", "billing_amount", START, END, CURRENT)
        .orderBy(START)
    )


def as_of(history: DataFrame, day: str) -> DataFrame:
    """Versions valid on ``day`` (both bounds inclusive); ``is_current`` is not consulted."""
    d = F.lit(day).cast("date")
    return history.filter((F.col(START) <= d) & (d <= F.col(END)))


def row_counts(history: DataFrame) -> DataFrame:
    return history.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(CURRENT)).alias("current_rows"),
        F.count_if(~F.col(CURRENT)).alias("expired_rows"),
        F.countDistinct(KEY).alias("patient_keys"),
    )


def changed_keys(history: DataFrame) -> DataFrame:
    """Keys with at least two versions: count, first start and current start."""
    return (
        history.groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min(START).alias("first_start"),
            F.max(F.when(F.col(CURRENT), F.col(START))).alias("current_start"),
        )
        .filter(F.col("versions") >= 2)
    )


def attribute_changes(history: DataFrame) -> DataFrame:
    """How often each attribute differs between consecutive versions of a key.

    Versions are ordered by start within each key (a sequence bounded by the
    number of start days); NULL equals NULL.  One row per attribute:
    ``attribute``, ``changed_pairs`` (adjacent pairs where it differs) and
    ``version_pairs`` (all adjacent pairs).
    """
    seq = Window.partitionBy(KEY).orderBy(F.col(START), F.col(END), F.col(CURRENT))
    has_previous = F.lag(F.lit(True)).over(seq).isNotNull()
    flags = history.select(
        has_previous.alias("_pair"),
        *[(has_previous & ~F.col(c).eqNullSafe(F.lag(c).over(seq))).alias(c) for c in ATTRIBUTES],
    )
    counted = flags.agg(F.count_if(F.col("_pair")).alias("_pairs"), *[F.count_if(F.col(c)).alias(c) for c in ATTRIBUTES])
    per_attribute = F.explode(
        F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("changed_pairs")) for c in ATTRIBUTES])
    )
    return counted.select(per_attribute.alias("a"), "_pairs").select(
        "a.attribute", "a.changed_pairs", F.col("_pairs").alias("version_pairs")
    )


def integrity(history: DataFrame) -> DataFrame:
    """Keys whose history breaks Type 2 rules, one row per key and violation.

    Kinds: ``current_count`` (not exactly one current row), ``end_before_start``,
    ``overlap`` and ``gap`` (between adjacent versions), ``open_not_last`` and
    ``last_not_open``.  ``rows`` counts the rows or adjacent pairs showing it.
    """
    seq = Window.partitionBy(KEY).orderBy(F.col(START), F.col(END), F.col(CURRENT))
    next_start = F.lead(START).over(seq)
    is_last = F.lead(F.lit(True)).over(seq).isNull()
    open_end = F.lit(OPEN_END).cast("date")
    flagged = history.select(
        KEY,
        F.col(CURRENT).alias("_current"),
        (F.col(END) < F.col(START)).alias("end_before_start"),
        (next_start.isNotNull() & (F.col(END) >= next_start)).alias("overlap"),
        (next_start.isNotNull() & (F.col(END) < F.date_sub(next_start, 1))).alias("gap"),
        (~is_last & ((F.col(END) == open_end) | F.col(CURRENT))).alias("open_not_last"),
        (is_last & ((F.col(END) != open_end) | ~F.col(CURRENT))).alias("last_not_open"),
    )
    kinds = ["end_before_start", "overlap", "gap", "open_not_last", "last_not_open"]
    per_key = flagged.groupBy(KEY).agg(
        F.count_if(F.col("_current")).alias("current_count"), *[F.count_if(F.col(k)).alias(k) for k in kinds]
    )
    entries = F.array(
        F.when(F.col("current_count") != 1, F.struct(F.lit("current_count").alias("violation"), F.col("current_count").alias("rows"))),
        *[F.when(F.col(k) > 0, F.struct(F.lit(k).alias("violation"), F.col(k).alias("rows"))) for k in kinds],
    )
    return per_key.select(KEY, F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("v")).select(
        KEY, "v.violation", F.col("v.rows").cast("long").alias("rows")
    )


# ---------------------------------------------------------------------------
# Merging change batches


def _tie_ranked(changes: DataFrame, by: list[str]) -> DataFrame:
    """Rank changes sharing ``by`` (key and start, and batch when replaying)."""
    w = Window.partitionBy(*by).orderBy(*latest_order())
    return changes.withColumn(_TIE, F.row_number().over(w))


def _tie_winners(changes: DataFrame, by: list[str]) -> DataFrame:
    return _tie_ranked(changes, by).filter(F.col(_TIE) == 1)


def _same_attributes(seq: Window) -> Column:
    has_previous = F.lag(F.lit(True)).over(seq).isNotNull()
    equal = [F.col(c).eqNullSafe(F.lag(c).over(seq)) for c in ATTRIBUTES]
    return has_previous & reduce(lambda a, b: a & b, equal)


def split_current(history: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current rows of the keys that a batch touches, and the others.

    Plain semi and anti joins on the batch's distinct keys, whatever their number:
    Spark chooses how to join them from their size when it gets there.  Rows without
    a key are kept out of both, so that both read the same rows and share one shuffle.
    """
    rows = current(history)
    keyed = rows.where(F.col(KEY).isNotNull())
    keys = changes.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    untouched = keyed.join(keys, KEY, "left_anti").unionByName(rows.where(F.col(KEY).isNull()))
    return keyed.join(keys, KEY, "left_semi"), untouched


def _annotate(current_rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Current rows and candidate changes of each key in one key-partitioned frame.

    Marks changes starting on or before the key's current start as ``stale``
    and changes that lost a tie on their start as ``tie_loser``.
    """
    existing = current_rows.select(
        *HISTORY_COLUMNS, F.lit(False).alias(_CHANGE), F.lit(None).cast("int").alias(_TIE)
    )
    incoming = candidates.select(
        KEY,
        *ATTRIBUTES,
        START,
        F.lit(None).cast("date").alias(END),
        F.lit(None).cast("boolean").alias(CURRENT),
        F.lit(True).alias(_CHANGE),
        F.col(_TIE),
    )
    seq = Window.partitionBy(KEY).orderBy(F.col(START), F.col(_CHANGE))
    whole = seq.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    current_start = F.max(F.when(~F.col(_CHANGE), F.col(START))).over(whole)
    stale = F.col(_CHANGE) & current_start.isNotNull() & (F.col(START) <= current_start)
    status = F.when(stale, F.lit("stale")).when(F.col(_CHANGE) & (F.col(_TIE) > 1), F.lit("tie_loser"))
    return existing.unionByName(incoming).withColumn(_STATUS, status)


def _chain(annotated: DataFrame, skip_unchanged: bool, keep_skipped: bool = False) -> DataFrame:
    """Order the surviving versions of each key and set their validity.

    A change equal in all attributes to the version before it (NULL equal to
    NULL) is ``unchanged``; with ``skip_unchanged`` it is dropped.  Comparing
    with the immediately preceding row is exact: a dropped row equals the
    version before it, so its successor compares against the same values.
    Every version ends the day before its successor starts; the last change
    stays open and current.  Existing rows without a new successor are kept
    exactly as stored.  ``keep_skipped`` also returns the skipped changes,
    for accounting.
    """
    seq = Window.partitionBy(KEY).orderBy(F.col(START), F.col(_CHANGE))
    live = annotated.filter(F.col(_STATUS).isNull())
    live = live.withColumn(
        _STATUS,
        F.when(F.col(_CHANGE) & _same_attributes(seq), F.lit("unchanged")).when(F.col(_CHANGE), F.lit("applied")),
    )
    skipped = None
    if skip_unchanged:
        is_skipped = F.coalesce(F.col(_STATUS) == "unchanged", F.lit(False))
        skipped = live.filter(is_skipped)
        live = live.filter(~is_skipped)
    succeeded = F.coalesce(F.lead(_CHANGE).over(seq), F.lit(False))
    next_start = F.lead(START).over(seq)
    open_end = F.lit(OPEN_END).cast("date")
    chained = live.select(
        KEY,
        *ATTRIBUTES,
        START,
        F.when(succeeded, F.date_sub(next_start, 1)).when(F.col(_CHANGE), open_end).otherwise(F.col(END)).alias(END),
        F.when(succeeded, F.lit(False)).when(F.col(_CHANGE), F.lit(True)).otherwise(F.col(CURRENT)).alias(CURRENT),
        _CHANGE,
        _STATUS,
        succeeded.alias("_succeeded"),
    )
    if keep_skipped and skipped is not None:
        chained = chained.unionByName(
            skipped.select(
                KEY, *ATTRIBUTES, START, END, CURRENT, _CHANGE, _STATUS, F.lit(False).alias("_succeeded")
            )
        )
    return chained


def _merge_candidates(changes: DataFrame) -> DataFrame:
    """One change per key and start: identical rows count once and the tie order picks among the rest."""
    return _tie_winners(changes.select(KEY, *ATTRIBUTES, START), [KEY, START])


def merge(
    history: DataFrame,
    changes: DataFrame,
    skip_unchanged: bool = True,
) -> DataFrame:
    """Apply a batch of changes (``patient_key``, 15 attributes, ``effective_start_date``).

    * changes starting on or before the key's current start are stale and
      not applied (see :func:`merge_rejects`);
    * of changes with equal start only the first in :func:`latest_order` counts;
    * a change equal to the version before it is skipped unless
      ``skip_unchanged`` is false;
    * each applied change becomes a version, expiring its predecessor on the
      day before it starts; unknown keys simply start their history.

    Expired rows and rows of untouched keys are returned as stored.  Applying
    the same changes to the result again changes nothing.  Plan: expired rows
    pass straight through; the current rows of touched keys and the changes
    meet in one shuffle by key.
    """
    touched, untouched = split_current(history, changes)
    chained = _chain(_annotate(touched, _merge_candidates(changes)), skip_unchanged)
    out = history.filter(~F.col(CURRENT)).select(*HISTORY_COLUMNS)
    out = out.unionByName(untouched.select(*HISTORY_COLUMNS))
    return out.unionByName(chained.select(*HISTORY_COLUMNS))


def merge_rejects(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes refused as stale: one row per key and start, with the repeat count.

    Changes are counted per (key, start) before meeting the current starts,
    so repeated rows and frequent keys shrink before the join.
    """
    current_start = current(history).groupBy(KEY).agg(F.max(START).alias("current_start_date"))
    per_start = changes.groupBy(KEY, START).agg(F.count(F.lit(1)).alias("rejected_rows"))
    stale = per_start.join(current_start, KEY).filter(F.col(START) <= F.col("current_start_date"))
    return stale.select(
        KEY,
        START,
        "current_start_date",
        F.when(F.col(START) == F.col("current_start_date"), F.lit("same_day")).otherwise(F.lit("stale")).alias("reason"),
        F.col("rejected_rows").cast("long"),
    )


def merge_summary(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Account for every distinct change of a merge: stale, tie loser, unchanged or applied."""
    # Changes with an equal start are counted first: only the winners enter the key's window.
    distinct = changes.select(KEY, *ATTRIBUTES, START).distinct()
    tied = distinct.groupBy(KEY, START).agg(F.count(F.lit(1)).alias("_tied"))
    current_start = current(history).groupBy(KEY).agg(F.max(START).alias("_current_start"))
    is_stale = F.coalesce(F.col(START) <= F.col("_current_start"), F.lit(False))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    tallied = tied.join(current_start, KEY, "left").agg(
        total(F.col("_tied")).alias("distinct_changes"),
        total(F.when(is_stale, F.col("_tied"))).alias("stale"),
        total(F.when(~is_stale, F.col("_tied") - 1)).alias("tie_losers"),
    )
    annotated = _annotate(split_current(history, changes)[0], _merge_candidates(changes))
    chained = _chain(annotated, skip_unchanged=True, keep_skipped=True)
    applied_keys = chained.filter(F.col(_STATUS) == "applied").select(KEY).distinct()
    new_keys = applied_keys.join(history.select(KEY).distinct(), KEY, "left_anti")
    counted = chained.agg(
        F.count_if(F.col(_STATUS) == "unchanged").alias("unchanged"),
        F.count_if(F.col(_STATUS) == "applied").alias("applied"),
        F.count_if(F.col("_succeeded")).alias("expired_versions"),
    )
    rows = changes.agg(F.count(F.lit(1)).alias("change_rows"))
    n_new = new_keys.agg(F.count(F.lit(1)).alias("new_keys"))
    return _side_by_side([rows, tallied, counted, n_new]).select(
        "change_rows", "distinct_changes", "stale", "tie_losers", "unchanged", "applied", "new_keys", "expired_versions"
    )


def _side_by_side(single_rows: list[DataFrame]) -> DataFrame:
    """Put single-row aggregates next to each other through a union and one aggregate."""
    names = [c for df in single_rows for c in df.columns]
    parts = [
        df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast("long").alias(c) for c in names])
        for df in single_rows
    ]
    union = reduce(lambda a, b: a.unionByName(b), parts)
    return union.agg(*[F.max(c).alias(c) for c in names])


# ---------------------------------------------------------------------------
# Replaying batches one after another

_REPLAYED = (*HISTORY_COLUMNS, BATCH)


def _replay_fold():
    """Build the per-partition fold as a self-contained function, shipped to the workers by value."""
    key, batch, start, end, is_current = (_REPLAYED.index(c) for c in (KEY, BATCH, START, END, CURRENT))
    attributes = [_REPLAYED.index(c) for c in ATTRIBUTES]
    open_end, names = datetime.date.fromisoformat(OPEN_END), list(_REPLAYED)

    def same(a: list, b: list) -> bool:
        # NaN is the only value that differs from itself, and equals NaN here.
        return all(a[c] == b[c] or (a[c] != a[c] and b[c] != b[c]) for c in attributes)

    def fold(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge the sorted changes of each key one by one, holding nothing but the key's open version.

        A key's rows are its current versions (without a batch), then changes by batch and start.  Changes that start
        on or before the version current at the beginning of their batch are stale; the others apply unless
        equal to the version before them.
        """
        latest, own_batch, stale_until, schema = None, None, None, None
        for table in tables:
            schema, done = table.schema, []
            for row in map(list, zip(*(column.to_pylist() for column in table.columns))):
                if latest is None or row[key] != latest[key]:
                    if latest is not None:
                        done.append(latest)
                    latest, own_batch, stale_until = row, row[batch], None
                elif row[batch] is None:
                    earlier, latest = sorted((latest, row), key=lambda r: r[start])
                    done.append(earlier)
                    continue
                else:
                    if row[batch] != own_batch:
                        own_batch, stale_until = row[batch], latest[start]
                    if (stale_until is not None and row[start] <= stale_until) or same(row, latest):
                        continue
                    latest[end], latest[is_current] = row[start] - datetime.timedelta(1), False
                    done.append(latest)
                    latest = row
                if row[batch] is not None:
                    row[end], row[is_current] = open_end, True
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*done) if done else [()] * len(names), schema)], names)
        if latest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(latest, schema)], names)

    return fold


def replay_batches(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge each ``batch_id`` alone, in ascending order, into the history left by the previous.

    The batches of one key depend on each other, but keys are independent, so
    the replay is one key-partitioned pass instead of one merge job per batch:
    changes are reduced to one per (key, batch, start) before the shuffle;
    current rows of keys without changes pass through untouched; the touched rows, clustered by key and
    sorted by batch and start, are folded in one streaming pass per partition, which holds one version at a time.
    """
    winners = _tie_winners(changes.select(KEY, *ATTRIBUTES, START, BATCH), [KEY, BATCH, START]).drop(_TIE)
    incoming = winners.select(
        KEY, *ATTRIBUTES, START, F.lit(None).cast("date").alias(END), F.lit(None).cast("boolean").alias(CURRENT), BATCH
    )
    order = [F.col(BATCH).asc_nulls_first(), F.col(START).asc()]
    touched_current, untouched = split_current(history, changes)
    # Every key here has changes: cluster by key and sort for the fold.
    existing = touched_current.select(*HISTORY_COLUMNS, F.lit(None).cast("long").alias(BATCH))
    clustered = existing.unionByName(incoming).select(*_REPLAYED).repartition(KEY).sortWithinPartitions(F.col(KEY), *order)
    folded = clustered.mapInArrow(_replay_fold(), clustered.schema).select(*HISTORY_COLUMNS)
    expired = history.filter(~F.col(CURRENT)).select(*HISTORY_COLUMNS)
    return expired.unionByName(untouched.select(*HISTORY_COLUMNS)).unionByName(folded)
