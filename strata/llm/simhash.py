"""Near-duplicate documents by SimHash fingerprints and deletion variants.

A fingerprint has 64 bits, each set if most of the document's word shingles
have it set in their hash.  Documents are linked when their fingerprints
differ in few bits.  The fingerprint is cut into just so many segments that two
linked ones must agree in one segment up to a single bit; each segment is
indexed once for every bit, with that bit deleted, and fingerprints that share
an index key are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.runs import within_keys
from strata.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Fingerprints of one index key that a task compares at once; more are dealt to several tasks.
BLOCK_ROWS = 16_384
# Up to so many, all pairs are compared directly.
_FEW = 16
# Shingles whose bits are counted at once.
_HASHES = 65_536


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text, as a signed 64-bit integer.

    Words are runs of anything but ASCII white space, with A-Z in lower case;
    a shingle that occurs twice counts twice.  A text with fewer words than a
    shingle is one shingle; one without words has the fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    total = len(words) - width + 1
    for at in range(0, total, _HASHES):
        to = min(at + _HASHES, total)
        spans = zip(starts[at:to].tolist(), ends[at + width - 1 : to + width - 1].tolist())
        hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, to - at)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id``, ``digest`` (a hash that tells texts apart under one id) and ``fingerprint`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("digest"), pa.array(found)], ["id", "digest", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, rows.drop("text").schema.add("fingerprint", "long"))


def segments(max_distance: int) -> list[tuple[int, int]]:
    """(start, width) of the fewest segments of which one has at most one of the differing bits."""
    count = max(2, max_distance // 2 + 1)
    bounds = [round(64 * k / count) for k in range(count + 1)]
    return [(a, b - a) for a, b in zip(bounds, bounds[1:])]


def _variant(max_distance: int) -> Column:
    """Index key of a ``value`` for a ``deleted`` bit: that bit's number, and its segment without it."""
    cases = " ".join(
        f"WHEN deleted < {start + width} THEN shiftrightunsigned(value, {start}) & {(1 << width) - 1}L & ~shiftleft(1L, deleted - {start})"
        for start, width in segments(max_distance)
    )
    return F.expr(f"shiftleft(CAST(deleted AS LONG), 56) | CASE {cases} END")


def _distances(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    """In how many bits fingerprints differ, the sign among them: numpy counts the bits of a signed number's absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _spanning(values: np.ndarray, max_distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect whatever links of the given fingerprints connect, fewer than there are values."""
    left = np.arange(len(values))
    while len(left):
        frontier = [left[0]]
        left = left[1:]
        while frontier and len(left):
            at = frontier.pop()
            near = _distances(values[left], values[at]) <= max_distance
            if near.any():
                found = left[near]
                left = left[~near]
                frontier += found.tolist()
                yield from ((int(at), int(x)) for x in found)


def _links_in_runs(keys: np.ndarray, values: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal keys that connect all that is linked there."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    rank = np.arange(len(keys)) - np.repeat(starts, sizes)
    size = np.repeat(sizes, sizes)
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for step in range(1, _FEW):
        at = np.flatnonzero((size <= _FEW) & (rank + step < size))
        at = at[_distances(values[at], values[at + step]) <= max_distance]
        left.append(values[at])
        right.append(values[at + step])
    for start, count in zip(starts[sizes > _FEW], sizes[sizes > _FEW]):
        own = values[start : start + count]
        pairs = np.array([*_spanning(own, max_distance)], np.int64).reshape(-1, 2)
        left.append(own[pairs[:, 0]])
        right.append(own[pairs[:, 1]])
    return np.concatenate(left), np.concatenate(right)


def links(distinct: DataFrame, max_distance: int = MAX_DISTANCE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``a``, ``b`` between distinct ``fingerprint`` values that connect all within the distance.

    Not every close pair becomes a row: within an index key, links that
    connect the same fingerprints do.
    """

    def compare(table: pa.Table) -> pa.RecordBatch:
        found = _links_in_runs(table.column("key").to_numpy(), table.column("value").to_numpy(), max_distance)
        return pa.RecordBatch.from_arrays([*map(pa.array, found)], ["a", "b"])

    index = distinct.select(F.col("fingerprint").alias("value"), F.explode(F.sequence(F.lit(0), F.lit(63))).alias("deleted"))
    index = index.select(_variant(max_distance).alias("key"), "value")
    return within_keys(index, compare, "a long, b long", block_rows)


def groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Near-duplicate groups: a row for each document, with its group's smallest id.

    Returns ``id``, ``digest``, ``fingerprint`` and ``component``.  A group
    holds all documents that chains of linked fingerprints reach.  Null and
    empty texts have the fingerprint 0 and are linked like any other.  Null ids
    are passed over when the smallest is taken; a group of nothing else has a
    null component.  Repeated rows stay repeated.
    """
    rows = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min("id").alias("lowest")))
    roots = components(links(distinct, max_distance)).withColumnRenamed("node", "fingerprint")
    named = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("component", "fingerprint")).drop("component")
    lowest = named.groupBy("root").agg(F.min("lowest").alias("component"))
    return rows.join(named.join(lowest, "root").select("fingerprint", "component"), "fingerprint").select("id", "digest", "fingerprint", "component")


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents without near-duplicates: one of each group stays, with all its columns.

    That is the one with the smallest id.  Of rows that share this id, the one
    with the smallest hash of its text stays, and of copies of it only one.
    """
    found = groups(docs, id_col, text_col, shingle_words, max_distance)
    # Documents without an id are groups' last choice.
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "digest"))
    # A group is told by its smallest id, or without one by its fingerprint.
    group = F.when(F.col("component").isNull(), F.col("fingerprint"))
    kept = found.groupBy("component", group.alias("unnamed")).agg(first.alias("kept")).select("kept.id", "kept.digest")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("own_id"), F.xxhash64(text_col).alias("own_digest"))
    rows = rows.join(kept, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_digest") == F.col("digest")))
    copies = Window.partitionBy("own_id", "own_digest").orderBy("own_digest")
    return rows.withColumn("copy", F.row_number().over(copies)).where("copy = 1").select("row.*")
