"""Near-duplicate embeddings by Euclidean hashing and exact cosines.

Vectors of length 1 with a large cosine are close.  Several random directions cut
the space into slabs, and the slabs that a vector lies in make its bucket; close
vectors mostly share it, and with many such tables nearly surely one.  Vectors
that share a bucket are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from strata.llm.components import components
from strata.llm.runs import within_keys
from strata.llm.vectors import by_length, cosines, is_usable, matrix, unit
from strata.session import materialize

MIN_COSINE = 0.98
# With these, two vectors at the least cosine miss each other in all tables once in 10,000 times.
TABLES, DIRECTIONS, WIDTH = 24, 8, 1.2
BLOCK_ROWS = 8_192
_SLICE = 512
_DOUBTFUL = 16_384


def _buckets(vectors: np.ndarray, seed: int = 0) -> np.ndarray:
    """The number of each vector's (row) bucket in each table (column)."""
    random = np.random.default_rng(seed)
    directions = random.standard_normal((vectors.shape[1], TABLES * DIRECTIONS))
    slabs = np.floor((unit(vectors) @ directions + random.uniform(0, WIDTH, TABLES * DIRECTIONS)) / WIDTH).astype(np.int16)
    found = np.empty((len(vectors), TABLES), np.int32)
    for table in range(TABLES):
        own = np.ascontiguousarray(slabs[:, table * DIRECTIONS : (table + 1) * DIRECTIONS])
        found[:, table] = [xxhash.xxh32_intdigest(row, table) >> 1 for row in own]
    return found


def _are_close(directions: np.ndarray, vectors: np.ndarray, at: int, to: int, end: int, min_cosine: float) -> np.ndarray:
    """Which of the rows from ``at`` to ``to`` are close to which of those from ``at`` to ``end``."""
    products = directions[at:to] @ directions[at:end].T
    close = products >= min_cosine
    # Rounding can only matter next to the limit: the cosine itself decides there.
    left, right = np.nonzero(np.abs(products - min_cosine) < 1e-9)
    for k in range(0, len(left), _DOUBTFUL):
        a, b = left[k : k + _DOUBTFUL], right[k : k + _DOUBTFUL]
        close[a, b] = cosines(vectors[at + a], vectors[at + b]) >= min_cosine
    return close


def _joining(close: np.ndarray, at: int, roots: np.ndarray) -> Iterator[tuple[int, int]]:
    """Those links that join what earlier ones haven't.

    The rows of ``close`` begin at ``at`` in ``roots``, which names one member of each row's group and is updated.
    """
    for row in np.flatnonzero(close.any(1)):
        own = roots[at + row]
        others = roots[at:][close[row]]
        others = np.unique(others[others != own])
        if len(others):
            yield from ((own, other) for other in others)
            roots[np.isin(roots, others)] = own


def _links(table: pa.Table, min_cosine: float) -> pa.RecordBatch:
    """How many links each row has within its key, and links that connect the same rows as all of them.

    A pair counts in the first of the tables in which it shares a bucket, and nowhere else.  Pairs are
    looked at in slices and never listed, as close vectors can have a great many.
    """
    keys, groups, places, nodes, copies, tables, sides = (table.column(c).to_numpy() for c in ("key", "group", "place", "node", "copies", "table", "side"))
    vectors, buckets = matrix(table.column("vector")), table.column("buckets").combine_chunks().flatten().to_numpy().reshape(-1, TABLES)
    directions = unit(vectors)
    others, roots, joined = np.zeros(len(keys), np.int64), np.arange(len(keys)), []
    ends = np.searchsorted(keys, keys, "right")
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    for start in starts[ends[starts] - starts > 1]:
        end = ends[start]
        for at in range(start, end, _SLICE):
            to = min(at + _SLICE, end)
            close = np.triu(_are_close(directions, vectors, at, to, end, min_cosine), 1)
            if not close.any():
                continue
            differ = lambda values: values[at:to, None] != values[None, at:end]
            close &= ~differ(groups) & ~differ(tables) & differ(nodes)
            # Of two blocks that meet, each has been compared with itself elsewhere.
            close &= differ(sides) | (sides[at:to, None] == 0)
            for earlier in range(tables[start]):
                close &= differ(buckets[:, earlier])
            others[at:to] += close @ copies[at:end]
            others[at:end] += copies[at:to] @ close
            joined += _joining(close, at - start, roots[start:end])
    linked = np.flatnonzero(others)
    a, b = np.array(joined, np.int64).reshape(-1, 2).T
    columns = {
        "place": pa.array(np.r_[places[linked], np.zeros(len(a), np.int64)], mask=np.r_[np.zeros(len(linked), bool), np.ones(len(a), bool)]),
        "others": pa.array(np.r_[others[linked], np.zeros(len(a), np.int64)]),
        "a": pa.array(np.r_[nodes[linked], nodes[a]]),
        "b": pa.array(np.r_[nodes[linked], nodes[b]]),
    }
    return pa.RecordBatch.from_pydict(columns)


def groups(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", min_cosine: float = MIN_COSINE) -> DataFrame:
    """``id``, ``n_links`` and ``component`` of every row.

    Rows with the same label whose vectors have at least the least cosine are
    linked; ``component`` is the smallest id that links reach.  Rows without a label
    or a usable vector have no links, and vectors of different lengths none with each other.
    Equal vectors of a label are compared once.  Ids are whole numbers; rows that repeat one stay as many
    as they are, and count as links of each other where their vectors do.
    """
    comparable = F.col(label_col).isNotNull() & is_usable(F.col(vector_col))
    named = rows.select(F.col(id_col).alias("id"), F.xxhash64(label_col, F.size(vector_col)).alias("group"), F.col(vector_col).alias("vector"), comparable.alias("comparable"))
    compared = named.where("comparable").drop("comparable")
    distinct = compared.groupBy("group", "vector").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    distinct = materialize(distinct.withColumn("place", F.monotonically_increasing_id()))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in by_length(b)):
            buckets = _buckets(matrix(batch.column("vector")))
            yield batch.append_column("buckets", pa.array([*buckets], pa.list_(pa.int32())))

    indexed = distinct.mapInArrow(index, StructType([*distinct.schema, StructField("buckets", ArrayType(IntegerType()))]))
    indexed = indexed.select("*", F.posexplode("buckets").alias("table", "bucket"))
    indexed = indexed.withColumn("key", F.xxhash64("group", "table", "bucket")).drop("bucket")

    def compare(table: pa.Table) -> pa.RecordBatch:
        return pa.concat_batches([_links(part, min_cosine) for part in by_length(table)])

    found = materialize(within_keys(indexed, compare, "place long, others long, a long, b long", BLOCK_ROWS))
    linked = found.where("place IS NOT NULL").groupBy("place").agg(F.sum("others").alias("others"))
    reached = components(found.where("place IS NULL").select("a", "b"))
    nodes = distinct.join(linked, "place", "left").join(reached, "node", "left")
    nodes = nodes.select("group", "vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component"))
    found = compared.join(nodes, ["group", "vector"]).select("id", "n_links", "component")
    alone = named.where("NOT comparable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    return found.unionAll(alone)
