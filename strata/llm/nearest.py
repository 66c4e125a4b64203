"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-random rotation (random signs and Hadamard transforms, three times)
turns each vector; the axis that it then lies nearest to, with its sign, is its
bucket.  A query looks into the buckets of the axes nearest to it, in several
tables, and what it finds there is ranked by exact cosines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.runs import whole_runs
from strata.llm.vectors import by_length, cosines, is_usable, matrix, unit
from strata.session import materialize

# Of 500 to 50,000 random vectors of 64 components these find 99% of the 5 nearest; random
# ones are the hardest, as their nearest are hardly nearer than the others.
TABLES, PROBES = 16, 8
# Rows and queries that meet in one task, at most in expectation.
BLOCK_ROWS, BLOCK_QUERIES = 200_000, 2_000


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """The table's rotation of each row, filled up with zeros to a power of two components."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    turned = np.zeros((len(vectors), size))
    turned[:, : vectors.shape[1]] = vectors
    random = np.random.default_rng(table)
    for _ in range(3):
        turned *= random.choice([-1.0, 1.0], size)
        half = 1
        while half < size:
            pairs = turned.reshape(len(turned), -1, 2, half)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(turned), size)
            half *= 2
        turned /= np.sqrt(size)
    return turned


def nearest_axes(turned: np.ndarray, count: int) -> np.ndarray:
    """The signed axes nearest to each row, nearest first: axis k as k, its opposite as k + size."""
    signed = np.concatenate([turned, -turned], axis=1)
    return np.argsort(-signed, axis=1, kind="stable")[:, :count]


def _closest(table: pa.Table, k: int) -> pa.RecordBatch:
    """For each query the k nearest rows of its key, ties to the smaller id."""
    keys, ids, asks = table.column("key").to_numpy(), table.column("id").to_numpy(), table.column("asks").to_numpy(zero_copy_only=False)
    vectors = matrix(table.column("vector"))
    directions = unit(vectors)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    queries, rows, scores = [], [], []
    for start, end in zip(starts, np.r_[starts[1:], len(keys)]):
        asking = start + np.flatnonzero(asks[start:end])
        asked = start + np.flatnonzero(~asks[start:end])
        if not len(asking) or not len(asked):
            continue
        for at in range(0, len(asking), 64):
            own = asking[at : at + 64]
            near = directions[own] @ directions[asked].T
            near[ids[own][:, None] == ids[asked][None, :]] = -2
            least = np.partition(near, -k, axis=1)[:, -k] if len(asked) > k else np.full(len(own), -1.5)
            # Rounding must not part equal vectors: all that may be among the k are computed alike.
            query, row = np.nonzero(near >= np.maximum(least - 1e-9, -1.5)[:, None])
            queries.append(own[query])
            rows.append(asked[row])
            scores.append(cosines(vectors[own[query]], vectors[asked[row]]))
    query, row = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (queries, rows))
    score = np.concatenate(scores) if scores else np.empty(0)
    order = np.lexsort((ids[row], -score, query))
    query, row, score = query[order], row[order], score[order]
    first = np.searchsorted(query, query)
    best = np.arange(len(query)) - first < k
    return pa.RecordBatch.from_arrays([pa.array(ids[query[best]]), pa.array(ids[row[best]]), pa.array(score[best])], ["query", "id", "score"])


def search(rows: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows nearest to each query by cosine: ``query``, ``rank`` (from 1), ``id`` and ``score``.

    Both tables have whole-numbered ids and vectors; a row with a query's own id
    isn't its neighbour.  Unusable vectors take no part, and vectors of different lengths aren't compared.
    Most, not all, of the true nearest are found, but always ``k`` or, if there are fewer rows, all.
    Ties go to the smaller id.  Of equal vectors only the k + 1 smallest ids can be
    among a query's k nearest, so that only they are indexed.
    """
    vectors = lambda table: table.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(is_usable(F.col("vector")))
    copies = Window.partitionBy("vector").orderBy("id")
    indexed = materialize(vectors(rows).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"))
    asked = materialize(vectors(queries))
    found = materialize(_met(indexed, asked, k, TABLES))
    # Where few rows share buckets with a query, it is compared with all.
    enough = found.groupBy("query").count().where(F.col("count") >= k).select(F.col("query").alias("id"))
    short = materialize(asked.join(enough, "id", "left_anti"))
    if not short.isEmpty():
        found = found.unionAll(_met(indexed, short, k, 0)).distinct()
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query", "rank", "id", "score")


def _met(indexed: DataFrame, asked: DataFrame, k: int, tables: int) -> DataFrame:
    """The nearest of the rows that share a bucket with each query; without tables all rows do."""
    row_blocks = 1 + indexed.count() // BLOCK_ROWS
    query_blocks = 1 + asked.count() // BLOCK_QUERIES

    def buckets(vectors: np.ndarray, table: int, axes: int) -> np.ndarray:
        if not tables:
            return np.zeros((len(vectors), 1), np.int64)
        turned = rotate(vectors, table)
        return nearest_axes(turned, min(axes, 2 * turned.shape[1])) + table * 2 * turned.shape[1]

    def deal(asks: bool):
        own, others, axes = (query_blocks, row_blocks, PROBES) if asks else (row_blocks, query_blocks, 1)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (part for b in batches for part in by_length(b)):
                block = batch.column("id").to_numpy() * 0x9E3779B1 % (1 << 32) * own >> 32
                vectors = matrix(batch.column("vector"))
                span = tables * 2 * (1 << max(0, vectors.shape[1] - 1).bit_length()) or 1
                for table in range(tables or 1):
                    for bucket in buckets(vectors, table, axes).T:
                        for other in range(others):
                            pair = block * row_blocks + other if asks else other * row_blocks + block
                            yield batch.append_column("asks", pa.array(np.full(len(pair), asks))).append_column("key", pa.array(pair * span + bucket))

        return run

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_runs(batches, "key", 1 << 62):
            for part in by_length(table):
                yield _closest(part, k)

    schema = f"id long, vector {indexed.schema['vector'].dataType.simpleString()}, asks boolean, key long"
    met = indexed.mapInArrow(deal(False), schema).unionAll(asked.mapInArrow(deal(True), schema))
    return met.repartition("key").sortWithinPartitions("key").mapInArrow(rank, "query long, id long, score double").distinct()
