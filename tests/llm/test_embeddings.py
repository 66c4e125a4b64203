"""Nearest and near-duplicate embeddings, against exact comparison of all pairs."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import embedding_dedup, nearest
from strata.llm.vectors import cosines

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    random = np.random.default_rng(5)
    vectors = random.standard_normal((400, 24)).astype(np.float32)
    for k in range(60):  # chains of near copies
        vectors[100 + k] = vectors[99 + k if k % 10 else k] + 0.1 * random.standard_normal(24)
    vectors[200:240] = vectors[7]
    found = [(k, v.tolist(), k % 3 if k < 100 else 1) for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] * 24, [None, *[1.0] * 23], [1.0, 2.0]]
    found += [(400 + k, v, 1) for k, v in enumerate(odd)]
    return [*found, (450, vectors[7].tolist(), None), (451, (3 * vectors[7]).tolist(), 1)]


def exact(rows):
    usable = [r for r in rows if r[1] and len(r[1]) == 24 and None not in r[1] and np.isfinite(r[1]).all() and np.any(r[1])]
    matrix = np.array([r[1] for r in usable], float)
    return usable, np.array([cosines(np.broadcast_to(v, matrix.shape), matrix) for v in matrix])


def test_nearest_embeddings(spark, rows):
    usable, cosine = exact(rows)
    table = spark.createDataFrame(rows, SCHEMA)
    found = nearest.search(table, table.where("vec_id % 5 = 0")).collect()
    hits = total = 0
    for k, (query, _, _) in enumerate(usable):
        if query % 5:
            continue
        best = sorted((-c, r[0]) for c, r in zip(cosine[k], usable) if r[0] != query)[:5]
        own = sorted((r["rank"], r["id"], r["score"]) for r in found if r["query"] == query)
        assert [rank for rank, _, _ in own] == [1, 2, 3, 4, 5]
        assert all(np.isclose(score, cosine[k][[u[0] for u in usable].index(i)]) for _, i, score in own)
        hits += len({i for _, i in best} & {i for _, i, _ in own})
        total += 5
    assert hits / total >= 0.9
    # All copies of a vector are equally near: the smallest ids win.
    assert [r["id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query"] == 230] == [7, 200, 201, 202, 203]


def test_fewer_candidates_than_asked_for(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [1.0, 0.1], 1), (2, [1.0, 0.2], 1)], SCHEMA)
    found = nearest.search(table, table.where("vec_id = 0")).collect()
    assert [(r["rank"], r["id"]) for r in found] == [(1, 1), (2, 2)]


@pytest.mark.parametrize("block_rows", [16, 8_192])
def test_near_duplicate_embeddings(spark, rows, block_rows, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block_rows)
    usable, cosine = exact(rows)
    ids = [r[0] for r in usable]
    labels = np.array([-1 if r[2] is None else r[2] for r in usable])
    close = (cosine >= 0.98) & (labels[:, None] == labels) & (labels >= 0)
    np.fill_diagonal(close, False)
    lowest = {r[0]: r[0] for r in rows}
    for _ in rows:
        for i, j in zip(*np.nonzero(close)):
            lowest[ids[i]] = min(lowest[ids[i]], lowest[ids[j]])
    links = dict(zip(ids, close.sum(1).tolist()))
    found = embedding_dedup.groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["id"], r["n_links"], r["component"]) for r in found) == [(r[0], links.get(r[0], 0), lowest[r[0]]) for r in rows]


def test_many_close_vectors_take_little_memory():
    """The pairs of a large group of close vectors are counted, not listed."""
    size = 3_000
    vectors = 1 + 0.01 * np.random.default_rng(3).standard_normal((size, 64)).astype(np.float32)
    ones, places = np.ones(size, np.int64), np.arange(size)
    buckets = pa.array([*np.zeros((size, embedding_dedup.TABLES), np.int32)], pa.list_(pa.int32()))
    columns = {"key": ones, "group": ones, "place": places, "node": places, "copies": ones, "table": 0 * ones, "side": 0 * ones}
    table = pa.table(columns | {"vector": pa.array([*vectors], pa.list_(pa.float32())), "buckets": buckets})
    tracemalloc.start()
    found = embedding_dedup._links(table, 0.98).to_pylist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [row["others"] for row in found if row["place"] is not None] == [size - 1] * size
    assert len({row["b"] for row in found if row["place"] is None}) == size - 1 == len(found) - size
    assert peak < 150_000_000


def test_few_rows_of_many_components(spark):
    """Buckets rarely meet then, but every query still gets all others, of its own length."""
    random = np.random.default_rng(1)
    rows = [(k, random.standard_normal(64).tolist(), 1) for k in range(6)] + [(10, [1.0, 0.0], 1), (11, [1.0, 0.5], 1), (12, [1.0, 0.0], 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = nearest.search(table, table).collect()
    others = {query: {r["id"] for r in found if r["query"] == query} for query, *_ in rows}
    assert others == {k: {*range(6)} - {k} for k in range(6)} | {k: {10, 11, 12} - {k} for k in (10, 11, 12)}


def test_recall_among_random_vectors(spark):
    vectors = np.random.default_rng(2).standard_normal((4_000, 64)).astype(np.float32)
    table = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(vectors)], SCHEMA)
    found = nearest.search(table, table.where("vec_id % 50 = 0")).collect()
    directions = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    best = np.argsort(-(directions[::50] @ directions.T), axis=1)[:, 1:6]
    hits = sum(r["id"] in best[r["query"] // 50] for r in found)
    assert len(found) == 5 * len(best) and hits >= 0.9 * len(found)


def test_repeated_rows_and_lengths_of_near_duplicates(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [1.0, 0.01], 1), (3, [1.0, 0.0, 0.0], 1), (4, [1.0, 0.0, 0.0], 1), (5, [1.0], 1), (6, None, 1), (6, None, 1)]
    found = sorted(tuple(r) for r in embedding_dedup.groups(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 1, 3), (4, 1, 3), (5, 0, 5), (6, 0, 6), (6, 0, 6)]


def test_no_embeddings(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert nearest.search(table, table).count() == embedding_dedup.groups(table).count() == 0
