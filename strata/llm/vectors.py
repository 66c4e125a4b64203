"""Embeddings that can be compared."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """Whether a vector has a direction: it isn't null or zero, and has no null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def by_length(table: pa.Table | pa.RecordBatch, column: str = "vector") -> Iterator[pa.Table | pa.RecordBatch]:
    """The rows in parts whose vectors have one length each: only those can be compared."""
    lengths = pc.list_value_length(table.column(column)).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        same = lengths == length
        yield table if same.all() else table.filter(pa.array(same))


def matrix(column: pa.ChunkedArray | pa.ListArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix, in double precision."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(lists), -1)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with that of ``b``; equal vectors give equal results."""
    return (a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))
