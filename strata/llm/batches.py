"""Handing Arrow batches with long texts back to Spark in small pieces."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

# Rows of one Arrow batch that is handed back to Spark.
BATCH_ROWS = 1_000


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``BATCH_ROWS`` at most, so that what is made of them stays small in memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(at, BATCH_ROWS)
