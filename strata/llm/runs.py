"""Reading rows that Spark has brought together and sorted, one run of equal keys after another."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from strata.session import materialize


def whole_runs(batches: Iterator[pa.RecordBatch], key: str, limit: int) -> Iterator[tuple[pa.Table, bool]]:
    """Tables of whole runs of equal ``key``, from batches that are sorted by it.

    A run of more than ``limit`` rows isn't held in memory: it comes in pieces
    of about ``limit`` rows or fewer, each in a table of its own and marked
    True.  Keys aren't null.
    """
    held: list[pa.RecordBatch] = []  # the start of the run that goes on
    running, size, cut = None, 0, False
    for batch in (b for b in batches if b.num_rows):
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if keys[0] != running:
            if held:
                yield pa.Table.from_batches(held), cut
            held, size, cut = [], 0, False
        start = int(np.searchsorted(keys, keys[-1]))
        if start:
            end = int(np.searchsorted(keys, keys[0], "right")) if cut else 0
            if end:
                yield pa.Table.from_batches([*held, batch.slice(0, end)]), True
                held = []
            if end < start:
                yield pa.Table.from_batches([*held, batch.slice(end, start - end)]), False
            held, size, cut = [], 0, False
        held.append(batch.slice(start))
        running, size = keys[-1], size + batch.num_rows - start
        if size > limit:
            yield pa.Table.from_batches(held), True
            held, size, cut = [], 0, True
    if held:
        yield pa.Table.from_batches(held), cut


def within_keys(index: DataFrame, compare: Callable[[pa.Table], pa.RecordBatch], schema: str, block_rows: int) -> DataFrame:
    """What ``compare`` makes of the rows of each key, with every two rows of a key compared.

    ``index`` has a long ``key`` without nulls and other columns.  ``compare`` gets tables sorted by key, with
    whole runs, and returns rows of ``schema``.  A key with more than ``block_rows`` rows is dealt
    to blocks of about half as many, and each two blocks are compared as a key of their own:
    no task holds more than about ``block_rows`` rows of one key.  ``side`` tells the rows of two such
    blocks apart (1 and 2); it is 0 where a key or block is compared with itself.
    """
    types = [(f.name, to_arrow_type(f.dataType)) for f in StructType.fromDDL(schema)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cut in whole_runs(batches, "key", block_rows):
            if cut:
                found = {name: pa.nulls(1, kind) for name, kind in types}
                large = [table.column("key")[0].as_py()], [table.num_rows]
            else:
                made = compare(table)
                found = {name: made.column(name) for name, _ in types}
                large = (pa.nulls(made.num_rows, pa.int64()),) * 2
            yield pa.RecordBatch.from_pydict(found | {"large": pa.array(large[0], pa.int64()), "size": pa.array(large[1], pa.int64())})

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_runs(batches, "key", 1 << 62):
            yield compare(table)

    together = index.repartition("key").sortWithinPartitions("key").withColumn("side", F.lit(0))
    found = materialize(together.mapInArrow(run, f"{schema}, large long, size long"))

    large = found.where("large IS NOT NULL").groupBy("large").agg(F.ceil(2 * F.sum("size") / block_rows).alias("blocks"))
    others = [c for c in index.columns if c != "key"]
    dealt = index.join(large, F.col("key") == F.col("large")).withColumn("block", F.pmod(F.xxhash64(*others), F.col("blocks")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pair = F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("key")
    side = F.expr("CASE WHEN block = other THEN 0 WHEN block < other THEN 1 ELSE 2 END").alias("side")
    late = dealt.select(pair, *others, side).repartition("key").sortWithinPartitions("key").mapInArrow(rest, schema)
    return found.where("large IS NULL").drop("large", "size").union(late)
