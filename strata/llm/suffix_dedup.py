"""Finding long passages that documents share, with a sparse array of their suffixes.

A suffix is a text from one of its words on.  Every window of 50 words chooses a suffix at a
minimiser position in its first half, which equal windows choose alike: one in about 13 words.
Suffixes that begin alike are sorted, and neighbours are compared: the words that they share to the
right and to the left are a passage.  A neighbour shares the most words to the right, but another
suffix may share more to the left; where that is possible, the windows themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from strata.llm.runs import whole_runs
from strata.llm.windows import Words, minimisers, word_hashes
from strata.session import materialize

# Words from which a shared passage counts.
PASSAGE_WORDS = 50
GRAM_WORDS = 5
# Suffixes with one beginning that a task holds; the windows of more frequent ones are counted by Spark.
HELD_SUFFIXES = 50_000


def _lists(values: list[np.ndarray], kind: type) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, kind), *values])))


def _beginnings(rows: DataFrame, passage: int) -> DataFrame:
    """For every text the suffixes that its windows choose.

    ``keys`` are hashes of their first words, ``firsts`` the starts of the first windows that choose them,
    ``befores`` the words from there to the suffix, and ``counts`` the number of windows, which follow each other.
    """
    begin = passage // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_hashes()
        for batch in batches:
            keys, firsts, befores, counts = [], [], [], []
            for text in batch.column("text"):
                words = Words(text.as_py())
                count = len(words.words) - passage + 1
                first = kept = np.empty(0, np.int64)
                if count > 0:
                    chosen = minimisers(words.grams(GRAM_WORDS, known), passage - begin + 1)[:count]
                    first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
                    kept = chosen[first]
                spans = zip(words.starts[kept].tolist(), words.ends[kept + begin - 1].tolist())
                keys.append(np.array([xxhash.xxh64_intdigest(words.joined[a:b]) >> 1 for a, b in spans], np.int64))
                firsts.append(first.astype(np.int32))
                befores.append((kept - first).astype(np.int32))
                counts.append(np.diff(np.r_[first, count]).astype(np.int32))
            columns = [_lists(keys, np.int64), *(_lists(c, np.int32) for c in (firsts, befores, counts))]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *columns], ["doc", "keys", "firsts", "befores", "counts"])

    return rows.select("doc", "text").mapInArrow(run, "doc long, keys array<long>, firsts array<int>, befores array<int>, counts array<int>")


def _suffixes(texts: DataFrame, passage: int) -> DataFrame:
    """The suffixes in ``runs``: ``place``, and the words to their ``right`` and, nearest first, to their ``left`` that their windows cover.

    Words are four bytes of their hashes.
    """
    schema = StructType([texts.schema["id"]]).add("key", "long").add("place", "integer").add("right", "binary").add("left", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_hashes()
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                runs = batch.column("runs")
                keys, firsts, befores, counts = runs.flatten().flatten()
                first, before, count = (c.to_numpy() for c in (firsts, befores, counts))
                place = first + before
                bounds = np.cumsum([0, *runs.value_lengths().to_pylist()])
                right, left = [], []
                for row, text in enumerate(batch.column("text")):
                    words = (text.as_py() or "").encode().split()
                    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words)).astype(np.uint32)
                    ahead, back = hashes.tobytes(), hashes[::-1].tobytes()
                    own = slice(bounds[row], bounds[row + 1])
                    ends = first[own] + count[own] - 1 + passage
                    right += [ahead[4 * a : 4 * b] for a, b in zip(place[own].tolist(), ends.tolist())]
                    left += [back[4 * a : 4 * b] for a, b in zip((len(words) - place[own]).tolist(), (len(words) - first[own]).tolist())]
                ids = batch.column("id").take(pa.array(np.repeat(np.arange(batch.num_rows), np.diff(bounds))))
                yield pa.RecordBatch.from_arrays([ids, keys, pa.array(place, pa.int32()), pa.array(right, pa.binary()), pa.array(left, pa.binary())], schema.names)

    return texts.mapInArrow(run, schema)


def _matrix(packed: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Packed words as rows of ``width``, filled up with zeros, and how many each has."""
    sizes = pc.binary_length(packed).to_numpy() // 4
    words = np.zeros((len(sizes), width), np.uint32)
    words[np.arange(width) < sizes[:, None]] = np.frombuffer(b"".join(packed.to_pylist()), np.uint32)
    return words, sizes


def _alike(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many words each row and the next one begin with alike."""
    differ = np.c_[words[1:] != words[:-1], np.ones(max(len(words) - 1, 0), bool)]
    return np.minimum(differ.argmax(1), np.minimum(sizes[1:], sizes[:-1]))


def _running(words: np.ndarray) -> np.ndarray:
    """A hash of the first 0, 1, 2, ... words of each row."""
    hashes = np.zeros((len(words), words.shape[1] + 1), np.uint64)
    for k in range(words.shape[1]):
        mixed = (hashes[:, k] ^ (words[:, k] + np.uint64(k + 1 << 32))) * np.uint64(0x9E3779B97F4A7C15)
        hashes[:, k + 1] = mixed ^ (mixed >> np.uint64(29))
    return hashes


def _compare(table: pa.Table, passage: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Shared passages of sorted suffixes: row, start, end and the row of another document that has it."""
    keys, place = table.column("key").to_numpy(), table.column("place").to_numpy()
    rank = pc.rank(table.column("id"), tiebreaker="dense").to_numpy().astype(np.int64)
    (right, rights), (left, lefts) = _matrix(table.column("right"), passage), _matrix(table.column("left"), passage)
    same = keys[1:] == keys[:-1]
    ahead, back = np.where(same, _alike(right, rights), 0), np.where(same, _alike(left, lefts), 0)
    found = (ahead + back >= passage) & (rank[1:] != rank[:-1])

    # A window reaches ``o`` words to the left of its suffix and ``passage - o`` to the right.  Neighbours
    # settle a suffix if one of them has all windows that the words to the right allow.
    before, after = np.r_[0, ahead], np.r_[ahead, 0]
    most = np.maximum(before, after)
    full = np.r_[False, found & (back == lefts[1:])] & (before == most) | np.r_[found & (back == lefts[:-1]), False] & (after == most)
    open_keys = np.unique(keys[(most + lefts >= passage) & ~full])
    by_window = np.isin(keys, open_keys)

    pairs = np.flatnonzero(found & ~by_window[1:])
    for own, other in ((pairs, pairs + 1), (pairs + 1, pairs)):
        yield own, place[own] - back[pairs], place[own] + ahead[pairs], other

    rows = np.flatnonzero(by_window)
    to_left, to_right = _running(left[rows]), _running(right[rows])
    reach = np.arange(passage + 1)
    which, offset = np.nonzero((reach <= lefts[rows, None]) & (passage - reach <= rights[rows, None]))
    hashes = (to_left[which, offset] * np.uint64(0xC2B2AE3D27D4EB4F)) ^ to_right[which, passage - offset] ^ keys[rows[which]].view(np.uint64)
    order = np.lexsort((rank[rows[which]], hashes))
    if len(order):
        which, offset, hashes = which[order], offset[order], hashes[order]
        starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
        sizes = np.diff(np.r_[starts, len(hashes)])
        lowest, highest = np.repeat(rows[which[starts]], sizes), np.repeat(rows[which[starts + sizes - 1]], sizes)
        own = rows[which]
        other = np.where(rank[own] == rank[lowest], highest, lowest)
        shared = rank[lowest] != rank[highest]
        start = place[own] - offset
        yield own[shared], start[shared], start[shared] + passage, other[shared]


def _by_neighbours(texts: DataFrame, passage: int) -> DataFrame:
    """Passages around suffixes whose beginning isn't too frequent for one task."""
    schema = StructType([texts.schema["id"]]).add("start", "integer").add("end", "integer").add("other", texts.schema["id"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_runs(batches, "key", 1 << 62):
            ids = table.column("id").combine_chunks()
            for own, start, end, other in _compare(table, passage):
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(own)), pa.array(start, pa.int32()), pa.array(end, pa.int32()), ids.take(pa.array(other))], schema.names)

    return _suffixes(texts, passage).repartition("key").sortWithinPartitions("key", "right", "left", "id").mapInArrow(run, schema)


def _by_windows(texts: DataFrame, passage: int) -> DataFrame:
    """Passages around suffixes with very frequent beginnings: windows are counted before they meet."""
    schema = StructType([texts.schema["id"]]).add("first", "integer").add("hashes", ArrayType(LongType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words = Words(batch.column("text")[row].as_py())
                runs = batch.column("runs")[row].as_py()
                hashes = []
                for r in runs:
                    a, b = r["first"], r["first"] + r["count"]
                    spans = zip(words.starts[a:b].tolist(), words.ends[a + passage - 1 : b + passage - 1].tolist())
                    hashes.append(np.array([xxhash.xxh64_intdigest(words.joined[a:b]) for a, b in spans], np.uint64).view(np.int64))
                own = batch.column("id").take(pa.array(np.full(len(runs), row)))
                yield pa.RecordBatch.from_arrays([own, pa.array([r["first"] for r in runs], pa.int32()), _lists(hashes, np.int64)], schema.names)

    windows = texts.mapInArrow(run, schema).select("id", "first", F.posexplode("hashes").alias("step", "window"))
    windows = windows.select("id", (F.col("first") + F.col("step")).alias("start"), "window")
    owners = windows.groupBy("window").agg(F.min("id").alias("lowest"), F.max("id").alias("highest")).where("lowest < highest").select(F.bitwise_not("window").alias("inverted"), "lowest", "highest")
    other = F.when(F.col("id") == F.col("lowest"), F.col("highest")).otherwise(F.col("lowest"))
    return windows.withColumn("inverted", F.bitwise_not("window")).join(owners, "inverted").select("id", "start", (F.col("start") + passage).alias("end"), other.alias("other"))


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", passage: int = PASSAGE_WORDS, held: int = HELD_SUFFIXES) -> DataFrame:
    """Passages of at least ``passage`` words that a document shares with others.

    Returns ``id``, ``start`` and ``end`` (words, end exclusive) and ``other``, another document that
    has part of it.  Overlapping passages are one.  Documents that share nothing have no row.
    Texts that repeat an id are one document to each other; documents without an id have
    neither row nor part in this.

    Every window that two documents share is found, however many share it.  Beginnings of suffixes
    are told apart by 63-bit hashes, and the words around them by 32 bits each.  Of a beginning that more
    than ``held`` suffixes have, no task holds all suffixes.
    """
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.xxhash64(id_col, F.xxhash64(text_col)).alias("doc"), F.col(text_col).alias("text"))
    # Counts are summed before they meet.  They are joined by the inverted key, so that both sides are
    # dealt out for the join alone: only then can Spark split a frequent key among tasks.
    found = materialize(_beginnings(rows, passage)).select("doc", F.inline(F.arrays_zip("keys", "firsts", "befores", "counts"))).toDF("doc", "key", "first", "before", "count")
    common = found.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select(F.bitwise_not("key").alias("inverted"), (F.col("n") > held).alias("frequent"))
    run = F.struct("key", "first", "before", "count")
    runs = found.withColumn("inverted", F.bitwise_not("key")).join(common, "inverted").groupBy(F.col("doc").alias("of")).agg(
        F.collect_set(F.when(~F.col("frequent"), run)).alias("rare"), F.collect_set(F.when(F.col("frequent"), run)).alias("frequent")
    )
    texts = rows.join(runs, F.col("doc") == F.col("of"))
    rare, frequent = (texts.where(F.size(c) > 0).select("id", "text", F.col(c).alias("runs")) for c in ("rare", "frequent"))
    found = _by_neighbours(rare, passage).union(_by_windows(frequent, passage))

    in_order = Window.partitionBy("id").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = found.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    numbered = starts.withColumn("number", F.sum("new").over(in_order))
    return numbered.groupBy("id", "number").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("other").alias("other")).drop("number")
