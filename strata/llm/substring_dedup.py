"""Removing passages that occur earlier in the corpus, by super-k-mers.

A window is a fixed number of consecutive words.  Consecutive windows mostly have
the same minimiser, the smallest hash of a few words among them, and then travel
together, as one string, to the bucket of that minimiser.  Equal windows have
equal minimisers, so that they meet there; a bucket's rows come in the order of the
corpus, and every window that was there before is a repeat.  Minimisers are counted
first, so that only windows whose minimiser occurs elsewhere too need to travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from strata.llm.runs import whole_runs
from strata.llm.windows import Words, minimisers, word_hashes

WINDOW_WORDS = 20
GRAM_WORDS = 4
# Rows of one minimiser that a task holds while it looks for recurring ones.
HELD_PLACES = 100_000
# Strings that a task remembers, so as not to send later copies of them.
REMEMBERED = 100_000
# Windows of one bucket that a task holds; further ones are dealt out anew, by their own content.
HELD_WINDOWS = 300_000


def _recurring(rows: DataFrame, window: int) -> DataFrame:
    """Consecutive windows with one minimiser, if it occurs elsewhere too: ``key``, and the ``windows`` from ``start`` on of ``doc``."""
    names = ["doc", "key", "start", "windows", "sure"]

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What recurs within a batch is sure; one row without windows tells others of it."""
        known = word_hashes()
        for batch in batches:
            docs, keys, starts, counts = [], [], [], []
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text")):
                words = Words(text.as_py())
                if len(words.words) < window:
                    continue
                grams = words.grams(GRAM_WORDS, known)
                chosen = minimisers(grams, window - GRAM_WORDS + 1)
                start = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
                docs.append(np.full(len(start), doc))
                keys.append(grams[chosen[start]].view(np.int64))
                starts.append(start)
                counts.append(np.diff(np.r_[start, len(chosen)]))
            if docs:
                docs, keys, starts, counts = map(np.concatenate, (docs, keys, starts, counts))
                distinct, which, times = np.unique(keys, return_inverse=True, return_counts=True)
                told = distinct[times > 1]
                none = np.zeros(len(told), np.int64)
                columns = [np.r_[docs, none], np.r_[keys, told], np.r_[starts, none].astype(np.int32), np.r_[counts, none].astype(np.int32), np.r_[times[which] > 1, none.astype(bool)]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    def recurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cut in whole_runs(batches, "key", HELD_PLACES):
            keys, counts = table.column("key").to_numpy(), table.column("windows").to_numpy()
            same = keys[1:] == keys[:-1]
            kept = np.r_[False, same] | np.r_[same, False] | table.column("sure").to_numpy() | cut
            yield from table.select(names[:-1]).filter(pa.array(kept & (counts > 0))).to_batches()

    found = rows.select("doc", "text").mapInArrow(places, "doc long, key long, start int, windows int, sure boolean")
    found = found.repartition(F.when(F.col("sure"), F.col("doc")).otherwise(F.col("key"))).sortWithinPartitions("key")
    return found.mapInArrow(recurring, "doc long, key long, start int, windows int")


def _super_windows(rows: DataFrame, window: int) -> DataFrame:
    """The recurring windows as ``packed`` words, one string for consecutive ones with one minimiser.

    ``packed`` is null if the same task has sent the same words for an earlier place.
    """
    runs = _recurring(rows, window).groupBy("doc").agg(F.collect_set(F.struct("key", "start", "windows")).alias("runs"))
    schema = StructType([rows.schema[c] for c in ("id", "digest", "doc")]).add("key", "long").add("start", "integer").add("windows", "integer").add("packed", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = {}
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                ids, digests, lists = batch.column("id").to_pylist(), batch.column("digest").to_pylist(), batch.column("runs")
                keys, starts, counts = lists.flatten().flatten()
                first, count = starts.to_numpy(), counts.to_numpy()
                bounds = np.cumsum([0, *lists.value_lengths().to_pylist()])
                texts = []
                for row, text in enumerate(batch.column("text")):
                    words, here = Words(text.as_py()), (ids[row] is None, ids[row], digests[row])
                    own = slice(bounds[row], bounds[row + 1])
                    spans = zip(first[own].tolist(), words.starts[first[own]].tolist(), words.ends[first[own] + count[own] + window - 2].tolist())
                    for start, a, b in spans:
                        piece = words.joined[a:b]
                        before = sent.get(piece)
                        if before is not None and before[:2] <= here[:2] and before < (*here, start):
                            texts.append(None)
                        else:
                            sent[piece] = (*here, start)
                            texts.append(piece)
                    if len(sent) > REMEMBERED:
                        sent.clear()
                own = batch.select(["id", "digest", "doc"]).take(pa.array(np.repeat(np.arange(batch.num_rows), np.diff(bounds))))
                yield pa.RecordBatch.from_arrays([*own.columns, keys, starts, counts, pa.array(texts, pa.binary())], schema.names)

    return rows.join(runs.withColumnRenamed("doc", "of"), F.col("doc") == F.col("of")).drop("of").mapInArrow(run, schema)


def _repeats(placed: DataFrame, window: int, held: int) -> DataFrame:
    """Windows that their bucket has seen before, as ``start`` and ``windows``; ``packed`` ones couldn't be held.

    Rows without ``packed`` words are repeats already.
    """
    together = placed.repartition(F.when(F.col("packed").isNull(), F.xxhash64("digest", "start")).otherwise(F.col("key")))
    together = together.sortWithinPartitions("key", F.col("id").asc_nulls_last(), "digest", "start")
    names = ["id", "digest", "doc", "start", "windows", "packed"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, seen, whole = None, {}, {}
        for batch in (b for b in batches if b.num_rows):
            settled = batch.column("packed").is_null()
            yield pa.RecordBatch.from_arrays(batch.select(names).filter(settled).columns, names)
            batch = batch.filter(pc.invert(settled))
            if not batch.num_rows:
                continue
            keys, starts, counts = (batch.column(c).to_numpy() for c in ("key", "start", "windows"))
            # Rows that are alone in their bucket have no repeats; at a batch's ends that isn't known.
            same = keys[1:] == keys[:-1]
            shared = np.r_[True, same] | np.r_[same, True]
            rows, found_starts, found_counts, left = [], [], [], []
            docs = [*zip(batch.column("id").to_pylist(), batch.column("digest").to_pylist())]
            for row in np.flatnonzero(shared).tolist():
                start, count = int(starts[row]), int(counts[row])
                if keys[row] != key:
                    key, seen, whole = keys[row], {}, {}
                text, here = batch.column("packed")[row].as_py(), (docs[row], start)
                if text in whole:
                    # The same row of the corpus, stored twice, doesn't repeat itself.
                    flags = [whole[text] != here] * count
                else:
                    whole[text] = here
                    ends = [-1, *_spaces(text), len(text)]
                    flags = []
                    for k in range(count):
                        content = text[ends[k] + 1 : ends[k + window]]
                        first = seen.get(content)
                        if first is None and len(seen) >= held:
                            rows.append(row)
                            found_starts.append(start + k)
                            found_counts.append(1)
                            left.append(content)
                        elif first is None:
                            seen[content] = (here[0], start + k)
                        flags.append(first is not None and first != (here[0], start + k))
                    if len(whole) >= held:
                        whole.clear()
                if any(flags):
                    # Runs of repeated windows.
                    marks = np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8)))
                    for a, b in marks.reshape(-1, 2).tolist():
                        rows.append(row)
                        found_starts.append(start + a)
                        found_counts.append(b - a)
                        left.append(None)
            own = batch.select(["id", "digest", "doc"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(found_starts, pa.int32()), pa.array(found_counts, pa.int32()), pa.array(left, pa.binary())], names)

    schema = StructType([placed.schema[c] for c in ("id", "digest", "doc")]).add("start", "integer").add("windows", "integer").add("packed", "binary")
    return together.mapInArrow(run, schema)


def _spaces(text: bytes) -> list[int]:
    return np.flatnonzero(np.frombuffer(text, np.uint8) == 32).tolist()


def _repeated_windows(rows: DataFrame, window: int, held: int) -> DataFrame:
    """``doc``, ``digest``, ``start`` (word) and ``windows`` of windows that occur earlier."""
    found = _repeats(_super_windows(rows, window), window, held)
    # What a bucket couldn't hold differs from all that it held, so it is settled among itself.
    late = found.withColumn("key", F.coalesce(F.xxhash64("packed"), F.lit(0)))
    return _repeats(late, window, 1 << 62).select("doc", "digest", "start", "windows")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS, held: int = HELD_WINDOWS) -> DataFrame:
    """Every document without the words of windows that occur earlier in the corpus.

    Returns ``id``, ``n_words``, ``n_removed`` and ``kept``, the other words joined by one space.
    Earlier is a smaller id, or an earlier place in the same document; documents without an
    id come last, and different texts under one id in the order of their hashes.  Rows that
    repeat an id and its text are one document.  Windows are compared as the corpus is, not
    as removal leaves it.  Null, empty and short texts have no windows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text"))
    rows = rows.withColumn("doc", F.xxhash64("id", "digest"))
    # Both joins deal the texts out by the same key, so that they travel once.
    found = _repeated_windows(rows, window, held).groupBy(F.col("doc").alias("of")).agg(F.collect_set(F.struct("digest", "start", "windows")).alias("spans"))
    rows = rows.join(found, F.col("doc") == F.col("of"), "left").drop("of")
    id_type = to_arrow_type(rows.schema["id"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for digest, text, spans in zip(batch.column("digest").to_pylist(), batch.column("text"), batch.column("spans")):
                words = (text.as_py() or "").encode().split()
                stays = np.ones(len(words), bool)
                for span in spans.as_py() or ():
                    if span["digest"] == digest:
                        stays[span["start"] : span["start"] + span["windows"] + window - 1] = False
                sizes.append(len(words))
                removed.append(len(words) - int(stays.sum()))
                kept.append(b" ".join([w for w, s in zip(words, stays.tolist()) if s] if removed[-1] else words).decode())
            yield pa.RecordBatch.from_arrays([batch.column("id").cast(id_type), *map(pa.array, (sizes, removed)), pa.array(kept, pa.string())], ["id", "n_words", "n_removed", "kept"])

    return rows.mapInArrow(run, StructType([rows.schema["id"]]).add("n_words", "long").add("n_removed", "long").add("kept", "string"))
