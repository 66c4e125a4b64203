"""Token counts of documents, with each distinct pre-token encoded once for the whole corpus.

A byte-pair vocabulary encodes a text's pre-tokens independently.  So the texts
are turned into frequencies: for each pre-token, which documents of a block have it
and how often.  These are brought together by pre-token, where its pieces are counted
once, joined to all its frequencies, and summed by document.  No document's token
ids are ever made, and a frequent pre-token is one row for each block, not for each document.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, StructType

from strata.llm.pretokens import Splitter, splitter

# An entry is a document's place in its block, and a frequency in the lower bits.
FREQUENCY_BITS = 17
BLOCK_DOCS = 1 << (31 - FREQUENCY_BITS)
# Characters from which a block is full.
BLOCK_CHARACTERS = 20_000_000
_MOST = (1 << FREQUENCY_BITS) - 1


@lru_cache(maxsize=2)
def _single_pieces(vocabulary: str) -> frozenset[str]:
    """The vocabulary's pre-tokens that are encoded as one token."""
    model, suffix = splitter(vocabulary).tokenizer.model, json.loads(vocabulary)["model"].get("end_of_word_suffix") or ""
    words = {token.removesuffix(suffix) for token in splitter(vocabulary).tokenizer.get_vocab(with_added_tokens=False)} - {""}
    return frozenset(w for w in words if len(model.tokenize(w)) == 1)


class _Block:
    """Frequencies of the pre-tokens in a block of documents."""

    def __init__(self, split: Splitter, single: frozenset[str]):
        self.split, self.single = split, single
        self.chunks: dict[str, int] = defaultdict(lambda: len(self.chunks))
        self.docs: list[np.ndarray] = []
        self.characters = 0

    def add(self, text: str) -> int:
        """Take in a document; the number of special strings in it."""
        segments = self.split.segments(text)
        ids = [self.chunks[c] for s in segments[::2] for c in self.split.chunks(s)]
        self.docs.append(np.array(ids, np.int32))
        self.characters += len(text)
        return len(segments) // 2

    def frequencies(self) -> tuple[list[str], pa.ListArray, np.ndarray]:
        """Distinct pre-tokens with the entries of each, and the documents' pre-tokens that are tokens themselves."""
        words: dict[str, int] = defaultdict(lambda: len(words))
        parts = [[words[p] for p in self.split.pretokens(chunk)] for chunk in self.chunks]
        lengths = np.array([len(p) for p in parts], np.int64)
        flat = np.array([w for p in parts for w in p], np.int64)
        starts = np.cumsum(lengths) - lengths

        found = [np.unique(ids, return_counts=True) for ids in self.docs]
        chunk = np.concatenate([ids for ids, _ in found])
        count = np.concatenate([counts for _, counts in found])
        doc = np.repeat(np.arange(len(found)), [len(ids) for ids, _ in found])
        # Each chunk stands for its pre-tokens, mostly one.
        size = lengths[chunk]
        nth = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        word = flat[np.repeat(starts[chunk], size) + nth]
        doc, count = np.repeat(doc, size), np.repeat(count, size)
        # Tokens of the vocabulary are one piece each: they needn't be counted, only summed.
        single = np.array([w in self.single for w in words], bool)[word] if len(word) else np.zeros(0, bool)
        tokens = np.bincount(doc[single], count[single], len(found)).astype(np.int64)
        doc, count = doc[~single], count[~single]
        names = [*words]
        used, word = np.unique(word[~single], return_inverse=True)
        while (count > _MOST).any():  # more than an entry has room for
            much = count > _MOST
            word, doc = np.r_[word, word[much]], np.r_[doc, doc[much]]
            count = np.r_[np.where(much, _MOST, count), count[much] - _MOST]
        order = np.argsort(word, kind="stable")
        ends = np.searchsorted(word[order], np.arange(len(used) + 1)).astype(np.int32)
        entries = (doc[order] << FREQUENCY_BITS | count[order]).astype(np.int32)
        return [names[w] for w in used], pa.ListArray.from_arrays(pa.array(ends), pa.array(entries)), tokens


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_bytes`` (of the text in UTF-8) and ``n_tokens`` of every row.

    ``vocabulary`` is the content of a ``tokenizers`` file.  Counts are those of the
    library without template tokens; a special string in a text is one token.
    Null and empty texts have none.  Repeated rows and ids stay apart.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.select("id", F.octet_length("text").cast("long").alias("n_bytes"), "text")
    # A row is a pre-token of a block with its entries, or a document with its place as the only entry.
    schema = StructType().add("id", rows.schema["id"].dataType).add("n_bytes", "long").add("special", "long").add("block", "long").add("word", "string").add("entries", ArrayType(IntegerType()))
    id_type = to_arrow_type(rows.schema["id"].dataType)

    def tabulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = splitter(shared.value)
        number = TaskContext.get().partitionId() << 24
        single = _single_pieces(shared.value)
        block = _Block(split, single)

        def frequencies() -> Iterator[pa.RecordBatch]:
            words, entries, tokens = block.frequencies()
            places = pa.array([[place << FREQUENCY_BITS] for place in range(len(tokens))], pa.list_(pa.int32()))
            for known, names, held in ((pa.array(tokens), pa.nulls(len(tokens), pa.string()), places), (pa.nulls(len(words), pa.int64()), pa.array(words, pa.string()), entries)):
                nothing = [pa.nulls(len(held), kind) for kind in (id_type, pa.int64())]
                yield pa.RecordBatch.from_arrays([*nothing, known, pa.array(np.full(len(held), number)), names, held], schema.names)

        for batch in batches:
            blocks, places, special = [], [], []
            for text in batch.column("text"):
                if len(block.docs) == BLOCK_DOCS or block.characters >= BLOCK_CHARACTERS:
                    yield from frequencies()
                    block, number = _Block(split, single), number + 1
                blocks.append(number)
                places.append([len(block.docs) << FREQUENCY_BITS])
                special.append(block.add(text.as_py()))
            columns = [pa.array(special, pa.int64()), pa.array(blocks, pa.int64()), pa.nulls(len(blocks), pa.string()), pa.array(places, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), *columns], schema.names)
        if block.docs:
            yield from frequencies()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = splitter(shared.value).tokenizer.model
        last, pieces = None, 0
        for batch in batches:
            counts = []
            for word in batch.column("word").to_pylist():
                if word != last:  # equal ones follow each other
                    last, pieces = word, 0 if word is None else len(model.tokenize(word))
                counts.append(pieces)
            yield batch.drop_columns(["word"]).append_column("pieces", pa.array(counts, pa.int64()))

    together = rows.mapInArrow(tabulate, schema).repartition(F.coalesce("word", F.col("block").cast("string"))).sortWithinPartitions("word")
    counted = together.mapInArrow(count, StructType([f for f in schema if f.name != "word"]).add("pieces", "long"))
    entries = counted.select("id", "n_bytes", "special", "block", "pieces", F.explode("entries").alias("entry"))
    place = F.shiftright("entry", FREQUENCY_BITS).alias("place")
    tokens = F.col("entry").bitwiseAND(F.lit(_MOST)) * F.col("pieces") + F.coalesce("special", F.lit(0))
    found = entries.groupBy("block", place).agg(F.max("id").alias("id"), F.max("n_bytes").alias("n_bytes"), F.sum(tokens).alias("n_tokens"))
    return found.select("id", "n_bytes", "n_tokens")
