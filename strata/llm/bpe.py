"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

Merging pairs by rank has a local property: a sequence of tokens is the
encoding of its text exactly if every two neighbours are the encoding of
theirs.  So each prefix of a word has one possible last token, and it is found
from left to right: an automaton over the vocabulary lists the tokens that end
at a position, and the right one is the one that is compatible with the last
token of the prefix before it.  Following the stored tokens back from the end
gives the ids, in time proportional to the length of the word.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

from strata.llm.batches import slices
from strata.llm.pretokens import splitter
from strata.llm.recent import Recent

# Stands for the marker that some vocabularies put at the end of a word.
_END = ""
# Words, and pairs of tokens, that a worker remembers.
RECENT_WORDS = 150_000
CACHED_PAIRS = 300_000


class PrefixEncoder:
    """Token ids of words under one vocabulary."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("dropout") or model.get("ignore_merges"):
            raise ValueError("only plain byte-pair vocabularies are supported")
        suffix = model.get("end_of_word_suffix") or ""
        self.ends = bool(suffix)
        ids: dict[str, int] = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.rank = {(ids[a], ids[b]): r for r, (a, b) in enumerate(merges)}
        # How a token came about: the rank of its merge, and its two parts.
        self.born = dict.fromkeys(ids.values(), -1)
        self.parts: dict[int, tuple[int, int]] = {}
        for (a, b), r in self.rank.items():
            left, right = merges[r]
            made = ids[left.removesuffix(suffix) + right if suffix else left + right]
            if made in self.parts:
                raise ValueError("a token of this vocabulary has two merges")
            self.born[made], self.parts[made] = r, (a, b)
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            plain = token.removesuffix(suffix) + _END if suffix and token.endswith(suffix) else token
            self.automaton.add_word(plain, (len(plain), i))
        self.automaton.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens' joint text is encoded as just these two.

        Runs the merges backwards.  Undoing the latest one that touches the
        border shows which two tokens met there before; had they a merge that
        came first, it would have crossed the border.  Of equal merges the
        leftmost is done first, so one on the border goes before one of the
        same rank on its right, not before one on its left.
        """
        key = (left, right)
        born, parts, rank = self.born, self.parts, self.rank
        before = float("inf")
        fits = True
        while True:
            crossing = rank.get((left, right))
            if crossing is not None and crossing < before:
                fits = False
                break
            a, b = born[left], born[right]
            if a < 0 and b < 0:
                break
            if a > b:
                before, left = a, parts[left][1]
            else:
                before, right = b + 0.5, parts[right][0]
        if len(self.pairs) >= CACHED_PAIRS:
            self.pairs.clear()
        self.pairs[key] = fits
        return fits

    def encode(self, word: str) -> list[int]:
        """Ids of one pre-token."""
        text = word + _END if self.ends else word
        size = len(text) + 1
        last, back = [-1] * size, [0] * size
        pairs = self.pairs
        for at, (length, token) in self.automaton.iter(text):
            if last[at + 1] >= 0:
                continue
            start = at + 1 - length
            if start:
                before = last[start]
                if before < 0:
                    continue
                fits = pairs.get((before, token))
                if not (self.compatible(before, token) if fits is None else fits):
                    continue
            last[at + 1], back[at + 1] = token, start
        ids = []
        at = size - 1
        while at > 0:
            if last[at] < 0:
                raise ValueError(f"the vocabulary can't spell {word!r}")
            ids.append(last[at])
            at = back[at]
        return ids[::-1]


@lru_cache(maxsize=2)
def prefix_encoder(vocabulary: str) -> PrefixEncoder:
    """One encoder per worker process and vocabulary."""
    return PrefixEncoder(vocabulary)


class TextEncoder:
    """Ids of whole texts, as 32-bit integers; recent words are encoded once."""

    def __init__(self, vocabulary: str):
        self.split, self.encoder = splitter(vocabulary), prefix_encoder(vocabulary)
        self.words = Recent(lambda word: array("i", self.encoder.encode(word)).tobytes(), RECENT_WORDS)
        self.chunks = Recent(lambda chunk: b"".join(map(self.words.__getitem__, self.split.pretokens(chunk))), RECENT_WORDS)

    def encode(self, text: str) -> bytes:
        parts = []
        for k, segment in enumerate(self.split.segments(text)):
            if k % 2:
                parts.append(array("i", [self.split.special[segment]]).tobytes())
            else:
                parts += map(self.chunks.__getitem__, self.split.chunks(segment))
        return b"".join(parts)


def _lists(encoded: list[bytes]) -> pa.ListArray:
    offsets = np.zeros(len(encoded) + 1, np.int32)
    np.cumsum([len(ids) // 4 for ids in encoded], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), np.int32)))


class TextDecoder:
    """Texts of token ids: by the file's decoder, or without one the tokens joined by a space."""

    def __init__(self, vocabulary: str):
        tokenizer = splitter(vocabulary).tokenizer
        self.tokens = {i: t for t, i in tokenizer.get_vocab(with_added_tokens=True).items()}
        self.join = tokenizer.decoder.decode if tokenizer.decoder else " ".join

    def decode(self, ids: Iterable[int]) -> str:
        return self.join([*map(self.tokens.__getitem__, ids)])


def _with_columns(rows: DataFrame, run: Callable, **kinds: DataType) -> DataFrame:
    """``rows`` without columns of these names, mapped by ``run``, which appends them."""
    names = {name.lower() for name in kinds}
    kept = rows.select([F.col(f"`{c}`") for c in rows.columns if c.lower() not in names])
    return kept.mapInArrow(run, StructType([*kept.schema, *[StructField(name, kind) for name, kind in kinds.items()]]))


def encode(docs: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "ids", decoded_col: str | None = None) -> DataFrame:
    """All columns of ``docs`` with the text's token ids in ``ids_col``.

    ``vocabulary`` is the content of a ``tokenizers`` file.  The ids are those
    of the library without template tokens; special strings inside a text
    become their own ids.  Needs no shuffle.  A null or empty text has no ids;
    a column already named ``ids_col`` is replaced.  With ``decoded_col`` the ids are
    decoded in the same pass, as :func:`decode` would.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(shared.value)
        decoder = TextDecoder(shared.value) if decoded_col else None
        for batch in slices(batches):
            found = [encoder.encode(text or "") for text in batch.column(text_col).to_pylist()]
            batch = batch.append_column(ids_col, _lists(found))
            if decoder:
                texts = [decoder.decode(memoryview(ids).cast("i")) for ids in found]
                batch = batch.append_column(decoded_col, pa.array(texts, pa.string()))
            yield batch

    decoded = {decoded_col: StringType()} if decoded_col else {}
    return _with_columns(docs, run, **{ids_col: ArrayType(IntegerType())}, **decoded)


def decode(encoded: DataFrame, vocabulary: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """All columns of ``encoded`` with the text of its ids in ``text_col``.

    Follows the file's decoder and keeps special tokens; a file without a
    decoder gives the tokens joined by one space.  No ids, or null, give the
    empty text; an id outside the vocabulary fails the job.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = TextDecoder(shared.value)
        for batch in slices(batches):
            texts = [decoder.decode(ids or ()) for ids in batch.column(ids_col).to_pylist()]
            yield batch.append_column(text_col, pa.array(texts, pa.string()))

    return _with_columns(encoded, run, **{text_col: StringType()})
