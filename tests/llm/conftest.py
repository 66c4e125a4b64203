"""Small made-up documents for the tests of training-data operators."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, count: int) -> str:
    """Invented words, other ones for each seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Nulls, empty and very long texts, copies, repeated rows, shared passages and odd characters."""
    passage = words(1, 70)
    texts = [
        words(2, 200), words(2, 200), words(3, 120) + "\n" + passage + " " + words(4, 40), passage + "\t" + words(5, 90),
        None, "", "   \n ", "one", "two words", words(6, 30_000), " ".join(["same"] * 300), "\x1cÉté ſ K İ 日本語 😀  x",
        "it's  <|endoftext|>\n\n<|startoftext|> END", words(7, 19), words(7, 20), words(7, 21),
    ]
    rows = [(k, text, None if k % 5 == 4 else "en", None if k % 3 == 2 else f"s{k % 3}", None) for k, text in enumerate(texts)]
    return [*rows, rows[0], rows[0], (None, words(2, 200), None, None, None), (None, "no id", None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd rows, with further columns named like ones that operators use inside."""
    docs = spark.createDataFrame(odd_rows, COLUMNS).repartition(3)
    return docs.withColumns({name: F.lit(7) for name in ("id", "key", "digest", "row", "copies", "spans", "blob", "size", "value")})


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def vocabularies() -> dict[str, str]:
    from strata.llm.pretokens import read_vocabulary

    return {name: read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name)) for name in ("byte_bpe_50k.json", "word_bpe_49k.json")}
