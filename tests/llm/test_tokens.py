"""Encoding, decoding and counting tokens, against the library that the vocabularies are for."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import bpe, token_counts

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


@pytest.mark.parametrize("name", FILES)
def test_ids_and_decoded_text_are_the_librarys(odd_docs, vocabularies, name):
    library = Tokenizer.from_str(vocabularies[name])
    encoded = bpe.encode(odd_docs, vocabularies[name])
    found = bpe.decode(encoded, vocabularies[name]).collect()
    assert sorted(map(str, found)) == sorted(map(str, bpe.encode(odd_docs, vocabularies[name], decoded_col="decoded").collect()))
    assert len(found) == odd_docs.count()
    for row in found:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", FILES)
def test_any_text_is_encoded_like_the_library(vocabularies, name):
    library, known = Tokenizer.from_str(vocabularies[name]), bpe.TextEncoder(vocabularies[name])

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from("  \n\t'sdltve.!abcABC\x1c éÉ1²"))))
    def check(text):
        assert memoryview(known.encode(text)).cast("i").tolist() == library.encode(text, add_special_tokens=False).ids

    check()


def test_bytes_round_trip(odd_docs, vocabularies):
    text = vocabularies["byte_bpe_50k.json"]
    for row in bpe.decode(bpe.encode(odd_docs, text), text).collect():
        assert row["decoded"] == (row["text"] or "")


@pytest.mark.parametrize("name", FILES)
def test_token_counts_are_the_librarys(odd_docs, odd_rows, vocabularies, name):
    library = Tokenizer.from_str(vocabularies[name])
    expected = sorted((str(r[0]), len((r[1] or "").encode()), len(library.encode(r[1] or "", add_special_tokens=False).ids)) for r in odd_rows)
    found = token_counts.count_tokens(odd_docs.drop("id"), vocabularies[name]).collect()
    assert sorted((str(r["id"]), r["n_bytes"], r["n_tokens"]) for r in found) == expected


def test_frequencies_beyond_an_entrys_room(spark, vocabularies):
    often = 1 << token_counts.FREQUENCY_BITS
    docs = spark.createDataFrame([(1, "the " * (often + 5))], "doc_id long, text string")
    found = token_counts.count_tokens(docs, vocabularies["word_bpe_49k.json"]).collect()
    assert [r["n_tokens"] for r in found] == [often + 5]


def test_no_documents(no_docs, vocabularies):
    text = vocabularies["word_bpe_49k.json"]
    assert bpe.decode(bpe.encode(no_docs, text), text).count() == 0
    assert token_counts.count_tokens(no_docs, text).count() == 0


def test_a_column_with_the_results_name_is_replaced(odd_docs, vocabularies):
    found = bpe.encode(odd_docs.withColumn("ids", F.lit("old")), vocabularies["word_bpe_49k.json"])
    assert found.columns.count("ids") == 1 and dict(found.dtypes)["ids"] == "array<int>"
