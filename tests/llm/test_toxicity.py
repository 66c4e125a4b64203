"""Toxicity scores on made-up texts, and on reviewed documents that the lexicon wasn't learnt from."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import queries, toxicity
from tests.conftest import data_dir
from tests.llm.conftest import words


def test_obfuscated_words_are_read():
    # Written with a digit, a Cyrillic letter, an invisible character and a dollar sign.
    assert toxicity.fold("You 1D10T, m\u043er\u200bon! $cum; 100 a_b") == " you idiot moron scum a b "


def test_exceptions_and_length():
    matcher = toxicity.Matcher({" trash ": 1.0, " clown ": 1.0, " scu": 0.5})
    assert matcher.score("You trash")[:2] > (0.3, 0) and matcher.score("the trash can and a clown fish")[:2] == (0, 0)
    assert matcher.score("trash " + words(1, 100))[0] > 0.3 > matcher.score("trash " + words(1, 200))[0] > 0
    assert matcher.score("scum")[1:] == (1, 1) and matcher.score(None) == matcher.score(" \n") == (0, 0, 0)


def test_counts_of_one_kind_of_texts():
    """A task may get toxic texts alone, others alone or none: its counts have the same columns."""
    batch = lambda toxic: pa.RecordBatch.from_pydict({"text": ["gromf"] * len(toxic), "toxic": pa.array(toxic, pa.bool_())})
    parts = [part for toxic in ([], [True], [False]) for part in toxicity._count_terms(iter([batch(toxic)]))]
    assert {str(part.schema) for part in parts} == {"term: string\ntoxic: bool\ntexts: int64"}


def test_lexicon_of_few_reviews(spark, odd_docs, no_docs):
    texts = [(k, f"{words(k, 30)} {'gromf' if k % 2 else 'fine'} {words(k + 99, 30)}") for k in range(40)]
    docs = spark.createDataFrame([*texts, (None, "gromf"), (50, None), *texts[:5]], "doc_id long, text string").withColumn("toxic", F.lit("x"))
    reviews = spark.createDataFrame([(k, k % 2 == 1) for k in range(40)] + [(None, True), (3, None), (50, False)], "id long, toxic boolean")
    lexicon = toxicity.learn(docs, reviews)
    assert lexicon == {" gromf ": 1.0}
    found = toxicity.score(docs, lexicon).collect()
    assert len(found) == 47 and all((row["score"] >= 0.3) == (row["id"] is None or row["id"] % 2 == 1) for row in found)
    assert toxicity.learn(docs, reviews.limit(0)) == toxicity.learn(no_docs, reviews) == {}
    assert toxicity.score(odd_docs, {}).where("score = 0").count() == odd_docs.count()
    assert toxicity.score(no_docs, lexicon).count() == 0


@pytest.mark.parametrize("lang, least", [("en", 0.9), ("de", 0.8), ("fr", 0.8), ("es", 0.6)])
def test_held_out_documents_in_each_language(spark, lang, least, found={}):
    folder = data_dir("sf0.1")
    if not found:
        scored = queries.document_toxicity(spark, folder).where("held_out")
        docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
        rows = scored.join(docs.select("doc_id", "lang"), "doc_id").join(labels, "doc_id").groupBy("lang", "toxic").agg(F.avg("predicted")).collect()
        found.update({(row[0], row[1]): row[2] for row in rows})
    assert found[lang, 1] >= least and found[lang, 0] < 0.01
