"""Quality, secrets, the source mix and the stages put together."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import mixing, quality, secret_scan
from strata.session import run_folder
from strata.sources.tables import read_table
from tests.conftest import data_dir
from tests.llm.conftest import COLUMNS, words


def test_targets_share_what_is_over(spark):
    sizes = [("a", 10), ("b", 100), ("c", 890), ("d", 0), (None, 200)]
    sources = mixing.cyclic_weights(spark.createDataFrame(sizes, "source string, source_size long"))
    found = {r["source"]: (r["weight"], r["target"]) for r in mixing.targets(sources).collect()}
    # a and b are full at three times their size, and the rest is shared 1 to 2.
    expected = {"a": (5, 30.0), "b": (2, 300.0), "c": (1, 290.0), "d": (5, 0.0), None: (2, 580.0)}
    assert found.keys() == expected.keys()
    for source, (weight, target) in expected.items():
        assert found[source] == (weight, pytest.approx(target))


def test_the_mix_comes_near_its_targets_and_repeats(spark):
    draw = random.Random(4)
    rows = [(k, words(k, draw.randint(1, 60)), "en", "abc"[min(2, k % 5)], None) for k in range(400)]
    docs = spark.createDataFrame(rows, COLUMNS)
    found = mixing.copies(docs).toPandas()
    again = mixing.copies(docs.repartition(5)).toPandas()
    assert set(map(tuple, found.to_numpy())) == set(map(tuple, again.to_numpy()))
    assert found["copies"].between(0, 3).all()
    taken = (found["size"] * found["copies"]).groupby(found["source"]).sum()
    assert np.allclose(taken, found.groupby("source")["target"].first(), atol=5)


def test_preferred_documents_are_taken_more_often(spark):
    rows = [(k, words(k, 10), "en", "ab"[k % 2], None) for k in range(1000)]
    docs = spark.createDataFrame(rows, COLUMNS)
    found = mixing.copies(docs, weights=(1, 3), preference=F.when(F.col("doc_id") < 500, 5.0).otherwise(1.0)).where("source = 'a'").toPandas()
    assert found[found["id"] < 500]["copies"].mean() > 1.5 * found[found["id"] >= 500]["copies"].mean()


def test_key_blocks_without_an_end_take_no_longer():
    # An invented key block: only its markers matter.
    begin, end = "-----BEGIN RSA PRIVATE KEY-----\n", "-----END RSA PRIVATE KEY-----"
    started = time.perf_counter()
    assert secret_scan.scan_text(begin * 40_000) == []
    assert time.perf_counter() - started < 5
    assert secret_scan.scan_text(f"{end} {begin}x{begin}y{end}{end} {begin}") == [("pem", len(end) + 1, 2 * len(begin + end) + 3)]


def test_sources_without_words_and_one_very_long_document(spark):
    rows = [(k, words(k, 1 + k % 9), "en", "a", None) for k in range(3_000)] + [(5_000, words(1, 20_000), "en", "a", None)]
    rows += [(6_000 + k, words(k, 5_000), "en", "b", None) for k in range(8)] + [(7_000, None, "en", "empty", None), (7_001, " ", "en", "empty", None)]
    found = mixing.copies(spark.createDataFrame(rows, COLUMNS), weights=(1, 2, 1)).toPandas()
    assert found["copies"].between(0, 3).all() and found[found["source"] == "empty"]["target"].eq(0).all()
    mixed = found[found["source"] == "a"]
    # Short documents are left, so the target is met however the long one falls.
    assert abs((mixed["size"] * mixed["copies"]).sum() - mixed["target"].iloc[0]) <= 5


def test_longer_documents_have_better_odds(spark):
    rows = [(k, words(k, 4 if k % 2 else 200), "en", "ab"[k % 4 >= 2], None) for k in range(4_000)]
    found = mixing.copies(spark.createDataFrame(rows, COLUMNS), weights=(1, 3)).where("source = 'a'").toPandas()
    assert 0 < found["copies"].mean() < 1
    assert found[found["size"] > 100]["copies"].mean() > 1.2 * found[found["size"] < 100]["copies"].mean()


def test_the_mix_of_odd_documents(odd_docs, no_docs):
    mixed = mixing.mix(odd_docs)
    assert mixed.columns == odd_docs.columns
    expected = mixing.copies(odd_docs.drop("id", "size")).agg(F.sum(F.col("copies") * F.col("repeats"))).first()[0]
    assert mixed.count() == expected > 0
    assert mixing.mix(no_docs).count() == 0


# Invented secrets, for the tests only.
SECRETS = [
    ('Password = "abcDEF123456" and', [("assign", 0, 24)]),
    ("token: short token=abcdefghijkl", [("assign", 13, 31)]),
    ("password: token = abcdefghijklmnop", []),
    ("😀 AKIAABCDEFGHIJKLMN AKIASHORT", [("access", 2, 20)]),
    ("apikey:0123456789abcdef0", [("assign", 0, 24), ("hex", 7, 24)]),
    ("paſſword=abcdefghijkl to\u212aen=abcdefghijkl", []),
    ("-----BEGIN PRIVATE KEY-----\nx\n-----END PRIVATE KEY-----", [("pem", 0, 55)]),
    ("", []),
    (None, []),
]


def test_secrets_of_a_text():
    for text, expected in SECRETS:
        assert secret_scan.scan_text(text) == expected, text


def test_only_unseen_texts_are_scanned(spark):
    ledger = run_folder(spark, "test-secrets") + "/ledger"
    rows = [(k, text, "en", "s", None) for k, (text, _) in enumerate(SECRETS)]
    docs = spark.createDataFrame([*rows, *rows, (50, SECRETS[0][0], None, None, None)], COLUMNS)
    expected = {str(k): spans for k, (_, spans) in enumerate(SECRETS)} | {"50": SECRETS[0][1]}
    for more in (0, 0, 1):
        if more:
            docs = docs.union(spark.createDataFrame([(60, "a new text", None, None, None)], COLUMNS))
            expected["60"] = []
        found = secret_scan.scan(docs, ledger).collect()
        assert len(found) == docs.count()
        assert {str(r["id"]): [tuple(s) for s in r["spans"]] for r in found} == expected
        # Null and the empty text are one.
        texts = spark.read.parquet(ledger)
        assert texts.select("blob").distinct().count() == len(SECRETS) - 1 + more
        assert texts.count() <= 2 * len(SECRETS)


def test_masked_texts_keep_all_else(spark, odd_docs):
    rows = [(k, text, "en", "s", None) for k, (text, _) in enumerate(SECRETS)]
    docs = odd_docs.unionByName(spark.createDataFrame(rows, COLUMNS), allowMissingColumns=True)
    masked = secret_scan.mask(docs, run_folder(spark, "test-mask") + "/ledger")
    assert masked.columns == docs.columns and masked.count() == docs.count()
    texts = {r["text"] for r in masked.where("source = 's'").collect()}
    assert {'[secret]" and', "token: short [secret]", "[secret]", "😀 [secret] AKIASHORT", "", None} <= texts
    assert masked.exceptAll(docs).count() == sum(bool(spans) for _, spans in SECRETS)


def test_labellers_are_weighed_by_agreement():
    draw = np.random.default_rng(1)
    bad = draw.random(20_000) < 0.2
    votes = [(bad & (draw.random(20_000) < rate)).astype(int) for rate in (0.5, 0.3)]
    votes.append((draw.random(20_000) < 0.1).astype(int))  # says nothing
    reviewed = np.where(draw.random(20_000) < 0.5, bad ^ (draw.random(20_000) < 0.05), -1)
    patterns, place, counts = np.unique(np.stack([*votes, reviewed], 1), axis=0, return_inverse=True, return_counts=True)
    share, rates = quality.label(patterns, counts.astype(float))
    assert np.allclose(rates[0][:3], [0.5, 0.3, 0.1], atol=0.06) and np.allclose(rates[1][:3], [0, 0, 0.1], atol=0.03)
    assert ((share > 0.5)[place.ravel()] == bad)[reviewed >= 0].mean() > 0.9


def test_unseen_reviews_are_predicted(spark):
    folder = data_dir("sf0.1")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    reviews = labels.where(~held_out).select(F.col("doc_id").alias("id"), F.expr("quality = 0 OR toxic = 1").alias("bad"))
    scored = quality.score(docs, quality.train(docs, reviews)).join(labels.where(held_out), "doc_id").toPandas()
    bad = (scored["quality"] == 0) | (scored["toxic"] == 1)
    assert (scored["badness"] > 0)[bad].mean() > 0.85
    assert (scored["badness"] > 0)[~bad].mean() < 0.01


def test_the_classifier_remembers_beginnings_of_words_only():
    # Made-up words: rare ones are most of a corpus, but few beginnings are.
    text = " ".join(f"{start}{k}" for k in range(5_000) for start in ("(trees", "Houses", "idiots"))
    known, reading = quality.known_prefixes(), quality.Reading(text)
    assert len(reading.features(known)) == 9 + 3 and set(known) == {"trees", "house", "idiot"}
    assert reading.votes() == 0 and quality.Reading(text + ' "Idiot!"').votes() == 1


def test_features_without_weight_are_left_out():
    weights = np.zeros(quality.BUCKETS)
    weights[quality.Reading("trees").features(quality.known_prefixes())[:2]] = 0.5, 0.25
    model = quality.Model(weights, -1.0, np.zeros(5))
    for text in ("trees", "Trees! and houses", "houses", "", None):
        every = weights[quality.Reading(text).features(quality.known_prefixes())].sum() - 1
        assert model.badness(quality.Reading(text), model.known_prefixes()) == pytest.approx(every)


def test_quality_of_odd_documents(spark, odd_docs, no_docs):
    reviews = spark.createDataFrame([(0, False), (0, None), (None, True), (10, True), (10, False)], "id long, bad boolean")
    kept = quality.keep_good(odd_docs, reviews)
    assert kept.columns == [*odd_docs.columns, "badness"]
    assert kept.where("doc_id = 0").count() == 3
    assert quality.keep_good(no_docs, reviews).count() == quality.keep_good(no_docs, reviews.limit(0)).count() == 0


def test_the_pipeline_on_odd_documents(spark, odd_docs, no_docs):
    folder = data_dir("sf0.001")
    for docs in (odd_docs, no_docs):
        columns = docs.columns
        for place, (_, stage) in enumerate(corpus_pipeline.STAGES):
            target = f"{run_folder(spark, 'test-stage')}/{place}"
            stage(spark, docs, folder).write.parquet(target)
            docs = spark.read.parquet(target)
            assert docs.columns == columns or place == len(corpus_pipeline.STAGES) - 1
        assert {"doc_id", "ids", "decoded"} <= set(docs.columns)
