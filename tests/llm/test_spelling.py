"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random

import pytest

from strata.llm import spelling


def distance_is_one(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


@pytest.fixture(scope="module")
def counted() -> dict[str, int]:
    """Words of few different letters, so that many are near and bigrams repeat; some of them astral or accented."""
    draw = random.Random(3)
    made = {"".join(draw.choices("abcé", k=draw.randint(5, 8))) for _ in range(600)} | {"aaaaa", "aaaaaa", "ababab", "bababa"}
    return {word: draw.randint(1, 40) for word in sorted(made)}


def test_variants_equal_brute_force(spark, counted):
    near = {a: [b for b in counted if distance_is_one(a, b)] for a in counted}
    best = {a: min(bs, key=lambda b: (-counted[b], b)) for a, bs in near.items() if bs}
    form = {a: b for a, b in best.items() if counted[b] >= 2 * counted[a]}
    expected = set()
    for word in counted:
        root = word
        while root in form:
            root = form[root]
        expected.add((word, form.get(word), root, counted[word], len(near[word]), counted.get(form.get(word))))
    words = spark.createDataFrame([*counted.items()], "word string, n long").repartition(5)
    assert {tuple(row) for row in spelling.variants(words).collect()} == expected
    assert any(form.get(f) for f in form.values())


def test_words_of_odd_documents(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(1, "Größe GRÖßE größe, İstanbul x1abcde"), (1, None), (None, "Größe")], "doc_id long, text string")
    found = spelling.count_words(spelling.occurrences(docs), least_count=1)
    # Only A to Z get lower case, so the capital Ö stays.
    assert {tuple(row) for row in found.collect()} == {("größe", 3), ("grÖße", 1), ("stanbul", 1), ("abcde", 1)}
    found = spelling.variants(spelling.count_words(spelling.occurrences(odd_docs)))
    assert found.count() == found.select("word").distinct().count() > 0
    assert spelling.variants(spelling.count_words(spelling.occurrences(no_docs))).count() == 0
