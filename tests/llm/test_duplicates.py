"""Near-duplicate and repeated texts, against comparing everything with everything."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from strata.llm import simhash, substring_dedup, suffix_dedup
from strata.llm.components import components
from tests.llm.conftest import words


def brute_components(nodes, links):
    lowest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


def distance(a, b):
    return ((a ^ b) & (2**64 - 1)).bit_count()


def test_components_of_chains_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(200, 200), (300, 299), (299, 300), (129, 301)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame([*links, (None, 1)], "a long, b long")).collect()}
    expected = brute_components({n for link in links for n in link} - {200}, [x for x in links if x[0] != x[1]])
    assert found == expected


def test_no_links(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("block_rows", [64, 100_000])
def test_links_connect_what_is_close(spark, block_rows):
    random = np.random.default_rng(3)
    centres = random.integers(-(2**63), 2**63, 40)
    values = {int(c) for c in centres}
    for centre in centres[:20]:
        for _ in range(30):
            flips = random.choice(64, random.integers(1, 5), replace=False)
            values.add(int(centre ^ np.bitwise_or.reduce(np.int64(1) << flips)))
    values = sorted(values)
    near = [(a, b) for k, a in enumerate(values) for b in values[k + 1 :] if distance(a, b) <= 4]
    links = simhash.links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 4, block_rows)
    found = [(r["a"], r["b"]) for r in links.collect()]
    assert all(distance(a, b) <= 4 for a, b in found)
    joined = brute_components(values, found)
    assert all(joined[a] == joined[b] for a, b in near)


def test_the_highest_bit_counts_as_one(spark):
    values = [5, 5 ^ -(2**63) ^ 2**30]
    found = simhash.links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 4).collect()
    assert {frozenset((r["a"], r["b"])) for r in found} == {frozenset(values)}


def test_near_duplicate_groups_of_odd_documents(odd_docs, odd_rows):
    prints = [simhash.fingerprint(r[1]) for r in odd_rows]
    near = [(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints) if distance(a, b) <= 4]
    group = brute_components(range(len(prints)), near)
    members = defaultdict(list)
    for place, row in enumerate(odd_rows):
        members[group[place]].append(row[0])
    lowest = {g: min([i for i in ids if i is not None], default=None) for g, ids in members.items()}
    expected = sorted((str(r[0]), prints[k], str(lowest[group[k]])) for k, r in enumerate(odd_rows))
    found = simhash.groups(odd_docs.drop("id")).collect()
    assert sorted((str(r["id"]), r["fingerprint"], str(r["component"])) for r in found) == expected

    kept = simhash.deduplicate(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(map(str, lowest.values()))


def test_a_text_without_words_has_no_bits():
    assert simhash.fingerprint(None) == simhash.fingerprint(" \t\n") == 0
    assert simhash.fingerprint("A b") == simhash.fingerprint("a  B") != 0


def repeats_by_brute_force(rows, window):
    first, removed = {}, {}
    for id_, text in sorted({(r[0], r[1]) for r in rows if r[0] is not None}, key=lambda r: (r[0], r[1] or "")):
        found = (text or "").encode().split()
        gone = [False] * len(found)
        for k in range(len(found) - window + 1):
            if first.setdefault(tuple(found[k : k + window]), (id_, k)) != (id_, k):
                gone[k : k + window] = [True] * window
        removed[id_] = len(found), sum(gone), b" ".join(w for w, g in zip(found, gone) if not g).decode()
    return removed


@pytest.mark.parametrize("held", [5, 300_000])
def test_windows_that_occur_earlier_are_removed(odd_docs, odd_rows, held):
    named = odd_docs.where("doc_id IS NOT NULL")
    found = substring_dedup.remove_repeats(named, held=held).collect()
    expected = repeats_by_brute_force(odd_rows, 20)
    assert len(found) == named.count()
    assert {r["id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in found} == expected
    # Documents without an id come last, so a copy among them has nothing left.
    late = [r["n_removed"] for r in substring_dedup.remove_repeats(odd_docs).where("id IS NULL").collect()]
    assert sorted(late) == [0, 0, 200]


@pytest.mark.parametrize("held", [1, 50_000])
def test_shared_passages_are_found_whole(odd_docs, held):
    found = {(r["id"], r["start"], r["end"], r["other"]) for r in suffix_dedup.shared_passages(odd_docs, held=held).collect()}
    assert found == {(0, 0, 200, 1), (1, 0, 200, 0), (2, 120, 190, 3), (3, 0, 70, 2)}


def test_passages_just_long_enough(spark):
    passage = words(11, 50)
    rows = [(k, f"{words(20 + k, 33)} {passage if k < 2 else passage.partition(' ')[2]} {words(30 + k, 33)}") for k in range(3)]
    found = suffix_dedup.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["id"], r["start"], r["end"]) for r in found) == [(0, 33, 83), (1, 33, 83)]


def passages_by_brute_force(rows, size):
    """Start, end and id of every passage of which another document has each window."""
    owners = defaultdict(set)
    for id_, text in rows:
        found = text.split()
        for k in range(len(found) - size + 1):
            owners[tuple(found[k : k + size])].add(id_)
    passages = []
    for id_, text in rows:
        found, last = text.split(), None
        for k in range(len(found) - size + 1):
            if len(owners[tuple(found[k : k + size])]) > 1:
                if last is None or k > last[2]:
                    passages.append(last := [id_, k, k + size])
                last[2] = k + size
    return sorted(map(tuple, passages))


def test_passages_after_a_notice_that_very_many_documents_have(spark):
    notice = words(52, 45)
    # Two documents each go on alike for 10 words, and lie far apart.
    rows = [(k, f"{notice} {words(100 + k % 22_500, 10)} {words(k, 3)}") for k in range(45_000)]
    found = suffix_dedup.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["id"], r["start"], r["end"]) for r in found) == passages_by_brute_force(rows, 50)


@pytest.mark.parametrize("held", [900, 50_000])
def test_passages_of_many_edited_copies(spark, held):
    draw, text = np.random.default_rng(8), words(60, 300).split()
    rows = [(k, " ".join(f"x{k}" if edit else w for w, edit in zip(text, draw.random(300) < 0.06))) for k in range(1_000)]
    found = suffix_dedup.shared_passages(spark.createDataFrame(rows, "doc_id long, text string"), held=held).collect()
    assert sorted((r["id"], r["start"], r["end"]) for r in found) == passages_by_brute_force(rows, 50)


def test_no_documents(no_docs):
    assert simhash.groups(no_docs).count() == simhash.deduplicate(no_docs).count() == 0
    assert substring_dedup.remove_repeats(no_docs).count() == suffix_dedup.shared_passages(no_docs).count() == 0
