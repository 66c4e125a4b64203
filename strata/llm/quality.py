"""Telling good documents from junk and abuse, learnt from weak labels.

Several simple labellers vote on documents: heuristics that know one kind of bad
text each, and reviewers who have read some documents.  They overlap and they err.
Expectation-maximisation finds from their agreement how far each can be trusted,
and how likely each document is bad.  With these labels a linear scorer over
hashed word beginnings is trained, which then judges every document, also those
on which no labeller has a say.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from itertools import islice
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from strata.llm.batches import slices
from strata.llm.recent import Recent
from strata.session import materialize

# Words that abuse someone.
INSULTS = frozenset("clown disgusting dumb fool garbage idiot imbecile loser moron pathetic scum stupid trash vermin worthless".split())
# Share of a text's words from which a heuristic calls it bad.
SHOUTED, DECORATED, REPEATED, TABULAR = 0.3, 0.2, 0.2, 0.05
LABELLERS = ("insults", "shouting", "decoration", "repetition", "table", "reviewers")

# Documents, at most in expectation, whose features the scorer is trained on.
TRAINING_ROWS = 8_000
BUCKETS = 1 << 18
# Standard errors by which a feature's count among bad documents must be off to be used.
EVIDENCE = 3.0
_EDGES = ".,;:!?()[]{}\"'"
# Beginnings of words that a worker remembers.
RECENT_PREFIXES = 50_000


def _buckets(prefix: str) -> array:
    """Hashed features of a word's beginning."""
    return array("i", [zlib.crc32(n.encode()) % BUCKETS for n in (prefix[:3], prefix[:4] + "4", prefix + "5")])


def known_prefixes() -> Recent:
    return Recent(lambda prefix: _buckets(prefix).tobytes(), RECENT_PREFIXES)


class Reading:
    """What the heuristics and the scorer see in a text."""

    def __init__(self, text: str | None):
        text = text or ""
        words = text.split()
        total = max(1, len(words))
        self.distinct = set(words)
        shouted = sum([len(w) > 1 for w in self.distinct if w.isupper()])
        decorated = sum([w[-1] == w[-2:-1] and len(w) > 3 and not w.isupper() for w in self.distinct if not w[-1].isalnum()])
        self.shouted, self.decorated = (n / max(1, len(self.distinct)) for n in (shouted, decorated))
        self.repeated = sum(map(eq, words, islice(words, 1, None))) / total
        self.tabular = words.count("|") / total
        plain = text.lower()
        # Few texts have an insult anywhere; only their words are looked at.
        self.insulting = any(i in plain for i in INSULTS) and any(w.strip(_EDGES).lower() in INSULTS for w in self.distinct)

    def votes(self) -> int:
        """One bit for each heuristic, in the order of LABELLERS, that calls the text bad."""
        bad = (
            self.insulting,
            self.shouted >= SHOUTED,
            self.decorated >= DECORATED,
            self.repeated >= REPEATED,
            self.tabular >= TABULAR,
        )
        return sum(vote << k for k, vote in enumerate(bad))

    def features(self, known: Recent) -> np.ndarray:
        """Buckets of the features that the text has, each once; ``known`` has those of words' beginnings."""
        shares = enumerate((self.repeated, self.shouted, self.decorated))
        whole = array("i", [zlib.crc32(b"share %d %d" % (k, 10 * s)) % BUCKETS for k, s in shares]).tobytes()
        # Words' features are made of their beginnings, without punctuation around them.
        prefixes = {w.strip(_EDGES).lower()[:5] or w[:4] for w in self.distinct}
        return np.unique(np.frombuffer(b"".join([whole, *map(known.__getitem__, prefixes)]), np.int32))


def label(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns: P(bad) for each, and each labeller's rates.

    ``patterns`` has a column for each labeller, with 1 for bad, 0 for good and -1 for
    no vote.  The rates are how often a labeller that votes calls bad documents bad, and good
    ones.  A heuristic always votes, and misses most bad documents, as it knows one kind only.  Equal votes give equal results, so counts of patterns are all that is
    needed from the corpus.
    """
    voted, bad = patterns >= 0, patterns == 1
    # What silent heuristics say about each other is little, so rates come from reviewed documents.
    reviewed = np.where(voted.all(1), counts, 0)
    learnt = reviewed if reviewed.any() else counts
    share = np.where(bad.any(1), 0.9, 0.05)
    for _ in range(rounds):
        rates = []
        for own, start in ((share * learnt, 0.5), ((1 - share) * learnt, 0.01)):
            rates.append((own @ bad + start) / (own @ voted + 1))
        prior = (share @ learnt + 1) / (learnt.sum() + 2)
        odds = np.log(prior / (1 - prior)) + (bad * np.log(rates[0] / rates[1])).sum(1)
        odds += ((voted & ~bad) * np.log((1 - rates[0]) / (1 - rates[1]))).sum(1)
        share = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return share, np.array(rates)


def fit(rows: list[np.ndarray], bad: np.ndarray, rounds: int = 80) -> tuple[np.ndarray, float]:
    """Logistic regression: a weight for each bucket, and the constant.

    Features count by how much they tell: by the logarithm of how much more often
    bad documents have them, and not at all if that may be chance.
    """
    if not rows:
        return np.zeros(BUCKETS), -1.0
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feature = np.concatenate(rows)
    share = np.clip((bad.sum() + 1) / (len(bad) + 2), 1e-3, 1 - 1e-3)
    among_bad = np.bincount(feature, bad[row], BUCKETS)
    among_all = np.bincount(feature, minlength=BUCKETS)
    expected = among_all * share
    scale = np.log((among_bad + share) / (among_all - among_bad + 1 - share) * (1 - share) / share)
    scale[np.abs(among_bad - expected) < EVIDENCE * np.sqrt(expected + 1)] = 0
    used = scale[feature] != 0
    row, feature = row[used], feature[used]
    value = scale[feature]

    # Both kinds of documents weigh enough to be learnt.
    weight = np.where(bad > 0.5, max(1.0, 0.3 * (1 - share) / share), 1.0)
    weights, constant = np.zeros(BUCKETS), -2.0
    steps, constant_steps = np.full(BUCKETS, 1e-6), 1e-6
    for _ in range(rounds):
        odds = np.bincount(row, weights[feature] * value, len(rows)) + constant
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - bad) * weight / weight.mean()
        slope = np.bincount(feature, error[row] * value, BUCKETS) / len(rows) + 1e-3 * weights
        steps += slope**2
        weights -= 0.3 * slope / np.sqrt(steps)
        constant_steps += error.mean() ** 2
        constant -= 0.3 * error.mean() / np.sqrt(constant_steps)
    return weights * scale, float(constant)


class Model(NamedTuple):
    """A scorer: a weight for each bucket, the constant, and what each heuristic's vote counts."""

    weights: np.ndarray
    constant: float
    votes: np.ndarray

    def known_prefixes(self) -> Recent:
        """Like the function of this name, without the features that weigh nothing: most of them."""
        weighs = (self.weights != 0).tolist()
        return Recent(lambda prefix: array("i", [b for b in _buckets(prefix) if weighs[b]]).tobytes(), RECENT_PREFIXES)

    def badness(self, reading: Reading, known: Recent) -> float:
        votes = reading.votes()
        voted = sum(v for k, v in enumerate(self.votes.tolist()) if votes >> k & 1) if votes else 0.0
        return float(self.weights[reading.features(known)].sum() + self.constant + voted)


def _mapped(docs: DataFrame, text_col: str, function, kind: pa.DataType) -> DataFrame:
    """``id`` and a ``value`` that a function makes of each text's reading and the prefixes known so far."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = known_prefixes()
        for batch in batches:
            values = pa.array([function(Reading(t.as_py()), known) for t in batch.column("text")], kind)
            yield pa.RecordBatch.from_arrays([batch.column("id"), values], ["id", "value"])

    rows = docs.select(F.col("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, StructType([rows.schema["id"], StructField("value", from_arrow_type(kind))]))


def train(docs: DataFrame, reviews: DataFrame, id_col: str = "doc_id", text_col: str = "text", training_rows: int = TRAINING_ROWS) -> Model:
    """The scorer for these documents.

    ``reviews`` has ``id`` and ``bad``, a boolean; one bad review of several makes a
    document bad, and null ids or reviews don't count.  The votes of all documents are
    counted.
    The scorer is trained on the documents that a reviewer has read or a heuristic
    calls bad, or on about ``training_rows`` of them, chosen by hash.  If nobody has
    reviewed any, documents that no heuristic minds stand for good ones.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    reviewed = reviews.where("id IS NOT NULL AND bad IS NOT NULL").groupBy("id").agg(F.max("bad").cast("int").alias("bad"))
    votes = _mapped(named, "text", lambda r, _: r.votes(), pa.int32()).join(reviewed, "id", "left")
    votes = materialize(votes.select("id", "value", F.coalesce("bad", F.lit(-1)).alias("bad")))

    counted = votes.groupBy("value", "bad").count().toPandas()
    kinds = [*zip(counted["value"].tolist(), counted["bad"].tolist())]
    patterns = np.array([[v >> k & 1 for k in range(len(LABELLERS) - 1)] + [b] for v, b in kinds], np.int8).reshape(-1, len(LABELLERS))
    counts = counted["count"].to_numpy(float)
    shares, rates = label(patterns, counts)
    labels = dict(zip(kinds, shares))

    usable = F.expr("value > 0 OR bad >= 0") if (counted["bad"] >= 0).any() else F.lit(True)
    share = F.lit(min(1.0, training_rows / max(1, votes.where(usable).count())))
    chosen = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20)
    picked = votes.where(usable & chosen).dropDuplicates(["id"])
    texts = named.where(chosen).join(picked.select("id"), "id", "left_semi").dropDuplicates(["id"])
    rows = _mapped(texts, "text", lambda r, known: r.features(known).tolist(), pa.list_(pa.int32()))
    rows = rows.select("id", F.col("value").alias("features")).join(picked, "id").orderBy("id").select("features", "value", "bad").toArrow()
    bad = np.array([labels[kind] for kind in zip(rows["value"].to_pylist(), rows["bad"].to_pylist())])
    weights, constant = fit([f.values.to_numpy() for f in rows["features"]], bad)
    # Bad documents are more frequent in training than in the corpus.
    everywhere = (shares @ counts + 1) / (counts.sum() + 2)
    trained = (bad.sum() + 1) / (len(bad) + 2)
    constant += min(0.0, np.log(everywhere / (1 - everywhere)) - np.log(trained / (1 - trained)))
    return Model(weights, constant, np.log(rates[0] / rates[1])[: len(LABELLERS) - 1])


def score(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "badness") -> DataFrame:
    """All columns of ``docs`` and ``score_col``: the odds, as a logarithm, that the document is bad.

    A null or empty text has no features but that it repeats nothing.  A column that is already
    named ``score_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.select([F.col(f"`{c}`") for c in docs.columns if c.lower() != score_col.lower()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known = model.known_prefixes()
        for batch in slices(batches):
            found = [model.badness(Reading(t.as_py()), known) for t in batch.column(text_col)]
            yield batch.append_column(score_col, pa.array(found, pa.float64()))

    return kept.mapInArrow(run, kept.withColumn(score_col, F.lit(0.0).cast("double")).schema)


def keep_good(docs: DataFrame, reviews: DataFrame, id_col: str = "doc_id", text_col: str = "text", score_col: str = "badness") -> DataFrame:
    """The documents that are more likely good than bad, with all columns and ``score_col``."""
    return score(docs, train(docs, reviews, id_col, text_col), text_col, score_col).where(F.col(score_col) <= 0)
