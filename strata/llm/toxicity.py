"""Toxicity of texts: a weighted lexicon, matched after obfuscation is undone.

The lexicon's terms are whole words and word beginnings that reviewed toxic texts
have far more often than others.  One automaton finds all of them in a text in a
single pass, and the weights found are divided by the text's length.  Phrases in which a
term is harmless are terms of the same automaton, and silence those inside them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from strata.session import materialize

# Letters of other alphabets that look like Latin ones, and signs written for letters.
LOOKALIKES = dict(zip("авеѕіјкморсухԁһԛԝαεικνορτυχ", "abesijkmopcyxdhqwaeikvoptux"))
LETTER_SIGNS = str.maketrans("013457@$", "oieastas")
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Ordinary phrases around words that are also used to insult.
EXCEPTIONS = ("clown fish", "circus clown", "clown car", "trash can", "trash bin", "take out the trash", "sore loser", "pond scum")

# Reviewed texts of either kind, at most in expectation, from which the lexicon is learnt.
TRAINING_TEXTS = 10_000
# Terms at most; those with the best evidence stay.
LEXICON_TERMS = 20_000
# Lengths of the word beginnings that can be terms.
BEGINNINGS = range(3, 9)
# Toxic texts that a term needs, and how far (as a log-likelihood ratio) chance must be from explaining them.
LEAST_TEXTS, EVIDENCE = 3, 5.0
# A term's weight is relative to the heaviest one that is possible; lighter ones are left out.
LEAST_WEIGHT = 0.4
# Weight per word that scores 0.3, and words that are added to every text so that very short ones don't score by chance.
LIMIT, FIXED_WORDS = 0.006, 20

_FOLDED = str.maketrans(LOOKALIKES | dict.fromkeys(INVISIBLE))
_SIGNS = re.compile("[013457@$]+")
_WORDS = re.compile(r"[^\W\d_]+")
# Partial counts that a task holds before it passes them on.
_HELD = 500_000
_COUNTS = pa.schema([("term", pa.string()), ("toxic", pa.bool_()), ("texts", pa.int64())])


def _letters(signs: re.Match) -> str:
    """Signs next to a letter read as letters, all others as they are."""
    text, start, end = signs.string, signs.start(), signs.end()
    inside = text[start - 1 : start].isalpha() or text[end : end + 1].isalpha()
    return signs[0].translate(LETTER_SIGNS) if inside else signs[0]


def fold(text: str | None) -> str:
    """The text's words in lower case, with a space before and after each.

    Look-alike letters become Latin, digits and signs beside letters become the letters
    they stand for, invisible characters go.
    """
    plain = _SIGNS.sub(_letters, (text or "").lower().translate(_FOLDED))
    return f" {' '.join(_WORDS.findall(plain))} "


def terms(folded: str) -> Iterator[str]:
    """What could be a term of the lexicon: every word and its beginnings, each once; and nothing, which all texts have."""
    words = set(folded.split())
    yield ""
    yield from (f" {word} " for word in words)
    yield from {f" {word[:size]}" for word in words for size in BEGINNINGS if size < len(word)}


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of toxic and other texts that have each term, in parts."""
    counts = {True: Counter(), False: Counter()}

    def parts() -> Iterator[pa.RecordBatch]:
        for toxic, held in counts.items():
            yield pa.RecordBatch.from_pydict({"term": [*held], "toxic": [toxic] * len(held), "texts": [*held.values()]}, _COUNTS)
            held.clear()

    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic")):
            counts[toxic.as_py()].update(terms(fold(text.as_py())))
            if sum(map(len, counts.values())) > _HELD:
                yield from parts()
    yield from parts()


def _most_telling(found: Mapping[str, tuple[float, int]]) -> dict[str, float]:
    """Weights without the beginnings for which one longer term stands as well."""
    covered = set()
    for term, (_, texts) in found.items():
        for size in range(BEGINNINGS[0] + 1, len(term)):
            shorter = found.get(term[:size])
            if shorter and texts >= 0.95 * shorter[1]:
                covered.add(term[:size])
    return {term: weight for term, (weight, _) in found.items() if term not in covered}


def learn(docs: DataFrame, reviews: DataFrame, id_col: str = "doc_id", text_col: str = "text", training_texts: int = TRAINING_TEXTS) -> dict[str, float]:
    """The lexicon that reviewed documents give: terms with weights of up to 1.

    ``reviews`` has ``id`` and ``toxic``, a boolean; one toxic review of several makes a
    document toxic, and null ids or reviews don't count.  About ``training_texts`` documents
    of either kind are read, chosen by hash.  Copies of a text count once.  Without
    toxic reviews the lexicon is empty.
    """
    spark = docs.sparkSession
    reviews = reviews.where("id IS NOT NULL AND toxic IS NOT NULL").select("id", "toxic")
    sizes = {row["toxic"]: row["count"] for row in reviews.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic"), training_texts / max(1, sizes.get(True, 0))).otherwise(training_texts / max(1, sizes.get(False, 0)))
    chosen = reviews.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30)).groupBy("id").agg(F.max("toxic").alias("toxic"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The ids are as few as the training texts.
    texts = texts.join(F.broadcast(chosen), "id").groupBy("text").agg(F.max("toxic").alias("toxic"))
    texts = texts.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "text")
    counted = texts.mapInArrow(_count_terms, "term string, toxic boolean, texts long")

    of = lambda toxic: F.coalesce(F.sum(F.when(F.col("toxic") == toxic, F.col("texts"))), F.lit(0))
    counted = counted.groupBy("term").agg(of(True).alias("bad"), of(False).alias("good"))
    counted = materialize(counted.where((F.col("bad") >= LEAST_TEXTS) | (F.col("term") == "")))
    everywhere = counted.where("term = ''").first()
    bad_texts, good_texts = (everywhere["bad"], everywhere["good"]) if everywhere else (0, 0)
    if not bad_texts:
        return {}
    base = bad_texts / (bad_texts + good_texts) if good_texts else 0.5
    rate = F.col("bad") / (F.col("bad") + F.col("good"))
    evidence = F.col("bad") * F.log(rate / base) + F.when(F.col("good") > 0, F.col("good") * F.log((1 - rate) / (1 - base))).otherwise(0)
    odds = lambda bad, good: F.log((bad + 0.5) / (bad_texts + 1) * (good_texts + 1) / (good + 0.5))
    counted = counted.where("term <> ''").select("term", "bad", evidence.alias("evidence"), rate.alias("rate"), odds(F.col("bad"), F.col("good")).alias("odds"))
    counted = counted.where((F.col("evidence") >= EVIDENCE) & (F.col("rate") > base))
    best = counted.orderBy(F.desc("evidence"), "term").limit(LEXICON_TERMS).collect()
    heaviest = max((row["odds"] for row in best), default=1.0)
    return _most_telling({row["term"]: (row["odds"] / heaviest, row["bad"]) for row in best if row["odds"] >= LEAST_WEIGHT * heaviest})


class Matcher:
    """Finds the terms of a lexicon in texts."""

    def __init__(self, lexicon: Mapping[str, float], exceptions: Iterable[str] = EXCEPTIONS):
        self.terms = ahocorasick.Automaton()
        for term, weight in lexicon.items():
            self.terms.add_word(term, (len(term), weight, ()))
        for phrase in map(fold, exceptions):
            starts = tuple(at for at, letter in enumerate(phrase[:-1]) if letter == " ")
            self.terms.add_word(phrase, (len(phrase), 0.0, starts))
        self.terms.make_automaton()

    def score(self, text: str | None) -> tuple[float, int, int]:
        """Toxicity from 0 to 1, the number of words that are terms, and that of all words."""
        folded = fold(text)
        weights, harmless = {}, set()
        for end, (size, weight, starts) in self.terms.iter(folded) if len(self.terms) else ():
            start = end - size + 1
            if starts:
                harmless.update(start + at for at in starts)
            else:
                # A word counts by its heaviest term.
                weights[start] = max(weight, weights.get(start, 0.0))
        found = [weight for start, weight in weights.items() if start not in harmless]
        words = folded.count(" ") - 1 if folded != "  " else 0
        density = sum(found) / (words + FIXED_WORDS)
        return density / (density + LIMIT * 7 / 3), len(found), words


def score(docs: DataFrame, lexicon: Mapping[str, float], id_col: str = "doc_id", text_col: str = "text", exceptions: Iterable[str] = EXCEPTIONS) -> DataFrame:
    """Toxicity of every document: ``id``, ``score``, ``n_terms`` and ``n_words``.

    A document is toxic from a score of 0.3, which a term of weight 1 among 147 words
    reaches.  Null and empty texts score 0.  Repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast((dict(lexicon), tuple(exceptions)))
    names = ["id", "score", "n_terms", "n_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(*shared.value)
        for batch in batches:
            found = [matcher.score(text.as_py()) for text in batch.column("text")]
            values = [pa.array(column, kind) for column, kind in zip(zip(*found) if found else [()] * 3, (pa.float64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *values], names)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kinds = (DoubleType(), LongType(), LongType())
    return rows.mapInArrow(run, StructType([rows.schema["id"], *map(StructField, names[1:], kinds)]))
