"""Grouping the spelling variants of a corpus's words.

Words are near if one inserted, deleted or replaced letter makes them equal.  To find such
pairs without comparing all words, each word is looked at through its rarest pairs of
neighbouring letters.  Two of these that don't overlap are its pivots.  One edit can hit only one of
them, so near words share a pivot, and it is also among the other word's rarest ones.  Everything on
the side of the pivot away from the edit is equal too, which fixes the pivot's position, and so is one half of what is
beyond it.  Together they are the key of an equality join, whose pairs are then verified.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import materialize

LETTERS = r"A-Za-zÀ-ÿ"
LEAST_LENGTH, LEAST_COUNT = 5, 3
# One edit changes at most two bigrams, so of any three one stays as it is.
PREFIX = 3
# How much more frequent the proper form of a word must be.
FORM_RATIO = 2


def occurrences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_length: int = LEAST_LENGTH) -> DataFrame:
    """``id`` and ``word`` for each run of at least ``least_length`` letters, with A to Z in lower case."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    runs = docs.select(F.col(id_col).alias("id"), F.explode(runs).alias("run"))
    # Most words have no capital: they needn't be translated.
    lowered = F.when(F.lower("run") == F.col("run"), F.col("run"))
    lowered = lowered.otherwise(F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return runs.select("id", lowered.alias("word"))


def count_words(words: DataFrame, word_col: str = "word", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Different words that are long and frequent enough, and how often each occurs: ``word`` and ``n``."""
    words = words.select(F.col(word_col).alias("word")).where(F.length("word") >= least_length)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def pivots(bigrams: list[tuple[int, int]]) -> tuple[int, int]:
    """Positions of the two bigrams that don't overlap and are rarest together.

    ``bigrams`` are positions, in order, and frequencies.  The rarest one that ended before
    a position is carried along, so each bigram is tried with that one alone.
    """
    best, first, ended = None, None, 0
    for at, count in bigrams:
        while bigrams[ended][0] <= at - 2:
            earlier, earlier_count = bigrams[ended]
            if first is None or earlier_count < first[0]:
                first = earlier_count, earlier
            ended += 1
        if first and (best is None or first[0] + count < best[0]):
            best = first[0] + count, first[1], at
    return best[1:]


def rarest(word: str, ranks: Mapping[str, tuple[int, int]]) -> tuple[int, list[int], tuple[int, int]]:
    """The rank up to which a word's bigrams are among its rarest, where these stand, and the pivots.

    ``ranks`` has every bigram's place by frequency, and the frequency.  Repeated bigrams have one
    rank, and are among the rarest together.
    """
    own = [ranks[word[at : at + 2]] for at in range(len(word) - 1)]
    last = sorted(own)[PREFIX - 1][0]
    found = [(at, count) for at, (rank, count) in enumerate(own) if rank <= last]
    return last, [at for at, _ in found], pivots(found)


def _keys(sides: DataFrame, shifts: list[int]) -> DataFrame:
    """Index keys of words that are equal up to ``size`` letters from an end, and in half of the rest.

    One edit in the rest leaves its near or its far half as it is.  The halves are those of the word that is
    found, so the one that looks has keys for each length (``shifts`` from its own) that this may have.
    """
    spelled = F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word"))
    rest = (F.length("word") - F.col("size") + F.col("shift")).cast("int")
    sides = sides.withColumn("spelled", spelled).withColumn("shift", F.explode(F.array(*map(F.lit, shifts))))
    sides = sides.withColumn("rest", rest).where("rest >= 0").withColumn("near_half", F.explode(F.array(F.lit(True), F.lit(False))))
    near = F.expr("substring(spelled, 1, size + rest div 2)")
    far = F.expr("concat(substring(spelled, 1, size), right(spelled, rest - CAST(rest div 2 AS INT)))")
    key = F.xxhash64("backwards", "size", "rest", "near_half", F.when(F.col("near_half"), near).otherwise(far))
    return sides.select(key.alias("key"), "last", "word", "n")


def links(words: DataFrame) -> DataFrame:
    """All pairs of near words, in both directions: ``word``, ``near`` and ``near_n``.

    ``words`` has different words of at least four letters, and their ``n``.
    """
    bigrams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda at: F.substr("word", at, F.lit(2)))
    counted = words.select(F.explode(bigrams).alias("bigram")).groupBy("bigram").count()
    # There are 116 letters, so at most 13,456 bigrams.
    counts = sorted((row["count"], row["bigram"]) for row in counted.collect())
    shared = words.sparkSession.sparkContext.broadcast({bigram: (rank, count) for rank, (count, bigram) in enumerate(counts)})

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [rarest(word, shared.value) for word in batch.column("word").to_pylist()]
            columns = {"last": [f[0] for f in found], "places": [f[1] for f in found], "pivots": [f[2] for f in found]}
            kinds = pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32())
            columns = [pa.array(values, kind) for values, kind in zip(columns.values(), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), *columns], ["word", "n", "last", "places", "pivots"])

    picked = materialize(words.select("word", "n").mapInArrow(pick, "word string, n long, last int, places array<int>, pivots array<int>"))
    # A side is what an edit beyond it leaves as it is: a bigram and all before it, or all after it.
    before = lambda at: F.struct(F.lit(False).alias("backwards"), (at + 2).alias("size"))
    after = lambda at: F.struct(F.lit(True).alias("backwards"), (F.length("word") - at).alias("size"))
    # An edit is after the first pivot or before the second one.
    looking = F.explode(F.array(before(F.col("pivots")[0]), after(F.col("pivots")[1])))
    found = F.explode(F.flatten(F.transform("places", lambda at: F.array(before(at), after(at)))))
    a, b = (
        _keys(picked.select("word", "n", "last", sides.alias("side")).select("word", "n", "last", "side.*"), shifts).alias(name)
        for name, sides, shifts in (("a", looking, [-1, 0, 1]), ("b", found, [0]))
    )
    # The word whose rarest bigrams end first looks for the other.
    near = (F.col("a.key") == F.col("b.key")) & (F.col("a.last") <= F.col("b.last")) & (F.levenshtein("a.word", "b.word", 1) == 1)
    pairs = a.join(b, near).select(F.col("a.word").alias("word"), F.col("a.n").alias("n"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n"))
    # Both directions come from one pass over the pairs.
    ways = F.explode(F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(ways.alias("way")).select("way.*").groupBy("word", "near").agg(F.first("near_n").alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each ``word`` leads to, by following ``root`` from word to word.

    Every round doubles how far a word sees, and a form is at least twice as frequent as its
    word, so a few rounds are enough.
    """
    while True:
        forms = materialize(forms)
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if forms.join(further, "root", "left_semi").isEmpty():
            return forms
        forms = forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def variants(words: DataFrame) -> DataFrame:
    """Every word with its proper form: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` has different words and their ``n``, as :func:`count_words` gives them.  The form is the most frequent near
    word, the first in code-point order of equally frequent ones, if it is at least twice as frequent as the word; else null.
    The root is the last form on the way from form to form, or the word itself.
    """
    words = materialize(words.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("least"), F.col("near").alias("form")))
    nearest = links(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(nearest, "word", "left")
    proper = -F.col("best.least") >= FORM_RATIO * F.col("n")
    found = materialize(
        found.select(
            "word", F.when(proper, F.col("best.form")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(proper, -F.col("best.least")).alias("form_n"),
        )
    )
    roots = _roots(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    found = found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
    return found.select("word", "form", "root", "n", "n_near", "form_n")
