"""Mixing sources to target weights by Pareto order sampling.

Every source has a target in words.  If it is more than the source holds, all
documents are first taken as often as fits: those copies are certain.  What is
left is a sample of fixed size in words.  Each document gets random odds,
divided by its odds of inclusion, and documents are taken in this order
until the words are reached.  Longer documents have better odds, as they have more to learn from.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.words import word_count
from strata.session import materialize

# Most often that one document may be taken.
MOST_COPIES = 3
# Weights of the sources, in the sources' order, from the start again after the last.
WEIGHTS = (5, 2, 1)
# Steps in which the order of a source's documents is cut to find where the sample ends.
STEPS = 65_536


def targets(sources: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``target``: the source's share of all words by ``weight``.

    ``sources`` has ``source``, ``source_size`` and ``weight`` (above 0).  No target is above
    ``most_copies`` times the source's size; what is cut off goes to the others
    by weight, again and again until none is above.  This ends at one price per
    weight: the highest that any number of the sources with least words per
    weight, being full, leaves to the others.
    """
    before = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.partitionBy()
    full, full_weight = (F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("source_size", "weight"))
    price = (F.sum("source_size").over(all_rows) - most_copies * full) / (F.sum("weight").over(all_rows) - full_weight)
    priced = sources.withColumn("price", price)
    share = F.max("price").over(all_rows) * F.col("weight")
    return priced.withColumn("target", F.least(share, (most_copies * F.col("source_size")).cast("double"))).drop("price")


def cyclic_weights(sources: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Add ``weight``: the given weights in turn, by the sources' code points, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def _first_fits(frame: pd.DataFrame) -> pd.DataFrame:
    """The documents of one step, in order, that fit into what is left of the target."""
    frame = frame.sort_values(["order", "id", "digest"], ignore_index=True)
    left = frame["left"].iloc[0]
    taken = []
    for words in frame["words"]:
        taken.append(words <= left)
        left -= words * taken[-1]
    frame["taken"] = taken
    return frame.loc[frame["taken"], ["source", "id", "digest", "words"]]


def _own_source() -> Column:
    return F.col("source").eqNullSafe(F.col("of"))


def _sample(ranked: DataFrame) -> DataFrame:
    """The documents to take once more than is certain: ``source``, ``id``, ``digest`` and ``words``.

    ``ranked`` has documents with words in ``step``s of their order, and the words ``left`` of the source's target.

    In each round whole steps are taken up to the one that exceeds what is left, and of that one the
    documents that fit.  Then the round is repeated beyond it, without the documents that are longer than what is left
    now, until none is left that fits.  Little is left after the first round, so that few follow.
    """
    taken, open_sources = [], ranked.select("source", "left").distinct().select(F.col("source").alias("of"), F.lit(-1).cast("long").alias("after"), F.col("left").alias("rest"))
    columns = ["source", "id", "digest", "words"]
    while True:
        open_sources = materialize(open_sources)
        fitting = ranked.join(open_sources, _own_source()).where("step > after AND words <= rest")
        steps = fitting.groupBy("source", "step", "rest").agg(F.sum("words").alias("words"))
        so_far = F.sum("words").over(Window.partitionBy("source").orderBy("step"))
        ends = steps.withColumn("so_far", so_far).where("so_far > rest").groupBy(F.col("source").alias("end_of"))
        ends = ends.agg(F.min_by(F.struct("step", (F.col("rest") - F.col("so_far") + F.col("words")).alias("left")), "step").alias("end"))
        ends = materialize(ends)
        placed = fitting.join(ends, F.col("source").eqNullSafe(F.col("end_of")), "left")
        taken.append(placed.where("end IS NULL OR step < end.step").select(columns))
        last = placed.where("step = end.step").select("source", "id", "digest", "order", "words", F.col("end.left").alias("left"))
        last = materialize(last.groupBy("source").applyInPandas(_first_fits, last.select(columns).schema))
        taken.append(last)
        if ends.isEmpty():
            break
        filled = last.groupBy(F.col("source").alias("of")).agg(F.sum("words").alias("filled"))
        rest = F.col("end.left") - F.coalesce("filled", F.lit(0))
        open_sources = ends.join(filled, F.col("end_of").eqNullSafe(F.col("of")), "left").select(F.col("end_of").alias("of"), F.col("end.step").alias("after"), rest.alias("rest"))
    return reduce(DataFrame.unionAll, taken)


def copies(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    most_copies: int = MOST_COPIES,
    preference: Column | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``source``, ``id``, ``digest`` (hash of the text), ``size`` (words),
    ``repeats`` (equal rows), ``source_size``, ``target`` and ``copies``, with one row for
    each group of rows that share all of the first three; all of them are taken
    equally often.  ``preference`` multiplies a document's odds of inclusion,
    above 0 and null for 1; without it they grow with the logarithm of the document's words.
    The same documents and seed give the same mix.  Null texts have no words;
    null sources are one source, with its own target.  A source without words has a target of 0.
    """
    liking = F.coalesce(preference, F.lit(1.0)).cast("double") if preference is not None else F.lit(None).cast("double")
    rows = docs.select(
        F.col(source_col).alias("source"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), word_count(F.col(text_col)).alias("size"), liking.alias("liking")
    ).withColumn("liking", F.coalesce("liking", F.log(F.col("size") + F.lit(2.0))))
    rows = materialize(rows.groupBy("source", "id", "digest", "size").agg(F.count("*").alias("repeats"), F.max("liking").alias("liking")))
    words = F.col("size") * F.col("repeats")

    sources = rows.groupBy("source").agg(F.sum(words).alias("source_size"))
    sources = targets(cyclic_weights(sources, weights), most_copies)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    sources = sources.withColumn("certain", F.floor(rate + 1e-12).cast("int")).withColumn("left", F.col("target") - F.col("certain") * F.col("source_size"))
    sources = materialize(sources.drop("weight").withColumnRenamed("source", "of"))

    chance = F.greatest(F.least(F.try_divide("left", "source_size"), F.lit(1 - 1e-12)), F.lit(1e-12))
    luck = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", "digest"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    order = (luck / (1 - luck)) / (F.col("liking") * chance / (1 - chance))
    # The order runs from 0 without end, and the sample ends around 1: deal it to steps between 0 and 1.
    step = F.floor(STEPS * order / (1 + order))
    ranked = rows.join(sources, _own_source()).withColumn("order", F.coalesce(order, F.lit(0.0))).withColumn("step", F.coalesce(step, F.lit(0)))
    ranked = materialize(ranked.withColumn("words", words).drop("of", "liking"))

    sample = materialize(_sample(ranked.where("left > 0 AND words > 0").select("source", "id", "digest", "order", "step", "words", "left")))
    # One more document where the target is then missed by less.
    sampled = sample.groupBy(F.col("source").alias("of")).agg(F.sum("words").alias("sampled"))
    keys = [F.xxhash64("source", "id").alias("key"), *[F.col(c).alias(f"f_{c}") for c in ("source", "id", "digest")]]
    same = (F.xxhash64("source", "id") == F.col("key")) & (F.col("digest") == F.col("f_digest")) & F.col("id").eqNullSafe(F.col("f_id")) & F.col("source").eqNullSafe(F.col("f_source"))
    others = ranked.where((F.col("certain") < most_copies) & (F.col("left") > 0) & (F.col("words") > 0)).join(sample.select(keys), same, "left_anti")
    shortest = others.groupBy("source", "left").agg(F.min_by(F.struct("id", "digest", "words"), F.struct("words", "order", "id", "digest")).alias("next"))
    missing = F.col("left") - F.coalesce("sampled", F.lit(0))
    shortest = shortest.join(sampled, _own_source(), "left").where(F.col("next.words") < 2 * missing).select("source", "next.*")
    found = ranked.join(sample.unionAll(shortest.select(sample.columns)).select(keys), same, "left").withColumn("copies", F.col("certain") + F.col("key").isNotNull().cast("int"))
    return found.select("source", "id", "digest", "size", "repeats", "source_size", "target", "copies")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **settings) -> DataFrame:
    """The mixed documents with all their columns, as many rows of each as ``copies`` says."""
    taken = copies(docs, id_col=id_col, text_col=text_col, source_col=source_col, **settings).where("copies > 0")
    taken = taken.select(F.xxhash64("source", "id", "digest").alias("key"), F.col("digest").alias("own"), "copies")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(text_col).alias("digest"), F.xxhash64(source_col, id_col, F.xxhash64(text_col)).alias("of"))
    rows = rows.join(taken, (F.col("of") == F.col("key")) & (F.col("digest") == F.col("own")))
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
