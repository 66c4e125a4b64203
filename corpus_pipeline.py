"""From raw documents to token ids: the stages of preparing a training corpus.

Every stage takes the session, the documents that the stage before has left, and the
folder of the tables.  ``run`` stores each stage's result and reads it again, so a
lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, mixing, quality, queries, secret_scan, simhash
from strata.session import run_folder
from strata.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out junk and abuse."""
    return quality.keep_good(docs, queries.reviews(spark, data_dir)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.deduplicate(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask passwords and keys in the texts."""
    masked = secret_scan.mask(docs, run_folder(spark, "secrets") + "/ledger")
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn the texts into token ids, beside what these decode to."""
    vocabulary = queries.vocabulary("word_bpe_49k.json")
    return bpe.encode(docs.select("doc_id", "lang", "source", "text"), vocabulary, decoded_col="decoded").drop("text")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("secret scan", mask_secrets),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the table of documents."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
