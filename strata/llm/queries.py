"""The operators applied to the stored tables, with production settings.

Every function takes the session and the folder of the tables and returns a
result for all rows of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, embedding_dedup, mixing, nearest, quality, secret_scan, simhash, substring_dedup, suffix_dedup, token_counts, toxicity
from strata.llm.pretokens import read_vocabulary
from strata.session import run_folder
from strata.sources.tables import read_table

# Tokens from which a document doesn't fit into a training sequence.
SEQUENCE_TOKENS = 1024


def vocabulary(name: str) -> str:
    """A vocabulary file from the folder that TOKENIZER_DIR names."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by fingerprints that differ in 4 bits or fewer."""
    found = simhash.groups(read_table(spark, data_dir, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select(F.col("id").alias("doc_id"), fingerprint.alias("fingerprint"), F.col("component").alias("component_id"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    content = vocabulary("word_bpe_49k.json")
    decoded = bpe.encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), content, decoded_col="decoded")
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, by the sources' weights."""
    taken = mixing.copies(read_table(spark, data_dir, "documents"))
    taken = taken.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("repeats"))))
    return taken.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, scanned into a new ledger: counts and places by kind."""
    found = secret_scan.scan(read_table(spark, data_dir, "documents"), run_folder(spark, "secrets") + "/ledger")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    base = F.sha2(listed(of("assign", "access", "hex")), 256).alias("base_sha256")
    return found.select(F.col("id").alias("doc_id"), *counts, base, listed("spans").alias("spans"))


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """What reviewers said of the documents that they have read: bad is junk or abuse."""
    labels = read_table(spark, data_dir, "labels")
    return labels.select(F.col("doc_id").alias("id"), F.expr("quality = 0 OR toxic = 1").alias("bad"))


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that the quality classifier keeps, with their score; junk and abuse are left out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.keep_good(docs, reviews(spark, data_dir)).select("doc_id", F.lit(True).alias("kept"), "badness")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a training sequence."""
    counted = token_counts.count_tokens(read_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"))
    return counted.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest other embeddings of every fiftieth one."""
    rows = read_table(spark, data_dir, "embeddings")
    found = nearest.search(rows, rows.where("vec_id % 50 = 0"))
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding among those of its label; the first of a group is kept."""
    found = embedding_dedup.groups(read_table(spark, data_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, those in passages of 20 words or more that occur earlier, and a digest of the rest."""
    found = substring_dedup.remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share: where they are, and a document that has them too."""
    found = suffix_dedup.shared_passages(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "start", "end", F.col("other").alias("other_doc_id"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learnt from reviews of three quarters of the documents.

    The others are held out, to tell how well the scores hold for documents that nobody has reviewed.
    """
    held_out = lambda doc_id: F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    lexicon = toxicity.learn(docs, labels.select(F.col("doc_id").alias("id"), (F.col("toxic") == 1).alias("toxic")))
    found = toxicity.score(docs, lexicon)
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return found.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score", predicted, "n_terms", "n_words")
