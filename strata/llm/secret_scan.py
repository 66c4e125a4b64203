"""Scanning a corpus and its history for secrets, each text once per rule version.

Texts are addressed by their content.  A ledger, a stored table, holds what the
rules found in every text scanned so far.  A run scans only texts that the
ledger lacks under the current rules, wherever and however often they occur,
adds them, and joins the findings back to all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import slices
from strata.session import materialize

# Kinds of secrets in the order in which those with the same start are listed.  Each has a
# pattern, and the group and length from which a match counts.  Change VERSION with any of them.
VERSION = "1"
RULES = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    # Runs are taken whole, so shorter ones needn't be matched first.
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
# A block of a private key, from the first line that begins one to the next that ends one.
KEY_MARKERS = re.compile(r"-----(BEGIN|END) [A-Z ]*PRIVATE KEY-----")
# What stands for a secret that was taken out.
MASK = "[secret]"

SPANS = "array<struct<kind: string, start: int, end: int>>"
_LEDGER = f"rules string, blob string, spans {SPANS}"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _key_blocks(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each key block, in one pass however many have no end."""
    start = None
    for marker in KEY_MARKERS.finditer(text):
        if marker[1] == "BEGIN":
            start = marker.start() if start is None else start
        elif start is not None:
            yield start, marker.end()
            start = None


def scan_text(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end (in code points, end exclusive) of each secret, by start."""
    found = [
        (match.start(), place, match.end(), kind)
        for place, (kind, (pattern, group, least)) in enumerate(RULES.items())
        for match in pattern.finditer(text or "")
        if match.end(group) - match.start(group) >= least
    ]
    found += [(start, len(RULES), end, "pem") for start, end in _key_blocks(text or "")]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def _blob(text: str) -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [[dict(zip(("kind", "start", "end"), s)) for s in scan_text(text.as_py())] for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("blob"), pa.array(spans, _SPANS)], ["blob", "spans"])


def scan(docs: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every document, after bringing the ledger up to date.

    ``ledger`` is a folder in storage that all executors share; it is made if
    it doesn't exist.  Returns ``id``, ``blob`` (the text's SHA-256) and ``spans``, a row
    for each document.  Null texts count as empty.  Of equal texts one is
    scanned, that of the smallest id.
    """
    spark = docs.sparkSession
    spark.createDataFrame([], _LEDGER).write.mode("ignore").parquet(ledger)
    read = lambda: spark.read.schema(_LEDGER).parquet(ledger).where(F.col("rules") == VERSION)

    paths = materialize(docs.select(F.col(id_col).alias("id"), _blob(text_col).alias("blob")))
    unseen = paths.groupBy("blob").agg(F.min("id").alias("id")).join(read(), "blob", "left_anti")
    texts = docs.select(F.col(id_col).alias("own"), F.col(text_col).alias("text"), _blob(text_col).alias("content"))
    texts = texts.join(unseen, (F.col("content") == F.col("blob")) & F.col("own").eqNullSafe(F.col("id"))).select("blob", "text")
    new = texts.mapInArrow(_scan, f"blob string, spans {SPANS}")
    new.select(F.lit(VERSION).alias("rules"), "blob", "spans").write.mode("append").parquet(ledger)
    # Rows that repeat an id and text, and runs at the same time, can add a text twice.
    return paths.join(read().select("blob", "spans").dropDuplicates(["blob"]), "blob").select("id", "blob", "spans")


def mask_text(text: str, spans: list[dict]) -> str:
    """The text with a mask in place of each secret, or of several that overlap."""
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += [text[at : span["start"]], MASK]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])


def mask(docs: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with all their columns, and secrets in their texts masked.

    Documents without secrets, and null texts, stay as they are.
    """
    found = scan(docs, ledger, id_col, text_col).where("size(spans) > 0").select("blob", "spans").dropDuplicates(["blob"])
    names = [f"c{k}" for k in range(len(docs.columns))]
    at = names[docs.columns.index(text_col)]
    rows = docs.toDF(*names).withColumn("content", _blob(at)).join(found, F.col("content") == F.col("blob"), "left").select(*names, "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t.as_py() if s.as_py() is None else mask_text(t.as_py(), s.as_py()) for t, s in zip(batch.column(at), batch.column("spans"))]
            place = names.index(at)
            columns = [pa.array(texts, pa.string()) if k == place else batch.column(k) for k in range(len(names))]
            yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(run, rows.drop("spans").schema).toDF(*docs.columns)
