"""Command line for the layered jobs.

    python -m strata full-refresh --csv /landing/csv --out /warehouse/run-7
    python -m strata bronze --csv /landing/csv --out /warehouse/run-7
    python -m strata silver-build --raw /warehouse/run-7/raw_admissions --out /warehouse/run-7
    python -m strata silver-merge --history H --changes C --out /warehouse/run-8
    python -m strata gold --history /warehouse/run-8/patient_history --out /warehouse/run-8
    python -m strata incremental --feed F --key-map M --history H --out /warehouse/run-9

Each command prints the row counts of what it stored.  Paths may be any
Hadoop file system URI; the Spark master and settings come from
``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans import layers
from strata.session import build_session


def _counts(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m strata", description="Layered admissions jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    for name, text in (("full-refresh", "raw CSV to history and summary tables"), ("bronze", "raw CSV to the raw layer")):
        p = sub.add_parser(name, help=text)
        p.add_argument("--csv", required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--multiline", action="store_true", help="quoted fields contain line breaks")
    p = sub.add_parser("silver-build", help="raw layer to key map, history and quality reports")
    p.add_argument("--raw", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("silver-merge", help="merge change batches into a stored history")
    p.add_argument("--history", required=True)
    p.add_argument("--changes", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("gold", help="publish the seven summary tables")
    p.add_argument("--history", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("incremental", help="load later raw file drops into the history")
    p.add_argument("--feed", required=True)
    p.add_argument("--key-map", required=True)
    p.add_argument("--history", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--applied-files", help="ledger of files applied by an earlier run")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"strata-{args.command}")
    read = spark.read.parquet
    if args.command == "full-refresh":
        result = layers.full_refresh(spark, args.csv, args.out, args.multiline)
    elif args.command == "bronze":
        result = _counts(layers.bronze(spark, args.csv, args.out, args.multiline), layers.RAW_LAYER)
    elif args.command == "silver-build":
        result = _counts(layers.silver_build(spark, read(args.raw), args.out), layers.HISTORY)
    elif args.command == "silver-merge":
        result = _counts(layers.silver_merge(spark, read(args.history), read(args.changes), args.out), layers.HISTORY)
    elif args.command == "gold":
        result = layers.gold(spark, read(args.history), args.out)
    else:
        applied = read(args.applied_files) if args.applied_files else None
        merged = layers.incremental_load(spark, read(args.feed), read(args.key_map), read(args.history), args.out, applied)
        result = _counts(merged, layers.HISTORY)
    for row in result.collect():
        print(f"{row['table_name']}\t{row['row_count']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
