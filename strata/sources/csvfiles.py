"""Raw CSV files: every column a nullable string, named by the header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_raw_csv(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    options: dict[str, str] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read headed CSV files with every column a nullable string.

    No type inference and no trimming: blanks, tabs and no-break spaces in
    quoted fields survive.  Doubled double quotes inside a quoted field are
    read as one quote.  An empty unquoted field is NULL, while an empty quoted
    field is the empty string.  Extra ``options`` pass straight to the reader.

    All files of a folder have the same header; one whose columns are named or
    ordered otherwise fails the read, instead of filling the wrong columns.

    Files are split across tasks; pass ``multiline=True`` only when quoted
    fields contain line breaks, since a multi-line file is read by one task.
    """
    reader = (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true" if multiline else "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        # No text equals NUL, so only an empty unquoted field is NULL.
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("mode", "PERMISSIVE")
        # Columns are read by place: a file whose header has another order fails the read.
        .option("enforceSchema", "false")
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.csv(path)


def write_raw_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write string columns as headed CSV that :func:`read_raw_csv` reads back unchanged.

    Values are quoted where needed (separators, quotes, line breaks); blanks
    are kept; empty text is written as ``""`` and NULL as an empty field.
    """
    as_text = df.select([F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
    (
        as_text.write.mode("overwrite")
        .option("header", "true")
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
