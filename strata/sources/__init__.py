"""Reading input tables and raw files, and writing stored layers."""

from strata.sources.csvfiles import read_raw_csv, write_raw_csv
from strata.sources.layers import publish, read_layer, stored_row_count, write_layer
from strata.sources.tables import read_table

__all__ = [
    "publish",
    "read_layer",
    "read_raw_csv",
    "read_table",
    "stored_row_count",
    "write_layer",
    "write_raw_csv",
]
