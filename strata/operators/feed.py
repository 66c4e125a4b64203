"""Later raw file drops turned into history changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.names import normalize_name
from strata.operators import cleaning
from strata.operators import keys as K
from strata.operators.history import latest_rows_by_name
from strata.schema import ATTRIBUTES, KEY, NORMALIZED_NAME, RAW_COLUMNS, SOURCE_FILE, START


def clean_feed(feed: DataFrame) -> DataFrame:
    """Clean admissions of a feed; rows repeated within a landing file and redelivered files count once."""
    once = feed.dropDuplicates([SOURCE_FILE, *RAW_COLUMNS]) if SOURCE_FILE in feed.columns else feed
    return cleaning.clean(cleaning.type_admissions(once))


def extended_keys(clean: DataFrame, key_map: DataFrame) -> DataFrame:
    """The key map with new keys, after the largest stored one, for the names that it lacks."""
    return K.extend_key_map(key_map, clean.select(normalize_name(F.col("name")).alias(NORMALIZED_NAME)))


def latest_changes(clean: DataFrame, keys: DataFrame) -> DataFrame:
    """Each patient's latest clean admission as a change (key, attributes, start = admission date)."""
    latest = latest_rows_by_name(clean)
    return latest.join(keys.select(NORMALIZED_NAME, KEY), NORMALIZED_NAME).select(KEY, *ATTRIBUTES, F.col("admission_date").alias(START))


def feed_changes(feed: DataFrame, key_map: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The key map extended with a feed's new names, and the changes that the feed brings."""
    clean = clean_feed(feed)
    extended = extended_keys(clean, key_map)
    return extended, latest_changes(clean, extended)
