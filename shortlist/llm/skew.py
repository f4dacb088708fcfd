"""Skew handling for hot keys, with slice sizes small enough for document-level rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.operators.joins import find_hot_keys, skew_safe_join

_MIN_SLICE_ROWS = 16


def with_salt(df: DataFrame, key: str) -> DataFrame:
    """Add ``salts``, the number of salt buckets for the row's key, and ``salt``, the row's bucket.

    The salt is derived from the partition id, so it suits rows pre-aggregated within partitions,
    and a retried task produces the same salts regardless of row order. Counting the keys takes an
    extra pass. Only hot keys are broadcast: a few per task, regardless of data size.
    """
    hot_keys = F.broadcast(find_hot_keys(df, [key], _MIN_SLICE_ROWS))
    num_salts = F.coalesce("_slices", F.lit(1))
    salt = F.pmod(F.spark_partition_id(), num_salts)
    return df.join(hot_keys, F.xxhash64(key) == F.col("_key_hash"), "left").select(
        *df.columns, num_salts.alias("salts"), salt.alias("salt")
    )


def skew_safe_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a skew-safe many-to-one left join. ``right`` must be unique on ``key``."""
    return skew_safe_join(left, right, [key], "left", min_slice_rows=_MIN_SLICE_ROWS)
