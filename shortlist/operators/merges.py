"""Merge existing and new rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_rows(existing: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert ``updates`` into ``existing`` by ``keys``. Each side is computed once."""
    values = F.struct(*(name for name in existing.columns if name not in keys))
    existing_values = existing.select(*keys, values.alias("old"))
    joined = existing_values.join(
        updates.select(*keys, values.alias("new")), keys, "full"
    )
    return joined.select(*keys, F.coalesce("new", "old").alias("kept")).select(
        *keys, "kept.*"
    )


def sum_by(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum each measure, preserving its column name."""
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))
