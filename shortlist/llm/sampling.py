"""Bounded, deterministic stratified sampling of labelled rows for model training."""

from collections import Counter
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 52


@dataclass(frozen=True)
class StratifiedSample:
    """Sampled rows, with the sampled and total row counts per label."""

    rows: DataFrame
    chosen: dict[Any, int]
    available: dict[Any, int]


def lookup_by_label(label: Column, values: dict[Any, Any]) -> Column:
    """Look up each row's label in ``values``."""
    return F.create_map(*(F.lit(part) for entry in values.items() for part in entry))[
        label
    ]


def bounded_sample(
    df: DataFrame, key: Column, label: Column, limit: int, seed: int
) -> StratifiedSample:
    """Sample up to ``limit`` rows per label, taking those with the lowest seeded hash of ``key``.

    Labels must be low-cardinality and non-null. Within a label, rows sharing a key are kept or
    dropped together. Thresholds are computed from the key and label alone and applied as a
    filter, so sampling shuffles no text and is independent of partitioning.
    """
    key_hash = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_HASH_RANGE))
    hashes = df.select(label.alias("label"), key_hash.alias("draw"))
    label_counts = dict(hashes.groupBy("label").count().collect())
    if all(count <= limit for count in label_counts.values()):
        return StratifiedSample(df, label_counts, label_counts)

    # Collect only about 2 * limit of the lowest hashes per label, enough to find the threshold.
    bounds = {
        name: _HASH_RANGE * (2 * limit + 50) / count
        for name, count in label_counts.items()
    }
    candidates = hashes.filter(
        F.col("draw") < lookup_by_label(F.col("label"), bounds)
    ).groupBy("draw", "label")
    thresholds = dict.fromkeys(label_counts, -1)
    running_counts = Counter()
    sample_counts = {}
    for hash_value, name, count in sorted(candidates.count().collect()):
        running_counts[name] += count
        if running_counts[name] <= limit:
            thresholds[name], sample_counts[name] = hash_value, running_counts[name]
    return StratifiedSample(
        df.filter(key_hash <= lookup_by_label(label, thresholds)),
        sample_counts,
        label_counts,
    )
