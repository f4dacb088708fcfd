"""Globally ordered prefix sums, using one shuffle and no unpartitioned window.

Rows are range-partitioned by key. Cumulative range totals give each range its starting offset,
and a window within each range adds the local running total. Range boundaries are literals in
the query plan, so a retried task assigns every row to the same range.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shortlist.llm.columns import long_array
from shortlist.session import shuffle_partitions

# Ranges are hash-partitioned across tasks, so using several per task reduces skew.
_RANGES_PER_TASK = 4
_SAMPLES_PER_RANGE = 16


@dataclass(frozen=True)
class PrefixSums:
    """Per-range starting offsets for a table with a struct ``key`` and a long ``size`` column."""

    range_of_row: Column
    rows_before: list[int]
    size_before: list[int]

    @classmethod
    def of(cls, df: DataFrame) -> "PrefixSums":
        """Compute range offsets. ``df`` is scanned three times, so keep it narrow and materialized."""
        num_ranges = _RANGES_PER_TASK * shuffle_partitions(df.sparkSession)
        range_id = _range_partition_id(df, num_ranges)
        counts, sizes = [0] * num_ranges, [0] * num_ranges
        totals = df.groupBy(range_id.alias("range")).agg(F.count("*"), F.sum("size"))
        for index, count, size in totals.collect():
            counts[index], sizes[index] = count, size
        return cls(range_id, [0, *accumulate(counts)], [0, *accumulate(sizes)])

    @property
    def total_rows(self) -> int:
        return self.rows_before[-1]

    @property
    def total_size(self) -> int:
        return self.size_before[-1]

    def place(self, df: DataFrame) -> DataFrame:
        """Add the number of preceding rows as ``position`` and their total size as ``offset``.

        ``df`` must hold the same rows passed to :meth:`of`, optionally with extra columns.
        Ties on ``key`` are broken by ``size``.
        """
        window = Window.partitionBy("range").orderBy("key", "size")
        running_size = F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        rows_before = long_array(self.rows_before)[F.col("range")]
        size_before = long_array(self.size_before)[F.col("range")]
        output_cols = {
            "position": rows_before + F.row_number().over(window) - 1,
            "offset": size_before + running_size - F.col("size"),
        }
        return (
            df.withColumn("range", self.range_of_row)
            .withColumns(output_cols)
            .drop("range")
        )


def _range_partition_id(df: DataFrame, num_ranges: int) -> Column:
    """Return each row's range id by binary search over evenly spaced sampled keys.

    The choice of boundaries affects only partition balance, not correctness.
    """
    sample_interval = max(1, df.count() // (num_ranges * _SAMPLES_PER_RANGE))
    sampled_keys = df.filter(
        F.pmod(F.xxhash64("key"), F.lit(sample_interval)) == 0
    ).agg(F.sort_array(F.collect_set("key")).alias("keys"))
    stride = F.floor(F.size("keys") / num_ranges) + 1
    boundary_keys = F.filter("keys", lambda _, index: (index + 1) % stride == 0)
    boundaries_json = sampled_keys.select(F.to_json(boundary_keys)).first()[0]
    boundaries = F.from_json(
        F.lit(boundaries_json), ArrayType(df.schema["key"].dataType)
    )

    def advance(range_id: Column, step: Column) -> Column:
        above_boundary = F.get(boundaries, range_id + step - 1) < F.col("key")
        return F.when(above_boundary, range_id + step).otherwise(range_id)

    steps = [1 << power for power in reversed(range(num_ranges.bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)
