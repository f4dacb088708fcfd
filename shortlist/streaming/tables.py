"""Exactly-once streaming sink tables whose write cost depends only on the increment's size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.session import core_count, estimate_size_bytes
from shortlist.sources.tables import TransformFn, ParquetTable, PartitionValues

_LAST_INCREMENT_KEY = "last_increment"
# A counts partition is compacted once it contains more than this many increments.
MAX_PENDING_INCREMENTS = 16
# On-disk bytes of counts aggregated per task. They are dozens of times larger in memory.
_STORED_BYTES_PER_TASK = 2 * 2**20


class AppendOnlyTable:
    """Stores the rows of all increments, committing each increment's ID together with its rows."""

    def __init__(self, table: ParquetTable) -> None:
        self.table = table

    def add(self, df: DataFrame, increment_id: int) -> DataFrame:
        """Append the increment unless it is already committed, and return its rows."""
        if increment_id > self.table.version().notes.get(_LAST_INCREMENT_KEY, -1):
            return self.table.append(df, {_LAST_INCREMENT_KEY: increment_id})
        # Force evaluation: Spark only saves streaming state when the output is computed.
        df.write.format("noop").mode("append").save()
        return df

    def read(self) -> DataFrame:
        """Return all rows appended so far."""
        return self.table.read()


class RunningCountsTable(AppendOnlyTable):
    """Stores counts per key, appended by each increment and merged on read.

    This avoids rewriting a large partition for a few late rows. Use sum as ``combine`` for
    per-increment counts, and max for monotonically increasing totals.

    Rows are repartitioned by ``deal_by`` (the full key by default) before aggregation, so a
    downstream step grouped by ``deal_by`` needs no shuffle. To avoid skew, each ``deal_by`` value
    must have only a few keys.
    """

    def __init__(
        self,
        table: ParquetTable,
        key: Sequence[str],
        combine: Callable[[str], Column] = F.sum,
        max_pending: int = MAX_PENDING_INCREMENTS,
        deal_by: Sequence[str] = (),
    ) -> None:
        super().__init__(table)
        self._key = list(key)
        self._combine = combine
        self._max_pending = max_pending
        self._deal_by = list(deal_by or key)

    def add(self, df: DataFrame, increment_id: int) -> DataFrame:
        added_df = super().add(df, increment_id)
        self.table.compact(self._condense, self._max_pending)
        self.table.purge()
        return added_df

    def read(
        self, partitions: PartitionValues = None, narrow: TransformFn | None = None
    ) -> DataFrame:
        """Return one row per key in ``partitions``. ``narrow`` filters keys before the shuffle."""
        return self._condense(self.table.read(partitions), narrow)

    def _condense(self, df: DataFrame, narrow: TransformFn | None = None) -> DataFrame:
        """Repartition by key, scaling the partition count to the input size, then aggregate.

        Each key has at most one row per increment, so there are no hot keys, and map-side
        aggregation would keep nearly every scanned row in memory.
        """
        num_partitions = max(
            core_count(df.sparkSession),
            estimate_size_bytes(df) // _STORED_BYTES_PER_TASK,
        )
        count_columns = [name for name in df.columns if name not in self._key]
        filtered_df = narrow(df) if narrow else df
        grouped = filtered_df.repartition(num_partitions, *self._deal_by).groupBy(
            self._key
        )
        return grouped.agg(*(self._combine(name).alias(name) for name in count_columns))
