"""Parquet tables with atomic commits.

Spark reads and writes the data; ``shortlist.sources.commits`` tracks the active directories::

    <table>/data/write=<id>/date=2024-12-20/part-....parquet
    <table>/commits/00000007.json

A table expects one writer at a time. A writer that detects a concurrent commit fails instead of
overwriting it.
"""

import math
import time
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shortlist.session import shuffle_partitions
from shortlist.sources.commits import (
    CommitMetadata,
    Version,
    commit,
    get_latest_version,
)
from shortlist.sources.files import Folder
from shortlist.sources.scratch import cached

# Values of the partition column; ``None`` selects all partitions.
PartitionValues = Collection[Any] | None
TransformFn = Callable[[DataFrame], DataFrame]
MergeFn = Callable[[DataFrame, DataFrame], DataFrame]

SPLIT_COLUMN = "_share"
# Assume about a month of daily partitions when a write does not specify its partitions.
_TYPICAL_PARTITION_COUNT = 30
# How long readers can keep using a version after it has been superseded.
READER_GRACE_PERIOD = timedelta(hours=1)


def read_partition_dirs(
    spark: SparkSession, base_path: str, dirs: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet data from zero or more ``name=value`` directories under ``base_path``."""
    if not dirs:
        null_cols = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return spark.range(0).select(null_cols).limit(0)
    reader = spark.read.schema(schema).option("basePath", base_path)
    return reader.parquet(*(f"{base_path}/{name}" for name in dirs)).select(
        schema.names
    )


class ParquetTable:
    """A Parquet table at ``path``, optionally partitioned by a single column.

    Partition values must be non-null dates, numbers or simple strings. With ``cluster_by``, rows
    are colocated in files by the first clustering column and each file is sorted, so readers can
    use Parquet statistics to skip most of a partition. ``notes`` passed to a write are metadata
    committed atomically with its data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.schema = schema
        self._root = Folder(spark, path)
        self._partition_by = [partition_by] if partition_by else []
        self._cluster_by = list(cluster_by)
        # Directories written by this instance, mapped to when they were superseded (inf if never).
        self._own_folders: dict[str, float] = {}

    def version(self) -> Version:
        """Return the latest version."""
        return get_latest_version(self._root)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version().number > 0

    def partitions(self) -> list[str]:
        """Return the values of non-empty partitions as sorted strings, without scanning data."""
        return sorted(set(map(_parse_partition_value, self.version().folders)))

    def read(self, partitions: PartitionValues = None) -> DataFrame:
        """Read the current version, optionally restricted to the given partitions."""
        return self._scan(
            _split_dirs_by_partition(self.version().folders, partitions)[0]
        )

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            commit(self._root, Version(), [])

    def append(self, df: DataFrame, notes: CommitMetadata | None = None) -> DataFrame:
        """Append ``df`` without scanning existing data, and read the appended rows back."""
        base_version = self.version()
        new_dirs = self._write(df)
        commit(self._root, base_version, base_version.folders + new_dirs, notes)
        return self._scan(new_dirs)

    def deal(self, df: DataFrame, partitions: Sequence[Any]) -> DataFrame:
        """Repartition rows of ``partitions`` into one task per file, indexed by ``SPLIT_COLUMN``.

        A final aggregation grouped by that column then needs no shuffle, nor does writing its
        result with ``dealt=True``. Splits are never subdivided, so ``df`` must not be skewed on
        the first ``cluster_by`` column. Rows from separate calls are written to separate files.
        """
        partition_count = len(partitions)
        splits_per_partition = math.ceil(
            shuffle_partitions(self.spark) / partition_count
        )
        partition_index = (
            F.array_position(F.lit(list(partitions)), F.col(self._partition_by[0])) - 1
        )
        split_id = partition_index * splits_per_partition + F.pmod(
            F.xxhash64(self._cluster_by[0]), F.lit(splits_per_partition)
        )
        return df.withColumn(SPLIT_COLUMN, split_id.cast("int")).repartitionById(
            partition_count * splits_per_partition, SPLIT_COLUMN
        )

    def replace(
        self, df: DataFrame, partitions: PartitionValues = None, *, dealt: bool = False
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``df``.

        Set ``dealt`` to skip the shuffle if ``df`` was already repartitioned by :meth:`deal`.
        """
        self.rewrite(lambda existing_df: df, partitions, dealt=dealt)

    def rewrite(
        self,
        transform_fn: TransformFn,
        partitions: PartitionValues = None,
        notes: CommitMetadata | None = None,
        *,
        dealt: bool = False,
    ) -> None:
        """Rewrite the given partitions, or the whole table, by applying ``transform_fn``."""
        base_version = self.version()
        replaced_dirs, retained_dirs = _split_dirs_by_partition(
            base_version.folders, partitions
        )
        new_dirs = self._write(
            transform_fn(self._scan(replaced_dirs)), partitions, dealt
        )
        commit(self._root, base_version, retained_dirs + new_dirs, notes)
        self._retire(replaced_dirs)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: MergeFn,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Rewrite the partitions in ``updates_df`` as ``merge_fn(existing_df, updates_df)``."""
        if not self._partition_by:
            self.rewrite(
                lambda existing_df: merge_fn(existing_df, updates_df), notes=notes
            )
            return
        with cached(updates_df):
            partitions = [
                row[0]
                for row in updates_df.select(self._partition_by).distinct().collect()
            ]
            self.rewrite(
                lambda existing_df: merge_fn(existing_df, updates_df), partitions, notes
            )

    def compact(self, compact_fn: TransformFn, max_writes: int) -> None:
        """Compact partitions that span more than ``max_writes`` writes using ``compact_fn``."""
        write_counts = Counter(map(_parse_partition_value, self.version().folders))
        to_compact = [
            partition for partition, count in write_counts.items() if count > max_writes
        ]
        if to_compact:
            self.rewrite(compact_fn, to_compact)

    def hand_over(
        self, partitions: Collection[Any], sink_fn: Callable[[DataFrame], None]
    ) -> None:
        """Pass the partitions' rows to ``sink_fn``, then drop them from the table on success."""
        base_version = self.version()
        dropped_dirs, retained_dirs = _split_dirs_by_partition(
            base_version.folders, partitions
        )
        sink_fn(self._scan(dropped_dirs))
        commit(self._root, base_version, retained_dirs)
        self._retire(dropped_dirs)

    def purge(self, retention: timedelta = READER_GRACE_PERIOD) -> list[str]:
        """Delete directories that this instance wrote and superseded at least ``retention`` ago.

        Returns the deleted directory names. Data written by other runs is never deleted;
        :meth:`superseded_folders` lists it for the storage owner to clean up.
        """
        cutoff = time.monotonic() - retention.total_seconds()
        expired_dirs = [
            name
            for name, superseded_at in self._own_folders.items()
            if superseded_at <= cutoff
        ]
        for name in expired_dirs:
            self._root.remove(f"data/{name}")
            del self._own_folders[name]
        return expired_dirs

    def superseded_folders(self) -> list[str]:
        """List the data directories that the current version does not reference.

        They can be deleted once no running job is reading an older version or writing a new one.
        """
        write_dirs = self._root.subfolders("data")
        unused_dirs = {
            name
            for write_dir in write_dirs
            for name in self._partitions_in(write_dir) or [write_dir]
        }
        unused_dirs -= set(self.version().folders)
        return [f"{self._root.uri}/data/{name}" for name in sorted(unused_dirs)]

    def _retire(self, dirs: list[str]) -> None:
        self._own_folders |= dict.fromkeys(
            self._own_folders.keys() & dirs, time.monotonic()
        )

    def _scan(self, dirs: list[str]) -> DataFrame:
        return read_partition_dirs(
            self.spark, f"{self._root.uri}/data", dirs, self.schema
        )

    def _write(
        self, df: DataFrame, partitions: PartitionValues = None, dealt: bool = False
    ) -> list[str]:
        """Write ``df`` to an uncommitted location and return the new directories."""
        df = df.to(self.schema)
        if self._cluster_by:
            partition_count = (
                len(partitions) if partitions else _TYPICAL_PARTITION_COUNT
            )
            df = self._clustered(df, partition_count, dealt)
        write_dir = f"write=w{uuid.uuid4().hex}"
        df.write.parquet(
            f"{self._root.uri}/data/{write_dir}", partitionBy=self._partition_by
        )
        new_dirs = self._partitions_in(write_dir) if self._partition_by else [write_dir]
        self._own_folders |= dict.fromkeys(new_dirs, math.inf)
        return new_dirs

    def _clustered(self, df: DataFrame, partition_count: int, dealt: bool) -> DataFrame:
        """Hash each partition into enough splits for full parallelism, and sort within them.

        Spark coalesces small splits and subdivides large ones. A global sort would also work, but
        range partitioning recomputes the input to sample it. If ``dealt`` is set, ``df`` is
        already repartitioned and is only sorted.
        """
        if not dealt:
            task_count = shuffle_partitions(self.spark)
            splits_per_partition = math.ceil(2 * task_count / partition_count)
            df = (
                df.withColumn(
                    SPLIT_COLUMN,
                    F.pmod(
                        F.xxhash64(self._cluster_by[0]), F.lit(splits_per_partition)
                    ),
                )
                .hint(
                    "rebalance",
                    max(task_count, 2 * partition_count),
                    *self._partition_by,
                    SPLIT_COLUMN,
                )
                .drop(SPLIT_COLUMN)
            )
        return df.sortWithinPartitions(*self._partition_by, *self._cluster_by)

    def _partitions_in(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}" for name in self._root.subfolders(f"data/{write_dir}")
        ]


def _parse_partition_value(folder: str) -> str:
    """Return the value in ``write=<id>/<column>=<value>``, or an empty string if unpartitioned."""
    return folder.partition("/")[2].partition("=")[2]


def _split_dirs_by_partition(
    dirs: list[str], partitions: PartitionValues
) -> tuple[list[str], list[str]]:
    """Split ``dirs`` into those that belong to the given partitions and those that do not."""
    if partitions is None:
        return dirs, []
    partition_values = {str(value) for value in partitions}
    return (
        [name for name in dirs if _parse_partition_value(name) in partition_values],
        [name for name in dirs if _parse_partition_value(name) not in partition_values],
    )
