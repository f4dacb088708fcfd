"""Ingest raw CSV files into typed log tables, loading each file exactly once."""

import logging
import uuid
from contextlib import AbstractContextManager, nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shortlist.functions.dates import DayLike, serving_day
from shortlist.operators.deliveries import (
    read_deferred_lines,
    file_verdicts,
    read_inline_lines,
    records,
    filter_rejected_lines,
)
from shortlist.operators.joins import fits_broadcast
from shortlist.operators.models import build_lists_from_logs
from shortlist.schemas import (
    BOOLEAN,
    INT,
    LIST_SIZE,
    LOGS,
    LONG,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from shortlist.session import run_concurrently
from shortlist.sources.commits import commit, get_latest_version
from shortlist.sources.files import Folder
from shortlist.sources.scratch import cached, materialized
from shortlist.sources.store import Store
from shortlist.sources.tables import read_partition_dirs

log = logging.getLogger(__name__)

_FILE_REGISTRY_TABLE = "files"
_QUARANTINE_TABLE = "quarantine"

_LINEAGE_SCHEMA = build_schema(file_key=TEXT, line_no=INT)
_SCHEMAS = {
    **{
        dataset: StructType([*_LINEAGE_SCHEMA, *schema])
        for dataset, schema in LOGS.items()
    },
    _QUARANTINE_TABLE: StructType(
        [*_LINEAGE_SCHEMA, *build_schema(dataset=TEXT, reason=TEXT, line_text=TEXT)]
    ),
    _FILE_REGISTRY_TABLE: build_schema(
        file_key=TEXT,
        dataset=TEXT,
        landed_at=TIMESTAMP,
        accepted=BOOLEAN,
        data_lines=LONG,
    ),
}


class LogWarehouse:
    """A typed table per log, a quarantine table and a registry of loaded files.

    Each load adds a ``<table>/load=<id>`` partition to all four tables and publishes them in one
    atomic commit. A file is therefore registered if and only if its lines are stored, which makes
    loading idempotent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._root = Folder(spark, path)

    def load(self, files: DataFrame) -> None:
        """Load the files whose ``file_key`` is not yet registered, parsing each line once.

        A second pass runs only for large files, to distribute their lines across partitions.
        """
        base_version = get_latest_version(self._root)
        partition_dirs = [f"load=l{uuid.uuid4().hex}"]
        with self._loaded_keys(files) as loaded_keys:
            new_files = files.join(loaded_keys, "file_key", "left_anti")
            if self._write(read_inline_lines(new_files), partition_dirs[0]):
                partition_dirs.append(f"{partition_dirs[0]}-large")
                self._write(read_deferred_lines(new_files), partition_dirs[1])
        commit(self._root, base_version, [*base_version.folders, *partition_dirs])

    def log(self, dataset: str) -> DataFrame:
        """Read one typed log, including each record's source file and line number."""
        return self._read(dataset)

    def records(self) -> DataFrame:
        """Return the union of both logs with a ``dataset`` column. ``type`` is null for views."""
        ads, views = (
            self.log(name).select(
                *_LINEAGE_SCHEMA.names, F.lit(name).alias("dataset"), *schema.names
            )
            for name, schema in LOGS.items()
        )
        return ads.unionByName(views, allowMissingColumns=True)

    def quarantine(self) -> DataFrame:
        """Return rejected lines and the headers of rejected files, with rejection reasons."""
        return self._read(_QUARANTINE_TABLE)

    def files(self) -> DataFrame:
        """Return every registered file with its ``accepted`` flag and ``data_lines`` count."""
        return self._read(_FILE_REGISTRY_TABLE)

    def account(self) -> DataFrame:
        """Reconcile each file against the logs, counting loaded rows and rejected data lines."""
        loaded_counts = (
            self.records().groupBy("file_key").agg(F.count("*").alias("loaded_rows"))
        )
        files = (
            self.files()
            .join(loaded_counts, "file_key", "left")
            .fillna(0, "loaded_rows")
        )
        rejected_count = (F.col("data_lines") - F.col("loaded_rows")).alias(
            "rejected_lines"
        )
        return files.select(
            "file_key", "dataset", "accepted", "loaded_rows", rejected_count
        )

    def _read(self, table: str) -> DataFrame:
        partition_dirs = get_latest_version(self._root).folders
        return read_partition_dirs(
            self._spark, f"{self._root.uri}/{table}", partition_dirs, _SCHEMAS[table]
        )

    def _write(self, lines: DataFrame, partition_dir: str) -> int:
        """Write parsed lines to all four tables and return the number of deferred files."""

        def write_table(name: str, df: DataFrame) -> None:
            df.to(_SCHEMAS[name]).write.parquet(
                f"{self._root.uri}/{name}/{partition_dir}"
            )

        with cached(lines):
            # Counting populates the cache, which the four writes would otherwise block on.
            line_count, deferred_count = lines.agg(
                F.count("*"), F.count_if("deferred")
            ).first()
            log.info("%s: %d line(s), headers included", partition_dir, line_count)
            tables = {
                **{
                    name: records(lines).filter(F.col("dataset") == name)
                    for name in LOGS
                },
                _QUARANTINE_TABLE: filter_rejected_lines(lines),
                _FILE_REGISTRY_TABLE: file_verdicts(lines),
            }
            run_concurrently(
                self._spark, *(partial(write_table, *table) for table in tables.items())
            )
        return deferred_count

    def _loaded_keys(self, files: DataFrame) -> AbstractContextManager[DataFrame]:
        """Return a context manager over registered keys, including all that match ``files``.

        A registry too large to broadcast is semi-joined with the incoming keys. Usually few of
        them match, so the anti-join does not need to shuffle file contents.
        """
        keys = self.files().select("file_key")
        if fits_broadcast(keys):
            return nullcontext(keys)
        return materialized(
            keys.join(files.select("file_key"), "file_key", "left_semi"), "keys"
        )


def run_from_warehouse(
    logical_date: DayLike,
    warehouse: LogWarehouse,
    advertisers: DataFrame,
    store: Store,
    k: int = LIST_SIZE,
) -> None:
    """Run the daily pipeline on all records loaded so far."""
    ads = warehouse.log("ads_views")
    views = warehouse.log("product_views")
    store.upsert_lists(
        build_lists_from_logs(ads, views, advertisers, k), [serving_day(logical_date)]
    )


def run_from_raw_files(
    logical_date: DayLike,
    files: DataFrame,
    advertisers: DataFrame,
    warehouse: LogWarehouse,
    store: Store,
    k: int = LIST_SIZE,
) -> None:
    """Ingest new raw files, rank products over all loaded records and upsert the lists."""
    warehouse.load(files)
    run_from_warehouse(logical_date, warehouse, advertisers, store, k)
