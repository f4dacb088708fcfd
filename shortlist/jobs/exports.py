"""Exports for downstream systems: sorted log files, response documents and reach sketches."""

import math
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.functions.dates import DayLike
from shortlist.operators.logs import sort_by_date
from shortlist.operators.serving import (
    FOUND,
    NO_HISTORY,
    NotFoundError,
    build_history_documents,
    build_response_documents,
)
from shortlist.operators.sketches import build_daily_reach_sketches
from shortlist.session import shuffle_partitions
from shortlist.sources.csv_files import ROWS_PER_FILE, read_written_csv, write_csv
from shortlist.sources.outputs import read_parquet, replace_parquet
from shortlist.sources.tables import ParquetTable

# Spark pads part file numbers to five digits; beyond that, filename order would not match row order.
_MAX_ORDERED_PARTS = 100_000


def export_log(
    log: DataFrame,
    path: str,
    *,
    replace: bool = True,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Write a log as CSV, sorted by date in filename order, and return the written data.

    Each task writes exactly one file, because the per-task file counter can overflow its zero
    padding. A large log is instead split into partitions of about ``rows_per_file`` rows.

    An existing export is fully overwritten, or causes an error if ``replace`` is false.
    """
    spark = log.sparkSession
    default_partitions = shuffle_partitions(spark)
    num_partitions = min(
        max(default_partitions, math.ceil(log.count() / rows_per_file)),
        _MAX_ORDERED_PARTS,
    )
    write_csv(
        sort_by_date(
            log, None if num_partitions == default_partitions else num_partitions
        ),
        path,
        0,
        replace=replace,
    )
    return read_written_csv(spark, path, log.schema)


def export_documents(store: DataFrame, path: str) -> DataFrame:
    """Write each list's JSON response, partitioned by date, and return the written data."""
    documents = build_response_documents(store).hint("rebalance", "date")
    return replace_parquet(documents, path, partition_by="date")


def export_histories(
    store: DataFrame, advertisers: DataFrame, path: str, today: DayLike | None = None
) -> DataFrame:
    """Write each known advertiser's history response for ``today`` and return the written data.

    An existing export is overwritten. Files are sorted by advertiser, so single-advertiser
    lookups can use Parquet statistics for data skipping.
    """
    documents = build_history_documents(store, advertisers, today)
    return replace_parquet(documents.sortWithinPartitions("advertiser_id"), path)


def read_exported_history(spark: SparkSession, path: str, advertiser_id: str) -> str:
    """Read an advertiser's JSON from :func:`export_histories` output or raise ``NotFoundError``."""
    predicate = (F.col("advertiser_id") == advertiser_id) & (F.col("status") == FOUND)
    row = read_parquet(spark, path).filter(predicate).first()
    if row is None:
        raise NotFoundError(NO_HISTORY)
    return row.document


def summarize_reach(
    store: DataFrame, path: str, days: Collection[date] | None = None
) -> ParquetTable:
    """Store a reach sketch per date and model at ``path``, refreshing all dates or only ``days``."""
    should_refresh = F.lit(True) if days is None else F.col("date").isin(*days)
    sketches = build_daily_reach_sketches(store.filter(should_refresh))
    table = ParquetTable(store.sparkSession, path, sketches.schema.toNullable())
    table.rewrite(
        lambda existing: existing.filter(~should_refresh).unionByName(sketches)
    )
    return table
