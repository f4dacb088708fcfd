"""Scratch stores and files for named queries that write data."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shortlist.sources.csv_files import read_written_csv, write_csv
from shortlist.sources.inputs import Inputs
from shortlist.sources.scratch import create_scratch_dir
from shortlist.sources.store import RecommendationStore, RejectedRowsError

log = logging.getLogger(__name__)


def create_empty_store(spark: SparkSession) -> RecommendationStore:
    """Create an empty store in a new scratch directory."""
    return RecommendationStore(spark, create_scratch_dir(spark, "store"))


def copy_store(inputs: Inputs) -> RecommendationStore:
    """Create a scratch store populated with the input recommendations."""
    store = create_empty_store(inputs.spark)
    store.adopt(inputs.recommendations)
    return store


def round_trip_csv(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as CSV to a scratch directory and read it back."""
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, label)}/{label}.csv"
    write_csv(df, path)
    return read_written_csv(spark, path, df.schema)


@contextmanager
def failure_reported(job: str) -> Iterator[None]:
    """Log and suppress ``RejectedRowsError`` so the query can still return the store's contents."""
    try:
        yield
    except RejectedRowsError as error:
        log.error("%s failed: %s", job, error)
