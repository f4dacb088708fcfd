"""Materialize and cache intermediate results in ways that tolerate executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from shortlist.session import is_single_process
from shortlist.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to all executors.

    Only single-process sessions can fall back to the local temporary directory.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_single_process(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    return Folder(spark, get_shared_folder(spark)).make_temporary(f"shortlist-{label}")


def temporary_scratch_dir(
    spark: SparkSession, label: str
) -> AbstractContextManager[str]:
    """Provide an empty directory on shared storage that is deleted when the context exits."""
    return Folder(spark, get_shared_folder(spark)).temporary(f"shortlist-{label}")


def write_and_reread(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet to the new directory ``path`` and read them back."""
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` to a scratch table and read them back.

    This truncates the lineage and lets Spark plan downstream joins using the table's actual size.
    The table is kept until the application exits, so lazy results can safely depend on it.
    """
    return write_and_reread(
        rows, f"{create_scratch_dir(rows.sparkSession, label)}/rows"
    )


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the scratch table when the context exits."""
    with temporary_scratch_dir(rows.sparkSession, label) as scratch_dir:
        yield write_and_reread(rows, f"{scratch_dir}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lost cache blocks are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
