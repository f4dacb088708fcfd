"""Atomic, non-destructive overwrites for exports, downstream outputs and reports.

Spark's overwrite mode clears the directory before writing, so a failed job would leave no output
and a mistyped path would destroy existing data. Instead, each write creates a new version in its
own directory, and the highest-numbered commit file points to the current version::

    <output>/editions/<id>/part-....csv
    <output>/commits/00000002.json
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shortlist.sources.commits import commit, get_latest_version
from shortlist.sources.files import Folder

_EDITIONS = "editions"


class Output:
    """A versioned output at ``path``. Unversioned external files or directories are read as is."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._root = Folder(spark, path)

    def replace(self, write_fn: Callable[[str], None]) -> str:
        """Write a new version with ``write_fn``, commit it on success, and return its path."""
        if self._root.is_file():
            raise FileExistsError(
                f"{self._root.uri} is a file, not a folder to write to"
            )
        base_version = get_latest_version(self._root)
        version_dir = f"{_EDITIONS}/{uuid.uuid4().hex}"
        write_fn(f"{self._root.uri}/{version_dir}")
        commit(self._root, base_version, [version_dir])
        return f"{self._root.uri}/{version_dir}"

    def current(self) -> str:
        """Return the path of the current version, or the root path if nothing is committed."""
        return "/".join([self._root.uri, *self._committed()])

    def size(self) -> int | None:
        """Return the size of the current version in bytes, or ``None`` if there is none."""
        return next(map(self._root.size_of, self._committed()), None)

    def superseded_folders(self) -> list[str]:
        """List superseded and uncommitted versions, which can be deleted once no job uses them."""
        version_dirs = {
            f"{_EDITIONS}/{name}" for name in self._root.subfolders(_EDITIONS)
        }
        return [
            f"{self._root.uri}/{name}"
            for name in sorted(version_dirs - set(self._committed()))
        ]

    def _committed(self) -> list[str]:
        return [] if self._root.is_file() else get_latest_version(self._root).folders


def replace_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Atomically replace the Parquet output at ``path`` with ``rows`` and read it back."""
    spark = rows.sparkSession
    output_path = Output(spark, path).replace(
        lambda version_path: rows.write.parquet(version_path, partitionBy=partition_by)
    )
    return spark.read.schema(rows.schema).parquet(output_path).select(rows.columns)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of the Parquet output at ``path``."""
    return spark.read.parquet(Output(spark, path).current())
