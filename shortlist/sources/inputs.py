"""Read input tables from a data directory using their declared schemas."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.operators.parsing import repartition_if_needed
from shortlist.schemas import TABLES
from shortlist.sources.csv_files import read_csv
from shortlist.sources.files import Folder
from shortlist.sources.outputs import Output
from shortlist.sources.store import RecommendationStore

_BINARY_FILE_COLUMNS = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# By default, a file stream ignores files more than a week older than its newest file.
_NO_AGE_LIMIT = {"maxFileAge": "100000d"}


class MissingTableError(FileNotFoundError):
    """Raised when a required table is missing from the data directory."""


@dataclass(frozen=True)
class Inputs:
    """Reader for a directory that stores each table as ``<name>.parquet`` or ``<name>.csv``.

    A table can be a single file or a directory, and columns are resolved by name in both formats.
    Unless ``file_format`` is set, the format is detected per table, preferring Parquet. Large CSV
    files are split across tasks unless ``multiline`` is set to allow line breaks in values.

    Two tables can also be read from their live source: ``recommendations`` from the store, and
    ``log_files`` from a landing directory.
    """

    spark: SparkSession
    folder: str
    file_format: Literal["parquet", "csv"] | None = None
    multiline: bool = False

    def table(self, name: str) -> DataFrame:
        """Read one of the tables declared in ``shortlist.schemas.TABLES``."""
        schema = TABLES[name]
        root = Folder(self.spark, self.folder)
        path = f"{root.uri}/{name}"
        if self.file_format != "csv" and root.has(f"{name}.parquet"):
            return (
                self.spark.read.schema(schema)
                .parquet(f"{path}.parquet")
                .select(schema.names)
            )
        if self.file_format != "parquet" and root.has(f"{name}.csv"):
            return read_csv(self.spark, f"{path}.csv", schema, multiline=self.multiline)
        if (
            name == "recommendations"
            and RecommendationStore(self.spark, path).table.exists()
        ):
            return RecommendationStore(self.spark, path).read()
        if name == "log_files" and root.has(name):
            return read_landing_folder(self.spark, path)
        raise MissingTableError(
            f"{self.folder} has no {self.file_format or 'such'} table: {name}"
        )

    def fingerprint(self, *names: str) -> int:
        """Hash the tables' file metadata to detect changes without opening any files."""
        root = Folder(self.spark, self.folder)
        entries = (
            f"{name}.{extension}" for name in names for extension in ("parquet", "csv")
        )
        paths = [f"{root.uri}/{entry}" for entry in entries if root.has(entry)]
        current_paths = [Output(self.spark, path).current() for path in paths]
        files_df = self.spark.read.format("binaryFile").load(
            current_paths, recursiveFileLookup=True
        )
        return files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]

    def stream(self, name: str, max_files: int | None = None) -> DataFrame:
        """Read a table as a file stream, with at most ``max_files`` files per micro-batch."""
        if self.file_format == "csv":
            raise ValueError(
                "only Parquet tables stream; read CSV with read_landing_folder"
            )
        rate_limit = {"maxFilesPerTrigger": max_files} if max_files else {}
        reader = self.spark.readStream.schema(TABLES[name]).options(
            **_NO_AGE_LIMIT, **rate_limit
        )
        return reader.parquet(f"{self.folder}/{name}.parquet")

    @property
    def ads(self) -> DataFrame:
        """The ad log: one row per impression or click."""
        return self.table("ads_views")

    @property
    def views(self) -> DataFrame:
        """The site log: one row per product view."""
        return self.table("product_views")

    @property
    def advertisers(self) -> DataFrame:
        """The list of active advertisers."""
        return self.table("advertiser_ids")

    @property
    def daily_advertisers(self) -> DataFrame:
        """A snapshot of the active advertisers for each logical date."""
        return self.table("advertiser_lists")

    @property
    def log_files(self) -> DataFrame:
        """Raw CSV files for both logs, one row per file."""
        return repartition_if_needed(self.table("log_files"), "file_key")

    @property
    def recommendations(self) -> DataFrame:
        """The recommendations stored by previous runs."""
        return self.table("recommendations")

    @property
    def staged(self) -> tuple[DataFrame, DataFrame]:
        """Lines of the CTR and popularity score files staged for publishing."""
        return self.table("staged_ctr"), self.table("staged_views")

    @property
    def requests(self) -> DataFrame:
        """The request log for the serving endpoints."""
        return self.table("api_requests")


def read_landing_folder(
    spark: SparkSession, folder: str, *, stream: bool = False
) -> DataFrame:
    """Read ``<folder>/<dataset>/*.csv`` into the ``log_files`` schema.

    ``file_key`` is ``<dataset>/<name>``, and ``landed_at`` is the file's modification time.
    """
    reader = spark.readStream.options(**_NO_AGE_LIMIT) if stream else spark.read
    file_key = F.substring_index("path", "/", -2)
    return (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_COLUMNS)
        .load(f"{folder}/*/*.csv")
        .select(
            file_key.alias("file_key"),
            F.substring_index(file_key, "/", 1).alias("dataset"),
            F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
            F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
        )
    )
