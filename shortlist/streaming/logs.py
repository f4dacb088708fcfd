"""Streaming jobs that ingest logs into tables."""

from pyspark.sql import DataFrame, SparkSession

from shortlist.jobs.ingest import LogWarehouse
from shortlist.operators.activity import filter_active_log
from shortlist.operators.parsing import repartition_if_needed
from shortlist.schemas import ADS_VIEWS
from shortlist.sources.tables import ParquetTable
from shortlist.streaming.job import StreamJob
from shortlist.streaming.tables import AppendOnlyTable


class ActiveAds(StreamJob):
    """Appends active advertisers' ad events to a table with exactly-once semantics."""

    streamed_tables = ("ads_views",)
    fixed_tables = ("advertiser_ids",)

    def __init__(
        self, spark: SparkSession, folder: str, advertisers: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._advertisers = advertisers
        self._rows = AppendOnlyTable(ParquetTable(spark, f"{folder}/rows", ADS_VIEWS))

    def transform(self, ads: DataFrame) -> DataFrame:
        return ads

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._rows.add(filter_active_log(batch_df, self._advertisers), batch_id)

    def result(self) -> DataFrame:
        return self._rows.read()


class FileIngest(StreamJob):
    """Loads CSV files into the :class:`LogWarehouse` at ``folder`` as they arrive.

    The checkpoint tracks processed files, so they are not reopened.
    """

    streamed_tables = ("log_files",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.warehouse = LogWarehouse(spark, folder)

    def transform(self, files: DataFrame) -> DataFrame:
        return files

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.warehouse.load(repartition_if_needed(batch_df, "file_key"))

    def result(self) -> DataFrame:
        return self.warehouse.account()
