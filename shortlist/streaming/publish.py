"""Streaming job that upserts score lines as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shortlist.operators.staged import (
    check_lines,
    last_per_key,
    rejected_lines,
    sound_rows,
)
from shortlist.schemas import LONG, RECOMMENDATIONS, TEXT, build_schema
from shortlist.session import run_concurrently
from shortlist.sources.store import LOOKUP_SORT_COLUMNS
from shortlist.sources.tables import ParquetTable
from shortlist.streaming.job import StreamJob
from shortlist.streaming.tables import AppendOnlyTable

_SOURCE_LINE_SCHEMA = build_schema(source=TEXT, line_id=LONG, batch_id=LONG)
_RAW_RECORD_SCHEMA = build_schema(
    advertiser_id=TEXT,
    product_id=TEXT,
    score_text=TEXT,
    date_text=TEXT,
    model=TEXT,
    reason=TEXT,
)


def _merge_latest_records(stored: DataFrame, new: DataFrame) -> DataFrame:
    return last_per_key(stored.unionByName(new))


class LivePublisher(StreamJob):
    """Maintains a store with the latest score for each key, regardless of arrival order.

    The first increment creates the store. Each stored row records its source line, so a
    late-arriving older line cannot overwrite a newer one. A stream has no complete batches to
    fail, so lines whose IDs exceed the length limit are rejected individually.
    """

    streamed_tables = ("staged_ctr", "staged_views")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._store = ParquetTable(
            spark,
            f"{folder}/store",
            StructType([*RECOMMENDATIONS, *_SOURCE_LINE_SCHEMA]),
            "date",
            LOOKUP_SORT_COLUMNS,
        )
        self._rejected = AppendOnlyTable(
            ParquetTable(
                spark,
                f"{folder}/rejected",
                StructType([*_SOURCE_LINE_SCHEMA, *_RAW_RECORD_SCHEMA]),
            )
        )

    def transform(self, staged_ctr: DataFrame, staged_views: DataFrame) -> DataFrame:
        return check_lines(staged_ctr, staged_views)

    def apply(self, increment_df: DataFrame, increment_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self._rejected.add(rejected_lines(increment_df), increment_id),
            lambda: self._store.merge(sound_rows(increment_df), _merge_latest_records),
        )
        self._store.purge()

    def result(self) -> DataFrame:
        return self._store.read().select(RECOMMENDATIONS.names)

    def rejected(self) -> DataFrame:
        """Return the lines rejected so far, with their rejection reasons."""
        return self._rejected.read()
