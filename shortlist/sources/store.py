"""The recommendation store: one row per advertiser, product, model and serving date."""

from abc import ABC, abstractmethod
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.functions.dates import DayLike, as_day
from shortlist.functions.text import all_non_empty, too_long
from shortlist.operators.merges import upsert_rows
from shortlist.schemas import MAX_ID_LENGTH, RECOMMENDATIONS, STORE_KEY, TEXT_KEY
from shortlist.sources.scratch import cached, materialized
from shortlist.sources.tables import ParquetTable

# Sort order within a date partition, so that a lookup reads a contiguous range of a single file.
LOOKUP_SORT_COLUMNS = ["advertiser_id", "model", "product_id"]


class RejectedRowsError(ValueError):
    """Raised when rows violate the store's key or length constraints. No rows are written."""


class Store(ABC):
    """A keyed recommendations table. Writes are atomic and never delete data."""

    location: str

    @abstractmethod
    def create(self) -> None:
        """Create the table if it does not exist. Writes also create it implicitly."""

    @abstractmethod
    def read(self, days: Collection[DayLike] | None = None) -> DataFrame:
        """Read the stored rows, optionally filtered to the given serving dates."""

    @abstractmethod
    def dates(self) -> list[date]:
        """Return the sorted serving dates that have rows."""

    @abstractmethod
    def adopt(self, df: DataFrame, days: Collection[date] | None = None) -> None:
        """Upsert rows known to have unique keys, such as another store's, without validation.

        If given, ``days`` must include every date in ``df``. It enables partition pruning.
        """

    def upsert(self, df: DataFrame) -> None:
        """Insert new keys and update existing keys' metrics, or raise ``RejectedRowsError``."""
        self.create()
        with cached(df):
            self.adopt(df, _validate_keys_and_get_dates(df))

    def upsert_lists(self, lists_df: DataFrame, days: Collection[date]) -> None:
        """Upsert the same undated lists for each date in ``days``, computing them only once."""
        self.create()
        if not days:
            return
        with materialized(lists_df, "lists") as df:
            _validate_keys_and_get_dates(df.withColumn("date", F.lit(min(days))))
            self.adopt(df.withColumn("date", F.explode(F.lit(sorted(set(days))))), days)


class RecommendationStore(Store):
    """A Parquet store partitioned by date. Upserts rewrite only the affected partitions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.location = path.rstrip("/")
        self.table = ParquetTable(
            spark, path, RECOMMENDATIONS, "date", LOOKUP_SORT_COLUMNS
        )

    def create(self) -> None:
        self.table.create()

    def read(self, days: Collection[DayLike] | None = None) -> DataFrame:
        return self.table.read(None if days is None else [as_day(day) for day in days])

    def dates(self) -> list[date]:
        return [date.fromisoformat(day) for day in self.table.partitions()]

    def adopt(self, df: DataFrame, days: Collection[date] | None = None) -> None:
        self.table.rewrite(
            lambda existing_df: upsert_rows(existing_df, df, STORE_KEY), days
        )


def _validate_keys_and_get_dates(df: DataFrame) -> list[date]:
    """Validate key completeness, length and uniqueness, and return distinct dates in one pass."""
    checks = {
        "with a missing part": ~all_non_empty(*TEXT_KEY) | F.col("date").isNull(),
        f"with more than {MAX_ID_LENGTH} characters in a part": too_long(*TEXT_KEY),
        "given more than once": F.col("count") > 1,
    }
    count_exprs = [
        F.count_if(condition).alias(reason) for reason, condition in checks.items()
    ]
    daily_counts = (
        df.groupBy(STORE_KEY).count().groupBy("date").agg(*count_exprs).collect()
    )
    totals = {reason: sum(row[reason] for row in daily_counts) for reason in checks}
    errors = [f"{count} key(s) {reason}" for reason, count in totals.items() if count]
    if errors:
        raise RejectedRowsError(f"nothing was stored: {', '.join(errors)}")
    return [row.date for row in daily_counts]
