"""Streaming jobs that maintain dashboard metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.operators.activity import (
    AD_MEASURES,
    MEASURES,
    union_events,
    filter_active,
)
from shortlist.operators.calls import (
    LOOKUP_ENDPOINT,
    count_hourly_misses,
    filter_requests,
)
from shortlist.operators.joins import broadcast_if_small
from shortlist.operators.merges import sum_by
from shortlist.operators.serving import get_list_keys
from shortlist.operators.traffic import (
    DAYS_PER_WEEK,
    compute_daily_funnel,
    compute_sliding_click_rates,
)
from shortlist.schemas import DATE, INT, LONG, PRODUCT_KEY, TEXT, build_schema
from shortlist.sources.scratch import cached
from shortlist.sources.tables import ParquetTable
from shortlist.streaming.job import StreamJob
from shortlist.streaming.tables import RunningCountsTable

_ADVERTISER_DAY_KEY = ["advertiser_id", "date"]
_PRODUCT_DAY_KEY = [*PRODUCT_KEY, "date"]
_HOUR_KEY = ["date", "hour_of_day"]

_ADVERTISER_DAY_SCHEMA = build_schema(
    advertiser_id=TEXT, date=DATE, ad_rows=LONG, click_count=LONG
)
_PRODUCT_DAY_SCHEMA = build_schema(
    advertiser_id=TEXT, product_id=TEXT, date=DATE, **dict.fromkeys(MEASURES, LONG)
)
_HOURLY_LOOKUPS_SCHEMA = build_schema(
    date=DATE, hour_of_day=INT, call_count=LONG, miss_count=LONG
)


class SlidingClickRates(StreamJob):
    """Tracks each advertiser's click-through rate over windows that slide by one calendar day.

    State is kept per day and rolled up into windows, so an event updates one counter instead of
    one per overlapping window. Daily counts are partitioned by advertiser on read, so each
    advertiser's window aggregates are held by a single task.
    """

    streamed_tables = ("ads_views",)
    fixed_tables = ("advertiser_ids",)
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        advertisers: DataFrame,
        days: int = DAYS_PER_WEEK,
    ) -> None:
        super().__init__(spark, folder)
        self._advertisers = advertisers
        self._days = days
        table = ParquetTable(spark, f"{folder}/days", _ADVERTISER_DAY_SCHEMA)
        self._daily = RunningCountsTable(
            table, _ADVERTISER_DAY_KEY, F.max, deal_by=["advertiser_id"]
        )

    def transform(self, ads: DataFrame) -> DataFrame:
        return sum_by(
            union_events(ads).dropna(subset="date"), _ADVERTISER_DAY_KEY, AD_MEASURES
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._daily.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        advertisers = broadcast_if_small(self._advertisers)
        daily_counts_df = self._daily.read(
            narrow=lambda df: filter_active(df, advertisers)
        )
        return compute_sliding_click_rates(daily_counts_df, self._days)


class DailyFunnel(StreamJob):
    """Combines the ad and site logs into daily funnel metrics per advertiser.

    The streams are unioned and aggregated by product and day. This finds products with both a view
    and a click, in either order, without a stream-stream join that would keep every row in state.
    """

    streamed_tables = ("ads_views", "product_views")
    fixed_tables = ("advertiser_ids",)

    def __init__(
        self, spark: SparkSession, folder: str, advertisers: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._advertisers = advertisers
        table = ParquetTable(
            spark, f"{folder}/counts", _PRODUCT_DAY_SCHEMA, "date", ["advertiser_id"]
        )
        self._counts = RunningCountsTable(table, _PRODUCT_DAY_KEY)

    def transform(self, ads: DataFrame, views: DataFrame) -> DataFrame:
        # Non-click ad events only count toward advertiser totals, so null out their product ID
        # to aggregate them into one row per advertiser and day.
        product_id = F.when(
            F.col("view_count") + F.col("click_count") > 0, F.col("product_id")
        )
        return (
            union_events(ads, views)
            .dropna(subset="date")
            .withColumn("product_id", product_id)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.add(sum_by(batch_df, _PRODUCT_DAY_KEY, MEASURES), batch_id)

    def result(self) -> DataFrame:
        return filter_active(
            compute_daily_funnel(self._counts.read()), self._advertisers
        )


class LookupMonitor(StreamJob):
    """Counts lookup requests and misses per hour, deduplicating by request ID."""

    streamed_tables = ("api_requests",)
    fixed_tables = ("recommendations",)

    def __init__(self, spark: SparkSession, folder: str, store: DataFrame) -> None:
        super().__init__(spark, folder)
        self._store = store
        self._hours = RunningCountsTable(
            ParquetTable(spark, f"{folder}/hours", _HOURLY_LOOKUPS_SCHEMA), _HOUR_KEY
        )

    def transform(self, requests: DataFrame) -> DataFrame:
        return filter_requests(requests, LOOKUP_ENDPOINT).dropDuplicates(["request_id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Filter on literal dates to enable partition pruning when scanning the store.
            batch_dates = [
                row.date for row in batch_df.select("date").distinct().collect()
            ]
            list_keys_df = get_list_keys(
                self._store.filter(F.col("date").isin(batch_dates))
            )
            self._hours.add(count_hourly_misses(batch_df, list_keys_df), batch_id)

    def result(self) -> DataFrame:
        return self._hours.read().withColumn(
            "miss_rate", F.col("miss_count") / F.col("call_count")
        )
