"""Streaming jobs that incrementally update recommendation lists."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.operators.activity import AD_MEASURES, union_events, filter_active
from shortlist.operators.joins import skew_safe_join
from shortlist.operators.merges import sum_by
from shortlist.operators.models import rank_by_ctr, rank_by_views
from shortlist.schemas import (
    DATE,
    DOUBLE,
    INT,
    LIST_SIZE,
    LONG,
    PRODUCT_KEY,
    TEXT,
    build_schema,
)
from shortlist.sources.scratch import cached
from shortlist.sources.tables import ParquetTable
from shortlist.streaming.job import StreamJob
from shortlist.streaming.tables import RunningCountsTable

NUM_BUCKETS = 16

_BUCKETED_PRODUCT_KEY = [*PRODUCT_KEY, "bucket"]
_AD_TOTALS_SCHEMA = build_schema(
    advertiser_id=TEXT, product_id=TEXT, bucket=INT, ad_rows=LONG, click_count=LONG
)
_CTR_LISTS_SCHEMA = build_schema(
    advertiser_id=TEXT, product_id=TEXT, bucket=INT, rank=INT, ctr=DOUBLE
)
_DAILY_LISTS_SCHEMA = build_schema(
    advertiser_id=TEXT, product_id=TEXT, date=DATE, rank=INT, view_count=LONG
)
_LIST_SORT_COLUMNS = ["advertiser_id", "rank"]


class LiveTopCtr(StreamJob):
    """Maintains each advertiser's top-k products by all-time click-through rate (CTR).

    CTR can decrease, so a product with no new events can enter the top k. Ranking therefore needs
    all of an advertiser's totals, which are stored in a table rather than in streaming state.

    Totals and lists are hash-partitioned by advertiser into ``buckets`` buckets. Each micro-batch
    appends its counts, then reads the totals and rewrites the lists of only the affected buckets.
    The bucket count is fixed by the job's first micro-batch.
    """

    streamed_tables = ("ads_views",)
    fixed_tables = ("advertiser_ids",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        advertisers: DataFrame,
        k: int = LIST_SIZE,
        buckets: int = NUM_BUCKETS,
    ) -> None:
        super().__init__(spark, folder)
        self._advertisers = advertisers
        self._k = k
        totals_table = ParquetTable(
            spark, f"{folder}/totals", _AD_TOTALS_SCHEMA, "bucket", PRODUCT_KEY
        )
        self._totals = RunningCountsTable(totals_table, _BUCKETED_PRODUCT_KEY)
        self._lists = ParquetTable(
            spark, f"{folder}/lists", _CTR_LISTS_SCHEMA, "bucket", _LIST_SORT_COLUMNS
        )
        self._layout = {"buckets": buckets} | self._lists.version().notes

    def transform(self, ads: DataFrame) -> DataFrame:
        bucket = F.pmod(F.hash("advertiser_id"), F.lit(self._layout["buckets"]))
        return union_events(ads).select(
            *PRODUCT_KEY, bucket.alias("bucket"), *AD_MEASURES
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = self._totals.add(
            sum_by(batch_df, _BUCKETED_PRODUCT_KEY, AD_MEASURES), batch_id
        )
        with cached(
            counts_df.select("advertiser_id", "bucket").distinct()
        ) as updated_keys_df:
            buckets = [
                row.bucket
                for row in updated_keys_df.select("bucket").distinct().collect()
            ]
            rerank_fn = partial(
                self._rank_again, updated_keys_df.drop("bucket"), buckets
            )
            self._lists.rewrite(rerank_fn, buckets, self._layout)
        self._lists.purge()

    def _rank_again(
        self, updated_keys_df: DataFrame, buckets: list[int], existing_df: DataFrame
    ) -> DataFrame:
        totals_df = self._totals.read(
            buckets,
            lambda df: skew_safe_join(
                df, updated_keys_df, ["advertiser_id"], "left_semi"
            ),
        )
        reranked_df = filter_active(
            rank_by_ctr(totals_df, self._k).select(existing_df.columns),
            self._advertisers,
        )
        return existing_df.join(
            updated_keys_df, "advertiser_id", "left_anti"
        ).unionByName(reranked_df)

    def result(self) -> DataFrame:
        return self._lists.read().drop("bucket")


class LiveDailyTopProducts(StreamJob):
    """Maintains each advertiser's most viewed products for each log date.

    A stateful aggregation counts views and emits the updated counts. Counts only increase, so the
    new top k is always a subset of the previous top k plus the updated products, and no other
    data is read.
    """

    streamed_tables = ("product_views",)
    fixed_tables = ("advertiser_ids",)
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        advertisers: DataFrame,
        k: int = LIST_SIZE,
    ) -> None:
        super().__init__(spark, folder)
        self._advertisers = advertisers
        self._k = k
        self._lists = ParquetTable(
            spark, f"{folder}/lists", _DAILY_LISTS_SCHEMA, "date", _LIST_SORT_COLUMNS
        )

    def transform(self, views: DataFrame) -> DataFrame:
        events_df = union_events(views=views).dropna(subset="date")
        return sum_by(events_df, [*PRODUCT_KEY, "date"], ["view_count"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._lists.merge(batch_df, self._rank_again)
        self._lists.purge()

    def _rank_again(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        candidates_df = (
            existing_df.drop("rank")
            .unionByName(updates_df)
            .groupBy(*PRODUCT_KEY, "date")
            .agg(F.max("view_count").alias("view_count"))
        )
        return filter_active(
            rank_by_views(candidates_df, self._k, by=["date"]), self._advertisers
        )

    def result(self) -> DataFrame:
        return self._lists.read()
