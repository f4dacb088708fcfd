"""Sorting, previews and data quality profiling for the raw logs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortlist.functions.text import is_click, all_non_empty, too_long
from shortlist.operators.activity import flag_active
from shortlist.schemas import IMPRESSION, PRODUCT_KEY

PREVIEW_ROWS = 20


def with_click_flag(ads: DataFrame) -> DataFrame:
    """Add ``is_click`` to the ad log: 1 for a click, 0 for any other type, including null."""
    return ads.withColumn("is_click", is_click().cast("int"))


def sort_by_date(log: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Sort the log by ascending date, with nulls last.

    The row position is part of the range partitioning key, so a high-volume day spans several
    partitions even if its rows are identical. Positions must be stable across task retries: pass
    a log as read from files or generated, not one that has been shuffled.
    """
    order = F.asc_nulls_last("date")
    indexed = log.withColumn("_position", F.monotonically_increasing_id())
    partition_args = [] if num_partitions is None else [num_partitions]
    partitioned = indexed.repartitionByRange(*partition_args, order, "_position")
    return partitioned.drop("_position").sortWithinPartitions(order)


def _union_logs(ads: DataFrame, views: DataFrame) -> DataFrame:
    """Union both logs, adding the source log's name as ``dataset``."""
    return ads.select(F.lit("ads_views").alias("dataset"), "*").unionByName(
        views.select(F.lit("product_views").alias("dataset"), "*"),
        allowMissingColumns=True,
    )


def _filter_earliest_days(log: DataFrame, num_rows: int) -> DataFrame:
    """Filter the log to the earliest dates needed to cover ``num_rows`` rows.

    The cutoff date is computed from the date column alone. Filtering on it lets the scan of the
    other columns skip most of a log that is stored roughly in date order.
    """
    dates = log.select("date").dropna().orderBy("date").take(num_rows)
    return (
        log.filter(F.col("date") <= dates[-1].date)
        if 0 < num_rows == len(dates)
        else log
    )


def preview_logs(
    ads: DataFrame, views: DataFrame, num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first rows of each log by date, numbered from 1, without a full sort."""

    def sort_order(log: DataFrame) -> list[Column]:
        return [
            F.asc_nulls_last(name) for name in dict.fromkeys(["date", *log.columns])
        ]

    previews = [
        _filter_earliest_days(log, num_rows).orderBy(sort_order(log)).limit(num_rows)
        for log in (ads, views)
    ]
    row_no = F.row_number().over(Window.partitionBy("dataset").orderBy(sort_order(ads)))
    return _union_logs(*previews).select(
        "dataset", row_no.alias("row_no"), *ads.columns
    )


def profile_log_quality(
    ads: DataFrame, views: DataFrame, advertisers: DataFrame
) -> DataFrame:
    """Count rows that the models drop or misinterpret, or that could fail a run, by log and day."""

    def count_by_advertiser_day(log: DataFrame, is_unknown_type: Column) -> DataFrame:
        return log.groupBy("date", "advertiser_id").agg(
            F.count("*").alias("rows"),
            F.count_if(~all_non_empty("product_id")).alias("no_product"),
            F.count_if(too_long(*PRODUCT_KEY)).alias("long_ids"),
            F.count_if(is_unknown_type).alias("odd_types"),
        )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    is_unknown_type = ~is_click() & ~F.col("type").eqNullSafe(IMPRESSION)
    counts = _union_logs(
        count_by_advertiser_day(ads, is_unknown_type),
        count_by_advertiser_day(views, F.lit(False)),
    )
    has_advertiser_id = all_non_empty("advertiser_id")
    return (
        flag_active(counts, advertisers)
        .groupBy("dataset", "date")
        .agg(
            F.sum("rows").alias("row_count"),
            count_rows_where(~has_advertiser_id).alias("no_advertiser"),
            count_rows_where(has_advertiser_id & ~F.col("is_active")).alias(
                "inactive_rows"
            ),
            *(
                F.sum(name).alias(name)
                for name in ("no_product", "long_ids", "odd_types")
            ),
        )
    )
