"""Aggregate log rows into counts: the first step of every model and report.

Logs have no event id, so identical rows are separate events and are not deduplicated. A row is
counted if both its ids are non-empty and its advertiser is listed as active.

The active advertiser list grows with the data, so it is joined as late as possible. Use
:func:`filter_active` once there are few rows per advertiser, :func:`filter_active_groups` for
per-product counts, and :func:`filter_active_log` only when the raw log rows are needed.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.functions.text import is_click, all_non_empty
from shortlist.operators.joins import skew_safe_join
from shortlist.operators.merges import sum_by
from shortlist.schemas import PRODUCT_KEY
from shortlist.session import shuffle_partitions

AD_MEASURES = ["ad_rows", "click_count"]
VIEW_MEASURES = ["view_count"]
MEASURES = [*AD_MEASURES, *VIEW_MEASURES]

# Buckets are hashed to tasks, so many buckets per task are needed to balance the load.
_PARTITIONS_PER_TASK = 16


def valid_advertiser_ids(advertisers: DataFrame) -> DataFrame:
    """Return the active advertiser ids, excluding null and empty values."""
    return advertisers.select("advertiser_id").filter(all_non_empty("advertiser_id"))


def distinct_active_ids(advertisers: DataFrame) -> DataFrame:
    """Return the distinct active advertiser ids."""
    return valid_advertiser_ids(advertisers).distinct()


def filter_active(df: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Filter to active advertisers when each has few rows, such as one list or one row per day.

    This join has no hot keys, and after a per-advertiser step it needs no shuffle of ``df``.
    It is an inner join because Spark would push a semi join down below that step.
    """
    return df.join(distinct_active_ids(advertisers), "advertiser_id")


def filter_active_log(log: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Return the log rows of active advertisers unchanged, preserving duplicates."""
    valid_df = log.filter(all_non_empty("advertiser_id"))
    active_df = skew_safe_join(
        valid_df, distinct_active_ids(advertisers), ["advertiser_id"], "left_semi"
    )
    return active_df.select(log.columns)


def flag_active(df: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Add a boolean ``is_active`` column for each row's advertiser."""
    flags = distinct_active_ids(advertisers).withColumn("is_active", F.lit(True))
    return df.join(flags, "advertiser_id", "left").fillna(False, "is_active")


def union_events(
    ads: DataFrame | None = None, views: DataFrame | None = None
) -> DataFrame:
    """Union the log rows that have a valid product key, with a 0/1 column for each of ``MEASURES``.

    The union lets a single aggregation count both logs without joining them. Also supports
    streaming DataFrames.
    """
    event_dfs = []
    if ads is not None:
        event_dfs.append(
            _select_measures(ads, ad_rows=1, click_count=is_click().cast("int"))
        )
    if views is not None:
        event_dfs.append(_select_measures(views, view_count=1))
    return reduce(lambda acc, df: acc.unionByName(df), event_dfs)


def _select_measures(log: DataFrame, **measures: object) -> DataFrame:
    columns = [F.lit(measures.get(name, 0)).alias(name) for name in MEASURES]
    return log.filter(all_non_empty(*PRODUCT_KEY)).select(
        *PRODUCT_KEY, "date", *columns
    )


def cluster_by_product(df: DataFrame) -> DataFrame:
    """Repartition to co-locate each product's rows ahead of an aggregation with many counters.

    Logs are stored in arrival order, so every scan task sees much of the catalog and would hold
    aggregation state for all of it. After clustering, each task sees only a subset of products.
    Spark coalesces small partitions and splits large ones, including those of hot products. It
    could not split them if the data were partitioned directly by the grouping columns.
    """
    num_buckets = _PARTITIONS_PER_TASK * shuffle_partitions(df.sparkSession)
    bucket = F.pmod(F.xxhash64(*PRODUCT_KEY), F.lit(num_buckets))
    return df.withColumn("_share", bucket).hint("rebalance", "_share").drop("_share")


def filter_active_groups(
    groups: DataFrame, advertisers: DataFrame, slice_by: Sequence[str] = ()
) -> DataFrame:
    """Filter the aggregated log rows in ``groups`` to active advertisers.

    Aggregating before the join avoids shuffling raw rows and probes the advertiser list only once
    per group. ``slice_by`` is passed to :func:`skew_safe_join`.
    """
    return skew_safe_join(
        groups,
        distinct_active_ids(advertisers),
        ["advertiser_id"],
        costly=True,
        slice_by=slice_by,
    )


def count_active_events(
    events: DataFrame,
    advertisers: DataFrame,
    group_cols: Sequence[str] = ("product_id",),
    measures: Sequence[str] = tuple(MEASURES),
    slice_by: Sequence[str] = (),
) -> DataFrame:
    """Sum the measures from :func:`union_events` by active advertiser and ``group_cols``."""
    return filter_active_groups(
        sum_by(events, ["advertiser_id", *group_cols], measures), advertisers, slice_by
    )


def event_counts(
    key: Sequence[str], ads: DataFrame | None = None, views: DataFrame | None = None
) -> DataFrame:
    """Sum ``MEASURES`` from either or both logs by ``key``, including inactive advertisers."""
    if ads is None or views is None:
        return sum_by(union_events(ads, views), key, MEASURES)
    # Aggregating each log separately keeps the aggregation in the scan's whole-stage codegen. Both
    # results are partitioned by the key, so summing them needs no further shuffle.
    counts = event_counts(key, ads=ads).unionByName(event_counts(key, views=views))
    return sum_by(counts, key, MEASURES)


def product_counts(
    ads: DataFrame | None = None, views: DataFrame | None = None
) -> DataFrame:
    """Sum ``MEASURES`` per product across all dates, including inactive advertisers."""
    return event_counts(PRODUCT_KEY, ads, views)


def active_product_counts(
    advertisers: DataFrame, ads: DataFrame | None = None, views: DataFrame | None = None
) -> DataFrame:
    """Return :func:`product_counts` for active advertisers only."""
    return filter_active_groups(product_counts(ads, views), advertisers)
