"""Reports on the data quality of stored lists and how they change over time.

A list is the set of rows for one advertiser, model and date. Every window here spans the dates
of one list series or one product, so partition size is bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shortlist.functions.numbers import is_finite
from shortlist.functions.text import all_non_empty
from shortlist.operators.activity import flag_active
from shortlist.operators.joins import hint_shuffle_join, skew_safe_join
from shortlist.operators.ranks import top_k
from shortlist.operators.serving import (
    collect_list_dates,
    get_stored_dates,
    get_list_keys,
)
from shortlist.schemas import (
    LIST_KEY,
    LIST_SIZE,
    PRODUCT_KEY,
    STORE_KEY,
    TEXT_KEY,
    TOP_CTR,
    TOP_PRODUCT,
)
from shortlist.sources.scratch import materialize

SERIES_KEY = ["advertiser_id", "model"]


def _date_ordered_window(partition_cols: list[str]) -> WindowSpec:
    return Window.partitionBy(partition_cols).orderBy("date")


def _is_valid_metric() -> Column:
    metric, model = F.col("metric"), F.col("model")
    return is_finite(metric) & (
        F.when(model == TOP_CTR, metric.between(0, 1))
        .when(model == TOP_PRODUCT, (metric >= 1) & (metric == F.rint(metric)))
        .otherwise(True)
    )


def audit_lists(
    store: DataFrame, advertisers: DataFrame, k: int = LIST_SIZE
) -> DataFrame:
    """Return lists with more than ``k`` products, invalid metrics or an inactive advertiser."""
    lists = store.groupBy(LIST_KEY).agg(
        F.count("*").alias("product_count"),
        F.count_if(~_is_valid_metric()).alias("bad_metrics"),
    )
    return flag_active(lists, advertisers).filter(
        (F.col("product_count") > k) | (F.col("bad_metrics") > 0) | ~F.col("is_active")
    )


def find_invalid_rows(store: DataFrame, k: int = LIST_SIZE) -> DataFrame:
    """Return rows to remove, with a ``reason``: ``bad_metric`` or ``surplus`` (outside top ``k``).

    Only oversized lists are ranked.
    """
    valid_rows = store.filter(_is_valid_metric())
    list_sizes = valid_rows.groupBy(LIST_KEY).count()
    oversized_keys = materialize(
        list_sizes.filter(F.col("count") > k).select(LIST_KEY), "long-lists"
    )
    rows_to_rank = skew_safe_join(valid_rows, oversized_keys, LIST_KEY, "left_semi")
    surplus_rows = rows_to_rank.join(
        hint_shuffle_join(top_k(rows_to_rank, "metric", k, LIST_KEY)),
        STORE_KEY,
        "left_anti",
    )
    bad_metric_rows = store.filter(~_is_valid_metric()).withColumn(
        "reason", F.lit("bad_metric")
    )
    return bad_metric_rows.unionByName(
        surplus_rows.withColumn("reason", F.lit("surplus"))
    )


def compute_daily_agreement(store: DataFrame) -> DataFrame:
    """Compute the two models' list sizes, overlap and Jaccard similarity per advertiser and day."""
    model = F.col("model")
    products = (
        store.filter(model.isin(TOP_CTR, TOP_PRODUCT))
        .groupBy(*PRODUCT_KEY, "date")
        .agg(
            F.bool_or(model == TOP_CTR).alias("by_ctr"),
            F.bool_or(model == TOP_PRODUCT).alias("by_views"),
        )
    )
    shared_count = F.count_if(F.col("by_ctr") & F.col("by_views"))
    return products.groupBy("advertiser_id", "date").agg(
        F.count_if("by_ctr").alias("ctr_products"),
        F.count_if("by_views").alias("view_products"),
        shared_count.alias("shared_products"),
        (shared_count / F.count("*")).alias("jaccard"),
    )


def compute_churn(store: DataFrame) -> DataFrame:
    """Count each list's retained, added and dropped products since the previous list in its series.

    A product is retained if and only if it was last listed on the previous list's date, so
    counting products by that date avoids joining each list to its predecessor.
    """
    counts_by_last_listed = (
        store.select(
            *LIST_KEY,
            F.lag("date").over(_date_ordered_window(TEXT_KEY)).alias("last_listed"),
        )
        .groupBy(*LIST_KEY, "last_listed")
        .count()
    )
    lists = (
        counts_by_last_listed.repartition(*SERIES_KEY)
        .groupBy(LIST_KEY)
        .agg(
            F.sum("count").alias("size"),
            F.max(F.struct("last_listed", "count")).alias("most_recent"),
        )
        .withColumns(
            {
                "previous_date": F.lag("date").over(_date_ordered_window(SERIES_KEY)),
                "previous_size": F.lag("size").over(_date_ordered_window(SERIES_KEY)),
            }
        )
    )
    has_retained = F.col("most_recent.last_listed") == F.col("previous_date")
    retained_count = F.when(has_retained, F.col("most_recent.count")).otherwise(0)
    return lists.filter(F.col("previous_date").isNotNull()).select(
        *LIST_KEY,
        "previous_date",
        retained_count.alias("kept_products"),
        (F.col("size") - retained_count).alias("entered_products"),
        (F.col("previous_size") - retained_count).alias("dropped_products"),
    )


def find_streaks(store: DataFrame) -> DataFrame:
    """Find maximal streaks of consecutive lists containing a product, ignoring days with no list.

    Uses gaps-and-islands: within a streak, the list number and the product's row number increase
    together, so their difference identifies the streak.
    """
    streak_id = F.col("list_no") - F.row_number().over(_date_ordered_window(TEXT_KEY))
    return (
        skew_safe_join(store, collect_list_dates(store, SERIES_KEY), SERIES_KEY)
        .withColumn("list_no", F.array_position("stored_dates", F.col("date")))
        .withColumn("run", streak_id)
        .groupBy(*TEXT_KEY, "run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("list_count"),
            F.max(F.when(~F.isnan("metric"), F.col("metric"))).alias("best_metric"),
        )
        .drop("run")
    )


def find_gaps(store: DataFrame) -> DataFrame:
    """Find the missing date ranges between consecutive lists in each series.

    ``outage_days`` counts days with no list in any series, which indicate missed runs rather
    than a series-specific gap.
    """
    candidate_gaps = get_list_keys(store).select(
        *SERIES_KEY,
        F.date_add(F.lag("date").over(_date_ordered_window(SERIES_KEY)), 1).alias(
            "gap_start"
        ),
        F.date_sub("date", 1).alias("gap_end"),
    )
    start, end = F.col("gap_start"), F.col("gap_end")
    # The array holds at most one value per calendar day, regardless of store size.
    run_days = get_stored_dates(store).agg(F.collect_list("date")).scalar()
    gap_days = F.datediff(end, start) + 1
    runs_in_gap = F.size(F.filter("run_days", lambda day: day.between(start, end)))
    return (
        candidate_gaps.filter(start <= end)
        .select("*", run_days.alias("run_days"))
        .select(
            *candidate_gaps.columns,
            gap_days.alias("gap_days"),
            (gap_days - runs_in_gap).alias("outage_days"),
        )
    )


def reconcile(store: DataFrame, fresh_lists: DataFrame) -> DataFrame:
    """Compare ``fresh_lists`` with both models' rows for the latest stored date, per product."""
    latest_date = store.agg(F.max("date")).scalar()
    stored = store.filter(
        (F.col("date") == latest_date) & F.col("model").isin(TOP_CTR, TOP_PRODUCT)
    )
    joined = stored.select(
        *TEXT_KEY,
        F.col("metric").alias("stored_metric"),
        F.lit(True).alias("is_stored"),
    ).join(
        fresh_lists.select(*TEXT_KEY, F.col("metric").alias("fresh_metric")),
        TEXT_KEY,
        "full",
    )
    status = (
        F.when(F.col("is_stored").isNull(), "new")
        .when(F.col("fresh_metric").isNull(), "stale")
        .when(F.col("stored_metric") == F.col("fresh_metric"), "same")
        .otherwise("changed")
    )
    return joined.select(
        *TEXT_KEY, "stored_metric", "fresh_metric", status.alias("status")
    )


def compute_coverage(
    store: DataFrame, advertisers: DataFrame, ads: DataFrame, views: DataFrame
) -> DataFrame:
    """Report active status, traffic and serving coverage for every advertiser in any table."""

    def aggregate_by_advertiser(df: DataFrame, **aggregates: Column) -> DataFrame:
        grouped = df.filter(all_non_empty("advertiser_id")).groupBy("advertiser_id")
        return grouped.agg(*(column.alias(name) for name, column in aggregates.items()))

    # Pre-aggregate each table to one row per advertiser before the union.
    combined = aggregate_by_advertiser(advertisers, is_active=F.count("*") > 0)
    for summary in (
        aggregate_by_advertiser(ads, ad_rows=F.count("*")),
        aggregate_by_advertiser(views, view_rows=F.count("*")),
        aggregate_by_advertiser(
            store, served_days=F.count_distinct("date"), last_served=F.max("date")
        ),
    ):
        combined = combined.unionByName(summary, allowMissingColumns=True)
    max_exprs = [F.max(name).alias(name) for name in combined.columns[1:]]
    return combined.groupBy("advertiser_id").agg(*max_exprs).fillna(0).fillna(False)
