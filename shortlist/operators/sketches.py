"""Approximate aggregations using mergeable sketches of bounded size.

Sketches are built map-side, so each group shuffles one small sketch per task, regardless of
its row count or cardinality.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.functions.numbers import is_finite
from shortlist.operators.activity import union_events, filter_active
from shortlist.schemas import PRODUCT_KEY

# HyperLogLog with 2**n registers has a standard error of about 1.04 / sqrt(2**n):
# 1.6% for the many catalog sketches, 0.8% for the few daily ones.
CATALOG_PRECISION = 12
REACH_PRECISION = 14

# A frequent-items sketch with m slots tracks 0.75 * m items, with an error of at most 3.5 / m of
# the input row count.
_FREQUENT_ITEMS_ERROR = 3.5
_FREQUENT_ITEMS_LOAD = 0.75


def estimate_catalog_sizes(
    ads: DataFrame, views: DataFrame, advertisers: DataFrame
) -> DataFrame:
    """Estimate each active advertiser's distinct products in ads, in views and overall."""

    def build_product_sketch(measure: str) -> Column:
        return F.hll_sketch_agg(
            F.when(F.col(measure) > 0, F.col("product")), CATALOG_PRECISION
        )

    sketches = (
        union_events(ads, views)
        .withColumn("product", F.xxhash64("product_id"))
        .groupBy("advertiser_id")
        .agg(
            build_product_sketch("ad_rows").alias("shown"),
            build_product_sketch("view_count").alias("viewed"),
        )
    )
    return filter_active(sketches, advertisers).select(
        "advertiser_id",
        F.hll_sketch_estimate("shown").alias("ad_products"),
        F.hll_sketch_estimate("viewed").alias("viewed_products"),
        F.hll_sketch_estimate(F.hll_union("shown", "viewed")).alias("all_products"),
    )


def find_frequent_products(
    views: DataFrame, advertisers: DataFrame, share: float = 0.02
) -> DataFrame:
    """Find all products with at least ``share`` of their advertiser's views (heavy hitters).

    The error in ``view_estimate`` is at most ``share / 4`` of the advertiser's views for any
    input order, so a threshold of ``0.75 * share`` keeps every heavy hitter and excludes every
    product below ``share / 2``.
    """
    num_slots = 2 ** math.ceil(math.log2(_FREQUENT_ITEMS_ERROR / (share / 4)))
    frequent_items = F.call_function(
        "approx_top_k",
        F.col("product_id"),
        F.lit(math.ceil(2 / share)),
        F.lit(int(num_slots * _FREQUENT_ITEMS_LOAD)),
    )
    summaries = (
        union_events(views=views)
        .groupBy("advertiser_id")
        .agg(frequent_items.alias("frequent"), F.count("*").alias("advertiser_views"))
    )
    return (
        filter_active(summaries, advertisers)
        .select(
            "advertiser_id",
            F.inline("frequent").alias("product_id", "view_estimate"),
            "advertiser_views",
        )
        .filter(F.col("view_estimate") >= 0.75 * share * F.col("advertiser_views"))
    )


def estimate_metric_quantiles(
    store: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles of finite metrics per date and model, within ``rank_error`` in rank."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = (
        store.filter(is_finite(F.col("metric")))
        .groupBy("date", "model")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("metric", fractions, math.ceil(1 / rank_error)).alias(
                "values"
            ),
        )
    )
    columns = {
        f"p{percentile}": F.col("values")[index]
        for index, percentile in enumerate(percentiles)
    }
    return quantiles.withColumns(columns).drop("values")


def build_daily_reach_sketches(store: DataFrame) -> DataFrame:
    """Compute the row count and HLL sketches of advertisers and products per date and model."""
    return store.groupBy("date", "model").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("advertiser_id"), REACH_PRECISION).alias(
            "advertisers"
        ),
        F.hll_sketch_agg(F.xxhash64(*PRODUCT_KEY), REACH_PRECISION).alias("products"),
    )


def estimate_trailing_reach(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate reach over a trailing ``days``-day window from :func:`build_daily_reach_sketches`."""
    exploded = sketches.withColumnRenamed("date", "own_date").withColumn(
        "date", F.explode(F.sequence("own_date", F.date_add("own_date", days - 1)))
    )
    return (
        exploded.groupBy("date", "model")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("advertisers")).alias(
                "advertiser_count"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("products")).alias("product_count"),
            F.max("own_date").alias("newest"),
        )
        .filter(F.col("newest") == F.col("date"))
        .drop("newest")
    )
