"""Traffic reports for active advertisers, built on pre-aggregated counts rather than raw rows."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortlist.functions.dates import DateSpan, week_start
from shortlist.functions.rates import click_rate
from shortlist.operators.activity import (
    AD_MEASURES,
    MEASURES,
    distinct_active_ids,
    count_active_events,
    event_counts,
    union_events,
    filter_active,
)
from shortlist.operators.merges import sum_by
from shortlist.operators.ranks import rank_all, top_k
from shortlist.schemas import LIST_SIZE, PRODUCT_KEY

DAYS_PER_WEEK = 7


def build_daily_report(
    ads: DataFrame, views: DataFrame, advertisers: DataFrame, date_range: DateSpan
) -> DataFrame:
    """Report counts, CTR and rolling 7-day CTR per active advertiser and day in ``date_range``."""
    extended_range = DateSpan(
        date_range.first - timedelta(DAYS_PER_WEEK - 1), date_range.last
    )
    key_cols = ["advertiser_id", "date"]
    daily_counts = event_counts(key_cols, ads, views).filter(extended_range.contains())
    date_spine = distinct_active_ids(advertisers).withColumn(
        "date", extended_range.each_day()
    )
    rolling_window = (
        Window.partitionBy("advertiser_id")
        .orderBy("date")
        .rowsBetween(1 - DAYS_PER_WEEK, 0)
    )
    rolling_ctr = F.try_divide(
        F.sum("click_count").over(rolling_window), F.sum("ad_rows").over(rolling_window)
    )
    return (
        date_spine.join(daily_counts, key_cols, "left")
        .fillna(0, MEASURES)
        .select(
            *key_cols,
            "view_count",
            *AD_MEASURES,
            click_rate().alias("ctr"),
            rolling_ctr.alias("ctr_7d"),
        )
        .filter(date_range.contains())
    )


def compute_sliding_click_rates(
    daily_counts: DataFrame, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Compute counts and CTR per advertiser for every non-empty sliding window of ``days`` days."""
    period_starts = F.explode(F.sequence(F.date_sub("date", days - 1), "date"))
    periods = daily_counts.withColumn("period_start", period_starts)
    totals = sum_by(periods, ["advertiser_id", "period_start"], AD_MEASURES)
    return totals.withColumn("ctr", click_rate())


def compute_daily_funnel(daily_product_counts: DataFrame) -> DataFrame:
    """Sum product counts per advertiser and day, and count products both viewed and clicked."""
    viewed_and_clicked = (F.col("view_count") > 0) & (F.col("click_count") > 0)
    flagged = daily_product_counts.withColumn(
        "viewed_and_clicked", viewed_and_clicked.cast("int")
    )
    measures = ["view_count", *AD_MEASURES, "viewed_and_clicked"]
    return sum_by(flagged, ["advertiser_id", "date"], measures)


def compute_weekly_rollup(ads: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Aggregate ad traffic per advertiser and week, per advertiser, per week and in total.

    Product counts are exact without a distinct aggregate: each product has one row per week,
    and totals across weeks count only the row for its first week.
    """
    events = union_events(ads).withColumn("week_start", week_start(F.col("date")))
    weekly_counts = count_active_events(
        events, advertisers, ["product_id", "week_start"]
    ).withColumn(
        "week_no",
        F.row_number().over(Window.partitionBy(PRODUCT_KEY).orderBy("week_start")),
    )
    grains = F.lit(["advertiser_week", "advertiser", "week", "total"])
    product_count = F.when(F.grouping("week_start") == 0, F.count("*")).otherwise(
        F.count_if(F.col("week_no") == 1)
    )
    totals = weekly_counts.cube("advertiser_id", "week_start").agg(
        F.get(grains, F.grouping_id().cast("int")).alias("grain"),
        *(F.sum(name).alias(name) for name in AD_MEASURES),
        product_count.alias("product_count"),
    )
    return totals.withColumn("ctr", click_rate()).select(
        "grain", "advertiser_id", "week_start", *AD_MEASURES, "product_count", "ctr"
    )


def detect_click_spikes(
    ads: DataFrame,
    advertisers: DataFrame,
    min_clicks: int = 5,
    min_z_score: float = 4.0,
) -> DataFrame:
    """Detect daily click spikes by z-score against the advertiser's CTR on all other days."""
    daily_counts = sum_by(
        union_events(ads).dropna(subset="date"), ["advertiser_id", "date"], AD_MEASURES
    )

    def sum_other_days(measure: str) -> Column:
        return F.sum(measure).over(Window.partitionBy("advertiser_id")) - F.col(measure)

    smoothed_ctr = (sum_other_days("click_count") + 1) / (sum_other_days("ad_rows") + 2)
    baseline_ctr = F.col("usual_ctr")
    expected_clicks = F.col("ad_rows") * baseline_ctr
    return (
        filter_active(daily_counts, advertisers)
        .withColumn("usual_ctr", smoothed_ctr)
        .withColumn(
            "z_score",
            (F.col("click_count") - expected_clicks)
            / F.sqrt(expected_clicks * (1 - baseline_ctr)),
        )
        .filter((F.col("click_count") >= min_clicks) & (F.col("z_score") > min_z_score))
    )


def find_trending_products(
    views: DataFrame, advertisers: DataFrame, recent_range: DateSpan, k: int = LIST_SIZE
) -> DataFrame:
    """Return each advertiser's top ``k`` products by period-over-period increase in views."""
    date_ranges = {
        "recent_views": recent_range,
        "earlier_views": recent_range.previous(),
    }
    events = (
        union_events(views=views)
        .filter(DateSpan(recent_range.previous().first, recent_range.last).contains())
        .withColumns(
            {
                name: date_range.contains().cast("int")
                for name, date_range in date_ranges.items()
            }
        )
    )
    gains = sum_by(events, PRODUCT_KEY, list(date_ranges)).withColumn(
        "gain", F.col("recent_views") - F.col("earlier_views")
    )
    ranked = top_k(gains.filter(F.col("gain") > 0), "gain", k)
    return filter_active(
        ranked.select(*PRODUCT_KEY, "rank", *date_ranges, "gain"), advertisers
    )


def find_unadvertised_products(counts: DataFrame) -> DataFrame:
    """Return viewed products with no ad events, along with their rank among all viewed products."""
    viewed = counts.filter(F.col("view_count") > 0).select(
        *PRODUCT_KEY, "view_count", (F.col("ad_rows") > 0).alias("advertised")
    )
    return (
        rank_all(viewed, "view_count")
        .filter(~F.col("advertised"))
        .select(*PRODUCT_KEY, "view_count", F.col("rank").alias("view_rank"))
    )


def compute_view_concentration(
    counts: DataFrame, k: int = LIST_SIZE, percent: int = 80
) -> DataFrame:
    """Compute each advertiser's top-``k`` view share and the products needed to reach ``percent``.

    Both depend only on the number of products with each view count. An advertiser with n views
    has fewer than sqrt(2n) distinct counts, so the window runs over that histogram instead of
    the full product catalog.
    """
    histogram = (
        counts.filter(F.col("view_count") > 0)
        .groupBy("advertiser_id", F.col("view_count").alias("views_each"))
        .agg(F.count("*").alias("products"))
    )
    views_per_product = F.col("views_each")
    product_count = F.col("products")
    advertiser_window = Window.partitionBy("advertiser_id")
    cumulative_window = advertiser_window.orderBy(views_per_product.desc())
    cumulative_histogram = histogram.withColumns(
        {
            "products_above": F.sum(product_count).over(cumulative_window)
            - product_count,
            "views_above": F.sum(views_per_product * product_count).over(
                cumulative_window
            )
            - views_per_product * product_count,
            "all_views": F.sum(views_per_product * product_count).over(
                advertiser_window
            ),
        }
    )

    def clamp_to_bin_size(count: Column) -> Column:
        return F.greatest(F.least(count, product_count), F.lit(0))

    # Use integer arithmetic so that a threshold met exactly is not missed due to rounding.
    share = Fraction(percent, 100)
    shortfall = (
        F.col("all_views") * share.numerator - F.col("views_above") * share.denominator
    )
    scaled_views = views_per_product * share.denominator
    products_needed = F.call_function("div", shortfall + scaled_views - 1, scaled_views)
    return cumulative_histogram.groupBy("advertiser_id").agg(
        F.sum(product_count).alias("product_count"),
        F.sum(views_per_product * product_count).alias("view_count"),
        (
            F.sum(views_per_product * clamp_to_bin_size(k - F.col("products_above")))
            / F.sum(views_per_product * product_count)
        ).alias("listed_share"),
        F.sum(clamp_to_bin_size(products_needed)).alias(f"products_for_{percent}"),
    )
