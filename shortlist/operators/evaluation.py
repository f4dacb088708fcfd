"""Evaluate recommendation lists against subsequent traffic."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortlist.functions.dates import DateSpan
from shortlist.operators.activity import (
    MEASURES,
    filter_active_log,
    union_events,
    filter_active,
)
from shortlist.operators.joins import hint_shuffle_join
from shortlist.operators.merges import sum_by
from shortlist.operators.models import model_scores, rank_by_model
from shortlist.operators.serving import get_list_keys
from shortlist.schemas import CLICK, LIST_SIZE, PRODUCT_KEY
from shortlist.sources.scratch import materialize

_IDEAL_MODEL = "hindsight"


def discounted_cumulative_gain(gain_column: str) -> Column:
    """Return the DCG aggregate: the sum of ``gain_column / log2(rank + 1)``."""
    return F.sum(F.col(gain_column) / F.log2(F.col("rank") + 1))


def _compute_counts_and_gains(
    ads: DataFrame, views: DataFrame, test: DateSpan
) -> DataFrame:
    """Sum each product's ``MEASURES`` before ``test`` and its clicks during it (``gain``)."""
    is_train = F.col("date") < test.first
    is_test_click = test.contains() & (F.col("click_count") > 0)
    train_measures = [
        F.when(is_train, F.col(name)).otherwise(0).alias(name) for name in MEASURES
    ]
    events = union_events(ads, views).filter(is_train | is_test_click)
    counts = events.select(
        *PRODUCT_KEY, *train_measures, is_test_click.cast("int").alias("gain")
    )
    return materialize(
        sum_by(counts, PRODUCT_KEY, [*MEASURES, "gain"]), "backtest-counts"
    )


def backtest(
    ads: DataFrame,
    views: DataFrame,
    advertisers: DataFrame,
    test: DateSpan,
    k: int = LIST_SIZE,
) -> DataFrame:
    """Evaluate lists built before ``test`` against the clicks during it, per advertiser and model.

    The ideal list that normalizes ``ndcg`` is ranked in the same pass, as a third model.
    """
    counts = _compute_counts_and_gains(ads, views, test)
    ideal_score = F.when(F.col("gain") > 0, F.col("gain"))
    is_ideal = F.col("model") == _IDEAL_MODEL
    ideal_dcg = F.max(F.when(is_ideal, F.col("dcg"))).over(
        Window.partitionBy("advertiser_id")
    )
    metrics = (
        rank_by_model(counts, {**model_scores(), _IDEAL_MODEL: ideal_score}, k)
        .groupBy("advertiser_id", "model")
        .agg(
            F.sum("gain").alias("caught_clicks"),
            discounted_cumulative_gain("gain").alias("dcg"),
        )
        .withColumn("ndcg", F.col("dcg") / ideal_dcg)
        .filter(~is_ideal)
    )
    totals = counts.groupBy("advertiser_id").agg(F.sum("gain").alias("test_clicks"))
    return metrics.join(filter_active(totals, advertisers), "advertiser_id").select(
        "advertiser_id", "model", "test_clicks", "caught_clicks", "ndcg"
    )


def compute_clicks_by_list_size(
    ads: DataFrame,
    views: DataFrame,
    advertisers: DataFrame,
    test: DateSpan,
    max_list_size: int,
) -> DataFrame:
    """Compute test click coverage per model and ``list_size``, up to ``max_list_size``.

    Lists are built from data before ``test``. Shorter lists are prefixes of longer ones, so one
    ranking and a cumulative sum over ranks cover every size. Sizes that no advertiser's list
    reaches are omitted.
    """
    counts = filter_active_log(_compute_counts_and_gains(ads, views, test), advertisers)
    totals_by_rank = (
        rank_by_model(counts, model_scores(), max_list_size)
        .groupBy("model", F.col("rank").alias("list_size"))
        .agg(F.count("*").alias("products"), F.sum("gain").alias("clicks"))
    )
    cumulative_window = Window.partitionBy("model").orderBy("list_size")
    total_clicks = counts.agg(F.sum("gain")).scalar()
    return totals_by_rank.select(
        "model",
        "list_size",
        F.sum("products").over(cumulative_window).alias("listed_products"),
        F.sum("clicks").over(cumulative_window).alias("caught_clicks"),
    ).withColumn("caught_share", F.try_divide("caught_clicks", total_clicks))


def compute_served_hit_rates(
    store: DataFrame, ads: DataFrame, views: DataFrame
) -> DataFrame:
    """Compute listed products' share of served advertisers' views and clicks, by date and model.

    The logs are pre-aggregated to one row per join key, and each key matches one stored row per
    model, so neither join has a hot key.
    """
    measures = ["view_count", "click_count"]
    report_key = ["date", "model"]
    product_day_key = [*PRODUCT_KEY, "date"]
    advertiser_day_key = ["advertiser_id", "date"]
    events = union_events(ads.filter(F.col("type") == CLICK), views).filter(
        F.col("date").isNotNull()
    )
    traffic = sum_by(events, product_day_key, measures)

    served = get_list_keys(store).join(
        sum_by(traffic, advertiser_day_key, measures), advertiser_day_key, "left"
    )
    hits = (
        traffic.join(hint_shuffle_join(store), product_day_key)
        .groupBy(report_key)
        .agg(
            F.sum("view_count").alias("listed_views"),
            F.sum("click_count").alias("listed_clicks"),
        )
    )
    counts = (
        sum_by(served, report_key, measures).join(hits, report_key, "left").fillna(0)
    )
    return counts.select(
        *report_key,
        "view_count",
        "listed_views",
        "click_count",
        "listed_clicks",
        F.try_divide("listed_views", "view_count").alias("view_hit_rate"),
        F.try_divide("listed_clicks", "click_count").alias("click_hit_rate"),
    )


def find_stale_products(
    ads: DataFrame,
    views: DataFrame,
    advertisers: DataFrame,
    as_of: date,
    min_idle_days: int,
    k: int = LIST_SIZE,
) -> DataFrame:
    """Find listed products last seen ``min_idle_days`` or more before the advertiser's last event.

    Lists are built from all rows, as in a daily run. Rows with a null date or a date after
    ``as_of`` do not count towards ``last_seen``. Each log is read once.
    """
    last_seen = F.max(F.when(F.col("date") <= as_of, F.col("date"))).alias("last_seen")
    sums = (F.sum(name).alias(name) for name in MEASURES)
    products = materialize(
        union_events(ads, views).groupBy(PRODUCT_KEY).agg(*sums, last_seen), "seen"
    )
    latest_activity = products.groupBy("advertiser_id").agg(
        F.max("last_seen").alias("latest")
    )
    lists = rank_by_model(products, model_scores(), k)
    idle_days = F.datediff("latest", "last_seen").alias("idle_days")
    return (
        lists.join(filter_active(latest_activity, advertisers), "advertiser_id")
        .select("model", *PRODUCT_KEY, "rank", "last_seen", idle_days)
        .filter(F.col("idle_days") >= min_idle_days)
    )
