"""Batch resolution and outcome analysis of logged requests to the serving endpoints.

Requests are skewed toward a few advertisers, so every join on them splits hot keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.functions.dates import history_start
from shortlist.operators.joins import fan_out_join, skew_safe_join
from shortlist.operators.serving import (
    FOUND,
    NOT_FOUND,
    collect_list_items,
    collect_list_dates,
    get_list_keys,
)
from shortlist.schemas import HISTORY_DAYS, LIST_KEY
from shortlist.sources.scratch import materialize

# Endpoint names as they appear in the request log.
LOOKUP_ENDPOINT = "recommendations"
HISTORY_ENDPOINT = "history"


def filter_requests(requests: DataFrame, endpoint: str) -> DataFrame:
    """Filter to one endpoint and add the request ``date``. Also supports streaming DataFrames."""
    endpoint_requests = requests.filter(F.col("endpoint") == endpoint)
    return endpoint_requests.withColumn("date", F.to_date("requested_at"))


def deduplicate_requests(requests: DataFrame, endpoint: str) -> DataFrame:
    """Deduplicate an endpoint's requests. Rows sharing a request id are assumed to be identical."""
    return (
        filter_requests(requests, endpoint).select("request_id", *LIST_KEY).distinct()
    )


def _status() -> Column:
    return (
        F.when(F.col("product_id").isNull(), NOT_FOUND).otherwise(FOUND).alias("status")
    )


def _with_stored_dates(
    requests: DataFrame, store: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Add the ``stored_dates`` for each request's ``join_keys``, or null if there are no lists."""
    return skew_safe_join(
        requests, collect_list_dates(store, join_keys), join_keys, "left"
    )


def resolve_lookup_requests(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Resolve each lookup request to the rows of that day's list, or to a single not-found row."""
    lookups = deduplicate_requests(requests, LOOKUP_ENDPOINT)
    list_rows = store.withColumn("list_date", F.col("date"))
    joined = fan_out_join(lookups, list_rows, LIST_KEY)
    return joined.select(
        "request_id",
        _status(),
        "product_id",
        "metric",
        F.col("list_date").alias("date"),
    )


def resolve_history_requests(
    requests: DataFrame, store: DataFrame, days: int = HISTORY_DAYS
) -> DataFrame:
    """Resolve each history request to its advertiser's rows from ``days`` before its date onward.

    Requests are first expanded to the stored dates in their range. This leaves an equi-join whose
    cost scales with the output size rather than the length of the store's history.
    """
    history_requests = deduplicate_requests(requests, HISTORY_ENDPOINT)
    dates_in_range = F.filter(
        "stored_dates", lambda day: day >= history_start(F.col("date"), days)
    )
    requested_dates = _with_stored_dates(
        history_requests, store, ["advertiser_id"]
    ).select(
        "request_id", "advertiser_id", F.explode_outer(dates_in_range).alias("date")
    )
    joined = fan_out_join(
        materialize(requested_dates, "wanted-days"), store, ["advertiser_id", "date"]
    )
    return joined.select(
        "request_id", _status(), "product_id", "metric", "date", "model"
    )


def answer_lookups_with_fallback(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Resolve each lookup to the latest list on or before its date, as product ids, best first."""
    lookups = deduplicate_requests(requests, LOOKUP_ENDPOINT)
    latest_date = F.array_max(
        F.filter("stored_dates", lambda day: day <= F.col("date"))
    )
    resolved = _with_stored_dates(lookups, store, ["advertiser_id", "model"]).select(
        *lookups.columns, latest_date.alias("list_date")
    )

    # Negate so that an ascending sort puts high metrics first. Nulls become NaN, which sorts last.
    sort_key = F.coalesce(-F.col("metric"), F.lit(float("nan")))
    lists = collect_list_items(store, F.struct(sort_key, "product_id")).select(
        "advertiser_id",
        "model",
        F.col("date").alias("list_date"),
        F.col("items.product_id").alias("product_ids"),
    )
    join_keys = ["advertiser_id", "model", "list_date"]
    return skew_safe_join(resolved, lists, join_keys, "left", costly=True).select(
        "request_id",
        "list_date",
        F.datediff("date", "list_date").alias("age_days"),
        F.coalesce("product_ids", F.array()).alias("product_ids"),
    )


def summarize_lookup_outcomes(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Count lookup requests and distinct advertisers by date and outcome (hit or miss reason)."""
    lists = materialize(get_list_keys(store), "stored-lists")
    request_counts = (
        deduplicate_requests(requests, LOOKUP_ENDPOINT).groupBy(LIST_KEY).count()
    )
    # Both sides have one row per list, so this first join has no hot keys.
    request_counts = request_counts.join(
        lists.withColumn("has_list", F.lit(True)), LIST_KEY, "left"
    )
    for key_col in LIST_KEY:
        known_values = (
            lists.select(key_col).distinct().withColumn(f"has_{key_col}", F.lit(True))
        )
        request_counts = skew_safe_join(
            request_counts, known_values, [key_col], "left", costly=True
        )
    outcome = (
        F.when(F.col("has_list"), "hit")
        .when(F.col("has_advertiser_id").isNull(), "unknown_advertiser")
        .when(F.col("has_model").isNull(), "unknown_model")
        .when(F.col("has_date").isNull(), "no_run")
        .otherwise("no_list")
    )
    return request_counts.groupBy("date", outcome.alias("outcome")).agg(
        F.sum("count").alias("call_count"),
        F.count_distinct("advertiser_id").alias("advertiser_count"),
    )


def count_hourly_misses(requests: DataFrame, lists: DataFrame) -> DataFrame:
    """Count requests and misses (no match in ``lists``) by ``date`` and ``hour_of_day``."""
    request_counts = requests.groupBy(
        *LIST_KEY, F.hour("requested_at").alias("hour_of_day")
    ).count()
    # Each list key has at most 24 hourly rows, so this join has no hot keys.
    joined = request_counts.join(
        lists.withColumn("has_list", F.lit(True)), LIST_KEY, "left"
    )
    return joined.groupBy("date", "hour_of_day").agg(
        F.sum("count").alias("call_count"),
        F.sum(F.when(F.col("has_list"), 0).otherwise(F.col("count"))).alias(
            "miss_count"
        ),
    )
