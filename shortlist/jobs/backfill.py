"""Recommendation backfills: reruns, catch-up runs and point-in-time history.

Each job reads the logs once and commits once, regardless of how many dates it covers.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.functions.dates import SERVING_DELAY_DAYS, DateSpan, DayLike, as_day
from shortlist.functions.text import too_long
from shortlist.operators.activity import (
    AD_MEASURES,
    VIEW_MEASURES,
    union_events,
    product_counts,
)
from shortlist.operators.joins import SALT_COLUMN, hint_shuffle_join
from shortlist.operators.listings import get_active_days
from shortlist.operators.models import (
    build_lists_from_logs,
    build_model_lists,
    rank_by_ctr,
    rank_by_views,
)
from shortlist.operators.timeline import compute_point_in_time_counts
from shortlist.schemas import LIST_SIZE, PRODUCT_KEY, RECOMMENDATIONS
from shortlist.sources.inputs import Inputs
from shortlist.sources.scratch import materialized
from shortlist.sources.store import LOOKUP_SORT_COLUMNS, Store
from shortlist.sources.tables import SPLIT_COLUMN, ParquetTable

log = logging.getLogger(__name__)


def compute_recommendations(inputs: Inputs, k: int = LIST_SIZE) -> DataFrame:
    """Compute both models' undated recommendations from the full logs, as a daily run would."""
    return build_lists_from_logs(inputs.ads, inputs.views, inputs.advertisers, k)


def rerun_serving_date(
    inputs: Inputs, store: Store, serving_date: DayLike, k: int = LIST_SIZE
) -> None:
    """Recompute and upsert recommendations for ``serving_date``, with no serving delay applied.

    Products that dropped out of the top ``k`` are not deleted, so a list can exceed ``k`` rows.
    """
    store.upsert_lists(compute_recommendations(inputs, k), [as_day(serving_date)])


def catch_up(
    inputs: Inputs,
    store: Store,
    start_date: DayLike,
    end_date: DayLike,
    k: int = LIST_SIZE,
) -> None:
    """Backfill the daily runs for the logical dates ``start_date`` through ``end_date``.

    Daily runs ignore event dates, so every date gets the same recommendations.
    """
    serving_range = DateSpan(as_day(start_date), as_day(end_date)).shifted(
        SERVING_DELAY_DAYS
    )
    store.upsert_lists(compute_recommendations(inputs, k), serving_range.days())


def catch_up_with_daily_advertisers(
    inputs: Inputs, store: Store, logical_range: DateSpan, k: int = LIST_SIZE
) -> list[date]:
    """Backfill like :func:`catch_up`, but use each logical date's own active advertiser list.

    If a date's recommendations contain an id over the length limit, that date fails and stores
    nothing, as its daily run would. Other dates are unaffected. Returns the failed serving dates.
    """
    active_df = get_active_days(
        inputs.daily_advertisers.filter(logical_range.contains("list_date"))
    ).select("advertiser_id", F.date_add("list_date", SERVING_DELAY_DAYS).alias("date"))
    count_dfs = product_counts(ads=inputs.ads), product_counts(views=inputs.views)
    with materialized(build_model_lists(*count_dfs, k), "lists") as lists_df:
        rejected_df = active_df.join(
            lists_df.filter(too_long(*PRODUCT_KEY)), "advertiser_id", "left_semi"
        )
        failed_dates = sorted(
            day for (day,) in rejected_df.select("date").distinct().collect()
        )
        valid_dates = sorted(
            set(logical_range.shifted(SERVING_DELAY_DAYS).days()) - set(failed_dates)
        )
        valid_df = active_df.filter(F.col("date").isin(valid_dates)).join(
            hint_shuffle_join(lists_df), "advertiser_id"
        )
        store.create()
        store.adopt(valid_df.select(RECOMMENDATIONS.names), valid_dates)
    if failed_dates:
        log.error(
            "overlong ids failed the runs for %s", ", ".join(map(str, failed_dates))
        )
    return failed_dates


def fill_missing_days(
    inputs: Inputs, store: Store, serving_range: DateSpan, k: int = LIST_SIZE
) -> list[date]:
    """Backfill the dates in ``serving_range`` that have no stored rows, and return those dates."""
    store.create()
    missing_dates = sorted(set(serving_range.days()) - set(store.dates()))
    store.upsert_lists(compute_recommendations(inputs, k), missing_dates)
    return missing_dates


def backfill_history(
    inputs: Inputs,
    path: str,
    serving_range: DateSpan,
    trailing_days: int | None = None,
    k: int = LIST_SIZE,
) -> ParquetTable:
    """Write point-in-time recommendations for each date, using only earlier events.

    ``trailing_days`` limits the lookback window. Overwrites the matching date partitions in the
    table at ``path``. The table is for analysis rather than serving, so id length is not limited.
    """
    event_dfs = union_events(ads=inputs.ads), union_events(views=inputs.views)
    ad_counts, view_counts = [
        compute_point_in_time_counts(
            events_df, inputs.advertisers, serving_range, trailing_days, measures
        )
        for events_df, measures in zip(event_dfs, (AD_MEASURES, VIEW_MEASURES))
    ]
    table = ParquetTable(
        inputs.spark, path, RECOMMENDATIONS, "date", LOOKUP_SORT_COLUMNS
    )
    # Only the top k per salt bucket can make the final list. Final ranking runs in the write task.
    dates = serving_range.days()
    bucket_cols = ["date", SALT_COLUMN]
    candidate_dfs = rank_by_ctr(ad_counts, k, bucket_cols), rank_by_views(
        view_counts, k, bucket_cols
    )
    repartitioned_dfs = [table.deal(df, dates) for df in candidate_dfs]
    table.replace(
        build_model_lists(*repartitioned_dfs, k, by=["date", SPLIT_COLUMN]),
        dates,
        dealt=True,
    )
    return table
