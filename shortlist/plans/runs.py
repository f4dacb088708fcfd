"""The daily pipeline and its restarts, reruns, catch-ups and backfills."""

from collections.abc import Iterable, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.functions.dates import SERVING_DELAY_DAYS, DateSpan, DayLike, as_day
from shortlist.jobs import backfill
from shortlist.jobs.daily import ACTIVE_VIEWS, DailyRun, run_single_pass
from shortlist.jobs.ingest import LogWarehouse, run_from_raw_files
from shortlist.jobs.totals import ProductTotals, run_from_totals
from shortlist.operators.activity import VIEW_MEASURES
from shortlist.operators.deliveries import count_views_by_landing_date
from shortlist.operators.models import rank_by_views
from shortlist.operators.timeline import compute_point_in_time_counts
from shortlist.plans.common_sql import (
    EVENT_COUNTS_CTES,
    DELIVERED_LINES_CTES,
    MODEL_LISTS_CTES,
    calendar_sql,
    rank_sql,
    round_sql,
    upsert_sql,
)
from shortlist.plans.defaults import RERUN_DAY, SCHEDULE, SERVING_SPAN
from shortlist.plans.workspace import copy_store, create_empty_store, failure_reported
from shortlist.schemas import PRODUCT_KEY, TOP_CTR
from shortlist.sources.inputs import Inputs
from shortlist.sources.scratch import create_scratch_dir

_SERVING_DAYS = calendar_sql("2024-11-21", "2024-12-20")
_LAST_THREE_DAYS = tuple(DateSpan.ending(SCHEDULE.last, 3).days())


def _lists_for_date_sql(day: str) -> str:
    return f"SELECT advertiser_id, product_id, metric, {day} AS date, model FROM storable_lists"


def daily_recommendation_run(
    spark: SparkSession, data_dir: str, logical_date: DayLike = SCHEDULE.last
) -> DataFrame:
    """Run the full daily pipeline on a copy of the store, and return the copy's contents.

    Both logs are filtered to active advertisers, each model selects the top 20 products per
    advertiser, and all four intermediate outputs are staged as CSV. The recommendations are then
    upserted together under their serving date, the day after ``logical_date``. If any of their IDs
    exceeds the store's length limit, the run is logged as failed and stores nothing.
    """
    inputs = Inputs(spark, data_dir)
    store = create_empty_store(spark)
    run = DailyRun(logical_date, inputs, create_scratch_dir(spark, "handoffs"), store)
    with failure_reported("the daily run"):
        # Only the last task needs the store, so copy it while the first four tasks run.
        run.resume(lambda: store.adopt(inputs.recommendations))
    return store.read()


STORE_AFTER_DAILY_RUN_SQL = f"""
WITH {MODEL_LISTS_CTES}, fresh AS ({_lists_for_date_sql("DATE '2024-12-20'")}) {upsert_sql("fresh")}"""


def daily_run_restart(
    spark: SparkSession,
    data_dir: str,
    logical_date: DayLike = SCHEDULE.last,
    stop_after: Sequence[str] = (TOP_CTR, ACTIVE_VIEWS),
) -> DataFrame:
    """Stop a daily run between tasks, restart it, and return the new store's contents.

    The restart reuses the staged outputs of completed tasks, so only unfinished tasks run, and
    the result matches an uninterrupted run. ``stop_after`` names the last task that each branch
    completes before the interruption.
    """
    inputs = Inputs(spark, data_dir)
    store = create_empty_store(spark)
    staging_dir = create_scratch_dir(spark, "handoffs")
    DailyRun(logical_date, inputs, staging_dir, store).finish(*stop_after)
    with failure_reported("the restarted run"):
        DailyRun(logical_date, inputs, staging_dir, store).resume()
    return store.read()


def daily_run_in_one_plan(
    spark: SparkSession, data_dir: str, logical_date: DayLike = SCHEDULE.last
) -> DataFrame:
    """Run the daily pipeline without CSV staging, and return the new store's contents.

    Produces the same recommendations without writing and rereading a copy of the logs. Prefer
    this for large logs unless another system needs the intermediate outputs.
    """
    store = create_empty_store(spark)
    with failure_reported("the daily run"):
        run_single_pass(logical_date, Inputs(spark, data_dir), store)
    return store.read()


LISTS_OF_ONE_RUN_SQL = (
    f"""WITH {MODEL_LISTS_CTES} {_lists_for_date_sql("DATE '2024-12-20'")}"""
)


def daily_run_from_raw_files(
    spark: SparkSession, data_dir: str, logical_date: DayLike = SCHEDULE.last
) -> DataFrame:
    """Run the daily pipeline on raw CSV files, and return the new store's contents.

    The files are first ingested into typed logs. Unreadable files and lines are quarantined with
    a reason, so that one bad delivery does not block recommendations for all advertisers.
    """
    inputs = Inputs(spark, data_dir)
    store = create_empty_store(spark)
    warehouse = LogWarehouse(spark, create_scratch_dir(spark, "warehouse"))
    with failure_reported("the daily run"):
        run_from_raw_files(
            logical_date, inputs.log_files, inputs.advertisers, warehouse, store
        )
    return store.read()


LISTS_FROM_DELIVERIES_SQL = f"""
WITH {DELIVERED_LINES_CTES},
ads_views AS (SELECT * FROM records WHERE dataset = 'ads_views'),
product_views AS (SELECT * FROM records WHERE dataset = 'product_views'),
{MODEL_LISTS_CTES} {_lists_for_date_sql("DATE '2024-12-20'")}"""


def manual_rerun(
    spark: SparkSession, data_dir: str, day: DayLike = RERUN_DAY
) -> DataFrame:
    """Upsert recomputed recommendations into a copy of the store, and return the rows for ``day``.

    Use this to repair a single date. ``day`` is the serving date and may include a time component.
    Existing products get the new metric and no rows are deleted, so a list can exceed 20 rows.
    """
    inputs = Inputs(spark, data_dir)
    store = copy_store(inputs)
    with failure_reported("the rerun"):
        backfill.rerun_serving_date(inputs, store, day)
    return store.read([day])


DAY_AFTER_RERUN_SQL = f"""
WITH {MODEL_LISTS_CTES}, fresh AS ({_lists_for_date_sql("DATE '2024-11-26'")})
SELECT * FROM ({upsert_sql("fresh")}) WHERE date = DATE '2024-11-26'"""


def catchup_backfill(
    spark: SparkSession,
    data_dir: str,
    first: DayLike = SCHEDULE.first,
    last: DayLike = SCHEDULE.last,
) -> DataFrame:
    """Backfill logical dates ``first`` through ``last`` into a new store, and return its contents.

    Use this to bootstrap a new schedule. Daily runs ignore event dates, so every date gets the
    same recommendations, and rankings are computed once instead of once per day.
    """
    store = create_empty_store(spark)
    with failure_reported("the catch-up"):
        backfill.catch_up(Inputs(spark, data_dir), store, first, last)
    return store.read()


LISTS_FOR_EVERY_DAY_SQL = (
    f"""WITH {MODEL_LISTS_CTES} {_lists_for_date_sql("day")}, {_SERVING_DAYS}"""
)


def catchup_over_stored_days(
    spark: SparkSession,
    data_dir: str,
    first: DayLike = SCHEDULE.first,
    last: DayLike = SCHEDULE.last,
) -> DataFrame:
    """Reprocess a range of logical dates on a copy of the store, and return its full contents.

    Use this after correcting the logs. Metrics for existing dates are updated, missing dates are
    filled, and no rows are deleted.
    """
    inputs = Inputs(spark, data_dir)
    store = copy_store(inputs)
    with failure_reported("the catch-up"):
        backfill.catch_up(inputs, store, first, last)
    return store.read()


STORE_AFTER_CATCH_UP_SQL = f"""
WITH {MODEL_LISTS_CTES}, fresh AS ({_lists_for_date_sql("day")}, {_SERVING_DAYS}) {upsert_sql("fresh")}"""


def catchup_as_listed(
    spark: SparkSession, data_dir: str, logical: DateSpan = SCHEDULE
) -> DataFrame:
    """Backfill an empty store using each day's snapshot of active advertisers.

    Using the current snapshot would include advertisers before they joined and omit churned ones.
    A date on which an active advertiser has an overlong ID is logged as failed and left empty.
    """
    store = create_empty_store(spark)
    backfill.catch_up_with_daily_advertisers(Inputs(spark, data_dir), store, logical)
    return store.read()


LISTS_AS_LISTED_SQL = f"""
WITH scores AS (
    SELECT advertiser_id, product_id, 'top_ctr' AS model,
           count(*) FILTER (type = 'click') / count(*) AS score
    FROM ads_views GROUP BY ALL
    UNION ALL
    SELECT advertiser_id, product_id, 'top_product', count(*) FROM product_views GROUP BY ALL),
lists AS (
    FROM scores WHERE advertiser_id <> '' AND product_id <> ''
    QUALIFY {rank_sql("score", "advertiser_id, model")} <= 20)
SELECT advertiser_id, product_id, {round_sql("score")} AS metric, list_date + 1 AS date, model
FROM lists JOIN (SELECT DISTINCT * FROM advertiser_lists) USING (advertiser_id)
WHERE list_date BETWEEN '2024-11-20' AND '2024-12-19'
QUALIFY max(greatest(length(advertiser_id), length(product_id))) OVER (PARTITION BY date) <= 20"""


def catchup_resume(
    spark: SparkSession, data_dir: str, serving: DateSpan = SERVING_SPAN
) -> DataFrame:
    """Backfill missing serving dates in a copy of the store, and return the inserted rows.

    Gaps are detected from the store itself, so missed runs need no separate tracking. Dates that
    already have rows are skipped, which makes the operation idempotent.
    """
    inputs = Inputs(spark, data_dir)
    store = copy_store(inputs)
    backfilled_dates: list[date] = []
    with failure_reported("the catch-up"):
        backfilled_dates = backfill.fill_missing_days(inputs, store, serving)
    return store.read(backfilled_dates)


LISTS_FOR_MISSING_DAYS_SQL = f"""
{LISTS_FOR_EVERY_DAY_SQL} WHERE day NOT IN (SELECT date FROM recommendations)"""


def _backfill_lists_sql(join_condition: str) -> str:
    return f"""
WITH {EVENT_COUNTS_CTES},
scores AS (
    SELECT advertiser_id, product_id, day, 'top_ctr' AS model, sum(click) / count(*) AS score
    FROM ads JOIN {_SERVING_DAYS} ON {join_condition} GROUP BY ALL
    UNION ALL
    SELECT advertiser_id, product_id, day, 'top_product', count(*)
    FROM views JOIN {_SERVING_DAYS} ON {join_condition} GROUP BY ALL)
SELECT advertiser_id, product_id, {round_sql("score")} AS metric, day AS date, model
FROM scores QUALIFY {rank_sql("score", "advertiser_id, model, day")} <= 20"""


def backfill_point_in_time(
    spark: SparkSession, data_dir: str, serving: DateSpan = SERVING_SPAN
) -> DataFrame:
    """Backfill both models' recommendations using only events before each serving date.

    Unlike a catch-up, this avoids leaking future data, so the history is suitable for model
    evaluation. Events with null dates are excluded. Returns the written table.
    """
    path = create_scratch_dir(spark, "history")
    return backfill.backfill_history(Inputs(spark, data_dir), path, serving).read()


POINT_IN_TIME_LISTS_SQL = _backfill_lists_sql("date < day")


def backfill_trailing_week(
    spark: SparkSession, data_dir: str, serving: DateSpan = SERVING_SPAN, days: int = 7
) -> DataFrame:
    """Backfill both models' recommendations using the ``days`` days before each serving date.

    The recommendations track current demand, as products with no events in the lookback window
    are excluded. Returns the written table.
    """
    path = create_scratch_dir(spark, "history")
    return backfill.backfill_history(
        Inputs(spark, data_dir), path, serving, days
    ).read()


TRAILING_WEEK_LISTS_SQL = _backfill_lists_sql("date BETWEEN day - 7 AND day - 1")


def backfill_as_delivered(
    spark: SparkSession, data_dir: str, serving: DateSpan = SERVING_SPAN
) -> DataFrame:
    """Rebuild the popularity rankings using only files that landed before each serving date.

    A record is counted from the day after its file arrived, regardless of its event date. This
    reproduces the data that was available to each run.
    """
    inputs = Inputs(spark, data_dir)
    daily_view_counts = count_views_by_landing_date(inputs.log_files)
    counts = compute_point_in_time_counts(
        daily_view_counts, inputs.advertisers, serving, measures=VIEW_MEASURES
    )
    return rank_by_views(counts, by=["date"]).select(*PRODUCT_KEY, "date", "view_count")


LISTS_AS_DELIVERED_SQL = f"""
WITH {DELIVERED_LINES_CTES},
counts AS (
    SELECT advertiser_id, product_id, day AS date, count(*) AS view_count
    FROM records JOIN {_SERVING_DAYS} ON landed_at < day
    WHERE dataset = 'product_views' AND product_id IS NOT NULL
      AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
    GROUP BY ALL)
SELECT * FROM counts QUALIFY {rank_sql("view_count", "advertiser_id, date")} <= 20"""


def _build_merged_totals(
    inputs: Inputs, cuts: Sequence[date], offered: Iterable[int]
) -> ProductTotals:
    """Split the logs into batches at ``cuts`` and merge them into new totals in ``offered`` order."""
    totals = ProductTotals(inputs.spark, create_scratch_dir(inputs.spark, "totals"))
    ads = inputs.ads
    views = inputs.views
    event_date = F.col("date")
    batch_filters = [
        event_date.isNull() | (event_date < cuts[0]),
        *((event_date >= start) & (event_date < end) for start, end in pairwise(cuts)),
        event_date >= cuts[-1],
    ]
    for batch_id in offered:
        totals.merge(
            batch_id,
            ads.filter(batch_filters[batch_id]),
            views.filter(batch_filters[batch_id]),
        )
    return totals


def daily_run_from_totals(
    spark: SparkSession, data_dir: str, logical_date: DayLike = SCHEDULE.last
) -> DataFrame:
    """Run the daily pipeline from running totals, and return the new store's contents.

    Events before ``logical_date`` are merged first, then the rest as an incremental batch. The
    result matches a full run, but each day processes only its new rows, not the whole history.
    """
    inputs = Inputs(spark, data_dir)
    store = create_empty_store(spark)
    totals = _build_merged_totals(inputs, [as_day(logical_date)], offered=(0, 1))
    with failure_reported("the daily run"):
        run_from_totals(logical_date, totals, inputs.advertisers, store)
    return store.read()


def incremental_score_merge(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[date] = _LAST_THREE_DAYS,
    offered: Sequence[int] = (0, 1, 2, 2, 3),
) -> DataFrame:
    """Incrementally merge log batches into stored totals to avoid rereading old logs.

    Batch 0 holds rows with a null date or a date before ``cuts[0]``, and each date in ``cuts``
    starts the next batch. ``offered`` lists batch IDs in merge order; replayed batches are not
    counted twice. Returns the ad row, click and view counts and the last batch ID for each product
    of an active advertiser.
    """
    inputs = Inputs(spark, data_dir)
    return _build_merged_totals(inputs, cuts, offered).read(inputs.advertisers)


PRODUCT_TOTALS_SQL = f"""
WITH {EVENT_COUNTS_CTES}
SELECT advertiser_id, product_id, count(click) AS ad_rows,
       count(*) FILTER (click = 1) AS click_count, count(*) - count(click) AS view_count,
       least(greatest(max(date) - DATE '2024-12-16', 0), 3)::INTEGER AS last_load
FROM (SELECT * FROM ads UNION ALL BY NAME SELECT * FROM views)
GROUP BY ALL"""


def serving_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date with ad traffic as a logical date, along with its serving date.

    Includes the ad row count per date to help choose the range for a catch-up.
    """
    daily_counts = (
        Inputs(spark, data_dir).ads.dropna(subset="date").groupBy("date").count()
    )
    return daily_counts.select(
        F.col("date").alias("logical_date"),
        F.date_add("date", SERVING_DELAY_DAYS).alias("serving_date"),
        F.col("count").alias("ad_rows"),
    )


SERVING_DATES_SQL = """
SELECT date AS logical_date, date + 1 AS serving_date, count(*) AS ad_rows
FROM ads_views WHERE date IS NOT NULL GROUP BY date"""
