"""Streaming jobs replayed over full input tables, with restarts between increments."""

from pyspark.sql import DataFrame, SparkSession

from shortlist.plans.common_sql import (
    API_CALLS_CTES,
    EVENT_COUNTS_CTES,
    DELIVERED_LINES_CTES,
    STAGED_LINES_CTES,
    latest_rows_sql,
    rank_sql,
)
from shortlist.sources.inputs import Inputs
from shortlist.sources.scratch import create_scratch_dir
from shortlist.streaming.job import StreamJob
from shortlist.streaming.lists import LiveDailyTopProducts, LiveTopCtr
from shortlist.streaming.logs import ActiveAds, FileIngest
from shortlist.streaming.monitors import DailyFunnel, LookupMonitor, SlidingClickRates
from shortlist.streaming.publish import LivePublisher
from shortlist.streaming.replay import replay


def _replay_job(job_class: type[StreamJob], inputs: Inputs) -> DataFrame:
    job = job_class.over(inputs, create_scratch_dir(inputs.spark, "stream"))
    return replay(job, *map(inputs.table, job.streamed_tables))


def stream_active_ads_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the ad event stream to active advertisers, and return the output table.

    Downstream steps do not have to wait for the daily batch filter. Each event is appended
    exactly once, regardless of late arrival or job restarts.
    """
    return _replay_job(ActiveAds, Inputs(spark, data_dir))


ACTIVE_AD_ROWS_SQL = """
SELECT * FROM ads_views SEMI JOIN advertiser_ids USING (advertiser_id) WHERE advertiser_id <> ''"""


def stream_top_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the top-CTR lists as ad events arrive, and return the final lists.

    The lists are updated after each increment instead of once a day, and the final result matches
    the batch model's output.
    """
    return _replay_job(LiveTopCtr, Inputs(spark, data_dir))


RANKED_CTR_SQL = f"""
WITH {EVENT_COUNTS_CTES}
SELECT advertiser_id, product_id, {rank_sql("ctr")} AS rank, ctr
FROM ad_counts QUALIFY rank <= 20"""


def stream_top_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each day's most viewed products as views arrive, and return the final lists.

    A late-arriving view updates the list for its event date, with no limit on lateness.
    """
    return _replay_job(LiveDailyTopProducts, Inputs(spark, data_dir))


DAILY_TOP_PRODUCTS_SQL = f"""
WITH {EVENT_COUNTS_CTES}
SELECT advertiser_id, product_id, date, {rank_sql("view_count", "advertiser_id, date")} AS rank,
       view_count
FROM (SELECT *, count(*) AS view_count FROM views WHERE date IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 20"""


def stream_sliding_week_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each advertiser's CTR over seven-day sliding windows as ad events arrive.

    Windows slide by one day, which exposes drift without weekly seasonality. Returns all
    non-empty windows.
    """
    return _replay_job(SlidingClickRates, Inputs(spark, data_dir))


SLIDING_CLICK_RATES_SQL = f"""
WITH {EVENT_COUNTS_CTES}
SELECT advertiser_id, date - back::INTEGER AS period_start, count(*) AS ad_rows,
       sum(click)::BIGINT AS click_count, avg(click) AS ctr
FROM ads, range(7) t(back) WHERE date IS NOT NULL GROUP BY ALL"""


def stream_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate both event streams into daily view, ad event and click counts per advertiser.

    ``viewed_and_clicked`` counts the products with both a view and a click on the same day,
    regardless of arrival order. It indicates whether the ads match demand.
    """
    return _replay_job(DailyFunnel, Inputs(spark, data_dir))


DAILY_FUNNEL_SQL = f"""
WITH {EVENT_COUNTS_CTES},
converted AS (
    SELECT advertiser_id, product_id, date FROM ads WHERE click = 1 INTERSECT SELECT * FROM views)
SELECT advertiser_id, date, count(*) - count(click) AS view_count, count(click) AS ad_rows,
       count(*) FILTER (click = 1) AS click_count,
       (SELECT count(*) FROM converted c
        WHERE c.advertiser_id = e.advertiser_id AND c.date = e.date) AS viewed_and_clicked
FROM (SELECT * FROM ads UNION ALL BY NAME SELECT * FROM views) e
WHERE date IS NOT NULL GROUP BY advertiser_id, date"""


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files into the typed log tables as they land, and return a per-file summary.

    Each file is loaded exactly once. Row counts come from the output tables, so the summary
    reflects what was actually written.
    """
    return _replay_job(FileIngest, Inputs(spark, data_dir))


FILE_INGEST_SUMMARY_SQL = f"""
WITH {DELIVERED_LINES_CTES},
counted AS (
    SELECT file_key, dataset, accepted,
           (SELECT count(*) FROM records r WHERE r.file_key = h.file_key) AS loaded_rows,
           (SELECT count(*) FROM data_lines d WHERE d.file_key = h.file_key) AS filled
    FROM headers h)
SELECT * EXCLUDE (filled), filled - loaded_rows AS rejected_lines FROM counted"""


def stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert score records into a new store as they arrive, and return the store's contents.

    Scores are served without waiting for a full batch, and the latest score is kept regardless of
    arrival order. Invalid records are rejected individually.
    """
    return _replay_job(LivePublisher, Inputs(spark, data_dir))


LATEST_SCORES_SQL = (
    f"""WITH {STAGED_LINES_CTES} {latest_rows_sql("checked WHERE reason IS NULL")}"""
)


def stream_lookup_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the API request stream, and return hourly lookup and miss counts.

    A rising miss rate is the first sign of a missed run. Requests are deduplicated no matter how
    far apart the duplicates arrive.
    """
    return _replay_job(LookupMonitor, Inputs(spark, data_dir))


HOURLY_MISSES_SQL = f"""
WITH {API_CALLS_CTES},
answered AS (
    SELECT *, EXISTS (FROM recommendations r WHERE r.advertiser_id = c.advertiser_id
                      AND r.model = c.model AND r.date = c.day) AS hit
    FROM lookups c)
SELECT day AS date, hour(requested_at)::INTEGER AS hour_of_day, count(*) AS call_count,
       count(*) FILTER (NOT hit) AS miss_count, avg((NOT hit)::INTEGER) AS miss_rate
FROM answered GROUP BY ALL"""
