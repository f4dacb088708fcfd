"""Filtering, exporting, profiling and reporting on the ad and product view logs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from shortlist.functions.dates import DateSpan
from shortlist.jobs.daily import ACTIVE_ADS, ACTIVE_VIEWS
from shortlist.jobs.exports import export_log
from shortlist.operators import id_checks, logs, traffic
from shortlist.operators.activity import active_product_counts, filter_active_log
from shortlist.operators.listings import compute_active_periods
from shortlist.plans.common_sql import EVENT_COUNTS_CTES, MODEL_LISTS_CTES, calendar_sql
from shortlist.plans.defaults import SCHEDULE
from shortlist.plans.workspace import round_trip_csv
from shortlist.sources.inputs import Inputs
from shortlist.sources.scratch import create_scratch_dir

_IS_ACTIVE = "advertiser_id IN (SELECT nullif(advertiser_id, '') FROM advertiser_ids)"


def export_log_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full ad log as CSV files sorted by date, and read it back.

    The export can be used as input to another run. File name order follows ascending date, with
    null dates last. Values are preserved, except that empty strings are read back as null.
    """
    path = f"{create_scratch_dir(spark, 'export')}/ads_views.csv"
    return export_log(Inputs(spark, data_dir).ads, path)


AD_LOG_AS_CSV_SQL = """
SELECT nullif(advertiser_id, '') AS advertiser_id, nullif(product_id, '') AS product_id,
       nullif(type, '') AS type, date
FROM ads_views"""


def active_ads_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the ad log to active advertisers, write it as CSV, and read it back.

    This is the first task in the daily run's CTR branch. IDs must match exactly. Duplicate events
    are preserved, and duplicate entries in the advertiser list do not multiply rows.
    """
    inputs = Inputs(spark, data_dir)
    return round_trip_csv(filter_active_log(inputs.ads, inputs.advertisers), ACTIVE_ADS)


ACTIVE_ADS_SQL = f"{AD_LOG_AS_CSV_SQL} WHERE {_IS_ACTIVE}"


def active_product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the product view log to active advertisers, write it as CSV, and read it back.

    This is the first task in the daily run's popularity branch. IDs must match exactly. Duplicate
    events are preserved, and duplicate entries in the advertiser list do not multiply rows.
    """
    inputs = Inputs(spark, data_dir)
    return round_trip_csv(
        filter_active_log(inputs.views, inputs.advertisers), ACTIVE_VIEWS
    )


ACTIVE_VIEWS_SQL = f"""
SELECT advertiser_id, nullif(product_id, '') AS product_id, date
FROM product_views WHERE {_IS_ACTIVE}"""


def ad_log_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ad log sorted by date, nulls last, for consumers that need ordered input."""
    return logs.sort_by_date(Inputs(spark, data_dir).ads)


AD_LOG_BY_DATE_SQL = "SELECT * FROM ads_views ORDER BY date NULLS LAST"


def flagged_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the CTR model counts each ad row as a click.

    Types such as ``Click`` or null are non-clicks, which can explain an unexpectedly low CTR.
    """
    return logs.with_click_flag(Inputs(spark, data_dir).ads)


FLAGGED_CLICKS_SQL = "SELECT *, if(type = 'click', 1, 0) AS is_click FROM ads_views"


def log_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the 20 oldest rows of each log.

    Useful for spot-checking a new delivery, as unexpectedly old dates appear first.
    """
    inputs = Inputs(spark, data_dir)
    return logs.preview_logs(inputs.ads, inputs.views)


_BOTH_LOGS_CTE = """
both_logs AS (
    SELECT 'ads_views' AS dataset, * FROM ads_views
    UNION ALL BY NAME
    SELECT 'product_views' AS dataset, * FROM product_views)"""

LOG_HEAD_SQL = f"""
WITH {_BOTH_LOGS_CTE}
SELECT dataset,
       row_number() OVER (PARTITION BY dataset
                          ORDER BY date, advertiser_id, product_id, type)::INTEGER AS row_no,
       advertiser_id, product_id, type, date
FROM both_logs QUALIFY row_no <= 20"""


def log_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with data quality issues per log and date.

    Checks for missing or inactive advertisers, missing products, overlong IDs and unknown event
    types. These rows can fail a run or be silently dropped or misinterpreted by the models, so
    the profile gives early warning of a broken feed.
    """
    inputs = Inputs(spark, data_dir)
    return logs.profile_log_quality(inputs.ads, inputs.views, inputs.advertisers)


QUALITY_PROFILE_SQL = f"""
WITH {_BOTH_LOGS_CTE}
SELECT dataset, date, count(*) AS row_count,
       count(*) FILTER (coalesce(advertiser_id, '') = '') AS no_advertiser,
       count(*) FILTER (advertiser_id <> '' AND ({_IS_ACTIVE}) IS NOT TRUE) AS inactive_rows,
       count(*) FILTER (coalesce(product_id, '') = '') AS no_product,
       count(*) FILTER (length(advertiser_id) > 20 OR length(product_id) > 20) AS long_ids,
       count(*) FILTER (dataset = 'ads_views'
                        AND coalesce(type, '') NOT IN ('click', 'impression')) AS odd_types
FROM both_logs GROUP BY ALL"""


def misspelled_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged advertiser IDs that fail the active filter only due to case or surrounding spaces.

    IDs must match exactly, so a malformed ID in a log or the advertiser list silently drops an
    advertiser's rows or all of its recommendations. Returns one row per such logged ID, with the
    corresponding active ID and its ad row, click and view counts.
    """
    inputs = Inputs(spark, data_dir)
    return id_checks.find_misspelled_advertisers(
        inputs.ads, inputs.views, inputs.advertisers
    )


_NORMALIZED_ID = (
    f"translate(trim(advertiser_id, ' '), '{ascii_lowercase}', '{ascii_uppercase}')"
)

MISSPELLED_ADVERTISERS_SQL = f"""
WITH {_BOTH_LOGS_CTE},
listed AS (
    SELECT {_NORMALIZED_ID} AS spelling, min(advertiser_id) AS listed_id
    FROM advertiser_ids WHERE advertiser_id <> '' GROUP BY ALL)
SELECT advertiser_id, listed_id, count(*) FILTER (dataset = 'ads_views') AS ad_rows,
       count(*) FILTER (type = 'click') AS click_count,
       count(*) FILTER (dataset = 'product_views') AS view_count
FROM both_logs JOIN listed ON spelling = {_NORMALIZED_ID}
WHERE advertiser_id <> '' AND product_id <> '' AND ({_IS_ACTIVE}) IS NOT TRUE GROUP BY ALL"""


def overlong_id_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with overlong IDs that fail the daily run, or would if recommended.

    A single ID over 20 characters in the recommendations aborts the write for all advertisers.
    Returns one row per model and affected product of an active advertiser, with its score, the
    list's cutoff score, and whether it is currently recommended.
    """
    inputs = Inputs(spark, data_dir)
    counts = active_product_counts(inputs.advertisers, inputs.ads, inputs.views)
    return id_checks.find_overlong_id_candidates(counts)


OVERLONG_ID_CANDIDATES_SQL = f"""
WITH {MODEL_LISTS_CTES},
ends AS (SELECT advertiser_id, model, min(score) AS last_listed_score FROM lists GROUP BY ALL)
SELECT advertiser_id, product_id, model, scores.score, last_listed_score,
       place IS NOT NULL AS fails_run
FROM scores JOIN ends USING (advertiser_id, model)
LEFT JOIN lists USING (advertiser_id, product_id, model)
WHERE length(advertiser_id) > 20 OR length(product_id) > 20"""


def advertiser_daily_report(
    spark: SparkSession, data_dir: str, span: DateSpan = SCHEDULE
) -> DataFrame:
    """Return traffic and CTR per active advertiser for each day in ``span``.

    Days without traffic are zero-filled, so the series can be charted directly. ``ctr_7d`` is the
    CTR over the trailing 7-day window ending on that day.
    """
    inputs = Inputs(spark, data_dir)
    return traffic.build_daily_report(
        inputs.ads, inputs.views, inputs.advertisers, span
    )


DAILY_REPORT_SQL = f"""
WITH {EVENT_COUNTS_CTES}
SELECT a.advertiser_id, day AS date,
       (SELECT count(*) FROM views v
        WHERE v.advertiser_id = a.advertiser_id AND v.date = day) AS view_count,
       count(*) FILTER (r.date = day) AS ad_rows,
       count(*) FILTER (r.date = day AND click = 1) AS click_count,
       avg(click) FILTER (r.date = day) AS ctr, avg(click) AS ctr_7d
FROM active a CROSS JOIN {calendar_sql("2024-11-20", "2024-12-19")}
LEFT JOIN ads r ON r.advertiser_id = a.advertiser_id AND r.date BETWEEN day - 6 AND day
GROUP BY a.advertiser_id, day"""


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ad traffic by advertiser and week, with subtotals for each and a grand total.

    Rates and distinct counts are non-additive, so every ``grain`` is precomputed for dashboards.
    Weeks start on Monday, and rows with null dates are grouped under a null week.
    """
    inputs = Inputs(spark, data_dir)
    return traffic.compute_weekly_rollup(inputs.ads, inputs.advertisers)


TRAFFIC_ROLLUP_SQL = f"""
WITH {EVENT_COUNTS_CTES}
SELECT CASE grouping(advertiser_id, week_start) WHEN 0 THEN 'advertiser_week'
            WHEN 1 THEN 'advertiser' WHEN 2 THEN 'week' ELSE 'total' END AS grain,
       advertiser_id, week_start, count(*) AS ad_rows, sum(click)::BIGINT AS click_count,
       count(DISTINCT product) AS product_count, avg(click) AS ctr
FROM (SELECT *, date_trunc('week', date)::DATE AS week_start, (advertiser_id, product_id) AS product
      FROM ads)
GROUP BY CUBE (advertiser_id, week_start) HAVING count(*) > 0"""


def click_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily click spikes per advertiser, using its CTR on all other days as the baseline.

    Spikes distort the CTR rankings. A day is flagged if its click count is at least five and
    more than four standard deviations above the expected count.
    """
    inputs = Inputs(spark, data_dir)
    return traffic.detect_click_spikes(inputs.ads, inputs.advertisers)


CLICK_SPIKES_SQL = f"""
WITH {EVENT_COUNTS_CTES},
days AS (
    SELECT advertiser_id, date, count(*) AS ad_rows, sum(click)::BIGINT AS click_count
    FROM ads WHERE date IS NOT NULL GROUP BY ALL),
usual AS (
    SELECT *, (SELECT (coalesce(sum(o.click_count), 0) + 1) / (coalesce(sum(o.ad_rows), 0) + 2)
               FROM days o
               WHERE o.advertiser_id = d.advertiser_id AND o.date <> d.date) AS usual_ctr
    FROM days d)
SELECT *,
       (click_count - ad_rows * usual_ctr) / sqrt(ad_rows * usual_ctr * (1 - usual_ctr)) AS z_score
FROM usual WHERE click_count >= 5 AND z_score > 4"""


def advertiser_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse daily advertiser snapshots into contiguous active periods, each with an end status.

    Distinguishes paused from churned advertisers, and explains gaps in an advertiser's
    recommendations that were not caused by a missed run.
    """
    return compute_active_periods(Inputs(spark, data_dir).daily_advertisers)


ACTIVE_PERIODS_SQL = """
WITH days AS (SELECT DISTINCT advertiser_id AS id, list_date AS day FROM advertiser_lists),
starts AS (FROM days WHERE id <> '' EXCEPT SELECT id, day + 1 FROM days),
ends AS (FROM days EXCEPT SELECT id, day - 1 FROM days)
SELECT s.id AS advertiser_id, s.day AS first_day, e.day AS last_day,
       (lead(s.day) OVER (PARTITION BY s.id ORDER BY s.day) - e.day - 1)::INTEGER AS pause_days,
       CASE WHEN pause_days IS NOT NULL THEN 'paused'
            WHEN e.day = (SELECT max(day) FROM days) THEN 'ongoing' ELSE 'left' END AS ended
FROM starts s ASOF JOIN ends e ON s.id = e.id AND s.day <= e.day"""
