"""Store audits, reports on how lists change over time, and retention."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.functions.dates import DayLike
from shortlist.jobs.backfill import compute_recommendations
from shortlist.jobs.repair import open_quarantine, repair_store
from shortlist.jobs.retention import archive_old_dates
from shortlist.operators import store_reports
from shortlist.operators.evaluation import compute_served_hit_rates
from shortlist.plans.common_sql import MODEL_LISTS_CTES
from shortlist.plans.defaults import TODAY
from shortlist.plans.workspace import copy_store, create_empty_store
from shortlist.sources.inputs import Inputs
from shortlist.sources.scratch import create_scratch_dir

_SUCCESSIVE_LISTS_CTE = """
successive AS (
    SELECT *, lag(date) OVER series AS previous_date, lag(products) OVER series AS previous_products
    FROM (SELECT advertiser_id, model, date, list(product_id) AS products
          FROM recommendations GROUP BY ALL)
    WINDOW series AS (PARTITION BY advertiser_id, model ORDER BY date))"""


def store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recomputed lists with those of the latest stored date, without writing anything.

    Previews the effect of a rerun: each product is labeled ``new``, ``stale``, ``same`` or
    ``changed``.
    """
    inputs = Inputs(spark, data_dir)
    return store_reports.reconcile(
        inputs.recommendations, compute_recommendations(inputs)
    )


RECONCILIATION_SQL = f"""
WITH {MODEL_LISTS_CTES},
newest AS (
    SELECT * FROM recommendations
    WHERE date = (SELECT max(date) FROM recommendations) AND model IN ('top_ctr', 'top_product'))
SELECT advertiser_id, product_id, model, s.metric AS stored_metric, f.metric AS fresh_metric,
       CASE WHEN s.date IS NULL THEN 'new' WHEN f.place IS NULL THEN 'stale'
            WHEN s.metric = f.metric THEN 'same' ELSE 'changed' END AS status
FROM newest s FULL JOIN lists f USING (advertiser_id, product_id, model)"""


def store_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored lists that are too long, have invalid metrics or belong to inactive advertisers.

    Upserts never delete rows, so these lists are served until they are cleaned up. Valid lists
    are omitted.
    """
    inputs = Inputs(spark, data_dir)
    return store_reports.audit_lists(inputs.recommendations, inputs.advertisers)


INVALID_LISTS_SQL = """
SELECT * FROM (
    SELECT advertiser_id, model, date, count(*) AS product_count,
           count(*) FILTER (metric IS NULL OR NOT isfinite(metric)
               OR model = 'top_ctr' AND (metric < 0 OR metric > 1)
               OR model = 'top_product' AND (metric < 1 OR metric <> floor(metric))) AS bad_metrics,
           advertiser_id IN (FROM advertiser_ids WHERE advertiser_id <> '') AS is_active
    FROM recommendations GROUP BY advertiser_id, model, date)
WHERE product_count > 20 OR bad_metrics > 0 OR NOT is_active"""


def store_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps between consecutive lists for each advertiser and model.

    ``outage_days`` counts the days on which the store has no rows at all, which distinguishes a
    missed run from an advertiser-specific gap.
    """
    return store_reports.find_gaps(Inputs(spark, data_dir).recommendations)


LIST_GAPS_SQL = f"""
WITH {_SUCCESSIVE_LISTS_CTE},
gap_days AS (
    SELECT advertiser_id, model, date,
           unnest(generate_series(previous_date + 1, date - 1, INTERVAL 1 DAY))::DATE AS day
    FROM successive)
SELECT advertiser_id, model, min(day) AS gap_start, max(day) AS gap_end,
       count(*)::INTEGER AS gap_days,
       count(*) FILTER (day NOT IN (SELECT date FROM recommendations))::INTEGER AS outage_days
FROM gap_days GROUP BY advertiser_id, model, date"""


def store_retention(
    spark: SparkSession,
    data_dir: str,
    run_on: Sequence[DayLike] = (TODAY - timedelta(1), TODAY, TODAY),
) -> DataFrame:
    """Archive the dates that no endpoint serves any more, working on a copy of the store.

    This limits the store to about a week of lists without data loss. Retention runs once per date
    in ``run_on`` and deletes the archived dates' files from the store. Returns the rows of both
    tables, with ``kept_in`` identifying each row's table.
    """
    store = copy_store(Inputs(spark, data_dir))
    archive = create_empty_store(spark)
    for run_date in run_on:
        archive_old_dates(store, archive, run_date, grace=timedelta(0))
    retained_df = store.read().withColumn("kept_in", F.lit("store"))
    return retained_df.unionByName(
        archive.read().withColumn("kept_in", F.lit("archive"))
    )


ROWS_AFTER_RETENTION_SQL = """
SELECT *, if(date < DATE '2024-12-09', 'archive', 'store') AS kept_in FROM recommendations"""


def store_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the store: quarantine rows with invalid metrics or outside a list's top 20.

    Reruns and bad publishes leave these rows behind because upserts never delete. Returns the
    union of the store and the quarantine table; only quarantined rows have a ``reason``.
    """
    store = copy_store(Inputs(spark, data_dir))
    quarantine = open_quarantine(spark, create_scratch_dir(spark, "quarantine"))
    repair_store(store, quarantine)
    return store.read().unionByName(quarantine.read(), allowMissingColumns=True)


ROWS_AFTER_REPAIR_SQL = """
WITH judged AS (
    SELECT *, metric IS NULL OR NOT isfinite(metric)
              OR model = 'top_ctr' AND (metric < 0 OR metric > 1)
              OR model = 'top_product' AND (metric < 1 OR metric <> floor(metric)) AS is_bad
    FROM recommendations)
SELECT * EXCLUDE (is_bad),
       CASE WHEN is_bad THEN 'bad_metric' WHEN row_number() OVER list > 20 THEN 'surplus' END
           AS reason
FROM judged
WINDOW list AS (PARTITION BY advertiser_id, model, date, is_bad ORDER BY metric DESC, product_id)"""


def advertiser_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each known advertiser is active, has traffic and is being served.

    Identifies active advertisers without lists, and lists served to inactive advertisers.
    """
    inputs = Inputs(spark, data_dir)
    return store_reports.compute_coverage(
        inputs.recommendations, inputs.advertisers, inputs.ads, inputs.views
    )


COVERAGE_SQL = """
WITH known AS (
    SELECT advertiser_id AS id FROM ads_views UNION SELECT advertiser_id FROM product_views
    UNION SELECT advertiser_id FROM advertiser_ids UNION SELECT advertiser_id FROM recommendations)
SELECT id AS advertiser_id,
       EXISTS (FROM advertiser_ids t WHERE t.advertiser_id = id) AS is_active,
       (SELECT count(*) FROM ads_views t WHERE t.advertiser_id = id) AS ad_rows,
       (SELECT count(*) FROM product_views t WHERE t.advertiser_id = id) AS view_rows,
       (SELECT count(DISTINCT date) FROM recommendations t
        WHERE t.advertiser_id = id) AS served_days,
       (SELECT max(date) FROM recommendations t WHERE t.advertiser_id = id) AS last_served
FROM known WHERE id <> ''"""


def model_agreement_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap between the two models' lists per advertiser and day.

    ``jaccard`` is the intersection over union of the two product sets. A low value means that the
    choice of model matters.
    """
    return store_reports.compute_daily_agreement(
        Inputs(spark, data_dir).recommendations
    )


DAILY_AGREEMENT_SQL = """
SELECT advertiser_id, date, count(*) FILTER (model = 'top_ctr') AS ctr_products,
       count(*) FILTER (model = 'top_product') AS view_products,
       count(*) - count(DISTINCT product_id) AS shared_products,
       shared_products / count(DISTINCT product_id) AS jaccard
FROM recommendations WHERE model IN ('top_ctr', 'top_product') GROUP BY advertiser_id, date"""


def list_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products retained, added and dropped in each list relative to the previous one.

    A sudden change suggests a problem with the logs; no change at all suggests a stalled feed.
    """
    return store_reports.compute_churn(Inputs(spark, data_dir).recommendations)


LIST_CHURN_SQL = f"""
WITH {_SUCCESSIVE_LISTS_CTE}
SELECT advertiser_id, model, date, previous_date,
       len(list_intersect(products, previous_products)) AS kept_products,
       len(products) - kept_products AS entered_products,
       len(previous_products) - kept_products AS dropped_products
FROM successive WHERE previous_date IS NOT NULL"""


def recommendation_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the daily lists into date ranges in which a product was continuously recommended.

    This is much more compact than daily snapshots. A list without the product ends a streak; a
    day without a list does not.
    """
    return store_reports.find_streaks(Inputs(spark, data_dir).recommendations)


STREAKS_SQL = f"""
WITH {_SUCCESSIVE_LISTS_CTE},
started AS (
    SELECT advertiser_id, product_id, model, date, metric,
           max(if(list_contains(previous_products, product_id), NULL, date))
               OVER (PARTITION BY advertiser_id, product_id, model ORDER BY date) AS first_date
    FROM recommendations JOIN successive USING (advertiser_id, model, date))
SELECT advertiser_id, product_id, model, first_date, max(date) AS last_date,
       count(*) AS list_count, max(metric) FILTER (NOT isnan(metric)) AS best_metric
FROM started GROUP BY ALL"""


def served_list_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of views and clicks on recommended products per day and model.

    Evaluates the lists that were actually served. Only traffic for advertisers that had a list
    is counted.
    """
    inputs = Inputs(spark, data_dir)
    return compute_served_hit_rates(inputs.recommendations, inputs.ads, inputs.views)


HIT_RATES_SQL = """
WITH lists AS (
    SELECT advertiser_id, model, date, list(product_id) AS products
    FROM recommendations GROUP BY ALL),
traffic AS (
    SELECT * FROM (
        SELECT advertiser_id, product_id, date, true AS viewed FROM product_views
        UNION ALL
        SELECT advertiser_id, product_id, date, false FROM ads_views WHERE type = 'click')
    WHERE advertiser_id <> '' AND product_id <> '')
SELECT date, model, count(*) FILTER (viewed) AS view_count,
       count(*) FILTER (viewed AND list_contains(products, product_id)) AS listed_views,
       count(*) FILTER (NOT viewed) AS click_count,
       count(*) FILTER (NOT viewed AND list_contains(products, product_id)) AS listed_clicks,
       listed_views / nullif(view_count, 0) AS view_hit_rate,
       listed_clicks / nullif(click_count, 0) AS click_hit_rate
FROM lists LEFT JOIN traffic USING (advertiser_id, date) GROUP BY date, model"""
