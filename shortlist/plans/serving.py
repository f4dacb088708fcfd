"""Serving endpoint queries, for single requests and for all logged requests in bulk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.functions.dates import DayLike, as_day, history_start
from shortlist.jobs.exports import export_documents, export_histories
from shortlist.operators import calls, serving
from shortlist.plans.common_sql import API_CALLS_CTES
from shortlist.plans.defaults import ADVERTISER_ID, TODAY
from shortlist.schemas import TOP_CTR
from shortlist.sources.inputs import Inputs
from shortlist.sources.scratch import create_scratch_dir


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).recommendations


def _load_requests_and_store(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs.requests, inputs.recommendations


def recommendations_lookup(
    spark: SparkSession,
    data_dir: str,
    advertiser_id: str = ADVERTISER_ID,
    model: str = TOP_CTR,
    today: DayLike = TODAY,
) -> DataFrame:
    """Return today's recommendations for one advertiser and model, as requested by an ad server.

    All stored rows of the list are returned. If there is no list for ``today``, the result is
    empty; there is no fallback to an earlier date.
    """
    return serving.lookup(_store(spark, data_dir), advertiser_id, model, today)


LOOKUP_SQL = f"""
SELECT product_id, metric, date FROM recommendations
WHERE (advertiser_id, model, date) = ('{ADVERTISER_ID}', 'top_ctr', DATE '2024-12-16')"""


def recommendations_history(
    spark: SparkSession,
    data_dir: str,
    advertiser_id: str = ADVERTISER_ID,
    today: DayLike = TODAY,
) -> DataFrame:
    """Return one advertiser's rows for all models from seven days ago onward, newest first.

    Shows how the advertiser's lists changed over time. Stored rows dated after ``today`` are
    included.
    """
    return serving.get_history(_store(spark, data_dir), advertiser_id, today)


HISTORY_SQL = f"""
SELECT * EXCLUDE (advertiser_id) FROM recommendations
WHERE advertiser_id = '{ADVERTISER_ID}' AND date >= DATE '2024-12-09'"""


def recent_rows_newest_first(
    spark: SparkSession, data_dir: str, today: DayLike = TODAY
) -> DataFrame:
    """Return the recent history of all advertisers, newest date first, for loading a cache."""
    return serving.sort_newest_first(
        serving.filter_history_window(_store(spark, data_dir), today)
    )


RECENT_ROWS_SQL = (
    "SELECT * FROM recommendations WHERE date >= DATE '2024-12-09' ORDER BY date DESC"
)


def advertiser_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct advertisers in the store."""
    return serving.count_advertisers(_store(spark, data_dir))


ADVERTISER_COUNT_SQL = """
SELECT count(*) AS advertiser_count FROM (SELECT advertiser_id FROM recommendations GROUP BY ALL)"""


def model_match_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products that two models recommend to the same advertiser on the same day.

    These rows feed the model agreement statistics and include both models' metrics. Each pair
    appears in both orders.
    """
    return serving.match_pairs(_store(spark, data_dir))


MATCH_PAIRS_SQL = """
SELECT advertiser_id, product_id, date, a.model AS model_a, b.model AS model_b,
       a.metric AS metric_a, b.metric AS metric_b
FROM recommendations a JOIN recommendations b USING (advertiser_id, product_id, date)
WHERE a.model <> b.model"""


def model_match_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches between models for each advertiser with at least one match.

    Pairs are ordered, so a product recommended by two models on the same day counts twice.
    """
    return serving.count_matches(_store(spark, data_dir))


def match_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort advertisers by their number of matches between models, descending.

    The choice of model matters least for the advertisers at the top.
    """
    return serving.sort_by_match_count(model_match_count(spark, data_dir))


MATCH_COUNTS_SQL = f"""
SELECT advertiser_id, count(*) AS match_count FROM ({MATCH_PAIRS_SQL}) GROUP BY ALL"""


def stats_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's total advertiser count and the model match count per advertiser.

    Backs the statistics endpoint. Rows are sorted by ``match_count`` descending. Advertisers
    without a match only contribute to ``advertiser_count``.
    """
    return serving.stats(_store(spark, data_dir))


STATS_SQL = f"""
SELECT advertiser_id, match_count, advertiser_count
FROM ({ADVERTISER_COUNT_SQL}) LEFT JOIN ({MATCH_COUNTS_SQL}) ON true"""


def recommendation_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates that have recommendations, to check which runs were published."""
    return serving.get_stored_dates(_store(spark, data_dir))


STORED_DATES_SQL = "SELECT date FROM recommendations GROUP BY date"


def adhoc_sql_query(
    spark: SparkSession, data_dir: str, query: str = STORED_DATES_SQL
) -> DataFrame:
    """Run an ad hoc SQL query against the store, for cases that no endpoint covers.

    The store is exposed read-only as ``recommendations``. The query determines the output
    schema. The default query lists the stored dates.
    """
    return serving.run_sql(_store(spark, data_dir), query)


def model_sizes_since(
    spark: SparkSession, data_dir: str, since: DayLike = TODAY
) -> DataFrame:
    """Count rows and distinct advertisers per model from ``since`` onward, to measure usage.

    The date is bound as a SQL parameter rather than interpolated into the query string.
    """
    query = """
        SELECT model, count(*) AS row_count, count(DISTINCT advertiser_id) AS advertiser_count
        FROM recommendations WHERE date >= :since GROUP BY model"""
    return serving.run_sql(_store(spark, data_dir), query, {"since": as_day(since)})


MODEL_SIZES_SQL = """
SELECT model, sum(listed)::BIGINT AS row_count, count(*) AS advertiser_count
FROM (SELECT model, advertiser_id, count(*) AS listed FROM recommendations
      WHERE date >= DATE '2024-12-16' GROUP BY ALL)
GROUP BY ALL"""


def serving_documents_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each stored list as a precomputed JSON response, and return the export.

    A cache loaded from the export can serve lookups without querying the store. The output is
    partitioned by date, and metrics that JSON cannot represent become null.
    """
    path = f"{create_scratch_dir(spark, 'export')}/documents"
    return export_documents(_store(spark, data_dir), path)


def history_documents_export(
    spark: SparkSession, data_dir: str, today: DayLike = TODAY
) -> DataFrame:
    """Export each known advertiser's history response as precomputed JSON, and return the export.

    A cache loaded from the export can serve history requests without querying the store.
    Advertisers in the store or the advertiser list that have no recent rows get a 404 response.
    """
    inputs = Inputs(spark, data_dir)
    path = f"{create_scratch_dir(spark, 'export')}/histories"
    return export_histories(inputs.recommendations, inputs.advertisers, path, today)


def bulk_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each logged lookup request against the list for its request date.

    Reconstructs the responses served to clients. Each request yields one row per product with
    status 200, or a single row with status 404. Requests are deduplicated.
    """
    return calls.resolve_lookup_requests(*_load_requests_and_store(spark, data_dir))


LOOKUP_ANSWERS_SQL = f"""
WITH {API_CALLS_CTES}
SELECT request_id, if(r.date IS NULL, 404, 200) AS status, product_id, metric, r.date
FROM lookups c LEFT JOIN recommendations r
  ON r.advertiser_id = c.advertiser_id AND r.model = c.model AND r.date = c.day"""


def bulk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each logged history request with a seven-day lookback from its request date.

    Replays the endpoint for all clients in one batch. Each request yields one row per stored row
    with status 200, or a single row with status 404.
    """
    return calls.resolve_history_requests(*_load_requests_and_store(spark, data_dir))


HISTORY_ANSWERS_SQL = f"""
WITH {API_CALLS_CTES}
SELECT request_id, if(r.date IS NULL, 404, 200) AS status, product_id, metric, r.date, r.model
FROM calls c LEFT JOIN recommendations r
  ON r.advertiser_id = c.advertiser_id AND r.date >= c.day - 7
WHERE endpoint = 'history'"""


def history_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged history request with its date and the start of its lookback window.

    The retention policy must keep these dates in the store.
    """
    requests_df = calls.deduplicate_requests(
        Inputs(spark, data_dir).requests, calls.HISTORY_ENDPOINT
    )
    today = F.col("date")
    return requests_df.select(
        "request_id", today.alias("today"), history_start(today).alias("since")
    )


HISTORY_RANGES_SQL = f"""
WITH {API_CALLS_CTES}
SELECT request_id, day AS today, day - 7 AS since FROM calls WHERE endpoint = 'history'"""


def lookup_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each logged lookup request to the latest list as of its request date.

    With this fallback, clients would still get recommendations after a missed run. Each request
    gets the list's date, its age in days and its products in rank order.
    """
    return calls.answer_lookups_with_fallback(
        *_load_requests_and_store(spark, data_dir)
    )


FALLBACK_ANSWERS_SQL = f"""
WITH {API_CALLS_CTES},
lists AS (
    SELECT advertiser_id, model, date,
           list(product_id
                ORDER BY if(isnan(metric), NULL, metric) DESC NULLS LAST, product_id) AS ids
    FROM recommendations GROUP BY ALL)
SELECT request_id, l.date AS list_date, (c.day - l.date)::INTEGER AS age_days,
       coalesce(ids, []) AS product_ids
FROM lookups c ASOF LEFT JOIN lists l
  ON l.advertiser_id = c.advertiser_id AND l.model = c.model AND c.day >= l.date"""


def lookup_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lookup hits and misses per day, with misses broken down by reason.

    ``unknown_advertiser`` and ``unknown_model`` indicate a client error, ``no_run`` an outage, and
    ``no_list`` an advertiser missing from that day's run.
    """
    return calls.summarize_lookup_outcomes(*_load_requests_and_store(spark, data_dir))


LOOKUP_OUTCOMES_SQL = f"""
WITH {API_CALLS_CTES},
explained AS (
    SELECT day AS date, advertiser_id, CASE
        WHEN EXISTS (FROM recommendations r WHERE r.advertiser_id = c.advertiser_id
                     AND r.model = c.model AND r.date = c.day) THEN 'hit'
        WHEN NOT EXISTS (FROM recommendations r WHERE r.advertiser_id = c.advertiser_id)
            THEN 'unknown_advertiser'
        WHEN NOT EXISTS (FROM recommendations r WHERE r.model = c.model) THEN 'unknown_model'
        WHEN NOT EXISTS (FROM recommendations r WHERE r.date = c.day) THEN 'no_run'
        ELSE 'no_list' END AS outcome
    FROM lookups c)
SELECT date, outcome, count(*) AS call_count, count(DISTINCT advertiser_id) AS advertiser_count
FROM explained GROUP BY ALL"""
