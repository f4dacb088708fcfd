"""Product scores and the recommendation lists ranked from them."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shortlist.functions.dates import DateSpan
from shortlist.functions.rates import click_rate
from shortlist.operators import models, traffic
from shortlist.operators.activity import (
    AD_MEASURES,
    active_product_counts,
    filter_active,
    product_counts,
)
from shortlist.operators.evaluation import (
    backtest,
    compute_clicks_by_list_size,
    find_stale_products,
)
from shortlist.plans.common_sql import (
    EVENT_COUNTS_CTES,
    MODEL_LISTS_CTES,
    rank_sql,
    round_sql,
)
from shortlist.plans.defaults import LAST_WEEK, SCHEDULE, SERVING_SPAN
from shortlist.plans.workspace import round_trip_csv
from shortlist.schemas import PRODUCT_KEY, TOP_CTR, TOP_PRODUCT
from shortlist.sources.inputs import Inputs


def _build_active_lists(
    spark: SparkSession,
    data_dir: str,
    rank: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``rank(ad_counts, view_counts)`` and filter the result to active advertisers."""
    inputs = Inputs(spark, data_dir)
    recommendations = rank(
        product_counts(ads=inputs.ads), product_counts(views=inputs.views)
    )
    return filter_active(recommendations, inputs.advertisers)


def product_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CTR and event counts for each advertised product of an active advertiser.

    These are the CTR model's candidates. CTR is clicks divided by the product's total ad rows,
    unrounded. Only the exact type ``click`` counts as a click.
    """
    inputs = Inputs(spark, data_dir)
    counts = active_product_counts(inputs.advertisers, ads=inputs.ads)
    return counts.select(*PRODUCT_KEY, *AD_MEASURES, click_rate().alias("ctr"))


PRODUCT_CTR_SQL = f"WITH {EVENT_COUNTS_CTES} SELECT * FROM ad_counts"


def product_view_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view count for each viewed product of an active advertiser.

    These are the popularity model's candidates. Duplicate log rows count as separate views, and
    products are keyed by both advertiser ID and product ID.
    """
    inputs = Inputs(spark, data_dir)
    counts = active_product_counts(inputs.advertisers, views=inputs.views)
    return counts.select(*PRODUCT_KEY, "view_count")


PRODUCT_VIEW_COUNT_SQL = f"WITH {EVENT_COUNTS_CTES} SELECT * FROM view_counts"


def rounded_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's CTR alongside the rounded metric that would be stored.

    Stored metrics have five decimal places, so they can tie even when the scores used for ranking
    differ.
    """
    return product_ctr(spark, data_dir).select(
        *PRODUCT_KEY, "ctr", models.stored_metric("ctr")
    )


ROUNDED_CLICK_RATES_SQL = f"""
WITH {EVENT_COUNTS_CTES}
SELECT advertiser_id, product_id, ctr, {round_sql("ctr")} AS metric FROM ad_counts"""


def stamped_view_counts(
    spark: SparkSession, data_dir: str, day: date = SERVING_SPAN.last
) -> DataFrame:
    """Return all view counts in the popularity model's output schema, with serving date ``day``.

    Intended for consumers that apply their own top-N limit.
    """
    return models.build_model_result(
        product_view_count(spark, data_dir), "view_count", day, TOP_PRODUCT
    )


STAMPED_VIEW_COUNTS_SQL = f"""
WITH {EVENT_COUNTS_CTES} SELECT *, DATE '2024-12-20' AS date, 'top_product' AS model FROM view_counts"""


def top_ctr(
    spark: SparkSession, data_dir: str, day: date = SERVING_SPAN.last
) -> DataFrame:
    """Select each active advertiser's top 20 products by CTR, with serving date ``day``.

    Identifies the products with the best-performing ads. Event dates are ignored, there is no
    minimum support, and ties are broken by ascending product ID. The result is written as CSV and
    read back.
    """
    inputs = Inputs(spark, data_dir)
    result = models.build_ctr_result(product_counts(ads=inputs.ads), day)
    return round_trip_csv(filter_active(result, inputs.advertisers), TOP_CTR)


TOP_CTR_SQL = f"""
WITH {EVENT_COUNTS_CTES}
SELECT advertiser_id, product_id, ctr, DATE '2024-12-20' AS date, 'top_ctr' AS model
FROM ad_counts QUALIFY {rank_sql("ctr")} <= 20"""


def top_product(
    spark: SparkSession, data_dir: str, day: date = SERVING_SPAN.last
) -> DataFrame:
    """Select each active advertiser's top 20 products by views, with serving date ``day``.

    Identifies the products most popular with site visitors. Event dates are ignored, and ties are
    broken by ascending product ID. The result is written as CSV and read back.
    """
    inputs = Inputs(spark, data_dir)
    result = models.build_views_result(product_counts(views=inputs.views), day)
    return round_trip_csv(filter_active(result, inputs.advertisers), TOP_PRODUCT)


TOP_PRODUCT_SQL = (
    f"""{STAMPED_VIEW_COUNTS_SQL} QUALIFY {rank_sql("view_count")} <= 20"""
)


def ranked_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' recommendations with each product's rank and unrounded score.

    Useful for debugging rankings, as neither value is persisted in the store.
    """
    ranked = _build_active_lists(spark, data_dir, models.rank_by_both)
    return ranked.select("advertiser_id", "model", "rank", "product_id", "score")


RANKED_LISTS_SQL = f"""
WITH {MODEL_LISTS_CTES} SELECT advertiser_id, model, place AS rank, product_id, score FROM lists"""


def united_results(
    spark: SparkSession, data_dir: str, day: date = SERVING_SPAN.last
) -> DataFrame:
    """Union both models' results for ``day`` in the store's schema, without writing them.

    Previews exactly what a daily run would try to upsert.
    """

    def build_combined_results(
        ad_counts: DataFrame, view_counts: DataFrame
    ) -> DataFrame:
        return models.union_results(
            models.build_ctr_result(ad_counts, day),
            models.build_views_result(view_counts, day),
        )

    return _build_active_lists(spark, data_dir, build_combined_results)


COMBINED_RESULTS_SQL = f"""
WITH {MODEL_LISTS_CTES}
SELECT advertiser_id, product_id, metric, DATE '2024-12-20' AS date, model FROM lists"""


def top_ctr_min_support(
    spark: SparkSession, data_dir: str, min_rows: int = 30
) -> DataFrame:
    """Rank products with at least ``min_rows`` ad rows by CTR.

    In the base model, a product shown once and clicked once ranks first. The threshold excludes
    such small-sample outliers, but low-traffic advertisers may get no recommendations.
    """
    inputs = Inputs(spark, data_dir)
    ranked = models.rank_by_ctr(product_counts(ads=inputs.ads), min_rows=min_rows)
    return filter_active(
        ranked.select(*PRODUCT_KEY, "rank", "ad_rows", "ctr"), inputs.advertisers
    )


TOP_CTR_MIN_SUPPORT_SQL = f"""
WITH {EVENT_COUNTS_CTES}
SELECT advertiser_id, product_id, {rank_sql("ctr")} AS rank, ad_rows, ctr
FROM ad_counts WHERE ad_rows >= 30 QUALIFY rank <= 20"""


def top_ctr_confidence_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by the lower bound of the 95% Wilson score interval for CTR.

    Products with small samples are penalized rather than excluded, so low-traffic advertisers
    also get reliable recommendations.
    """
    inputs = Inputs(spark, data_dir)
    ranked = models.rank_by_ctr_bound(product_counts(ads=inputs.ads))
    recommendations = ranked.select(*PRODUCT_KEY, "rank", *AD_MEASURES, "lower_bound")
    return filter_active(recommendations, inputs.advertisers)


TOP_CTR_CONFIDENCE_BOUND_SQL = f"""
WITH {EVENT_COUNTS_CTES},
terms AS (SELECT *, ctr AS p, ad_rows::DOUBLE AS n, 1.96::DOUBLE AS z FROM ad_counts),
bounds AS (
    SELECT *, CASE WHEN click_count = 0 THEN 0 ELSE
        (p + z*z/(2*n) - z*sqrt(p*(1-p)/n + z*z/(4*n*n))) / (1 + z*z/n) END AS lower_bound
    FROM terms)
SELECT advertiser_id, product_id, {rank_sql("lower_bound")} AS rank,
       ad_rows, click_count, lower_bound
FROM bounds QUALIFY rank <= 20"""


def blended_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend both models into one list per advertiser, for ad slots that can show only one.

    Uses reciprocal rank fusion, summing 1 / (60 + rank) over the lists containing a product. This
    favours products ranked highly in both and needs no common scale for rates and counts.
    """
    return _build_active_lists(spark, data_dir, models.blend_models)


BLENDED_LISTS_SQL = f"""
WITH {MODEL_LISTS_CTES},
fused AS (
    SELECT advertiser_id, product_id, min(place) FILTER (model = 'top_ctr') AS ctr_rank,
           min(place) FILTER (model = 'top_product') AS view_rank,
           sum(1 / (60 + place)) AS blend_score
    FROM lists GROUP BY ALL)
SELECT advertiser_id, product_id, {rank_sql("blend_score")} AS rank,
       ctr_rank, view_rank, blend_score
FROM fused QUALIFY rank <= 20"""


def trending_products(
    spark: SparkSession, data_dir: str, recent: DateSpan = LAST_WEEK
) -> DataFrame:
    """Select each advertiser's top 20 products by view increase in ``recent`` over the prior period.

    All-time popularity responds slowly to trends. Only products whose views increased are
    included, and new products have a baseline of zero.
    """
    inputs = Inputs(spark, data_dir)
    return traffic.find_trending_products(inputs.views, inputs.advertisers, recent)


TRENDING_PRODUCTS_SQL = f"""
WITH {EVENT_COUNTS_CTES},
weeks AS (
    SELECT advertiser_id, product_id,
           count(*) FILTER (date BETWEEN '2024-12-13' AND '2024-12-19') AS recent_views,
           count(*) FILTER (date BETWEEN '2024-12-06' AND '2024-12-12') AS earlier_views,
           recent_views - earlier_views AS gain
    FROM views GROUP BY advertiser_id, product_id)
SELECT advertiser_id, product_id, {rank_sql("gain")} AS rank, recent_views, earlier_views, gain
FROM weeks WHERE gain > 0 QUALIFY rank <= 20"""


def unadvertised_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that have site views but have never been advertised.

    The CTR model cannot recommend them. Each is returned with its rank by views among all of its
    advertiser's products, to help prioritize which to advertise.
    """
    inputs = Inputs(spark, data_dir)
    return traffic.find_unadvertised_products(
        active_product_counts(inputs.advertisers, inputs.ads, inputs.views)
    )


UNADVERTISED_PRODUCTS_SQL = f"""
WITH {EVENT_COUNTS_CTES}
SELECT * FROM (SELECT *, {rank_sql("view_count")} AS view_rank FROM view_counts)
ANTI JOIN ad_counts USING (advertiser_id, product_id)"""


def stale_recommendations(
    spark: SparkSession,
    data_dir: str,
    until: date = SCHEDULE.last,
    min_idle_days: int = 7,
) -> DataFrame:
    """Find recommended products that have had no traffic for at least ``min_idle_days`` days.

    The daily run ignores event dates, so sold-out or discontinued products keep their rank. Idle
    days are measured relative to the advertiser's latest event, so pausing an advertiser does not
    mark all of its recommendations as stale.
    """
    inputs = Inputs(spark, data_dir)
    return find_stale_products(
        inputs.ads, inputs.views, inputs.advertisers, until, min_idle_days
    )


STALE_PRODUCTS_SQL = f"""
WITH {MODEL_LISTS_CTES},
seen AS (
    SELECT advertiser_id, product_id, max(date) AS last_seen,
           (max(max(date)) OVER (PARTITION BY advertiser_id) - max(date))::INTEGER AS idle_days
    FROM (FROM ads UNION ALL BY NAME FROM views) WHERE date <= DATE '2024-12-19'
    GROUP BY advertiser_id, product_id)
SELECT model, advertiser_id, product_id, place AS rank, last_seen, idle_days
FROM lists JOIN seen USING (advertiser_id, product_id) WHERE idle_days >= 7"""


def view_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each advertiser's top-20 view share and how many products cover 80% of its views.

    Identifies advertisers for which a list of 20 is too short.
    """
    inputs = Inputs(spark, data_dir)
    concentration = traffic.compute_view_concentration(
        product_counts(views=inputs.views)
    )
    return filter_active(concentration, inputs.advertisers)


VIEW_CONCENTRATION_SQL = f"""
WITH {EVENT_COUNTS_CTES},
ranked AS (
    SELECT advertiser_id, view_count AS own, {rank_sql("view_count")} AS place,
           sum(view_count) OVER (PARTITION BY advertiser_id) AS total,
           sum(view_count) OVER (PARTITION BY advertiser_id
                                 ORDER BY view_count DESC, product_id) AS running
    FROM view_counts)
SELECT advertiser_id, count(*) AS product_count, sum(own)::BIGINT AS view_count,
       sum(own) FILTER (place <= 20) / sum(own) AS listed_share,
       min(place) FILTER (5 * running >= 4 * total)::BIGINT AS products_for_80
FROM ranked GROUP BY advertiser_id"""


def model_backtest(
    spark: SparkSession, data_dir: str, test: DateSpan = LAST_WEEK
) -> DataFrame:
    """Backtest both models per advertiser against the clicks during ``test``.

    Lists are built only from earlier events. Returns each list's captured clicks and its NDCG
    relative to the ideal ranking for the test period. NDCG is null if there are no test clicks.
    """
    inputs = Inputs(spark, data_dir)
    return backtest(inputs.ads, inputs.views, inputs.advertisers, test)


_TRAINING_RANKS_CTES = f"""{EVENT_COUNTS_CTES},
scores AS (
    SELECT advertiser_id, product_id, 'top_ctr' AS model, sum(click) / count(*) AS score
    FROM ads WHERE date < '2024-12-13' GROUP BY ALL
    UNION ALL
    SELECT advertiser_id, product_id, 'top_product', count(*)
    FROM views WHERE date < '2024-12-13' GROUP BY ALL),
places AS (SELECT *, {rank_sql("score", "advertiser_id, model")} AS place FROM scores),
gains AS (
    SELECT advertiser_id, product_id, sum(click) AS gain
    FROM ads WHERE date BETWEEN '2024-12-13' AND '2024-12-19' GROUP BY ALL)"""

MODEL_BACKTEST_SQL = f"""
WITH {_TRAINING_RANKS_CTES},
ideals AS (
    SELECT advertiser_id, sum(gain) AS total,
           sum(gain / log2(best + 1)) FILTER (best <= 20) AS ideal
    FROM (SELECT *, {rank_sql("gain")} AS best FROM gains) GROUP BY ALL)
SELECT advertiser_id, model, coalesce(max(total), 0)::BIGINT AS test_clicks,
       coalesce(sum(gain), 0)::BIGINT AS caught_clicks,
       coalesce(sum(gain / log2(place + 1)), 0) / nullif(max(ideal), 0) AS ndcg
FROM places LEFT JOIN gains USING (advertiser_id, product_id) LEFT JOIN ideals USING (advertiser_id)
WHERE place <= 20 GROUP BY ALL"""


def list_size_curve(
    spark: SparkSession, data_dir: str, test: DateSpan = LAST_WEEK, longest: int = 100
) -> DataFrame:
    """Compute click coverage by list size, to help tune the number of recommendations.

    Lists are built from events before ``test``. For each model and size up to ``longest``, returns
    the number of recommended products and the count and share of test clicks they capture.
    """
    inputs = Inputs(spark, data_dir)
    return compute_clicks_by_list_size(
        inputs.ads, inputs.views, inputs.advertisers, test, longest
    )


CLICKS_BY_LIST_SIZE_SQL = f"""
WITH {_TRAINING_RANKS_CTES},
sizes AS (SELECT DISTINCT model, place AS list_size FROM places WHERE place <= 100)
SELECT model, list_size, count(*) AS listed_products,
       coalesce(sum(gain), 0)::BIGINT AS caught_clicks,
       caught_clicks / (SELECT nullif(sum(gain), 0) FROM gains) AS caught_share
FROM places LEFT JOIN gains USING (advertiser_id, product_id) JOIN sizes USING (model)
WHERE place <= list_size GROUP BY model, list_size"""
