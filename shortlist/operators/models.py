"""Recommendation models that turn product counts into ranked lists per advertiser.

``counts`` comes from ``shortlist.operators.activity``. Products are ranked by their unrounded
score; only the stored metric is rounded. With ``by``, an advertiser gets a separate list for
each combination of values in those columns.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.functions.numbers import round_metric
from shortlist.functions.rates import Z_95, click_rate, wilson_lower_bound
from shortlist.operators.activity import filter_active, product_counts
from shortlist.operators.ranks import top_k
from shortlist.schemas import LIST_SIZE, PRODUCT_KEY, TOP_CTR, TOP_PRODUCT

# Rank constant for reciprocal rank fusion (Cormack, Clarke and Buettcher, 2009).
FUSION_CONSTANT = 60


def rank_by_ctr(
    counts: DataFrame, k: int = LIST_SIZE, by: Sequence[str] = (), min_rows: int = 1
) -> DataFrame:
    """Return each advertiser's top ``k`` products by ``ctr`` with at least ``min_rows`` ad rows.

    By default there is no minimum support: a product whose only event is a click scores 1, and
    products that were never clicked may fill a list.
    """
    eligible = counts.filter(F.col("ad_rows") >= max(min_rows, 1))
    return top_k(
        eligible.withColumn("ctr", click_rate()), "ctr", k, ["advertiser_id", *by]
    )


def rank_by_views(
    counts: DataFrame, k: int = LIST_SIZE, by: Sequence[str] = ()
) -> DataFrame:
    """Return each advertiser's top ``k`` products by view count."""
    viewed = counts.filter(F.col("view_count") > 0)
    return top_k(viewed, "view_count", k, ["advertiser_id", *by])


def rank_by_ctr_bound(
    counts: DataFrame, k: int = LIST_SIZE, z: float = Z_95
) -> DataFrame:
    """Return each advertiser's top ``k`` products by the Wilson ``lower_bound`` of their CTR.

    The bound discounts high click rates that come from small samples.
    """
    eligible = counts.filter(F.col("ad_rows") > 0)
    return top_k(
        eligible.withColumn("lower_bound", wilson_lower_bound(z)), "lower_bound", k
    )


def model_scores() -> dict[str, Column]:
    """Map each model to its score expression, which is null for products absent from its log."""
    views = F.col("view_count")
    return {TOP_CTR: click_rate(), TOP_PRODUCT: F.when(views > 0, views)}


def score_by_model(counts: DataFrame, scores: dict[str, Column]) -> DataFrame:
    """Unpivot ``scores`` into one row per product and ``model``, dropping null scores."""
    stack_args = [
        arg
        for name, score in scores.items()
        for arg in (F.lit(name), score.cast("double"))
    ]
    scored = counts.select(
        "*", F.stack(F.lit(len(scores)), *stack_args).alias("model", "score")
    )
    return scored.filter(F.col("score").isNotNull())


def rank_by_model(
    counts: DataFrame, scores: dict[str, Column], k: int = LIST_SIZE
) -> DataFrame:
    """Build several models' lists in one ranking pass, adding ``model``, ``score`` and ``rank``."""
    return top_k(score_by_model(counts, scores), "score", k, ["advertiser_id", "model"])


def build_model_result(
    ranked: DataFrame, score: str, day: date, model: str
) -> DataFrame:
    """Select the product key and score, adding the serving ``date`` and the ``model`` name."""
    return ranked.select(
        *PRODUCT_KEY, score, F.lit(day).alias("date"), F.lit(model).alias("model")
    )


def build_ctr_result(counts: DataFrame, day: date, k: int = LIST_SIZE) -> DataFrame:
    """Build the CTR model's result for the serving ``day``."""
    return build_model_result(rank_by_ctr(counts, k), "ctr", day, TOP_CTR)


def build_views_result(counts: DataFrame, day: date, k: int = LIST_SIZE) -> DataFrame:
    """Build the popularity model's result for the serving ``day``."""
    return build_model_result(rank_by_views(counts, k), "view_count", day, TOP_PRODUCT)


def stored_metric(score: str) -> Column:
    """Convert a score column to the store's format: a rounded double named ``metric``."""
    return round_metric(F.col(score).cast("double")).alias("metric")


def rank_by_both(
    ad_counts: DataFrame,
    view_counts: DataFrame,
    k: int = LIST_SIZE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Union both models' lists, with ``model``, ``rank`` and the unrounded ``score``."""

    def with_model_columns(ranked: DataFrame, model: str, score: str) -> DataFrame:
        columns = (
            F.lit(model).alias("model"),
            "rank",
            F.col(score).cast("double").alias("score"),
        )
        return ranked.select(*PRODUCT_KEY, *by, *columns)

    by_ctr = with_model_columns(rank_by_ctr(ad_counts, k, by), TOP_CTR, "ctr")
    by_views = with_model_columns(
        rank_by_views(view_counts, k, by), TOP_PRODUCT, "view_count"
    )
    return by_ctr.unionByName(by_views)


def build_model_lists(
    ad_counts: DataFrame,
    view_counts: DataFrame,
    k: int = LIST_SIZE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build both models' lists for storage: the product key, ``metric``, ``by`` and ``model``."""
    ranked = rank_by_both(ad_counts, view_counts, k, by)
    return ranked.select(*PRODUCT_KEY, stored_metric("score"), *by, "model")


def build_lists_from_logs(
    ads: DataFrame, views: DataFrame, advertisers: DataFrame, k: int = LIST_SIZE
) -> DataFrame:
    """Run :func:`build_model_lists` on the full logs for active advertisers, as in a daily run."""
    lists = build_model_lists(product_counts(ads=ads), product_counts(views=views), k)
    return filter_active(lists, advertisers)


def union_results(ctr_result: DataFrame, views_result: DataFrame) -> DataFrame:
    """Convert both models' results to the store schema and union them."""
    ctr = ctr_result.select(*PRODUCT_KEY, stored_metric("ctr"), "date", "model")
    views = views_result.select(
        *PRODUCT_KEY, stored_metric("view_count"), "date", "model"
    )
    return ctr.unionByName(views)


def blend_models(
    ad_counts: DataFrame, view_counts: DataFrame, k: int = LIST_SIZE
) -> DataFrame:
    """Combine both models' lists into one per advertiser using reciprocal rank fusion."""

    def get_model_rank(model: str) -> Column:
        return F.min(F.when(F.col("model") == model, F.col("rank")))

    ranked = rank_by_both(ad_counts, view_counts, k)
    fused = ranked.groupBy(PRODUCT_KEY).agg(
        get_model_rank(TOP_CTR).alias("ctr_rank"),
        get_model_rank(TOP_PRODUCT).alias("view_rank"),
        F.sum(1 / (FUSION_CONSTANT + F.col("rank"))).alias("blend_score"),
    )
    return top_k(fused, "blend_score", k).select(
        *PRODUCT_KEY, "rank", "ctr_rank", "view_rank", "blend_score"
    )
