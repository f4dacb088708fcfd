"""Models that predict a test period from earlier data, each evaluated against a baseline.

Features were selected on a validation week that ends before the test period begins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.functions.dates import DateSpan
from shortlist.learning.features import (
    STRONG_PRIOR_CLICKS,
    advertiser_rate,
    log_volume,
    market_log_change,
    market_rate,
    build_product_history,
    product_rate,
    baseline_volume,
    volume_features,
)
from shortlist.learning.regression import fit_linear_predictor
from shortlist.learning.results import FitResult
from shortlist.operators.activity import AD_MEASURES, MEASURES, union_events
from shortlist.operators.evaluation import discounted_cumulative_gain
from shortlist.operators.models import model_scores, rank_by_model
from shortlist.schemas import LIST_SIZE, PRODUCT_KEY
from shortlist.sources.scratch import materialize

LEARNED = "learned"

# Clipping log odds to this bound keeps the probability strictly between 0 and 1.
_MAX_LOG_ODDS = 20.0


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def predict_clicks(
    ads: DataFrame, advertisers: DataFrame, test_period: DateSpan
) -> FitResult:
    """Predict the click probability of every product shown in ``test_period``, including new ones.

    The report compares the log loss with a baseline that always predicts the historical click rate.
    """
    history = build_product_history(
        union_events(ads), advertisers, test_period, AD_MEASURES
    )
    product_logit = _log_odds(product_rate())
    advertiser_logit = _log_odds(advertiser_rate())
    market_logit = _log_odds(market_rate())
    features = [
        product_logit - advertiser_logit,
        _log_odds(product_rate(STRONG_PRIOR_CLICKS)) - advertiser_logit,
        advertiser_logit - market_logit,
    ]
    log_odds = fit_linear_predictor(
        history.training,
        "next_click_count",
        product_logit,
        features,
        trials="next_ad_rows",
        hindsight=_log_odds(market_rate("next_")) - market_logit,
    )
    clipped = F.greatest(
        F.least(log_odds.value, F.lit(_MAX_LOG_ODDS)), F.lit(-_MAX_LOG_ODDS)
    )
    predictions = history.test.filter(F.col("next_ad_rows") > 0).select(
        *PRODUCT_KEY,
        F.col("next_ad_rows").alias("test_rows"),
        F.col("next_click_count").alias("test_clicks"),
        (1 / (1 + F.exp(-clipped))).alias("p_click"),
        market_rate().alias("market_rate"),
    )

    def log_loss(prob_col: str) -> Column:
        clicks = F.col("test_clicks")
        impressions = F.col("test_rows")
        log_lik = clicks * F.log(prob_col) + (impressions - clicks) * F.log1p(
            -F.col(prob_col)
        )
        return -F.sum(log_lik) / F.sum(impressions)

    losses = predictions.agg(
        log_loss("p_click").alias("log_loss"),
        log_loss("market_rate").alias("baseline_log_loss"),
    )
    return FitResult(
        predictions.drop("market_rate"), losses.first().asDict() | log_odds.report
    )


def forecast_views(
    views: DataFrame, advertisers: DataFrame, test_period: DateSpan
) -> FitResult:
    """Forecast the views during ``test_period`` of every previously viewed product.

    The model learns product trends relative to the market and assumes the market stays flat, so
    a holiday in the training window is not extrapolated. The forecast is the median of the fitted
    Poisson distribution, which minimizes absolute error. The report compares that error with a
    naive baseline that repeats the previous period.
    """
    measures = ["view_count"]
    history = build_product_history(
        union_events(views=views), advertisers, test_period, measures, trended=measures
    )
    has_history = F.col("view_count") > 0
    log_mean = fit_linear_predictor(
        history.training.filter(has_history),
        "next_view_count",
        log_volume(baseline_volume("view_count")),
        volume_features("view_count", "tiny", "last_days", "stopped", "started"),
        hindsight=market_log_change("view_count"),
    )
    mean = F.exp(log_mean.value) * len(test_period) / F.col("recent_days")
    forecasts = history.test.filter(has_history).select(
        *PRODUCT_KEY,
        F.col("previous_view_count").alias("last_week_views"),
        F.col("next_view_count").alias("actual_views"),
        F.floor(mean + 1 / 3).cast("double").alias("predicted_views"),
    )

    def total_absolute_error(forecast_col: str) -> Column:
        return F.sum(F.abs(F.col(forecast_col) - F.col("actual_views")))

    errors = forecasts.agg(
        total_absolute_error("predicted_views").alias("absolute_error"),
        total_absolute_error("last_week_views").alias("baseline_absolute_error"),
    )
    return FitResult(forecasts, errors.first().asDict() | log_mean.report)


def rank_by_expected_clicks(
    ads: DataFrame,
    views: DataFrame,
    advertisers: DataFrame,
    test_period: DateSpan,
    k: int = LIST_SIZE,
) -> FitResult:
    """Rank each advertiser's known products by expected clicks during ``test_period``.

    The report gives the discounted cumulative gain (DCG) of this model and of both fixed models.
    """
    volume_cols = ["ad_rows", "view_count"]
    history = build_product_history(
        union_events(ads, views),
        advertisers,
        test_period,
        MEASURES,
        trended=volume_cols,
    )
    has_history = F.col("ad_rows") + F.col("view_count") > 0
    log_clicks = fit_linear_predictor(
        history.training.filter(has_history),
        "next_click_count",
        log_volume(baseline_volume("ad_rows")) + F.log(product_rate()),
        [
            *volume_features("ad_rows", "small", "last_period", "stopped"),
            F.log(product_rate() / advertiser_rate()),
            log_volume(F.col("slow_view_count")),
        ],
        hindsight=market_log_change("ad_rows"),
    )
    scores = {LEARNED: F.exp(log_clicks.value), **model_scores()}
    output_cols = ["advertiser_id", "rank", "product_id", "score"]
    ranked = rank_by_model(history.test.filter(has_history), scores, k)
    top_k = materialize(
        ranked.select(*output_cols, "model", "next_click_count"), "learned-lists"
    )
    dcg_rows = (
        top_k.groupBy("model")
        .agg(discounted_cumulative_gain("next_click_count"))
        .collect()
    )
    report = {
        f"{model}_worth": dcg for model, dcg in sorted(dcg_rows)
    } | log_clicks.report
    return FitResult(
        top_k.filter(F.col("model") == LEARNED).select(output_cols), report
    )
