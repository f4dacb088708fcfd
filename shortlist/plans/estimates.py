"""Approximate aggregations and fitted models, evaluated by error bounds or quality metrics.

Each model logs its report and writes it to ``report_folder`` (a scratch directory by default).
"""

from pyspark.sql import DataFrame, SparkSession

from shortlist.functions.dates import DateSpan
from shortlist.jobs.exports import summarize_reach
from shortlist.learning import predictions
from shortlist.learning.day_effects import fit_day_effects
from shortlist.learning.results import FitResult
from shortlist.learning.segments import segment_advertisers
from shortlist.learning.shrinkage import shrink_click_rates
from shortlist.operators import sketches
from shortlist.operators.activity import active_product_counts
from shortlist.plans.defaults import LAST_WEEK, SCHEDULE
from shortlist.sources.inputs import Inputs
from shortlist.sources.scratch import create_scratch_dir


def _reported(fitted: FitResult, report_folder: str) -> DataFrame:
    fitted.save_findings(
        report_folder or create_scratch_dir(fitted.rows.sparkSession, "report")
    )
    return fitted.rows


def approx_catalog_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct product counts per active advertiser for ads, site views and their union.

    Uses sketches to avoid shuffling every product ID. The standard error is about 1.6%.
    """
    inputs = Inputs(spark, data_dir)
    return sketches.estimate_catalog_sizes(inputs.ads, inputs.views, inputs.advertisers)


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct advertisers and products served per model over a trailing 7-day window.

    Estimates use only the small sketches persisted per date and model, so they remain available
    beyond the store's retention period. The standard error is about 0.8%.
    """
    store = Inputs(spark, data_dir).recommendations
    return sketches.estimate_trailing_reach(
        summarize_reach(store, create_scratch_dir(spark, "reach")).read()
    )


def approx_top_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters in each active advertiser's product views using bounded memory.

    Regardless of catalog size, includes every product with at least 2% of the views and none with
    less than 1%. The estimation error is at most 0.5% of the advertiser's views.
    """
    inputs = Inputs(spark, data_dir)
    return sketches.find_frequent_products(inputs.views, inputs.advertisers)


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median and upper quantiles of the stored metrics per day and model.

    Helps detect score drift without inspecting individual recommendation lists. Non-finite
    metrics are excluded.
    """
    return sketches.estimate_metric_quantiles(Inputs(spark, data_dir).recommendations)


def ctr_shrinkage_fit(
    spark: SparkSession, data_dir: str, report_folder: str = ""
) -> DataFrame:
    """Fit a beta prior across all products and shrink each product's CTR towards it.

    Makes CTRs comparable: low-volume products move towards the global rate, while high-volume
    products stay near their observed rate. The report records whether the fit converged.
    """
    inputs = Inputs(spark, data_dir)
    counts = active_product_counts(inputs.advertisers, ads=inputs.ads)
    return _reported(shrink_click_rates(counts), report_folder)


def day_adjusted_ctr(
    spark: SparkSession,
    data_dir: str,
    span: DateSpan = SCHEDULE,
    report_folder: str = "",
) -> DataFrame:
    """Estimate each product's CTR, controlling for day effects.

    Removes the bias towards products advertised only on high-CTR days. The daily factors are
    written to a table alongside a convergence report.
    """
    inputs = Inputs(spark, data_dir)
    return _reported(
        fit_day_effects(inputs.ads, inputs.advertisers, span), report_folder
    )


def click_probability_model(
    spark: SparkSession,
    data_dir: str,
    test: DateSpan = LAST_WEEK,
    report_folder: str = "",
) -> DataFrame:
    """Predict click probability for each product shown during ``test``, training on earlier data.

    Unlike raw CTR, the prediction is usable for low-volume and new products. The report compares
    log loss against a global CTR baseline.
    """
    inputs = Inputs(spark, data_dir)
    fitted = predictions.predict_clicks(inputs.ads, inputs.advertisers, test)
    return _reported(fitted, report_folder)


def view_forecast(
    spark: SparkSession,
    data_dir: str,
    test: DateSpan = LAST_WEEK,
    report_folder: str = "",
) -> DataFrame:
    """Forecast each product's views during ``test``, training on earlier data.

    Lets popularity rankings use expected rather than historical views. The report compares
    absolute error against a naive baseline that repeats the previous week.
    """
    inputs = Inputs(spark, data_dir)
    fitted = predictions.forecast_views(inputs.views, inputs.advertisers, test)
    return _reported(fitted, report_folder)


def learned_recommendations(
    spark: SparkSession,
    data_dir: str,
    test: DateSpan = LAST_WEEK,
    report_folder: str = "",
) -> DataFrame:
    """Train a model on both logs to select the top 20 products by expected clicks during ``test``.

    Combines CTR and volume, whereas each of the two rule-based models uses only one. The report
    compares the clicks captured by its recommendations against both of those baselines.
    """
    inputs = Inputs(spark, data_dir)
    fitted = predictions.rank_by_expected_clicks(
        inputs.ads, inputs.views, inputs.advertisers, test
    )
    return _reported(fitted, report_folder)


def advertiser_segments(
    spark: SparkSession, data_dir: str, report_folder: str = ""
) -> DataFrame:
    """Cluster active advertisers into five segments by ad volume, site traffic and CTR.

    Allows benchmarking an advertiser against its peers instead of the whole market.
    """
    inputs = Inputs(spark, data_dir)
    fitted = segment_advertisers(inputs.ads, inputs.views, inputs.advertisers)
    return _reported(fitted, report_folder)
