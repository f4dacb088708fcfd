"""Tests for fitted models against brute-force results, model equations and held-out data."""

import json
import math
from collections import Counter
from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from shortlist.functions.dates import DateSpan
from shortlist.learning.day_effects import fit_day_effects
from shortlist.learning.predictions import (
    forecast_views,
    rank_by_expected_clicks,
    predict_clicks,
)
from shortlist.learning.segments import segment_advertisers
from shortlist.learning.shrinkage import MAX_PARAMETER, MIN_PARAMETER, fit_prior
from shortlist.plans import estimates
from shortlist.plans.common_sql import EVENT_COUNTS_CTES
from shortlist.plans.defaults import ADVERTISER_ID, LAST_WEEK, SCHEDULE
from shortlist.sources.inputs import Inputs
from tests.building import (
    generate_edge_case_tables,
    dec,
    create_df,
    collect_row_counts,
    write_tables,
)
from tests.comparing import assert_matches_sql, run_sql

LAST_WEEK_PREDICATE = "date BETWEEN '2024-12-13' AND '2024-12-19'"


def log_likelihood(counts, alpha, beta):
    def log_rising_factorial(x, n):
        return math.fsum(math.log(x + i) for i in range(n))

    return math.fsum(
        frequency
        * (
            log_rising_factorial(alpha, k)
            + log_rising_factorial(beta, n - k)
            - log_rising_factorial(alpha + beta, n)
        )
        for (n, k), frequency in Counter(counts).items()
    )


def sample_beta_binomial():
    rng = np.random.default_rng(5)
    trials = rng.integers(1, 300, 400)
    return list(
        zip(trials.tolist(), rng.binomial(trials, rng.beta(2, 9, 400)).tolist())
    )


@pytest.mark.parametrize(
    "counts",
    [
        sample_beta_binomial(),
        [(100, 5)] * 30,
        [(9, 0), (200, 0)],
        [(9, 9), (70, 70)],
        [(80, 0), (80, 80), (5, 0)],
        [(1, 0), (1, 1), (1, 0)],
    ],
    ids=[
        "spread",
        "equal rates",
        "no clicks",
        "only clicks",
        "all or none",
        "shown once",
    ],
)
def test_fitted_prior_maximizes_likelihood(spark, counts):
    prior = fit_prior(create_df(spark, "ad_rows long, click_count long", counts))
    assert prior.converged
    assert MIN_PARAMETER <= min(prior.alpha, prior.beta) <= max(prior.alpha, prior.beta)
    assert max(prior.alpha, prior.beta) <= MAX_PARAMETER
    fitted_log_likelihood = log_likelihood(counts, prior.alpha, prior.beta)
    assert prior.log_likelihood == pytest.approx(fitted_log_likelihood, abs=1e-6)
    nearby_params = product(
        *([value * f for f in (0.999, 1, 1.001)] for value in (prior.alpha, prior.beta))
    )
    for candidate in [
        *nearby_params,
        *product(np.geomspace(MIN_PARAMETER, MAX_PARAMETER, 7), repeat=2),
    ]:
        assert (
            log_likelihood(counts, *np.clip(candidate, MIN_PARAMETER, MAX_PARAMETER))
            <= fitted_log_likelihood + 1e-8
        )


def test_smoothed_ctr_is_between_raw_ctr_and_prior_mean(spark, medium_dir):
    result_df = estimates.ctr_shrinkage_fit(spark, medium_dir)
    sql = f"WITH {EVENT_COUNTS_CTES} SELECT * EXCLUDE (ctr) FROM ad_counts"
    assert_matches_sql(result_df.select(result_df.columns[:4]), medium_dir, sql)
    for row in result_df.collect():
        low, high = sorted(
            [row.click_count / row.ad_rows, row.alpha / (row.alpha + row.beta)]
        )
        assert low <= row.smoothed_ctr <= high


def assert_effects_fit_clicks(effects, rows):
    """Assert that fitted click totals match observed totals per product and per day.

    ``rows`` holds the ad events used in the fit as (advertiser, product, date, 0/1 click flag).
    """
    rates = {(row[0], row[1]): row.adjusted_ctr for row in effects.rows.collect()}
    factors = dict(effects.factors.collect())
    assert (
        effects.report["converged"] and min([*rates.values(), *factors.values()]) >= 0
    )
    assert rates.keys() == {row[:2] for row in rows}
    residuals = Counter()
    for advertiser, product_id, day, click in rows:
        for group_key in ((advertiser, product_id), day):
            residuals[group_key] += rates[advertiser, product_id] * factors[day] - click
    assert max(map(abs, residuals.values())) < 1e-6
    assert np.mean([factors[row[2]] for row in rows]) == pytest.approx(1)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_day_effects_match_product_and_daily_click_totals(request, spark, folder):
    inputs = Inputs(spark, request.getfixturevalue(folder))
    sql = f"WITH {EVENT_COUNTS_CTES} FROM ads WHERE date BETWEEN '2024-11-20' AND '2024-12-19'"
    rows = [tuple(row.values()) for row in run_sql(inputs.folder, sql).to_pylist()]
    assert_effects_fit_clicks(
        fit_day_effects(inputs.ads, inputs.advertisers, SCHEDULE), rows
    )


@pytest.mark.parametrize(
    "cells",
    [
        [("p", 1, 0), ("q", 2, 0)],
        [("p", 1, 1), ("p", 2, 0), ("q", 2, 0), ("r", 3, 1), ("r", 3, 0)],
        [("p", 1, 1), ("p", 2, 0), ("q", 2, 1), ("q", 2, 0)],
    ],
    ids=["no clicks", "unconnected days", "solution at infinity"],
)
def test_day_effects_converge_without_unique_solution(spark, cells):
    rows = [("A", product_id, dec(day), click) for product_id, day, click in cells]
    ads_df = create_df(
        spark, "ads_views", [(a, p, "click" * click, day) for a, p, day, click in rows]
    )
    effects = fit_day_effects(
        ads_df, create_df(spark, "advertiser_ids", ["A"]), DateSpan(dec(1), dec(4))
    )
    assert_effects_fit_clicks(effects, rows)


def get_fit_metrics(fit_result):
    """Assert that the model was trained and return the metrics from its report."""
    report = dict(fit_result.report)
    assert report.pop("fitted") and report.pop("training_examples") > 0
    return report


def test_click_model_beats_global_ctr_baseline(spark, large_dir):
    inputs = Inputs(spark, large_dir)
    fit_result = predict_clicks(inputs.ads, inputs.advertisers, LAST_WEEK)
    sql = f"""
        WITH {EVENT_COUNTS_CTES}
        SELECT advertiser_id, product_id, count(*) AS test_rows, sum(click)::BIGINT AS test_clicks
        FROM ads WHERE {LAST_WEEK_PREDICATE} GROUP BY ALL"""
    assert_matches_sql(fit_result.rows.drop("p_click"), large_dir, sql)

    pdf = fit_result.rows.toArrow().to_pandas()
    baseline_sql = (
        f"WITH {EVENT_COUNTS_CTES} SELECT avg(click) FROM ads WHERE date < '2024-12-13'"
    )

    def log_loss(probability):
        non_clicks = pdf.test_rows - pdf.test_clicks
        log_likelihoods = pdf.test_clicks * np.log(probability) + non_clicks * np.log1p(
            -probability
        )
        return -log_likelihoods.sum() / pdf.test_rows.sum()

    model_loss = log_loss(pdf.p_click)
    baseline_loss = log_loss(run_sql(large_dir, baseline_sql)[0][0].as_py())
    assert (
        pdf.p_click.between(0, 1, "neither").all()
        and model_loss <= 0.98 * baseline_loss
    )
    assert get_fit_metrics(fit_result) == pytest.approx(
        {"log_loss": model_loss, "baseline_log_loss": baseline_loss}, 1e-5
    )


def test_view_forecast_beats_previous_week_baseline(spark, large_dir):
    inputs = Inputs(spark, large_dir)
    fit_result = forecast_views(inputs.views, inputs.advertisers, LAST_WEEK)
    sql = f"""
        WITH {EVENT_COUNTS_CTES}
        SELECT advertiser_id, product_id,
               count(*) FILTER (date BETWEEN '2024-12-06' AND '2024-12-12') AS last_week_views,
               count(*) FILTER ({LAST_WEEK_PREDICATE}) AS actual_views
        FROM views GROUP BY ALL HAVING min(date) < '2024-12-13'"""
    assert_matches_sql(fit_result.rows.drop("predicted_views"), large_dir, sql)

    pdf = fit_result.rows.toArrow().to_pandas()
    model_error = (pdf.predicted_views - pdf.actual_views).abs().sum()
    baseline_error = (pdf.last_week_views - pdf.actual_views).abs().sum()
    assert (pdf.predicted_views >= 0).all() and model_error <= 0.9 * baseline_error
    assert get_fit_metrics(fit_result) == {
        "absolute_error": model_error,
        "baseline_absolute_error": baseline_error,
    }


@pytest.mark.parametrize(
    "absent",
    [LAST_WEEK.shifted(-14), LAST_WEEK.previous(), DateSpan(date(1600, 1, 1), dec(5))],
    ids=["the week before last", "the last week", "all but the last week"],
)
def test_view_forecast_beats_baseline_with_incomplete_history(spark, large_dir, absent):
    inputs = Inputs(spark, large_dir)
    fit_result = forecast_views(
        inputs.views.where(~absent.contains()), inputs.advertisers, LAST_WEEK
    )
    errors = get_fit_metrics(fit_result)
    assert errors["absolute_error"] <= 0.9 * errors["baseline_absolute_error"]


def test_click_models_beat_baselines_with_previous_week_missing(spark, large_dir):
    inputs = Inputs(spark, large_dir)
    date_filter = ~LAST_WEEK.previous().contains()
    ads_df = inputs.ads.where(date_filter)
    views_df = inputs.views.where(date_filter)
    losses = get_fit_metrics(predict_clicks(ads_df, inputs.advertisers, LAST_WEEK))
    dcg_scores = get_fit_metrics(
        rank_by_expected_clicks(ads_df, views_df, inputs.advertisers, LAST_WEEK)
    )
    assert losses["log_loss"] <= 0.98 * losses["baseline_log_loss"]
    assert dcg_scores.pop("learned_worth") >= 1.1 * max(dcg_scores.values())


@pytest.mark.parametrize(
    "kind, days, fitted",
    [("click", [1, 9], True), (None, [1, 9], True), ("click", [], False)],
)
@pytest.mark.parametrize(
    "query",
    [
        estimates.click_probability_model,
        estimates.view_forecast,
        estimates.learned_recommendations,
    ],
)
def test_model_reports_fitted_only_when_training_examples_exist(
    spark, tmp_path, query, kind, days, fitted
):
    data_dir = write_tables(
        tmp_path,
        advertiser_ids=["A"],
        ads_views=[("A", "p", kind, dec(day)) for day in [*days, 15]],
        product_views=[("A", "p", dec(day)) for day in [*days, 15]],
    )
    rows = query(spark, data_dir, report_folder=str(tmp_path)).collect()
    assert json.loads((tmp_path / "report.json").read_text())["fitted"] == fitted
    assert all(0 <= row[-1] < 100 for row in rows)


def test_view_forecast_handles_high_volume_outlier(spark, medium_dir):
    inputs = Inputs(spark, medium_dir)
    outlier_views_df = spark.range(600).select(
        F.lit(ADVERTISER_ID).alias("advertiser_id"),
        F.lit("giant").alias("product_id"),
        SCHEDULE.each_day().alias("date"),
    )
    fit_result = forecast_views(
        inputs.views.unionByName(outlier_views_df), inputs.advertisers, LAST_WEEK
    )
    outlier_row = fit_result.rows.where(F.col("product_id") == "giant").first()
    assert outlier_row.predicted_views == pytest.approx(
        outlier_row.actual_views, rel=0.2
    )
    assert (
        fit_result.report["absolute_error"]
        <= 0.9 * fit_result.report["baseline_absolute_error"]
    )


def test_learned_ranking_beats_both_baselines_on_dcg(spark, medium_dir):
    inputs = Inputs(spark, medium_dir)
    fit_result = rank_by_expected_clicks(
        inputs.ads, inputs.views, inputs.advertisers, LAST_WEEK
    )
    sql = f"""
        WITH {EVENT_COUNTS_CTES}
        SELECT advertiser_id, product_id, avg(click) FILTER (date < '2024-12-13') AS top_ctr,
               nullif(count(*) FILTER (date < '2024-12-13' AND click IS NULL), 0) AS top_product,
               count(*) FILTER (click = 1 AND {LAST_WEEK_PREDICATE}) AS gain
        FROM (FROM ads UNION ALL BY NAME FROM views) GROUP BY ALL HAVING min(date) < '2024-12-13'"""
    candidates_pdf = run_sql(medium_dir, sql).to_pandas()
    recommendations_pdf = fit_result.rows.toArrow().to_pandas()
    expected_sizes = candidates_pdf.groupby("advertiser_id").size().clip(upper=20)
    assert recommendations_pdf.groupby("advertiser_id").size().equals(expected_sizes)
    candidates_pdf = candidates_pdf.merge(
        recommendations_pdf.rename(columns={"score": "learned"}), "left"
    )

    dcg_scores = {}
    for model in ("top_ctr", "top_product", "learned"):
        ranked_pdf = candidates_pdf.dropna(subset=model).sort_values(
            [model, "product_id"], ascending=[0, 1]
        )
        rank = ranked_pdf.groupby("advertiser_id").cumcount() + 1
        dcg_scores[f"{model}_worth"] = (ranked_pdf.gain / np.log2(rank + 1))[
            rank <= 20
        ].sum()
    assert (ranked_pdf["rank"] == rank).all() and len(ranked_pdf) == len(
        recommendations_pdf
    )
    assert get_fit_metrics(fit_result) == pytest.approx(dcg_scores)
    assert dcg_scores.pop("learned_worth") >= 1.1 * max(dcg_scores.values())


@pytest.mark.parametrize(
    "query, prediction",
    [
        (estimates.click_probability_model, "p_click"),
        (estimates.view_forecast, "predicted_views"),
        (estimates.learned_recommendations, "score"),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, query, prediction
):
    tables = generate_edge_case_tables()
    for day in (dec(13), dec(19), dec(25), None):
        tables["ads_views"] += [
            ("A", product_id, "click", day) for product_id in ("p", "new")
        ] * 50
        tables["product_views"] += [
            ("A", product_id, day) for product_id in ("p", "new")
        ] * 50

    def collect_predictions(data_dir):
        rows = collect_row_counts(
            query(spark, data_dir), "advertiser_id", "product_id", prediction
        )
        return {row[:2]: row[2] for row in rows}

    before = collect_predictions(awkward_dir)
    after = collect_predictions(write_tables(tmp_path, **tables))
    assert before and before == pytest.approx(
        {key: after[key] for key in before}, rel=1e-9
    )


def test_segments_converge_and_explain_most_variance(spark, large_dir):
    pdf = estimates.advertiser_segments(spark, large_dir).toArrow().to_pandas()
    features = np.c_[np.log1p(pdf.ad_rows), np.log1p(pdf.view_count), pdf.ctr]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert sorted(set(pdf.segment)) == [0, 1, 2, 3, 4]
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.99
    assert squared_distances[pdf.index, pdf.segment].sum() <= (features**2).sum() / 2


def test_low_explained_variance_is_reported_as_not_converged(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    tables = inputs.ads, inputs.views, inputs.advertisers
    reports = [
        segment_advertisers(*tables, num_segments).report for num_segments in (2, 5)
    ]
    assert [report["converged"] for report in reports] == [False, True]


@pytest.mark.parametrize(
    "views", [[3, 3, 3], [1, 2, 2], [1, 500, 501, 502, 503], [1] * 60 + [2, 3, 4, 900]]
)
def test_segment_count_is_capped_by_distinct_points(spark, views):
    view_rows = [
        (f"A{i}", "p", None) for i, count in enumerate(views) for _ in range(count)
    ]
    views_df = create_df(spark, "product_views", view_rows)
    fit_result = segment_advertisers(
        create_df(spark, "ads_views", []), views_df, views_df
    )
    assert {row.segment for row in fit_result.rows.collect()} == set(
        range(len(set(views)))
    )


@pytest.mark.parametrize(
    "query",
    [
        estimates.ctr_shrinkage_fit,
        estimates.day_adjusted_ctr,
        estimates.click_probability_model,
        estimates.view_forecast,
        estimates.learned_recommendations,
        estimates.advertiser_segments,
    ],
)
def test_models_handle_empty_and_single_product_inputs(
    spark, empty_dir, tmp_path, query
):
    assert query(spark, empty_dir).collect() == []
    days = [dec(1), dec(8), dec(15)] * 40
    data_dir = write_tables(
        tmp_path,
        advertiser_ids=["A"],
        ads_views=[
            ("A", "p", event_type, day)
            for day in days
            for event_type in ("click", None)
        ],
        product_views=[("A", "p", day) for day in days],
    )
    (row,) = query(spark, data_dir).collect()
    assert math.isfinite(row[-1])
