"""Tests that approximate results match exact results within the documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shortlist.jobs.exports import summarize_reach
from shortlist.operators import sketches
from shortlist.plans import estimates
from shortlist.plans.common_sql import EVENT_COUNTS_CTES
from tests.building import make_row_counts, dec, create_df, collect_row_counts
from tests.comparing import run_sql


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(table, num_key_cols):
    rows = [tuple(row.values()) for row in table.to_pylist()]
    assert len(rows) == len({row[:num_key_cols] for row in rows})
    return {row[:num_key_cols]: row[num_key_cols:] for row in rows}


def test_approx_catalog_size_is_within_error_bounds(spark, data_dir):
    sql = f"""
        WITH {EVENT_COUNTS_CTES}
        SELECT advertiser_id, count(ad_rows), count(view_count), count(*)
        FROM ad_counts FULL JOIN view_counts USING (advertiser_id, product_id) GROUP BY ALL"""
    exact = index_by_key(run_sql(data_dir, sql), 1)
    approx = index_by_key(estimates.approx_catalog_size(spark, data_dir).toArrow(), 1)
    assert approx.keys() == exact.keys()
    for key, sizes in exact.items():
        for estimate, size in zip(approx[key], sizes, strict=True):
            assert (estimate == 0) == (size == 0) and abs(estimate - size) <= max(
                0.05 * size, 2
            )


def test_approx_weekly_reach_is_within_error_bounds(spark, data_dir):
    sql = """
        SELECT d.date, model, count(*), count(DISTINCT advertiser_id),
               count(DISTINCT (advertiser_id, product_id))
        FROM (SELECT DISTINCT date, model FROM recommendations) d
        JOIN recommendations r USING (model)
        WHERE r.date BETWEEN d.date - 6 AND d.date GROUP BY ALL"""
    exact = index_by_key(run_sql(data_dir, sql), 2)
    approx = index_by_key(estimates.approx_weekly_reach(spark, data_dir).toArrow(), 2)
    assert approx.keys() == exact.keys()
    for key, (row_count, *distinct_counts) in exact.items():
        assert approx[key][0] == row_count
        assert list(approx[key][1:]) == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_refreshing_daily_summary_preserves_other_days(spark, tmp_path):
    store_df = create_df(
        spark, "recommendations", [("A", "p", 1.0, dec(day), "m") for day in (1, 2)]
    )
    summarize_reach(store_df, str(tmp_path))
    table = summarize_reach(store_df.replace("p", "q"), str(tmp_path), days=[dec(2)])
    reach_df = sketches.estimate_trailing_reach(table.read())
    assert collect_row_counts(reach_df) == make_row_counts(
        (dec(1), "m", 1, 1, 1), (dec(2), "m", 2, 1, 2)
    )


def assert_heavy_hitters(approx, exact):
    totals = Counter()
    for (advertiser, _), (view_count,) in exact.items():
        totals[advertiser] += view_count
    for key, (view_count,) in exact.items():
        assert key in approx or view_count < 0.02 * totals[key[0]]
    for key, (estimate, total) in approx.items():
        assert total == totals[key[0]] and exact[key][0] >= 0.01 * total
        assert estimate >= 1 and abs(estimate - exact[key][0]) <= 0.005 * total


def test_approx_top_product_finds_heavy_hitters(spark, data_dir):
    exact = index_by_key(
        run_sql(data_dir, f"WITH {EVENT_COUNTS_CTES} FROM view_counts"), 2
    )
    assert_heavy_hitters(
        index_by_key(estimates.approx_top_product(spark, data_dir).toArrow(), 2), exact
    )


@pytest.mark.parametrize(
    "stride", [1, 7919, 199_999], ids=["first", "scattered", "last"]
)
def test_sketches_stay_accurate_for_high_cardinality_catalog(spark, stride):
    position = F.col("id") * stride % 200_000
    product_id = (
        F.when(position < 4000, "at 2%")
        .when(position < 5999, "under 1%")
        .otherwise(F.hex(position))
    )
    views_df = spark.range(200_000).select(
        F.lit("A").alias("advertiser_id"),
        product_id.alias("product_id"),
        F.lit(dec(1)).alias("date"),
    )
    active_df = create_df(spark, "advertiser_ids", ["A"])
    exact = index_by_key(
        views_df.groupBy("advertiser_id", "product_id").count().toArrow(), 2
    )
    assert_heavy_hitters(
        index_by_key(sketches.find_frequent_products(views_df, active_df).toArrow(), 2),
        exact,
    )

    sizes = sketches.estimate_catalog_sizes(
        create_df(spark, "ads_views", []), views_df, active_df
    ).first()
    assert sizes.ad_products == 0 and sizes.all_products == pytest.approx(
        len(exact), rel=0.05
    )


def test_approx_metric_quantiles_are_within_rank_error_bounds(spark, data_dir):
    sql = """
        SELECT date, model, list(metric ORDER BY metric) FROM recommendations
        WHERE isfinite(metric) GROUP BY ALL"""
    exact = index_by_key(run_sql(data_dir, sql), 2)
    approx = index_by_key(
        estimates.approx_metric_quantiles(spark, data_dir).toArrow(), 2
    )
    assert approx.keys() == exact.keys()
    for key, (values,) in exact.items():
        count, *quantiles = approx[key]
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip([0.5, 0.9, 0.99], quantiles, strict=True):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            rank_error = min(
                (abs(rank - probability * count) for rank in ranks), default=math.inf
            )
            assert rank_error <= 0.005 * count + 1
