"""Tests for history backfills: shuffle volume, and correctness and partition balance under skew."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shortlist.functions.dates import DateSpan
from shortlist.operators.activity import union_events
from shortlist.operators.timeline import compute_point_in_time_counts
from shortlist.plans import runs
from shortlist.sources.inputs import Inputs
from tests.building import (
    NO_BROADCAST_CONF,
    generate_edge_case_tables,
    dec,
    collect_row_counts,
    settings,
    write_tables,
)
from tests.comparing import assert_matches_sql
from tests.recording import recorded_events, count_shuffle_write_rows

parametrize_join_strategies = pytest.mark.parametrize(
    "session", [{}, NO_BROADCAST_CONF], ids=["broadcast", "sliced"]
)


def write_views(data_dir, advertisers: int, products: int, days: int) -> str:
    """Write a synthetic log with one view per advertiser, product and day from December 1."""
    advertiser_ids = [f"a{i}" for i in range(advertisers)]
    views = [
        (advertiser_id, f"p{product}", dec(1 + day))
        for advertiser_id in advertiser_ids
        for product in range(products)
        for day in range(days)
    ]
    return write_tables(
        data_dir,
        advertiser_ids=[(advertiser_id,) for advertiser_id in advertiser_ids],
        product_views=views,
    )


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    """Write the edge-case tables with one advertiser skewed enough to span multiple partitions."""
    tables = generate_edge_case_tables()
    choice = random.Random(1).choice
    products = [*(f"q{i}" for i in range(600)), "", None]
    days = [*map(dec, range(1, 22)), None]
    ads = [
        ("A", choice(products), choice(["click", "impression", None]), choice(days))
        for _ in range(6000)
    ]
    tables["ads_views"] += ads + ads[::3]
    tables["product_views"] += [
        (advertiser, product, day) for advertiser, product, _, day in ads + ads[::5]
    ]
    return write_tables(tmp_path_factory.mktemp("hot"), **tables)


@parametrize_join_strategies
def test_point_in_time_backfill_matches_sql_under_skew(spark, hot_dir, session):
    with settings(spark, session):
        history_df = runs.backfill_point_in_time(spark, hot_dir)
    assert_matches_sql(history_df, hot_dir, runs.POINT_IN_TIME_LISTS_SQL)


def test_daily_counts_are_shuffled_once_after_aggregation(spark, tmp_path):
    data_dir = write_views(tmp_path / "inputs", advertisers=2, products=500, days=10)
    with settings(spark, NO_BROADCAST_CONF), recorded_events(spark, tmp_path) as events:
        history_df = runs.backfill_point_in_time(
            spark, data_dir, DateSpan(dec(2), dec(11))
        )
    assert history_df.count() == 2 * 20 * 10
    assert count_shuffle_write_rows(events) < 2.5 * (2 * 500 * 10)


@parametrize_join_strategies
def test_skewed_advertiser_is_spread_across_partitions(spark, tmp_path, session):
    inputs = Inputs(
        spark, write_views(tmp_path, advertisers=1, products=10_000, days=2)
    )
    with settings(
        spark, {**session, "spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        views_df = union_events(views=inputs.views)
        serving_range = DateSpan(dec(2), dec(3))
        counts_df = compute_point_in_time_counts(
            views_df, inputs.advertisers, serving_range
        )
        partition_sizes = collect_row_counts(counts_df.select(F.spark_partition_id()))
    assert (
        partition_sizes.total() == 20_000
        and max(partition_sizes.values()) < 0.3 * 20_000
    )


@parametrize_join_strategies
def test_trailing_week_backfill_matches_sql_under_skew(spark, hot_dir, session):
    with settings(spark, session):
        history_df = runs.backfill_trailing_week(spark, hot_dir)
    assert_matches_sql(history_df, hot_dir, runs.TRAILING_WEEK_LISTS_SQL)


def test_ranking_and_writing_share_one_shuffle(spark, tmp_path):
    data_dir = write_views(tmp_path / "inputs", advertisers=50, products=20, days=1)
    with recorded_events(spark, tmp_path) as events:
        history_df = runs.backfill_trailing_week(
            spark, data_dir, DateSpan(dec(2), dec(9))
        )
    assert history_df.count() == 50 * 20 * 7
    assert count_shuffle_write_rows(events) < 1.5 * (50 * 20 * 7)


def test_daily_output_is_split_into_sorted_files_clustered_by_advertiser(
    spark, tmp_path
):
    data_dir = write_views(tmp_path, advertisers=50, products=30, days=1)
    history_df = runs.backfill_trailing_week(spark, data_dir, DateSpan(dec(2), dec(2)))
    rows_by_file = [
        [
            (row["advertiser_id"], row["product_id"])
            for row in pq.read_table(file).to_pylist()
        ]
        for file in history_df.inputFiles()
    ]
    assert len(rows_by_file) > 4 and all(rows == sorted(rows) for rows in rows_by_file)
    assert (
        sum(len({advertiser for advertiser, _ in rows}) for rows in rows_by_file) == 50
    )
