"""Tests that synthetic data has the configured size and distribution regardless of partitioning."""

import re
from collections import Counter

import pytest

from shortlist.plans.defaults import SCHEDULE
from shortlist.sources.synthetic import SyntheticLogs
from tests.building import collect_row_counts, settings


def test_advertisers_and_catalogs_have_expected_counts_and_id_formats(spark):
    logs = SyntheticLogs()
    advertisers = dict(logs.advertisers(spark).collect())
    assert Counter(advertisers.values()) == {True: 20, False: 5}
    assert all(re.fullmatch("[A-Z0-9]{20}", advertiser) for advertiser in advertisers)
    catalog = collect_row_counts(logs.catalog(spark), "advertiser_id", "product_id")
    assert Counter(advertiser for advertiser, _ in catalog) == dict.fromkeys(
        advertisers, 100
    )
    assert all(re.fullmatch("[a-z0-9]{6}", product) for _, product in catalog)


def test_traffic_is_uniform_across_products_and_dates(spark):
    logs = SyntheticLogs()
    catalog = collect_row_counts(logs.catalog(spark), "advertiser_id", "product_id")
    for log_df in (logs.product_views(spark), logs.ads_views(spark)):
        assert (
            collect_row_counts(log_df.select("advertiser_id", "product_id").distinct())
            == catalog
        )
        counts_by_date = dict(log_df.groupBy("date").count().collect())
        assert counts_by_date == pytest.approx(
            dict.fromkeys(SCHEDULE.days(), 100_000 / 30), rel=0.08
        )
    counts_by_type = dict(logs.ads_views(spark).groupBy("type").count().collect())
    assert counts_by_type == pytest.approx(
        {"impression": 99_000, "click": 1_000}, abs=130
    )


def test_output_depends_on_seed_but_not_partitioning(spark):
    def generate_rows(seed, num_partitions):
        with settings(spark, {"spark.sql.leafNodeDefaultParallelism": num_partitions}):
            return collect_row_counts(
                SyntheticLogs(ad_rows=500, seed=seed).ads_views(spark)
            )

    assert generate_rows(1, 1) == generate_rows(1, 7) != generate_rows(2, 7)
