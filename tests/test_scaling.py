"""Tests for skew handling, pruning, pre-aggregation and JVM-only execution."""

import random
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shortlist.operators import serving
from shortlist.operators.activity import filter_active_log
from shortlist.operators.deliveries import LARGE_FILE_BYTES, read_lines, records
from shortlist.operators.joins import (
    fan_out_join,
    fits_broadcast,
    find_hot_keys,
    hint_shuffle_join,
    skew_safe_join,
)
from shortlist.operators.ranks import rank_all, top_k
from shortlist.plans import rankings
from shortlist.plans.serving import bulk_history, bulk_lookup
from shortlist.session import estimate_size_bytes
from shortlist.sources.inputs import Inputs
from shortlist.sources.store import RecommendationStore
from tests.building import (
    NO_BROADCAST_CONF,
    make_row_counts,
    dec,
    create_df,
    collect_row_counts,
    settings,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def capture_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def many(spark):
    """Return a skewed DataFrame where 50% of rows are identical and 10% have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 0).when(row_id % 10 != 1, row_id % 101)
    return spark.range(20_000, numPartitions=64).select(
        key.alias("key"), key.alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_matches_regular_join(spark, many, how):
    lookup_df = create_df(
        spark, "key long, tag string", [(0, "a"), (0, "b"), (3, "c"), (None, "d")]
    )
    with settings(spark, NO_BROADCAST_CONF):
        actual = collect_row_counts(
            skew_safe_join(many, lookup_df, ["key"], how, min_slice_rows=50)
        )
    assert actual == collect_row_counts(many.join(lookup_df, "key", how))


def test_skew_safe_join_distributes_identical_rows_across_partitions(spark, many):
    def get_max_partition_fraction(df):
        return (
            df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
            / 20_000
        )

    lookup_df = spark.range(101).toDF("key")
    with settings(spark, {**NO_BROADCAST_CONF, **NO_COALESCE_CONF}):
        assert get_max_partition_fraction(many.join(lookup_df, "key")) > 0.5
        assert (
            get_max_partition_fraction(
                skew_safe_join(many, lookup_df, ["key"], min_slice_rows=100)
            )
            < 0.25
        )


@pytest.mark.parametrize("calls, length", [(3, 20_000), (3_000, 20), (250, 250)])
def test_fan_out_join_splits_hot_key_by_output_size(spark, calls, length):
    call_rows = [(0, call) for call in range(calls)] + [(1, -1), (2, -2), (None, -3)]
    item_rows = [(0, item) for item in range(length)] + [(1, 0), (3, 0), (None, 0)]
    join_inputs = create_df(spark, "key long, call long", call_rows), create_df(
        spark, "key long, item long", item_rows
    )
    with settings(spark, NO_COALESCE_CONF):
        rows = (
            fan_out_join(*join_inputs, ["key"])
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert make_row_counts(*(row[:3] for row in rows)) == collect_row_counts(
        join_inputs[0].join(join_inputs[1], "key", "left")
    )
    assert max(make_row_counts(*(row.task for row in rows)).values()) < 0.3 * len(rows)


@pytest.mark.parametrize("query", [bulk_lookup, bulk_history])
def test_bulk_queries_do_not_broadcast_store(spark, large_dir, capsys, query):
    result_df = query(spark, large_dir)
    assert result_df.toArrow().num_rows > 100_000
    result_df.explain()
    broadcast_joins = re.findall("BroadcastHashJoin .*", capsys.readouterr().out)
    assert all("_key_hash" in join for join in broadcast_joins)


def test_fits_broadcast_uses_decoded_size(spark, large_dir):
    store_df = Inputs(spark, large_dir).recommendations
    assert estimate_size_bytes(store_df) < 2**20 and not fits_broadcast(store_df)


def test_hot_key_count_is_bounded(spark):
    def get_hot_keys(num_keys):
        df = spark.range(64_000).select((F.col("id") % num_keys).alias("key"))
        return find_hot_keys(df, ["key"], min_slice_rows=1)

    assert collect_row_counts(get_hot_keys(num_keys=1), "_slices") == make_row_counts(
        (64,)
    )
    assert collect_row_counts(get_hot_keys(num_keys=63), "_slices") == make_row_counts(
        *[(2,)] * 63
    )
    assert get_hot_keys(num_keys=64).isEmpty()


def test_shuffle_hint_selects_hash_or_sort_merge_join_by_size(spark, many, capsys):
    lookup_df = spark.range(101).toDF("key")
    assert "ShuffledHashJoin" in capture_query_plan(
        many.join(hint_shuffle_join(lookup_df), "key"), capsys
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10b"}):
        assert "SortMergeJoin" in capture_query_plan(
            many.join(hint_shuffle_join(lookup_df), "key"), capsys
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skips_broadcast_when_only_compressed_size_fits(spark, medium_dir, capsys, how):
    inputs = Inputs(spark, medium_dir)
    store_df = inputs.recommendations
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": estimate_size_bytes(store_df)}
    ):
        joined_df = skew_safe_join(inputs.advertisers, store_df, ["advertiser_id"], how)
        assert re.search(
            "ShuffledHashJoin|SortMergeJoin", capture_query_plan(joined_df, capsys)
        )
        assert (
            joined_df.count()
            == inputs.advertisers.join(store_df, "advertiser_id", how).count()
        )


def test_filter_active_log_avoids_sort_above_broadcast_threshold(
    spark, medium_dir, capsys
):
    inputs = Inputs(spark, medium_dir)
    expected = collect_row_counts(filter_active_log(inputs.views, inputs.advertisers))
    threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": estimate_size_bytes(inputs.advertisers)
    }
    with settings(spark, threshold_conf):
        active_df = filter_active_log(inputs.views, inputs.advertisers)
        plan = capture_query_plan(active_df, capsys)
        assert "ShuffledHashJoin" in plan and "Sort" not in plan
        assert collect_row_counts(active_df) == expected


def test_hot_key_detection_does_not_recompute_counts(spark, small_dir):
    with settings(spark, NO_BROADCAST_CONF):
        files = rankings.product_ctr(spark, small_dir).inputFiles()
    assert files and not any("ads_views" in file for file in files)


def test_fits_broadcast_respects_session_threshold(spark, small_dir):
    advertisers_df = Inputs(spark, small_dir).advertisers
    assert fits_broadcast(advertisers_df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100b"}):
        assert not fits_broadcast(advertisers_df)


@pytest.fixture(scope="module")
def scored():
    """Return products with expected ranks, skewed to one advertiser and with many tied scores."""
    rng = random.Random(2)
    rows = [
        (rng.choice("AAAAAAAABC"), f"p{i}", rng.choice([1, 1, 1, 2, 3]))
        for i in range(3000)
    ]
    return [
        (*row, rank)
        for advertiser in "ABC"
        for rank, row in enumerate(
            sorted(
                (r for r in rows if r[0] == advertiser), key=lambda r: (-r[2], r[1])
            ),
            1,
        )
    ]


def create_scores_df(spark, ranked_rows):
    rows = random.Random(3).sample([row[:3] for row in ranked_rows], len(ranked_rows))
    return create_df(spark, "advertiser_id string, product_id string, score int", rows)


def test_ranks_are_consecutive_across_partitions(spark, scored):
    with settings(spark, NO_COALESCE_CONF):
        ranked_df = rank_all(create_scores_df(spark, scored), "score")
    assert len(ranked_df.inputFiles()) == 8
    assert collect_row_counts(ranked_df) == make_row_counts(*scored)


@pytest.mark.parametrize("k", [1, 20, 1500])
def test_top_k_matches_expected_ranks(spark, scored, k):
    expected = make_row_counts(*(row for row in scored if row[3] <= k))
    assert (
        collect_row_counts(top_k(create_scores_df(spark, scored), "score", k))
        == expected
    )


@pytest.mark.parametrize(
    "session", [{}, NO_BROADCAST_CONF], ids=["broadcast", "sliced"]
)
def test_ranked_lists_applies_partial_limit_before_shuffle(
    spark, small_dir, capsys, session
):
    with settings(spark, session):
        plan = capture_query_plan(rankings.ranked_lists(spark, small_dir), capsys)
    assert "row_number(), 20, Partial" in plan
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)
    assert not re.search("ReadSchema: .*date", plan)
    assert plan.count("ads_views.parquet") == plan.count("product_views.parquet") == 1


def test_large_file_is_parsed_in_parallel(spark):
    line = "A," + "p" * 1000 + ",2024-12-01\n"
    num_lines = LARGE_FILE_BYTES // len(line) + 1
    body = "advertiser_id,product_id,date\n" + line * num_lines
    files_df = create_df(
        spark, "log_files", [("big", "product_views", datetime(2024, 12, 2), body)]
    )
    with settings(spark, NO_COALESCE_CONF):
        parsed_df = records(read_lines(files_df))
        rows_per_task = dict(
            parsed_df.groupBy(F.spark_partition_id()).count().collect()
        )
    assert (
        sum(rows_per_task.values()) == num_lines
        and max(rows_per_task.values()) < num_lines / 4
    )


def test_date_filter_is_pushed_down(spark, small_dir, capsys):
    plan = capture_query_plan(rankings.trending_products(spark, small_dir), capsys)
    assert "GreaterThanOrEqual(date,2024-12-06)" in plan


def test_lookup_prunes_partitions_and_pushes_down_key_filter(
    spark, small_dir, tmp_path, capsys
):
    store = RecommendationStore(spark, str(tmp_path))
    store.adopt(Inputs(spark, small_dir).recommendations)
    plan = capture_query_plan(
        serving.lookup(store.read(), "A", "top_ctr", dec(16)), capsys
    )
    assert re.search(r"PartitionFilters: .*date#\d+ = 2024-12-16", plan)
    assert "EqualTo(advertiser_id,A)" in plan and "Exchange" not in plan


def test_single_date_is_written_in_parallel_and_clustered_by_advertiser(
    spark, medium_dir, tmp_path
):
    store = RecommendationStore(spark, str(tmp_path))
    with settings(spark, NO_COALESCE_CONF):
        store.upsert(
            Inputs(spark, medium_dir).recommendations.filter(F.col("date") == dec(16))
        )
    advertiser_files = collect_row_counts(
        store.read().withColumn("file", F.input_file_name()), "advertiser_id", "file"
    )
    assert len({file for _, file in advertiser_files}) > 4
    assert len({advertiser for advertiser, _ in advertiser_files}) == len(
        advertiser_files
    )


@pytest.mark.parametrize("query", [serving.stats, serving.match_pairs])
def test_model_agreement_queries_shuffle_store_once(spark, small_dir, capsys, query):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        plan = capture_query_plan(
            query(Inputs(spark, small_dir).recommendations), capsys
        )
    assert plan.count("recommendations.parquet") == 1


def test_log_files_are_repartitioned_only_when_scan_leaves_cores_idle(
    spark, medium_dir, capsys
):
    assert "Exchange" in capture_query_plan(Inputs(spark, medium_dir).log_files, capsys)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        assert "Exchange" not in capture_query_plan(
            Inputs(spark, medium_dir).log_files, capsys
        )
