"""Tests that peak task memory does not grow with the size of the input split."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shortlist.plans import estimates, streams
from shortlist.schemas import LONG, TEXT, build_schema
from shortlist.sources.tables import ParquetTable
from shortlist.streaming.lists import LiveTopCtr
from shortlist.streaming.monitors import SlidingClickRates
from shortlist.streaming.tables import RunningCountsTable
from tests.building import dec, create_df, settings

NUM_ADVERTISERS = 10
NUM_LOG_ROWS = 300_000
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.fixture
def measure(spark, tmp_path):
    """Provide a function that runs a query and returns its row count and peak task memory in MB."""

    def profile_query(query, folder):
        context = spark.sparkContext._jsc.sc()
        jvm = spark._jvm
        event_log_conf = context.getConf().set("spark.eventLog.compress", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(tmp_path.as_uri()),
            event_log_conf.set("spark.eventLog.rolling.enabled", "false"),
            context.hadoopConfiguration(),
        )
        listener.start()
        context.addSparkListener(listener)
        try:
            with settings(spark, NO_COALESCE_CONF):
                row_count = query(spark, folder).count()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (tmp_path / "events").read_text().splitlines())
        task_metrics = [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]
        return (
            row_count,
            max(metrics["Peak Execution Memory"] for metrics in task_metrics) / 1e6,
        )

    return profile_query


def write_logs(spark, folder: Path, product_id) -> str:
    """Write synthetic logs of ``NUM_LOG_ROWS`` rows over nine days, each as one input split."""
    row_id = F.col("id")
    ads_df = spark.range(NUM_LOG_ROWS, numPartitions=1).select(
        (row_id % NUM_ADVERTISERS).cast("string").alias("advertiser_id"),
        product_id.alias("product_id"),
        F.when(row_id % 101 == 0, "click").otherwise("impression").alias("type"),
        F.date_add(F.lit(dec(1)), (row_id % 9).cast("int")).alias("date"),
    )
    ads_df.write.parquet(f"{folder}/ads_views.parquet")
    ads_df.drop("type").write.parquet(f"{folder}/product_views.parquet")
    advertisers_df = create_df(
        spark, "advertiser_ids", [(str(i),) for i in range(NUM_ADVERTISERS)]
    )
    advertisers_df.write.parquet(f"{folder}/advertiser_ids.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def large_catalog(spark, tmp_path_factory):
    return write_logs(
        spark, tmp_path_factory.mktemp("catalog"), F.col("id").cast("string")
    )


def test_day_adjusted_ctr_memory_is_bounded(measure, large_catalog):
    row_count, peak_memory_mb = measure(estimates.day_adjusted_ctr, large_catalog)
    assert row_count == NUM_LOG_ROWS and peak_memory_mb < 160


def test_learned_recommendations_memory_is_bounded(measure, large_catalog):
    row_count, peak_memory_mb = measure(
        estimates.learned_recommendations, large_catalog
    )
    assert row_count == 20 * NUM_ADVERTISERS and peak_memory_mb < 160


@pytest.fixture(scope="module")
def bulky_logs(spark, tmp_path_factory):
    """Write logs with one product per advertiser, whose long ID makes each log 300 MB decoded."""
    return write_logs(spark, tmp_path_factory.mktemp("bulky"), F.lit("p" * 1000))


@pytest.mark.parametrize(
    "query, expected_rows",
    [
        (streams.stream_active_ads_views, NUM_LOG_ROWS),
        (streams.stream_daily_funnel, 9 * NUM_ADVERTISERS),
        (streams.stream_sliding_week_ctr, 15 * NUM_ADVERTISERS),
        (streams.stream_top_ctr, NUM_ADVERTISERS),
    ],
)
def test_stream_replay_memory_is_bounded(measure, bulky_logs, query, expected_rows):
    row_count, peak_memory_mb = measure(query, bulky_logs)
    assert row_count == expected_rows and peak_memory_mb < 250


def test_running_counts_memory_is_bounded(measure, tmp_path):
    def add_and_read_counts(spark, folder):
        counts = RunningCountsTable(
            ParquetTable(spark, folder, build_schema(key=TEXT, rows=LONG)), ["key"]
        )
        key = F.lpad(F.col("id").cast("string"), 1000, "p").alias("key")
        counts.add(
            spark.range(NUM_LOG_ROWS, numPartitions=1).select(
                key, F.lit(1).alias("rows")
            ),
            0,
        )
        return counts.read()

    row_count, peak_memory_mb = measure(add_and_read_counts, str(tmp_path / "counts"))
    assert row_count == NUM_LOG_ROWS and peak_memory_mb < 250


def make_long_id(id_col):
    """Left-pad a numeric column to a 1,000-character synthetic ID."""
    return F.lpad(id_col.cast("string"), 1000, "p")


def test_sliding_window_memory_is_bounded(spark, measure, tmp_path):
    num_advertisers, num_days = 500, 400
    daily_counts_df = spark.range(num_advertisers * num_days).select(
        make_long_id(F.col("id") % num_advertisers).alias("advertiser_id"),
        F.date_add(F.lit(dec(1)), (F.col("id") / num_advertisers).cast("int")).alias(
            "date"
        ),
        F.lit(2).alias("ad_rows"),
        F.lit(1).alias("click_count"),
    )
    advertisers_df = spark.range(num_advertisers).select(
        make_long_id(F.col("id")).alias("advertiser_id")
    )
    job = SlidingClickRates(spark, str(tmp_path / "job"), advertisers_df)
    job.apply(daily_counts_df, 0)

    row_count, peak_memory_mb = measure(lambda spark, folder: job.result(), job.folder)
    assert row_count == num_advertisers * (num_days + 6) and peak_memory_mb < 170


def test_high_cardinality_batch_memory_is_bounded(spark, measure, tmp_path):
    # Synthetic 3,000-character IDs make each of the three micro-batches 300 MB once decoded.
    product_id = F.lpad(F.sha2(F.col("id").cast("string"), 512), 3000, "p")
    row_count, peak_memory_mb = measure(
        streams.stream_top_ctr, write_logs(spark, tmp_path / "logs", product_id)
    )
    assert row_count == 20 * NUM_ADVERTISERS and peak_memory_mb < 250


def generate_impressions(spark, start_id: int, num_rows: int):
    """Generate synthetic impressions in a single partition, each for a distinct product."""
    return spark.range(start_id, start_id + num_rows, numPartitions=1).select(
        F.lit("A").alias("advertiser_id"),
        make_long_id(F.col("id")).alias("product_id"),
        F.lit("impression").alias("type"),
        F.lit(dec(1)).alias("date"),
    )


def test_large_advertiser_reranking_memory_is_bounded(spark, measure, tmp_path):
    job = LiveTopCtr(
        spark, str(tmp_path / "job"), create_df(spark, "advertiser_ids", [("A",)])
    )
    job.apply(job.transform(generate_impressions(spark, 0, NUM_LOG_ROWS)), 0)

    def rerank(spark, folder):
        job.apply(job.transform(generate_impressions(spark, NUM_LOG_ROWS, 1)), 1)
        return job.result()

    row_count, peak_memory_mb = measure(rerank, job.folder)
    assert row_count == 20 and peak_memory_mb < 250
