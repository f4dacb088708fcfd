"""Tests that streaming results are unaffected by micro-batch boundaries and failures."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shortlist.plans import streams
from shortlist.schemas import DATE, LONG, build_schema
from shortlist.sources.inputs import Inputs, read_landing_folder
from shortlist.sources.tables import ParquetTable
from shortlist.streaming.catalog import STREAM_JOBS
from shortlist.streaming.lists import LiveDailyTopProducts, LiveTopCtr
from shortlist.streaming.logs import ActiveAds, FileIngest
from shortlist.streaming.monitors import DailyFunnel, LookupMonitor, SlidingClickRates
from shortlist.streaming.publish import LivePublisher
from shortlist.streaming.replay import replay
from shortlist.streaming.tables import RunningCountsTable
from tests.building import make_row_counts, dec, create_df, collect_row_counts
from tests.comparing import assert_matches_sql

EXPECTED_SQL_BY_JOB = {
    ActiveAds: streams.ACTIVE_AD_ROWS_SQL,
    LiveTopCtr: streams.RANKED_CTR_SQL,
    LiveDailyTopProducts: streams.DAILY_TOP_PRODUCTS_SQL,
    SlidingClickRates: streams.SLIDING_CLICK_RATES_SQL,
    DailyFunnel: streams.DAILY_FUNNEL_SQL,
    FileIngest: streams.FILE_INGEST_SUMMARY_SQL,
    LivePublisher: streams.LATEST_SCORES_SQL,
    LookupMonitor: streams.HOURLY_MISSES_SQL,
}

parametrize_stream_jobs = pytest.mark.parametrize(
    "job_class", STREAM_JOBS.values(), ids=list(STREAM_JOBS)
)


@parametrize_stream_jobs
def test_result_is_independent_of_arrival_order(spark, small_dir, tmp_path, job_class):
    inputs = Inputs(spark, small_dir)
    job = job_class.over(inputs, str(tmp_path))
    random_sort_key = F.xxhash64(F.monotonically_increasing_id())
    input_dfs = [
        inputs.table(name).sortWithinPartitions(random_sort_key)
        for name in job.streamed_tables
    ]
    assert_matches_sql(
        replay(job, *input_dfs), small_dir, EXPECTED_SQL_BY_JOB[job_class]
    )
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]*"))) == 3


@parametrize_stream_jobs
def test_batch_retry_after_crash_is_idempotent(spark, awkward_dir, tmp_path, job_class):
    attempted_batch_ids = []

    class FailAfterWriteJob(job_class):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            attempted_batch_ids.append(batch_id)
            if attempted_batch_ids == [0, 1]:
                raise InterruptedError

        def catch_up(self, *inputs):
            if attempted_batch_ids == [0]:
                with pytest.raises(StreamingQueryException, match="InterruptedError"):
                    super().catch_up(*inputs)
            super().catch_up(*inputs)

    inputs = Inputs(spark, awkward_dir)
    job = FailAfterWriteJob.over(inputs, str(tmp_path))
    result_df = replay(job, *map(inputs.table, job.streamed_tables), increments=2)
    assert attempted_batch_ids == [0, 1, 1]
    assert_matches_sql(result_df, awkward_dir, EXPECTED_SQL_BY_JOB[job_class])


def test_product_reenters_top_k_with_full_history(spark, tmp_path):
    job = LiveTopCtr(
        spark,
        str(tmp_path / "job"),
        create_df(spark, "advertiser_ids", ["A", "B"]),
        k=1,
    )
    landing_dir = str(tmp_path / "landing")

    def process_events(*events):
        events_df = create_df(spark, "ads_views", [(*event, None) for event in events])
        events_df.write.mode("append").parquet(landing_dir)
        job.catch_up(spark.readStream.schema(events_df.schema).parquet(landing_dir))
        return collect_row_counts(job.result(), "advertiser_id", "product_id", "ctr")

    initial_events = [
        ("A", "p", "click"),
        ("A", "p", "impression"),
        ("A", "q", "click"),
        ("B", "r", None),
    ]
    assert process_events(*initial_events) == make_row_counts(
        ("A", "q", 1.0), ("B", "r", 0.0)
    )
    assert process_events(*[("A", "q", "impression")] * 3) == make_row_counts(
        ("A", "p", 0.5), ("B", "r", 0.0)
    )


def test_single_advertiser_batch_updates_only_its_bucket(spark, tmp_path):
    advertiser_ids = [f"A{i}" for i in range(40)]
    job = LiveTopCtr(
        spark,
        str(tmp_path),
        create_df(spark, "advertiser_ids", [(x,) for x in advertiser_ids]),
    )

    def apply_and_list_files(batch_id, advertisers):
        ads_df = create_df(
            spark,
            "ads_views",
            [(advertiser, "p", "click", None) for advertiser in advertisers],
        )
        job.apply(job.transform(ads_df), batch_id)
        return set(tmp_path.rglob("*.parquet")), set(job.result().inputFiles())

    (written_before, served_before), (written_after, served_after) = (
        apply_and_list_files(0, advertiser_ids),
        apply_and_list_files(1, ["A7"]),
    )
    assert len(written_after - written_before) == 2 and len(
        served_before - served_after
    ) == 1 < len(served_before)
    assert job.result().count() == 40


def test_landing_files_are_ingested_incrementally(spark, tmp_path):
    landing_dir = tmp_path / "landing" / "product_views"
    landing_dir.mkdir(parents=True)
    job = FileIngest(spark, str(tmp_path / "job"))
    for expected_count, filename in enumerate(["1.csv", "2.csv"], 1):
        (landing_dir / filename).write_text(
            "advertiser_id,product_id,date\nA,p,2024-12-01\n"
        )
        job.catch_up(read_landing_folder(spark, str(landing_dir.parent), stream=True))
        assert job.warehouse.log("product_views").count() == expected_count


def test_file_with_old_modification_time_is_ingested(spark, tmp_path):
    landing_dir = tmp_path / "landing" / "product_views"
    landing_dir.mkdir(parents=True)
    job = FileIngest(spark, str(tmp_path / "job"))
    for filename, mtime in {
        "new.csv": 1_700_000_000,
        "years-older.csv": 1_000_000_000,
    }.items():
        (landing_dir / filename).write_text(
            "advertiser_id,product_id,date\nA,p,2024-12-01\n"
        )
        os.utime(landing_dir / filename, (mtime, mtime))
        job.catch_up(read_landing_folder(spark, str(landing_dir.parent), stream=True))
    assert job.warehouse.files().count() == 2


def test_invalid_scores_are_quarantined_and_session_conf_is_unchanged(spark, tmp_path):
    original_conf = spark.conf.getAll
    invalid_rows = [
        (1, 1, "A", "p", "n/a", "2024-12-01", "m"),
        (2, 1, "A", "x" * 21, "1", "12/01/2024", "m"),
    ]
    job = LivePublisher(spark, str(tmp_path))
    stored_df = replay(
        job,
        create_df(spark, "staged_ctr", invalid_rows),
        create_df(spark, "staged_views", []),
    )
    assert stored_df.isEmpty()
    assert collect_row_counts(job.rejected(), "line_id", "reason") == make_row_counts(
        (1, "bad_metric"), (2, "too_long")
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("partition_by", [None, "date"])
def test_compaction_preserves_running_counts(spark, tmp_path, partition_by):
    table = ParquetTable(
        spark, str(tmp_path), build_schema(date=DATE, rows=LONG), partition_by
    )
    counts = RunningCountsTable(table, ["date"], max_pending=2)
    counts.add(create_df(spark, "date date, rows long", [(dec(1), 5)]), 0)
    for batch_id in (1, 2, 2, 3, 3, 4):
        counts.add(create_df(spark, "date date, rows long", [(dec(2), 1)]), batch_id)
        assert collect_row_counts(counts.read()) == make_row_counts(
            (dec(1), 5), (dec(2), batch_id)
        )
    assert table.read().count() < 5


def test_late_data_does_not_rewrite_stored_counts(spark, tmp_path):
    job = DailyFunnel(spark, str(tmp_path), create_df(spark, "advertiser_ids", ["A"]))
    empty_ads_df = create_df(spark, "ads_views", [])
    for batch_id, days in enumerate([[dec(1), dec(2)], [dec(1)]]):
        files_before = set(job.result().inputFiles())
        views_df = create_df(spark, "product_views", [("A", "p", day) for day in days])
        job.apply(job.transform(empty_ads_df, views_df), batch_id)
    assert files_before and files_before < set(job.result().inputFiles())
    assert collect_row_counts(job.result(), "date", "view_count") == make_row_counts(
        (dec(1), 2), (dec(2), 1)
    )
