"""Tests for score file publishing and raw log ingestion."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shortlist.jobs.ingest import LogWarehouse
from shortlist.operators.deliveries import (
    compute_delivery_delays,
    file_verdicts,
    read_lines,
    records,
    read_rejected_lines,
)
from shortlist.schemas import LOGS
from shortlist.sources.inputs import Inputs, read_landing_folder
from shortlist.sources.outputs import read_parquet
from tests.building import make_row_counts, dec, create_df, collect_row_counts


def make_line(line_id, batch_id, product, score, day="2024-12-18"):
    return (line_id, batch_id, "A", product, score, day, "m")


def test_load_deduplicates_by_file_key_not_content(spark, tmp_path):
    # The malformed lines are synthetic test data.
    body = 'product_id,advertiser_id,date\np,A,2024-12-01\n"cut\n\nq,A,2024-02-30,surplus\nr'
    landed_at = datetime(2024, 12, 2)
    first_batch = [
        ("one", "product_views", landed_at, body),
        ("bad", "ads_views", landed_at, body),
    ]
    warehouse = LogWarehouse(spark, str(tmp_path))
    warehouse.load(create_df(spark, "log_files", first_batch))
    warehouse.load(
        create_df(
            spark,
            "log_files",
            [*first_batch, ("two", "product_views", landed_at, body)],
        )
    )

    expected_rows = [(2, "A", "p", dec(1)), (6, None, "r", None)]
    views_df = warehouse.log("product_views")
    assert collect_row_counts(
        views_df, "line_no", "advertiser_id", "product_id", "date"
    ) == make_row_counts(*expected_rows * 2)
    assert warehouse.log("ads_views").isEmpty()
    assert collect_row_counts(
        warehouse.quarantine(), "line_no", "reason"
    ) == make_row_counts(
        (1, "bad_header"), *[(3, "bad_quoting"), (5, "too_many_fields")] * 2
    )
    assert collect_row_counts(warehouse.account().drop("dataset")) == make_row_counts(
        ("one", True, 2, 2), ("two", True, 2, 2), ("bad", False, 0, 4)
    )


def test_each_log_is_stored_as_parquet_with_its_own_schema(spark, small_dir, tmp_path):
    LogWarehouse(spark, str(tmp_path)).load(Inputs(spark, small_dir).log_files)
    for dataset, schema in LOGS.items():
        log_df = spark.read.parquet(str(tmp_path / dataset))
        assert (
            log_df.drop("file_key", "line_no", "load").schema == schema
            and log_df.count() > 0
        )


def test_load_is_atomic_across_tables(spark, small_dir, tmp_path, monkeypatch):
    files_df = Inputs(spark, small_dir).log_files
    warehouse = LogWarehouse(spark, str(tmp_path))

    def failing_file_verdicts(lines_df):
        error = F.raise_error(F.lit("lost")).cast("string")
        return file_verdicts(lines_df).withColumn("dataset", error)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr("shortlist.jobs.ingest.file_verdicts", failing_file_verdicts)
        warehouse.load(files_df)
    assert any((tmp_path / "ads_views").iterdir()) and warehouse.records().isEmpty()

    warehouse.load(files_df)
    assert warehouse.records().count() == records(read_lines(files_df)).count()


def test_read_landing_folder_returns_one_row_per_file(spark, tmp_path):
    (tmp_path / "ads_views").mkdir()
    (tmp_path / "ads_views" / "1.csv").write_bytes(b"caf\xc3\xa9\r\n\xff")
    files_df = read_landing_folder(spark, str(tmp_path))
    assert files_df.columns == ["file_key", "dataset", "landed_at", "body"]
    assert collect_row_counts(files_df.drop("landed_at")) == make_row_counts(
        ("ads_views/1.csv", "ads_views", "caf\u00e9\r\n\ufffd")
    )


def test_all_rows_are_loaded_and_counted_with_skewed_file_sizes(spark, tmp_path):
    header = "advertiser_id,product_id,date\n"
    landed_at = datetime(2024, 12, 2)
    large_body = header + f"A,{'p' * 1000},2024-12-01\n" * 9000 + 'A,"cut'
    bodies = {"large": large_body, "small": f"{header}B,q,"}
    rows = [(key, "product_views", landed_at, body) for key, body in bodies.items()]
    files_df = create_df(spark, "log_files", rows)
    warehouse = LogWarehouse(spark, str(tmp_path))
    warehouse.load(files_df)
    assert collect_row_counts(
        warehouse.account(), "loaded_rows", "rejected_lines"
    ) == make_row_counts((9000, 1), (1, 0))
    assert (
        collect_row_counts(warehouse.quarantine())
        == collect_row_counts(read_rejected_lines(files_df))
        != make_row_counts()
    )
    assert collect_row_counts(
        compute_delivery_delays(files_df), "record_count", "file_count"
    ) == make_row_counts((9000, 1), (1, 1))
