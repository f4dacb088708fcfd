"""Tests for atomic writes to Parquet tables."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shortlist.schemas import PRODUCT_VIEWS
from shortlist.sources.commits import ConcurrentWriteError
from shortlist.sources.tables import ParquetTable
from tests.building import make_row_counts, dec, create_df, collect_row_counts

FIRST = ("A", "p", dec(1))
SECOND = ("A", "q", dec(2))
THIRD = ("B", "r", dec(2))


@pytest.fixture
def views(spark):
    return lambda *rows: create_df(spark, "product_views", rows)


@pytest.fixture
def table(spark, tmp_path, views):
    table = ParquetTable(spark, str(tmp_path), PRODUCT_VIEWS, "date", ["advertiser_id"])
    table.append(views(FIRST, SECOND))
    return table


def test_missing_table_reads_as_empty(spark, tmp_path):
    df = ParquetTable(spark, str(tmp_path / "absent"), PRODUCT_VIEWS).read()
    assert df.isEmpty() and df.schema == PRODUCT_VIEWS


def test_merge_rewrites_only_affected_partitions(table, views):
    original_folders = table.version().folders
    table.merge(
        views(THIRD), lambda existing_df, new_df: existing_df.unionByName(new_df)
    )
    assert collect_row_counts(table.read()) == make_row_counts(FIRST, SECOND, THIRD)
    assert [folder in table.version().folders for folder in original_folders] == [
        True,
        False,
    ]


def test_replace_with_empty_df_drops_partition(table, views):
    table.replace(views(), [dec(1)])
    assert table.partitions() == ["2024-12-02"]


def test_failed_write_leaves_data_and_metadata_unchanged(table, views):
    failing_df = views(THIRD).withColumn(
        "product_id", F.raise_error(F.lit("lost")).cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df, {"loads": [1]})
    assert collect_row_counts(table.read()) == make_row_counts(FIRST, SECOND)
    assert table.version().notes == {}


def test_reads_use_snapshot_isolation(table, views):
    snapshot_df = table.read()
    table.replace(views(THIRD))
    assert collect_row_counts(snapshot_df) == make_row_counts(FIRST, SECOND)


def test_write_conflict_raises_and_preserves_concurrent_commit(table, views):
    def truncate_with_concurrent_append(existing_df):
        table.append(views(THIRD))
        return existing_df.limit(0)

    with pytest.raises(ConcurrentWriteError):
        table.rewrite(truncate_with_concurrent_append)
    assert collect_row_counts(table.read()) == make_row_counts(FIRST, SECOND, THIRD)


def test_version_returns_latest_commit(table):
    for expected_version in range(2, 20):
        table.hand_over([], lambda df: None)
        assert table.version().number == expected_version


def test_superseded_folders_are_listed_but_not_deleted(table, views):
    table.replace(views(THIRD), [dec(2)])
    (superseded_folder,) = table.superseded_folders()
    assert (
        superseded_folder.endswith("date=2024-12-02")
        and Path(superseded_folder).is_dir()
    )
    assert not any(superseded_folder in file for file in table.read().inputFiles())


def test_purge_respects_grace_period_and_keeps_files_from_other_runs(
    spark, table, views, tmp_path
):
    reopened_table = ParquetTable(spark, str(tmp_path), PRODUCT_VIEWS, "date")
    for _ in range(2):
        reopened_table.replace(views(THIRD), [dec(2)])
    assert (
        reopened_table.purge() == []
        and len(list(tmp_path.glob("data/*/date=2024-12-02"))) == 3
    )
    assert (
        len(reopened_table.purge(timedelta(0))) == 1
        and reopened_table.purge(timedelta(0)) == []
    )
    assert len(list(tmp_path.glob("data/*/date=2024-12-02"))) == 2
    assert collect_row_counts(table.read()) == make_row_counts(FIRST, THIRD)


def test_compaction_rewrites_only_partitions_exceeding_max_writes(table, views):
    unchanged_folder, _ = table.version().folders
    for _ in range(2):
        assert collect_row_counts(table.append(views(THIRD))) == make_row_counts(THIRD)
    table.compact(lambda df: df.distinct(), max_writes=2)
    assert collect_row_counts(table.read()) == make_row_counts(FIRST, SECOND, THIRD)
    assert (
        len(table.version().folders) == 2
        and unchanged_folder in table.version().folders
    )


def test_superseded_folders_are_listed_for_unpartitioned_table(spark, tmp_path, views):
    table = ParquetTable(spark, str(tmp_path), PRODUCT_VIEWS)
    table.replace(views(FIRST))
    (old_folder,) = table.version().folders
    table.replace(views(SECOND))
    assert table.superseded_folders() == [f"{tmp_path}/data/{old_folder}"]
