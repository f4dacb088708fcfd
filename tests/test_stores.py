"""Tests for the storage contract shared by the Parquet store and the SQL database."""

from datetime import timedelta
from unittest.mock import Mock

import duckdb
import pytest

from shortlist.jobs.repair import open_quarantine, repair_store
from shortlist.jobs.retention import archive_old_dates
from shortlist.sources.store import RecommendationStore
from tests.building import make_row_counts, dec, create_df, collect_row_counts


def row(product_id, metric, day=1):
    return ("A", product_id, float(metric), dec(day), "top_ctr")


@pytest.fixture
def stored(spark):
    return lambda *rows: create_df(spark, "recommendations", rows)


@pytest.fixture(params=["parquet", "database"])
def store(request, spark, tmp_path, database):
    return (
        RecommendationStore(spark, str(tmp_path))
        if request.param == "parquet"
        else database
    )


def test_interrupted_archival_does_not_lose_or_duplicate_rows(spark, tmp_path, stored):
    class FailAfterWriteStore(RecommendationStore):
        def adopt(self, df, days=None):
            super().adopt(df, days)
            raise InterruptedError

    store = RecommendationStore(spark, str(tmp_path / "store"))
    archive = RecommendationStore(spark, str(tmp_path / "archive"))
    store.upsert(stored(row("p", 1, day=8), row("p", 1, day=9)))
    with pytest.raises(InterruptedError):
        archive_old_dates(store, FailAfterWriteStore(spark, archive.location), dec(16))
    assert store.dates() == [dec(8), dec(9)]

    assert archive_old_dates(store, archive, dec(16)) == [dec(8)]
    assert archive_old_dates(store, archive, dec(16)) == []
    assert collect_row_counts(store.read()) == make_row_counts(row("p", 1, day=9))

    store.upsert(stored(row("late", 1, day=8)))
    archive_old_dates(store, archive, dec(16))
    assert collect_row_counts(archive.read()) == make_row_counts(
        row("p", 1, day=8), row("late", 1, day=8)
    )


def test_archival_removes_old_partitions_without_data_loss(spark, stored, tmp_path):
    store, archive = (
        RecommendationStore(spark, str(tmp_path / name)) for name in ("new", "old")
    )
    rows = [row("p", 1, day) for day in (7, 8, 9)]
    store.upsert(stored(*rows))
    archive_old_dates(store, archive, dec(16), grace=timedelta(0))
    assert {path.parent.name for path in tmp_path.glob("new/**/*.parquet")} == {
        "date=2024-12-09"
    }
    assert collect_row_counts(store.read()) + collect_row_counts(
        archive.read()
    ) == make_row_counts(*rows)


def test_interrupted_repair_does_not_lose_or_duplicate_rows(
    spark, stored, tmp_path, monkeypatch
):
    store = RecommendationStore(spark, str(tmp_path / "store"))
    quarantine = open_quarantine(spark, str(tmp_path / "quarantine"))
    valid_rows = [row("best", 1), row("a", 0.5), row("a", 0.5, day=2)]
    store.upsert(stored(*valid_rows, row("b", 0.5), row("impossible", 7)))
    _, valid_partition_dir = store.table.version().folders

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store.table, "rewrite", Mock(side_effect=InterruptedError))
        repair_store(store, quarantine, k=2)
    assert store.read().count() == 5 and quarantine.read().count() == 2

    assert [repair_store(store, quarantine, k=2) for _ in range(2)] == [[dec(1)], []]
    assert (
        collect_row_counts(store.read()) == make_row_counts(*valid_rows)
        and valid_partition_dir in store.table.version().folders
    )
    store.upsert(stored(row("impossible", 8)))
    repair_store(store, quarantine, k=2)
    assert collect_row_counts(quarantine.read(), "metric", "reason") == make_row_counts(
        (0.5, "surplus"), (7.0, "bad_metric"), (8.0, "bad_metric")
    )
