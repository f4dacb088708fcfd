"""Check that output replacement is atomic and never deletes existing files at the target path."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shortlist.schemas import PRODUCT_VIEWS
from shortlist.sources.commits import ConcurrentWriteError
from shortlist.sources.csv_files import read_csv, write_csv
from shortlist.sources.outputs import Output, read_parquet, replace_parquet
from shortlist.sources.scratch import write_and_reread
from tests.building import make_row_counts, dec, create_df, collect_row_counts

OLD = ("A", "old", dec(1))
NEW = ("A", "new", dec(2))

parametrize_formats = pytest.mark.parametrize(
    ("write", "read"),
    [
        (write_csv, lambda spark, path: read_csv(spark, path, PRODUCT_VIEWS)),
        (replace_parquet, read_parquet),
    ],
    ids=["csv", "parquet"],
)


def views(spark, *rows):
    return create_df(spark, "product_views", list(rows))


@parametrize_formats
def test_replace_preserves_unrelated_files_and_reader_snapshots(
    spark, tmp_path, write, read
):
    (tmp_path / "notes.txt").write_text("mine")
    write(views(spark, OLD), str(tmp_path))
    output = Output(spark, str(tmp_path))
    snapshot_df = read(spark, str(tmp_path))
    first_version_dir = output.current()
    write(views(spark, NEW), str(tmp_path))

    assert collect_row_counts(read(spark, str(tmp_path))) == make_row_counts(NEW)
    assert collect_row_counts(snapshot_df) == make_row_counts(OLD)
    assert (tmp_path / "notes.txt").read_text() == "mine"
    assert output.superseded_folders() == [first_version_dir]


@parametrize_formats
def test_failed_write_preserves_previous_output(spark, tmp_path, write, read):
    write(views(spark, OLD), str(tmp_path))
    failing_df = views(spark, NEW).withColumn(
        "date", F.raise_error(F.lit("lost")).cast("date")
    )
    with pytest.raises(Exception, match="lost"):
        write(failing_df, str(tmp_path))
    assert collect_row_counts(read(spark, str(tmp_path))) == make_row_counts(OLD)


def test_replace_raises_on_concurrent_write(spark, tmp_path):
    def write_with_conflict(version_dir):
        Path(version_dir).mkdir(parents=True)
        replace_parquet(views(spark, NEW), str(tmp_path))

    with pytest.raises(ConcurrentWriteError):
        Output(spark, str(tmp_path)).replace(write_with_conflict)
    assert collect_row_counts(read_parquet(spark, str(tmp_path))) == make_row_counts(
        NEW
    )


@pytest.mark.parametrize("write", [write_csv, replace_parquet, write_and_reread])
def test_existing_file_at_output_path_is_not_overwritten(spark, tmp_path, write):
    (tmp_path / "log").write_text("mine")
    with pytest.raises(Exception, match="not a folder|PATH_ALREADY_EXISTS"):
        write(views(spark, NEW), str(tmp_path / "log"))
    assert (tmp_path / "log").read_text() == "mine"
