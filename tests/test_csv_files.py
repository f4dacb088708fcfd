"""CSV output round-trips, and CSV input columns are resolved by header name."""

from datetime import date
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shortlist.jobs.exports import export_log
from shortlist.schemas import PRODUCT_VIEWS
from shortlist.sources.csv_files import read_csv, read_written_csv, write_csv
from shortlist.sources.inputs import Inputs
from shortlist.sources.outputs import Output
from tests.building import make_row_counts, dec, create_df, collect_row_counts, settings

texts = (
    st.none()
    | st.text(' \t\r\n",\\#\x00\ufeffa0\U0001d4c5')
    | st.sampled_from(["NA", "null"])
)
days = st.none() | st.dates()


def list_exported_files(spark, output_dir):
    return sorted(Path(Output(spark, str(output_dir)).current()).glob("*.csv"))


@given(st.lists(st.tuples(texts, texts, days), min_size=40))
def test_values_round_trip(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("csv"))
    write_csv(create_df(spark, "product_views", rows), path)
    expected = make_row_counts(*(tuple(value or None for value in row) for row in rows))
    assert collect_row_counts(read_written_csv(spark, path, PRODUCT_VIEWS)) == expected
    assert (
        collect_row_counts(read_csv(spark, path, PRODUCT_VIEWS, multiline=True))
        == expected
    )

    single_line_rows = [
        row for row in expected.elements() if not {*"\r\n"} & {*f"{row[0]}{row[1]}"}
    ]
    write_csv(create_df(spark, "product_views", single_line_rows), path)
    assert collect_row_counts(read_csv(spark, path, PRODUCT_VIEWS)) == make_row_counts(
        *single_line_rows
    )


def test_extreme_values_and_row_matching_header_round_trip(spark, tmp_path):
    rows = [
        ("advertiser_id", "product_id", date.min),
        ("x" * 300_000, "0071", date(1582, 10, 10)),
        (None, None, None),
    ]
    write_csv(create_df(spark, "product_views", rows), str(tmp_path))
    assert collect_row_counts(
        read_written_csv(spark, str(tmp_path), PRODUCT_VIEWS)
    ) == make_row_counts(*rows)


def test_write_overwrites_existing_output(spark, tmp_path):
    write_csv(
        create_df(spark, "product_views", [("A", "old", None)] * 9), str(tmp_path), 1
    )
    write_csv(create_df(spark, "product_views", []), str(tmp_path))
    assert read_written_csv(spark, str(tmp_path), PRODUCT_VIEWS).isEmpty()


@pytest.mark.parametrize("multiline", [True, False])
def test_external_file_columns_are_resolved_by_name(spark, tmp_path, multiline):
    header = "\ufeffdate,x,product_id,advertiser_id"
    lines = [header, '2024-12-01,,"x""y,z",001234', "soon,,12e3,NA"]
    (tmp_path / "views.csv").write_bytes("\r\n".join(lines).encode())
    views_df = read_csv(
        spark, str(tmp_path / "views.csv"), PRODUCT_VIEWS, multiline=multiline
    )
    assert collect_row_counts(views_df) == make_row_counts(
        ("001234", 'x"y,z', dec(1)), ("NA", "12e3", None)
    )


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize(
    "damage",
    [
        'A,"p,2024-12-01',
        'A,p,"2024-12-01',
        'A,"p,\nB,"q,',
        "A,p,q,2024-12-01",
        'A,"p"q,',
    ],
)
def test_malformed_line_fails_read_even_when_all_columns_are_pruned(
    spark, tmp_path, damage, multiline
):
    # The malformed lines are synthetic test data.
    lines = [
        "advertiser_id,product_id,date",
        "A,p,",
        damage,
        *["A,p,2024-12-01"] * 1000,
    ]
    (tmp_path / "views.csv").write_text("\n".join(lines))
    with pytest.raises(
        Exception, match="broken quoting|Unescaped quote|FAILED_READ_FILE"
    ):
        read_csv(
            spark, str(tmp_path / "views.csv"), PRODUCT_VIEWS, multiline=multiline
        ).count()


@pytest.mark.parametrize("multiline", [False, True])
def test_short_lines_and_repeated_header_are_read_as_records(
    spark, tmp_path, multiline
):
    header = '"advertiser_id",product_id,date'
    (tmp_path / "views.csv").write_text(f"{header}\nA\n\n B ,p\n{header}\n")
    views_df = read_csv(
        spark, str(tmp_path / "views.csv"), PRODUCT_VIEWS, multiline=multiline
    )
    expected = [
        ("A", None, None),
        (" B ", "p", None),
        ("advertiser_id", "product_id", None),
    ]
    assert collect_row_counts(views_df) == make_row_counts(*expected)


def test_large_file_is_split_across_partitions_by_default(spark, tmp_path):
    lines = [
        "advertiser_id,product_id,date",
        *[f'A,"p,{"x" * 100}",2024-12-01'] * 150_000,
    ]
    (tmp_path / "product_views.csv").write_text("\n".join(lines))
    views_df = Inputs(spark, str(tmp_path)).views
    rows_per_partition = dict(
        views_df.groupBy(F.spark_partition_id()).count().collect()
    )
    assert len(rows_per_partition) > 3 and sum(rows_per_partition.values()) == 150_000


def test_missing_column_raises_error(spark, tmp_path):
    (tmp_path / "product_views.csv").write_text("advertiser_id,sku,date\n")
    with pytest.raises(ValueError, match="product_id"):
        Inputs(spark, str(tmp_path), "csv").table("product_views")


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("advertiser_id,product_id,date\nA,p,\n")
    (tmp_path / "2.csv").write_text("product_id,advertiser_id,date\np,A,\n")
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), PRODUCT_VIEWS).collect()


def test_export_sorts_by_date_and_splits_skewed_date_across_files(spark, tmp_path):
    rows = [("A", "p", dec(n % 28 + 1) if n % 9 else None) for n in range(2000)]
    rows += [("A", "p", dec(14))] * 6000
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        exported_df = export_log(create_df(spark, "product_views", rows), str(tmp_path))
    assert collect_row_counts(exported_df) == make_row_counts(*rows)

    file_lines = [
        path.read_text().splitlines() for path in list_exported_files(spark, tmp_path)
    ]
    assert {lines[0] for lines in file_lines} == {"advertiser_id,product_id,date"}
    written_dates = [
        line.split(",")[2] or "undated" for lines in file_lines for line in lines[1:]
    ]
    assert written_dates == sorted(written_dates)
    assert max(map(len, file_lines)) < len(rows) / 3


def test_export_preserves_date_order_beyond_1000_files(spark, tmp_path):
    rows = [("A", "p", date.fromordinal(730_000 - n)) for n in range(1100)]
    export_log(create_df(spark, "product_views", rows), str(tmp_path), rows_per_file=1)
    file_lines = [
        path.read_text().splitlines()[1:]
        for path in list_exported_files(spark, tmp_path)
    ]
    assert len(file_lines) > 1000
    assert [line for lines in file_lines for line in lines] == [
        f"A,p,{row[2]}" for row in rows[::-1]
    ]
