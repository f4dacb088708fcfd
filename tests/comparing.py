"""Comparing a query's result with what DuckDB computes from the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shortlist.schemas import TABLES

# Stored metrics are rounded to the last bit; other doubles may differ by the order of summation.
_EXACT_COLUMNS = {"metric", "metric_a", "metric_b", "stored_metric", "fresh_metric"}


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """The result of a DuckDB statement over the tables of a data folder."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sort_rows(table: pa.Table) -> list[tuple]:
    """The rows in an order that small differences between doubles do not change."""
    floating = [pa.types.is_floating(kind) for kind in table.schema.types]
    order = sorted(range(len(floating)), key=floating.__getitem__)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [repr(row[index]) for index in order])


def _values_match(name: str, actual: object, expected: object) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return actual == expected
    if math.isnan(actual) or math.isnan(expected):
        return math.isnan(actual) and math.isnan(expected)
    return math.isclose(
        actual, expected, rel_tol=0 if name in _EXACT_COLUMNS else 1e-12
    )


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert equal columns, types and rows, in any row order."""
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    for ours, theirs in zip(actual.schema, expected.schema):
        if pa.types.is_list(theirs.type):
            assert ours.type.value_type == theirs.type.value_type, ours.name
        else:
            assert ours.type == theirs.type, ours.name
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for ours, theirs in zip(_sort_rows(actual), _sort_rows(expected)):
        assert all(
            map(_values_match, actual.column_names, ours, theirs)
        ), f"{ours} != {theirs}"
