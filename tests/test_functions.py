"""Tests for column expressions, using Python's arithmetic and parsers as the reference."""

import csv
import math
import random
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shortlist.functions.csv_fields import split_fields, split_lines, unquote
from shortlist.functions.dates import (
    DateSpan,
    as_day,
    parse_day,
    serving_day,
    week_start,
)
from shortlist.functions.numbers import parse_score, round_metric
from shortlist.functions.text import too_long
from tests.building import dec, create_df


def evaluate(spark, data_type, values, expression):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return df.select(expression(F.col("value"))).toArrow().column(0).to_pylist()


def test_round_metric_uses_exact_binary_value(spark):
    values = [1 / 64, 3 / 64, 1 / 320, 3 / 320, 7 / 320, 5e-06, -5e-06, math.inf, None]
    expected = [
        0.01562,
        0.04688,
        0.00313,
        0.00937,
        0.02187,
        1e-05,
        -1e-05,
        math.inf,
        None,
    ]
    assert evaluate(spark, "double", values, round_metric) == expected
    assert math.isnan(evaluate(spark, "double", [math.nan], round_metric)[0])


def test_round_metric_matches_python_for_small_fractions_and_near_ties(spark):
    randrange = random.Random(1).randrange
    ties = [(randrange(10 ** randrange(1, 18)) * 10 + 5) / 1e6 for _ in range(30_000)]
    values = [clicks / rows for rows in range(1, 400) for clicks in range(rows + 1)]
    for tie in ties:
        values += [tie, -tie, math.nextafter(tie, 0), math.nextafter(tie, 9e99)]
    assert evaluate(spark, "double", values, round_metric) == [
        round(x, 5) for x in values
    ]


@given(st.lists(st.floats(allow_nan=False), min_size=50), st.integers(0, 11))
def test_round_metric_matches_python_for_arbitrary_doubles(spark, values, decimals):
    rounded = evaluate(
        spark, "double", values, lambda value: round_metric(value, decimals)
    )
    assert rounded == [round(value, decimals) for value in values]


def test_round_metric_rejects_unsupported_precision(spark):
    with pytest.raises(ValueError):
        round_metric(F.lit(1.0), 12)


def test_parse_score_accepts_only_finite_decimals(spark):
    valid = ["+1", ".5", "5.", "4e-06", " 0.25 ", "-1.5E+2", "1e-999", "0" * 5000 + "7"]
    invalid = [None, "", "NaN", "inf", "0,25", "3d", "1e999", "0x1p3"]
    invalid += ["1\n", "\t1", ".", "e5", "\u0663"]
    assert evaluate(spark, "string", valid, parse_score) == [
        float(text) for text in valid
    ]
    assert evaluate(spark, "string", invalid, parse_score) == [None] * len(invalid)


def test_parse_day_accepts_only_valid_dates_without_timezone_conversion(spark):
    valid = [
        "2024-12-18",
        " 12/18/2024 ",
        "2024-12-18 00:00:00",
        "2024-12-18T23:30:00-03:00",
    ]
    invalid = [
        None,
        "",
        "2023-02-29",
        "18/12/2024",
        "2024-1-2",
        "0000-01-01",
        "2024-12-18\n",
        "2024",
    ]
    assert evaluate(spark, "string", valid, parse_day) == [dec(18)] * len(valid)
    assert evaluate(spark, "string", invalid, parse_day) == [None] * len(invalid)


def test_length_counts_code_points(spark):
    texts = ["\U0001d4c5" * 20, "x" * 20 + " ", None]
    assert evaluate(spark, "string", texts, lambda _: too_long("value")) == [
        False,
        True,
        False,
    ]


def test_weeks_start_on_monday(spark):
    assert evaluate(spark, "date", [dec(15), dec(16), None], week_start) == [
        dec(9),
        dec(16),
        None,
    ]


def test_date_parameters_accept_timestamps():
    assert as_day("2024-12-01 23:59:00") == as_day(datetime(2024, 12, 1, 5)) == dec(1)
    assert serving_day("2024-11-30") == dec(1)


def test_date_range_bounds():
    week = DateSpan.ending(dec(7), 7)
    assert week.days() == [dec(day) for day in range(1, 8)]
    assert week.previous() == DateSpan(date(2024, 11, 24), date(2024, 11, 30))
    with pytest.raises(ValueError):
        DateSpan(dec(2), dec(1))


def fields_of(line):
    return F.transform(split_fields(line), unquote)


@given(st.lists(st.lists(st.text('a ,"\\\u00e9'), min_size=2, max_size=5), min_size=30))
def test_field_parsing_matches_csv_reader_for_valid_lines(spark, records):
    def quote_field(value):
        return (
            '"' + value.replace('"', '""') + '"' if set(value) & set('",\\') else value
        )

    lines = [",".join(map(quote_field, record)) for record in records]
    assert (
        evaluate(spark, "string", lines, fields_of)
        == records
        == list(csv.reader(lines))
    )


def test_malformed_quoting_returns_null(spark):
    lines = ['"cut', 'a"b', '"a"b', ' "a"', '"a" ', 'a,"b""', '"""']
    assert evaluate(spark, "string", lines, fields_of) == [None] * len(lines)


def test_long_lines_are_parsed_without_truncation(spark):
    lines = ['"' + 'x""' * 200_000 + '",y', '"a",' * 100_000]
    expected = [['x"' * 200_000, "y"], ["a"] * 100_000 + [""]]
    assert evaluate(spark, "string", lines, fields_of) == expected


def test_only_lf_and_crlf_are_line_terminators(spark):
    bodies = ["a\r\nb\nc\rd\r\r\ne\r", ""]
    assert evaluate(spark, "string", bodies, split_lines) == [
        ["a", "b", "c\rd\r", "e\r"],
        [""],
    ]
