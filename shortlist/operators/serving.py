"""Queries for the serving endpoints. ``store`` is any DataFrame of stored recommendations."""

import json
import re
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.functions.dates import DayLike, history_start, date_or_today
from shortlist.functions.numbers import is_finite
from shortlist.functions.text import all_non_empty
from shortlist.operators.joins import hint_shuffle_join
from shortlist.schemas import HISTORY_DAYS, LIST_KEY, PRODUCT_KEY
from shortlist.sources.scratch import materialize

# HTTP status codes of the endpoints, and the error message for an empty history.
FOUND = 200
NOT_FOUND = 404
NO_HISTORY = f"No history found for the advertiser in the last {HISTORY_DAYS} days."

_PRODUCT_DAY = [*PRODUCT_KEY, "date"]
_KEEP_NULLS_JSON_OPTIONS = {"ignoreNullFields": "false"}

_SQL_WHITESPACE_OR_COMMENT = r"(?>\s|--[^\r\n]*|/\*.*?\*/)"
_SQL_QUOTED = r"""\b[rR]'[^']*'|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_SQL_STATEMENT = re.compile(
    rf"""{_SQL_WHITESPACE_OR_COMMENT}*
    (?P<wish> EXPLAIN (?:\s+ (?:EXTENDED|FORMATTED|CODEGEN|COST))? \b
            | SHOW \b
            | (?P<describe> DESC(?:RIBE)?) (?:\s+ (?:QUERY|TABLE|EXTENDED|FORMATTED))* \b)?
    (?P<body> {_SQL_WHITESPACE_OR_COMMENT}* (?P<table> [\w`.]+ {_SQL_WHITESPACE_OR_COMMENT}* (?![^;]))?
              (?:{_SQL_QUOTED}|{_SQL_WHITESPACE_OR_COMMENT}|[^;])*+)
    (?:;|{_SQL_WHITESPACE_OR_COMMENT})*""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_STORE_COLUMNS = re.compile(
    r"^\s*COLUMNS\s+(?:IN|FROM)\s+`?recommendations\b`?", re.IGNORECASE
)


class NotFoundError(LookupError):
    """Raised when a valid request matches no rows in the store."""


def found(df: DataFrame, error_message: str) -> DataFrame:
    """Return ``df``, or raise ``NotFoundError`` with ``error_message`` if it is empty."""
    if df.isEmpty():
        raise NotFoundError(error_message)
    return df


def lookup(
    store: DataFrame, advertiser_id: str, model: str, today: DayLike | None = None
) -> DataFrame:
    """Return today's list for an advertiser and model, with no fallback to earlier dates."""
    return store.filter(
        (F.col("advertiser_id") == advertiser_id)
        & (F.col("model") == model)
        & (F.col("date") == date_or_today(today))
    ).select("product_id", "metric", "date")


def filter_history_window(
    store: DataFrame, today: DayLike | None = None, days: int = HISTORY_DAYS
) -> DataFrame:
    """Keep rows from ``days`` days before today onward, including future dates."""
    return store.filter(F.col("date") >= history_start(date_or_today(today), days))


def sort_newest_first(df: DataFrame) -> DataFrame:
    """Sort stored rows by descending date, then by list, with the highest metric first."""
    return df.orderBy(
        F.desc("date"), "advertiser_id", "model", F.desc("metric"), "product_id"
    )


def get_history(
    store: DataFrame,
    advertiser_id: str,
    today: DayLike | None = None,
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Return an advertiser's rows for all models from ``days`` days ago onward, newest first."""
    recent = filter_history_window(store, today, days).filter(
        F.col("advertiser_id") == advertiser_id
    )
    return sort_newest_first(recent).select("product_id", "metric", "date", "model")


def get_stored_dates(store: DataFrame) -> DataFrame:
    """Return the distinct dates in the store."""
    return store.select("date").distinct()


def get_list_keys(store: DataFrame) -> DataFrame:
    """Return the distinct list keys (advertiser, model and date)."""
    return store.select(LIST_KEY).distinct()


def collect_list_dates(store: DataFrame, group_cols: list[str]) -> DataFrame:
    """Collect the list dates per ``group_cols`` into the ascending array ``stored_dates``.

    Each array has at most one entry per day. The result is much smaller than the store, and is
    materialized so that joins are planned with accurate size statistics.
    """
    distinct_dates = store.select(*group_cols, "date").distinct()
    dates_by_group = distinct_dates.groupBy(group_cols).agg(
        F.sort_array(F.collect_list("date")).alias("stored_dates")
    )
    return materialize(dates_by_group, "calendars")


def collect_list_items(store: DataFrame, item: Column) -> DataFrame:
    """Collect the ``item`` values of each list into the ascending array ``items``.

    Each array holds one lookup response, so it is bounded by list size, not traffic volume.
    """
    return store.groupBy(LIST_KEY).agg(
        F.sort_array(F.collect_list(item)).alias("items")
    )


def count_advertisers(store: DataFrame) -> DataFrame:
    """Return a single row with the exact count of distinct advertisers in the store."""
    return store.agg(F.count_distinct("advertiser_id").alias("advertiser_count"))


def match_pairs(store: DataFrame) -> DataFrame:
    """Return ordered pairs of different models listing the same product per advertiser and day.

    The store key allows one row per model for each join key, so the self-join has bounded
    fan-out and no hot key. Both sides reuse the same scan and shuffle.
    """
    left, right = (
        store.withColumnsRenamed(
            {"model": f"model_{suffix}", "metric": f"metric_{suffix}"}
        )
        for suffix in "ab"
    )
    pairs = left.join(hint_shuffle_join(right), _PRODUCT_DAY).filter(
        F.col("model_a") != F.col("model_b")
    )
    return pairs.select(*_PRODUCT_DAY, "model_a", "model_b", "metric_a", "metric_b")


def _count_matches_per_advertiser(store: DataFrame) -> DataFrame:
    """Count matches per advertiser, including zeros. A product in n models has n(n - 1) pairs."""
    model_count = F.col("count")
    products = store.groupBy(_PRODUCT_DAY).count()
    return products.groupBy("advertiser_id").agg(
        F.sum(model_count * (model_count - 1)).alias("match_count")
    )


def count_matches(store: DataFrame) -> DataFrame:
    """Count :func:`match_pairs` per advertiser without the self-join, omitting zero counts."""
    return _count_matches_per_advertiser(store).filter(F.col("match_count") > 0)


def sort_by_match_count(counts: DataFrame) -> DataFrame:
    """Sort advertisers by descending ``match_count``, breaking ties by id."""
    return counts.orderBy(F.desc("match_count"), "advertiser_id")


def stats(store: DataFrame) -> DataFrame:
    """Return :func:`count_matches`, highest first, with the total ``advertiser_count`` on each row.

    If there are no matches, return one row with only ``advertiser_count`` set. All branches
    reuse the same aggregation, so the store is scanned once.
    """
    match_counts = _count_matches_per_advertiser(store)
    total_matches = F.nullif(F.sum("match_count"), F.lit(0)).alias("match_count")
    fallback_row = match_counts.agg(total_matches).filter(F.col("match_count").isNull())
    result = count_matches(store).unionByName(fallback_row, allowMissingColumns=True)
    advertiser_count = match_counts.agg(F.count("match_count")).scalar()
    return sort_by_match_count(result).withColumn("advertiser_count", advertiser_count)


def run_sql(
    store: DataFrame, query: str, args: dict[str, Any] | list | None = None
) -> DataFrame:
    """Run a read-only Spark SQL query with the store exposed as ``recommendations``.

    ``args`` binds ``:name`` or ``?`` markers. The query may have trailing semicolons and comments,
    and an ``EXPLAIN`` or ``DESCRIBE`` prefix. It is wrapped in a ``WITH`` statement, so it leaves
    no temporary view behind, and DDL and DML statements fail to parse. ``SHOW`` lists the
    store's columns or the contents of the session catalog.
    """
    command, body = "", query
    if parsed := _SQL_STATEMENT.fullmatch(query):
        command = "DESCRIBE QUERY" if parsed["describe"] else parsed["wish"] or ""
        body = (
            f"TABLE {parsed['table']}"
            if parsed["describe"] and parsed["table"]
            else parsed["body"]
        )
    body = body.replace("{", "{{").replace("}", "}}")
    if command.upper() == "SHOW":
        statement = "SHOW " + _STORE_COLUMNS.sub("COLUMNS IN {store}", body)
    else:
        statement = (
            f"{command} WITH recommendations AS (SELECT * FROM {{store}}) ({body}\n)"
        )
    return store.sparkSession.sql(statement, args, store=store)


def _to_response_struct(*extra_cols: str) -> Column:
    """Build a row's response struct. Non-finite metrics are invalid JSON, so they become null."""
    metric = F.when(is_finite(F.col("metric")), F.col("metric")).alias("metric")
    return F.struct("product_id", metric, "date", *extra_cols)


def build_response_documents(store: DataFrame) -> DataFrame:
    """Serialize each list as a JSON lookup response. Non-finite metrics become null."""
    lists = collect_list_items(store, _to_response_struct()).withColumnRenamed(
        "items", "recommendations"
    )
    return lists.select(
        *LIST_KEY,
        F.size("recommendations").cast("long").alias("product_count"),
        F.to_json(F.struct("recommendations"), _KEEP_NULLS_JSON_OPTIONS).alias(
            "document"
        ),
    )


def build_history_documents(
    store: DataFrame, advertisers: DataFrame, today: DayLike | None = None
) -> DataFrame:
    """Build the history ``status`` and JSON body for every id in ``store`` or ``advertisers``.

    Document size depends on the number of days and the list size, not on traffic volume. Only
    advertiser ids are read for dates before the history window.
    """
    entry = F.struct(
        (-F.unix_date("date")).alias("age"), _to_response_struct("model").alias("row")
    )
    histories = (
        filter_history_window(store, today)
        .groupBy("advertiser_id")
        .agg(F.sort_array(F.collect_list(entry))["row"].alias("history"))
    )
    ids = store.select("advertiser_id").union(advertisers.select("advertiser_id"))
    distinct_ids = ids.filter(all_non_empty("advertiser_id")).distinct()
    is_empty = F.col("history").isNull()
    return distinct_ids.join(
        hint_shuffle_join(histories), "advertiser_id", "left"
    ).select(
        "advertiser_id",
        F.when(is_empty, NOT_FOUND).otherwise(FOUND).alias("status"),
        F.when(is_empty, 0)
        .otherwise(F.size("history"))
        .cast("long")
        .alias("row_count"),
        F.when(is_empty, json.dumps({"detail": NO_HISTORY}))
        .otherwise(F.to_json(F.struct("history"), _KEEP_NULLS_JSON_OPTIONS))
        .alias("document"),
    )
