"""Parse raw CSV log deliveries from a DataFrame with one row per file.

Columns are resolved from each file's own header. A file is rejected entirely if its header lacks
a required column; otherwise only lines with malformed quoting or too many fields are rejected.
Missing fields and invalid dates are parsed as nulls. Files from unknown datasets are ignored.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.functions.csv_fields import drop_bom, split_fields, split_lines, unquote
from shortlist.functions.dates import parse_iso_date
from shortlist.functions.text import all_non_empty
from shortlist.operators.activity import AD_MEASURES
from shortlist.operators.joins import skew_safe_join
from shortlist.operators.parsing import with_columns_evaluated_once
from shortlist.schemas import ADS_VIEWS, LOGS, PRODUCT_KEY
from shortlist.session import core_count, estimate_size_bytes
from shortlist.sources.scratch import materialize

BAD_HEADER = "bad_header"
BAD_QUOTING = "bad_quoting"
TOO_MANY_FIELDS = "too_many_fields"

FILE_COLUMNS = ["file_key", "dataset", "landed_at"]
LINE_LOCATION_COLUMNS = ["file_key", "line_no", "dataset"]
# The ad log's columns are a superset of the site log's.
RECORD_COLUMNS = ADS_VIEWS.names

# The lines of a large file are repartitioned so they can be parsed in parallel. Between these
# two thresholds, a file is large if it exceeds the total input size divided by the core count.
_SMALL_FILE_BYTES = 256 * 2**10
LARGE_FILE_BYTES = 8 * 2**20


def _split_files(files: DataFrame) -> DataFrame:
    """Add each file's ``lines``, header columns (``names``) and required columns (``needed``)."""
    required_columns = F.coalesce(
        *(
            F.when(F.col("dataset") == name, F.lit(schema.names))
            for name, schema in LOGS.items()
        )
    )
    header = F.col("header")
    header_columns = F.when(header != "", F.transform(split_fields(header), unquote))
    non_empty_line_count = F.size(F.array_remove("lines", ""))
    return (
        files.filter(F.col("dataset").isin(*LOGS))
        .withColumns({"needed": required_columns, "lines": split_lines(F.col("body"))})
        .withColumn("header", drop_bom(F.col("lines")[0]))
        .withColumn("names", F.coalesce(header_columns, F.array()))
        .withColumns(
            {
                "missing_columns": F.size(F.array_except("needed", "names")),
                "data_lines": non_empty_line_count
                - (F.col("lines")[0] != "").cast("long"),
            }
        )
    )


def _is_large(files: DataFrame) -> Column:
    bytes_per_core = estimate_size_bytes(files) // core_count(files.sparkSession)
    return F.octet_length("body") > min(
        max(bytes_per_core, _SMALL_FILE_BYTES), LARGE_FILE_BYTES
    )


def _explode_lines(files: DataFrame, header_only: Column) -> DataFrame:
    """Explode into headers and non-empty lines, with the ``positions`` of ``RECORD_COLUMNS``."""
    is_accepted = F.col("missing_columns") == 0
    positions = [
        F.when(
            F.array_contains("needed", name),
            F.array_position("names", name).cast("int") - 1,
        )
        for name in RECORD_COLUMNS
    ]
    lines_to_parse = F.when(is_accepted & ~header_only, F.col("lines")).otherwise(
        F.array("header")
    )
    resolved_files = _split_files(files).select(
        *FILE_COLUMNS,
        "data_lines",
        is_accepted.alias("accepted"),
        F.size("names").alias("width"),
        F.array(*positions).alias("positions"),
        header_only.alias("deferred"),
        lines_to_parse.alias("lines"),
    )
    # Every file has at least one line. With a non-outer posexplode, Spark would split the body
    # a second time just to check that the array is not empty.
    return (
        resolved_files.select(
            "*", F.posexplode_outer("lines").alias("offset", "line_text")
        )
        .drop("lines")
        .filter((F.col("offset") == 0) | (F.col("line_text") != ""))
    )


def read_lines(files: DataFrame) -> DataFrame:
    """Return one row per file header and per non-empty line of an accepted file.

    Each row has a 1-based ``line_no``, the typed ``RECORD_COLUMNS``, and its file's
    ``FILE_COLUMNS`` and ``data_lines`` count. Rejected rows also have a ``reason`` and the
    original ``line_text``.
    """
    return read_inline_lines(files).unionByName(read_deferred_lines(files))


def read_inline_lines(files: DataFrame) -> DataFrame:
    """Return the rows of :func:`read_lines` that need no shuffle.

    For large files, only the header is returned, flagged as ``deferred``.
    """
    return _parse_lines(_explode_lines(files, _is_large(files)))


def read_deferred_lines(files: DataFrame) -> DataFrame:
    """Repartition and parse the data lines of large files, the rest of :func:`read_lines`."""
    lines = _explode_lines(files.filter(_is_large(files)), F.lit(False))
    return _parse_lines(
        lines.filter(F.col("offset") > 0).repartition("file_key", "offset")
    )


def _summarize_lines(
    files: DataFrame, summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Summarize the inline and deferred lines separately and union the materialized results.

    ``summarize`` must preserve the ``deferred`` column and a row where it is true. This lets the
    second scan of the file bodies be skipped when there are no large files.
    """
    summary = materialize(summarize(read_inline_lines(files)), "delivered-lines")
    if summary.filter("deferred").isEmpty():
        return summary
    return summary.unionByName(
        materialize(summarize(read_deferred_lines(files)), "delivered-lines")
    )


def _parse_lines(raw_lines: DataFrame) -> DataFrame:
    tokenized = raw_lines.withColumn("fields", split_fields(F.col("line_text")))
    lines = with_columns_evaluated_once(tokenized, "fields")
    reason = (
        F.when(F.col("offset") == 0, F.when(~F.col("accepted"), BAD_HEADER))
        .when(F.col("fields").isNull(), BAD_QUOTING)
        .when(F.size("fields") > F.col("width"), TOO_MANY_FIELDS)
    )
    values = {
        name: F.nullif(unquote(F.get("fields", F.col("positions")[index])), F.lit(""))
        for index, name in enumerate(RECORD_COLUMNS)
    }
    return lines.select(
        *FILE_COLUMNS,
        "data_lines",
        "deferred",
        (F.col("offset") + 1).alias("line_no"),
        F.when(reason.isNotNull(), F.col("line_text")).alias("line_text"),
        reason.alias("reason"),
        *(value.alias(name) for name, value in values.items()),
    ).withColumn("date", parse_iso_date(F.col("date")))


def _is_record() -> Column:
    return (F.col("line_no") > 1) & F.col("reason").isNull()


def records(lines: DataFrame) -> DataFrame:
    """Return accepted records from :func:`read_lines`, including duplicates and resent files."""
    return lines.filter(_is_record()).select(
        *LINE_LOCATION_COLUMNS, "landed_at", *RECORD_COLUMNS
    )


def filter_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return rejected lines from :func:`read_lines`. A rejected file appears as its header."""
    return lines.filter(F.col("reason").isNotNull()).select(
        *LINE_LOCATION_COLUMNS, "reason", "line_text"
    )


def read_rejected_lines(files: DataFrame) -> DataFrame:
    """Read only the rejected lines of ``files``. See :func:`filter_rejected_lines`."""
    is_rejected_or_deferred = F.col("reason").isNotNull() | F.col("deferred")
    return filter_rejected_lines(
        _summarize_lines(
            files,
            lambda lines: lines.filter(is_rejected_or_deferred).drop(*RECORD_COLUMNS),
        )
    )


def file_verdicts(lines: DataFrame) -> DataFrame:
    """Return the ``accepted`` flag and ``data_lines`` count of each file in :func:`read_lines`."""
    is_accepted = F.col("reason").isNull().alias("accepted")
    return lines.filter(F.col("line_no") == 1).select(
        *FILE_COLUMNS, is_accepted, "data_lines"
    )


def _count_records(files: DataFrame, *by: Column | str) -> DataFrame:
    """Count records per group. A group may have two partial counts, which must be summed."""

    def count_by_group(lines: DataFrame) -> DataFrame:
        return lines.groupBy(*by, "deferred").agg(
            F.count_if(_is_record()).alias("count")
        )

    return (
        _summarize_lines(files, count_by_group)
        .filter(F.col("count") > 0)
        .drop("deferred")
    )


def count_views_by_landing_date(files: DataFrame) -> DataFrame:
    """Count site log events per product, using the file's landing date as ``date``."""
    views = files.filter(F.col("dataset") == "product_views")
    counts = _count_records(views, *PRODUCT_KEY, F.to_date("landed_at").alias("date"))
    valid = counts.filter(all_non_empty(*PRODUCT_KEY)).withColumnRenamed(
        "count", "view_count"
    )
    return valid.withColumns(dict.fromkeys(AD_MEASURES, F.lit(0)))


def compute_delivery_delays(files: DataFrame) -> DataFrame:
    """Count records and files by dataset, landing date and delivery delay in days."""
    landing_date = F.to_date("landed_at")
    counts_per_file = _count_records(
        files,
        "dataset",
        landing_date.alias("landing_date"),
        F.datediff(landing_date, "date").alias("delay_days"),
        "file_key",
    )
    return counts_per_file.groupBy("dataset", "landing_date", "delay_days").agg(
        F.sum("count").alias("record_count"), F.count("*").alias("file_count")
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Count each file's missing columns, extra columns and data lines, and detect duplicates.

    A duplicate has the earliest identical file's key in ``copy_of``. Bodies are compared by
    SHA-256 digest, so they are read once and never shuffled.
    """
    extra_columns = F.filter("names", lambda name: ~F.array_contains("needed", name))
    file_stats = materialize(
        _split_files(files).select(
            *FILE_COLUMNS,
            "missing_columns",
            F.size(extra_columns).alias("extra_columns"),
            "data_lines",
            F.sha2("body", 256).alias("digest"),
        ),
        "file-audit",
    )
    originals = (
        file_stats.groupBy("dataset", "digest")
        .agg(
            F.min(F.struct("landed_at", "file_key")).alias("first"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .select("dataset", "digest", F.col("first.file_key").alias("original"))
    )
    return skew_safe_join(file_stats, originals, ["dataset", "digest"], "left").select(
        "file_key",
        "dataset",
        "missing_columns",
        "extra_columns",
        "data_lines",
        F.nullif("original", "file_key").alias("copy_of"),
    )
