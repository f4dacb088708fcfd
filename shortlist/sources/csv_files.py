"""Read and write UTF-8 CSV with a header so that values round-trip unchanged.

The one exception is inherent to CSV: empty strings and nulls are both written as an empty field,
which is read as null.
"""

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from shortlist.functions.csv_fields import split_fields, unquote
from shortlist.functions.dates import parse_iso_date
from shortlist.operators.parsing import with_columns_evaluated_once
from shortlist.sources.outputs import Output

# Files that may contain multiline values are not splittable, so their size is capped at write
# time instead.
ROWS_PER_FILE = 1_000_000

# Quotes are escaped by doubling. The default charToEscapeQuoteEscaping would drop NUL characters.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
}
_WRITE_OPTIONS = {
    **_DIALECT,
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = {**_DIALECT, "multiLine": True, "enforceSchema": False}
# With Unicode noncharacters as the separator and quote, Spark still validates each file's header
# and splits large files, but returns each line as a single field.
_WHOLE_LINE_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "sep": "\uffff\ufdd0",
    "quote": "\ufdd1",
}
_CORRUPT_RECORD_COLUMN = "_misfit_record"


def write_csv(
    rows: DataFrame,
    path: str,
    rows_per_file: int = ROWS_PER_FILE,
    *,
    replace: bool = True,
) -> None:
    """Write ``rows`` as a directory of CSV files, each with a header.

    Each file holds at most ``rows_per_file`` rows; 0 means no limit.
    The files form a new version of the :class:`Output` at ``path``, which this module's readers
    resolve. If ``replace`` is false, they are written directly to ``path``, which must not exist.
    """
    writer = rows.write.options(**_WRITE_OPTIONS, maxRecordsPerFile=rows_per_file)
    if replace:
        Output(rows.sparkSession, path).replace(writer.csv)
    else:
        writer.csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`, failing on a header mismatch or malformed value."""
    reader = spark.read.options(**_READ_OPTIONS, lineSep="\n", mode="FAILFAST")
    return reader.schema(schema).csv(Output(spark, path).current())


def read_csv(
    spark: SparkSession, path: str, schema: StructType, *, multiline: bool = False
) -> DataFrame:
    """Read externally produced CSV, matching schema columns by header name.

    Extra columns are ignored and types are not inferred, so IDs such as ``0071`` or ``NA`` are
    preserved. Values that are missing or cannot be cast become null. Malformed quoting or an extra
    field fails the read, since it would lose or shift values. All files must have the same header;
    ``shortlist.operators.deliveries`` reads arbitrary files and quarantines malformed lines.

    Large files are split across tasks. Set ``multiline`` if quoted values contain line breaks; each
    file is then read by a single task.
    """
    data_path = Output(spark, path).current()
    names, records_df = (
        _read_multiline_records if multiline else _read_single_line_records
    )(spark, data_path)
    missing_columns = [name for name in schema.names if name not in names]
    if missing_columns:
        raise ValueError(
            f"{path} lacks the columns {missing_columns}; its header has {names}"
        )
    values = (F.get("values", names.index(field.name)) for field in schema)
    return records_df.select(*map(_cast_field, values, schema))


def has_unclosed_quotes(spark: SparkSession, path: str) -> bool:
    """Return whether a line ends inside quotes, i.e. the CSV is malformed or needs ``multiline``."""
    return (
        not spark.read.text(Output(spark, path).current())
        .filter(_count_quotes() % 2 == 1)
        .isEmpty()
    )


def _read_single_line_records(
    spark: SparkSession, path: str
) -> tuple[list[str], DataFrame]:
    """Return the header's column names and a DataFrame with a ``values`` array per line."""
    lines_df = spark.read.options(**_WHOLE_LINE_OPTIONS).csv(path)
    if not lines_df.columns:
        return [], lines_df
    names = next(csv.reader(lines_df.columns))
    line = F.col("line")
    values = F.when(line.contains('"'), F.transform(split_fields(line), unquote))
    parsed_df = lines_df.toDF("line").withColumn(
        "values", values.otherwise(F.split(line, ","))
    )
    return names, with_columns_evaluated_once(parsed_df, "values").filter(
        _assert_matches_header(F.col("values"), names, line)
    )


def _read_multiline_records(
    spark: SparkSession, path: str
) -> tuple[list[str], DataFrame]:
    """Return the header's column names and the ``values`` of each record, which may span lines."""
    # After an unclosed quote, Spark's parser would read the rest of the file as a single value.
    quote_counts_df = (
        spark.read.text(path)
        .groupBy("_metadata.file_path")
        .agg(F.sum(_count_quotes()).alias("n"))
    )
    if malformed_file := quote_counts_df.filter(F.col("n") % 2 == 1).first():
        raise ValueError(
            f"broken quoting in {malformed_file.file_path}: a quote is never closed"
        )

    options = {**_READ_OPTIONS, "unescapedQuoteHandling": "RAISE_ERROR"}
    header = spark.read.options(**options).csv(path).schema
    reader = spark.read.options(
        **options, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )
    columns = [f"field_{index}" for index in range(len(header))]
    records_df = reader.csv(
        path, StructType([*header]).add(_CORRUPT_RECORD_COLUMN, "string")
    ).toDF(*columns, _CORRUPT_RECORD_COLUMN)
    values = F.array(*columns)
    corrupt_record = F.btrim(_CORRUPT_RECORD_COLUMN, F.lit("\r\n"))
    fields = F.when(corrupt_record.isNull(), values).otherwise(
        split_fields(corrupt_record)
    )
    valid_df = records_df.filter(
        _assert_matches_header(fields, header.names, corrupt_record)
    )
    return header.names, valid_df.select(values.alias("values"))


def _count_quotes() -> Column:
    return F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))


def _assert_matches_header(fields: Column, names: list[str], record: Column) -> Column:
    """Build a predicate that is true if a record fits the header and fails the job otherwise."""
    message = F.format_string(
        "broken quoting or surplus fields in the CSV record %.200s", record
    )
    return F.assert_true(F.array_size(fields) <= len(names), message).isNull()


def _cast_field(text: Column, field: StructField) -> Column:
    if isinstance(field.dataType, DateType):
        return parse_iso_date(text).alias(field.name)
    return F.nullif(text, F.lit("")).try_cast(field.dataType).alias(field.name)
