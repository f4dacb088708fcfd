"""Strict CSV parsing for raw input: one record per line, with unquoted or fully quoted fields.

Spark's CSV reader silently repairs malformed quoting and applies one header to all files, so it
can neither quarantine malformed lines nor read files with different column orders.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_LEADING_BOM_PATTERN = r"\A\x{FEFF}"


def split_lines(body: Column) -> Column:
    """Split text on LF or CRLF line endings. An empty string yields one empty line."""
    return F.split(F.replace(body, F.lit("\r\n"), F.lit("\n")), "\n")


def drop_bom(text: Column) -> Column:
    """Strip a single leading byte order mark."""
    return F.regexp_replace(text, _LEADING_BOM_PATTERN, "")


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from :func:`split_fields`."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
