"""Text column expressions, and helpers for passing input columns through an operator."""

import json
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text_col: str) -> Column:
    """Cast ``text_col`` to string, replacing null with an empty string."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    # Both branches agree on ASCII, where ``lower`` is many times faster.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def word_count(text_col: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null text."""
    return F.regexp_count(text_or_empty(text_col), F.lit(WORD_PATTERN)).cast("long")


def document_key(id_col: str, text_col: str) -> Column:
    """Build a struct of ``id`` and a text hash to distinguish rows with duplicate or null ids."""
    text_hash = F.xxhash64(text_or_empty(text_col)).alias("text_hash")
    return F.struct(F.col(id_col).alias("id"), text_hash)


def long_array(values: list[int]) -> Column:
    """Build a constant array that is a single query plan node regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), "array<long>")


def pack_columns(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct and add ``temp_cols`` without name conflicts."""
    aliased = (value.alias(name) for name, value in temp_cols.items())
    return df.select(F.struct("*").alias("row"), *aliased)


def unpack_columns(packed: DataFrame, result_cols: dict[str, Column]) -> DataFrame:
    """Restore the input columns and add ``result_cols``, replacing columns of the same name."""
    input_cols = packed.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in input_cols}
    columns |= {name.lower(): value.alias(name) for name, value in result_cols.items()}
    return packed.select(*columns.values())


def select_one_per_key(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Select one row of ``df`` for each ``key`` in single-column ``keys_df``, in one shuffle."""
    # The window reuses the join's shuffle only if the join key needs no cast and the join is not a
    # semi join, which Spark pushes down below the projection that computes the key.
    keyed = pack_columns(df, key=key.cast(keys_df.schema.toNullable()[0].dataType))
    matched = keyed.join(keys_df.toDF("key").distinct().hint("shuffle_hash"), "key")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return unpack_columns(
        matched.withColumn("repeat", row_number).filter(F.col("repeat") == 1), {}
    )
