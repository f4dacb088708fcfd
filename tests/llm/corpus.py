"""Helpers for building small test corpora. All text is synthetic."""

import random
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
# Column names that operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row id key salt draw document position lines features label range slice".split()
)


def create_df(
    spark: SparkSession, rows: list[tuple], schema_ddl: str, partitions: int = 3
) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows``, using Arrow to avoid Python tasks."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).repartition(partitions)


def create_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string", partitions)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with internal or output columns, or require quoting."""
    return df.withColumns(
        dict.fromkeys([*INTERNAL_COLUMN_NAMES, *output_columns, "a.b c"], F.lit("mine"))
    )


def preserves_conflicting_columns(df: DataFrame) -> bool:
    names = [*INTERNAL_COLUMN_NAMES, "a.b c"]
    values_unchanged = all(
        row[name] == "mine" for row in df.collect() for name in names
    )
    return values_unchanged and len(set(df.columns)) == len(df.columns)


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def prose(
    rng: random.Random, num_words: int, alphabet: str = "aeioubdgklmnprst"
) -> str:
    """Generate space-separated random words from the given alphabet."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_ids = [
        row[-1] for row in df.select("*", F.spark_partition_id()).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)
