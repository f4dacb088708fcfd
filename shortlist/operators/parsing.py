"""Helpers to parallelize expensive parsing and avoid repeated evaluation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.session import core_count


def with_columns_evaluated_once(df: DataFrame, *columns: str) -> DataFrame:
    """Ensure ``columns`` are evaluated once per row, regardless of downstream use.

    Predicate pushdown copies column expressions into filters, so a parser would run again for
    every reference. A generator acts as a barrier to this pushdown.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, F.inline(F.array(F.struct(*columns)))).select(
        df.columns
    )


def repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a unique ``key`` if the scan would leave most cores idle.

    This happens when reading a few non-splittable files. Other inputs are not shuffled.
    """
    num_cores = core_count(df.sparkSession)
    return (
        df.repartition(num_cores, key)
        if 2 * df.rdd.getNumPartitions() < num_cores
        else df
    )
