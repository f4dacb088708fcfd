"""Repair the store by moving invalid rows to a quarantine table."""

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from shortlist.operators.joins import hint_shuffle_join
from shortlist.operators.store_reports import find_invalid_rows
from shortlist.schemas import LIST_SIZE, RECOMMENDATIONS, STORE_KEY, TEXT, build_schema
from shortlist.sources.scratch import materialized
from shortlist.sources.store import LOOKUP_SORT_COLUMNS, RecommendationStore
from shortlist.sources.tables import ParquetTable

_QUARANTINE_SCHEMA = StructType([*RECOMMENDATIONS, *build_schema(reason=TEXT)])


def open_quarantine(spark: SparkSession, path: str) -> ParquetTable:
    """Open the table of rows removed from a store, each with its ``reason``."""
    return ParquetTable(spark, path, _QUARANTINE_SCHEMA, "date", LOOKUP_SORT_COLUMNS)


def repair_store(
    store: RecommendationStore, quarantine: ParquetTable, k: int = LIST_SIZE
) -> list[date]:
    """Quarantine rows that have invalid metrics or rank outside a list's top ``k``.

    Returns the repaired dates. Only those partitions are rewritten, all in one commit.
    Rows are quarantined before they are deleted from the store. An interruption between the two
    leaves them in both tables, and a rerun completes the move without creating duplicates.
    """
    with materialized(find_invalid_rows(store.read(), k), "unfit-rows") as invalid_df:
        days = sorted(day for (day,) in invalid_df.select("date").distinct().collect())
        if days:
            quarantine.rewrite(
                lambda existing: existing.unionByName(invalid_df).distinct(), days
            )
            store.table.rewrite(
                lambda df: df.join(hint_shuffle_join(invalid_df), STORE_KEY, "anti"),
                days,
            )
    return days
