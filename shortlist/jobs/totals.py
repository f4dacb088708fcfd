"""Incremental per-product counts that let a daily run avoid rescanning old logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.functions.dates import DayLike, serving_day
from shortlist.operators.activity import (
    MEASURES,
    filter_active_log,
    filter_active,
    product_counts,
)
from shortlist.operators.models import build_model_lists
from shortlist.schemas import INT, LIST_SIZE, LONG, PRODUCT_KEY, TEXT, build_schema
from shortlist.sources.store import Store
from shortlist.sources.tables import ParquetTable

# Appended loads are compacted into one when their number exceeds this threshold.
MAX_PENDING_LOADS = 16

_TOTALS_SCHEMA = build_schema(
    advertiser_id=TEXT, product_id=TEXT, **dict.fromkeys(MEASURES, LONG), last_load=INT
)


class ProductTotals:
    """A persisted table of each product's counts and the highest load ID it appeared in.

    Each load appends only its own counts, which are aggregated on read. Inactive advertisers are
    counted too, so their full history is available if they become active.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_pending: int = MAX_PENDING_LOADS
    ) -> None:
        self.table = ParquetTable(spark, path, _TOTALS_SCHEMA)
        self._max_pending = max_pending

    def of_everyone(self) -> DataFrame:
        """Return per-product totals for all advertisers."""
        return _aggregate_counts(self.table.read())

    def read(self, advertisers: DataFrame) -> DataFrame:
        """Return per-product totals for active advertisers."""
        return _aggregate_counts(filter_active_log(self.table.read(), advertisers))

    def merged_loads(self) -> list[int]:
        """Return the IDs of the loads merged so far, in merge order."""
        return self.table.version().notes.get("loads", [])

    def merge(self, load_id: int, ads: DataFrame, views: DataFrame) -> bool:
        """Merge one load's counts unless already merged, and return whether the load was new.

        The load ID is committed atomically with its counts, so a job interrupted
        at any point is safe to rerun.
        """
        merged_ids = self.merged_loads()
        if load_id in merged_ids:
            return False
        counts = product_counts(ads=ads).unionByName(product_counts(views=views))
        self.table.append(
            counts.withColumn("last_load", F.lit(load_id)),
            {"loads": [*merged_ids, load_id]},
        )
        self.table.compact(_aggregate_counts, self._max_pending)
        self.table.purge()
        return True


def _aggregate_counts(counts: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in MEASURES]
    return counts.groupBy(PRODUCT_KEY).agg(*sums, F.max("last_load").alias("last_load"))


def run_from_totals(
    logical_date: DayLike,
    totals: ProductTotals,
    advertisers: DataFrame,
    store: Store,
    k: int = LIST_SIZE,
) -> None:
    """Upsert the same lists as a daily run over all merged loads, without reading any logs."""
    counts = totals.of_everyone()
    lists = filter_active(build_model_lists(counts, counts, k), advertisers)
    store.upsert_lists(lists, [serving_day(logical_date)])
