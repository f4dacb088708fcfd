"""Rank rows within groups without shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortlist.schemas import LIST_SIZE
from shortlist.sources.scratch import materialize

_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def ranking_order(score: str) -> list[Column]:
    """Return the sort order for all lists: descending score, then ascending product id."""
    return [F.desc(score), F.asc("product_id")]


def top_k(
    df: DataFrame,
    score: str,
    k: int = LIST_SIZE,
    group_by: Sequence[str] = ("advertiser_id",),
) -> DataFrame:
    """Return each group's top ``k`` products by ``score``, with a 1-based ``rank``.

    Spark applies the limit in each task before the shuffle, so at most ``k`` rows per group and
    task are shuffled. If ``k`` exceeds the window group limit threshold, that optimization does
    not apply, so each input partition is first reduced to its own top rows.
    """
    if k < 1:
        raise ValueError(f"a list holds at least one product, not {k}")

    def filter_top_k(candidates: DataFrame, *keys: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*keys).orderBy(*ranking_order(score))
        )
        return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)

    if k > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        with_partition_id = df.withColumn("_slice", F.spark_partition_id())
        df = filter_top_k(with_partition_id, *group_by, "_slice").drop("_slice")
    return filter_top_k(df, *group_by)


def rank_all(
    df: DataFrame, score: str, group_by: Sequence[str] = ("advertiser_id",)
) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group, for groups of any size.

    Range partitioning splits the groups across sorted partitions. A row's rank is its position
    among the group's rows in its partition plus the group's row count in earlier partitions, so
    the only window runs over one row per group and partition. The sort is materialized because
    range boundaries are sampled and would differ on recomputation.
    """
    order = [*group_by, *ranking_order(score)]
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = materialize(
        sorted_df.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        ),
        "ranks",
    )
    running_count = F.sum("_size").over(Window.partitionBy(*group_by).orderBy("_slice"))
    offsets = (
        indexed.groupBy(*group_by, "_slice")
        .agg(F.count("*").alias("_size"), F.min("_position").alias("_start"))
        .select(
            *group_by,
            "_slice",
            (running_count - F.col("_size") - F.col("_start")).alias("_offset"),
        )
    )
    rank = (F.col("_position") + F.col("_offset") + 1).cast("int")
    return indexed.join(offsets, [*group_by, "_slice"]).select(
        *df.columns, rank.alias("rank")
    )
