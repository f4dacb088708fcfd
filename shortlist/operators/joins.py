"""Join helpers with broadcast size checks and salting for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.session import broadcast_limit, estimate_size_bytes, shuffle_partitions
from shortlist.sources.scratch import materialize

# Hash table overhead per row and per field.
_ROW_BYTES = 40
_FIELD_BYTES = 8
# A key is hot if it has more than an eighth of the average row count per task. This keeps the
# number of hot keys below eight per task, regardless of data size.
_SALT_BUCKETS_PER_TASK = 8
MIN_ROWS_PER_SALT_BUCKET = 1000
SALT_COLUMN = "_key_slice"
# Salt buckets distribute less evenly than single rows, so stages partitioned by them get more tasks.
_TASKS_PER_PARTITION = 2

_ROW_PRESERVING_JOINS = ("inner", "left", "left_semi", "left_anti")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the decoded size of ``df`` is within the session's broadcast limit.

    The optimizer only knows the compressed file size, which can be 100 times smaller, so its
    estimate can only rule out a broadcast. Inputs that look small are measured, which is cheap.
    """
    limit = broadcast_limit(df.sparkSession)
    if estimate_size_bytes(df) > limit:
        return False
    row_bytes = sum(map(_estimate_field_bytes, df.columns), F.lit(_ROW_BYTES))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def _estimate_field_bytes(name: str) -> Column:
    return (
        F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0)) + _FIELD_BYTES
    )


def _choose_shuffle_strategy(df: DataFrame) -> str:
    """Choose a shuffle hash join for small partitions, otherwise sort-merge, which can spill."""
    spark = df.sparkSession
    fits_memory = (
        estimate_size_bytes(df) / shuffle_partitions(spark)
        <= broadcast_limit(spark) / 4
    )
    return "shuffle_hash" if fits_memory else "merge"


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a shuffle join hint so that ``df`` is never broadcast.

    Use this for a join side that grows with the data and has few rows per key.
    """
    return df.hint(_choose_shuffle_strategy(df))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast the smaller side of a join if it fits. The other side is never broadcast."""
    return F.broadcast(df) if fits_broadcast(df) else hint_shuffle_join(df)


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str = "inner",
    *,
    costly: bool = False,
    min_slice_rows: int = MIN_ROWS_PER_SALT_BUCKET,
    slice_by: Sequence[str] = (),
) -> DataFrame:
    """Return ``left.join(right, keys, how)``, handling skewed keys in ``left``.

    ``right`` is broadcast if it fits. Otherwise hot keys are salted, and only their rows in
    ``right`` are replicated, once per salt bucket. AQE skew join handling is not enough here:
    Spark skips it whenever a downstream step can reuse the join's partitioning.

    Finding the hot keys takes a pass over ``left``; set ``costly`` to materialize it first if it
    is expensive to compute. If ``right`` may also have many rows per key, use :func:`fan_out_join`.

    With ``slice_by``, a key's rows with equal values in those columns share a salt bucket. The
    result is then partitioned by ``keys`` and the added ``SALT_COLUMN``, even after a broadcast
    join, so downstream steps that group by both need no additional shuffle.
    """
    if how not in _ROW_PRESERVING_JOINS:
        raise ValueError(f"a {how} join would return the repeated rows")
    is_broadcast = fits_broadcast(right)
    if is_broadcast:
        left = left.join(F.broadcast(right), keys, how)
        if not slice_by:
            return left

    if costly:
        left = materialize(left, "join-input")
    hot_keys = F.broadcast(find_hot_keys(left, keys, min_slice_rows))
    is_hot = F.xxhash64(*keys) == F.col("_key_hash")
    num_buckets = F.coalesce("_slices", F.lit(1))
    # The partition id spreads duplicate rows across buckets. Unlike a random salt, it is stable
    # across task retries.
    row_hash = F.xxhash64(*(slice_by or [F.spark_partition_id(), *left.columns]))
    salted = left.join(hot_keys, is_hot, "left").select(
        *left.columns, F.pmod(row_hash, num_buckets).alias(SALT_COLUMN)
    )
    if slice_by:
        num_partitions = _TASKS_PER_PARTITION * shuffle_partitions(left.sparkSession)
        salted = salted.repartition(num_partitions, *keys, SALT_COLUMN)
    if is_broadcast:
        return salted

    replicated = right.join(hot_keys, is_hot, "left").select(
        *right.columns,
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias(SALT_COLUMN),
    )
    joined = salted.join(
        replicated.hint(_choose_shuffle_strategy(right)), [*keys, SALT_COLUMN], how
    )
    return joined if slice_by else joined.drop(SALT_COLUMN)


def find_hot_keys(
    df: DataFrame, keys: list[str], min_slice_rows: int = MIN_ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Return the hash of each hot key and the number of salt buckets it needs."""
    counts = df.groupBy(F.xxhash64(*keys).alias("_key_hash")).count()
    return _compute_salt_buckets(counts, min_slice_rows)


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    min_slice_rows: int = MIN_ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Perform a salted many-to-many left join without broadcasting either side.

    Hot keys are detected by output size, the product of both sides' row counts, so a key with
    many right rows is salted even if it has only one left row. For each hot key, the larger side
    is salted and the smaller side is replicated per salt bucket. Both sides are read twice.
    """
    hot_keys = materialize(
        _find_fan_out_hot_keys(left, right, keys, min_slice_rows), "hot-keys"
    )

    def add_salt(df: DataFrame, is_salted_side: Column) -> DataFrame:
        num_buckets = F.coalesce("_slices", F.lit(1))
        salt = F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), num_buckets)
        salts = F.when(is_salted_side, F.array(salt)).otherwise(
            F.sequence(F.lit(0), num_buckets - 1)
        )
        flagged = df.join(
            F.broadcast(hot_keys), F.xxhash64(*keys) == F.col("_key_hash"), "left"
        )
        return flagged.select(
            *df.columns, "_cut_facts", F.explode(salts).alias("_slice")
        )

    salted_left = add_salt(left, ~F.col("_cut_facts"))
    salted_right = (
        add_salt(right, F.col("_cut_facts"))
        .drop("_cut_facts")
        .withColumn("_found", F.lit(True))
    )
    joined = salted_left.join(salted_right.hint("merge"), [*keys, "_slice"], "left")
    # A replicated left row always has a match, but not necessarily in every salt bucket.
    is_unmatched_replica = F.col("_found").isNull() & F.col("_cut_facts").eqNullSafe(
        True
    )
    return joined.filter(~is_unmatched_replica).drop("_slice", "_cut_facts", "_found")


def _find_fan_out_hot_keys(
    left: DataFrame, right: DataFrame, keys: list[str], min_slice_rows: int
) -> DataFrame:
    """Return each hot key's hash, its salt bucket count and whether to salt the right side."""
    left_count = F.count_if("_is_question")
    right_count = F.count_if(~F.col("_is_question"))
    tagged_keys = left.select(*keys, F.lit(True).alias("_is_question")).union(
        right.select(*keys, F.lit(False)).dropna()
    )
    output_sizes = tagged_keys.groupBy(*keys).agg(
        (left_count * F.greatest(right_count, F.lit(1))).alias("count"),
        (right_count > left_count).alias("_cut_facts"),
    )
    hashed = output_sizes.select(
        F.xxhash64(*keys).alias("_key_hash"), "count", "_cut_facts"
    )
    return _compute_salt_buckets(hashed, min_slice_rows)


def _compute_salt_buckets(counts: DataFrame, min_slice_rows: int) -> DataFrame:
    total_buckets = _SALT_BUCKETS_PER_TASK * shuffle_partitions(counts.sparkSession)
    rows_per_bucket = counts.agg(
        F.greatest(F.sum("count") / total_buckets, F.lit(min_slice_rows))
    )
    num_buckets = F.ceil(F.col("count") / rows_per_bucket.scalar())
    return (
        counts.withColumn("_slices", num_buckets)
        .filter(F.col("_slices") > 1)
        .drop("count")
    )
