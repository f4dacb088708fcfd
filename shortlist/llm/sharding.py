"""Split a corpus into contiguous shards of similar byte size to balance load across readers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.llm.columns import (
    long_array,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from shortlist.llm.prefix_sums import PrefixSums
from shortlist.sources.scratch import materialized


def record_bytes(text_col: str = "text") -> Column:
    """Return the text's UTF-8 byte length plus one separator byte (1 for null or empty text)."""
    return F.octet_length(text_or_empty(text_col)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    size: Column | None = None,
    order_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add each document's ``size`` and its zero-based ``shard`` and ``slot`` (index in the shard).

    Documents are sorted by ``order_by`` and their cumulative size is split into equal ranges.
    Each document is assigned to the shard containing its midpoint, so no shard's size differs
    from the mean by more than the largest document. ``size`` defaults to :func:`record_bytes`.
    Texts are not deduplicated; order by a digest and the id to make duplicates adjacent. The
    rows are shuffled once.

    Null keys sort first, ties are broken by size, and duplicate rows get distinct slots. Sizes
    that are null or below 1 count as 1. A shard may be empty if a very long text spans it or there
    are too few rows. Empty input yields empty output. Existing output columns are replaced.
    """
    if num_shards < 1:
        raise ValueError(f"a corpus takes at least one shard, not {num_shards}")
    size = F.greatest((record_bytes() if size is None else size).cast("long"), F.lit(1))
    sort_cols = [*map(F.col, order_by), size]
    sort_key = F.struct(
        *(col.alias(f"part_{index}") for index, col in enumerate(sort_cols))
    )
    packed = pack_columns(docs, key=sort_key, size=size)

    with materialized(packed.select("key", "size"), "shard-sizes") as sizes:
        prefix_sums = PrefixSums.of(sizes)
        shard = _shard_by_midpoint(num_shards, prefix_sums.total_size)
        shard_starts = dict(
            prefix_sums.place(sizes).groupBy(shard).agg(F.min("position")).collect()
        )
    start_positions = long_array(
        [shard_starts.get(index, 0) for index in range(num_shards)]
    )
    slot = F.col("position") - start_positions[shard]
    return unpack_columns(
        prefix_sums.place(packed), {"size": F.col("size"), "shard": shard, "slot": slot}
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write :func:`assign_shards` output to the new directory ``path``, partitioned by shard.

    Multiple tasks write each shard, producing multiple Parquet files. Use ``slot`` for row order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _shard_by_midpoint(num_shards: int, total_size: int) -> Column:
    # Use decimal because the byte offset times the shard count can overflow 64 bits.
    doubled_midpoint = (2 * F.col("offset") + F.col("size")).cast("decimal(20, 0)")
    return F.call_function(
        "div", doubled_midpoint * num_shards, F.lit(2 * total_size)
    ).cast("int")
