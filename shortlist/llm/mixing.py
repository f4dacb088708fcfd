"""Mix sources by weight, matching token targets exactly where document lengths allow.

Each source meets its target with full passes over its documents plus a sample for the remainder.
The sample is planned from the source's length histogram, which stays small for any document count:
n distinct lengths need at least n(n+1)/2 tokens. Documents of equal length are sampled by a seeded
hash.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortlist.functions.numbers import is_finite
from shortlist.llm.columns import pack_columns, unpack_columns, word_count
from shortlist.llm.knapsack import select_within_budget
from shortlist.llm.prefix_sums import PrefixSums
from shortlist.llm.skew import skew_safe_left_join
from shortlist.session import shuffle_partitions
from shortlist.sources.scratch import materialize

MAX_PASSES = 3


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_passes: int = MAX_PASSES,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` (count in the mix) to ``docs``.

    ``weights`` has the columns ``source`` and ``weight``. The budget is ``budget_share`` of the
    total size, split across sources by weight. Each target is capped at ``max_passes`` times the
    source's size, and any excess is redistributed by weight. ``size`` is a document's token count
    and defaults to its word count. Rows are shuffled once, and the mix is deterministic for a
    given seed regardless of partitioning.

    Null is treated as a regular source. Sources without a positive, finite weight get no budget,
    and multiple weights for a source are summed. Null or negative sizes count as 0; such documents
    appear in every full pass but never in the remainder sample. Duplicate rows and rows with a null
    id count as separate documents. Empty input produces empty output. Existing columns with the
    output names are overwritten.
    """
    if budget_share < 0 or max_passes < 1:
        raise ValueError(
            "the budget cannot be negative, and a source allows at least one pass"
        )
    size = word_count() if size is None else size
    sample_hash = F.xxhash64(F.lit(seed), F.col(id_col))
    # Slices are hash ranges. They split skewed length groups while preserving the sampling order.
    slice_bits = shuffle_partitions(docs.sparkSession).bit_length()
    packed = pack_columns(
        docs,
        source=_source_key(source_col),
        size=F.greatest(size.cast("long"), F.lit(0)),
        draw=sample_hash,
        slice=F.shiftright(sample_hash, 64 - slice_bits),
    )
    slice_keys = ["source", "size", "slice"]
    slices = materialize(
        packed.groupBy(*slice_keys).agg(F.count("*").alias("documents")), "mix-slices"
    )
    targets = materialize(
        _compute_source_targets(slices, weights, budget_share, max_passes),
        "mix-targets",
    )
    quotas = _assign_slice_quotas(skew_safe_left_join(slices, targets, "source"), seed)

    row_number = F.row_number().over(Window.partitionBy(*slice_keys).orderBy("draw"))
    copies = F.col("passes") + (row_number <= F.col("quota")).cast("int")
    output_columns = {name: F.col(name) for name in ("size", "source_size", "target")}
    return unpack_columns(
        packed.join(quotas.hint("shuffle_hash"), slice_keys),
        output_columns | {"copies": copies},
    )


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row of :func:`mix_sources` ``copies`` times, adding a 1-based ``copy`` index."""
    selected = mixed.filter(F.col("copies") > 0)
    return selected.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))


def cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign weights by cycling ``pattern`` over the sources in code point order, nulls last."""
    source = F.col(source_col).cast("string")
    keys = docs.select(
        F.struct(source.isNull().alias("last"), source.alias("source")).alias("key")
    )
    sources = materialize(keys.distinct().withColumn("size", F.lit(1)), "sources")
    weight = F.lit([float(value) for value in pattern])[
        F.col("position") % len(pattern)
    ]
    return (
        PrefixSums.of(sources)
        .place(sources)
        .select("key.source", weight.alias("weight"))
    )


def _source_key(source_col: str) -> Column:
    """Build a non-null join key so that equi-joins preserve the null source."""
    return F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))


def _compute_source_targets(
    slices: DataFrame, weights: DataFrame, budget_share: float, max_passes: int
) -> DataFrame:
    """Compute each source's size and target, and the target's full ``passes`` and ``remainder``."""
    source_sizes = slices.groupBy("source").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size")
    )
    weight = F.col("weight").cast("double")
    source_weights = (
        weights.filter(is_finite(weight) & (weight > 0))
        .groupBy(_source_key("source").alias("source"))
        .agg(F.sum(weight).alias("weight"))
    )
    sources = materialize(
        source_sizes.join(source_weights, "source", "left").fillna(0, "weight"),
        "mix-sources",
    )
    token_cap = F.col("source_size") * max_passes
    target = F.least(
        token_cap,
        F.col("weight") * _tokens_per_weight(sources, token_cap, budget_share),
    )
    target_tokens = F.round(target).cast("long")
    tokens_per_pass = F.greatest("source_size", F.lit(1))
    return sources.select(
        "source",
        "source_size",
        target.alias("target"),
        F.call_function("div", target_tokens, tokens_per_pass)
        .cast("int")
        .alias("passes"),
        (target_tokens % tokens_per_pass).alias("remainder"),
    )


def _tokens_per_weight(
    sources: DataFrame, token_cap: Column, budget_share: float
) -> float:
    """Return the tokens per unit of weight after redistributing the excess from capped sources.

    The rate increases each iteration and converges when no more sources reach their cap. Each
    iteration collects only three sums to the driver, so this scales to any number of sources.
    """
    rate = 0.0
    while True:
        is_capped = F.col("weight") * rate >= token_cap
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, token_cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_rate = (
            (budget_share * total_tokens - capped_tokens) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return rate
        rate = next_rate


def _assign_slice_quotas(slices: DataFrame, seed: int) -> DataFrame:
    """Add a ``quota`` column by allocating each length's sample count to its slices in order."""

    def select_counts(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        lengths = histogram["size"].to_numpy()
        counts = histogram["documents"].to_numpy()
        selected = select_within_budget(
            lengths, counts, histogram["remainder"][0].as_py(), seed
        )
        return histogram.select(["source", "size"]).append_column(
            "chosen", pa.array(selected)
        )

    sample_counts = (
        slices.filter((F.col("size") > 0) & (F.col("remainder") > 0))
        .groupBy("source", "remainder", "size")
        .agg(F.sum("documents").alias("documents"))
        .groupBy("source")
        .applyInArrow(select_counts, "source string, size long, chosen long")
    )
    cumulative_docs = F.sum("documents").over(
        Window.partitionBy("source", "size").orderBy("slice")
    )
    quota = F.coalesce("chosen", F.lit(0)) - (cumulative_docs - F.col("documents"))
    return slices.join(
        sample_counts.hint("merge"), ["source", "size"], "left"
    ).withColumn("quota", quota)
