"""Find all pairs of 64-bit fingerprints within a Hamming distance using a binary trie self-join.

Trie nodes are traversed in pairs. Each pair tracks the Hamming distance between its two prefixes
and is pruned once that exceeds the maximum. Pairs that reach two leaves are matches.

Almost nothing can be pruned near the root, so the fingerprints are indexed in ``max_distance + 1``
tries, each rotated to start with a different block of bits. By the pigeonhole principle, matching
fingerprints agree on at least one whole block, and so share that prefix in its trie. Traversal can
therefore start just below the leading block, with every node paired with itself.

Node pairs with few leaves are processed within a single task. Larger ones, such as those from a big
cluster of near duplicates, are split in Spark until they are small enough.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.llm.batches import run_starts, rebatch_by_group
from shortlist.llm.skew import skew_safe_left_join
from shortlist.sources.scratch import materialize

BITS = 64
MAX_LEAVES = 100_000
_BITS_PER_SHUFFLE = 4
_PAIRS_PER_BATCH = 200_000
_NODE_PAIR_KEY = ["trie", "depth", "low_node", "differences"]


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, max_leaves: int = MAX_LEAVES
) -> DataFrame:
    """Return each pair of fingerprints that differ in at most ``max_distance`` bits exactly once.

    ``fingerprints`` must have a long column ``fingerprint`` of distinct values, and is read more
    than once. The result has the columns ``first`` and ``second``. ``max_leaves`` limits the
    leaves a task processes per node pair, and does not affect the result.
    """
    if not 0 <= max_distance < BITS or max_leaves < 2:
        raise ValueError(
            "the distance must lie in 0..63, and a task must take two leaves"
        )
    block_bits = BITS // (max_distance + 1)

    def find_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for leaves in rebatch_by_group(batches, _NODE_PAIR_KEY, MAX_LEAVES):
            yield from _find_local_pairs(leaves, block_bits, max_distance)

    paths = [
        _rotate_left(F.col("fingerprint"), trie * block_bits)
        for trie in range(max_distance + 1)
    ]
    leaves = fingerprints.select(
        "fingerprint",
        F.posexplode(F.array(*paths)).alias("trie", "path"),
        F.lit(0).cast("long").alias("differences"),
    )
    small_pairs = _partition_node_pairs(leaves, block_bits, max_distance, max_leaves)
    return (
        reduce(DataFrame.unionByName, small_pairs)
        .select("pair.*", "node", "path", "fingerprint")
        .repartition(*_NODE_PAIR_KEY)
        .sortWithinPartitions(*_NODE_PAIR_KEY, "path")
        .mapInArrow(find_partition_pairs, "first long, second long")
    )


def _rotate_left(bits: Column, shift: int) -> Column:
    return F.shiftleft(bits, shift).bitwiseOR(
        F.shiftrightunsigned(bits, (BITS - shift) % BITS)
    )


def _partition_node_pairs(
    leaves: DataFrame, depth: int, max_distance: int, max_leaves: int
) -> Iterator[DataFrame]:
    """Split large node pairs in Spark, yielding at each depth the leaves of pairs that fit a task.

    Each row is a leaf within one node pair. The leaf's own node is a prefix of its path, and the
    other node is that prefix XOR ``differences``.
    """
    while True:
        node = F.shiftrightunsigned("path", BITS - depth)
        low_node = F.least(node, node.bitwiseXOR(F.col("differences")))
        pair = F.struct(
            "trie",
            F.lit(depth).alias("depth"),
            low_node.alias("low_node"),
            "differences",
        )
        leaves = leaves.withColumns({"node": node, "pair": pair})
        has_both = (F.col("pair.differences") == 0) | (F.min("node") < F.max("node"))
        sizes = leaves.groupBy("pair").agg(
            F.count("*").alias("leaves"), has_both.alias("has_both")
        )
        large_pairs = materialize(
            sizes.filter(F.col("leaves") > max_leaves), "large-node-pairs"
        )
        if large_pairs.isEmpty():
            yield leaves
            return

        joined = materialize(
            skew_safe_left_join(leaves, large_pairs, "pair"), "trie-level"
        )
        yield joined.filter(F.col("leaves").isNull()).select(leaves.columns)
        step_bits = min(_BITS_PER_SHUFFLE, BITS - depth)
        next_differences = F.shiftleft("differences", step_bits).bitwiseOR(
            F.col("turn")
        )
        leaves = (
            joined.filter("has_both")
            .withColumn(
                "turn", F.explode(F.sequence(F.lit(0), F.lit((1 << step_bits) - 1)))
            )
            .select(
                "fingerprint", "trie", "path", next_differences.alias("differences")
            )
            .filter(F.bit_count("differences") <= max_distance)
        )
        depth += step_bits


def _find_local_pairs(
    leaves: pa.Table, block_bits: int, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield the matches within complete node pairs, each only from the first trie that finds it."""
    columns = {name: leaves[name].to_numpy() for name in leaves.column_names}
    start = run_starts(*(columns[name] for name in _NODE_PAIR_KEY))
    end = np.r_[start[1:], len(leaves)]
    middle = start + np.add.reduceat(columns["node"] == columns["low_node"], start)
    is_self_pair = columns["differences"][start] == 0
    pairs = np.stack(
        [start, middle, np.where(is_self_pair, start, middle), end, 0 * start]
    )

    for first, second in _descend(
        columns["path"], pairs, BITS - block_bits, max_distance
    ):
        fingerprints = columns["fingerprint"][first], columns["fingerprint"][second]
        diff_bits = (fingerprints[0] ^ fingerprints[1]).view(np.uint64)
        is_new = np.ones(len(first), bool)
        for trie in range(max_distance):
            block = (diff_bits << trie * block_bits) >> (BITS - block_bits)
            is_new &= (columns["trie"][first] <= trie) | (block != 0)
        yield pa.record_batch(
            [side[is_new] for side in fingerprints], ["first", "second"]
        )


def _descend(
    paths: np.ndarray, pairs: np.ndarray, levels: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse node pairs through the last ``levels`` bits and yield the matching leaf indices.

    A node is a contiguous range of the sorted ``paths``, and its children are the subranges whose
    next bit is 0 and 1. Each column of ``pairs`` holds the start and end of one node, the start
    and end of the other, and their Hamming distance so far.
    """
    ones_before = [
        np.cumsum(np.r_[0, paths >> bit & 1], dtype=np.int32) for bit in range(levels)
    ]
    stack = [(levels, pairs.astype(np.int32))]
    while stack:
        level, pairs = stack.pop()
        a_start, a_end, b_start, b_end, distance = pairs
        # The last condition drops mirrored pairs and single leaves paired with themselves.
        is_candidate = (
            (distance <= max_distance)
            & (a_start < a_end)
            & (b_start < b_end)
            & (a_start + 1 < b_end)
        )
        a_start, a_end, b_start, b_end, distance = pairs[:, is_candidate]
        if level == 0:
            yield a_start, b_start
            continue
        ones = ones_before[level - 1]
        a_split = a_end - (ones[a_end] - ones[a_start])
        b_split = b_end - (ones[b_end] - ones[b_start])
        children = np.hstack(
            [
                [a_start, a_split, b_start, b_split, distance],
                [a_split, a_end, b_split, b_end, distance],
                [a_start, a_split, b_split, b_end, distance + 1],
                [a_split, a_end, b_start, b_split, distance + 1],
            ]
        )
        for offset in range(0, children.shape[1], _PAIRS_PER_BATCH):
            stack.append((level - 1, children[:, offset : offset + _PAIRS_PER_BATCH]))
