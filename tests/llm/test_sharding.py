"""Shards are contiguous and balanced by size, with consecutive slot numbers in each shard."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shortlist.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    create_documents_df,
    create_df,
    sort_rows,
    preserves_conflicting_columns,
    get_max_partition_fraction,
    get_physical_plan,
    with_conflicting_columns,
)


def brute_force_sharding(rows, num_shards):
    doc_sizes = [(doc_id, len((text or "").encode()) + 1) for doc_id, text in rows]
    total_size = sum(size for _, size in doc_sizes)
    offset = 0
    rows_per_shard = Counter()
    for doc_id, size in sorted(
        doc_sizes, key=lambda row: (row[0] is not None, row[0] or 0, row[1])
    ):
        shard = (2 * offset + size) * num_shards // (2 * total_size)
        yield doc_id, size, shard, rows_per_shard[shard]
        offset += size
        rows_per_shard[shard] += 1


def assert_matches_brute_force(spark, rows, num_shards):
    result = (
        assign_shards(create_documents_df(spark, rows), num_shards)
        .drop("text")
        .collect()
    )
    assert sort_rows(result) == sort_rows(brute_force_sharding(rows, num_shards))
    return result


@pytest.mark.parametrize("shards", [1, 8, 37])
def test_shard_sizes_are_within_one_document_of_mean(spark, as_on_a_cluster, shards):
    rng = random.Random(shards)
    ids = [rng.randrange(-(2**63), 2**63) for _ in range(1000)] + list(range(2000))
    rows = [(doc_id, "é" * rng.randrange(200)) for doc_id in ids]
    shard_sizes = Counter()
    for row in assert_matches_brute_force(spark, rows, shards):
        shard_sizes[row.shard] += row.size
    assert len(shard_sizes) == shards
    assert all(
        abs(size - shard_sizes.total() / shards) <= 400 for size in shard_sizes.values()
    )


def test_handles_nulls_ties_duplicates_and_oversized_document(spark):
    rows = [
        (None, "b"),
        (None, None),
        (1, ""),
        (1, ""),
        (1, "ab"),
        (2, "x" * 2_000_000),
        (3, None),
    ]
    assert {row.shard for row in assert_matches_brute_force(spark, rows, 8)} == {
        0,
        4,
        7,
    }


@pytest.mark.parametrize("rows", [[], [(5, "only")]])
def test_fewer_rows_than_shards(spark, rows):
    assert_matches_brute_force(spark, rows, 8)


def test_size_times_shard_count_does_not_overflow_int64(spark):
    files_df = create_df(
        spark, [(n, 2**58) for n in range(4)], "doc_id long, bytes long"
    )
    result = (
        assign_shards(files_df, 1000, size=F.col("bytes")).orderBy("doc_id").collect()
    )
    assert [row.shard for row in result] == [125, 375, 625, 875]


def test_skewed_leading_sort_key_is_spread_across_partitions(spark, as_on_a_cluster):
    docs_df = create_documents_df(
        spark, [(n, "copy" if n % 3 == 0 else f"own {n}") for n in range(6000)]
    )
    sharded_df = assign_shards(docs_df, 8, order_by=["text", "doc_id"])
    assert get_max_partition_fraction(sharded_df) < 0.2
    assert not re.search(
        "SinglePartition|Python|Arrow|from_json", get_physical_plan(sharded_df)
    )
    texts = [row.text for row in sharded_df.orderBy("shard", "slot").collect()]
    assert texts == sorted(texts)


def test_write_shards_preserves_documents_and_columns(spark, tmp_path):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(n, f"text {n}") for n in range(40)]), "Shard"
    )
    write_shards(assign_shards(docs_df, 4), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).orderBy("shard", "slot")
    assert [row.text for row in written_df.collect()] == [
        f"text {n}" for n in range(40)
    ]
    assert len(
        list(tmp_path.glob("shards/shard=*"))
    ) == 4 and preserves_conflicting_columns(written_df)


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(create_documents_df(spark, []), 0)
