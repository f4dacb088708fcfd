"""Tests that exact deduplication groups equal texts regardless of hash collisions or group size."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shortlist.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from shortlist.llm.skew import with_salt
from tests.llm.corpus import (
    ASCII_LOWER,
    create_documents_df,
    sort_rows,
    preserves_conflicting_columns,
    get_max_partition_fraction,
    with_conflicting_columns,
)


def brute_force_exact_dedup(rows):
    doc_ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        doc_ids_by_text[(text or "").translate(ASCII_LOWER)].append(doc_id)
    for text, doc_ids in doc_ids_by_text.items():
        keep_id = max(set(doc_ids) - {None}, default=None)
        for doc_id in doc_ids:
            is_kept = doc_id is not None and doc_id == keep_id
            yield doc_id, keep_id, len(doc_ids), is_kept, hashlib.sha256(
                text.encode()
            ).hexdigest()


def assert_matches_brute_force(docs_df, rows, **options):
    assert sort_rows(exact_duplicates(docs_df, **options).collect()) == sort_rows(
        brute_force_exact_dedup(rows)
    )


def test_handles_edge_case_rows(spark):
    long_text = "word " * 400_000
    texts = ["Hello", "hELLO", "Hello ", "Ärger", "ärger", "K", "\u212a", None, ""]
    rows = [*enumerate([*texts, long_text, long_text.upper(), f"{long_text}x"])]
    rows += [(1, "hELLO"), (None, "hello"), (None, "alone")]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "keep_id", "kept", "digest", "ids"
    )
    assert_matches_brute_force(docs_df, rows)


@pytest.mark.parametrize("digest", [F.xxhash64, F.length, lambda text: F.lit(0)])
def test_handles_skewed_groups_and_hash_collisions(spark, as_on_a_cluster, digest):
    rows = [
        (n, ["Hot", "hot", "cold", f"{n % 50}", f"own {n}"][n % 5]) for n in range(2000)
    ]
    assert_matches_brute_force(
        create_documents_df(spark, rows, partitions=5), rows, digest=digest
    )


def test_salting_spreads_hot_key_across_partitions(spark, as_on_a_cluster):
    digest = F.when(F.col("id") % 3 > 0, F.col("id"))
    salted_df = with_salt(
        spark.range(3000, numPartitions=50).withColumn("digest", digest), "digest"
    )
    assert get_max_partition_fraction(salted_df.repartition("digest", "salt")) < 2 / 16
    assert salted_df.filter("digest IS NOT NULL AND salts > 1").isEmpty()


def test_keeps_highest_id_row_per_text_unchanged(spark):
    rows = [(1, "Same"), (3, "SAME"), (3, "SAME"), (2, None), (0, "")]
    deduplicated_df = drop_exact_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert sorted(deduplicated_df.select("doc_id", "text").collect()) == [
        (2, None),
        (3, "SAME"),
    ]
    assert preserves_conflicting_columns(deduplicated_df)


def test_handles_empty_input(spark):
    assert_matches_brute_force(create_documents_df(spark, []), [])
