"""SimHash fingerprints, Hamming pairs and connected components match brute-force results."""

import random
import re
from itertools import combinations, pairwise

import pytest
import xxhash

from shortlist.llm import queries
from shortlist.llm.components import connected_components
from shortlist.llm.simhash import drop_near_duplicates, near_duplicates
from shortlist.llm.trie_join import find_hamming_pairs
from tests.llm.corpus import (
    ASCII_LOWER,
    create_documents_df,
    create_df,
    sort_rows,
    preserves_conflicting_columns,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)


def to_signed_int64(unsigned):
    return unsigned - (unsigned >> 63 << 64)


def fingerprint(text, shingle_words=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    starts = range(max(1, len(words) - shingle_words + 1)) if words else []
    shingles = (" ".join(words[start : start + shingle_words]) for start in starts)
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    majority_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in majority_bits))


def find_pairs_within_distance(fingerprints, max_distance):
    pairs = combinations(sorted(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_simhash_dedup(rows, shingle_words=3, max_distance=2):
    doc_fingerprints = [
        (doc_id, fingerprint(text, shingle_words)) for doc_id, text in rows
    ]
    fingerprints = {value for _, value in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, max_distance)
    )
    for doc_id, value in doc_fingerprints:
        ids = {
            other_id
            for other_id, other_value in doc_fingerprints
            if other_value in components[value]
        } - {None}
        yield doc_id, value, min(ids, default=None)


def generate_clustered_fingerprints(
    rng, num_random_clusters, cluster_size, bit_positions=range(64)
):
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(num_random_clusters))]
    return {
        to_signed_int64(
            centre
            ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randrange(5)))
        )
        for centre in centres
        for _ in range(cluster_size)
    }


def collect_hamming_links(spark, fingerprints, max_distance, **limits):
    df = create_df(spark, [(value,) for value in fingerprints], "fingerprint long")
    return sorted(
        tuple(sorted(pair))
        for pair in find_hamming_pairs(df, max_distance, **limits).collect()
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 6])
def test_trie_join_finds_each_pair_exactly_once(spark, distance):
    fingerprints = generate_clustered_fingerprints(random.Random(distance), 20, 40)
    assert collect_hamming_links(
        spark, fingerprints, distance
    ) == find_pairs_within_distance(fingerprints, distance)


def test_splitting_oversized_trie_nodes_in_spark_preserves_all_pairs(spark):
    fingerprints = generate_clustered_fingerprints(
        random.Random(1), 1, 300, [0, 1, 2, 20, 21, 22, 40, 41, 42, 63]
    )
    assert collect_hamming_links(
        spark, fingerprints, 2, max_leaves=12
    ) == find_pairs_within_distance(fingerprints, 2)


def test_connected_components_of_chains_stars_and_self_loops(spark, as_on_a_cluster):
    rng = random.Random(2)
    chain = rng.sample(range(-150, 150), 300)
    edges = [*pairwise(chain), *((2000, n) for n in range(1000, 1300)), (5000, 5000)]
    edges += [tuple(rng.sample(range(3000, 3400), 2)) for _ in range(200)] * 2
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        create_df(spark, edges, "a long, b long"), links_at_once=20
    )
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert sort_rows(result_df.collect()) == sort_rows(expected)


@pytest.mark.parametrize("length", [1, 3])
def test_edge_case_rows_match_brute_force(spark, length):
    long_text = prose(random.Random(3), 100_000)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one\ttwo",
        "ONE  two",
        "É a b",
        "é a b",
        "a\u00a0b\x1cc d",
    ]
    rows = [
        *enumerate([*texts, "x y z " * 9, long_text, f"{long_text} end"]),
        (3, "One"),
        (None, "one"),
    ]
    rows.append((None, "without any id"))
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "fingerprint", "component_id"
    )
    result = near_duplicates(docs_df, shingle_words=length).collect()
    assert sort_rows(result) == sort_rows(brute_force_simhash_dedup(rows, length))


def test_transitive_near_duplicates_share_a_component(spark, as_on_a_cluster):
    rng = random.Random(4)
    words = prose(rng, 1500).split()
    rows = [(n, " ".join(words[n : n + 1400])) for n in range(60)]
    rows += [(100 + n, "the same text") for n in range(200)]
    rows += [(400 + n, prose(rng, 30)) for n in range(100)]
    expected = list(brute_force_simhash_dedup(rows))
    assert sort_rows(
        near_duplicates(create_documents_df(spark, rows)).collect()
    ) == sort_rows(expected)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, "A b c d"),
        (3, "e f g h"),
        (4, None),
        (5, ""),
    ]
    rows += [(None, "e f g h"), (None, "i j k l")]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        [(1, "a b c d"), (3, "e f g h"), (4, None), (None, "i j k l")]
    )
    assert "Exchange" not in get_physical_plan(deduped_df).partition("Join")[0]
    assert preserves_conflicting_columns(deduped_df)


def test_handles_empty_input(spark):
    assert near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, small_dir):
    rows = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{value % 2**64:016x}", min_id)
        for doc_id, value, min_id in brute_force_simhash_dedup(rows)
    ]
    assert sort_rows(queries.simhash_dedup(spark, small_dir).collect()) == sort_rows(
        expected
    )
