"""Tests that source mixing is deterministic and meets targets as closely as whole documents allow."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shortlist.llm.knapsack import select_within_budget
from shortlist.llm.mixing import cyclic_weights, mix_sources, repeat_copies
from tests.llm.corpus import (
    create_df,
    sort_rows,
    preserves_conflicting_columns,
    get_max_partition_fraction,
    with_conflicting_columns,
)

SIZED_DOCS_SCHEMA = "doc_id long, source string, tokens long"


def compute_exact_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = {}
    while weights:
        rate = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if rate * weight > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(3 * sizes[source], rate * weights.pop(source))
    return targets


def run_mix_sources(spark, rows, partitions=3, **options):
    docs_df = create_df(spark, rows, SIZED_DOCS_SCHEMA, partitions)
    return mix_sources(
        docs_df, cyclic_weights(docs_df, [5, 2, 1]), size=F.col("tokens"), **options
    )


def sum_sampled_by_source(rows):
    sampled_sizes = Counter()
    for row in rows:
        sampled_sizes[row.source] += row.size * row.copies
    return sampled_sizes


@settings(max_examples=300)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 9), min_size=1, max_size=6),
    st.data(),
)
def test_knapsack_finds_sum_closest_to_budget(histogram, data):
    subset_sums = {0}
    for length, count in histogram.items():
        subset_sums = {
            subtotal + length * n for subtotal in subset_sums for n in range(count + 1)
        }
    budget = data.draw(st.integers(0, max(subset_sums)))
    lengths, counts = np.array(list(histogram.items())).T
    selected_counts = select_within_budget(lengths, counts, budget, seed=0)
    assert selected_counts @ lengths == min(
        subset_sums, key=lambda total: (abs(total - budget), total)
    )
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()


def test_knapsack_meets_large_budget_exactly_and_samples_lengths_proportionally():
    lengths = np.arange(1, 20_001)
    counts = 10**12 // lengths**2 + 1
    budget = int(lengths @ counts) // 3
    selected_counts = select_within_budget(lengths, counts, budget, seed=0)
    assert selected_counts @ lengths == budget and np.allclose(
        selected_counts / counts, 1 / 3, atol=0.01
    )


def test_targets_are_capped_redistributed_and_met(spark):
    rng = random.Random(1)
    doc_counts = {
        "B": 2,
        "a": 300,
        "b": 40,
        "": 9,
        "é": 70,
        "😀": 200,
        "\uffff": 60,
        None: 120,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [(n, source, rng.randrange(1, 400)) for n, source in enumerate(sources)]
    sizes = {
        source: sum(row[2] for row in rows if row[1] == source) for source in doc_counts
    }
    targets = compute_exact_targets(sizes)
    result = run_mix_sources(spark, rows).collect()
    assert len(result) == len(rows) and {row.copies for row in result} == {0, 1, 2, 3}
    for row in result:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]), rel=1e-12)
    assert all(
        abs(size - targets[source]) <= 0.5
        for source, size in sum_sampled_by_source(result).items()
    )


def test_document_selection_depends_only_on_seed(spark, request):
    rows = [
        (n, "hot" if n % 4 else "cold", 7 if n % 2 else n % 50) for n in range(3000)
    ]
    baseline = run_mix_sources(spark, rows).collect()
    reseeded = run_mix_sources(spark, rows, seed=1).collect()
    request.getfixturevalue("as_on_a_cluster")
    rerun_df = run_mix_sources(spark, rows[::-1], partitions=7)
    assert sort_rows(rerun_df.collect()) == sort_rows(baseline) != sort_rows(reseeded)
    assert sum_sampled_by_source(baseline) == sum_sampled_by_source(reseeded)
    assert get_max_partition_fraction(rerun_df) < 0.2


def test_handles_edge_case_rows_and_weights(spark):
    rows = [(1, "a", "x y"), (1, "a", "x y"), (None, "a", "x\u00a0y z"), (2, "a", None)]
    rows += [
        (3, None, "w " * 300_000),
        (4, "empty", ""),
        (5, "unlisted", "x"),
        (6, "zero", "x"),
    ]
    docs_df = create_df(spark, rows, "doc_id long, source string, text string")
    docs_df = with_conflicting_columns(docs_df, "size")
    weight_rows = [("a", 1.0), ("a", 1.0), (None, 2.0), ("empty", 1.0), ("absent", 9.0)]
    weight_rows += [("zero", weight) for weight in (None, -1.0, math.nan, math.inf)]
    result_df = mix_sources(
        docs_df, create_df(spark, weight_rows, "source string, weight double")
    )
    expected_rows = [
        (1, 2, 3),
        (1, 2, 3),
        (None, 2, 3),
        (2, 0, 3),
        (3, 300_000, 1),
        (4, 0, 0),
    ]
    assert sort_rows(
        result_df.select("doc_id", "size", "copies").collect()
    ) == sort_rows([*expected_rows, (5, 1, 0), (6, 1, 0)])
    assert preserves_conflicting_columns(result_df)
    assert Counter(row["copy"] for row in repeat_copies(result_df).collect()) == {
        1: 5,
        2: 4,
        3: 4,
    }


def test_oversized_budget_selects_all_documents_up_to_max_passes(spark):
    result_df = run_mix_sources(
        spark, [(1, "a", 5), (2, "b", 9)], budget_share=10.0, max_passes=2
    )
    assert sum_sampled_by_source(result_df.collect()) == {"a": 10, "b": 18}


@pytest.mark.parametrize("rows", [[], [(1, "a", 0), (2, None, None)]])
def test_handles_empty_input_and_zero_tokens(spark, rows):
    assert run_mix_sources(spark, rows).select("target", "copies").collect() == [
        (0, 0)
    ] * len(rows)
