import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketloom.llm.mixing import (
    apply_mix,
    solve_bounded_knapsack,
    cyclic_weights,
    fit_budget,
    fixed_weights,
    plan_mix,
)
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import (
    WORD_PATTERN,
    documents,
    edge_case_rows,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, source string"


def summarize_by_source(plan):
    return plan.groupBy("source", "source_size", "target").agg(F.sum("taken"))


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(0, 6), max_size=4),
    st.integers(0, 300),
)
def test_knapsack_minimizes_distance_to_budget(counts_by_size, budget):
    sizes = np.array(list(counts_by_size), np.int64)
    counts = np.array(list(counts_by_size.values()), np.int64)
    selected_counts = solve_bounded_knapsack(sizes, counts, budget)
    totals = (
        np.dot(sizes, choice)
        for choice in itertools.product(*(range(count + 1) for count in counts))
    )
    assert (selected_counts <= counts).all() and abs(
        sizes @ selected_counts - budget
    ) == min(abs(total - budget) for total in totals)


def test_large_budget_is_met_exactly_with_uniform_sampling_across_lengths():
    sizes = np.arange(0, 3000, 3) + np.arange(1000) % 2 * 2
    counts = np.full(1000, 10**7)
    budget = int(sizes @ counts) * 2 // 5 + 1
    selected_counts = fit_budget(sizes, counts, budget)
    assert sizes @ selected_counts == budget and np.allclose(
        selected_counts[1:] / counts[1:], 0.4, atol=1e-3
    )


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    sizes_by_source = {"B": [1] * 700, "a": [10] * 12, "é": [20], None: [2] * 80}
    rows = [
        (doc_id, "w " * size, source)
        for source, sizes in sizes_by_source.items()
        for doc_id, size in enumerate(sizes)
    ]
    plan = plan_mix(documents(spark, rows, SCHEMA), cyclic_weights((1, 2, 3)))
    expected = [
        ("B", 700, 290.0, 290),
        ("a", 120, 360.0, 360),
        ("é", 20, 60.0, 60),
        (None, 160, 290.0, 290),
    ]
    assert_rows_equal(summarize_by_source(plan), expected)


def test_targets_sum_below_budget_when_all_weighted_sources_are_capped(spark):
    docs = documents(
        spark, [(1, "a b", "x"), (2, "a " * 50, "unweighted"), (3, None, "y")], SCHEMA
    )
    plan = plan_mix(docs, fixed_weights({"x": 1, "y": 5}))
    assert_rows_equal(
        summarize_by_source(plan),
        [("x", 2, 6.0, 6), ("unweighted", 50, 0.0, 0), ("y", 0, 0.0, 0)],
    )


def test_mix_is_deterministic_with_edge_cases_and_skewed_lengths(spark, split_finely):
    rng = random.Random(0)
    rows = [
        (doc_id, "w " * rng.choice([7, rng.randrange(200)]), f"s{rng.randrange(3)}")
        for doc_id in range(600)
    ]
    rows += [(*row, None) for row in edge_case_rows()] + rows[:50]
    docs = add_conflicting_columns(documents(spark, rows, SCHEMA))
    plan = plan_mix(docs, cyclic_weights((1, 2, 3)))
    assert collect_sorted_rows(plan) == collect_sorted_rows(
        plan_mix(documents(spark, rows[::-1], SCHEMA), cyclic_weights((1, 2, 3)))
    )
    assert plan.count() == len(rows) and plan.where("copies > 3").isEmpty()

    word_counts = Counter()
    for _, text, source in collect_sorted_rows(
        check_and_drop_conflicting_columns(apply_mix(docs, plan))
    ):
        word_counts[source] += len(WORD_PATTERN.findall(text))
    for source, _, target, planned_words in collect_sorted_rows(
        summarize_by_source(plan)
    ):
        assert (
            word_counts[source]
            == planned_words
            == pytest.approx(target, abs=15_000 if source is None else 0.5)
        )


def test_empty_table(no_documents):
    assert (
        collect_sorted_rows(
            apply_mix(no_documents, plan_mix(no_documents, cyclic_weights((1,))))
        )
        == []
    )
