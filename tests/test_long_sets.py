"""Tests for similarity joins on large sets, comparable in size to a document's vocabulary."""

import itertools
import random
from unittest import mock

import pytest

from basketloom.operators.similarity import joins, sets
from tests.comparing import assert_rows_equal


def run_similarity_join(spark, item_sets: list[set[str]], threshold: float):
    df = spark.createDataFrame(
        list(enumerate(map(sorted, item_sets))), "id bigint, item array<string>"
    )
    return joins.similarity_join(df, threshold, across=None)


def test_sets_sharing_one_rare_item_are_pruned_before_verification(spark):
    common_items = {f"common{i}" for i in range(100)}
    item_sets = [
        common_items | {f"rare{sorted((i, j))}" for j in range(30) if j != i}
        for i in range(30)
    ]
    with mock.patch.object(joins, "verify", wraps=joins.verify) as verify_spy:
        assert_rows_equal(run_similarity_join(spark, item_sets, 0.8), [])
    assert verify_spy.call_args.args[0].count() == 0


@pytest.mark.parametrize("frequent_items", [1, 700])
def test_no_false_negatives_at_threshold(
    spark, as_if_large, monkeypatch, frequent_items
):
    monkeypatch.setattr(sets, "_FREQUENT_ITEMS", frequent_items)
    rng, item_sets = random.Random(0), []
    for size in (36, 40, 72, 80, 135, 180):
        base = [f"word{i}" for i in rng.sample(range(400), size)]
        for num_removed in (0, size // 9, size // 9 + 1, size // 5, size // 5 + 1):
            item_sets += [
                set(base[num_removed:]),
                {*base[num_removed:], *(f"rare{size}-{i}" for i in range(num_removed))},
            ]
    scored_pairs = [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in itertools.combinations(enumerate(item_sets), 2)
    ]
    assert any(score == 0.8 for *_, score in scored_pairs)
    assert_rows_equal(
        run_similarity_join(spark, item_sets, 0.8),
        [pair for pair in scored_pairs if pair[2] >= 0.8],
    )
