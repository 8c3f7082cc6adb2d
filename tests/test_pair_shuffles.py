"""Pair rows dominate a join's data volume, so they must have few columns and be shuffled as little as possible."""

import pytest

from basketloom.operators.baskets.building import (
    encode_baskets,
    item_frequencies,
    rank_items,
)
from basketloom.operators.similarity import (
    counting,
    families,
    funnel,
    joins,
    neighbours,
)
from basketloom.operators.similarity.sets import collect_sets, deduplicate_sets
from tests.comparing import assert_rows_equal
from tests.shuffles import make_lines_df, recorded_shuffles, get_shuffle_columns

BASKETS = {
    (2020, 1): "abc",
    (2020, 2): "abc",
    (2021, 1): "abd",
    (2021, 3): "abd",
    (2022, 4): "xy",
}


@pytest.fixture(scope="module")
def collection(spark):
    return collect_sets(make_lines_df(spark, BASKETS))


@pytest.fixture(autouse=True)
def without_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


def test_threshold_sweep_does_not_shuffle_set_keys_with_tokens(collection):
    with recorded_shuffles() as shuffles:
        sweep_df = counting.threshold_sweep(collection, [50, 60])
    scoring_shuffles = [
        columns for columns in shuffles if {"tokens1", "tokens2"} & columns
    ]
    assert scoring_shuffles and not any(
        {"set_key1", "set_key2"} & columns for columns in scoring_shuffles
    )
    assert_rows_equal(sweep_df, [(50, 3, 4), (60, 0, 0)])


def test_pair_differences_shuffles_item_names_once(collection):
    differences_df = joins.pair_differences(collection, 0.5)
    assert get_shuffle_columns(differences_df)[-1] == {
        *joins.PAIR_KEYS,
        "change",
        "item",
    }
    id_pairs = [(1, 3), (2, 1), (2, 3)]
    assert_rows_equal(
        differences_df,
        [
            (2020, id1, 2021, id2, ["a", "b"], ["c"], ["d"], 0.5)
            for id1, id2 in id_pairs
        ],
    )


def test_candidate_pairs_are_shuffled_only_to_deduplicate_and_join_baskets(spark):
    lines_df = make_lines_df(spark, BASKETS)
    candidates_df = joins.candidate_pairs(
        encode_baskets(lines_df, rank_items(item_frequencies(lines_df))), 0.5
    )
    pair_keys = [
        {"node1", "node2"},
        {"set_key1", "node2"},
        {"set_key1", "set_key2"},
        {"id1", "set_key2"},
    ]
    assert (
        sum(
            any(keys <= columns for keys in pair_keys)
            for columns in get_shuffle_columns(candidates_df)
        )
        == 3
    )
    assert_rows_equal(
        candidates_df,
        [(2020, 1, 2021, 3, 3, 3), (2021, 1, 2020, 2, 3, 3), (2020, 2, 2021, 3, 3, 3)],
    )


def test_dense_clusters_use_bigint_edge_keys(collection):
    dtypes = dict(neighbours.find_set_links(collection, 0.5).dtypes)
    assert dtypes["set_key1"] == dtypes["set_key2"] == "bigint"
    core_rows = [(2020, 2, "core", 2020, 2), (2021, 3, "core", 2020, 2)]
    border_rows = [(2020, 1, "border", 2020, 2), (2021, 1, "border", 2020, 2)]
    assert_rows_equal(
        families.dense_basket_clusters(collection, 0.5, 2),
        [*core_rows, *border_rows, (2022, 4, "noise", None, None)],
    )


def test_pruning_funnel_shuffles_preceding_tokens_only_for_short_sets(collection):
    funnel_df = funnel.pruning_funnel(collection, [50])
    assert sum("before2" in columns for columns in get_shuffle_columns(funnel_df)) == 1
    assert_rows_equal(funnel_df, [(50, 6, 3, 3, 3, 3)])
