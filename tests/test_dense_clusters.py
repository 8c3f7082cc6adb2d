"""Tests that density-based clustering minimizes shuffled rows and columns while staying exact."""

import random

import pytest
from pyspark.sql.functions import explode, length

from basketloom.operators.similarity import counting, families, neighbours, sets
from tests.comparing import assert_rows_equal
from tests.shuffles import make_lines_df, recorded_shuffles, get_shuffle_columns

BASKET_ITEM_NAMES = {
    (2020, 1): ["red enamel mug", "oak door mat"],
    (2021, 2): ["red enamel jug", "oak door mat", None],
}


@pytest.fixture(autouse=True)
def without_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.mark.parametrize("frequent_items", [1, 100])
def test_token_lookup_joins_on_hashes_instead_of_item_names(
    spark, monkeypatch, frequent_items
):
    item_dtypes, original_lookup = [], sets.lookup

    def lookup_spy(df, *args, **kwargs):
        item_dtypes.extend(dtype for name, dtype in df.dtypes if name == "item")
        return original_lookup(df, *args, **kwargs)

    monkeypatch.setattr(sets, "lookup", lookup_spy)
    monkeypatch.setattr(sets, "_FREQUENT_ITEMS", frequent_items)
    collection = sets.collect_sets(make_lines_df(spark, BASKET_ITEM_NAMES))
    assert item_dtypes == ["bigint"]
    items_df = collection.with_items(
        collection.sets.select("year", explode("tokens").alias("token"))
    )
    expected = [
        (year, item)
        for (year, _), names in BASKET_ITEM_NAMES.items()
        for item in names
        if item
    ]
    assert_rows_equal(items_df.select("year", "item"), expected)


def test_item_names_stay_distinct_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(sets, "_name_hash", lambda: length("item"))
    lines_df = make_lines_df(spark, BASKET_ITEM_NAMES)
    encoded_df = sets.encode_sets(
        lines_df, ["id"], sets.build_item_dictionary(lines_df), complete=True
    )
    assert encoded_df.select(explode("tokens")).distinct().count() == 3
    partial_dictionary = sets.build_item_dictionary(lines_df.where("id = 1"))
    assert_rows_equal(
        sets.encode_sets(lines_df, ["id"], partial_dictionary).select("id", "size"),
        [(1, 2), (2, 1)],
    )


def test_match_counts_are_exact_with_duplicate_baskets_and_reused_ids(
    spark, as_if_large
):
    rng = random.Random(0)
    keys = [
        (year, basket_id)
        for year in range(2020, 2024)
        for basket_id in (None, *range(12))
    ]
    baskets = {
        key: set(rng.choice(["abc", "abc", "abd", "bde", "xy", "z"])) for key in keys
    }

    def is_match(key1: tuple, key2: tuple) -> bool:
        is_eligible = (
            None not in key1 + key2 and key1[0] != key2[0] and key1[1] != key2[1]
        )
        return is_eligible and 2 * len(baskets[key1] & baskets[key2]) >= len(
            baskets[key1] | baskets[key2]
        )

    collection = sets.collect_sets(make_lines_df(spark, baskets))
    counts_df = counting.with_match_counts(
        collection, neighbours.find_set_links(collection, 0.5)
    )
    expected = [(*key, sum(is_match(key, other) for other in keys)) for key in keys]
    assert_rows_equal(counts_df.select("year", "id", "matches"), expected)


def test_finds_core_points_without_ranking_neighbours_of_every_basket(spark):
    baskets = {
        (2020, 1): "abc",
        (2020, 2): "abc",
        (2021, 1): "abd",
        (2021, 3): "abd",
        (2022, 4): "xy",
        (2023, 5): "xy",
    }
    collection = sets.collect_sets(make_lines_df(spark, baskets))
    with recorded_shuffles() as shuffles:
        clusters_df = families.dense_basket_clusters(collection, 0.5, 2)
    assert not any({"similarity", "id2"} <= columns for columns in shuffles)
    assert not any(
        {"node", "node1", "node2"} & columns
        for columns in get_shuffle_columns(clusters_df)
    )
    clustered_rows = [
        (2020, 1, "border"),
        (2020, 2, "core"),
        (2021, 1, "border"),
        (2021, 3, "core"),
    ]
    noise_rows = [(2022, 4, "noise", None, None), (2023, 5, "noise", None, None)]
    assert_rows_equal(
        clusters_df, [*((*row, 2020, 2) for row in clustered_rows), *noise_rows]
    )
