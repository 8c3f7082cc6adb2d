"""Tests on small synthetic purchase logs, with results computed by hand or brute force, not by the queries' SQL."""

import itertools
import math
import random

import pytest

from basketloom.operators.similarity.neighbours import top_pairs
from basketloom.operators.similarity.sets import collect_sets
from basketloom.plans import families, items, joins, judged_pairs
from basketloom.sources.purchases import read_transactions
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.made_up import make_basket_lines, write_tables


def log(output_dir, baskets: list[tuple], **extra_tables) -> str:
    """Write tables for ``(year, id, items)`` baskets, where each letter is an item, and return the data directory."""
    lines = [
        line
        for year, record_id, basket_items in baskets
        for line in make_basket_lines(record_id, year, basket_items)
    ]
    return write_tables(output_dir, purchase_lines=lines, **extra_tables)


def test_only_finite_decimal_numbers_are_parsed_as_prices(spark, tmp_path):
    prices = {
        "5d": None,
        "2f": None,
        "NaN": None,
        "Inf": None,
        "0x1p3": None,
        "1e999": None,
        "-.5": -0.5,
        "1e2": 100.0,
    }
    (tmp_path / "lines.csv").write_text(
        "".join(f"{text},mug,1,1/1/2020,{text}\n" for text in prices)
    )
    assert_rows_equal(
        read_transactions(spark, str(tmp_path)).select("record_id", "price"),
        prices.items(),
    )


def test_quantity_weighted_join(spark, tmp_path):
    # Basket 1 has 3 units of a and 1 of b. Its weighted Jaccard is 3/5 with basket 2, but only 2/7 with basket 3.
    data_dir = log(tmp_path, [(2020, 1, "aaab"), (2021, 2, "aabc"), (2022, 3, "abbbb")])
    assert_rows_equal(
        joins.quantity_weighted_join(spark, data_dir), [(2020, 1, 2021, 2, 0.6)]
    )


def test_rarity_weighted_join(spark, tmp_path):
    # Of the four baskets, two contain a and b (weight ln(3) each) and three contain x (weight ln(7/3)).
    data_dir = log(
        tmp_path, [(2020, 1, "ab"), (2021, 2, "abx"), (2022, 3, "xy"), (2023, 4, "x")]
    )
    expected = [(2020, 1, 2021, 2, math.log(9) / math.log(21))]
    assert_rows_equal(joins.rarity_weighted_join(spark, data_dir), expected, 1e-9)


def test_dense_basket_clusters(spark, tmp_path):
    # Baskets 1 to 4 all match each other. Basket 5 matches only 4 of those, and basket 6 matches only 5.
    baskets = ["abcd", "abcd", "abcd", "bcde", "cdef", "defg"]
    data_dir = log(
        tmp_path,
        [
            (2000 + basket_id, basket_id, basket)
            for basket_id, basket in enumerate(baskets, 1)
        ],
    )
    expected = [
        (2000 + basket_id, basket_id, "core", 2001, 1) for basket_id in range(1, 5)
    ]
    expected += [(2005, 5, "border", 2001, 1), (2006, 6, "noise", None, None)]
    assert_rows_equal(families.dense_basket_clusters(spark, data_dir), expected)


def test_reorder_chains(spark, tmp_path):
    data_dir = log(
        tmp_path,
        [
            (2020, 1, "abc"),
            (2021, 3, "bcd"),
            (2021, 2, "bcd"),
            (2022, 4, "cde"),
            (2023, 5, "def"),
        ],
    )
    expected = [
        (2020, 1, None, None, 2020, 1, 0, 1.0),
        (2021, 2, 2020, 1, 2020, 1, 1, 0.5),
        (2021, 3, 2020, 1, 2020, 1, 1, 0.5),
        (2022, 4, 2021, 2, 2020, 1, 2, 0.2),
        (2023, 5, 2022, 4, 2020, 1, 3, 0.0),
    ]
    assert_rows_equal(families.reorder_chains(spark, data_dir), expected)


def test_frequent_itemsets(spark, tmp_path):
    # Of the 50 baskets, 30 contain a, 30 contain b and 20 contain c. Only 19 contain both x and y.
    baskets = ["abc"] * 20 + ["ab"] * 10 + ["xy"] * 19 + ["x"]
    data_dir = log(
        tmp_path,
        [
            (2020 + basket_id // 10, basket_id, basket)
            for basket_id, basket in enumerate(baskets)
        ],
    )
    expected = [
        ("ab", 30, 3, 5 / 3),
        ("ac", 20, 2, 5 / 3),
        ("bc", 20, 2, 5 / 3),
        ("abc", 20, 2, 25 / 9),
    ]
    assert_rows_equal(
        items.frequent_itemsets(spark, data_dir),
        [(list(row[0]), *row[1:]) for row in expected],
        1e-9,
    )


def test_tune_threshold(spark, tmp_path):
    # Against basket 1, the positive (repeat) pairs score 3/4 and 1/4, and the negative pair scores 2/4.
    baskets = [(2020, 1, "abcd"), (2020, 2, "abc"), (2020, 3, "ab"), (2020, 4, "a")]
    reviews = [
        (other_id, "1", 2020, str(other_id), 2020, label)
        for other_id, label in ((2, 1), (3, 0), (4, 1), (9, 1))
    ]
    data_dir = log(tmp_path, baskets, pair_reviews=reviews)
    metrics_by_threshold = {
        row[0]: row[1:]
        for row in collect_sorted_rows(judged_pairs.tune_threshold(spark, data_dir))
    }
    assert [metrics_by_threshold[percent] for percent in (20, 25, 50, 75, 80)] == [
        (2, 1, 0, 0.8, False),
        (2, 1, 0, 0.8, True),
        (1, 1, 1, 0.5, False),
        (1, 0, 1, 2 / 3, False),
        (0, 0, 2, 0.0, False),
    ]


@pytest.mark.parametrize("count", [4, 60, 5000])
def test_top_pairs_matches_brute_force_at_low_similarity(spark, count):
    rng = random.Random(count)
    baskets = {
        (record_id, year): {0, *rng.sample(range(1, 150), rng.randint(2, 5))}
        for record_id, year in itertools.product(range(25), range(3))
    }
    ranked_pairs = sorted(
        (
            -len(items1 & items2) / len(items1 | items2),
            -len(items1 & items2),
            id1,
            id2,
            year1,
            year2,
        )
        for ((id1, year1), items1), ((id2, year2), items2) in itertools.combinations(
            baskets.items(), 2
        )
        if id1 != id2 and year1 != year2 and items1 != items2
    )
    expected = [
        (rank, year1, id1, year2, id2, -neg_overlap, -neg_similarity)
        for rank, (neg_similarity, neg_overlap, id1, id2, year1, year2) in enumerate(
            ranked_pairs[:count], 1
        )
    ]
    lines = [(*key, item) for key, basket in baskets.items() for item in basket]
    collection = collect_sets(
        spark.createDataFrame(lines, "id long, year int, item int"), whole=False
    )
    assert_rows_equal(top_pairs(collection, count), expected)
