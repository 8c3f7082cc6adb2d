"""Tests that approximate queries stay within their documented error bounds."""

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from basketloom.operators.similarity import approximate, pair_count, sketches
from basketloom.plans import estimates
from basketloom.plans.carts import WITH_CART_SCORES
from basketloom.plans.judged_pairs import JACCARD_SCORES_SQL
from basketloom.plans.purchase_log import MATCHES_SQL, load_valid_lines
from tests import brute_force
from tests.comparing import collect_sorted_rows, run_sql
from tests.made_up import make_basket_lines, write_tables


def make_borderline_pairs(num_pairs: int, overlap: int) -> list[tuple]:
    """Build basket pairs with a Jaccard similarity of exactly 0.5, in three size ratios, all sharing one hot item."""
    lines = []
    for pair_id in range(num_pairs):
        items = [f"{pair_id}/{i}" for i in range(2 * overlap - 1)]
        num_left_only = pair_id % 3 * overlap // 4
        lines += make_basket_lines(
            2 * pair_id, 2020, ["bag", *items[: num_left_only + overlap - 1]]
        )
        lines += make_basket_lines(
            2 * pair_id + 1, 2021, ["bag", *items[num_left_only:]]
        )
    return lines


def assert_high_recall(spark, data_dir: str) -> list[tuple]:
    exact = set(run_sql(MATCHES_SQL, data_dir)[1])
    actual = collect_sorted_rows(estimates.approx_similarity_join(spark, data_dir))
    assert len(set(actual)) == len(actual) and set(actual) <= exact
    missed = exact - set(actual)
    assert len(missed) <= math.ceil(0.05 * len(exact))
    assert all(similarity < 1 for *_, similarity in missed)
    return actual


def test_approximate_join_has_high_recall(spark, tables):
    assert_high_recall(spark, tables)


def test_approximate_join_is_deterministic_with_high_recall_on_large_borderline_baskets(
    spark, tmp_path_factory
):
    lines = make_borderline_pairs(400, 40)
    matches = assert_high_recall(
        spark, write_tables(tmp_path_factory.mktemp("log"), purchase_lines=lines)
    )
    reordered_dir = write_tables(
        tmp_path_factory.mktemp("log"), purchase_lines=lines[::-1] + lines[:5000]
    )
    assert (
        collect_sorted_rows(estimates.approx_similarity_join(spark, reordered_dir))
        == matches
    )


def test_approximate_cart_neighbours_have_high_top_k_recall(spark, tables):
    sql = f"{WITH_CART_SCORES} SELECT cart_id, year, id, similarity FROM cart_scores WHERE similarity >= 0.3"
    exact = run_sql(sql, tables)[1]
    actual = collect_sorted_rows(estimates.approx_cart_neighbours(spark, tables))
    top_scores = defaultdict(list)
    for cart_id, *_, similarity in exact:
        top_scores[cart_id] = sorted([*top_scores[cart_id], similarity])[-5:]
    assert len(set(actual)) == len(actual) and set(actual) <= set(exact)
    assert max(Counter(cart_id for cart_id, *_ in actual).values()) <= 5
    assert sum(
        similarity >= top_scores[cart_id][0] for cart_id, *_, similarity in actual
    ) >= 0.9 * sum(map(len, top_scores.values()))


def assert_close_pair_counts(estimated: list[tuple], data_dir: str) -> None:
    scores = [similarity for *_, similarity in run_sql(MATCHES_SQL, data_dir)[1]]
    assert [percent for percent, _ in estimated] == [50, 60, 70, 80, 90, 100]
    assert all(
        lower[1] >= higher[1] >= 0 for lower, higher in itertools.pairwise(estimated)
    )
    for percent, estimate in estimated:
        assert estimate == pytest.approx(
            sum(score >= percent / 100 for score in scores), rel=0.15, abs=50
        )


def test_pair_count_estimate(spark, tables):
    assert_close_pair_counts(
        collect_sorted_rows(estimates.estimate_pair_count(spark, tables)), tables
    )


def test_pair_count_estimate_grows_undersized_sample(spark, tables):
    estimated_df = pair_count.estimate_pair_count(
        load_valid_lines(spark, tables), range(50, 101, 10), pilot_baskets=40
    )
    assert_close_pair_counts(collect_sorted_rows(estimated_df), tables)


def test_pair_count_estimate_extrapolates_from_sample(spark):
    lines_df = spark.range(60_000).selectExpr(
        "int(id % 2) AS year", "id", "id div 2 AS item"
    )
    [(_, estimate)] = collect_sorted_rows(
        pair_count.estimate_pair_count(lines_df, [100], pilot_baskets=6_000)
    )
    assert estimate != 30_000 and estimate == pytest.approx(30_000, rel=0.1)


@pytest.mark.parametrize("hub_id", [-1, -2, -3])
def test_pair_count_estimate_accounts_for_hub_whether_or_not_sampled(spark, hub_id):
    duplicates_df = spark.range(100_000).selectExpr(
        "int(id % 2) AS year", "id", "id div 2 AS item"
    )
    hot_item_df = spark.range(100_000, 130_000).selectExpr(
        "0", "id", "explode(array(-1, id))"
    )
    # One large basket also contains all their other items, so these baskets are not collapsed into one.
    bulk_and_hub_df = (
        spark.range(100_000, 130_000)
        .selectExpr("0", "-9", "id")
        .union(spark.sql(f"SELECT 1, {hub_id}, -1"))
    )
    [(_, estimate)] = collect_sorted_rows(
        pair_count.estimate_pair_count(
            duplicates_df.union(hot_item_df).union(bulk_and_hub_df), [50]
        )
    )
    assert estimate != 80_000 and estimate == pytest.approx(80_000, rel=0.05)


def test_common_items_threshold_is_fraction_of_lines(spark):
    lines_df = spark.range(200_000).selectExpr(
        "id AS record_id", "if(id % 10 = 0, -1, id % 100) AS item"
    )
    assert [
        approximate.common_items(lines_df, min_share=fraction).count()
        for fraction in (0.001, 0.05)
    ] == [91, 1]


def assert_close_scores(spark, data_dir: str) -> None:
    exact = {
        review_id: similarity
        for review_id, *_, similarity in run_sql(JACCARD_SCORES_SQL, data_dir)[1]
    }
    estimated = collect_sorted_rows(estimates.estimate_jaccard_scores(spark, data_dir))
    assert [(review_id, value is None) for review_id, value in estimated] == sorted(
        (r, s is None) for r, s in exact.items()
    )
    assert all(value == 1 for review_id, value in estimated if exact[review_id] == 1)
    errors = [
        abs(value - exact[review_id])
        for review_id, value in estimated
        if value is not None
    ]
    assert max(errors) <= 0.1 and sum(errors) / len(errors) <= 0.04


def test_jaccard_estimates(spark, tables):
    assert_close_scores(spark, tables)


def test_jaccard_estimates_for_baskets_much_larger_than_sketch(spark, tmp_path):
    item_ranges = [
        (0, 5000),
        (0, 5000),
        (1000, 6000),
        (2500, 4000),
        (4900, 5100),
        (7000, 9000),
    ]
    lines = [
        line
        for record_id, bounds in enumerate(item_ranges)
        for line in make_basket_lines(record_id, 2020, map(str, range(*bounds)))
    ]
    pairs = itertools.product(map(str, range(len(item_ranges))), repeat=2)
    reviews = [
        (review_id, id1, 2020, id2, 2020, None)
        for review_id, (id1, id2) in enumerate(pairs)
    ]
    data_dir = write_tables(tmp_path, purchase_lines=lines, pair_reviews=reviews)
    assert_close_scores(spark, data_dir)
    assert (
        max(
            4 * len(row.hashes)
            for row in sketches.basket_sketches(
                load_valid_lines(spark, data_dir)
            ).collect()
        )
        < 2000
    )


def assert_frequent_items(estimated_counts: dict, counts: Counter) -> None:
    total = counts.total()
    assert {
        item for item, count in counts.items() if count >= 0.002 * total
    } <= estimated_counts.keys()
    assert all(
        counts[item] >= 0.001 * total >= abs(estimate - counts[item])
        for item, estimate in estimated_counts.items()
    )


def test_frequent_items(spark, tables):
    items = (
        row["item"] for row in brute_force.read_table_rows(tables, "purchase_lines")
    )
    counts = Counter(item for item in items if item is not None)
    assert_frequent_items(
        dict(collect_sorted_rows(estimates.approx_frequent_items(spark, tables))),
        counts,
    )


def test_frequent_items_when_cardinality_exceeds_sketch_size(spark):
    item_expr = "string(CASE WHEN id % 3 = 0 THEN -1 WHEN id < 1300 THEN -2 WHEN id % 900 = 1 THEN -3 ELSE id END) AS item"
    lines_df = spark.range(400_000, numPartitions=5).selectExpr(item_expr)
    counts = Counter(lines_df.toArrow()["item"].to_pylist())
    assert_frequent_items(
        dict(collect_sorted_rows(sketches.approx_frequent_items(lines_df, 0.002))),
        counts,
    )


def assert_close_year_overlap(
    estimated: list[tuple], items_by_year: dict[int, set]
) -> None:
    assert [row[:2] for row in estimated] == list(
        itertools.combinations(sorted(items_by_year), 2)
    )
    for year1, year2, items1, items2, similarity in estimated:
        assert (items1, items2) == pytest.approx(
            (len(items_by_year[year1]), len(items_by_year[year2])), rel=0.05
        )
        assert similarity == pytest.approx(
            brute_force.jaccard(items_by_year[year1], items_by_year[year2]), abs=0.05
        )


def test_year_overlap(spark, tables):
    items_by_year = defaultdict(set)
    for (year, _), items in brute_force.baskets(tables).items():
        items_by_year[year] |= items
    assert_close_year_overlap(
        collect_sorted_rows(estimates.approx_year_overlap(spark, tables)), items_by_year
    )


def test_year_overlap_when_cardinality_exceeds_sketch_size(spark, tmp_path):
    items_by_year = {
        2020: set(range(70_000)),
        2021: set(range(30_000, 90_000)),
        2022: set(random.Random(0).sample(range(90_000), 50)),
    }
    lines = [
        line
        for year, items in items_by_year.items()
        for line in make_basket_lines(1, year, map(str, items))
    ]
    assert_close_year_overlap(
        collect_sorted_rows(
            estimates.approx_year_overlap(
                spark, write_tables(tmp_path, purchase_lines=lines)
            )
        ),
        items_by_year,
    )
