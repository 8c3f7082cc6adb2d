"""Tests for the exact similarity join, using handwritten and property-based cases."""

import itertools

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, explode, lit

from basketloom.functions.text import format_score
from basketloom.operators.baskets.lines import prepare_lines
from basketloom.operators.similarity.joins import any_year_join, similarity_join
from basketloom.operators.similarity.neighbours import top_pairs
from basketloom.operators.similarity.sets import collect_sets
from basketloom.plans import families, judged_pairs
from tests import brute_force
from tests.comparing import assert_rows_equal, collect_sorted_rows


def make_baskets_df(spark, *baskets):
    return spark.createDataFrame(
        [(basket_id, year, list(items)) for basket_id, year, items in baskets],
        "id long, year int, item array<string>",
    )


CASES = {
    "same year never matches": (
        [(1, 10, "abc"), (2, 10, "acd"), (3, 11, "abcd")],
        0.5,
        [(1, 3, 0.75), (2, 3, 0.75)],
    ),
    "threshold is inclusive": ([(1, 10, "abc"), (3, 11, "abcd")], 0.75, [(1, 3, 0.75)]),
    "just above the score": ([(1, 10, "abc"), (3, 11, "abcd")], 0.76, []),
    "threshold that floats overshoot": (
        [(1, 10, "abcdefghijklmnopqrstuvwxy"), (2, 11, "stuvwxy")],
        0.28,
        [(1, 2, 0.28)],
    ),
    "repeats count once and case matters": (
        [(1, 10, "aab"), (2, 11, "ab"), (3, 12, "AB")],
        1,
        [(1, 2, 1.0)],
    ),
    "an id keeps its best score": (
        [(1, 10, "ab"), (1, 11, "abc"), (2, 12, "ab")],
        0.5,
        [(1, 2, 1.0)],
    ),
    "null items match nothing": (
        [(1, 10, [None]), (2, 11, [None]), (3, 12, [])],
        0.5,
        [],
    ),
}


@pytest.mark.parametrize(
    ("baskets", "threshold", "expected"), CASES.values(), ids=CASES
)
def test_similarity_join_returns_expected_pairs(spark, baskets, threshold, expected):
    assert_rows_equal(
        similarity_join(make_baskets_df(spark, *baskets), threshold), expected
    )


def test_supports_custom_columns_and_optional_cross_group_constraint(spark):
    rows = [("x", "north", 1), ("x", "north", 2), ("y", "north", 1), ("z", "south", 2)]
    tags_df = spark.createDataFrame(rows, "name string, shop string, tag int")
    assert_rows_equal(
        similarity_join(tags_df, 0.5, "name", "tag", across="shop"), [("x", "z", 0.5)]
    )
    assert_rows_equal(
        similarity_join(tags_df, 0.5, "name", "tag", across=None),
        [("x", "y", 0.5), ("x", "z", 0.5)],
    )


@pytest.mark.parametrize("threshold", [0, -1, 1.5, float("nan")])
def test_rejects_out_of_range_threshold(spark, threshold):
    with pytest.raises(ValueError, match="threshold"):
        similarity_join(make_baskets_df(spark), threshold)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    baskets=st.dictionaries(
        st.tuples(st.integers(0, 40), st.integers(0, 2)),
        st.frozensets(st.sampled_from("abcdefghijklmn"), min_size=1),
        min_size=30,
    ),
    percent=st.integers(1, 100),
)
def test_pruned_join_matches_brute_force(spark, baskets, percent):
    max_scores = {}
    for (id1, year1), (id2, year2) in itertools.combinations(sorted(baskets), 2):
        score = brute_force.jaccard(baskets[id1, year1], baskets[id2, year2])
        if id1 != id2 and year1 != year2 and score >= percent / 100:
            max_scores[id1, id2] = max(score, max_scores.get((id1, id2), 0))
    actual_df = similarity_join(
        make_baskets_df(spark, *((*key, items) for key, items in baskets.items())),
        percent / 100,
    )
    assert_rows_equal(actual_df, [(*ids, score) for ids, score in max_scores.items()])


def test_top_pairs_includes_pairs_with_single_shared_item(spark):
    baskets_df = make_baskets_df(
        spark, (1, 10, "abcdefghijklmnopqrst"), (2, 11, "t"), (3, 12, "t"), (4, 12, "z")
    )
    actual_df = top_pairs(
        collect_sets(baskets_df.withColumn("item", explode("item"))), 5
    )
    assert_rows_equal(
        actual_df, [(1, 10, 1, 11, 2, 1, 0.05), (2, 10, 1, 12, 3, 1, 0.05)]
    )


def test_any_year_join_rejects_baskets_prepared_for_cross_year_join(spark):
    baskets = collect_sets(
        make_baskets_df(spark, (1, 10, "a")).withColumn("item", explode("item"))
    )
    with pytest.raises(ValueError, match="without 'year'"):
        any_year_join(baskets, 0.5)


def test_representative_baskets_match_sequential_selection(spark, tables):
    expected = brute_force.select_representatives(brute_force.baskets(tables), 0.7)
    assert_rows_equal(families.representative_baskets(spark, tables), expected)


def test_pairs_are_sorted_numerically(spark, small_tables):
    ids = [
        (row.id1, row.id2)
        for row in judged_pairs.sort_pairs(spark, small_tables).collect()
    ]
    assert ids == sorted(ids) != sorted(ids, key=str)


def test_format_score_matches_python_repr(spark):
    scores = [
        1.0,
        0.75,
        2 / 3,
        0.001,
        0.0005,
        1 / 3000,
        0.0001,
        5e-05,
        1 / 30000,
        1.25e-10,
    ]
    formatted_df = (
        spark.range(1)
        .select(explode(lit(scores)).alias("score"))
        .withColumn("text", format_score(col("score")))
    )
    assert dict(collect_sorted_rows(formatted_df)) == {
        score: repr(score) for score in scores
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_id_and_year_parsing_is_independent_of_ansi_mode(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = [
        ("007", "99/99/2010", 7, 2010, None),
        (" -7 ", "1/1/10 3/4/5", -7, 10, None),
        ("3000000000", "2010-01-12", 3_000_000_000, None, "date"),
        ("1.0", "1/1/2010.0", None, None, "id"),
        (str(2**63), " 1/1/2010", None, None, "id"),
        (None, f"1/1/{2**31}", None, None, "id"),
    ]
    lines_df = spark.createDataFrame(
        [row[:2] for row in expected], "record_id string, date_text string"
    )
    assert_rows_equal(prepare_lines(lines_df, "keep"), expected)


def test_downstream_filter_does_not_bypass_line_validation(spark):
    lines_df = spark.createDataFrame(
        [("1", "a", "1/1/2020"), ("C8", None, "1/1/2020")],
        "record_id string, item string, date_text string",
    )
    with pytest.raises(PySparkException, match="Invalid id.*C8"):
        prepare_lines(lines_df).where("item IS NOT NULL").count()
