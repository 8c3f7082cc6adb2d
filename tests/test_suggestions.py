"""Tests for item suggestions based on association rules."""

from basketloom.operators.baskets.building import build_baskets
from basketloom.operators.baskets.completion import AssociationRules
from tests.comparing import assert_rows_equal
from tests.shuffles import make_lines_df, recorded_shuffles, get_shuffle_columns


def test_rules_and_votes_are_shuffled_in_numeric_form(spark):
    training_baskets = {
        (2020, basket_id): items
        for basket_id, items in enumerate(["abc", "abc", "ab", "ab", "ad", "e"])
    }
    with recorded_shuffles() as shuffles:
        rules = AssociationRules.learn(
            build_baskets(make_lines_df(spark, training_baskets))
        )
    assert shuffles and not any("item2" in columns for columns in shuffles)
    assert dict(rules.items.dtypes)["key"] == "int"

    query_baskets = [
        (2023, basket_id, list(items))
        for basket_id, items in enumerate(["a", "bz", "ab", "z", ""])
    ]
    suggestions_df = rules.suggest(
        spark.createDataFrame(
            query_baskets, "year int, id bigint, basket array<string>"
        ),
        3,
    )
    assert not any(
        "votes" in columns for columns in get_shuffle_columns(suggestions_df)
    )
    assert_rows_equal(
        suggestions_df.select("id", "suggestions"),
        list(enumerate([["b", "c"], ["a", "c"], ["c"], [], []])),
    )
