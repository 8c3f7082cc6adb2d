"""Tests for selecting stored baskets as join candidates for an incoming batch."""

from unittest import mock

from basketloom.jobs import stores
from basketloom.operators.baskets.building import build_baskets
from basketloom.operators.similarity.measures import Jaccard
from tests.comparing import assert_rows_equal
from tests.shuffles import make_lines_df


def test_prunes_candidates_sharing_only_one_prefix_item(spark, tmp_path):
    common_items = [f"common {i}" for i in range(7)]
    other_items = [f"other {i}" for i in range(7)]
    stored_baskets = {
        (2020, basket_id): common_items + other_items for basket_id in range(10, 20)
    }
    stored_baskets |= {
        (2020, 1): ["rare", *common_items],
        (2020, 2): ["rare", *other_items],
        (2021, 3): ["rare", *common_items],
    }
    index = stores.PrefixStore(spark, str(tmp_path), Jaccard(0.5))
    index.add(build_baskets(make_lines_df(spark, stored_baskets)), 1)
    index.add(
        build_baskets(make_lines_df(spark, {(2021, 4): ["rare", *common_items]})), 2
    )
    assert_rows_equal(index.partners(2).where("id < 10"), [(2020, 1)])

    # If an item has too many incoming entries to compare, every basket within its bound remains a candidate.
    with mock.patch.object(stores, "_COMPARED_ENTRIES", 1):
        assert_rows_equal(
            index.partners(2).where("id < 10"), [(2020, 1), (2020, 2), (2021, 3)]
        )
