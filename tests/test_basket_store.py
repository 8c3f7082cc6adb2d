"""Tests for the shuffle cost and results of merging into the basket store."""

from basketloom.jobs.stores import BasketStore
from tests.comparing import assert_rows_equal
from tests.shuffles import make_lines_df, recorded_shuffles


def test_initial_load_shuffles_once_and_keyed_read_returns_only_requested_baskets(
    spark, tmp_path
):
    store = BasketStore(spark, str(tmp_path))
    with recorded_shuffles() as shuffles:
        store.merge(
            make_lines_df(spark, {(2020, basket_id): "ab" for basket_id in range(100)})
        )
    assert len(shuffles) == 1

    version = store.merge(
        make_lines_df(spark, {(2020, 3): "bc", (2020, 50): "a", (2021, 3): "d"})
    )
    expected_changes = [(2020, 3, ["a", "b", "c"], 1), (2021, 3, ["d"], 1)]
    assert_rows_equal(store.table.changes(version), expected_changes)
    keys_df = spark.createDataFrame(
        [(2020, 3), (2021, 3), (2020, 97)], "year int, id bigint"
    )
    assert_rows_equal(
        store.table.read(keys=keys_df), [*expected_changes, (2020, 97, ["a", "b"], 2)]
    )
