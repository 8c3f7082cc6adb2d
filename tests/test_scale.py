"""Scalability tests: physical plan checks and inputs too large for a quadratic algorithm to finish."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from basketloom import settings
from basketloom.operators.common.tuning import prefilter_by_keys
from basketloom.operators.similarity import (
    counting,
    families,
    funnel,
    items,
    joins,
    neighbours,
    scoring,
)
from basketloom.operators.similarity.measures import Jaccard
from basketloom.operators.similarity.sets import collect_sets
from basketloom.plans import baskets as basket_plans
from basketloom.plans import joins as join_plans
from basketloom.sources import files
from basketloom.sources.scratch import materialize, scratch_path, scratch_scope
from tests.comparing import assert_rows_equal, collect_sorted_rows

COPIES = 60_000


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_similarity_join_uses_only_equi_joins_and_no_python_udfs(spark, tables):
    plan = get_final_plan(join_plans.similarity_join(spark, tables))
    assert "SortMergeJoin" in plan
    assert not [
        keyword
        for keyword in ("Cartesian", "NestedLoop", "Python", "SinglePartition")
        if keyword in plan
    ]


def test_scans_prune_unused_columns(spark, small_tables):
    plan = get_final_plan(basket_plans.build_baskets(spark, small_tables))
    assert "struct<record_id:string,item:string,date_text:string>" in plan


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_missing_checkpoint_dir_raises_instead_of_falling_back_to_local_dir():
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(session, "table")


def test_prefilter_checks_size_of_exploded_keys_before_broadcasting(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    df = spark.range(10**6)
    seed_df = materialize(spark.range(1), "seed")
    small_keys_df, large_keys_df = (
        seed_df.selectExpr(f"explode(sequence(id, {count})) AS key")
        for count in (10, 100_000)
    )
    assert prefilter_by_keys(df, small_keys_df.toDF("id"), stored=False).count() == 11
    assert (
        prefilter_by_keys(
            df, large_keys_df.selectExpr("xxhash64(key) AS id"), stored=False
        )
        is df
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "numbers")
    with scratch_scope(spark):
        scoped_files = materialize(outer_df, "numbers").inputFiles()
    assert scoped_files and not any(files.exists(spark, path) for path in scoped_files)
    assert materialize(outer_df, "numbers").count() == 3


def test_results_are_unchanged_after_shuffle_output_loss(spark, small_tables):
    pairs_df = join_plans.write_pairs(spark, small_tables)
    rows_before = sorted(pairs_df.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert rows_before and sorted(pairs_df.collect()) == rows_before


def test_scoring_uses_skew_join_for_hot_set(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    other_sets_df = spark.range(20_000).selectExpr(
        "0 AS year", "id", "explode(array(-1, id)) AS item"
    )
    hot_set_df = spark.range(1).selectExpr("1", "-1", "-1")
    pair_counts_df = (
        joins.similar_sets(collect_sets(other_sets_df.union(hot_set_df)), Jaccard(0.5))
        .groupBy("similarity")
        .count()
    )
    assert "skew=true" in get_final_plan(pair_counts_df)
    assert_rows_equal(pair_counts_df, [(0.5, 20_000)])


@pytest.fixture(
    scope="module", params=[False, True], ids=["equal", "with serial numbers"]
)
def serial_numbers(request) -> bool:
    return request.param


@pytest.fixture(scope="module")
def copies(spark, serial_numbers):
    """Duplicates of one basket, with the same ids in each of three years, giving over ten billion matching pairs."""
    item_expr = (
        "explode(array(-1, -2, id))" if serial_numbers else "explode(array(-1, -2))"
    )
    lines_df = (
        spark.range(3 * COPIES)
        .selectExpr("int(id % 3)", "id div 3", item_expr)
        .toDF("year", "id", "item")
    )
    return collect_sets(lines_df, whole=not serial_numbers)


def test_duplicates_are_counted_without_enumerating_pairs(copies, serial_numbers):
    totals = 3 * COPIES * (COPIES - 1), 3 * COPIES
    expected = [(50, *totals), (100, 0, 0) if serial_numbers else (100, *totals)]
    assert_rows_equal(counting.threshold_sweep(copies, [50, 100]), expected)


def test_duplicates_are_clustered_without_enumerating_pairs(copies):
    assert_rows_equal(
        families.basket_clusters(copies, 0.5).drop("year", "id").distinct(),
        [(0, 0, 3 * COPIES)],
    )


def test_nearest_neighbours_of_duplicates_are_found_without_enumerating_pairs(copies):
    nearest_df = neighbours.nearest_baskets(copies, 3, 0.5)
    assert_rows_equal(
        nearest_df.agg(F.count("*"), F.max("other_id")), [(9 * COPIES, 3)]
    )


def test_hot_prefix_tokens_that_cannot_match_are_pruned(spark):
    ids_df = spark.range(4 * COPIES)
    same_year_df = ids_df.selectExpr(
        "0 AS year", "id", "explode(array(-1, -2, -3, id)) AS item"
    )
    low_overlap_df = ids_df.selectExpr(
        "int(1 + id % 2) AS year", "id", "explode(array(-4, id + 1000000)) AS item"
    )
    assert (
        joins.find_matching_pairs(
            collect_sets(same_year_df.union(low_overlap_df)), Jaccard(0.5)
        ).count()
        == 0
    )


def test_hot_prefix_token_pairs_are_counted_without_enumeration(spark):
    # Each basket has one item common to all baskets, and one shared with a single basket from the other year.
    lines_df = spark.range(4 * COPIES).selectExpr(
        "int(id % 2) AS year", "id", "explode(array(-1, id div 2)) AS item"
    )
    total_pairs = 4 * COPIES * (4 * COPIES - 1) // 2
    cross_year_pairs = (2 * COPIES) ** 2
    duplicate_pairs = 2 * COPIES
    expected = [
        (
            50,
            total_pairs,
            cross_year_pairs,
            cross_year_pairs,
            duplicate_pairs,
            duplicate_pairs,
        ),
        (90, *[duplicate_pairs] * 5),
    ]
    assert_rows_equal(funnel.pruning_funnel(collect_sets(lines_df), [50, 90]), expected)


def test_pruning_funnel_avoids_shuffling_one_row_per_short_basket_pair(
    spark, configure
):
    # Draw from 32 common items so that almost no two baskets have the same suffix.
    configure(
        {settings.PAIR_BUCKET_ROWS.key: 64, "spark.sql.adaptive.enabled": "false"}
    )
    item_expr = (
        "explode(transform(sequence(1, 12), n -> pmod(xxhash64(id, n), 32))) AS item"
    )
    funnel_df = funnel.pruning_funnel(
        collect_sets(
            spark.range(1500).selectExpr("int(id % 2) AS year", "id", item_expr)
        ),
        [80],
    )
    [row], shuffle_records = funnel_df.collect(), 0
    nodes = [funnel_df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            shuffle_records += node.metrics().apply("shuffleRecordsWritten").value()
    assert 0 < shuffle_records < row.after_prefix / 10


@pytest.mark.parametrize("common", [1, 2])
def test_top_pairs_when_baskets_overlap_only_on_items_common_to_all(spark, common):
    item_expr = f"explode(transform(sequence(1, 8), n -> if(n <= {common}, -n, 8 * id + n))) AS item"
    baskets = collect_sets(
        spark.range(200_000).selectExpr("int(id % 2) AS year", "id", item_expr)
    )
    expected = [
        (rank, 0, 0, 1, 2 * rank - 1, common, common / (16 - common))
        for rank in range(1, 101)
    ]
    assert_rows_equal(neighbours.top_pairs(baskets, 100), expected)


@pytest.fixture(scope="module")
def giant_and_small(spark):
    """Two-item baskets, plus one oversized basket containing all of their items."""
    ids_df = spark.range(2 * COPIES)
    return ids_df.selectExpr("0 AS year", "id div 2 AS id", "id AS item").union(
        ids_df.selectExpr("1", "-1", "id")
    )


def test_oversized_basket_is_not_replicated_per_pair(spark, giant_and_small):
    pairs_df = spark.range(COPIES).selectExpr(
        "1 AS year1", "-1L AS id1", "0 AS year2", "id AS id2"
    )
    scores_df = scoring.jaccard_scores(pairs_df, giant_and_small)
    assert_rows_equal(
        scores_df.groupBy("size1", "size2", "overlap").count(),
        [(2 * COPIES, 2, 2, COPIES)],
    )


def test_item_pairs_of_oversized_basket_are_not_enumerated(giant_and_small):
    similar_df = items.similar_items(collect_sets(giant_and_small), 0.9, 2)
    assert collect_sorted_rows(similar_df.groupBy("together").count()) == [(2, COPIES)]


def test_nearest_baskets_are_ranked_in_one_shuffle_when_id_repeats_across_years(spark):
    baskets = [(year, 1, "abc") for year in range(2000, 2009)] + [
        (2010, basket_id, "abd") for basket_id in (2, 3, 4, 5)
    ]
    lines = [
        (year, basket_id, item)
        for year, basket_id, basket_items in baskets
        for item in basket_items
    ]
    collection = collect_sets(
        spark.createDataFrame(lines, "year int, id bigint, item string")
    )
    nearest_df = neighbours.nearest_baskets(collection, 3, 0.3)
    assert_rows_equal(
        nearest_df,
        [
            (year, 1, rank, 2010, rank + 1, 0.5)
            for year in range(2000, 2009)
            for rank in (1, 2, 3)
        ]
        + [
            (2010, basket_id, rank, 1999 + rank, 1, 0.5)
            for basket_id in (2, 3, 4, 5)
            for rank in (1, 2, 3)
        ],
    )
    assert not [
        line
        for line in get_final_plan(nearest_df).splitlines()
        if "Exchange hash" in line and "id2" in line
    ]
