"""Tests for skew-aware joins, ranking and graph algorithms."""

import random
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from basketloom import settings
from basketloom.operators.common import graph
from basketloom.operators.common.graph import (
    connected_components,
    find_greedily_covered_nodes,
)
from basketloom.operators.common.ranking import with_position
from basketloom.operators.common.skew import salted_join, lookup
from tests.comparing import assert_rows_equal, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def largest_partition_fraction(df) -> float:
    sizes = [
        count
        for _, count in collect_sorted_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_distributes_hot_key_and_matches_plain_join(spark, configure, how):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 10 < 8 THEN 0 WHEN id % 10 = 8 THEN id % 70 END AS key"
    )
    lookup_df = spark.range(50).selectExpr("id AS key", "-id AS value")
    assert_rows_equal(
        lookup(df, lookup_df, ["key"], how),
        collect_sorted_rows(df.join(lookup_df, "key", how)),
    )
    assert largest_partition_fraction(lookup(df, lookup_df, ["key"], how)) < 0.25


def test_lookup_uses_lower_salting_threshold_for_wide_rows(spark, configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", settings.LOOKUP_BUCKET_ROWS.key: 10_000}
    )
    df = spark.range(3000).selectExpr("id", "id DIV 3000 AS key")
    lookup_df = spark.range(50).toDF("key")
    assert largest_partition_fraction(lookup(df, lookup_df, ["key"])) == 1
    assert largest_partition_fraction(lookup(df, lookup_df, ["key"], wide=True)) < 0.25


def test_salted_join_distributes_matches_of_single_row(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    left_df = spark.range(3).selectExpr("id AS key")
    right_df = spark.range(2000).selectExpr("if(id < 2, id + 1, 0) AS key", "id")
    assert_rows_equal(
        salted_join(left_df, right_df, ["key"]), collect_sorted_rows(right_df)
    )
    assert largest_partition_fraction(salted_join(left_df, right_df, ["key"])) < 0.25


def test_with_position_handles_groups_spanning_partitions(spark):
    df = spark.range(5000).selectExpr(
        "nullif(least(id % 10, 2), 1) AS part", "id * 7919 % 5000 AS value"
    )
    expected_df = df.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY part ORDER BY value) - 1",
        "count(*) OVER (PARTITION BY part)",
    )
    assert_rows_equal(
        with_position(df, ["value"], ["part"]), collect_sorted_rows(expected_df)
    )


def test_connected_components_on_long_chain_star_and_isolated_edges(spark):
    chain = [(node, node + 1) for node in range(900)]
    star = [(-(2**62), node) for node in range(1000, 1500)]
    isolated_edges = [(node, node + 1) for node in range(2000, 2100, 2)] * 2 + [
        (3000, 3000)
    ]
    components_df = connected_components(
        spark.createDataFrame(chain + star + isolated_edges, "node1 long, node2 long")
    )
    expected = [(0, 901), (-(2**62), 501), (3000, 1)] + [
        (node, 2) for node in range(2000, 2100, 2)
    ]
    assert_rows_equal(
        components_df.groupBy("component")
        .agg(F.min("node"), F.count("*"))
        .drop("component"),
        expected,
    )


def test_partitioned_greedy_cover_matches_sequential_result(spark, configure):
    configure({settings.EDGES_PER_TASK.key: 100})
    rng = random.Random(0)
    edges = {tuple(sorted(rng.sample(range(200), 2))) for _ in range(400)} | {
        (node, node + 1) for node in range(150, 400)
    }
    covered = set()
    for earlier, later in sorted(edges, key=lambda edge: edge[1]):
        if earlier not in covered:
            covered.add(later)
    edges_df = spark.createDataFrame(
        [(-earlier, -later, later) for earlier, later in edges],
        "earlier long, later long, place int",
    )
    assert_rows_equal(
        find_greedily_covered_nodes(edges_df), [(-node,) for node in covered]
    )


def test_greedy_cover_iterations_depend_on_longest_chain_not_partition_count(
    spark, configure
):
    configure({settings.EDGES_PER_TASK.key: 200})
    chains_df = spark.range(2400).selectExpr(
        "id AS earlier", "id + 600 AS later", "id AS place"
    )
    with mock.patch.object(graph, "_shares", wraps=graph._shares) as partition_spy:
        assert_rows_equal(
            find_greedily_covered_nodes(chains_df),
            [(node,) for node in range(3000) if node // 600 % 2],
        )
    assert partition_spy.call_count <= 3
