"""Approximate queries with known error bounds, for purchase logs where exact queries are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from basketloom.operators.similarity import approximate, pair_count, sketches
from basketloom.plans.judged_pairs import judged_pairs
from basketloom.plans.purchase_log import (
    MATCH_THRESHOLD,
    purchase_lines,
    load_valid_lines,
)
from basketloom.sources.scratch import scratch_path, write_table
from basketloom.sources.tables import load_table


def approx_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cross-year matches with high recall and exact scores, using a compact index and no item dictionary."""
    common_items = approximate.common_items(purchase_lines(spark, data_dir))
    return approximate.approx_similarity_join(
        load_valid_lines(spark, data_dir), common_items, MATCH_THRESHOLD
    )


def approx_cart_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each cart's five approximate nearest neighbours among historical baskets with similarity >= 0.3."""
    carts = load_table(spark, data_dir, "open_carts")
    common_items = approximate.common_items(purchase_lines(spark, data_dir))
    return approximate.find_approx_neighbours(
        carts, load_valid_lines(spark, data_dir), common_items, count=5, threshold=0.3
    )


def estimate_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many pairs the similarity join would return at thresholds from 50% to 100%."""
    return pair_count.estimate_pair_count(
        load_valid_lines(spark, data_dir), range(50, 101, 10)
    )


def estimate_jaccard_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Jaccard similarity of each reviewed pair from stored sketches of at most 2 KB per basket."""
    basket_sketches = write_table(
        sketches.basket_sketches(load_valid_lines(spark, data_dir)),
        scratch_path(spark, "basket-sketches"),
    )
    return sketches.estimate_jaccard_scores(
        judged_pairs(spark, data_dir), basket_sketches
    ).select("review_id", "estimate")


def approx_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for heavy hitters: items that appear on at least 0.2% of all lines and would skew a join."""
    return sketches.approx_frequent_items(
        purchase_lines(spark, data_dir), min_share=0.002
    )


def approx_year_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap in distinct items for each pair of years from one stored sketch per year."""
    year_sketches = write_table(
        sketches.year_sketches(load_valid_lines(spark, data_dir)),
        scratch_path(spark, "year-sketches"),
    )
    return sketches.estimate_year_overlap(year_sketches)
