"""Bounded-size sketches for estimating similarities and item frequencies."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    least,
    lit,
    sort_array,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from basketloom.operators.baskets.building import BASKET_KEYS
from basketloom.operators.common.ranking import top_n_per_group
from basketloom.operators.common.sides import join_sides
from basketloom.operators.common.tuning import with_columns_once
from basketloom.operators.similarity.counting import year_pairs

# Per-task sketches are first merged into this many groups, so that no single task receives all of them.
_NUM_MERGE_GROUPS = 256


def basket_sketches(lines: DataFrame, num_hashes: int = 480) -> DataFrame:
    """Build a bottom-k sketch per basket: its smallest 32-bit item ``hashes``, and whether the sketch is ``full``.

    At the default ``num_hashes``, a sketch takes under 2 KB and its estimates have a standard error of at most 0.023.
    """
    hashed = (
        lines.where(isnotnull("item"))
        .select(*BASKET_KEYS, F.hash("item").alias("hash"))
        .distinct()
    )
    return (
        top_n_per_group(hashed, num_hashes, BASKET_KEYS, ["hash"])
        .groupBy(*BASKET_KEYS)
        .agg(
            sort_array(collect_list("hash")).alias("hashes"),
            (count("*") == num_hashes).alias("full"),
        )
    )


def estimate_jaccard_scores(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Add a Jaccard similarity ``estimate`` to basket pairs, or null if either basket has no stored sketch.

    The cutoff is the lowest maximum hash of any full sketch in the pair. Both sketches are complete up to that
    value, so those hashes are a uniform sample of the union.
    """
    cutoff_sql = "coalesce(least(if(full1, array_max(hashes1), NULL), if(full2, array_max(hashes2), NULL)), 2147483647)"
    intersection_size_sql = "array_size(array_intersect(hashes1, hashes2))"
    union_size_sql = (
        "array_size(filter(array_union(hashes1, hashes2), hash -> hash <= horizon))"
    )
    joined = with_columns_once(
        join_sides(pairs, sketches, sketches, BASKET_KEYS, "left"),
        horizon=expr(cutoff_sql),
    )
    return joined.select(
        *pairs.columns,
        expr(f"{intersection_size_sql} / {union_size_sql}").alias("estimate"),
    )


def approx_frequent_items(lines: DataFrame, min_share: float) -> DataFrame:
    """Return ``(item, estimate)`` for every item on at least ``min_share`` of the lines, and none below half of that.

    Builds mergeable frequent-item sketches (Misra and Gries, 1982) in one pass, without shuffling per-item counts.
    Regardless of row order, the error of an estimate is less than ``min_share / 4`` times the number of lines.
    """
    max_items_tracked = math.ceil(16 / min_share)
    partial_sketches = (
        lines.where(isnotnull("item"))
        .select("item", (spark_partition_id() % _NUM_MERGE_GROUPS).alias("group"))
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(item, {max_items_tracked}) AS sketch"),
            count("*").alias("lines"),
        )
    )
    # Group by a constant key so that empty partitions do not emit empty sketches, which Spark cannot merge.
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("lines").alias("lines"),
        )
        .selectExpr(
            "lines",
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))",
        )
        .where(col("count") >= 0.75 * min_share * col("lines"))
        .select("item", col("count").alias("estimate"))
    )


def year_sketches(lines: DataFrame, log_entries: int = 14) -> DataFrame:
    """Build a mergeable Theta ``sketch`` of the items sold in each year, with about ``2 ** log_entries`` hashes."""
    # Hash the items first, because the sketch would otherwise ignore empty strings.
    sketch = theta_sketch_agg(xxhash64("item"), log_entries).alias("sketch")
    return lines.where(isnotnull("item")).groupBy("year").agg(sketch)


def estimate_year_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct item counts and the Jaccard similarity of the item sets for each pair of years."""
    overlap = theta_sketch_estimate(theta_intersection("sketch1", "sketch2"))
    items1 = theta_sketch_estimate("sketch1")
    items2 = theta_sketch_estimate("sketch2")
    similarity = least(overlap / (items1 + items2 - overlap), lit(1.0))
    return join_sides(year_pairs(sketches), sketches, sketches, ["year"]).select(
        "year1",
        "year2",
        items1.alias("items1"),
        items2.alias("items2"),
        similarity.alias("similarity"),
    )
