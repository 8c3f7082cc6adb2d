"""Similarity scoring for pairs of sets, and report formatting for scored pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    format_string,
    greatest,
    isnotnull,
    least,
    when,
)

from basketloom import settings
from basketloom.functions.text import format_score
from basketloom.operators.baskets.building import BASKET_KEYS, build_baskets
from basketloom.operators.common.sides import add_side_suffix, join_sides
from basketloom.operators.common.skew import lookup
from basketloom.operators.common.tuning import prefilter_by_keys, with_columns_once
from basketloom.operators.similarity.measures import Jaccard, jaccard_similarity
from basketloom.sources.scratch import materialize

_SHARED_ITEMS_SQL = "array_size(array_intersect(tokens1, tokens2))"
_SHARED_WEIGHT_SQL = """
    aggregate(
        map_values(map_zip_with(
            map_from_arrays(tokens1, weights1),
            map_from_arrays(tokens2, weights2),
            (token, weight1, weight2) -> least(coalesce(weight1, 0D), coalesce(weight2, 0D)))),
        0D,
        (total, weight) -> total + weight)
"""


def with_overlap(
    pairs: DataFrame,
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    stored: bool = True,
    similar_sizes: bool = False,
) -> DataFrame:
    """Join both sets to each pair with :func:`join_sides` and add their ``overlap``.

    The cost per pair should scale with its smaller set. Unless the pairs are known to have ``similar_sizes``, a long
    set's tokens are therefore never copied to its pairs: the smaller set's tokens are semi-joined against them
    instead, and the token columns are omitted from the result.
    """
    is_long = col("size") > settings.LONG_SET_ITEMS.get(pairs.sparkSession)
    if similar_sizes or all(df.where(is_long).isEmpty() for df in {left, right}):
        overlap = expr(
            _SHARED_WEIGHT_SQL if "weights" in left.columns else _SHARED_ITEMS_SQL
        )
        return with_columns_once(
            join_sides(pairs, left, right, keys, how, stored), overlap=overlap
        )

    masked_sides = [
        df.withColumn("tokens", when(~is_long, col("tokens"))) for df in (left, right)
    ]
    scored = join_sides(pairs, *masked_sides, keys, how, stored).withColumn(
        "overlap", expr(_SHARED_ITEMS_SQL)
    )
    scored = materialize(scored.drop("tokens1", "tokens2"), "scored")
    join_keys = {side: [f"{key}{side}" for key in keys] for side in (1, 2)}
    sets_by_side = {1: left, 2: right}

    def find_shared_tokens(
        small_side: int, large_side: int, condition: str
    ) -> DataFrame:
        probe_tokens = (
            scored.where(f"overlap IS NULL AND {condition}")
            .select(*join_keys[1], *join_keys[2])
            .distinct()
            .join(
                add_side_suffix(sets_by_side[small_side], small_side),
                join_keys[small_side],
            )
            .select(
                *join_keys[1],
                *join_keys[2],
                explode(f"tokens{small_side}").alias("token"),
            )
        )
        long_set_tokens = (
            sets_by_side[large_side]
            .where(is_long)
            .select(*keys, explode("tokens"))
            .toDF(*join_keys[large_side], "token")
        )
        return probe_tokens.join(
            long_set_tokens.hint("merge"),
            [*join_keys[large_side], "token"],
            "left_semi",
        )

    shared_counts = (
        find_shared_tokens(1, 2, "size1 <= size2")
        .unionByName(find_shared_tokens(2, 1, "size1 > size2"))
        .groupBy(*join_keys[1], *join_keys[2])
        .agg(count("*").cast("int").alias("_shared"))
    )
    overlap = expr(
        "if(size1 IS NULL OR size2 IS NULL, NULL, coalesce(overlap, _shared, 0))"
    )
    return (
        lookup(scored, shared_counts, [*join_keys[1], *join_keys[2]], "left")
        .withColumn("overlap", overlap)
        .drop("_shared")
    )


def jaccard_scores(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``size1``, ``size2``, ``overlap`` and ``similarity`` to basket pairs ``(year1, id1, year2, id2)``.

    No threshold is applied and every pair is kept. Columns that depend on a basket missing from ``lines`` are null.
    """
    exploded_keys = expr(
        "inline(array(struct(year1 AS year, id1 AS id), struct(year2 AS year, id2 AS id)))"
    )
    referenced_keys = pairs.select(exploded_keys).distinct()
    lines = prefilter_by_keys(
        lines.where(isnotnull("item")), referenced_keys, stored=False
    )
    baskets = build_baskets(lines).withColumnRenamed("basket", "tokens")
    baskets = materialize(baskets.join(referenced_keys, list(BASKET_KEYS)), "baskets")
    scored = with_overlap(pairs, baskets, baskets, BASKET_KEYS, "left")
    return scored.select(
        *pairs.columns,
        "size1",
        "size2",
        "overlap",
        jaccard_similarity().alias("similarity"),
    )


def filter_by_threshold(scored: DataFrame, threshold: float) -> DataFrame:
    """Keep the pairs whose ``similarity`` is at least the threshold."""
    return scored.where(col("similarity") >= Jaccard(threshold).threshold)


def deduplicate_pairs(scored: DataFrame) -> DataFrame:
    """Return one ``(id1, id2, similarity)`` row per id pair, smaller id first, with its highest score across years."""
    ordered_ids = least("id1", "id2").alias("id1"), greatest("id1", "id2").alias("id2")
    return scored.groupBy(*ordered_ids).agg(F.max("similarity").alias("similarity"))


def sort_pairs(pairs: DataFrame) -> DataFrame:
    """Sort pairs numerically by their ids, across all partitions."""
    return pairs.orderBy("id1", "id2")


def format_pairs(pairs: DataFrame) -> DataFrame:
    """Format each pair as an ``(id1,id2):similarity`` string in a ``value`` column, without rounding."""
    return pairs.select(
        format_string(
            "(%s,%s):%s", "id1", "id2", format_score(col("similarity"))
        ).alias("value")
    )
