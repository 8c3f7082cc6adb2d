"""Count the basket pairs that remain after each filter of the similarity join.

The first token that two sets share determines the outcome of every filter at every threshold. The counts are therefore
aggregated from *collisions*: pairs of sets with each set's remaining token count at that token, and the number of
basket ``pairs`` that they represent.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    transform,
    when,
)

from basketloom import settings
from basketloom.operators.common.sides import join_sides
from basketloom.operators.similarity.counting import (
    find_links_with_counts,
    shared_ids,
    sum_by_key,
    sum_by_threshold,
)
from basketloom.operators.similarity.measures import Jaccard
from basketloom.operators.similarity.prefixes import (
    TokenIndex,
    passes_positional_filter,
    postings,
    passes_size_filter,
)
from basketloom.operators.similarity.sets import SetCollection
from basketloom.sources.scratch import materialize

# ``cross_pairs`` counts the subset of ``pairs`` whose baskets differ in both year and id.
_COLLISION_COLUMNS = ("rest1", "rest2", "size1", "size2", "pairs", "cross_pairs")


def _index(sets: DataFrame, min_overlap: Column) -> DataFrame:
    """Build the sets' postings, with each posting's preceding tokens in ``before`` (null for large sets)."""
    is_short = col("size") <= settings.LARGE_BASKET_ITEMS.get(sets.sparkSession)
    index = postings(
        sets.withColumn("before", when(is_short, col("tokens"))), min_overlap
    )
    return index.withColumn("before", F.slice("before", 1, col("pos")))


def _find_first_collisions(
    collection: SetCollection, index: DataFrame, crowded: bool = False
) -> DataFrame:
    """Return each pair of sets that share an indexed token, including self-pairs, at their first shared token.

    Pairs of short sets are deduplicated within the join by checking for an earlier shared token. Only pairs that
    include a large set need a shuffle to deduplicate.
    """
    # Large sets only need to know whether the other set is short, so a flag keeps ``before`` out of that join.
    token_index = TokenIndex(
        collection, index.withColumn("short", isnotnull("before")), crowded
    )

    def add_pair_counts(matches: DataFrame) -> DataFrame:
        return (
            matches.where("node1 != node2 OR copies1 > 1")
            .withColumn(
                "pairs",
                expr(
                    "if(node1 = node2, copies1 * (copies1 - 1) div 2, copies1 * copies2)"
                ),
            )
            .withColumn("cross_pairs", expr("if(year1 = year2, 0, pairs)"))
            .select("node1", "node2", *_COLLISION_COLUMNS)
        )

    short_matches = token_index.matches(index.where("before IS NOT NULL"), lit(True))
    large_matches = token_index.matches(index.where("before IS NULL"), lit(True))
    return add_pair_counts(
        short_matches.where("node1 <= node2 AND NOT arrays_overlap(before1, before2)")
    ).union(
        add_pair_counts(large_matches.where("node1 <= node2 OR short2")).groupBy(
            "node1", "node2"
        )
        # Only ``rest1`` and ``rest2`` vary within a pair, and both are largest at the first shared token.
        .agg(*(F.max(name).alias(name) for name in _COLLISION_COLUMNS))
    )


def _build_cancelling_collisions(
    pairs: DataFrame, sets: DataFrame, key: str
) -> DataFrame:
    """Build collisions with negated counts that cancel these pairs at their sets' first shared token, if any."""
    sets = sets.select(key, "size", "tokens")
    pairs = pairs.selectExpr(
        f"{key}1", f"{key}2", "-pairs AS pairs", "-cross_pairs AS cross_pairs"
    )
    remaining_exprs = (
        f"size(tokens{side}) - array_position(tokens{side}, token) + 1 AS rest{side}"
        for side in (1, 2)
    )
    return (
        join_sides(pairs, sets, sets, [key], stored=False)
        .withColumn("token", get(array_intersect("tokens1", "tokens2"), 0))
        .selectExpr("*", *remaining_exprs)
    )


def _find_all_collisions(
    collection: SetCollection, min_overlap: Column
) -> list[DataFrame]:
    """Return collision DataFrames whose counts sum to all basket pairs that share a prefix token.

    Pairs are not enumerated from the first hot token onward. Sets with such tokens in their prefix are grouped by that
    tail and counted in bulk, then the pairs that already collided on an earlier token are subtracted. Groups that
    share a hot token are still compared with each other, but this needs no shuffle.
    """
    index = _index(collection.sets, min_overlap)
    hot_tokens = (
        index.groupBy("token")
        .count()
        .where(col("count") > settings.PAIR_BUCKET_ROWS.get(index.sparkSession))
    )
    first_hot_token = hot_tokens.agg(F.min("token")).first()[0]
    if first_hot_token is None:
        return [_find_first_collisions(collection, index)]

    is_before_hot = col("token") < first_hot_token
    tail = F.filter("tokens", lambda token: token >= first_hot_token)
    sets_with_tail = collection.sets.where(size(tail) >= min_overlap)
    tails = sets_with_tail.withColumn("tokens", tail)
    # Mask the tokens beyond the prefix, since only their count matters.
    masked_tokens = transform(
        "tokens",
        lambda token, pos: when(size("tokens") - pos >= min_overlap, token).otherwise(
            0
        ),
    )
    grouped_tails = tails.groupBy("year", "size", masked_tokens.alias("tokens"))
    grouped_tails = grouped_tails.agg(
        F.min("node").alias("node"), F.sum("copies").alias("copies")
    )
    return [
        _find_first_collisions(collection, index.where(is_before_hot)),
        _find_first_collisions(
            collection,
            _index(materialize(grouped_tails, "tails"), min_overlap),
            crowded=True,
        ),
        _build_cancelling_collisions(
            _find_first_collisions(
                collection, _index(sets_with_tail, min_overlap).where(is_before_hot)
            ),
            tails,
            "node",
        ),
    ]


def _aggregate_stage_counts(percent: int) -> Column:
    """Build an aggregate over collisions that counts the pairs remaining after each filter at one threshold."""
    measure = Jaccard(percent / 100)
    in_prefix1, in_prefix2 = (
        col(f"rest{side}") >= measure.least_overlap(col(f"size{side}"))
        for side in (1, 2)
    )
    cross_pairs = when(in_prefix1 & in_prefix2, col("cross_pairs"))
    return struct(
        lit(percent).alias("percent"),
        F.sum(when(in_prefix1 & in_prefix2, col("pairs"))).alias("after_prefix"),
        F.sum(cross_pairs).alias("after_year"),
        F.sum(when(passes_size_filter(measure), cross_pairs)).alias("after_length"),
        F.sum(when(passes_positional_filter(measure), cross_pairs)).alias(
            "after_position"
        ),
    )


def pruning_funnel(collection: SetCollection, percents: Sequence[int]) -> DataFrame:
    """Count the pairs left after the prefix, year, length and position filters, and the ``matches``, per threshold."""
    loosest_measure = Jaccard(min(percents) / 100)
    matches = find_links_with_counts(collection, loosest_measure.threshold).selectExpr(
        "level", "pairs AS matches"
    )
    same_id_pairs = shared_ids(collection).where("set_key1 < set_key2")
    same_id_pairs = same_id_pairs.selectExpr(
        "set_key1", "set_key2", "0 AS pairs", "shared_ids AS cross_pairs"
    )
    collision_dfs = _find_all_collisions(
        collection, loosest_measure.least_overlap(col("size"))
    )
    collision_dfs.append(
        _build_cancelling_collisions(same_id_pairs, collection.sets, "set_key")
    )
    collisions = reduce(
        DataFrame.union, (df.select(*_COLLISION_COLUMNS) for df in collision_dfs)
    )
    stage_counts = collisions.agg(
        array(*map(_aggregate_stage_counts, percents)).alias("stages")
    ).select(inline("stages"))
    return sum_by_key(
        stage_counts.unionByName(
            sum_by_threshold(matches, percents), allowMissingColumns=True
        ),
        "percent",
    )
