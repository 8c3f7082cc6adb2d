"""Estimate the number of pairs the similarity join would return from the matches of a sample.

The sample is matched against *all* baskets, so a hub (a basket in very many pairs) is detected through its neighbours
even if it is not sampled itself. Each pair is attributed to the endpoint with fewer other matches, where its sampling
weight adds the least variance.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    pmod,
    signum,
    sqrt,
    struct,
    xxhash64,
)

from basketloom.operators.baskets.building import BASKET_KEYS, basket_items
from basketloom.operators.common.sides import join_sides
from basketloom.operators.similarity.counting import sum_by_threshold, with_pair_counts
from basketloom.operators.similarity.measures import Jaccard
from basketloom.operators.similarity.search import BasketSearch
from basketloom.operators.similarity.sets import SetCollection, collect_sets
from basketloom.sources.scratch import materialize


def _sample_links(
    collection: SetCollection, search: BasketSearch, sample_rate: float
) -> DataFrame:
    """Sample sets and return all their matches, with the sampled set on side 1 and its probability in ``chance1``.

    The inclusion probability grows with the square of a set's ``copies``, as does the number of basket pairs that its
    matches can represent.
    """
    uniform_hash = pmod(xxhash64(F.min(struct(*BASKET_KEYS))), 1 << 40) / (1 << 40)
    inclusion_prob = least(sample_rate * F.pow(count("*"), 2), lit(1.0))
    sampled_keys = (
        collection.members.groupBy("set_key")
        .agg(uniform_hash.alias("lot"), inclusion_prob.alias("chance"))
        .where("lot < chance")
    )
    sample = materialize(
        collection.sets.join(sampled_keys.drop("lot"), "set_key"), "sample"
    )
    matches = with_pair_counts(
        collection, search.similar_sets(sample, col("year1") != col("year2"))
    )
    return materialize(
        matches.select(
            "set_key1", "set_key2", "copies1", "copies2", "chance1", "level", "pairs"
        ),
        "links",
    )


def _estimate_pair_counts(
    links: DataFrame, percents: Sequence[int], sample_rate: float
) -> DataFrame:
    """Return ``(percent, estimate, variance)`` using the Horvitz-Thompson (1952) estimator."""
    endpoints = links.selectExpr(
        "stack(2, set_key1, 0, 1, set_key2, 1, 0) AS (set_key, hit, drawn)"
    )
    hit_counts = materialize(
        endpoints.groupBy("set_key").agg(
            F.sum("hit").alias("hits"), F.max("drawn").alias("drawn")
        ),
        "seen",
    )
    # Exclude the pair itself from both endpoints' hits so that the attribution is symmetric, and therefore unbiased.
    weighted_degree1 = expr("(hits1 - drawn2 + 1) * pow(copies2, 2)")
    weighted_degree2 = expr("hits2 * pow(copies1, 2)")
    cumulative_pairs = "sum(pairs) OVER (PARTITION BY set_key1 ORDER BY level DESC)"
    level_estimates = (
        join_sides(links, hit_counts, hit_counts, ["set_key"])
        .groupBy("set_key1", "chance1", "level")
        .agg(
            F.sum(
                col("pairs") * (1 + signum(weighted_degree2 - weighted_degree1)) / 2
            ).alias("pairs")
        )
        .selectExpr(
            "level",
            "pairs / chance1 AS estimate",
            f"pairs * (2 * {cumulative_pairs} - pairs) * (1 - chance1) / pow(chance1, 2) AS variance",
        )
    )
    # Add the variance of one extra pair so that a sample with no matches does not report zero variance.
    return sum_by_threshold(level_estimates, percents).select(
        "percent",
        F.round("estimate").cast("bigint").alias("estimate"),
        (col("variance") + (1 - sample_rate) / sample_rate**2).alias("variance"),
    )


def estimate_pair_count(
    lines: DataFrame,
    percents: Sequence[int],
    relative_error: float = 0.15,
    absolute_error: int = 50,
    pilot_baskets: int = 10_000,
) -> DataFrame:
    """Estimate the number of cross-year pairs the join would return at each threshold, as ``(percent, estimate)``.

    The pilot sample has about ``pilot_baskets`` baskets, with the sampling rate capped at 50%. The rate is increased
    until four standard errors fit within the error tolerance at every threshold.
    """
    collection = collect_sets(basket_items(lines), whole=False)
    search = BasketSearch(collection, Jaccard(min(percents) / 100))
    sample_rate = pilot_baskets / max(collection.members.count(), 2 * pilot_baskets)
    tolerance = greatest(relative_error * col("estimate"), lit(absolute_error))
    while True:
        estimates = materialize(
            _estimate_pair_counts(
                _sample_links(collection, search, sample_rate), percents, sample_rate
            ),
            "estimates",
        )
        if (
            sample_rate == 1
            or estimates.where(4 * sqrt("variance") > tolerance).isEmpty()
        ):
            return estimates.select("percent", "estimate")
        sample_rate = min(1.0, 4 * sample_rate)
