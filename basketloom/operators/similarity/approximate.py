"""Cheaper approximations of the exact similarity join, with a small, bounded error rate."""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    log,
    pmod,
    size,
    when,
    xxhash64,
)

from basketloom.operators.baskets.building import BASKET_KEYS, build_baskets
from basketloom.operators.similarity.joins import PAIR_KEYS, find_matching_pairs
from basketloom.operators.similarity.measures import Jaccard
from basketloom.operators.similarity.search import BasketSearch
from basketloom.operators.similarity.sets import (
    SetCollection,
    min_token_for_frequency,
    deduplicate_sets,
    with_tokens,
)
from basketloom.sources.scratch import materialize

# Fraction of receipts sampled by hash to detect common items. Counts below _COMMON_MIN_COUNT are too low to estimate.
_COMMON_SAMPLE_RATE = 1 / 16
_COMMON_MIN_COUNT = 256


def common_items(
    lines: DataFrame, receipt_col: str = "record_id", min_share: float = 2e-6
) -> DataFrame:
    """Build a ``(hash, token)`` dictionary of the items that are too frequent to be useful search keys.

    These appear on at least ``min_share`` of all lines, so there are at most about ``1 / min_share`` of them
    regardless of the log size. The dictionary only guides the search, so the lines need not be validated first.
    """
    is_sampled = isnotnull("item") & (
        pmod(xxhash64(receipt_col), 1 << 30) < _COMMON_SAMPLE_RATE * (1 << 30)
    )
    sample = (
        lines.where(is_sampled)
        .select(receipt_col, xxhash64("item").alias("hash"))
        .distinct()
    )
    item_counts = sample.groupBy("hash").agg(
        (F.count("*") / _COMMON_SAMPLE_RATE).alias("uses")
    )
    total_count = item_counts.agg(F.sum("uses")).scalar()
    common_counts = item_counts.where(
        (col("uses") >= _COMMON_MIN_COUNT) & (col("uses") >= min_share * total_count)
    )
    return materialize(with_tokens(common_counts).drop("uses"), "common-items")


def _build_hashed_sets(
    df: DataFrame,
    keys: Sequence[str],
    partition_cols: Sequence[str],
    common_tokens: DataFrame,
) -> SetCollection:
    """Build a collection whose non-common (``ordinary``) items are tokenized by hash, avoiding a count and lookup."""
    min_token = min_token_for_frequency(lit(2))
    min_common_token = min_token_for_frequency(lit(_COMMON_MIN_COUNT))
    tokens = (
        df.where(isnotnull("item"))
        .select(*keys, xxhash64("item").alias("hash"))
        .join(broadcast(common_tokens), "hash", "left")
        .withColumn(
            "token",
            coalesce("token", min_token + pmod("hash", min_common_token - min_token)),
        )
    )
    encoded = build_baskets(tokens, keys, "token").withColumnRenamed("basket", "tokens")
    num_ordinary = size(F.filter("tokens", lambda token: token < min_common_token))
    return deduplicate_sets(
        encoded.withColumn("ordinary", num_ordinary),
        keys,
        partition_cols,
        common_tokens,
    )


def _with_min_hashes(
    collection: SetCollection, measure: Jaccard, miss_rate: float
) -> SetCollection:
    """Limit each set's index entries to its ``k`` smallest hashes (bottom-k MinHash; Broder, 1997).

    At most ``max_unshared`` of a set's ``ordinary`` items are absent from a matching set. Hashing orders the items
    randomly, so the first ``k`` are all absent with probability at most ``(max_unshared / ordinary) ** k``. Each side
    of a pair uses the smallest ``k`` that reduces this to half the ``miss_rate``, which is small for any set size.
    """
    if not 0 < miss_rate < 1:
        raise ValueError(f"miss_rate must be in (0, 1), got {miss_rate}")
    max_unshared = col("size") - ceil(measure.least_overlap(col("size")))
    num_hashes = ceil(math.log(miss_rate / 2) / log(max_unshared / col("ordinary")))
    # Missing a set with duplicates would lose many pairs at once, so such sets keep their full prefix.
    can_approximate = (
        (max_unshared > 0) & (max_unshared < col("ordinary")) & (col("copies") == 1)
    )
    return replace(
        collection,
        sets=collection.sets.withColumn(
            "min_hashes", when(can_approximate, num_hashes)
        ),
    )


def approx_similarity_join(
    lines: DataFrame,
    common_tokens: DataFrame,
    threshold: float,
    miss_rate: float = 0.04,
) -> DataFrame:
    """Find cross-year matches with exact scores. Each match is missed with probability at most ``miss_rate``.

    ``common_tokens`` comes from :func:`common_items`. The lines are shuffled only once regardless of item cardinality,
    and a large basket needs no more index entries than a small one. Identical baskets are always found, and the output
    is deterministic. The hash collision probability for two item names is 1e-18.
    """
    measure = Jaccard(threshold)
    baskets = _build_hashed_sets(lines, BASKET_KEYS, ["year"], common_tokens)
    return find_matching_pairs(
        _with_min_hashes(baskets, measure, miss_rate), measure
    ).select(*PAIR_KEYS, "similarity")


def find_approx_neighbours(
    carts: DataFrame,
    lines: DataFrame,
    common_tokens: DataFrame,
    count: int,
    threshold: float,
    miss_rate: float = 0.08,
) -> DataFrame:
    """Find up to ``count`` similar baskets per cart. Each is missed with probability at most ``miss_rate``."""
    measure = Jaccard(threshold)
    baskets = _build_hashed_sets(lines, BASKET_KEYS, [], common_tokens)
    queries = _build_hashed_sets(
        carts.select("cart_id", explode("cart_items").alias("item")),
        ["cart_id"],
        [],
        common_tokens,
    )
    baskets, queries = (
        _with_min_hashes(side, measure, miss_rate) for side in (baskets, queries)
    )
    neighbours = BasketSearch(baskets, measure).closest(queries, count)
    return neighbours.selectExpr(
        "cart_id1 AS cart_id", "year2 AS year", "id2 AS id", "similarity"
    )
