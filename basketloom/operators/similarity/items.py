"""Item co-occurrence analysis: similar items and frequent itemsets.

Enumerating a basket's item pairs is quadratic in its size, so it is only done for regular-sized baskets. Large
baskets contribute equally to the counts, but are only probed for candidate pairs that could still qualify.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    expr,
    least,
    lit,
    product,
    size,
    sort_array,
    struct,
    when,
)

from basketloom import settings
from basketloom.operators.common.ranking import top_n_per_group
from basketloom.operators.common.sides import add_side_suffix, orient_pairs
from basketloom.operators.common.skew import salted_join, lookup
from basketloom.operators.similarity.sets import SetCollection
from basketloom.sources.scratch import materialize


def _explode_postings(sets: DataFrame) -> DataFrame:
    return sets.select("*", explode("tokens").alias("token")).drop(
        "tokens", "set_key", "signature"
    )


def _find_sets_with_both_items(postings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Find the sets that contain both items of each pair, joining on the rarer item, ``token1``, first."""
    first_matches = salted_join(
        pairs.select("token1", "token2"),
        postings.withColumnRenamed("token", "token1"),
        ["token1"],
    )
    second_postings = postings.selectExpr("node", "token AS token2")
    return first_matches.join(
        second_postings.hint("merge"), ["node", "token2"], "left_semi"
    )


def _find_large_basket_candidates(postings: DataFrame, min_together: int) -> DataFrame:
    """Return candidate pairs ``(token1, token2)`` that may share ``min_together`` baskets, with both items' counts.

    This is the prefix filter with items and baskets transposed. A qualifying pair must also co-occur outside the
    ``min_together - 1`` largest baskets of either item, so those are excluded and the very largest baskets generate
    no pairs at all.
    """
    largest_first = [desc("size"), "node"]
    cumulative_copies = F.sum("copies").over(
        Window.partitionBy("token").orderBy(*largest_first)
    )
    largest_sets = top_n_per_group(
        postings, min_together, ["token"], largest_first
    ).withColumn("up_to", cumulative_copies)
    prefix_postings = postings.join(
        largest_sets.where(col("up_to") < min_together), ["token", "node"], "left_anti"
    )
    prefix_postings = materialize(
        prefix_postings.select("node", "token", "freq", "in_large"), "holdings"
    )
    left, right = (
        add_side_suffix(prefix_postings, side).withColumnRenamed(f"node{side}", "node")
        for side in (1, 2)
    )
    return salted_join(left, right, ["node"]).where("token1 < token2").drop("node")


def _build_set_entries(
    sets: DataFrame, postings: DataFrame, counts: DataFrame
) -> DataFrame:
    """Collect each set's postings and ``counts`` into ``entries``, with partitions sized by the total pair count."""
    spark = sets.sparkSession
    num_pairs = (
        sets.selectExpr("sum(bigint(size(tokens)) * (size(tokens) - 1) div 2)").first()[
            0
        ]
        or 0
    )
    num_partitions = max(
        num_pairs // settings.PAIRS_PER_TASK.get(spark) + 1,
        spark.sparkContext.defaultParallelism,
    )
    return (
        lookup(
            postings.select("node", "copies", "token"), counts, ["token"], uses="freq"
        )
        .repartition(num_partitions, "node")
        .groupBy("node", "copies")
        .agg(
            sort_array(collect_list(struct("token", "freq", "in_large"))).alias(
                "entries"
            )
        )
    )


def item_counts(collection: SetCollection, min_baskets: int) -> DataFrame:
    """Count all baskets (``freq``) and large baskets (``in_large``) per token in at least ``min_baskets`` baskets."""
    collection.require(whole=min_baskets < 2)
    is_large = col("size") > settings.LARGE_BASKET_ITEMS.get(
        collection.sets.sparkSession
    )
    counts = (
        _explode_postings(collection.sets)
        .groupBy("token")
        .agg(
            F.sum("copies").alias("freq"),
            F.sum(when(is_large, col("copies")).otherwise(0)).alias("in_large"),
        )
    )
    return materialize(counts.where(col("freq") >= min_baskets), "item-counts")


def count_co_occurrences(
    collection: SetCollection,
    counts: DataFrame,
    min_together: int,
    min_similarity: float = 0,
    min_confidence: float = 0,
) -> DataFrame:
    """Return pairs ``token1 < token2`` from ``counts`` whose co-occurrence count, ``together``, meets all thresholds.

    ``min_similarity`` is a fraction of the baskets that contain either item, and ``min_confidence`` is a fraction of
    those that contain the rarer item.
    """

    def similarity(support: Column) -> Column:
        return support / (col("freq1") + col("freq2") - support)

    def meets_thresholds(support: Column) -> Column:
        confidence = support / least("freq1", "freq2")
        return (
            (support >= min_together)
            & (similarity(support) >= min_similarity)
            & (confidence >= min_confidence)
        )

    is_large = col("size") > settings.LARGE_BASKET_ITEMS.get(
        collection.sets.sparkSession
    )
    regular_sets = collection.sets.where(~is_large)
    regular_postings = _explode_postings(regular_sets).where(
        collection.may_recur(col("token"), min_together)
    )
    # Join the counts before generating pairs, since pairs far outnumber items.
    regular_pairs = (
        _build_set_entries(regular_sets, regular_postings, counts)
        .selectExpr("copies", "entries", "posexplode(entries) AS (earlier, later)")
        .selectExpr("inline(slice(entries, 1, earlier))", "later.*", "copies")
        .toDF("token1", "freq1", "in_large1", "token2", "freq2", "in_large2", "copies")
    )
    # A pair found in no regular basket qualifies only if both items can meet the thresholds on large baskets alone.
    large_postings = _explode_postings(collection.sets.where(is_large))
    eligible_counts = counts.where(
        (col("in_large") >= min_together) & (expr("in_large / freq") >= min_similarity)
    )
    large_candidates = _find_large_basket_candidates(
        lookup(large_postings, eligible_counts, ["token"], uses="in_large"),
        min_together,
    )

    pair_keys = ["token1", "token2"]
    max_large_support = col("unknown")
    partial_counts = (
        regular_pairs.unionByName(large_candidates.withColumn("copies", lit(0)))
        .where(meets_thresholds(least("freq1", "freq2")))
        .groupBy(
            *pair_keys,
            "freq1",
            "freq2",
            least("in_large1", "in_large2").alias("unknown"),
        )
        .agg(F.sum("copies").alias("listed"))
    )
    candidates = materialize(
        partial_counts.where(meets_thresholds(col("listed") + max_large_support)),
        "candidates",
    )
    large_counts = (
        _find_sets_with_both_items(
            large_postings, candidates.where(max_large_support > 0)
        )
        .groupBy(*pair_keys)
        .agg(F.sum("copies").alias("found"))
    )
    support = col("listed") + coalesce("found", lit(0))
    return (
        candidates.where(max_large_support > 0)
        .join(large_counts, pair_keys, "left")
        .unionByName(candidates.where(max_large_support == 0), allowMissingColumns=True)
        .where(meets_thresholds(support))
        .select(
            *pair_keys,
            "freq1",
            "freq2",
            support.alias("together"),
            similarity(support).alias("similarity"),
        )
    )


def similar_items(
    collection: SetCollection, threshold: float, min_together: int
) -> DataFrame:
    """Find pairs of items with similar sets of baskets, without collecting any item's baskets into a single row."""
    pairs = count_co_occurrences(
        collection, item_counts(collection, min_together), min_together, threshold
    )
    for side in (1, 2):
        pairs = collection.with_items(pairs, f"token{side}", f"item{side}")
    pairs = orient_pairs(pairs, "item1 < item2")
    return pairs.select("item1", "item2", "freq1", "freq2", "together", "similarity")


def frequent_itemsets(collection: SetCollection, min_support: int) -> DataFrame:
    """Find the item pairs and triples in at least ``min_support`` baskets, with their ``years`` and ``lift``.

    A triple is counted only if its rarest item forms a frequent pair with both others (Agrawal and Srikant, 1994).
    """
    collection.require(cross_year=True)
    counts = item_counts(collection, min_support)
    pairs = materialize(count_co_occurrences(collection, counts, min_support), "pairs")
    itemsets = (
        _find_sets_with_both_items(
            _explode_postings(collection.sets).where(
                collection.may_recur(col("token"), min_support)
            ),
            pairs,
        )
        .groupBy("node", "year", "copies", "token1")
        .agg(sort_array(collect_list("token2")).alias("partners"))
        .selectExpr("*", "posexplode(partners) AS (earlier, token2)")
        .selectExpr(
            "*",
            "explode(array_append(slice(partners, 1, earlier), cast(NULL AS bigint))) AS token3",
        )
        .groupBy("token1", "token2", "token3")
        .agg(
            F.sum("copies").alias("support"),
            count_distinct("year").cast("int").alias("years"),
        )
        .where(col("support") >= min_support)
        .selectExpr("array(token1, token2, token3) AS tokens", "support", "years")
    )
    num_baskets = collection.members.count()
    items = lookup(
        itemsets.select("*", explode("tokens").alias("token")),
        counts,
        ["token"],
        uses="freq",
    )
    return (
        collection.with_items(items)
        .groupBy("tokens", "support", "years")
        .agg(
            sort_array(collect_list("item")).alias("itemset"),
            product("freq").alias("chance"),
        )
        .select(
            "itemset",
            "support",
            "years",
            (
                col("support")
                * F.pow(lit(num_baskets), size("itemset") - 1)
                / col("chance")
            ).alias("lift"),
        )
    )
