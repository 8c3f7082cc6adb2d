"""Exact similarity self-joins that find every pair of baskets matching under a given measure."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    bool_or,
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    greatest,
    lit,
    log,
    sort_array,
    sqrt,
    when,
)
from pyspark.sql.types import ArrayType

from basketloom.operators.baskets.building import (
    BASKET_KEYS,
    build_baskets,
    explode_baskets,
)
from basketloom.operators.common.sides import orient_pairs
from basketloom.operators.common.skew import lookup
from basketloom.operators.similarity.measures import (
    Jaccard,
    Measure,
    Overlap,
    ExtendedPrefixMeasure,
    jaccard_similarity,
)
from basketloom.operators.similarity.prefixes import (
    cross_year_filter,
    signature_filter,
    find_token_matches,
)
from basketloom.operators.similarity.scoring import deduplicate_pairs, with_overlap
from basketloom.operators.similarity.sets import (
    SetCollection,
    collect_sets,
    collect_weighted_sets,
    deduplicate_sets,
    build_item_dictionary,
)
from basketloom.sources.scratch import materialize

PAIR_KEYS = ("year1", "id1", "year2", "id2")

# Columns that downstream analyses need for a matching pair of sets from different years.
LINK_COLUMNS = (
    *(
        f"{name}{side}"
        for side in (1, 2)
        for name in ("set_key", "year", "size", "copies")
    ),
    "overlap",
    "similarity",
)


def find_candidate_set_pairs(matches: DataFrame, measure: Measure) -> DataFrame:
    """Return the distinct ``(node1, node2)`` set pairs among the token matches that pass the signature filter."""
    return signature_filter(matches, measure).select("node1", "node2").distinct()


def self_join_candidates(collection: SetCollection, measure: Measure) -> DataFrame:
    """Find candidate set pairs within one collection. Sets too long for their signature must share more tokens."""
    if {"rests", "min_hashes"} & set(collection.sets.columns):
        return find_candidate_set_pairs(
            find_token_matches(collection, measure), measure
        )
    extended_measure = ExtendedPrefixMeasure(measure)
    return (
        signature_filter(find_token_matches(collection, extended_measure), measure)
        .groupBy(
            "node1",
            "node2",
            extended_measure.witnesses(col("size1"), col("size2")).alias("witnesses"),
        )
        .count()
        .where("count >= witnesses")
        .select("node1", "node2")
    )


def verify(
    candidates: DataFrame, left: DataFrame, right: DataFrame, measure: Measure
) -> DataFrame:
    """Score the candidates on their full sets and keep those that the measure accepts."""
    scored = with_overlap(
        candidates,
        left,
        right,
        ["node"],
        stored=False,
        similar_sizes=measure.bounds_sizes,
    )
    return scored.where(measure.accepts()).withColumn(
        "similarity", jaccard_similarity()
    )


def similar_sets(collection: SetCollection, measure: Measure) -> DataFrame:
    """Return each matching pair of sets once, with both sets' columns, ``overlap`` and ``similarity``."""
    # ``set_key`` equals ``node``, so drop it and restore it afterwards to avoid shuffling the same value twice.
    sets = collection.sets.drop("set_key")
    matches = verify(self_join_candidates(collection, measure), sets, sets, measure)
    return matches.withColumns({"set_key1": col("node1"), "set_key2": col("node2")})


def expand_to_member_pairs(
    collection: SetCollection, set_pairs: DataFrame
) -> DataFrame:
    """Expand set pairs into member pairs with the smaller id on side 1, excluding pairs with equal ids."""
    pairs = collection.unfold(collection.unfold(set_pairs, 1), 2)
    if collection.cross_year:
        pairs = cross_year_filter(pairs)
    else:
        pairs = pairs.where("if(set_key1 = set_key2, id1 < id2, id1 != id2)")
    return orient_pairs(pairs, "id1 < id2")


def find_matching_pairs(collection: SetCollection, measure: Measure) -> DataFrame:
    """Return every matching pair of members with ``id1 < id2``, with their sizes, ``overlap`` and ``similarity``."""
    columns = ["set_key1", "set_key2", "size1", "size2", "overlap", "similarity"]
    set_pairs = similar_sets(collection, measure).select(*columns)
    if not collection.cross_year:
        self_pairs = collection.sets.where("copies > 1").selectExpr(
            "set_key AS set_key1",
            "set_key AS set_key2",
            "size AS size1",
            "size AS size2",
            "size(tokens) AS overlap",
        )
        set_pairs = set_pairs.union(
            self_pairs.where(measure.accepts()).withColumn(
                "similarity", jaccard_similarity()
            )
        )
    return expand_to_member_pairs(collection, set_pairs)


def similarity_join(
    baskets: DataFrame,
    threshold: float,
    id_col: str = "id",
    items_col: str = "item",
    across: str | None = "year",
) -> DataFrame:
    """Return ``(id1, id2, similarity)`` for ids whose item sets have a Jaccard similarity of at least ``threshold``.

    ``items_col`` holds one item or an array of items per row. Items are grouped into sets by id and the ``across``
    column, and only sets that differ in both can match; ``across=None`` builds one set per id. An id pair that
    matches more than once keeps its highest score.
    """
    measure = Jaccard(threshold)
    is_array = isinstance(baskets.schema[items_col].dataType, ArrayType)
    key_columns = {"year": across, "id": id_col} if across else {"id": id_col}
    item_rows = baskets.select(
        *(col(column).alias(key) for key, column in key_columns.items()),
        (explode_outer(items_col) if is_array else col(items_col)).alias("item"),
    )
    collection = collect_sets(
        item_rows, list(key_columns), ["year"] if across else [], whole=False
    )
    return deduplicate_pairs(find_matching_pairs(collection, measure))


def any_year_join(collection: SetCollection, threshold: float) -> DataFrame:
    """Find similar id pairs in a collection that is not split by year, flagging those that match in the same year."""
    collection.require(cross_year=False)
    return (
        find_matching_pairs(collection, Jaccard(threshold))
        .groupBy("id1", "id2")
        .agg(
            F.max("similarity").alias("similarity"),
            bool_or(col("year1") == col("year2")).alias("same_year"),
        )
    )


def candidate_pairs(encoded_baskets: DataFrame, threshold: float) -> DataFrame:
    """Return the encoded basket pairs that pass the prefix, year, length and position filters, with their sizes."""
    collection = deduplicate_sets(encoded_baskets)
    matches = find_token_matches(collection, Jaccard(threshold))
    set_pairs = matches.selectExpr(
        "node1 AS set_key1", "node2 AS set_key2", "size1", "size2"
    ).distinct()
    return expand_to_member_pairs(collection, set_pairs).select(
        *PAIR_KEYS, "size1", "size2"
    )


def overlap_join(collection: SetCollection, min_overlap: int) -> DataFrame:
    """Find pairs of baskets that share at least ``min_overlap`` items, regardless of their sizes."""
    cosine = col("overlap") / sqrt(col("size1").cast("double") * col("size2"))
    pairs = find_matching_pairs(collection, Overlap(min_overlap))
    return pairs.select(
        *PAIR_KEYS,
        "overlap",
        col("similarity").alias("jaccard"),
        cosine.alias("cosine"),
    )


def quantity_weighted_join(
    lines: DataFrame, threshold: float, dictionary: DataFrame | None = None
) -> DataFrame:
    """Find pairs of baskets whose quantity-weighted Jaccard similarity is at least ``threshold``.

    The similarity is the sum of per-item minimum quantities divided by the sum of per-item maximum quantities. A line
    whose quantity is null or below 1 counts as 1.
    """
    measure = Jaccard(threshold)
    dictionary = build_item_dictionary(lines) if dictionary is None else dictionary
    weights = (
        lookup(
            lines.select(*BASKET_KEYS, "item", "quantity"),
            dictionary,
            ["item"],
            uses="uses",
        )
        .groupBy(*BASKET_KEYS, "token")
        .agg(F.sum(greatest("quantity", lit(1))).alias("weight"))
    )
    return find_matching_pairs(
        collect_weighted_sets(weights, dictionary), measure
    ).select(*PAIR_KEYS, "similarity")


def rarity_weighted_join(lines: DataFrame, threshold: float) -> DataFrame:
    """Find similar baskets by IDF-weighted Jaccard: an item in ``f`` of ``N`` baskets has weight ``ln(1 + N / f)``."""
    measure = Jaccard(threshold)
    baskets = materialize(build_baskets(lines).where("size > 0"), "baskets")
    items = explode_baskets(baskets)
    dictionary = build_item_dictionary(items)
    idf = log(1 + baskets.count() / col("uses"))
    weights = lookup(items, dictionary, ["item"], uses="uses").withColumn("weight", idf)
    return find_matching_pairs(
        collect_weighted_sets(weights, dictionary), measure
    ).select(*PAIR_KEYS, "similarity")


def pair_differences(collection: SetCollection, threshold: float) -> DataFrame:
    """Return each match, earlier basket first, with the items ``kept``, ``dropped`` and ``added`` in the later one."""
    collection.require(cross_year=True, whole=True)
    diff_columns = {
        "kept": array_intersect("tokens1", "tokens2"),
        "dropped": array_except("tokens1", "tokens2"),
        "added": array_except("tokens2", "tokens1"),
    }

    def collect_items(change_type: str) -> Column:
        return sort_array(
            collect_list(when(col("change") == change_type, col("item")))
        ).alias(change_type)

    set_pairs = orient_pairs(
        similar_sets(collection, Jaccard(threshold)), "year1 < year2"
    ).withColumns(diff_columns)
    set_pairs = set_pairs.select("set_key1", "set_key2", *diff_columns)
    # Item names are much longer than tokens, so join them last and shuffle them only once, as flat rows.
    tokens = (
        cross_year_filter(collection.unfold(collection.unfold(set_pairs, 1), 2))
        .unpivot(list(PAIR_KEYS), list(diff_columns), "change", "tokens")
        .select(*PAIR_KEYS, "change", explode("tokens").alias("token"))
    )
    item_diffs = (
        collection.with_items(tokens)
        .repartition(*PAIR_KEYS)
        .groupBy(*PAIR_KEYS)
        .agg(*map(collect_items, diff_columns))
    )
    return item_diffs.withColumn(
        "similarity", expr("size(kept) / (size(kept) + size(dropped) + size(added))")
    )
