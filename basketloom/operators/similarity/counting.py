"""Match counts for choosing a threshold and sizing a run.

Basket pair counts are derived from the duplicate counts (``copies``) of their sets, without enumerating the pairs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    posexplode,
    row_number,
    sort_array,
    when,
)

from basketloom.operators.common.sides import (
    add_side_suffix,
    symmetrize_pairs,
    orient_pairs,
)
from basketloom.operators.common.tuning import split_by_key_filter
from basketloom.operators.similarity.joins import LINK_COLUMNS, similar_sets
from basketloom.operators.similarity.measures import Jaccard, jaccard_percent
from basketloom.operators.similarity.sets import SetCollection
from basketloom.sources.scratch import materialize


def sum_by_key(df: DataFrame, key: str) -> DataFrame:
    """Group by ``key`` and sum all other columns, replacing null sums with 0."""
    sums = (
        coalesce(F.sum(name), lit(0)).alias(name) for name in df.columns if name != key
    )
    return df.groupBy(key).agg(*sums)


def sum_by_threshold(df: DataFrame, percents: Sequence[int]) -> DataFrame:
    """For each ``percent``, sum all other columns over the rows with ``level >= percent``, defaulting to 0."""
    placeholder_row = df.sparkSession.range(1, numPartitions=1).select(
        lit(max(percents)).alias("level")
    )
    level_sums = sum_by_key(df, "level").unionByName(
        placeholder_row, allowMissingColumns=True
    )
    qualifying_levels = level_sums.withColumn(
        "percent", explode(lit(list(percents)))
    ).where("percent <= level")
    return sum_by_key(qualifying_levels.drop("level"), "percent")


def year_pairs(years: DataFrame) -> DataFrame:
    """Return every ``(year1, year2)`` pair with ``year1 < year2``, as the rows of a year-by-year report."""
    return (
        years.agg(sort_array(collect_set("year")).alias("years"))
        .select("years", posexplode("years").alias("earlier", "year2"))
        .select(explode(F.slice("years", 1, col("earlier"))).alias("year1"), "year2")
    )


def _find_same_id_pairs(collection: SetCollection) -> DataFrame:
    """Return all pairs of members with the same id and different sets, in both directions."""
    members = collection.members.select("set_key", "id")
    return add_side_suffix(members, 1).join(
        add_side_suffix(members, 2), expr("id1 = id2 AND set_key1 != set_key2")
    )


def shared_ids(collection: SetCollection) -> DataFrame:
    """Return the number of shared ids and the smallest of them for each ordered pair of sets.

    These are needed because baskets with the same id never count as a match.
    """
    return (
        _find_same_id_pairs(collection)
        .groupBy("set_key1", "set_key2")
        .agg(count("*").alias("shared_ids"), F.min("id1").alias("shared_id"))
    )


def with_pair_counts(
    collection: SetCollection, links: DataFrame, stored: bool = False
) -> DataFrame:
    """Add the similarity percentage (``level``) and number of basket ``pairs`` to each matching pair of sets.

    If the links are materialized (``stored``) and so cheap to read twice, only those whose sets may share an id are
    shuffled.
    """
    collection.require(cross_year=True)
    pair_keys = ["set_key1", "set_key2"]
    shared_id_counts = shared_ids(collection)
    if stored:
        shared_id_counts = materialize(shared_id_counts, "shared-ids")
        candidate_links, other_links = split_by_key_filter(
            links, shared_id_counts.select(*pair_keys)
        )
        joined = candidate_links.join(shared_id_counts, pair_keys, "left").unionByName(
            other_links, allowMissingColumns=True
        )
    else:
        joined = links.join(shared_id_counts, pair_keys, "left")
    pair_count = expr("copies1 * copies2 - coalesce(shared_ids, 0)")
    return joined.withColumns({"level": jaccard_percent(), "pairs": pair_count})


def with_match_counts(collection: SetCollection, links: DataFrame) -> DataFrame:
    """Return every member with ``matches``, the number of members with a different id that it is linked to.

    ``links`` should be materialized.
    """
    collection.require(cross_year=True)
    pair_keys = ["set_key1", "set_key2"]
    member_keys = ["set_key", "id"]
    members = collection.members
    links = symmetrize_pairs(links.select(*pair_keys, "copies1", "copies2"))
    # Each year has at most one basket with a null id, and it never matches.
    null_id_sets = members.where("id IS NULL").selectExpr(
        "set_key AS set_key2", "1 AS nameless"
    )
    neighbour_counts = (
        links.join(broadcast(null_id_sets), "set_key2", "left")
        .groupBy(col("set_key1").alias("set_key"))
        .agg(expr("sum(copies2 - zeroifnull(nameless)) AS partners"))
    )
    same_id_pairs = materialize(
        _find_same_id_pairs(collection).select(*pair_keys, "id1"), "namesakes"
    )
    same_id_links = split_by_key_filter(links, same_id_pairs.select(*pair_keys))[
        0
    ].join(same_id_pairs, pair_keys)
    same_id_counts = (
        same_id_links.groupBy("set_key1", "id1").count().toDF(*member_keys, "own")
    )
    candidate_members, other_members = split_by_key_filter(
        members, same_id_pairs.select("set_key1", "id1").toDF(*member_keys)
    )
    joined = candidate_members.join(same_id_counts, member_keys, "left").unionByName(
        other_members, allowMissingColumns=True
    )
    matches_expr = (
        "if(id IS NULL, 0, zeroifnull(partners) - zeroifnull(own)) AS matches"
    )
    return collection.unfold(neighbour_counts, how="left", members=joined).selectExpr(
        *members.columns, matches_expr
    )


def find_links_with_counts(collection: SetCollection, threshold: float) -> DataFrame:
    """Find all matching pairs of sets and add their basket pair counts."""
    return with_pair_counts(
        collection, similar_sets(collection, Jaccard(threshold)).select(*LINK_COLUMNS)
    )


def _count_best_match_levels(
    links: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the baskets of each side-1 set by best match level, returning ``(*group_cols, level, baskets)``.

    A link applies to all duplicates of a set, unless the other side is a single basket that shares an id with one of
    them. That duplicate is excluded and falls back to the best link that does not exclude it.
    """
    excluded_id = expr("if(copies2 = 1, shared_id, NULL) AS left_out")
    rank_window = Window.partitionBy("set_key1", *group_cols).orderBy(
        desc("level"), "left_out"
    )
    rank = row_number().over(rank_window)
    num_excluded = isnotnull("left_out").cast("int")
    basket_count = when(rank == 1, col("copies1") - num_excluded).when(
        rank == 2, lag(num_excluded).over(rank_window)
    )
    best_levels = links.groupBy("set_key1", "copies1", *group_cols, excluded_id).agg(
        F.max("level").alias("level")
    )
    return best_levels.select(*group_cols, "level", basket_count.alias("baskets"))


def threshold_sweep(collection: SetCollection, percents: Sequence[int]) -> DataFrame:
    """Count the matching ``pairs`` and matched ``baskets`` at each threshold, using a single similarity join."""
    links = similar_sets(collection, Jaccard(min(percents) / 100)).select(*LINK_COLUMNS)
    links = with_pair_counts(
        collection,
        materialize(links.drop("year1", "year2", "similarity"), "links"),
        stored=True,
    )
    counts = links.select("level", "pairs").unionByName(
        _count_best_match_levels(symmetrize_pairs(links)), allowMissingColumns=True
    )
    return sum_by_threshold(counts, percents)


def repeat_rate_by_year(collection: SetCollection, threshold: float) -> DataFrame:
    """For each pair of years, compute match statistics and the fraction of later baskets that match an earlier one."""
    links = materialize(find_links_with_counts(collection, threshold), "links")
    oriented_links = orient_pairs(links, "year1 > year2")
    links = oriented_links.withColumnsRenamed(
        {"year1": "later_year", "year2": "earlier_year"}
    )
    year_cols = ["earlier_year", "later_year"]
    match_stats = links.groupBy(*year_cols).agg(
        F.sum("pairs").alias("pairs"),
        expr("try_divide(sum(pairs * similarity), sum(pairs)) AS mean_similarity"),
    )
    repeat_counts = (
        _count_best_match_levels(links, year_cols)
        .groupBy(*year_cols)
        .agg(F.sum("baskets").alias("repeated"))
    )
    basket_counts = collection.sets.groupBy(col("year").alias("later_year")).agg(
        F.sum("copies").alias("baskets")
    )
    return (
        year_pairs(collection.sets)
        .toDF(*year_cols)
        .join(basket_counts, "later_year")
        .join(match_stats, year_cols, "left")
        .join(repeat_counts, year_cols, "left")
        .fillna({"pairs": 0, "repeated": 0})
        .selectExpr(
            *year_cols,
            "pairs",
            "mean_similarity",
            "baskets",
            "repeated",
            "repeated / baskets AS repeat_rate"
        )
    )


def count_comparisons_by_token(prefix_index: DataFrame) -> DataFrame:
    """Count the ``postings`` of each token in a prefix index and the cross-year ``comparisons`` among them."""
    per_year = prefix_index.groupBy("token", "year").count()
    return per_year.groupBy("token").agg(
        F.sum("count").alias("postings"),
        expr("(sum(count) * sum(count) - sum(count * count)) div 2 AS comparisons"),
    )
