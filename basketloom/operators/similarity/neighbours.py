"""Find each basket's nearest neighbours and the overall top-k pairs without enumerating pairs of duplicate baskets."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from basketloom.operators.common.ranking import top_n_per_group
from basketloom.operators.common.sides import (
    add_side_suffix,
    join_sides,
    symmetrize_pairs,
    orient_pairs,
)
from basketloom.operators.common.skew import lookup
from basketloom.operators.similarity.joins import (
    LINK_COLUMNS,
    PAIR_KEYS,
    similar_sets,
    verify,
)
from basketloom.operators.similarity.measures import (
    Jaccard,
    TieBreakingJaccard,
    Overlap,
)
from basketloom.operators.similarity.prefixes import cross_year_filter
from basketloom.operators.similarity.search import BasketSearch
from basketloom.operators.similarity.sets import SetCollection
from basketloom.sources.scratch import materialize

# A join at this threshold is cheap, and for most purchase logs it finds enough pairs to answer a top-k query.
_FIRST_PASS_MEASURE = Jaccard(0.85)


def find_set_links(collection: SetCollection, threshold: float) -> DataFrame:
    """Find and materialize the matching set pairs of a cross-year collection, without their tokens."""
    collection.require(cross_year=True)
    return materialize(
        similar_sets(collection, Jaccard(threshold)).select(*LINK_COLUMNS), "links"
    )


def nearest(
    collection: SetCollection,
    links: DataFrame,
    count: int,
    years: Column | None = None,
    targets: DataFrame | None = None,
) -> DataFrame:
    """Rank the ``count`` nearest neighbours with a different id for each basket of a set on side 1 of ``links``.

    Neighbours are the baskets of the linked sets, restricted to ``targets`` if given. They are ordered by descending
    ``similarity``, then by ``years`` (ascending ``year2`` by default), then by id. All baskets of a set share one
    shortlist, which is long enough for each of them to filter out its own id.
    """
    targets = collection.members if targets is None else targets
    top_members = top_n_per_group(targets, count + 1, ["set_key"], ["id"]).drop("rank")
    candidates = lookup(
        links.select("set_key1", "set_key2", "similarity"),
        add_side_suffix(top_members, 2),
        ["set_key2"],
    )
    sort_order = [desc("similarity"), col("year2") if years is None else years, "id2"]
    # An id can appear in every year, so pad the shortlist by the most rows that a basket could filter out.
    max_rows_per_id = (
        collection.members.groupBy("id").count().agg(F.max("count")).first()[0] or 0
    )
    neighbour = struct("set_key2", "node2", "year2", "id2", "similarity").alias(
        "partner"
    )
    shortlists = (
        top_n_per_group(candidates, count + max_rows_per_id, ["set_key1"], sort_order)
        .groupBy("set_key1")
        .agg(
            sort_array(collect_list(struct("rank", neighbour)))["partner"].alias(
                "shortlist"
            )
        )
    )
    top_neighbours = F.slice(
        F.filter("shortlist", lambda candidate: candidate["id2"] != col("id1")),
        1,
        count,
    )
    return (
        collection.unfold(shortlists, 1)
        .select("*", posexplode(top_neighbours).alias("place", "partner"))
        .select(
            "set_key1",
            "node1",
            "year1",
            "id1",
            (col("place") + 1).alias("rank"),
            "partner.*",
        )
    )


def nearest_baskets(
    collection: SetCollection, count: int, threshold: float
) -> DataFrame:
    """Return each basket's ``count`` most similar baskets that have a different year and id and meet the threshold."""
    neighbours = nearest(
        collection, symmetrize_pairs(find_set_links(collection, threshold)), count
    )
    return neighbours.selectExpr(
        "year1 AS year",
        "id1 AS id",
        "rank",
        "year2 AS other_year",
        "id2 AS other_id",
        "similarity",
    )


def _score_likely_pairs(collection: SetCollection, count: int) -> DataFrame:
    """Score pairs among the top sets per token and year, ranked by size and then ``first_id``.

    ``collection.sets`` must have a ``first_id`` column. A pair that shares a token is skipped only if ``count`` valid
    pairs for that token rank ahead of it. This bounds the number of pairs per token, and if fewer than ``count`` valid
    pairs are returned in total, no others exist.
    """
    postings = collection.sets.select(
        "node", "year", "size", "first_id", explode("tokens").alias("token")
    )
    postings = postings.where(collection.may_recur(col("token"), 2))
    top_postings = top_n_per_group(
        postings, count + 2, ["token", "year"], ["size", "first_id"]
    )
    top_postings = materialize(
        top_postings.select("token", "node", "year", "rank"), "leaders"
    )
    # Allow for two invalid matches per set in the other year: one identical set and one with the same id.
    join_condition = f"token1 = token2 AND year1 < year2 AND bigint(rank1) * rank2 - 2 * least(rank1, rank2) <= {count}"
    candidates = (
        add_side_suffix(top_postings, 1)
        .join(add_side_suffix(top_postings, 2), expr(join_condition))
        .select("node1", "node2")
        .distinct()
    )
    return verify(candidates, collection.sets, collection.sets, Overlap(1))


def top_pairs(collection: SetCollection, count: int) -> DataFrame:
    """Return the ``count`` most similar pairs of non-identical baskets, breaking ties by overlap and then by ids.

    If a first pass at a high threshold finds too few pairs, a few likely pairs per token are scored, and the one ranked
    ``count`` sets the cutoff for a single exact join. The number of pairs tied at the cutoff can be huge, for example
    when every basket contains a shopping bag, so ties are only searched from baskets whose ids are small enough to win
    the tie-break.
    """
    collection.require(cross_year=True)
    # Keep only each set's lowest ids, since swapping a higher id for a lower one always gives a better-ranked pair.
    top_members = materialize(
        top_n_per_group(collection.members, count + 1, ["set_key"], ["id"]).drop(
            "rank"
        ),
        "heads",
    )
    sort_order = [desc("similarity"), desc("overlap"), "id1", "id2", "year1", "year2"]
    link_columns = ["set_key1", "set_key2", "overlap", "similarity"]

    def drop_identical(scored_pairs: DataFrame) -> DataFrame:
        return scored_pairs.where("overlap < greatest(size1, size2)").select(
            *link_columns
        )

    def select_top_pairs(links: DataFrame) -> DataFrame:
        pairs = orient_pairs(
            cross_year_filter(
                join_sides(links, top_members, top_members, ["set_key"], stored=False)
            ),
            "id1 < id2",
        )
        return materialize(
            pairs.select(*PAIR_KEYS, *link_columns).orderBy(*sort_order).limit(count),
            "best",
        )

    best_pairs = select_top_pairs(
        drop_identical(similar_sets(collection, _FIRST_PASS_MEASURE))
    )
    if best_pairs.count() < count:
        first_ids = top_members.groupBy("set_key").agg(F.min("id").alias("first_id"))
        collection = replace(
            collection,
            sets=materialize(collection.sets.join(first_ids, "set_key"), "sets"),
        )
        best_pairs = select_top_pairs(
            drop_identical(_score_likely_pairs(collection, count))
        )
        if cutoff := best_pairs.orderBy(*sort_order).offset(count - 1).first():
            better_pairs = similar_sets(
                collection, TieBreakingJaccard(cutoff.similarity, cutoff.overlap)
            )
            low_id_sets = collection.sets.where(col("first_id") <= cutoff.id1)
            tie_candidates = BasketSearch(
                collection, Jaccard(cutoff.similarity)
            ).similar_sets(low_id_sets, expr("year1 != year2"))
            best_pairs = select_top_pairs(
                orient_pairs(
                    drop_identical(better_pairs).union(drop_identical(tie_candidates)),
                    "set_key1 < set_key2",
                ).distinct()
            )
    return best_pairs.select(
        row_number().over(Window.orderBy(*sort_order)).alias("rank"),
        *PAIR_KEYS,
        "overlap",
        "similarity",
    )
