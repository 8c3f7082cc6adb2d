"""Similarity search across two collections: matching queries, such as open carts, against historical baskets."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, desc, explode, struct

from basketloom.operators.common.ranking import top_n_per_group
from basketloom.operators.common.sides import add_side_suffix
from basketloom.operators.common.tuning import fits_broadcast, prefilter_by_keys
from basketloom.operators.similarity.joins import find_candidate_set_pairs, verify
from basketloom.operators.similarity.measures import Measure
from basketloom.operators.similarity.prefixes import (
    TokenIndex,
    passes_positional_filter,
    postings,
)
from basketloom.operators.similarity.sets import SetCollection, collect_queries
from basketloom.sources.scratch import materialize


class BasketSearch:
    """A reusable search index over a collection of baskets, built for one similarity measure.

    In results, the query is side 1 and the basket is side 2. Queries must be encoded with the baskets' tokens.
    """

    def __init__(self, baskets: SetCollection, measure: Measure):
        self._baskets = baskets
        self._measure = measure
        self._index = TokenIndex(
            baskets, postings(baskets.sets, measure.least_overlap(col("size"), 2))
        )

    def similar_sets(
        self, query_sets: DataFrame, year_condition: Column | None = None
    ) -> DataFrame:
        """Match distinct query sets to distinct basket sets, optionally restricted by ``year_condition``.

        When there are few queries and many baskets, the baskets are prefiltered so only relevant ones are shuffled.
        """
        basket_sets = self._baskets.sets
        condition = passes_positional_filter(self._measure)
        few_queries = fits_broadcast(query_sets) and not fits_broadcast(basket_sets)
        probes = postings(query_sets, self._measure.least_overlap(col("size"), 1))
        matches = self._index.matches(
            probes,
            condition if year_condition is None else year_condition & condition,
            few_queries,
        )
        candidates = find_candidate_set_pairs(matches, self._measure)
        if few_queries:
            candidates = materialize(candidates, "candidates")
            basket_sets = prefilter_by_keys(
                basket_sets, candidates.selectExpr("node2 AS node")
            )
        return verify(candidates, query_sets, basket_sets, self._measure)

    def _search(self, queries: SetCollection) -> DataFrame:
        self._baskets.require(whole=True)
        return self.similar_sets(queries.sets)

    def all_matches(self, queries: SetCollection) -> DataFrame:
        """Return one row per matching query and basket, with their sizes, ``overlap`` and ``similarity``."""
        matches = self._search(queries).select(
            "set_key1", "set_key2", "size1", "size2", "overlap", "similarity"
        )
        return self._baskets.unfold(queries.unfold(matches, 1), 2)

    def closest(self, queries: SetCollection, count: int) -> DataFrame:
        """Return the ``count`` most similar matches for each query, breaking ties by smallest year and id."""
        top_members = top_n_per_group(
            self._baskets.members, count, ["set_key"], ["year", "id"]
        ).drop("rank")
        matches = self._search(queries).select("set_key1", "set_key2", "similarity")
        candidates = matches.join(
            add_side_suffix(materialize(top_members, "heads"), 2), "set_key2"
        )
        return queries.unfold(
            top_n_per_group(
                candidates, count, ["set_key1"], [desc("similarity"), "year2", "id2"]
            ),
            1,
        )

    def recommendations(self, queries: SetCollection, count: int) -> DataFrame:
        """Return the top ``count`` items missing from each query, by the matches that contain them (``votes``)."""
        votes = (
            self._search(queries)
            .select(
                "set_key1",
                "copies2",
                explode(array_except("tokens2", "tokens1")).alias("token"),
            )
            .groupBy("set_key1", "token")
            .agg(F.sum("copies2").alias("votes"))
        )
        top_items = top_n_per_group(
            self._baskets.with_items(votes),
            count,
            ["set_key1"],
            [desc("votes"), "item"],
        )
        return queries.unfold(top_items.drop("token"), 1)


class CartMatcher:
    """Finds the most similar historical basket for each cart. Baskets are indexed once and reused across batches."""

    def __init__(self, baskets: SetCollection, measure: Measure):
        baskets.require(whole=True)
        latest_members = baskets.members.groupBy("set_key").agg(
            F.max(struct("year", "id")).alias("latest")
        )
        sets = materialize(baskets.sets.join(latest_members, "set_key"), "sets")
        self._search = BasketSearch(replace(baskets, sets=sets), measure)
        self._dictionary = baskets.dictionary

    def best_matches(self, carts: DataFrame) -> DataFrame:
        """Return every cart with its number of ``matches`` and its best match, breaking ties by largest year and id."""
        queries = collect_queries(carts, "cart_id", "cart_items", self._dictionary)
        best_per_set = (
            self._search.similar_sets(queries.sets)
            .groupBy(col("set_key1").alias("set_key"))
            .agg(
                F.sum("copies2").alias("matches"),
                F.max(struct("similarity", "latest2")).alias("best"),
            )
        )
        best_per_cart = queries.unfold(best_per_set, how="left").fillna({"matches": 0})
        return best_per_cart.select(
            "cart_id",
            "matches",
            "best.latest2.year",
            "best.latest2.id",
            "best.similarity",
        )
