"""Similarity search for open carts against historical baskets."""

from pyspark.sql import DataFrame, SparkSession

from basketloom.operators.similarity.measures import Jaccard, Measure, Overlap
from basketloom.operators.similarity.search import BasketSearch
from basketloom.operators.similarity.sets import SetCollection, collect_queries
from basketloom.plans.purchase_log import (
    MATCH_THRESHOLD,
    WITH_BASKETS,
    basket_collection,
)
from basketloom.sources.tables import load_table

_CART_MATCH_KEY_EXPRS = ("cart_id1 AS cart_id", "year2 AS year", "id2 AS id")

WITH_CART_SCORES = f"""{WITH_BASKETS}, cart_items AS (
    SELECT cart_id, unnest(list_distinct(cart_items)) AS item, len(list_distinct(cart_items)) AS cart_size
    FROM open_carts
), cart_scores AS (
    SELECT cart_id, year, id, cart_size, size, count(*) AS overlap,
        count(*) / (cart_size + size - count(*)) AS similarity
    FROM cart_items JOIN items USING (item) GROUP BY cart_id, year, id, cart_size, size
)"""


def _load_search_and_carts(
    spark: SparkSession, data_dir: str, measure: Measure
) -> tuple[BasketSearch, SetCollection]:
    baskets = basket_collection(spark, data_dir, apart=(), whole=True)
    carts = collect_queries(
        load_table(spark, data_dir, "open_carts"),
        "cart_id",
        "cart_items",
        baskets.dictionary,
    )
    return BasketSearch(baskets, measure), carts


def cart_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cart, find all historical baskets with Jaccard similarity >= 0.5."""
    search, carts = _load_search_and_carts(spark, data_dir, Jaccard(MATCH_THRESHOLD))
    return search.all_matches(carts).selectExpr(
        *_CART_MATCH_KEY_EXPRS, "overlap", "similarity"
    )


CART_SEARCH_SQL = f"""{WITH_CART_SCORES}
SELECT cart_id, year, id, overlap, similarity FROM cart_scores WHERE similarity >= 0.5"""


def cart_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find historical baskets of any size that contain at least 80% of a cart's items, and no fewer than three."""
    search, carts = _load_search_and_carts(spark, data_dir, Overlap(3, of_first=0.8))
    matches = search.all_matches(carts)
    return matches.selectExpr(
        *_CART_MATCH_KEY_EXPRS,
        "overlap",
        "overlap / size1 AS containment",
        "size2 AS basket_size",
    )


CART_CONTAINMENT_SQL = f"""{WITH_CART_SCORES}
SELECT cart_id, year, id, overlap, overlap / cart_size AS containment, size AS basket_size
FROM cart_scores WHERE overlap >= 3 AND 5 * overlap >= 4 * cart_size"""


def cart_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five new items per cart, ranked by frequency in baskets with Jaccard similarity >= 0.4."""
    search, carts = _load_search_and_carts(spark, data_dir, Jaccard(0.4))
    return search.recommendations(carts, count=5).selectExpr(
        "cart_id1 AS cart_id", "rank", "item", "votes"
    )


CART_RECOMMENDATIONS_SQL = f"""{WITH_CART_SCORES}
SELECT cart_id, row_number() OVER (PARTITION BY cart_id ORDER BY count(*) DESC, item) AS rank, item, count(*) AS votes
FROM cart_scores JOIN items USING (year, id) ANTI JOIN cart_items USING (cart_id, item)
WHERE similarity >= 0.4 GROUP BY cart_id, item QUALIFY rank <= 5"""
