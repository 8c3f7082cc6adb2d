"""Queries that expose the intermediate stages of the similarity join for inspection and cost estimation."""

from pyspark.sql import DataFrame, SparkSession

from basketloom.operators.baskets.building import BASKET_KEYS, encode_baskets
from basketloom.operators.similarity import counting, funnel, joins, prefixes
from basketloom.operators.similarity.sets import encode_sets, deduplicate_sets
from basketloom.plans.purchase_log import (
    MATCH_THRESHOLD,
    WITH_BASKETS,
    basket_collection,
    load_items_and_ranks,
    ranked_baskets,
)


def basket_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each basket's prefix: its rarest items, at least one of which must appear in any matching basket."""
    return prefixes.with_basket_prefixes(
        ranked_baskets(spark, data_dir), MATCH_THRESHOLD
    ).drop("tokens")


BASKET_PREFIXES_SQL = f"""{WITH_BASKETS}
SELECT year, id, size, list(token ORDER BY token) AS prefix FROM positions WHERE pos <= size // 2 GROUP BY ALL"""


def prefix_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index over the basket prefixes."""
    prefixed = prefixes.with_basket_prefixes(
        ranked_baskets(spark, data_dir), MATCH_THRESHOLD
    )
    return prefixes.prefix_index(prefixed).select("year", "id", "pos", "token", "size")


PREFIX_INDEX_SQL = f"{WITH_BASKETS} SELECT year, id, pos, token, size FROM positions WHERE pos <= size // 2"


def join_cost_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the comparisons per item without running the join. The most frequent items are rarely the costliest."""
    items, ranks = load_items_and_ranks(spark, data_dir)
    index = prefixes.prefix_index(
        prefixes.with_basket_prefixes(encode_baskets(items, ranks), MATCH_THRESHOLD)
    )
    costs = counting.count_comparisons_by_token(index).join(
        ranks.withColumnRenamed("rank", "token"), "token"
    )
    return costs.select("item", "freq", "postings", "comparisons")


JOIN_COST_BY_ITEM_SQL = f"""{WITH_BASKETS}, prefixes AS (SELECT * FROM positions WHERE pos <= size // 2)
SELECT item, freq, count(DISTINCT (a.year, a.id)) AS postings, count(*) FILTER (a.year < b.year) AS comparisons
FROM prefixes a JOIN prefixes b USING (token) JOIN ranks ON rank = token
GROUP BY item, freq"""


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate basket pairs that pass the prefix, year, length and positional filters."""
    return joins.candidate_pairs(ranked_baskets(spark, data_dir), MATCH_THRESHOLD)


CANDIDATE_PAIRS_SQL = f"""{WITH_BASKETS}, prefixes AS (SELECT * FROM positions WHERE pos <= size // 2)
SELECT DISTINCT a.year AS year1, a.id AS id1, b.year AS year2, b.id AS id2, a.size AS size1, b.size AS size2
FROM prefixes a JOIN prefixes b ON a.token = b.token AND a.year <> b.year AND a.id < b.id
WHERE a.size <= 2 * b.size AND b.size <= 2 * a.size
    AND 3 * least(a.size - a.pos, b.size - b.pos) >= a.size + b.size"""


def pruning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs remaining after each filter at thresholds of 50, 70 and 90 percent."""
    items, ranks = load_items_and_ranks(spark, data_dir)
    dictionary = ranks.selectExpr("item", "freq AS uses", "rank AS token")
    encoded = encode_sets(items, BASKET_KEYS, dictionary, whole=False, complete=True)
    return funnel.pruning_funnel(deduplicate_sets(encoded), (50, 70, 90))


PRUNING_FUNNEL_SQL = f"""{WITH_BASKETS}, levels AS (SELECT unnest([50, 70, 90]) AS t), prefixes AS (
    SELECT * FROM positions, levels WHERE 100 * (size - pos) >= t * size
), pairs AS (
    SELECT t, a.year AS year1, a.id AS id1, b.year AS year2, b.id AS id2,
        bool_or(a.year <> b.year AND a.id <> b.id) AS by_year,
        bool_or(100 * least(a.size, b.size) >= t * greatest(a.size, b.size)) AS by_length,
        bool_or((100 + t) * least(a.size - a.pos, b.size - b.pos) >= t * (a.size + b.size)) AS by_position
    FROM prefixes a JOIN prefixes b USING (t, token)
    WHERE (a.id, a.year) < (b.id, b.year)
    GROUP BY ALL
)
SELECT t AS "percent", count(id1) AS after_prefix, count(*) FILTER (by_year) AS after_year,
    count(*) FILTER (by_year AND by_length) AS after_length,
    count(*) FILTER (by_year AND by_length AND by_position) AS after_position,
    count(*) FILTER (100 * overlap >= t * (size1 + size2 - overlap)) AS matches
FROM levels LEFT JOIN pairs USING (t) LEFT JOIN cross_year USING (year1, id1, year2, id2)
GROUP BY t"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching pairs and baskets at thresholds from 28 to 100 percent."""
    return counting.threshold_sweep(
        basket_collection(spark, data_dir), range(28, 101, 4)
    )


THRESHOLD_SWEEP_SQL = f"""{WITH_BASKETS}, near AS (SELECT * FROM neighbours WHERE similarity > 0.27)
SELECT t AS "percent", count(id1) // 2 AS pairs, count(DISTINCT (year1, id1)) FILTER (id1 IS NOT NULL) AS baskets
FROM range(28, 101, 4) levels(t) LEFT JOIN near ON 100 * overlap >= t * (size1 + size2 - overlap)
GROUP BY t"""
