"""Exact similarity joins, and reports on their matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from basketloom.functions.text import distinct_words
from basketloom.operators.baskets.lines import with_year
from basketloom.operators.common.tuning import repartition_if_small
from basketloom.operators.similarity import counting, joins, neighbours, scoring
from basketloom.operators.similarity.measures import Jaccard
from basketloom.operators.similarity.names import build_cleaned_dictionary
from basketloom.operators.similarity.sets import (
    collect_sets,
    encode_sets,
    deduplicate_sets,
    build_item_dictionary,
)
from basketloom.plans.purchase_log import (
    MATCH_THRESHOLD,
    WITH_BASKETS,
    basket_collection,
    purchase_lines,
    load_valid_lines,
    with_baskets_sql,
)
from basketloom.sources import reports
from basketloom.sources.scratch import scratch_path
from basketloom.sources.tables import load_table


def similarity_join(
    spark: SparkSession, data_dir: str, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Find all pairs of receipt ids whose baskets from different years have Jaccard similarity >= ``threshold``."""
    measure = Jaccard(threshold)
    return scoring.deduplicate_pairs(
        joins.find_matching_pairs(basket_collection(spark, data_dir), measure)
    )


BEST_SCORES_SQL = "SELECT id1, id2, max(similarity) AS similarity FROM cross_year WHERE similarity >= 0.5 GROUP BY ALL"
SIMILARITY_JOIN_SQL = f"{WITH_BASKETS} {BEST_SCORES_SQL}"


def write_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the similar pairs to a sorted, formatted report and read it back as one row per line."""
    path = scratch_path(spark, "report")
    reports.write_pairs(similarity_join(spark, data_dir), path)
    return reports.read_report(spark, path)


REPORT_LINES_SQL = f"""
SELECT row_number() OVER (ORDER BY id1, id2) AS line_no, concat('(', id1, ',', id2, '):', similarity) AS value
FROM ({BEST_SCORES_SQL})"""
WRITE_PAIRS_SQL = WITH_BASKETS + REPORT_LINES_SQL


def any_year_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar receipts regardless of year, flagging pairs that match within the same year."""
    return joins.any_year_join(
        basket_collection(spark, data_dir, apart=()), MATCH_THRESHOLD
    )


ANY_YEAR_JOIN_SQL = f"""{WITH_BASKETS}
SELECT id1, id2, max(similarity) AS similarity, bool_or(year1 = year2) AS same_year
FROM scored WHERE similarity >= 0.5 GROUP BY ALL"""


def cleaned_name_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cross-year join with item names normalized for case, whitespace and Unicode form."""
    baskets = collect_sets(
        load_valid_lines(spark, data_dir),
        dictionary=build_cleaned_dictionary(purchase_lines(spark, data_dir)),
    )
    return scoring.deduplicate_pairs(
        joins.find_matching_pairs(baskets, Jaccard(MATCH_THRESHOLD))
    )


_CLEANED_LINES = r"""(
    SELECT record_id, date_text,
        nullif(trim(regexp_replace(lower(nfc_normalize(item)), '[\s\v]+', ' ', 'g'), ' '), '') AS item
    FROM purchase_lines)"""
CLEANED_NAME_JOIN_SQL = f"{with_baskets_sql(_CLEANED_LINES)} {BEST_SCORES_SQL}"


def order_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of warehouse orders from different years whose part sets have Jaccard similarity >= 0.5."""
    orders = with_year(load_table(spark, data_dir, "orders"), "o_orderdate").where(
        isnotnull("year")
    )
    lines = load_table(spark, data_dir, "lineitem").selectExpr(
        "l_orderkey AS id", "l_partkey AS item"
    )
    dictionary = build_item_dictionary(lines)
    # Aggregate line items before joining to orders, so that a very large order does not become a hot join key.
    order_sets = encode_sets(lines, ["id"], dictionary).join(
        orders.selectExpr("o_orderkey AS id", "year"), "id"
    )
    pairs = joins.find_matching_pairs(
        deduplicate_sets(order_sets, dictionary=dictionary), Jaccard(MATCH_THRESHOLD)
    )
    return pairs.select("id1", "id2", "similarity")


ORDER_SIMILARITY_JOIN_SQL = """
WITH parts AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS size FROM (
        SELECT DISTINCT l_orderkey AS id, year(o_orderdate) AS year, l_partkey AS part
        FROM lineitem JOIN orders ON l_orderkey = o_orderkey WHERE l_partkey IS NOT NULL)
)
SELECT a.id AS id1, b.id AS id2, count(*) / (a.size + b.size - count(*)) AS similarity
FROM parts a JOIN parts b ON a.part = b.part AND a.id < b.id AND a.year <> b.year
GROUP BY a.id, b.id, a.size, b.size HAVING similarity >= 0.5"""


def document_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of documents whose word sets have Jaccard similarity >= 0.8."""
    documents = repartition_if_small(load_table(spark, data_dir, "documents"), "doc_id")
    words = documents.select("doc_id", distinct_words(col("text")).alias("words"))
    return joins.similarity_join(
        words, 0.8, id_col="doc_id", items_col="words", across=None
    )


DOCUMENT_SIMILARITY_JOIN_SQL = r"""
WITH words AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS size
    FROM (SELECT DISTINCT doc_id AS id, unnest(regexp_extract_all(text, '[^ \t\n\r]+')) AS word FROM documents)
)
SELECT a.id AS id1, b.id AS id2, count(*) / (a.size + b.size - count(*)) AS similarity
FROM words a JOIN words b ON a.word = b.word AND a.id < b.id
GROUP BY a.id, b.id, a.size, b.size HAVING similarity >= 0.8"""


def overlap_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cross-year basket pairs that share at least ten items, regardless of basket size."""
    return joins.overlap_join(basket_collection(spark, data_dir), min_overlap=10)


OVERLAP_JOIN_SQL = f"""{WITH_BASKETS}
SELECT year1, id1, year2, id2, overlap, similarity AS jaccard, overlap / sqrt(size1 * size2) AS cosine
FROM cross_year WHERE overlap >= 10"""


def quantity_weighted_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cross-year basket pairs with quantity-weighted Jaccard similarity >= 0.5."""
    dictionary = build_item_dictionary(purchase_lines(spark, data_dir))
    return joins.quantity_weighted_join(
        load_valid_lines(spark, data_dir), MATCH_THRESHOLD, dictionary
    )


_WEIGHTED_SCORES = """, totals AS (SELECT *, sum(weight) OVER (PARTITION BY year, id) AS total FROM weights)
SELECT a.year AS year1, a.id AS id1, b.year AS year2, b.id AS id2,
    sum(least(a.weight, b.weight)) / (max(a.total + b.total) - sum(least(a.weight, b.weight))) AS similarity
FROM totals a JOIN totals b ON a.item = b.item AND a.id < b.id AND a.year <> b.year
GROUP BY ALL"""

QUANTITY_WEIGHTED_JOIN_SQL = f"""{WITH_BASKETS}, weights AS (
    SELECT year, id, item, sum(greatest(coalesce(quantity, 1), 1)) AS weight
    FROM valid WHERE item IS NOT NULL GROUP BY ALL
){_WEIGHTED_SCORES} HAVING similarity >= 0.5"""


def rarity_weighted_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cross-year basket pairs with IDF-weighted Jaccard similarity >= 0.7.

    Rare items carry more weight than common ones such as bags and fees.
    """
    return joins.rarity_weighted_join(load_valid_lines(spark, data_dir), threshold=0.7)


RARITY_WEIGHTED_JOIN_SQL = f"""{WITH_BASKETS}, weights AS (
    SELECT year, id, item, ln(1 + (SELECT count(*) FROM baskets) / freq) AS weight FROM items JOIN ranks USING (item)
){_WEIGHTED_SCORES} HAVING similarity >= 0.7"""


def pair_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the items kept, dropped and added between the earlier and later basket of each matching pair."""
    return joins.pair_differences(
        basket_collection(spark, data_dir, whole=True), MATCH_THRESHOLD
    )


PAIR_DIFFERENCES_SQL = f"""{WITH_BASKETS}
SELECT year1, id1, year2, id2,
    [item FOR item IN a.basket IF item IN b.basket] AS kept,
    [item FOR item IN a.basket IF item NOT IN b.basket] AS dropped,
    [item FOR item IN b.basket IF item NOT IN a.basket] AS added,
    similarity
FROM neighbours JOIN baskets a ON a.year = year1 AND a.id = id1 JOIN baskets b ON b.year = year2 AND b.id = id2
WHERE similarity >= 0.5 AND year1 < year2"""


def top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most similar cross-year basket pairs, excluding identical baskets."""
    return neighbours.top_pairs(basket_collection(spark, data_dir), count=100)


TOP_PAIRS_SQL = f"""{WITH_BASKETS}
SELECT row_number() OVER (ORDER BY similarity DESC, overlap DESC, id1, id2, year1, year2) AS rank,
    year1, id1, year2, id2, overlap, similarity
FROM cross_year WHERE similarity < 1 QUALIFY rank <= 100"""


def nearest_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each basket's three nearest neighbours from other years, among those with Jaccard similarity >= 0.3."""
    return neighbours.nearest_baskets(
        basket_collection(spark, data_dir), count=3, threshold=0.3
    )


NEAREST_BASKETS_SQL = f"""{WITH_BASKETS}
SELECT year1 AS year, id1 AS id,
    row_number() OVER (PARTITION BY year1, id1 ORDER BY similarity DESC, year2, id2) AS rank,
    year2 AS other_year, id2 AS other_id, similarity
FROM neighbours WHERE similarity >= 0.3 QUALIFY rank <= 3"""


def repeat_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of years, compute the fraction of the later year's baskets that match one from the earlier year."""
    return counting.repeat_rate_by_year(
        basket_collection(spark, data_dir), MATCH_THRESHOLD
    )


REPEAT_RATE_BY_YEAR_SQL = f"""{WITH_BASKETS}, years AS (SELECT year, count(*) AS n FROM baskets GROUP BY year),
matches AS (SELECT * FROM neighbours WHERE similarity >= 0.5)
SELECT a.year AS earlier_year, b.year AS later_year, count(id2) AS pairs, avg(similarity) AS mean_similarity,
    b.n AS baskets, count(DISTINCT id2) AS repeated, count(DISTINCT id2) / b.n AS repeat_rate
FROM years a JOIN years b ON a.year < b.year LEFT JOIN matches ON year1 = a.year AND year2 = b.year
GROUP BY a.year, b.year, b.n"""
