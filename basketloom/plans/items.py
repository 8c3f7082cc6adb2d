"""Item-level analysis of the purchase log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketloom.operators.baskets.building import build_baskets
from basketloom.operators.baskets.completion import AssociationRules, hold_out_one_item
from basketloom.operators.similarity import items, names
from basketloom.plans.purchase_log import (
    WITH_BASKETS,
    basket_collection,
    purchase_lines,
    load_valid_lines,
)
from basketloom.sources.scratch import materialize


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs that co-occur in at least three baskets and whose basket sets have Jaccard similarity >= 0.3."""
    return items.similar_items(
        basket_collection(spark, data_dir, apart=()), threshold=0.3, min_together=3
    )


SIMILAR_ITEMS_SQL = f"""{WITH_BASKETS}, counted AS (SELECT * FROM items JOIN ranks USING (item))
SELECT a.item AS item1, b.item AS item2, a.freq AS freq1, b.freq AS freq2, count(*) AS together,
    count(*) / (a.freq + b.freq - count(*)) AS similarity
FROM counted a JOIN counted b USING (year, id) WHERE a.item < b.item
GROUP BY a.item, b.item, a.freq, b.freq HAVING together >= 3 AND similarity >= 0.3"""


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs and triples with a support of at least 20 baskets, and compute their lift."""
    return items.frequent_itemsets(basket_collection(spark, data_dir), min_support=20)


FREQUENT_ITEMSETS_SQL = f"""{WITH_BASKETS}, shares AS (
    SELECT year, id, item, freq / (SELECT count(*) FROM baskets) AS p
    FROM items JOIN ranks USING (item) WHERE freq >= 20
), held AS (
    SELECT year, [a.item, b.item] AS itemset, a.p * b.p AS chance
    FROM shares a JOIN shares b USING (year, id) WHERE a.item < b.item
    UNION ALL
    SELECT year, [a.item, b.item, c.item], a.p * b.p * c.p
    FROM shares a JOIN shares b USING (year, id) JOIN shares c USING (year, id)
    WHERE a.item < b.item AND b.item < c.item
)
SELECT itemset, count(*) AS support, count(DISTINCT year) AS years,
    count(*) / (SELECT count(*) FROM baskets) / max(chance) AS lift
FROM held GROUP BY itemset HAVING count(*) >= 20"""


def canonical_item_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each item name to the most frequent spelling among its fuzzy-matched variants."""
    return names.canonical_item_names(purchase_lines(spark, data_dir), threshold=0.8)


CANONICAL_ITEM_NAMES_SQL = r"""
WITH RECURSIVE counted AS (
    SELECT item, count(*) AS lines FROM purchase_lines WHERE item IS NOT NULL GROUP BY item
), words AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS size
    FROM (SELECT DISTINCT item, unnest(regexp_extract_all(lower(nfc_normalize(item)), '[^\s\v]+')) AS word FROM counted)
), links AS MATERIALIZED (
    SELECT a.item AS one, b.item AS other FROM words a JOIN words b USING (word)
    GROUP BY a.item, b.item, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reach(item, spelling) AS (
    SELECT item, item FROM counted UNION SELECT item, other FROM reach JOIN links ON spelling = one
)
SELECT own.item, own.lines, first(spelling ORDER BY others.lines DESC, spelling) AS canonical, count(*) AS spellings
FROM counted own JOIN reach USING (item) JOIN counted others ON others.item = spelling
GROUP BY own.item, own.lines"""


def complete_baskets(
    spark: SparkSession, data_dir: str, first_test_year: int = 2023
) -> DataFrame:
    """Predict ten candidates for each test basket's held-out item, using association rules mined from earlier years."""
    baskets = materialize(build_baskets(load_valid_lines(spark, data_dir)), "baskets")
    rules = AssociationRules.learn(baskets.where(col("year") < first_test_year))
    test_baskets = hold_out_one_item(
        baskets.where((col("year") >= first_test_year) & (col("size") >= 3))
    )
    return rules.suggest(test_baskets, count=10).select(
        "year", "id", "hidden", "suggestions"
    )
