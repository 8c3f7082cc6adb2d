"""Shared query inputs derived from the purchase log, as Spark DataFrames and SQL CTEs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from basketloom.operators.baskets import building
from basketloom.operators.baskets.lines import prepare_lines
from basketloom.operators.similarity.sets import (
    SetCollection,
    collect_sets,
    build_item_dictionary,
)
from basketloom.sources.scratch import materialize
from basketloom.sources.tables import load_table

# Minimum Jaccard similarity for two baskets to match.
MATCH_THRESHOLD = 0.5


def purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "purchase_lines")


def load_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the purchase lines that have a parseable id and year."""
    return prepare_lines(purchase_lines(spark, data_dir), "drop")


def basket_collection(
    spark: SparkSession,
    data_dir: str,
    apart: Sequence[str] = ("year",),
    whole: bool = False,
) -> SetCollection:
    """Prepare all non-empty baskets for joining. The dictionary is built from the item column alone."""
    lines = purchase_lines(spark, data_dir)
    dictionary = build_item_dictionary(lines)
    return collect_sets(
        prepare_lines(lines, "drop"),
        apart=apart,
        dictionary=dictionary,
        whole=whole,
        complete=True,
    )


def load_items_and_ranks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the exploded basket items and the exact frequency rank of each item."""
    items = building.explode_baskets(
        materialize(
            building.build_baskets(load_valid_lines(spark, data_dir)), "baskets"
        )
    )
    return items, materialize(
        building.rank_items(building.item_frequencies(items)), "ranks"
    )


def ranked_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all non-empty baskets with each item encoded as its exact frequency rank."""
    return building.encode_baskets(*load_items_and_ranks(spark, data_dir))


def integer_sql(expr: str, sql_type: str = "BIGINT") -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '\s*[+-]?[0-9]+\s*') THEN try_cast({expr} AS {sql_type}) END"


ID_AND_YEAR_SQL = f"""
    {integer_sql("record_id")} AS id,
    {integer_sql("split_part(split_part(date_text, ' ', 1), '/', 3)", "INTEGER")} AS year"""


def with_baskets_sql(lines_table: str = "purchase_lines") -> str:
    """Return a ``WITH`` clause that builds baskets from ``lines_table`` and scores every pair sharing an item."""
    return f"""
WITH RECURSIVE parsed AS (
    SELECT *, {ID_AND_YEAR_SQL} FROM {lines_table}
), valid AS (
    SELECT * FROM parsed WHERE id IS NOT NULL AND year IS NOT NULL
), items AS (
    SELECT *, count(*) OVER (PARTITION BY year, id) AS size
    FROM (SELECT DISTINCT year, id, item FROM valid WHERE item IS NOT NULL)
), baskets AS (
    SELECT year, id, size, list(item ORDER BY item) AS basket FROM items GROUP BY ALL
), ranks AS (
    SELECT item, count(*) AS freq, row_number() OVER (ORDER BY count(*), item) AS rank FROM items GROUP BY item
), positions AS (
    SELECT year, id, size, rank AS token, row_number() OVER (PARTITION BY year, id ORDER BY rank) - 1 AS pos
    FROM items JOIN ranks USING (item)
), scored AS (
    SELECT a.year AS year1, a.id AS id1, b.year AS year2, b.id AS id2, a.size AS size1, b.size AS size2,
        count(*) AS overlap, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM items a JOIN items b ON a.item = b.item AND a.id < b.id
    GROUP BY a.year, a.id, b.year, b.id, a.size, b.size
), cross_year AS (
    SELECT * FROM scored WHERE year1 <> year2
), neighbours AS (
    SELECT * FROM cross_year
    UNION ALL SELECT year2, id2, year1, id1, size2, size1, overlap, similarity FROM cross_year
)"""


WITH_BASKETS = with_baskets_sql()

MATCHES_SQL = f"""{WITH_BASKETS}
SELECT year1, id1, year2, id2, similarity FROM cross_year WHERE similarity >= 0.5"""
