"""Queries for purchase lines, baskets and the item dictionary."""

from pyspark.sql import DataFrame, SparkSession

from basketloom.jobs.similarity_report import quarantine_lines
from basketloom.operators.baskets import building, lines, profile
from basketloom.plans.purchase_log import (
    ID_AND_YEAR_SQL,
    WITH_BASKETS,
    purchase_lines,
    ranked_baskets,
    load_valid_lines,
)
from basketloom.sources.scratch import scratch_path
from basketloom.sources.tables import load_table


def audit_purchase_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank, malformed, invalid and valid lines in each input CSV file."""
    return lines.audit_files(load_table(spark, data_dir, "purchase_csv"))


CSV_FIELDS_SQL = r"""
SELECT file_name, regexp_full_match(line, '\s*') AS is_blank, len(fields) AS width,
    fields[1] AS record_id, fields[2] AS item, fields[3] AS quantity, fields[4] AS date_text, fields[5] AS price
FROM (
    SELECT *, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '\"', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)
    ] AS fields
    FROM purchase_csv
)"""

AUDIT_PURCHASE_FILES_SQL = f"""
SELECT file_name, count(*) AS lines, count(*) FILTER (is_blank) AS blank,
    count(*) FILTER (NOT is_blank AND width <> 5) AS wrong_width,
    count(*) FILTER (NOT is_blank AND id IS NULL) AS bad_id,
    count(*) FILTER (NOT is_blank AND year IS NULL) AS bad_date,
    count(*) FILTER (NOT is_blank AND item IS NULL) AS no_item,
    count(*) FILTER (id IS NOT NULL AND year IS NOT NULL) AS valid
FROM (SELECT *, {ID_AND_YEAR_SQL} FROM ({CSV_FIELDS_SQL}))
GROUP BY file_name"""


def with_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every purchase line with the year parsed from ``date_text``, or null if it cannot be parsed."""
    return lines.with_year(purchase_lines(spark, data_dir)).select(
        "record_id", "date_text", "year"
    )


WITH_YEAR_SQL = f"{WITH_BASKETS} SELECT record_id, date_text, year FROM parsed"


def prepare_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every purchase line with its id, year and validation problem. Invalid lines are also quarantined."""
    prepared = quarantine_lines(
        purchase_lines(spark, data_dir), scratch_path(spark, "quarantine")
    )
    return prepared.select("record_id", "item", "date_text", "id", "year", "problem")


PREPARE_LINES_SQL = f"""{WITH_BASKETS}
SELECT record_id, item, date_text, id, year,
    CASE WHEN id IS NULL THEN 'id' WHEN year IS NULL THEN 'date' END AS problem
FROM parsed"""


def build_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the distinct items for each receipt id and year."""
    return building.build_baskets(load_valid_lines(spark, data_dir))


BUILD_BASKETS_SQL = f"""{WITH_BASKETS}
SELECT year, id, count(DISTINCT item) AS size, list_sort(list_distinct(list(item))) AS basket
FROM valid GROUP BY year, id"""


def item_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the baskets that contain each item."""
    return building.item_frequencies(
        building.basket_items(load_valid_lines(spark, data_dir))
    )


ITEM_FREQUENCIES_SQL = f"{WITH_BASKETS} SELECT item, freq FROM ranks"


def rank_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the item dictionary, ranking items by ascending frequency."""
    return building.rank_items(item_frequencies(spark, data_dir))


RANK_ITEMS_SQL = f"{WITH_BASKETS} SELECT item, freq, rank FROM ranks"


def encode_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each basket as an array of item ranks in ascending order."""
    return ranked_baskets(spark, data_dir)


ENCODE_BASKETS_SQL = f"""{WITH_BASKETS}
SELECT year, id, size, list(token ORDER BY token) AS tokens FROM positions GROUP BY ALL"""


def identical_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item sets that occur as identical baskets in at least two years."""
    return profile.identical_baskets(build_baskets(spark, data_dir))


IDENTICAL_BASKETS_SQL = f"""{WITH_BASKETS}
SELECT min(year) AS first_year, first(id ORDER BY year, id) AS first_id, basket, count(*) AS baskets,
    count(DISTINCT year) AS years, max(year) AS last_year
FROM baskets GROUP BY basket HAVING years >= 2"""


def basket_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile basket sizes and the most frequent item's share per year, both of which drive join cost."""
    return profile.basket_size_profile(
        building.basket_items(load_valid_lines(spark, data_dir))
    )


BASKET_SIZE_PROFILE_SQL = f"""{WITH_BASKETS}, sizes AS (
    SELECT year, count(*) AS baskets, list(size ORDER BY size) AS sizes FROM baskets GROUP BY year
), ranges AS (
    SELECT year, count(*) AS distinct_items, first(item ORDER BY n DESC, item) AS top_item, max(n) AS top_count
    FROM (SELECT year, item, count(*) AS n FROM items GROUP BY ALL) GROUP BY year
)
SELECT year, baskets, distinct_items, list_avg(sizes) AS mean_size, sizes[(50 * baskets + 99) // 100] AS median_size,
    sizes[(99 * baskets + 99) // 100] AS p99_size, sizes[-1] AS max_size, top_item, top_count / baskets AS top_share
FROM sizes JOIN ranges USING (year)"""
