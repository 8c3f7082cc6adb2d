"""Group baskets into clusters, reorder chains and segments."""

from pyspark.sql import DataFrame, SparkSession

from basketloom.operators.baskets import segments
from basketloom.operators.baskets.building import build_baskets
from basketloom.operators.similarity import families
from basketloom.plans.purchase_log import (
    MATCH_THRESHOLD,
    WITH_BASKETS,
    basket_collection,
    load_valid_lines,
)

_WITH_MATCHES = f"{WITH_BASKETS}, matches AS MATERIALIZED (SELECT * FROM neighbours WHERE similarity >= 0.5)"

_CONNECTED_COMPONENTS_CTE = """reach(year, id, from_year, from_id) AS (
    SELECT year, id, year, id FROM nodes
    UNION
    SELECT year2, id2, from_year, from_id
    FROM reach JOIN matches ON year1 = reach.year AND id1 = reach.id JOIN nodes ON year2 = nodes.year AND id2 = nodes.id
), clusters AS (
    SELECT year, id, min(from_year) AS cluster_year, first(from_id ORDER BY from_year, from_id) AS cluster_id
    FROM reach GROUP BY ALL
)"""


def basket_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster baskets into the connected components of the cross-year match graph."""
    return families.basket_clusters(basket_collection(spark, data_dir), MATCH_THRESHOLD)


BASKET_CLUSTERS_SQL = f"""{_WITH_MATCHES}, nodes AS MATERIALIZED (SELECT year, id FROM baskets), {_CONNECTED_COMPONENTS_CTE}
SELECT *, count(*) OVER (PARTITION BY cluster_year, cluster_id) AS cluster_size FROM clusters"""


def dense_basket_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster baskets DBSCAN-style. Core baskets need at least three matches, so sparse links cannot merge clusters."""
    return families.dense_basket_clusters(
        basket_collection(spark, data_dir), MATCH_THRESHOLD, min_matches=3
    )


DENSE_BASKET_CLUSTERS_SQL = f"""{_WITH_MATCHES}, nodes AS MATERIALIZED (
    SELECT year1 AS year, id1 AS id FROM matches GROUP BY ALL HAVING count(*) >= 3
), {_CONNECTED_COMPONENTS_CTE}, borders AS (
    SELECT year1 AS year, id1 AS id, cluster_year, cluster_id
    FROM matches JOIN clusters ON clusters.year = year2 AND clusters.id = id2
    QUALIFY row_number() OVER (PARTITION BY year1, id1 ORDER BY similarity DESC, year2, id2) = 1
)
SELECT year, id,
    CASE WHEN c.cluster_id IS NOT NULL THEN 'core' WHEN b.cluster_id IS NOT NULL THEN 'border' ELSE 'noise' END AS kind,
    coalesce(c.cluster_year, b.cluster_year) AS cluster_year, coalesce(c.cluster_id, b.cluster_id) AS cluster_id
FROM baskets LEFT JOIN clusters c USING (year, id) LEFT JOIN borders b USING (year, id)"""


def reorder_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each basket to its best match from an earlier year and follow those parent links to the root order."""
    return families.reorder_chains(basket_collection(spark, data_dir), MATCH_THRESHOLD)


REORDER_CHAINS_SQL = f"""{_WITH_MATCHES}, parents AS MATERIALIZED (
    SELECT year1 AS year, id1 AS id, year2 AS parent_year, id2 AS parent_id FROM matches WHERE year2 < year1
    QUALIFY row_number() OVER (PARTITION BY year1, id1 ORDER BY similarity DESC, year2 DESC, id2) = 1
), chains(year, id, root_year, root_id, depth) AS (
    SELECT year, id, year, id, 0 FROM baskets ANTI JOIN parents USING (year, id)
    UNION ALL
    SELECT p.year, p.id, root_year, root_id, depth + 1
    FROM chains c JOIN parents p ON parent_year = c.year AND parent_id = c.id
)
SELECT own.year, own.id, parent_year, parent_id, root_year, root_id, depth,
    len(list_intersect(own.basket, root.basket)) / len(list_distinct(own.basket || root.basket)) AS root_similarity
FROM baskets own JOIN chains USING (year, id) LEFT JOIN parents USING (year, id)
JOIN baskets root ON root.year = root_year AND root.id = root_id"""


def representative_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each basket a representative with similarity >= 0.7. No two representatives reach that threshold."""
    baskets = basket_collection(spark, data_dir, apart=(), whole=True)
    return families.representative_baskets(baskets, threshold=0.7)


def basket_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each basket to one of eight shopping segments, labelled with the segment's characteristic terms."""
    return segments.segment_baskets(build_baskets(load_valid_lines(spark, data_dir)))
