"""Queries that replay the incremental update and backfill jobs over the purchase log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from basketloom.jobs.backfill import backfill_years
from basketloom.jobs.stores import BasketStore, MatchStore
from basketloom.plans.joins import BEST_SCORES_SQL, SIMILARITY_JOIN_SQL
from basketloom.plans.purchase_log import (
    MATCH_THRESHOLD,
    WITH_BASKETS,
    basket_collection,
    load_valid_lines,
    with_baskets_sql,
)
from basketloom.sources.scratch import scratch_path

# Lines loaded before this timestamp form the initial load; the rest are merged in incrementally.
CUTOFF = "2023-01-01 00:00:00+00:00"


def _split_lines_at_cutoff(
    spark: SparkSession, data_dir: str, cutoff: str
) -> tuple[DataFrame, DataFrame]:
    lines = load_valid_lines(spark, data_dir)
    is_before_cutoff = col("loaded_at") < lit(cutoff).cast("timestamp")
    return lines.where(is_before_cutoff), lines.where(~is_before_cutoff)


def merge_basket_store(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Merge new and late-arriving lines into the basket store and return each basket with its change type."""
    initial_lines, incremental_lines = _split_lines_at_cutoff(spark, data_dir, cutoff)
    store = BasketStore(spark, scratch_path(spark, "basket-store"))
    store.merge(initial_lines)
    return store.report(store.merge(incremental_lines))


MERGE_BASKET_STORE_SQL = f"""{WITH_BASKETS}, earlier AS (
    SELECT year, id, count(DISTINCT item) FILTER (loaded_at < TIMESTAMPTZ '{CUTOFF}') AS had FROM valid GROUP BY ALL
)
SELECT year, id, basket,
    CASE had WHEN 0 THEN 'inserted' WHEN size THEN 'unchanged' ELSE 'updated' END AS change, size - had AS gained
FROM baskets JOIN earlier USING (year, id)"""


def incremental_similarity_join(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Merge new and late-arriving lines into the match store and return the inserted, updated and deleted pairs."""
    initial_lines, incremental_lines = _split_lines_at_cutoff(spark, data_dir, cutoff)
    store = MatchStore(spark, scratch_path(spark, "match-store"), MATCH_THRESHOLD)
    store.merge(initial_lines)
    return store.report(store.merge(incremental_lines))


_LINES_BEFORE_CUTOFF = (
    f"(SELECT * FROM purchase_lines WHERE loaded_at < TIMESTAMPTZ '{CUTOFF}')"
)
INCREMENTAL_SIMILARITY_JOIN_SQL = f"""
SELECT id1, id2, a.similarity AS old_similarity, b.similarity AS new_similarity,
    CASE WHEN a.similarity IS NULL THEN 'inserted' WHEN b.similarity IS NULL THEN 'deleted' ELSE 'updated' END AS change
FROM ({with_baskets_sql(_LINES_BEFORE_CUTOFF)} {BEST_SCORES_SQL}) a FULL JOIN ({SIMILARITY_JOIN_SQL}) b USING (id1, id2)
WHERE a.similarity IS DISTINCT FROM b.similarity"""


def resume_year_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all matches, partitioned by each pair's later year, stopping after the first job and then resuming."""
    baskets = basket_collection(spark, data_dir)
    path = scratch_path(spark, "backfill")
    years_per_job = max(1, (baskets.sets.select("year").distinct().count() + 1) // 2)
    backfill_years(
        baskets, path, MATCH_THRESHOLD, years_per_job=years_per_job, max_jobs=1
    )
    return backfill_years(baskets, path, MATCH_THRESHOLD, years_per_job=years_per_job)


RESUME_YEAR_BACKFILL_SQL = f"""{WITH_BASKETS}
SELECT year1, id1, year2, id2, similarity FROM neighbours WHERE similarity >= 0.5 AND year1 < year2"""
