"""Resumable, year-by-year backfill of basket matches over the full purchase history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from basketloom.jobs.stores import PAIRS_SCHEMA
from basketloom.operators.common.sides import orient_pairs
from basketloom.operators.similarity.joins import expand_to_member_pairs
from basketloom.operators.similarity.measures import Jaccard
from basketloom.operators.similarity.search import BasketSearch
from basketloom.operators.similarity.sets import SetCollection
from basketloom.sources.units import PartitionedOutput, read_committed_partitions


def backfill_years(
    baskets: SetCollection,
    path: str,
    threshold: float,
    years_per_job: int = 1,
    max_jobs: int | None = None,
) -> DataFrame:
    """Write each year's matches with all earlier years to partition ``year2=<year>``, and return all committed rows.

    Partitions committed by a previous run are skipped, so the baskets for those years must not have changed.
    ``max_jobs`` limits the number of jobs in this run, so that it fits a scheduling window.
    """
    spark = baskets.sets.sparkSession
    measure = Jaccard(threshold)
    output = PartitionedOutput(
        spark, path, ["year2"], PAIRS_SCHEMA, settings=repr(measure)
    )
    years = sorted(
        tuple(row) for row in baskets.sets.select("year").distinct().collect()
    )
    search = BasketSearch(baskets, measure)
    for partitions in output.pending(years, years_per_job)[:max_jobs]:
        target_years = [year for (year,) in partitions]
        # The second predicate is implied by the first, but only the second can be pushed down to the index scan.
        is_earlier = expr(f"year2 < year1 AND year2 < {max(target_years)}")
        matches = search.similar_sets(
            baskets.sets.where(col("year").isin(target_years)), is_earlier
        )
        pairs = expand_to_member_pairs(
            baskets, matches.select("set_key1", "set_key2", "similarity")
        )
        output.write(partitions, orient_pairs(pairs, "year1 < year2"))
    return read_committed_partitions(spark, path, PAIRS_SCHEMA)
