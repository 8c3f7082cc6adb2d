"""Split a vocabulary into a bounded set of frequent entries, which can be broadcast, and the rest, which is joined."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, floor, lit, log2

_LEVELS_PER_DOUBLING = 8


def collect_most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` rows with the highest ``count`` from a materialized table, without sorting it.

    Counts are bucketed on a log scale, a few percent per bucket, and each bucket is included or excluded as a whole.
    """
    bucket = floor(log2("count") * _LEVELS_PER_DOUBLING)
    is_frequent = lit(False)
    for min_bucket, num_rows in sorted(
        counts.groupBy(bucket).agg(count("*")).collect(), reverse=True
    ):
        limit -= num_rows
        if limit < 0:
            break
        is_frequent = bucket >= min_bucket
    return counts.where(is_frequent).toArrow().combine_chunks()
