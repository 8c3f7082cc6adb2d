"""Row numbering and ranking without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from basketloom.sources.scratch import materialize


def with_position(
    df: DataFrame, order_by: Sequence[str | Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's zero-based ``position`` within its ``by`` group, and the group's row count as ``total``.

    Rows are range-partitioned, numbered within each partition, and offset by the row counts of the preceding
    partitions, so a group can span any number of tasks. ``order_by`` should not produce ties.
    """
    numbered = materialize(
        df.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .select(
            "*",
            struct(spark_partition_id().alias("_part"), *by).alias("_run"),
            monotonically_increasing_id().alias("_number"),
        ),
        "numbered",
    )
    group_window = Window.partitionBy(*(col("_run")[name] for name in by))
    preceding_rows = F.sum("_rows").over(group_window.orderBy("_run._part")) - col(
        "_rows"
    )
    offsets = (
        numbered.groupBy("_run")
        .agg(count("*").alias("_rows"), F.min("_number").alias("_first"))
        .select(
            "_run",
            (preceding_rows - col("_first")).alias("_shift"),
            F.sum("_rows").over(group_window).alias("total"),
        )
    )
    # Without groups there is only one offset per partition, so broadcast them. With groups, materialize the offsets
    # so that Spark decides whether to broadcast from their actual size.
    offsets = materialize(offsets, "runs") if by else broadcast(offsets)
    return numbered.join(offsets, "_run").select(
        *df.columns, (col("_number") + col("_shift")).alias("position"), "total"
    )


def top_n_per_group(
    df: DataFrame, n: int, by: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first ``n`` rows of each group with their one-based ``rank``.

    Spark limits every group to ``n`` rows per task before the shuffle, so large groups do not cause skew.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= n)
