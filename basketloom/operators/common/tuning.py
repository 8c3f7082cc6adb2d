"""Performance helpers for the few cases where Spark picks a poor plan. None of them affects results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from basketloom.sources.scratch import materialize

# Below this many bytes per core, Spark's size-based splitting and coalescing leave cores idle.
_SMALL_BYTES_PER_CORE = 32 << 20

# Keys are hashed into this many buckets, which bounds the broadcast size of a key filter.
_KEY_FILTER_CELLS = 1 << 22


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate for ``df`` is within the session's broadcast threshold."""
    return (
        _estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def prefilter_by_keys(df: DataFrame, keys: DataFrame, stored: bool = True) -> DataFrame:
    """Filter a large DataFrame with a semi join before a shuffle, if ``keys`` is small enough to broadcast.

    Otherwise ``df`` is returned unfiltered, so the caller must still join on the keys. Pass ``stored=False`` if the
    keys are not plain columns of a materialized table. They are then materialized first, because Spark underestimates
    the size of exploded data.
    """
    if fits_broadcast(df):
        return df
    keys = keys if stored else materialize(keys.distinct(), "keys")
    if not fits_broadcast(keys):
        return df
    return df.join(broadcast(keys), keys.columns, "left_semi")


def split_by_key_filter(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match one of ``keys`` and rows that definitely do not.

    Any number of keys is supported, but more keys cause more false positives in the first DataFrame.
    """
    bucket = pmod(xxhash64(*keys.columns), lit(_KEY_FILTER_CELLS))
    key_buckets = broadcast(keys.select(bucket.alias("_cell")).distinct())
    return tuple(
        df.join(key_buckets, bucket == col("_cell"), how)
        for how in ("left_semi", "left_anti")
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small DataFrame across all cores before expensive per-row work.

    A large DataFrame already has enough partitions and is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *keys)
        if _estimate_size_bytes(df) <= num_cores * _SMALL_BYTES_PER_CORE
        else df
    )


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns so that each is evaluated once per row.

    Spark inlines a plain column's expression into every filter and lambda that references it, but does not inline
    across a generator.
    """
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    return df.drop(*columns).select("*", inline(array(fields)))
