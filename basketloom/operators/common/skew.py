"""Salted equi-joins for skewed data, where one key accounts for a large fraction of the rows.

The rows of a hot key are spread over several salt values (the ``_lane`` column), the other side is replicated once per
salt, and the salt is added to the join key. All other rows use salt 0. Only the hot key list is broadcast, and its
size is capped. A hot key missing from the list is joined with salt 0, so the list never affects the result. Salts are
derived from a hash of the row, so task retries are deterministic. Skew from fully duplicate rows is left to Spark's
adaptive skew join.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from basketloom import settings
from basketloom.operators.common.tuning import fits_broadcast, get_shuffle_partitions

_logger = logging.getLogger(__name__)

MAX_HOT_KEYS = 100_000

# More salts per shuffle partition would increase replication of the other side without improving the balance.
_MAX_SALTS_PER_PARTITION = 16


@dataclass(frozen=True)
class Crowds:
    """The hot keys on one side of a join, each with its own range of salt values.

    The ``traits`` columns split a key's rows into subgroups, so the other side can skip those it cannot match.
    """

    on: Sequence[str]
    traits: Sequence[str]
    table: DataFrame | None

    @classmethod
    def find(
        cls,
        key_counts: DataFrame,
        on: Sequence[str],
        rows_per_salt: int,
        traits: Sequence[str] = (),
    ) -> "Crowds":
        """Find the hot keys and assign each a salt range.

        ``key_counts`` has the ``on`` and ``traits`` columns, ``count``, and any summary columns for each group.
        """
        hot_keys = (
            key_counts.where(col("count") > rows_per_salt)
            .withColumn("_key", xxhash64(*on))
            .drop(*on)
            .orderBy(desc("count"))
            .limit(MAX_HOT_KEYS)
            .toArrow()
        )
        if not hot_keys.num_rows:
            return cls(on, traits, None)
        if hot_keys.num_rows == MAX_HOT_KEYS:
            _logger.warning(
                "Only the %d largest crowds on %s are split; smaller ones stay in one lane",
                MAX_HOT_KEYS,
                on,
            )
        max_salts = _MAX_SALTS_PER_PARTITION * get_shuffle_partitions(
            key_counts.sparkSession
        )
        num_salts = np.minimum(
            np.ceil(hot_keys["count"].to_numpy() / rows_per_salt), max_salts
        ).astype(np.int64)
        hot_keys = hot_keys.append_column("_lanes", pa.array(num_salts))
        hot_keys = hot_keys.append_column(
            "_first_lane", pa.array(np.cumsum(num_salts) - num_salts + 1)
        )
        return cls(
            on,
            traits,
            key_counts.sparkSession.createDataFrame(hot_keys.drop_columns("count")),
        )

    def join(
        self,
        skewed: DataFrame,
        other: DataFrame,
        how: str = "inner",
        may_match: Column | None = None,
    ) -> DataFrame:
        """Run a salted equivalent of ``skewed.join(other, on, how)`` for an inner or left join.

        ``may_match`` compares a row of ``other`` with a hot group's ``traits`` and summary columns. The row is not
        replicated to groups for which it is false. This only prunes, so the caller must still filter out such pairs.
        """
        if self.table is None:
            return skewed.join(other, list(self.on), how)
        replicated = self._repeat(other, lit(True) if may_match is None else may_match)
        return (
            self._deal(skewed)
            .join(replicated.hint("merge"), [*self.on, "_lane"], how)
            .drop("_lane")
        )

    def _deal(self, rows: DataFrame) -> DataFrame:
        hot_keys = self.table.select("_key", *self.traits, "_first_lane", "_lanes")
        hashable_cols = (
            col(name).cast("string") if "map<" in dtype else name
            for name, dtype in rows.dtypes
        )
        salt = col("_first_lane") + pmod(xxhash64(*hashable_cols), col("_lanes"))
        return (
            rows.withColumn("_key", xxhash64(*self.on))
            .join(broadcast(hot_keys), ["_key", *self.traits], "left")
            .select(*rows.columns, coalesce(salt, lit(0)).alias("_lane"))
        )

    def _repeat(self, rows: DataFrame, may_match: Column) -> DataFrame:
        hot_keys = self.table
        if self.traits:
            # A hot key may also have rows with other ``traits`` values, which use the default salt 0.
            default_salts = hot_keys.select(
                "_key", lit(0).alias("_first_lane"), lit(1).alias("_lanes")
            ).distinct()
            hot_keys = hot_keys.unionByName(default_salts, allowMissingColumns=True)
        first_salt = coalesce("_first_lane", lit(0))
        num_salts = coalesce("_lanes", lit(1))
        join_condition = (xxhash64(*self.on) == col("_key")) & (
            (col("_first_lane") == 0) | may_match
        )
        return rows.join(broadcast(hot_keys), join_condition, "left").select(
            *rows.columns,
            explode(sequence(first_salt, first_salt + num_salts - 1)).alias("_lane"),
        )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    uses: str | DataFrame | None = None,
    bulky: bool = False,
    wide: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has at most a few rows per key.

    A small table is broadcast. Otherwise both sides are shuffled and the hot keys in ``rows`` are salted. To detect
    them, ``uses`` can name a column of ``table`` holding the key counts, or be a cheaper DataFrame with the keys of
    ``rows``. A count column cannot cover keys missing from the table, so a left join then requires the table to
    contain every hot key.

    Set ``bulky`` if the table's rows are much larger than Spark's file-based estimate, such as decoded images. The
    table is then never broadcast and a much lower salting threshold applies. Set ``wide`` to use the same threshold
    when ``rows`` has large values, such as full texts.
    """
    if not bulky and fits_broadcast(table):
        return rows.join(broadcast(table), list(on), how)
    if isinstance(uses, str):
        key_counts = table.select(*on, col(uses).alias("count"))
    else:
        key_counts = (rows if uses is None else uses).groupBy(*on).count()
    rows_per_salt = (
        settings.PAIR_BUCKET_ROWS if bulky or wide else settings.LOOKUP_BUCKET_ROWS
    ).get(rows.sparkSession)
    return Crowds.find(key_counts, on, rows_per_salt).join(
        rows, table.hint("merge") if bulky else table, how
    )


def salted_join(rows: DataFrame, skewed: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join ``rows`` to ``skewed``, which may have very many rows per key, salting its hot keys."""
    rows_per_salt = settings.PAIR_BUCKET_ROWS.get(rows.sparkSession)
    return Crowds.find(skewed.groupBy(*on).count(), on, rows_per_salt).join(
        skewed, rows
    )
