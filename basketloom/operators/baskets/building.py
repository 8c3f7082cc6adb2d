"""Build baskets, the ranked item dictionary, and rank-encoded baskets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    size,
    sort_array,
)

from basketloom.operators.common.ranking import with_position
from basketloom.operators.common.skew import lookup

BASKET_KEYS = ("year", "id")


def build_baskets(
    lines: DataFrame, keys: Sequence[str] = BASKET_KEYS, item_col: str = "item"
) -> DataFrame:
    """Return one row per key with ``size`` and ``basket``, a sorted, possibly empty array of distinct non-null items."""
    baskets = lines.groupBy(*keys).agg(
        sort_array(collect_set(item_col)).alias("basket")
    )
    return baskets.select(*keys, size("basket").alias("size"), "basket")


def basket_items(lines: DataFrame) -> DataFrame:
    """Return the distinct ``(year, id, item)`` rows, a long format that never holds a whole basket in memory."""
    return lines.select(*BASKET_KEYS, "item").where(isnotnull("item")).distinct()


def explode_baskets(baskets: DataFrame) -> DataFrame:
    """Explode existing baskets into the same rows that :func:`basket_items` returns."""
    return baskets.select(*BASKET_KEYS, explode("basket").alias("item"))


def item_frequencies(items: DataFrame) -> DataFrame:
    """Return ``(item, freq)``, the number of baskets containing each item, from the output of :func:`basket_items`."""
    return items.groupBy("item").agg(count("*").alias("freq"))


def rank_items(frequencies: DataFrame) -> DataFrame:
    """Add each item's 1-based ``rank`` by ascending frequency, breaking ties in code point order."""
    ranked = with_position(frequencies, ["freq", "item"])
    return ranked.select("item", "freq", (col("position") + 1).alias("rank"))


def encode_baskets(items: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return ``(year, id, size, tokens)``, encoding each basket from :func:`basket_items` as ascending item ranks."""
    ranked = lookup(items, ranks, ["item"], uses="freq")
    return build_baskets(ranked, item_col="rank").withColumnRenamed("basket", "tokens")
