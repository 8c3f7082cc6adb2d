"""Basket log profiling that does not require a similarity join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, when


def identical_baskets(baskets: DataFrame) -> DataFrame:
    """Return one row per exact item set bought in at least two years, identified by its first basket."""
    per_year = (
        baskets.where("size > 0")
        .groupBy("basket", "year")
        .agg(F.min("id").alias("id"), count("*").alias("n"))
    )
    item_set_stats = per_year.groupBy("basket").agg(
        F.min("year").alias("first_year"),
        min_by("id", "year").alias("first_id"),
        F.sum("n").alias("baskets"),
        count("*").cast("int").alias("years"),
        F.max("year").alias("last_year"),
    )
    return item_set_stats.where("years >= 2").select(
        "first_year", "first_id", "basket", "baskets", "years", "last_year"
    )


def basket_size_profile(items: DataFrame) -> DataFrame:
    """Compute basket size statistics and the most frequent item per year from distinct ``(year, id, item)`` rows.

    Percentiles are exact. They are computed from a histogram, which has one row per size rather than per basket.
    """
    sizes = items.groupBy("year", "id").agg(count("*").cast("int").alias("size"))
    year_window = Window.partitionBy("year")
    histogram = (
        sizes.groupBy("year", "size")
        .count()
        .withColumns(
            {
                "up_to": F.sum("count").over(year_window.orderBy("size")),
                "total": F.sum("count").over(year_window),
            }
        )
    )

    def percentile(percent: int) -> Column:
        return F.min(when(100 * col("up_to") >= percent * col("total"), col("size")))

    size_profile = histogram.groupBy("year").agg(
        F.sum("count").alias("baskets"),
        (F.sum(col("size") * col("count")) / F.sum("count")).alias("mean_size"),
        percentile(50).alias("median_size"),
        percentile(99).alias("p99_size"),
        F.max("size").alias("max_size"),
    )
    item_profile = (
        items.groupBy("year", "item")
        .count()
        .groupBy("year")
        .agg(
            count("*").alias("distinct_items"),
            min_by("item", struct(-col("count"), "item")).alias("top_item"),
            F.max("count").alias("top_count"),
        )
    )
    return size_profile.join(item_profile, "year").select(
        "year",
        "baskets",
        "distinct_items",
        "mean_size",
        "median_size",
        "p99_size",
        "max_size",
        "top_item",
        (col("top_count") / col("baskets")).alias("top_share"),
    )
