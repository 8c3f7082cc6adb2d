"""Helpers for pair tables, whose column names have the suffix ``1`` for one side and ``2`` for the other."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from basketloom.operators.common.skew import lookup


def add_side_suffix(df: DataFrame, side: int) -> DataFrame:
    """Append the side number to every column name."""
    return df.toDF(*(f"{name}{side}" for name in df.columns))


def join_sides(
    pairs: DataFrame,
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    stored: bool = True,
) -> DataFrame:
    """Join the materialized tables ``left`` and ``right`` to sides 1 and 2 of the pairs, respectively.

    Hot keys are detected by counting and then salted. If the pairs are not materialized (``stored=False``) and are
    therefore too expensive to read twice, skew is left to Spark's adaptive skew join.
    """
    joined = pairs
    # The side joined first is shuffled once per pair. In self-join candidate pairs, side 2 is the smaller one.
    for side, table in (
        ((2, right), (1, left))
        if left is right and not stored
        else ((1, left), (2, right))
    ):
        join_keys = [f"{key}{side}" for key in keys]
        table = add_side_suffix(table, side)
        joined = (
            lookup(joined, table, join_keys, how, uses=pairs)
            if stored
            else joined.join(table, join_keys, how)
        )
    return joined


def orient_pairs(pairs: DataFrame, order_condition: str) -> DataFrame:
    """Swap the sides of every pair that does not satisfy the SQL expression ``order_condition``."""
    columns = pairs.columns

    def build_select_expr(name: str) -> str:
        counterpart = name[:-1] + {"1": "2", "2": "1"}.get(name[-1], name[-1])
        has_counterpart = counterpart != name and counterpart in columns
        return (
            f"if({order_condition}, `{name}`, `{counterpart}`) AS `{name}`"
            if has_counterpart
            else f"`{name}`"
        )

    return pairs.selectExpr(*map(build_select_expr, columns))


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return every pair twice: once unchanged and once with its sides swapped."""
    duplicated = pairs.withColumn("_forward", explode(lit([True, False])))
    return orient_pairs(duplicated, "_forward").drop("_forward")
