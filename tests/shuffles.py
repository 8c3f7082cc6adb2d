"""Helpers for inspecting the shuffles in DataFrame query plans."""

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def make_lines_df(spark: SparkSession, baskets: dict) -> DataFrame:
    """Build a DataFrame with one row per item from baskets keyed by ``(year, id)``."""
    rows = [(*key, item) for key, items in baskets.items() for item in items]
    return spark.createDataFrame(rows, "year int, id bigint, item string")


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the DataFrame's physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\s+Input \[\d+\]: (.*)", plan.getvalue()
    )
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]


@contextmanager
def recorded_shuffles() -> Iterator[list[set[str]]]:
    """Record the shuffle columns of every DataFrame written to Parquet within the block."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        shuffles.extend(get_shuffle_columns(writer._df))
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
        yield shuffles
