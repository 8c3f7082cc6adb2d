"""Readers for purchase CSV files, which have no header and five positional fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketloom.functions.parsing import parse_number

CSV_SCHEMA = (
    "record_id string, item string, quantity int, date_text string, price double"
)
# Spark's CSV parser would accept ``5d``, ``NaN`` and ``Inf`` as prices, so the field is read as a string first.
_RAW_CSV_SCHEMA = CSV_SCHEMA.replace("price double", "price string")
_CSV_OPTIONS = {
    "header": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": "\\",
}


def _with_parsed_price(lines: DataFrame) -> DataFrame:
    return lines.withColumn("price", parse_number(col("price")))


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per non-blank line. Empty, missing and malformed fields are null; extra fields are dropped."""
    return _with_parsed_price(
        spark.read.schema(_RAW_CSV_SCHEMA).options(**_CSV_OPTIONS).csv(path)
    )


def stream_transactions(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files as they land in a folder, parsed as in ``read_transactions`` with an added ``file_name`` column."""
    reader = spark.readStream.schema(_RAW_CSV_SCHEMA).options(**_CSV_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_parsed_price(reader.csv(path).select("*", "_metadata.file_name"))


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file_name, line)`` for every raw line, including blank lines."""
    return spark.read.text(path).select(
        "_metadata.file_name", col("value").alias("line")
    )
