"""Deterministic row keys for a corpus, so results computed on narrow tables can be joined back to the documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    min_by,
    sha2,
    split,
    struct,
    unhex,
    xxhash64,
)

# The columns produced by ``row_key``. Sorting by them defines the document order.
ROW_KEY = ["id_order", "row_hash"]
ROW_KEY_SCHEMA = "id_order bigint, row_hash bigint"

# The ``id_order`` of a document with a null id.
MAX_ID = 2**63 - 1

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitized_text() -> Column:
    """Return the ``text`` column with null replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def split_words(text: Column) -> Column:
    """Split a text into words. Java's regex whitespace class matches only ASCII whitespace."""
    return array_remove(split(text, r"\s"), "")


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text, used as the key for deduplicating identical texts."""
    return unhex(sha2(text, 256))


def row_key(*extra_cols: str) -> list[Column]:
    """Return a non-null key that is equal for rows with the same id, text and ``extra_cols``.

    The key is derived from row content, so it is stable across task retries and repeated scans.
    """
    doc_id = col("doc_id").cast("bigint")
    content_hash = xxhash64(doc_id, coalesce("text", lit("")), *extra_cols)
    return [
        coalesce(doc_id, lit(MAX_ID)).alias("id_order"),
        content_hash.alias("row_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(*row_key(), sanitized_text().alias("text"))


def join_annotations(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join ``annotations``, which must have at most one row per row key. Unmatched documents get nulls."""
    annotation_cols = [name for name in annotations.columns if name not in ROW_KEY]
    keyed_docs = docs.drop(*annotation_cols).select(
        *row_key(), struct("*").alias("row")
    )
    return keyed_docs.join(annotations, ROW_KEY, "left").select(
        "row.*", *annotation_cols
    )


def deduplicate_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate on ``row_key(*extra_cols)``, returning the key and a ``row`` struct. A full-row hash breaks ties."""
    keyed_docs = docs.select(*row_key(*extra_cols), struct("*").alias("row"))
    return keyed_docs.groupBy(*ROW_KEY).agg(
        min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    )


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python workers to 4 MB, unless the session already sets a limit."""
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "4m")
