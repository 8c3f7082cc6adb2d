"""Column functions for splitting words, normalising text and formatting scores."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrow_udf,
    btrim,
    concat,
    format_string,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
    substring_index,
    trim,
    when,
)
from pyspark.sql.types import StringType


def distinct_words(text: Column) -> Column:
    """Split the text on spaces, tabs and line breaks, and return the distinct words."""
    return array_distinct(array_remove(split(text, r"[ \t\n\r]+"), ""))


@arrow_udf(StringType())
def _normalize_names(names: pa.Array) -> pa.Array:
    # Spark has no built-in function for Unicode normalisation.
    return pa.array(
        [
            name and unicodedata.normalize("NFC", name).lower()
            for name in names.to_pylist()
        ],
        pa.string(),
    )


def clean_name(name: Column) -> Column:
    """Normalise the name to lowercase Unicode NFC, then collapse and trim whitespace."""
    return trim(regexp_replace(_normalize_names(name), r"\s+", " "))


def clean_reply(reply: Column) -> Column:
    """Lowercase the reply and strip leading and trailing spaces and full stops."""
    return btrim(lower(reply), lit(" ."))


def format_score(score: Column) -> Column:
    """Format a score in (0, 1] as Python prints it: ``0.75``, ``0.0005``, ``5e-05``.

    Spark produces the same digits but switches to ``5.0E-4`` below 0.001, so only that range is reformatted.
    """
    text = score.cast("string")
    mantissa = regexp_replace(substring_index(text, "E", 1), r"\.0$", "")
    exponent = substring_index(text, "-", -1).cast("int")
    return (
        when(~text.contains("E"), text)
        .when(exponent == 4, concat(lit("0.000"), replace(mantissa, lit("."))))
        .otherwise(format_string("%se-%02d", mantissa, exponent))
    )
