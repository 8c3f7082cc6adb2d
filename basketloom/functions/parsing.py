"""Column functions that parse ids, years and numbers from raw point-of-sale text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, regexp_extract, when

_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"
_YEAR_PATTERN = r"\A[^ /]*/[^ /]*/[\s&&[^ ]]*([+-]?[0-9]+)[\s&&[^ ]]*(?:[ /]|\z)"


def parse_id(text: Column) -> Column:
    """Parse ASCII digits, with optional sign and surrounding whitespace, as a bigint. Return null otherwise."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_year(date_text: Column) -> Column:
    """Extract the year as is from the third ``/`` field before the first space. Day and month are not validated."""
    # Null out non-matches first: a failed cast throws internally, which would slow every row of a file of ISO dates.
    return nullif(regexp_extract(date_text, _YEAR_PATTERN, 1), lit("")).try_cast("int")


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return text.rlike(r"\A\s*\z")


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, with optional sign, exponent and surrounding whitespace. Return null otherwise."""
    number = text.try_cast("double")
    is_decimal = text.rlike(
        r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
    )
    return when(is_decimal & (F.abs(number) < float("inf")), number)
