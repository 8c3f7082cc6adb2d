"""Parse and validate purchase lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    from_csv,
    inline,
    isnotnull,
    isnull,
    lit,
    raise_error,
    struct,
    to_json,
    when,
    year,
)
from pyspark.sql.types import StringType

from basketloom.functions.parsing import is_blank, parse_id, parse_year
from basketloom.operators.common.tuning import with_columns_once


def _extract_year(lines: DataFrame, date_col: str) -> Column:
    is_string = isinstance(lines.schema[date_col].dataType, StringType)
    return parse_year(col(date_col)) if is_string else year(date_col)


def with_year(lines: DataFrame, date_col: str = "date_text") -> DataFrame:
    """Add ``year`` from a date-typed column or a day-first date string; null if the string cannot be parsed."""
    return lines.withColumn("year", _extract_year(lines, date_col))


def prepare_lines(
    lines: DataFrame, on_invalid: str = "error", date_col: str = "date_text"
) -> DataFrame:
    """Add the numeric ``id`` and the ``year`` of each line.

    A line missing either is invalid. Set ``on_invalid`` to ``"error"`` to fail the job on an invalid line, ``"drop"``
    to filter it out, or ``"keep"`` to keep all lines and add a ``problem`` column: ``"id"``, ``"date"`` or null.
    """
    if on_invalid not in ("error", "drop", "keep"):
        raise ValueError(
            f"on_invalid must be 'error', 'drop' or 'keep', got {on_invalid!r}"
        )
    parsed = with_columns_once(
        lines,
        id=parse_id(col("record_id").cast("string")),
        year=_extract_year(lines, date_col),
    )
    invalid_field = when(isnull("id"), "id").when(isnull("year"), "date")
    if on_invalid == "keep":
        return parsed.withColumn("problem", invalid_field)
    if on_invalid == "drop":
        return parsed.where("id IS NOT NULL AND year IS NOT NULL")

    line_json = to_json(struct("record_id", date_col), {"ignoreNullFields": "false"})
    validation_error = raise_error(
        concat(lit("Invalid "), invalid_field, lit(" in purchase line "), line_json)
    )

    def raise_if_invalid(value: Column) -> Column:
        return when(invalid_field.isNull(), value).otherwise(validation_error)

    # Wrap every column in the check so that predicate pushdown cannot filter out an invalid line before it is validated.
    return parsed.where(raise_if_invalid(lit(True))).select(
        *(raise_if_invalid(col(name)).alias(name) for name in parsed.columns)
    )


def audit_files(raw_lines: DataFrame) -> DataFrame:
    """Count the CSV lines per file that would fail a run or be misparsed, given ``(file_name, line)`` rows."""
    schema = "record_id string, item string, quantity string, date_text string, price string, malformed string"
    # All five fields are strings, so only a wrong field count makes a line malformed.
    fields = from_csv("line", schema, {"columnNameOfCorruptRecord": "malformed"})
    lines = raw_lines.select(
        "file_name", is_blank(col("line")).alias("is_blank"), inline(array(fields))
    )
    checks = {
        "wrong_width": isnotnull("malformed"),
        "bad_id": isnull("id"),
        "bad_date": isnull("year"),
        "no_item": isnull("item"),
        "valid": isnull("problem"),
    }
    return (
        prepare_lines(lines, "keep")
        .groupBy("file_name")
        .agg(
            count("*").alias("lines"),
            count_if("is_blank").alias("blank"),
            *(
                count_if(~col("is_blank") & condition).alias(name)
                for name, condition in checks.items()
            ),
        )
    )
