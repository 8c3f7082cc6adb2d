"""Build a report of similar baskets from purchase files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from basketloom.operators.baskets.building import BASKET_KEYS
from basketloom.operators.baskets.lines import prepare_lines
from basketloom.operators.similarity.joins import similarity_join
from basketloom.operators.similarity.measures import Jaccard
from basketloom.sources import files
from basketloom.sources.purchases import read_transactions
from basketloom.sources.reports import write_pairs
from basketloom.sources.scratch import materialize, write_table


def run_similarity_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    threshold: float,
    on_invalid: str = "error",
) -> None:
    """Write a sorted report of basket id pairs from different years with Jaccard similarity of at least ``threshold``.

    A line with an invalid id or date fails the job unless ``on_invalid`` is ``"drop"``. An invalid threshold or an
    existing output path fails it before any data is processed.
    """
    measure = Jaccard(threshold)
    if on_invalid not in ("error", "drop"):
        raise ValueError(f"on_invalid must be 'error' or 'drop', got {on_invalid!r}")
    files.require_path_absent(spark, output_path)
    lines = prepare_lines(read_transactions(spark, input_path), on_invalid)
    # The join scans its input twice, so materialise the lines to parse the text only once.
    lines = materialize(lines.select(*BASKET_KEYS, "item"), "lines")
    write_pairs(similarity_join(lines, measure.threshold), output_path)


def quarantine_lines(
    lines: DataFrame, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Write invalid lines, unmodified and with their ``problem``, to a new table, and return all prepared lines.

    If ``strict`` is set and any line is invalid, raise ``ValueError`` after writing the table.
    """
    prepared_df = prepare_lines(lines, "keep")
    invalid_df = write_table(
        prepared_df.where(isnotnull("problem")).select(*lines.columns, "problem"),
        quarantine_path,
    )
    if strict and (invalid_count := invalid_df.count()):
        raise ValueError(
            f"{invalid_count} invalid purchase lines; see {quarantine_path}"
        )
    return prepared_df
