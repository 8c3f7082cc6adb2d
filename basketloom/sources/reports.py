"""Reader and writer for text reports whose lines are globally sorted across part files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from basketloom.operators.common.ranking import with_position
from basketloom.operators.similarity.scoring import format_pairs, sort_pairs


def write_pairs(pairs: DataFrame, path: str) -> None:
    """Write ``(id1,id2):similarity`` lines to a new folder. Range partitioning avoids a single-task sort."""
    format_pairs(sort_pairs(pairs)).write.mode("errorifexists").text(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(line_no, value)`` for every line, numbered from 1 across the files in name order."""
    lines = spark.read.text(path).select(
        "value",
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("in_block"),
    )
    numbered = with_position(lines, ["file_name", "file_block_start", "in_block"])
    return numbered.select((col("position") + 1).alias("line_no"), "value")
