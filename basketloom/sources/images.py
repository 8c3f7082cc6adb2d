"""Reader for folder trees of images."""

from pyspark.sql import DataFrame, SparkSession

from basketloom.operators.training.images import decode_images
from basketloom.sources.folders import read_files


def read_images(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(path, readable, height, width, rgb)`` for every file under a folder, including empty files."""
    return decode_images(read_files(spark, folder))
