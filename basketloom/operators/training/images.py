"""Process ``(path, content)`` tables of image files and join them to the examples that reference them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, isnotnull, isnull, lit, size, when

from basketloom.functions.pixels import (
    ImageSpec,
    crop_image,
    crop_samples,
    decode_image,
    image_size,
    normalize_crop,
)
from basketloom.operators.common.skew import lookup
from basketloom.operators.common.tuning import repartition_if_small


def decode_images(files: DataFrame, spec: ImageSpec | None = None) -> DataFrame:
    """Decode images to ``(path, readable, height, width, rgb)``, cropping ``rgb`` to a square if ``spec`` is given.

    The format is detected from the content. Corrupt files are marked unreadable, but a valid file with no available
    decoder fails the job.
    """
    decoded = files.select("path", decode_image(col("content"), spec).alias("image"))
    return decoded.select("path", isnotnull("image").alias("readable"), "image.*")


def resize_images(files: DataFrame, spec: ImageSpec) -> DataFrame:
    """Resize and center-crop each image, returning ``(path, samples)`` with channels-first values from 0 to 255."""
    return files.select(
        "path", crop_samples(crop_image(col("content"), spec), spec).alias("samples")
    )


def preprocess_images(files: DataFrame, spec: ImageSpec = ImageSpec()) -> DataFrame:
    """Crop and normalize images into ``(path, pixel_values)`` model inputs. Unreadable files get null values."""
    return files.select(
        "path",
        normalize_crop(crop_image(col("content"), spec), spec).alias("pixel_values"),
    )


def attach_image(df: DataFrame, files: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns``, computed from the ``content`` of the file at each row's ``image_path``; null if it is missing.

    Each file is processed once no matter how many rows reference it. Unreferenced files are skipped.
    """
    files = files.select(col("path").alias("image_path"), "content")
    referenced = repartition_if_small(
        files.join(df.select("image_path").distinct(), "image_path", "left_semi"),
        "image_path",
    )
    return lookup(
        df,
        referenced.withColumns(columns).drop("content"),
        ["image_path"],
        "left",
        bulky=True,
    )


def pair_first_image(examples: DataFrame) -> DataFrame:
    """Add ``image_path``, the first entry of ``images``. Later entries are ignored and never used as a fallback."""
    return examples.withColumn("image_path", get("images", 0))


def validate_examples(examples: DataFrame, files: DataFrame) -> DataFrame:
    """Add the first image's ``height`` and ``width``, the number of image ``markers``, and the first ``problem``."""
    with_images = attach_image(
        pair_first_image(examples)
        .withColumns(
            {
                "has_messages": size("messages") > 0,
                "markers": expr(
                    """coalesce(aggregate(messages, 0, (found, message) ->
                        found + coalesce(array_size(filter(message.content, block -> block.type = 'image')), 0)), 0)"""
                ),
            }
        )
        .drop("messages", "images"),
        files,
        has_file=lit(True),
        image=image_size(col("content")),
    )
    problem = (
        when(~col("has_messages").eqNullSafe(True), "no_messages")
        .when(isnull("image_path"), "no_image")
        .when(isnull("has_file"), "missing_file")
        .when(isnull("image"), "unreadable_file")
        .when(col("markers") != 1, "marker_count")
    )
    passthrough_cols = examples.drop("messages", "images").columns
    return with_images.select(
        *passthrough_cols,
        "image_path",
        "image.height",
        "image.width",
        "markers",
        problem.alias("problem")
    )
