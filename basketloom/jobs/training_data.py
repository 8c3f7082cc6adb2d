"""Jobs that write training examples and batches to output directories."""

import hashlib
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_xor,
    coalesce,
    concat_ws,
    count_distinct,
    count_if,
    get,
    isnull,
    sha2,
    transform,
    xxhash64,
)

from basketloom.functions.pixels import ImageSpec, crop_image
from basketloom.operators.training.collation import (
    CollationConfig,
    collate_examples,
    assign_batch_slots,
)
from basketloom.operators.training.images import decode_images
from basketloom.sources import files
from basketloom.sources.datasets import read_datasets
from basketloom.sources.folders import read_files
from basketloom.sources.keyed import KeyedTable
from basketloom.sources.scratch import materialize, write_table
from basketloom.sources.units import PartitionedOutput, read_committed_partitions

_logger = logging.getLogger(__name__)

_SHARD_KEYS = ("split", "shard")
_BATCHES_SCHEMA = """split string, shard int, shard_pos bigint, example_id bigint, batch_id bigint, step bigint,
    input_ids array<int>, attention_mask array<int>, labels array<int>, pixel_values array<float>"""
_MANIFEST_SCHEMA = """split string, shard int, examples bigint, batches bigint, steps bigint, tokens bigint,
    padding bigint, without_image bigint"""


def prepare_photos(
    spark: SparkSession, folder: str, output_path: str, size: int = 336
) -> DataFrame:
    """Write and return ``(path, readable, height, width, rgb)`` for every file under a folder.

    ``rgb`` is the square center crop, resized to ``size`` with bicubic resampling. Height and width are those of the
    original image.
    """
    spec = ImageSpec(size, resample="bicubic")
    files.require_path_absent(spark, output_path)
    return write_table(decode_images(read_files(spark, folder), spec), output_path)


def _load_datasets(
    spark: SparkSession, folders: Mapping[str, str], pattern: str
) -> DataFrame:
    return read_datasets(spark, folders, pattern).withColumn(
        "readable", isnull("error")
    )


def _quarantine_unreadable(records: DataFrame, report_path: str) -> DataFrame:
    """Write a report of the unreadable files in materialized ``records`` and return the readable examples."""
    unreadable = write_table(
        records.where("NOT readable").select("split", "path", "error"), report_path
    )
    if count := unreadable.count():
        _logger.warning(
            "%d dataset files were skipped or could not be read; see %s",
            count,
            report_path,
        )
    return records.where("readable").drop("readable", "error")


def read_examples(
    spark: SparkSession,
    folders: Mapping[str, str],
    output_path: str,
    pattern: str = "*",
) -> DataFrame:
    """Load the saved dataset of each split into one table and return it; list corrupt files in ``unreadable``.

    The table is ``examples/readable=true``. Partitioning on write avoids a second pass over the images.
    Files whose names do not match ``pattern`` are not opened, but are listed with the corrupt ones.
    """
    files.require_path_absent(spark, output_path)
    records = _load_datasets(spark, folders, pattern)
    path = f"{output_path}/examples"
    records.write.partitionBy("readable").parquet(path)
    return _quarantine_unreadable(
        spark.read.schema(records.schema).parquet(path), f"{output_path}/unreadable"
    )


def with_image_digests(examples: DataFrame) -> DataFrame:
    """Replace embedded ``images`` with their SHA-256 ``image_digests``, to compare examples without pixel data."""
    digests = transform("images", lambda image: sha2(image["bytes"], 256))
    return examples.withColumn("image_digests", coalesce(digests, array())).drop(
        "images"
    )


def write_batches(batches: DataFrame, path: str) -> DataFrame:
    """Write collated rows to a new path, partitioned by split and shard. File names sort in batch order."""
    batches.write.partitionBy(*_SHARD_KEYS).parquet(path)
    # Partition directory names do not distinguish an empty split name from null.
    return (
        batches.sparkSession.read.schema(batches.schema)
        .parquet(path)
        .select(*batches.columns)
        .fillna({"split": ""})
    )


def collate_saved_datasets(
    spark: SparkSession,
    folders: Mapping[str, str],
    output_path: str,
    collation: CollationConfig,
    pattern: str = "*",
) -> DataFrame:
    """Collate the saved dataset of each split into ``batches``; list corrupt files in ``unreadable``.

    Each example is identified by ``example_key``: its file path relative to the split's folder, ``#`` and its row number.
    """
    files.require_path_absent(spark, output_path)
    records = _load_datasets(spark, folders, pattern)
    # Crop images to the model's input size before anything is materialized or shuffled.
    cropped = records.withColumn(
        "crop", crop_image(get("images", 0)["bytes"], collation.image)
    ).drop("images")
    examples = _quarantine_unreadable(
        materialize(cropped, "examples"), f"{output_path}/unreadable"
    )
    examples = examples.withColumn("example_key", concat_ws("#", "path", "row_no"))
    return write_batches(
        collate_examples(examples, collation, id_col="example_key"),
        f"{output_path}/batches",
    )


def _build_manifest(batches: DataFrame) -> DataFrame:
    """Compute per-shard counts that a trainer can validate its input against."""
    token_count = F.size(array_remove("attention_mask", 0))
    batch_stats = batches.groupBy(*_SHARD_KEYS, "step", "batch_id").agg(
        F.count("*").alias("examples"),
        F.sum(token_count).alias("tokens"),
        F.sum(F.size("attention_mask") - token_count).alias("padding"),
        count_if(isnull("pixel_values")).alias("without_image"),
    )
    return batch_stats.groupBy(*_SHARD_KEYS).agg(
        F.sum("examples").alias("examples"),
        F.count("*").alias("batches"),
        count_distinct("step").alias("steps"),
        *(F.sum(name).alias(name) for name in ("tokens", "padding", "without_image")),
    )


def read_exported_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the committed shards of an export."""
    return read_committed_partitions(spark, f"{path}/shards", _BATCHES_SCHEMA).fillna(
        {"split": ""}
    )


def export_shards(
    examples: DataFrame,
    image_files: DataFrame,
    path: str,
    collation: CollationConfig,
    shards_per_job: int = 16,
    max_jobs: int | None = None,
) -> DataFrame | None:
    """Collate examples into ``shards``, skipping those committed by an earlier run, and return the ``manifest``.

    ``max_jobs`` stops the run early, to fit a time budget. While shards are pending, no manifest is written and the
    result is None. Resuming with different example ids is rejected, since the shard assignment would change.
    """
    spark = examples.sparkSession
    checksums = sorted(
        map(
            tuple,
            examples.groupBy("split").agg(bit_xor(xxhash64("example_id"))).collect(),
        )
    )
    fingerprint = f"{collation} vocabulary={hashlib.sha256(collation.vocabulary.model).hexdigest()} ids={checksums}"
    output = PartitionedOutput(
        spark, f"{path}/shards", _SHARD_KEYS, _BATCHES_SCHEMA, fingerprint
    )
    shards = [
        (split, shard)
        for split, _ in checksums
        for shard in range(collation.num_shards)
    ]
    if jobs := output.pending(shards, shards_per_job)[:max_jobs]:
        slots = assign_batch_slots(examples, collation)
        for job_shards in jobs:
            in_job = concat_ws(":", "shard", "split").isin(
                [f"{shard}:{split}" for split, shard in job_shards]
            )
            batches = collate_examples(
                examples, collation, image_files, slots=slots.where(in_job)
            )
            output.write(job_shards, batches, order=["shard_pos"])
    if output.pending(shards, shards_per_job):
        return None
    manifest = KeyedTable(spark, f"{path}/manifest", _SHARD_KEYS, _MANIFEST_SCHEMA)
    if not manifest.version:
        manifest.commit(_build_manifest(read_exported_shards(spark, path)))
    return manifest.read()
