"""Distributed listing and reading of whole files, such as images and saved datasets, in folder trees.

Executors list and open the files. This avoids the limitations of Spark's built-in file sources, which list in a single
process, ignore names starting with ``_`` or ``.``, skip empty files and reject files over 2 GB.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, lit, zeroifnull

from basketloom.sources import files
from basketloom.sources.scratch import materialize

_LISTING_SCHEMA = "folder string, root string, path string, size bigint"

# Target bytes per task. Opening a file counts as reading an extra _FILE_OPEN_COST_BYTES.
_BYTES_PER_TASK = 128 << 20
_FILE_OPEN_COST_BYTES = 64 << 10

_BATCH_BYTES = 8 << 20


class Storage:
    """Opens listed files within a task, caching one filesystem connection per root folder."""

    def __init__(self):
        self._roots: dict[str, tuple[fs.FileSystem, str]] = {}

    def locate(self, root: str) -> tuple[fs.FileSystem, str]:
        """Resolve a root URI to its filesystem and path prefix."""
        if root not in self._roots:
            filesystem, path = fs.FileSystem.from_uri(
                root.replace("s3a://", "s3://", 1)
            )
            self._roots[root] = filesystem, f"{path.rstrip('/')}/"
        return self._roots[root]

    def open(self, root: str, path: str) -> pa.NativeFile:
        filesystem, prefix = self.locate(root)
        return filesystem.open_input_file(prefix + path)


def _list_folders(
    recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each folder row (null ``size``) into its entries, passing file rows through unchanged."""
    storage = Storage()
    for batch in batches:
        yield batch.filter(batch["size"].is_valid())
        for row in batch.filter(batch["size"].is_null()).to_pylist():
            filesystem, prefix = storage.locate(row["root"])
            file_infos = filesystem.get_file_info(
                fs.FileSelector(prefix + row["path"], recursive=recursive)
            )
            entries = [
                row | {"path": entry.path.removeprefix(prefix), "size": entry.size}
                for entry in file_infos
                if entry.is_file
                or (entry.type == fs.FileType.Directory and not recursive)
            ]
            yield pa.RecordBatch.from_pylist(entries, batch.schema)


def list_files(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Return ``(folder, root, path, size)`` for every file under ``folders``, in partitions of roughly equal bytes.

    ``folder`` is the key in ``folders``, ``root`` is its URI, and ``path`` is relative to ``root``. The first two
    levels of each tree are listed non-recursively, so that their subtrees can be distributed across the cluster.
    """
    for folder in folders.values():
        if not files.exists(spark, folder):
            raise FileNotFoundError(f"{folder} does not exist")
    parallelism = spark.sparkContext.defaultParallelism
    roots = create_map(
        [
            lit(text)
            for name, folder in folders.items()
            for text in (name, files.to_uri(spark, folder))
        ]
    )
    listing = spark.range(1, numPartitions=1).select(
        explode(roots.cast("map<string,string>")).alias("folder", "root"),
        lit("").alias("path"),
        lit(None).cast("bigint").alias("size"),
    )
    listing = listing.mapInArrow(partial(_list_folders, False), _LISTING_SCHEMA)
    for recursive in (False, True):
        listing = listing.repartition(parallelism, "path").mapInArrow(
            partial(_list_folders, recursive), _LISTING_SCHEMA
        )
    listing = materialize(listing, "listing")
    total_cost_bytes = listing.agg(
        zeroifnull(F.sum(col("size") + _FILE_OPEN_COST_BYTES))
    ).first()[0]
    return listing.repartition(
        max(parallelism, math.ceil(total_cost_bytes / _BYTES_PER_TASK)),
        "folder",
        "path",
    )


def _read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    storage = Storage()
    for batch in batches:
        paths, contents, buffered_bytes = [], [], 0
        for files_read, row in enumerate(batch.to_pylist(), 1):
            with storage.open(row["root"], row["path"]) as file:
                contents.append(file.read())
            paths.append(row["path"])
            buffered_bytes += row["size"]
            if buffered_bytes > _BATCH_BYTES or files_read == len(batch):
                yield pa.record_batch({"path": paths, "content": contents})
                paths, contents, buffered_bytes = [], [], 0


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(path, content)`` for every file under ``folder``, including hidden files, with relative paths."""
    return list_files(spark, {"": folder}).mapInArrow(
        _read_contents, "path string, content binary"
    )
