"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A result that several later steps read is written once as Parquet. That cuts lineage, survives the loss of any
executor, fixes generated ids for good, and gives Spark a measured size from which to choose its joins.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from basketloom.sources.files import TemporaryFolder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[str, TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return checkpoint_dir.rstrip("/")


def _get_current_folder(spark: SparkSession) -> TemporaryFolder:
    if scoped_folder := _scoped_folder.get():
        return scoped_folder
    scratch_root = _get_scratch_root(spark)
    if scratch_root not in _application_folders:
        _application_folders[scratch_root] = TemporaryFolder(spark, scratch_root)
    return _application_folders[scratch_root]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so they do not accumulate in a long-running stream."""
    folder = TemporaryFolder(spark, _get_current_folder(spark).path)
    reset_token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(reset_token)
        folder.remove()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path, cleaned up with the enclosing scope or, if there is none, the application."""
    return f"{_get_current_folder(spark).path}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and return a DataFrame that reads from it."""
    return write_table(df, scratch_path(df.sparkSession, label))


@contextmanager
def dropping_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each query in the block finishes, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back."""
    with dropping_shuffle_files(df.sparkSession):
        df.write.option("parquet.compression.codec.zstd.level", 1).parquet(
            path, compression="zstd"
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)
