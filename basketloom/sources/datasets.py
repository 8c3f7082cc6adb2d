"""Reader for saved datasets: folders of Arrow IPC streams whose rows are conversations with their image files."""

from collections.abc import Iterator, Mapping
from fnmatch import fnmatchcase
from functools import partial
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from basketloom.sources.folders import Storage, list_files

_BLOCK = pa.struct({"type": pa.string(), "text": pa.string()})
_EXAMPLE_FIELDS = {
    "messages": pa.list_(pa.struct({"role": pa.string(), "content": pa.list_(_BLOCK)})),
    "images": pa.list_(pa.struct({"bytes": pa.binary(), "path": pa.string()})),
}
_COLUMNS = {
    "path": pa.string(),
    "split": pa.string(),
    "row_no": pa.int64(),
    **_EXAMPLE_FIELDS,
    "error": pa.string(),
}

# Files are fully validated before any rows are emitted. Those up to this size are buffered; larger ones are read twice.
_HELD_BYTES = 64 << 20


def _rows(file_info: dict, count: int, **columns: pa.Array) -> pa.RecordBatch:
    columns |= {
        "path": pa.repeat(file_info["path"], count),
        "split": pa.repeat(file_info["folder"], count),
    }
    # Arrow's cast matches struct fields by name at every nesting level, whereas Spark would match by position.
    return pa.record_batch(
        {
            name: columns.get(name, pa.nulls(count)).cast(dtype)
            for name, dtype in _COLUMNS.items()
        }
    )


def _read_example_batches(
    file_info: dict, stream: pa.NativeFile
) -> Iterator[pa.RecordBatch]:
    row_offset = 0
    for batch in pa.ipc.open_stream(stream):
        batch.validate(full=True)
        fields = {
            name: batch[name] for name in _EXAMPLE_FIELDS if name in batch.schema.names
        }
        if len(batch):
            yield _rows(
                file_info,
                len(batch),
                row_no=pa.array(np.arange(len(batch)) + row_offset),
                **fields,
            )
        row_offset += len(batch)


def _parse_dataset_file(
    file_info: dict, handle: pa.NativeFile
) -> Iterator[pa.RecordBatch]:
    should_buffer = file_info["size"] <= _HELD_BYTES
    stream = (
        pa.BufferReader(handle.read_buffer())
        if should_buffer
        else handle.get_stream(0, file_info["size"])
    )
    try:
        buffered = [
            batch for batch in _read_example_batches(file_info, stream) if should_buffer
        ]
    except (
        pa.ArrowInvalid,
        pa.ArrowNotImplementedError,
        pa.ArrowTypeError,
        OSError,
    ) as error:
        yield _rows(file_info, 1, error=pa.array([str(error)]))
    else:
        yield from (
            buffered
            if should_buffer
            else _read_example_batches(
                file_info, handle.get_stream(0, file_info["size"])
            )
        )


def _parse_dataset_files(
    pattern: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    storage = Storage()
    for file_info in (row for batch in batches for row in batch.to_pylist()):
        if fnmatchcase(PurePosixPath(file_info["path"]).name, pattern):
            with storage.open(file_info["root"], file_info["path"]) as handle:
                yield from _parse_dataset_file(file_info, handle)
        else:
            yield _rows(
                file_info,
                1,
                error=pa.array([f"skipped: the name does not match {pattern}"]),
            )


def read_datasets(
    spark: SparkSession, folders: Mapping[str, str], pattern: str = "*"
) -> DataFrame:
    """Return ``(path, split, row_no, messages, images, error)`` for every example in each split's folder.

    ``row_no`` is the example's index within its file. A file that cannot be read in full, or whose name does not
    match ``pattern``, yields a single row with ``error`` set and no examples. There is no file size limit.
    """
    schema = from_arrow_schema(pa.schema(_COLUMNS))
    return list_files(spark, folders).mapInArrow(
        partial(_parse_dataset_files, pattern), schema
    )
