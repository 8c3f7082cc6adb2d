"""Output that is committed by partition, such as year or shard, so an interrupted run can resume."""

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketloom.sources import files

PartitionKey = tuple


def read_committed_partitions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the rows published by a :class:`PartitionedOutput`. Only these rows are visible to any Parquet reader."""
    struct_type = StructType.fromDDL(schema)
    if not files.exists(spark, path):
        return spark.createDataFrame([], struct_type)
    return spark.read.schema(struct_type).parquet(path).select(*struct_type.names)


class PartitionedOutput:
    """A partitioned Parquet directory that exposes only committed partitions. Supports one writer at a time.

    Partitions are staged under ``_attempts``, which readers ignore, committed with a record in ``_finished``, and then
    moved into place. A run that fails before the commit publishes nothing, and its partitions are rewritten. If it
    fails after the commit, the next run completes the move. Nothing is ever overwritten or deleted.

    ``settings`` describes how the rows are produced. Resuming with different settings raises an error to avoid mixing
    outputs. Writers with disjoint partitions may each set a ``series`` to read only their own commit records.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str,
        settings: str = "",
        series: str = "",
    ):
        self._spark = spark
        self._path = path
        self._keys = keys
        self._settings = settings
        self._schema = StructType.fromDDL(schema)
        self._records = f"{path}/_finished/{series}".rstrip("/")
        self.finished: set[PartitionKey] = set()
        for attempt_id in files.list_names(spark, self._records):
            try:
                commit_record = json.loads(
                    files.read_file(spark, f"{self._records}/{attempt_id}")
                )
            except json.JSONDecodeError:
                # The run failed while writing the commit record, so its partitions are uncommitted.
                continue
            if commit_record["settings"] != settings:
                raise ValueError(
                    f"{path} was begun with other settings: {commit_record['settings']}"
                )
            self._publish(f"{path}/_attempts/{attempt_id}", path)
            self.finished.update(map(tuple, commit_record["units"]))

    def _publish(self, source: str, target: str, depth: int = 0) -> None:
        """Move the files missing from ``target``. On an object store, even one partition may be partially moved."""
        for name in files.list_names(self._spark, source):
            if name.startswith(("_", ".")):
                continue
            if not files.exists(self._spark, f"{target}/{name}"):
                files.move(self._spark, f"{source}/{name}", f"{target}/{name}")
            elif depth < len(self._keys):
                self._publish(f"{source}/{name}", f"{target}/{name}", depth + 1)

    def write(
        self, units: Sequence[PartitionKey], df: DataFrame, order: Sequence[str] = ()
    ) -> None:
        """Write and commit the given partitions in full, including empty ones, sorting each file by ``order``."""
        attempt_id = uuid.uuid4().hex
        df = df.to(self._schema)
        staging_dir = f"{self._path}/_attempts/{attempt_id}"
        if order:
            df = df.sortWithinPartitions(*self._keys, *order)
        df.write.partitionBy(*self._keys).parquet(staging_dir)
        commit_record = json.dumps({"settings": self._settings, "units": list(units)})
        files.create_file(
            self._spark, f"{self._records}/{attempt_id}", commit_record.encode()
        )
        self._publish(staging_dir, self._path)
        self.finished.update(units)

    def pending(
        self, units: Sequence[PartitionKey], partitions_per_job: int
    ) -> list[list[PartitionKey]]:
        """Return the uncommitted partitions, grouped into one batch per Spark job."""
        if partitions_per_job < 1:
            raise ValueError(
                f"a job must write at least one unit, got {partitions_per_job}"
            )
        remaining = [partition for partition in units if partition not in self.finished]
        return [
            remaining[start : start + partitions_per_job]
            for start in range(0, len(remaining), partitions_per_job)
        ]
