"""Helpers for configuring and starting streaming queries."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from basketloom.sources.tables import SCHEMAS

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_table(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``source_dir``, using the declared schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


@contextmanager
def _override_session_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@dataclass(frozen=True)
class Schedule:
    """Trigger settings for a stream: an ``interval`` such as ``"5 minutes"``, or ``availableNow`` by default.

    ``state_partitions`` defaults to the shuffle partition count and cannot change after a stateful job's first run.
    """

    interval: str | None = None
    state_partitions: int | None = None

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str
    ) -> StreamingQuery:
        """Start a query that checkpoints to ``checkpoint_path``, resuming from an existing checkpoint if present."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # There is no watermark, so state is unbounded. Keep it off-heap in RocksDB unless the session sets a provider.
        conf_overrides = (
            {}
            if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
            else dict(_ROCKSDB_CONF)
        )
        if self.state_partitions:
            conf_overrides["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session config when it starts, so the overrides can be reverted afterwards.
        with _override_session_conf(spark, conf_overrides):
            return (
                writer.option("checkpointLocation", checkpoint_path)
                .trigger(**trigger)
                .start()
            )
