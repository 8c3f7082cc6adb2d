"""Streaming jobs for chat messages and image files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    count,
    inline,
    max_by,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from basketloom.functions.pixels import ImageSpec
from basketloom.operators.training.images import preprocess_images
from basketloom.sources.keyed import KeyedTable
from basketloom.sources.scratch import materialize, scratch_scope
from basketloom.sources.tables import CONTENT_TYPE
from basketloom.streaming.runner import Schedule


class ConversationStream:
    """Maintains one nested conversation per chat from a stream of individual messages.

    Each turn keeps the entry with the latest ``written_at``, regardless of arrival order. Ties are broken by the
    highest ``entry_id``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        turn_type = f"struct<turn:int,entries:bigint,message:struct<role:string,content:{CONTENT_TYPE}>>"
        schema = f"chat_id bigint, turns array<{turn_type}>"
        self.table = KeyedTable(
            spark, f"{path}/conversations", ["chat_id"], schema, cluster_by="chat_id"
        )

    def start(
        self, entries_df: DataFrame, schedule: Schedule = Schedule()
    ) -> StreamingQuery:
        # State is keyed by chat and turn, so a long chat does not become a hot key.
        latest_turns_df = (
            entries_df.dropna(subset=["chat_id", "turn"])
            .dropDuplicates(["entry_id"])
            .groupBy("chat_id", "turn")
            .agg(
                count("*").alias("entries"),
                max_by(
                    struct("role", "content"), struct("written_at", "entry_id")
                ).alias("message"),
            )
        )
        writer = latest_turns_df.writeStream.outputMode("update").foreachBatch(
            self._upsert
        )
        return schedule.start(self._spark, writer, f"{self._path}/progress")

    def _upsert(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Rebuild the chats that have changed turns. Turns carry running totals, so replays are idempotent."""
        with scratch_scope(self._spark):
            changed_df = materialize(batch_df, "turns")
            unchanged_df = (
                self.table.read(near=changed_df.select("chat_id"))
                .join(changed_df.select("chat_id").distinct(), "chat_id", "left_semi")
                .select("chat_id", inline("turns"))
                .join(changed_df, ["chat_id", "turn"], "left_anti")
            )
            sorted_turns = sort_array(
                collect_list(struct("turn", "entries", "message"))
            ).alias("turns")
            self.table.commit(
                unchanged_df.unionByName(changed_df)
                .groupBy("chat_id")
                .agg(sorted_turns)
            )

    def read(self) -> DataFrame:
        """Return ``(chat_id, n_messages, edits, messages)``, where ``edits`` counts the superseded entries."""
        return self.table.read().selectExpr(
            "chat_id",
            "size(turns) AS n_messages",
            "aggregate(turns.entries, 0L, (lost, entries) -> lost + entries - 1) AS edits",
            "turns.message AS messages",
        )


class ImageStream:
    """Appends ``(path, pixel_values)`` for each incoming ``(path, content)``, exactly once via Spark's file sink."""

    def __init__(self, spark: SparkSession, path: str, spec: ImageSpec = ImageSpec()):
        self._spark = spark
        self._path = path
        self._spec = spec

    def start(
        self, files_df: DataFrame, schedule: Schedule = Schedule()
    ) -> StreamingQuery:
        pixels_df = preprocess_images(files_df, self._spec)
        writer = pixels_df.writeStream.format("parquet").option(
            "path", f"{self._path}/pixels"
        )
        return schedule.start(self._spark, writer, f"{self._path}/progress")

    def read(self) -> DataFrame:
        return self._spark.read.schema(
            "path string, pixel_values array<float>"
        ).parquet(f"{self._path}/pixels")
