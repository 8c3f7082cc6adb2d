"""Streaming jobs for purchase lines and carts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, isnull, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from basketloom.jobs.stores import MatchStore
from basketloom.operators.baskets.building import BASKET_KEYS, basket_items
from basketloom.operators.baskets.lines import prepare_lines
from basketloom.operators.similarity.search import CartMatcher
from basketloom.sources.keyed import KeyedTable
from basketloom.sources.purchases import CSV_SCHEMA
from basketloom.sources.scratch import materialize, scratch_scope
from basketloom.sources.units import PartitionedOutput, read_committed_partitions
from basketloom.streaming.runner import Schedule


class PurchaseIngest:
    """Routes CSV lines to ``lines`` (partitioned by year) or ``quarantine``, exactly once via Spark's file sinks."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def start(
        self, transactions_df: DataFrame, schedule: Schedule = Schedule()
    ) -> list[StreamingQuery]:
        def start_sink(table: str, writer: DataStreamWriter) -> StreamingQuery:
            writer = writer.format("parquet").option("path", f"{self._path}/{table}")
            return schedule.start(self._spark, writer, f"{self._path}/progress/{table}")

        prepared_df = prepare_lines(transactions_df, "keep")
        return [
            start_sink(
                "lines",
                prepared_df.where(isnull("problem"))
                .drop("problem")
                .writeStream.partitionBy("year"),
            ),
            start_sink(
                "quarantine",
                prepared_df.where(isnotnull("problem")).drop("id", "year").writeStream,
            ),
        ]

    def _read(self, table: str, extra_columns: str) -> DataFrame:
        schema = f"{CSV_SCHEMA}, file_name string, {extra_columns}"
        return self._spark.read.schema(schema).parquet(f"{self._path}/{table}")

    def lines(self) -> DataFrame:
        return self._read("lines", "id bigint, year int")

    def quarantine(self) -> DataFrame:
        return self._read("quarantine", "problem string")

    def basket_totals(self) -> DataFrame:
        """Return ``(year, id, lines, size)``: the number of lines and distinct items ingested for each basket."""
        agg_exprs = F.sum("count").alias("lines"), count("item").cast("int").alias(
            "size"
        )
        return (
            self.lines()
            .groupBy(*BASKET_KEYS, "item")
            .count()
            .groupBy(*BASKET_KEYS)
            .agg(*agg_exprs)
        )


class ItemFrequencyStream:
    """Maintains ``(year, item, freq)``, the number of baskets per year that contain each item."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self.table = KeyedTable(
            spark,
            f"{path}/frequencies",
            ["year", "item"],
            "year int, item string, freq bigint",
        )

    def start(
        self, lines_df: DataFrame, schedule: Schedule = Schedule()
    ) -> StreamingQuery:
        # State is keyed by basket and item, and counts use partial aggregation, so a popular item is not a hot key.
        freq_df = (
            basket_items(prepare_lines(lines_df, "drop"))
            .groupBy("year", "item")
            .agg(count("*").alias("freq"))
        )
        # Each batch carries totals rather than increments, so replaying it after a restart is idempotent.
        writer = freq_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: self.table.commit(batch_df)
        )
        return schedule.start(self._spark, writer, f"{self._path}/progress")

    def read(self) -> DataFrame:
        return self.table.read()


class SimilarityStream:
    """Maintains the matching pairs among all baskets. Matches invalidated by a late-arriving line are deleted."""

    def __init__(self, spark: SparkSession, path: str, threshold: float):
        self._spark, self._path = spark, path
        self.store = MatchStore(spark, path, threshold)

    def start(
        self, lines_df: DataFrame, schedule: Schedule = Schedule()
    ) -> StreamingQuery:
        writer = prepare_lines(lines_df, "drop").writeStream.foreachBatch(
            lambda batch, _: self.store.merge(batch)
        )
        return schedule.start(self._spark, writer, f"{self._path}/progress")

    def read(self) -> DataFrame:
        return self.store.pairs.read()


class CartMatchStream:
    """Appends each incoming cart with its match count and best match against a static set of baskets.

    Carts are deduplicated by ``cart_id`` within and across batches, so a redelivered cart keeps its existing row.
    """

    _SCHEMA = "batch bigint, cart_id bigint, matches bigint, year int, id bigint, similarity double"

    def __init__(self, spark: SparkSession, path: str, matcher: CartMatcher):
        self._spark = spark
        self._path = path
        self._matcher = matcher

    def start(
        self, carts_df: DataFrame, schedule: Schedule = Schedule()
    ) -> StreamingQuery:
        writer = carts_df.dropDuplicates(["cart_id"]).writeStream.foreachBatch(
            self._append
        )
        return schedule.start(self._spark, writer, f"{self._path}/progress")

    def _append(self, carts_df: DataFrame, batch_id: int) -> None:
        output = PartitionedOutput(
            self._spark,
            f"{self._path}/matches",
            ["batch"],
            self._SCHEMA,
            series=str(batch_id),
        )
        with scratch_scope(self._spark):
            # Consume the batch even if it is already committed, or its carts would be missing from the dedup state.
            carts_df = materialize(carts_df, "carts")
            if not output.finished:
                output.write(
                    [(batch_id,)],
                    self._matcher.best_matches(carts_df).withColumn(
                        "batch", lit(batch_id)
                    ),
                )

    def read(self) -> DataFrame:
        return read_committed_partitions(
            self._spark, f"{self._path}/matches", self._SCHEMA
        ).drop("batch")
