"""Sharding examples across workers, and building padded, labelled batches.

Shards and batches are columns, not Spark partitions, so assignments are reproducible on any cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    md5,
    size,
)

from basketloom.operators.common.ranking import with_position

IGNORE_INDEX = -100


def _require_positive(**values: int) -> None:
    for name, value in values.items():
        if value < 1:
            raise ValueError(f"{name} must be positive, got {value}")


def shard_examples(
    examples: DataFrame,
    num_shards: int,
    seed: int = 0,
    epoch: int = 0,
    shuffle: bool = True,
    id_col: str = "example_id",
    by: Sequence[str] = ("split",),
) -> DataFrame:
    """Assign examples to shards within each ``by`` group, returning one row per ``(shard, shard_pos)`` slot.

    Examples are assigned round-robin, ordered by a seeded hash of their ids, or by id if ``shuffle`` is false. The
    first examples are repeated until all shards are the same size. Every column goes through a sort, so pass only
    those needed.
    """
    _require_positive(num_shards=num_shards)
    shuffle_keys = (
        [md5(concat(lit(f"{seed}:{epoch}:"), col(id_col).cast("string")))]
        if shuffle
        else []
    )
    last_slot_sql = f"(total + {num_shards - 1}) div {num_shards} * {num_shards} - 1"
    return (
        with_position(examples, [*shuffle_keys, id_col], by)
        .withColumn(
            "_slot", expr(f"explode(sequence(position, {last_slot_sql}, total))")
        )
        .withColumns(
            {
                "shard": expr(f"int(_slot % {num_shards})"),
                "shard_pos": expr(f"_slot div {num_shards}"),
            }
        )
        .select(*examples.columns, "shard", "shard_pos")
    )


def assign_batches(
    slots: DataFrame, batch_size: int = 8, accumulation: int = 2
) -> DataFrame:
    """Add each slot's ``batch_id`` and ``step`` (one per ``accumulation`` batches). Partial ones are kept."""
    _require_positive(batch_size=batch_size, accumulation=accumulation)
    batched = slots.withColumn("batch_id", expr(f"shard_pos div {batch_size}"))
    return batched.withColumn("step", expr(f"batch_id div {accumulation}"))


def pad_batches(
    sequences: DataFrame,
    pad_id: int,
    side: str = "right",
    by: Sequence[str] = ("split", "shard", "batch_id"),
) -> DataFrame:
    """Pad ``input_ids`` to the longest sequence in each batch, and add an ``attention_mask`` that is 0 for padding."""
    if side not in ("left", "right"):
        raise ValueError(f"side must be 'left' or 'right', got {side!r}")
    length = size("input_ids")

    def pad_array(values: Column, pad_value: int) -> Column:
        padding = array_repeat(lit(pad_value), col("_missing"))
        return concat(values, padding) if side == "right" else concat(padding, values)

    return (
        sequences.withColumn(
            "_missing", F.max(length).over(Window.partitionBy(*by)) - length
        )
        .withColumn("attention_mask", pad_array(array_repeat(lit(1), length), 0))
        .withColumn("input_ids", pad_array(col("input_ids"), pad_id))
        .drop("_missing")
    )


def mask_labels(
    sequences: DataFrame, pad_id: int | None, ignore_index: int = IGNORE_INDEX
) -> DataFrame:
    """Add ``labels``: the unshifted ``input_ids`` with every ``pad_id`` masked, even where it is not padding."""
    if pad_id is None:
        return sequences.withColumn("labels", col("input_ids"))
    return sequences.withColumn(
        "labels",
        expr(f"transform(input_ids, id -> if(id = {pad_id}, {ignore_index}, id))"),
    )


def padding_by_batch_size(slots: DataFrame, batch_sizes: Sequence[int]) -> DataFrame:
    """Compute the padding overhead per split and batch size from each slot's ``n_tokens``, without padding any rows."""
    _require_positive(batch_size=min(batch_sizes))
    batches = (
        slots.withColumn("batch_size", explode(lit(list(batch_sizes))))
        .groupBy("split", "batch_size", "shard", expr("shard_pos div batch_size"))
        .agg(
            F.sum("n_tokens").alias("tokens"),
            (count("*") * F.max("n_tokens")).alias("cells"),
        )
    )
    return batches.groupBy("split", "batch_size").agg(
        count("*").alias("batches"),
        F.sum("tokens").alias("tokens"),
        F.sum(col("cells") - col("tokens")).alias("padding"),
        F.max("cells").alias("max_cells"),
    )
