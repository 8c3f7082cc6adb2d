"""Collating examples into model-ready rows for training and inference."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, lit

from basketloom.functions.pixels import ImageSpec, crop_image, normalize_crop
from basketloom.functions.tokens import Vocabulary
from basketloom.operators.common.tuning import repartition_if_small
from basketloom.operators.training.batching import (
    IGNORE_INDEX,
    assign_batches,
    mask_labels,
    pad_batches,
    shard_examples,
)
from basketloom.operators.training.chat import (
    STANDARD_TEMPLATE,
    ChatTemplate,
    render_chat,
)
from basketloom.operators.training.images import attach_image, pair_first_image
from basketloom.operators.training.tokenizing import tokenize_texts


@dataclass(frozen=True)
class CollationConfig:
    """Settings for tokenization, image preprocessing, sharding, batching and padding."""

    vocabulary: Vocabulary
    template: ChatTemplate = STANDARD_TEMPLATE
    image: ImageSpec = ImageSpec()
    num_shards: int = 4
    batch_size: int = 8
    accumulation: int = 2
    shuffle: bool = True
    seed: int = 0
    epoch: int = 0
    padding_side: str = "right"
    ignore_index: int = IGNORE_INDEX


def _get_split_columns(examples: DataFrame) -> list[str]:
    return ["split"] if "split" in examples.columns else []


def assign_batch_slots(
    examples: DataFrame, config: CollationConfig, id_col: str = "example_id"
) -> DataFrame:
    """Return one row per slot with its shard, position, batch, step and example id."""
    slots = shard_examples(
        examples.select(*_get_split_columns(examples), id_col),
        config.num_shards,
        seed=config.seed,
        epoch=config.epoch,
        shuffle=config.shuffle,
        id_col=id_col,
        by=_get_split_columns(examples),
    )
    return assign_batches(slots, config.batch_size, config.accumulation)


def collate_examples(
    examples: DataFrame,
    config: CollationConfig,
    image_files: DataFrame | None = None,
    id_col: str = "example_id",
    slots: DataFrame | None = None,
) -> DataFrame:
    """Return one padded, labelled row per slot, partitioned and sorted by split, shard and position.

    ``examples`` must have ``messages`` and a unique, non-null key made of the id and an optional ``split``. The output
    has ``pixel_values`` if ``image_files`` is given for the paths in ``images``, or if the examples have a ``crop``.
    Pass complete batches from :func:`assign_batch_slots` as ``slots`` to process only the examples in those batches.
    """
    split_cols = _get_split_columns(examples)
    input_cols = (*split_cols, id_col, "messages", "images", "crop")
    examples = examples.select(
        *(name for name in input_cols if name in examples.columns)
    )
    if slots is None:
        slots = assign_batch_slots(examples, config, id_col)
    else:
        examples = examples.join(slots, [*split_cols, id_col], "left_semi")

    rows = tokenize_texts(
        render_chat(repartition_if_small(examples, id_col), config.template),
        config.vocabulary,
    )
    if image_files is not None:
        rows = pair_first_image(rows).select(
            *split_cols, id_col, "input_ids", "image_path"
        )
        rows = attach_image(
            rows, image_files, crop=crop_image(col("content"), config.image)
        )

    # One range shuffle co-locates each batch and orders the output; masks, labels and float pixels are built after it.
    # Range partitioning samples its input first. The sort-merge join's shuffle avoids recomputing the work above.
    batch_keys = [*split_cols, "shard", "batch_id"]
    pad_id = config.vocabulary.pad_id
    rows = rows.join(slots.hint("merge"), [*split_cols, id_col]).repartitionByRange(
        *batch_keys
    )
    rows = mask_labels(
        pad_batches(rows, pad_id, config.padding_side, batch_keys),
        pad_id,
        config.ignore_index,
    )
    output_cols = [
        *split_cols,
        "shard",
        "shard_pos",
        id_col,
        "batch_id",
        "step",
        "input_ids",
        "attention_mask",
        "labels",
    ]
    if "crop" in rows.columns:
        output_cols.append(
            normalize_crop(col("crop"), config.image).alias("pixel_values")
        )
    return rows.select(*output_cols).sortWithinPartitions(
        *split_cols, "shard", "shard_pos"
    )


def prepare_inference_inputs(
    prompts: DataFrame,
    image_files: DataFrame,
    vocabulary: Vocabulary,
    image_spec: ImageSpec = ImageSpec(),
) -> DataFrame:
    """Build the input ids, attention mask and pixel values for each ``(prompt_id, prompt, image_path)`` row.

    No chat template or padding is applied.
    """
    rows = prompts.select("prompt_id", "prompt", "image_path")
    rows = attach_image(rows, image_files, crop=crop_image(col("content"), image_spec))
    return tokenize_texts(rows, vocabulary, "prompt").select(
        "prompt_id",
        "input_ids",
        array_repeat(lit(1), col("n_tokens")).alias("attention_mask"),
        normalize_crop(col("crop"), image_spec).alias("pixel_values"),
    )
