"""Batch inference and evaluation with saved models: visual question answering and loss computation."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from basketloom.functions.pixels import ImageSpec, crop_image, normalize_crop
from basketloom.operators.common.tuning import get_shuffle_partitions
from basketloom.operators.training.chat import (
    STANDARD_TEMPLATE,
    ChatTemplate,
    render_chat,
)
from basketloom.operators.training.collation import prepare_inference_inputs
from basketloom.operators.training.generation import (
    SavedModel,
    generate_replies,
    sequence_loss,
)
from basketloom.operators.training.images import attach_image, pair_first_image
from basketloom.operators.training.tokenizing import tokenize_texts
from basketloom.sources import files
from basketloom.sources.scratch import materialize, write_table


def _repartition_evenly(df: DataFrame, id_col: str) -> DataFrame:
    """Repartition by id to avoid skew from rows grouped by image. Inference costs far more than the shuffle."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), id_col)


def generate_answers(
    prompts: DataFrame,
    image_files: DataFrame,
    model: SavedModel,
    output_path: str,
    image_spec: ImageSpec = ImageSpec(),
    max_new_tokens: int = 128,
) -> DataFrame:
    """Run a model on every prompt and its image, write the decoded replies to a new table and return it."""
    inputs = _repartition_evenly(
        prepare_inference_inputs(prompts, image_files, model.vocabulary, image_spec),
        "prompt_id",
    )
    return write_table(
        generate_replies(
            inputs, model.load, model.vocabulary, image_spec, max_new_tokens
        ),
        output_path,
    )


def evaluate_models(
    examples: DataFrame,
    image_files: DataFrame,
    models: Sequence[SavedModel],
    output_path: str,
    split: str = "eval",
    template: ChatTemplate = STANDARD_TEMPLATE,
    image_spec: ImageSpec = ImageSpec(),
) -> DataFrame:
    """Write and return ``losses``: ``(model_name, example_id, tokens, loss)`` for each model and example in the split.

    ``tokens`` and ``loss`` are null for examples without a readable image. Also writes a ``summary`` table with each
    model's mean loss over all target tokens.
    """
    if not models:
        raise ValueError("there is no model to evaluate")
    files.require_path_absent(examples.sparkSession, output_path)
    eval_df = pair_first_image(
        render_chat(examples.where(col("split") == split), template)
    )
    eval_df = eval_df.select("example_id", "text", "image_path")
    eval_df = materialize(
        attach_image(eval_df, image_files, crop=crop_image(col("content"), image_spec)),
        "held-out",
    )

    def compute_losses(model: SavedModel) -> DataFrame:
        metrics = sequence_loss(
            col("input_ids"), normalize_crop(col("crop"), image_spec), model, image_spec
        )
        scored_df = tokenize_texts(
            _repartition_evenly(eval_df, "example_id"), model.vocabulary
        ).withColumn("measured", metrics)
        return scored_df.select(
            lit(model.name).alias("model_name"), "example_id", "measured.*"
        )

    losses = write_table(
        reduce(DataFrame.union, map(compute_losses, models)), f"{output_path}/losses"
    )
    summary = losses.groupBy("model_name").agg(
        count("loss").alias("examples"),
        F.sum("tokens").alias("tokens"),
        try_divide(F.sum(col("loss") * col("tokens")), F.sum("tokens")).alias("loss"),
    )
    write_table(summary, f"{output_path}/summary")
    return losses
