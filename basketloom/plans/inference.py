"""Prepare inputs for a fine-tuned model, run inference, and process and evaluate the outputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce

from basketloom.functions.tokens import DEFAULT_SPECIAL_TOKENS, Vocabulary
from basketloom.jobs import answers
from basketloom.operators.training import batching, collation, tokenizing
from basketloom.operators.training.generation import SavedModel
from basketloom.plans.training import image_files
from basketloom.sources.scratch import scratch_path
from basketloom.sources.tables import load_table


def _load_distinct_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate model outputs. Redelivered outputs are exact duplicate rows."""
    return load_table(spark, data_dir, "model_outputs").distinct()


def prepare_inference_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each prompt and its image to token ids and pixel values for the model."""
    prompts = load_table(spark, data_dir, "image_prompts")
    return collation.prepare_inference_inputs(
        prompts, image_files(spark, data_dir), Vocabulary.installed()
    )


def _load_saved_model(spark: SparkSession, data_dir: str, name: str) -> SavedModel:
    return SavedModel.from_table(
        load_table(spark, data_dir, "saved_models"), name, Vocabulary.installed()
    )


def generate_answers(
    spark: SparkSession, data_dir: str, model_name: str = "final"
) -> DataFrame:
    """Generate and store a saved model's reply to each prompt and its image, up to 128 tokens per reply."""
    prompts = load_table(spark, data_dir, "image_prompts")
    model = _load_saved_model(spark, data_dir, model_name)
    return answers.generate_answers(
        prompts, image_files(spark, data_dir), model, scratch_path(spark, "answers")
    )


def evaluate_models(
    spark: SparkSession,
    data_dir: str,
    model_names: Sequence[str] = ("base", "final"),
    split: str = "eval",
) -> DataFrame:
    """Compute each saved model's loss on every held-out conversation and its image, using its own special token ids."""
    examples = load_table(spark, data_dir, "chat_examples")
    images = image_files(spark, data_dir)
    models = [_load_saved_model(spark, data_dir, name) for name in model_names]
    return answers.evaluate_models(
        examples, images, models, scratch_path(spark, "evaluation"), split
    )


def decode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each model output to text, skipping special tokens."""
    decoded = tokenizing.decode_tokens(
        _load_distinct_outputs(spark, data_dir), Vocabulary.installed()
    )
    return decoded.select("output_id", "prompt_id", "n_tokens", "text")


def answer_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's exact-match accuracy against the human replies."""
    replies = tokenizing.decode_tokens(
        _load_distinct_outputs(spark, data_dir), Vocabulary.installed()
    )
    return tokenizing.answer_accuracy(
        replies, load_table(spark, data_dir, "image_prompts")
    )


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign output token sequences to batches of eight, two batches per step, in ascending ``output_id`` order."""
    input_ids = coalesce(array_compact("token_ids"), array()).alias("input_ids")
    sequences = _load_distinct_outputs(spark, data_dir).select("output_id", input_ids)
    sharded = batching.shard_examples(
        sequences, num_shards=1, shuffle=False, id_col="output_id", by=()
    )
    return batching.assign_batches(sharded).select(
        "output_id", "batch_id", "step", "input_ids"
    )


ASSIGN_BATCHES_SQL = """
SELECT output_id, (row_number() OVER (ORDER BY output_id) - 1) // 8 AS batch_id, batch_id // 2 AS step,
    [id FOR id IN coalesce(token_ids, []) IF id IS NOT NULL] AS input_ids
FROM (SELECT DISTINCT * FROM model_outputs)"""

_WITH_PAD_LENGTHS = f"""
WITH gaps AS (
    SELECT output_id, batch_id, step, input_ids AS ids, max(len(ids)) OVER (PARTITION BY batch_id) - len(ids) AS gap
    FROM ({ASSIGN_BATCHES_SQL})
)"""


def pad_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right-pad the batches from ``assign_batches`` with the default pad token and add attention masks."""
    return batching.pad_batches(
        assign_batches(spark, data_dir),
        DEFAULT_SPECIAL_TOKENS["<pad>"],
        by=["batch_id"],
    )


PAD_BATCHES_SQL = f"""{_WITH_PAD_LENGTHS}
SELECT output_id, batch_id, step, ids || repeat([32001], gap) AS input_ids,
    repeat([1], len(ids)) || repeat([0], gap) AS attention_mask
FROM gaps"""


def mask_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add labels to the right-padded batches. Pad tokens are masked, while the EOS token still counts in the loss."""
    return batching.mask_labels(
        pad_batches(spark, data_dir), DEFAULT_SPECIAL_TOKENS["<pad>"]
    )


MASK_LABELS_SQL = f"SELECT *, [if(id = 32001, -100, id) FOR id IN input_ids] AS labels FROM ({PAD_BATCHES_SQL})"


def pad_and_mask_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build left-padded, labelled batches of eight model outputs, for a model that uses EOS as its pad token."""
    pad_id = DEFAULT_SPECIAL_TOKENS["</s>"]
    padded = batching.pad_batches(
        assign_batches(spark, data_dir), pad_id, "left", by=["batch_id"]
    )
    return batching.mask_labels(padded, pad_id)


PAD_AND_MASK_BATCHES_SQL = f"""{_WITH_PAD_LENGTHS}
SELECT output_id, batch_id, step, repeat([2], gap) || ids AS input_ids,
    repeat([0], gap) || repeat([1], len(ids)) AS attention_mask,
    repeat([-100], gap) || [if(id = 2, -100, id) FOR id IN ids] AS labels
FROM gaps"""
