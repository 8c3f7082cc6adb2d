"""Queries that prepare conversations and images for training."""

from pyspark.sql import DataFrame, SparkSession

from basketloom.functions.pixels import ImageSpec
from basketloom.functions.tokens import Vocabulary
from basketloom.jobs.training_data import export_shards, write_batches
from basketloom.operators.common.tuning import repartition_if_small
from basketloom.operators.training import batching, chat, collation, images, tokenizing
from basketloom.operators.training.collation import CollationConfig
from basketloom.sources.scratch import scratch_path
from basketloom.sources.tables import load_table


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "chat_examples")


def image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "image_files")


def build_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the flat table of turns into nested, ordered conversations."""
    return chat.build_examples(load_table(spark, data_dir, "conversations"))


BUILD_EXAMPLES_SQL = """
SELECT conv_id, count(*) AS n_messages,
    list({role: role, content: [{type: 'text', text: text}]}
        ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST) AS messages
FROM (SELECT DISTINCT * FROM conversations) GROUP BY conv_id"""


def render_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as one training string using the standard chat template."""
    return chat.render_chat(_load_examples(spark, data_dir)).select(
        "example_id", "split", "text"
    )


RENDER_CHAT_SQL = """
WITH turns AS (
    SELECT example_id, unnest(messages) AS message, generate_subscripts(messages, 1) AS turn FROM chat_examples
), bodies AS (
    SELECT example_id, turn, message.role, repeat(' ', 28) AS gap,
        array_to_string([
            CASE block.type WHEN 'text' THEN block.text WHEN 'image' THEN '<image>' END FOR block IN message.content
        ], '') AS body
    FROM turns WHERE message IS NOT NULL
), dialogues AS (
    SELECT example_id, string_agg(
        CASE WHEN role = 'user' THEN concat(gap, 'USER: ', body, gap, ' ')
            ELSE concat('ASSISTANT: ', body, gap, '</s>') END,
        '' ORDER BY turn) AS dialogue
    FROM bodies GROUP BY example_id
)
SELECT example_id, split, concat(
    'A chat between a curious user and an artificial intelligence assistant. ', repeat(' ', 28),
    'The assistant gives helpful, detailed, and polite answers to the user''s questions. ', repeat(' ', 28),
    dialogue) AS text
FROM chat_examples LEFT JOIN dialogues USING (example_id)"""


def tokenize_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document into model input ids, without truncation."""
    documents = repartition_if_small(load_table(spark, data_dir, "documents"), "doc_id")
    return tokenizing.tokenize_texts(documents, Vocabulary.installed()).select(
        "doc_id", "input_ids", "n_tokens"
    )


def preprocess_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each image file to normalised 16x16 pixel values."""
    return images.preprocess_images(
        repartition_if_small(image_files(spark, data_dir), "path")
    )


def resize_images_bicubic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize each image to 16x16 with bicubic resampling."""
    return images.resize_images(
        repartition_if_small(image_files(spark, data_dir), "path"),
        ImageSpec(resample="bicubic"),
    )


def pair_first_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example with the path of its first image, the only one used in training."""
    return images.pair_first_image(_load_examples(spark, data_dir)).select(
        "example_id", "split", "image_path"
    )


PAIR_FIRST_IMAGE_SQL = (
    "SELECT example_id, split, images[1] AS image_path FROM chat_examples"
)


def validate_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example with its image size and any validation error that would stop training."""
    return images.validate_examples(
        _load_examples(spark, data_dir), image_files(spark, data_dir)
    )


def shard_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle each split deterministically into four equal shards, with batches of eight and two batches per step."""
    sharded = batching.shard_examples(
        _load_examples(spark, data_dir).select("split", "example_id"), num_shards=4
    )
    return batching.assign_batches(sharded).select(
        "split", "shard", "shard_pos", "example_id", "batch_id", "step"
    )


SHARD_EXAMPLES_SQL = """
WITH ordered AS (
    SELECT split, example_id,
        row_number() OVER (PARTITION BY split ORDER BY md5('0:0:' || example_id), example_id) - 1 AS place
    FROM chat_examples
), slots AS (
    SELECT split, n, unnest(range((n + 3) // 4 * 4)) AS slot
    FROM (SELECT split, count(*) AS n FROM chat_examples GROUP BY split)
)
SELECT slots.split, slot % 4 AS shard, slot // 4 AS shard_pos, example_id, slot // 32 AS batch_id, slot // 64 AS step
FROM slots JOIN ordered ON ordered.split = slots.split AND place = slot % n"""


def padding_by_batch_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the padding overhead and the largest batch for batch sizes from 1 to 32."""
    texts = chat.render_chat(
        repartition_if_small(_load_examples(spark, data_dir), "example_id")
    )
    lengths = tokenizing.tokenize_texts(texts, Vocabulary.installed()).select(
        "example_id", "n_tokens"
    )
    sharded = shard_examples(spark, data_dir).join(lengths, "example_id")
    return batching.padding_by_batch_size(sharded, (1, 2, 4, 8, 16, 32))


def collate_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collate conversations and their images into batches for four workers, partitioned by split and shard."""
    config = CollationConfig(Vocabulary.installed())
    batches = collation.collate_examples(
        _load_examples(spark, data_dir), config, image_files(spark, data_dir)
    )
    return write_batches(batches, scratch_path(spark, "batches"))


def collate_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collate text-only conversations into unshuffled batches for three workers, using the compact template."""
    config = CollationConfig(
        Vocabulary.installed(), chat.COMPACT_TEMPLATE, num_shards=3, shuffle=False
    )
    return collation.collate_examples(
        build_examples(spark, data_dir), config, id_col="conv_id"
    )


def resume_shard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export three collated shards, then resume the export and return its manifest."""
    examples = _load_examples(spark, data_dir)
    files = image_files(spark, data_dir)
    path = scratch_path(spark, "export")
    config = CollationConfig(Vocabulary.installed())
    export_shards(examples, files, path, config, shards_per_job=3, max_jobs=1)
    return export_shards(examples, files, path, config)
