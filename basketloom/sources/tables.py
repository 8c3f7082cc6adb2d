"""Schemas and loader for the Parquet input tables of the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from basketloom.sources.purchases import CSV_SCHEMA

CONTENT_TYPE = "array<struct<type:string,text:string>>"
MESSAGES_TYPE = f"array<struct<role:string,content:{CONTENT_TYPE}>>"

SCHEMAS = {
    "purchase_lines": f"{CSV_SCHEMA}, loaded_at timestamp",
    "purchase_csv": "line_id bigint, file_name string, line string",
    "open_carts": "cart_id bigint, cart_items array<string>, saved_at timestamp",
    "pair_reviews": "review_id bigint, record_id1 string, year1 int, record_id2 string, year2 int, is_repeat int",
    "chat_examples": f"example_id bigint, split string, messages {MESSAGES_TYPE}, images array<string>",
    "example_files": "path string, split string, content binary",
    "image_files": "path string, modified_at timestamp, content binary",
    "chat_log": f"entry_id bigint, chat_id bigint, turn int, role string, content {CONTENT_TYPE}, written_at timestamp",
    "image_prompts": "prompt_id bigint, image_path string, prompt string, human_replies array<string>",
    "model_outputs": "output_id bigint, prompt_id bigint, model_name string, token_ids array<int>",
    "saved_models": "model_name string, image_id int, pad_id int, content binary",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, applying its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")
