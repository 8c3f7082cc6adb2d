"""Tokenize text columns, and decode and score model outputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    transform,
    try_divide,
)

from basketloom.functions.text import clean_reply
from basketloom.functions.tokens import (
    Vocabulary,
    decode_ids,
    encode_text,
    filter_known_ids,
)
from basketloom.operators.common.skew import lookup


def tokenize_texts(
    texts: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``input_ids`` and their count, ``n_tokens``. Texts are not truncated and no EOS token is appended."""
    encoded = texts.withColumn("input_ids", encode_text(col(text_col), vocabulary))
    return encoded.withColumn("n_tokens", size("input_ids"))


def decode_tokens(
    outputs: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    skip_special: bool = True,
) -> DataFrame:
    """Add the decoded ``text`` and the number of tokens decoded, ``n_tokens``. Unknown ids are skipped."""
    ids = filter_known_ids(col(ids_col), vocabulary, skip_special)
    return outputs.withColumns(
        {"n_tokens": size(ids), "text": decode_ids(ids, vocabulary)}
    )


def answer_accuracy(replies: DataFrame, prompts: DataFrame) -> DataFrame:
    """Compute each model's exact-match accuracy of reply ``text`` against ``human_replies``, after normalizing both.

    A reply is rated only if its prompt has at least one non-empty human reply.
    """
    accepted = F.filter(
        transform("human_replies", clean_reply), lambda reply: reply != ""
    )
    references = prompts.select("prompt_id", accepted.alias("accepted"))
    predictions = replies.select(
        "model_name", "prompt_id", clean_reply(col("text")).alias("reply")
    )
    return (
        lookup(predictions, references, ["prompt_id"], "left")
        .groupBy(coalesce("model_name", lit("unknown")).alias("model_name"))
        .agg(
            count("*").alias("outputs"),
            count_if(size("accepted") > 0).alias("rated"),
            count_if(array_contains("accepted", col("reply"))).alias("correct"),
        )
        .withColumn("accuracy", try_divide("correct", "rated"))
    )
