"""From raw documents to token ids for training, in five stages of ``basketloom.llm``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables, and processes the full
output of the previous stage. All stages except the last preserve the columns of ``docs``. Empty input produces empty
output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from basketloom.llm import bpe, queries
from basketloom.llm.documents import use_small_batches
from basketloom.llm.jaccard_join import drop_near_duplicates
from basketloom.llm.mixing import apply_mix
from basketloom.llm.secret_scan import SecretLedger, redact_secrets
from basketloom.llm.toxicity import drop_toxic
from basketloom.sources.scratch import materialize, scratch_path


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Null and empty texts are also scored."""
    return drop_toxic(docs, queries.train_labelled_severity_model(spark, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group. Texts without words are never grouped."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update ``n_chars``. All rows are kept, and clean rows are unchanged."""
    use_small_batches(spark)
    ledger = SecretLedger(spark, scratch_path(spark, "secret-ledger"))
    redacted = redact_secrets(
        ledger.scan(
            docs.select("text", struct("*").withField("text", lit("")).alias("row"))
        )
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            when(size("secrets") > 0, text_length).otherwise(col("row.n_chars")),
        )
    return redacted.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target. Copies keep their id; texts without words are dropped."""
    return apply_mix(docs, queries.plan_standard_mix(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, into ``(doc_id, ids, n_tokens)``. A null text yields no token ids."""
    use_small_batches(spark)
    return bpe.encode(docs, queries.load_standard_tokenizer()).withColumn(
        "n_tokens", size("ids").cast("bigint")
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_per_group),
    ("secrets", redact),
    ("mixing", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet``. Each result is written as Parquet and read by the next."""
    docs = queries.load_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    arguments = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), arguments.tables
    ).write.parquet(arguments.output)
