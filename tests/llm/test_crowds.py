"""Skew tests: duplicate and near-duplicate texts must be spread across tasks, even with broadcast joins disabled."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from basketloom import settings
from basketloom.llm import linking
from basketloom.llm.fingerprints import build_lexicon, with_fingerprint
from basketloom.llm.jaccard_join import jaccard_join
from basketloom.llm.secret_scan import SecretLedger
from basketloom.sources.scratch import materialize
from tests.llm.corpora import documents, edited, random_words

HOT_KEY_ROWS = 400


@pytest.fixture(autouse=True)
def shuffled_joins(configure):
    configure(
        {
            settings.PAIR_BUCKET_ROWS.key: 10,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


def assert_no_skew(df: DataFrame, joined_column: str) -> None:
    """Assert that every partition has under half the rows. Reads ``joined_column`` so Spark cannot prune the join."""
    by_partition = df.select(spark_partition_id().alias("task"), joined_column).groupBy(
        "task"
    )
    partition_sizes = [
        size
        for _, size, _ in by_partition.agg(count("*"), F.max(joined_column)).collect()
    ]
    assert (
        sum(partition_sizes) == HOT_KEY_ROWS and max(partition_sizes) < HOT_KEY_ROWS / 2
    )


def test_secret_scan_avoids_skew_on_duplicate_clean_texts(spark, tmp_path):
    docs = documents(
        spark, [(doc_id, "nothing to hide") for doc_id in range(HOT_KEY_ROWS)]
    )
    assert_no_skew(SecretLedger(spark, str(tmp_path / "ledger")).scan(docs), "secrets")


def test_fingerprinting_avoids_skew_on_duplicate_texts(spark):
    docs = documents(
        spark, [(doc_id, "the same again") for doc_id in range(HOT_KEY_ROWS)]
    )
    assert_no_skew(with_fingerprint(docs, build_lexicon(docs)), "fingerprint")


def test_jaccard_join_avoids_skew_on_near_duplicates_and_blank_texts(
    spark, monkeypatch
):
    dfs_by_label = {}
    monkeypatch.setattr(
        linking,
        "materialize",
        lambda df, label: materialize(dfs_by_label.setdefault(label, df), label),
    )
    rows = [
        (doc_id, " ".join(edited(random_words(1, 300), doc_id, 1)))
        for doc_id in range(HOT_KEY_ROWS)
    ]
    rows += [(HOT_KEY_ROWS + i, [None, "", " \n"][i % 3]) for i in range(HOT_KEY_ROWS)]
    joined_df = materialize(
        jaccard_join(documents(spark, rows)).withColumn("task", spark_partition_id()),
        "joined",
    )
    blank_df = joined_df.where(
        "n_shingles = 0 AND n_links = 0 AND component_id = doc_id"
    )
    assert (
        blank_df.count()
        == joined_df.where(f"component_id = 0 AND n_links = {HOT_KEY_ROWS - 1}").count()
        == HOT_KEY_ROWS
    )
    assert (
        blank_df.groupBy("task").count().agg(F.max("count")).first()[0]
        < HOT_KEY_ROWS / 2
    )
    assert_no_skew(dfs_by_label["seated"], "family")
