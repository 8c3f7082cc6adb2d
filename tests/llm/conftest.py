import pytest

from basketloom.llm.bpe import BROADCAST_WORDS
from basketloom.llm.linking import BLOCK_SHINGLES
from tests.llm.corpora import documents


@pytest.fixture
def split_finely(as_if_large, configure):
    """Lower the thresholds so a small corpus exercises the skew-handling code paths and spans many Arrow batches."""
    configure(
        {
            BLOCK_SHINGLES.key: 4096,
            BROADCAST_WORDS.key: 40,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
        }
    )


@pytest.fixture
def no_documents(spark):
    return documents(
        spark,
        [],
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )


@pytest.fixture
def gathered_rows(spark, monkeypatch) -> list[int]:
    """Record the input row count of each ``dropDuplicates`` call, the shuffle that deduplicates full texts."""
    dataframe_cls = type(spark.range(0))
    row_counts = []
    original_drop_duplicates = dataframe_cls.dropDuplicates

    def drop_duplicates_spy(df, subset=None):
        row_counts.append(df.count())
        return original_drop_duplicates(df, subset)

    monkeypatch.setattr(dataframe_cls, "dropDuplicates", drop_duplicates_spy)
    return row_counts
