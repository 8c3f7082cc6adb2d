"""Tests for the predefined queries and the corpus pipeline, using sample tables and synthetic edge cases."""

import hashlib
import os

import pytest

import corpus_pipeline
from basketloom.llm import queries
from basketloom.sources.scratch import materialize
from tests.comparing import assert_rows_equal, collect_sorted_rows, run_sql
from tests.llm.corpora import (
    documents,
    edited,
    edge_case_rows,
    random_words,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.secret_findings, queries.SECRET_COUNTS_SQL),
        (queries.source_mix, queries.SOURCE_SIZES_SQL),
        (queries.quality_verdicts, queries.QUALITY_MEASUREMENTS_SQL),
        (queries.language_model_scores, queries.UNIGRAM_SCORES_SQL),
        (queries.near_duplicate_components, queries.NEAR_DUPLICATE_COMPONENTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, small_tables, query, sql):
    columns, rows = run_sql(sql, small_tables)
    assert_rows_equal(query(spark, small_tables).select(columns), rows, 1e-9)


def test_bpe_round_trip_digests_match_reference_tokenizer(spark, small_tables):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    tokenizer = queries.load_standard_tokenizer().load()
    expected = []
    for doc_id, text in run_sql("SELECT doc_id, text FROM documents", small_tables)[1]:
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256_hex(" ".join(map(str, token_ids))),
                sha256_hex(decoded),
            )
        )
    result = queries.bpe_round_trip(spark, small_tables)
    assert (
        result._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython")
        == 1
    )
    assert_rows_equal(result, expected)


def test_each_pipeline_stage_transforms_data_with_edge_cases(spark, tmp_path):
    # The toxic term and the password are synthetic test data.
    rows = [
        (doc_id, " ".join(random_words(doc_id, 100) + ["snerk"] * (doc_id % 4 == 0)))
        for doc_id in range(4, 200)
    ]
    rows += [
        (200, " ".join(edited(random_words(5, 100), 0, 1))),
        (201, "my password=abcdefgh here"),
        *edge_case_rows(),
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(150)]
    documents(spark, labels, "doc_id bigint, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    rows_with_metadata = [
        (*row, ["a", "b", None][index % 3], row[1] and len(row[1]) or None)
        for index, row in enumerate(rows)
    ]
    docs = add_conflicting_columns(
        documents(
            spark,
            rows_with_metadata,
            "doc_id bigint, text string, source string, n_chars bigint",
        )
    )
    docs = docs.selectExpr("*", "1 AS secrets", "2 AS toxic")

    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, str(tmp_path)), name)
        assert result.dtypes == docs.dtypes
        docs, outputs[name] = result, collect_sorted_rows(
            check_and_drop_conflicting_columns(result)
        )
    ids_by_stage = {
        name: [row[0] for row in output] for name, output in outputs.items()
    }
    assert set(ids_by_stage["toxicity"]) == {
        doc_id for doc_id, text in rows if "snerk" not in (text or "")
    }
    assert set(ids_by_stage["toxicity"]) - set(ids_by_stage["near_duplicates"]) == {
        200,
        -6,
    }
    assert [
        (row[1], row[3])
        for row in set(outputs["secrets"]) - set(outputs["near_duplicates"])
    ] == [("my [SECRET] here", 16)]
    assert set(outputs["mixing"]) < set(outputs["secrets"]) and len(
        set(outputs["mixing"])
    ) < len(outputs["mixing"])

    tokenizer = queries.load_standard_tokenizer().load()
    encoded = [
        (row[0], tokenizer.encode(row[1], add_special_tokens=False).ids)
        for row in outputs["mixing"]
    ]
    assert_rows_equal(
        corpus_pipeline.encode(spark, docs, str(tmp_path)),
        [(*row, len(row[1])) for row in encoded],
    )


def test_pipeline_handles_empty_tables(spark, tmp_path, no_documents):
    no_documents.write.parquet(str(tmp_path / "documents.parquet"))
    documents(spark, [], "doc_id bigint, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
