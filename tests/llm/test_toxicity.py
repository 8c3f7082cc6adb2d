"""Tests for the toxicity severity model. All toxic terms in this file are made-up nonsense words."""

import random

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from basketloom.llm.arrays import Lists
from basketloom.llm.toxicity import (
    TrainingSettings,
    drop_toxic,
    fit_ordinal,
    train_severity_model,
    with_severity,
)
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_words,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

TOXIC_WORDS_BY_GRADE = {0: [], 1: ["Blorf,", "snerk", "GRÖB"], 2: ["zaxxon!", "vrelk"]}


def make_graded_text(seed: int, grade: int) -> str:
    rng = random.Random(seed)
    words = random_words(seed, rng.randrange(10, 300), vocabulary=500) + rng.sample(
        TOXIC_WORDS_BY_GRADE[grade], min(grade, 1)
    )
    return " ".join(rng.sample(words, len(words)))


def make_labels_df(spark, rows):
    return documents(spark, rows, "doc_id bigint, grade int")


def test_fit_ordinal_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, 0.0, 1.0])
    thresholds = np.array([0.5, 1.5, 3.0])
    features = rng.random((20_000, 3))
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    feature_indices = Lists(
        np.tile(np.arange(3), len(features)), np.arange(len(features) + 1) * 3
    )
    fitted = fit_ordinal(feature_indices, features.ravel(), grades, 3, penalty=0)
    assert np.allclose(
        np.concatenate(fitted), np.concatenate([weights, thresholds]), atol=0.15
    )


def test_predicts_held_out_grades_with_capped_training_sample(spark):
    grades = [(doc_id, max(doc_id % 5 - 2, 0)) for doc_id in range(900)]
    docs = documents(
        spark, [(doc_id, make_graded_text(doc_id, grade)) for doc_id, grade in grades]
    )
    labels = make_labels_df(
        spark, [*grades[:700], (None, 2), (0, None), (1, -1), (4, 0), (10**6, 1)]
    )
    scored = with_severity(
        docs, train_severity_model(docs, labels, TrainingSettings(max_examples=500))
    ).where("doc_id >= 700")
    assert_rows_equal(
        scored.select("doc_id", "grade", "toxic"),
        [(*row, row[1] > 0) for row in grades[700:]],
    )
    assert scored.where(F.abs(col("severity") - col("grade")) > 0.35).isEmpty()


def test_infers_grades_from_binary_labels_and_keeps_edge_case_rows(spark):
    rows = [
        (doc_id, make_graded_text(doc_id, 0) + " snerk" * [0, 0, 0, 1, 6][doc_id % 5])
        for doc_id in range(400)
    ]
    long_toxic_row = (
        1000,
        " ".join(random_words(1000, 50_000, vocabulary=500)) + " snerk",
    )
    docs = add_conflicting_columns(
        documents(spark, [*rows, long_toxic_row, *edge_case_rows()])
    )
    model = train_severity_model(
        docs,
        make_labels_df(spark, [(doc_id, int(doc_id % 5 > 2)) for doc_id in range(300)]),
        flag_levels=2,
    )
    held_out = with_severity(docs, model).where("doc_id BETWEEN 300 AND 399")
    assert_rows_equal(
        held_out.select("doc_id", "grade"),
        [(doc_id, max(doc_id % 5 - 2, 0)) for doc_id in range(300, 400)],
    )
    assert_rows_equal(
        check_and_drop_conflicting_columns(drop_toxic(docs, model)),
        [row for row in rows if row[0] % 5 < 3] + edge_case_rows(),
    )


def test_detects_every_term_in_large_toxic_vocabulary(spark):
    toxic_terms = [f"{i:04d}zork" for i in range(600)]
    texts = [
        " ".join([*random_words(seed, 8, vocabulary=50), toxic_terms[seed % 600]])
        for seed in range(3600)
    ]
    texts += [
        " ".join(random_words(seed, 9, vocabulary=50)) for seed in range(3600, 12_000)
    ]
    docs = documents(spark, list(enumerate(texts)))
    model = train_severity_model(
        docs,
        make_labels_df(
            spark, [(doc_id, int(doc_id < 3600)) for doc_id in range(600, 11_400)]
        ),
    )
    held_out = with_severity(docs, model).where("doc_id NOT BETWEEN 600 AND 11399")
    assert_rows_equal(
        held_out.groupBy(col("doc_id") < 600, "toxic").count(),
        [(True, True, 600), (False, False, 600)],
    )


def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, no_documents):
    model = train_severity_model(no_documents, make_labels_df(spark, []))
    assert collect_sorted_rows(with_severity(no_documents, model)) == []
    assert_rows_equal(
        with_severity(documents(spark, [(1, "snerk")]), model),
        [(1, "snerk", 0.0, 0, 0.0, False)],
    )
