import math
import random
from collections import Counter

import pytest

from basketloom.llm.language_model import ModelSettings, train_language_model
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import (
    WORD_PATTERN,
    documents,
    ascii_lower,
    edge_case_rows,
    random_words,
    add_conflicting_columns,
)

SMALL_SETTINGS = ModelSettings(
    classes=4, table_bits=12, frequent_tokens=20, shard_tokens=4000
)


def generate_markov_text(seed: int) -> str:
    """Generate text in which each word is usually determined by the word two positions earlier."""
    rng = random.Random(seed)
    states = [rng.randrange(12), rng.randrange(12)]
    for _ in range(150):
        states.append(
            (states[-2] * 5 + 1) % 12 if rng.random() < 0.9 else rng.randrange(12)
        )
    return " ".join(f"s{state}" for state in states)


def test_counts_and_base_scores_are_exact_including_rare_tokens(spark, split_finely):
    train_rows = edge_case_rows()[::2] + [
        (seed, " ".join(random_words(seed, 80, vocabulary=300))) for seed in range(30)
    ]
    rows = edge_case_rows() + train_rows

    def tokenize(text: str | None) -> list[str]:
        return [*WORD_PATTERN.findall(ascii_lower(text)), ""]

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((count + 0.1) / smoothed_total) for count in token_counts),
        )
        for doc_id, token_counts in (
            (doc_id, [counts[token] for token in tokenize(text)])
            for doc_id, text in rows
        )
    ]
    model = train_language_model(
        add_conflicting_columns(documents(spark, train_rows)), SMALL_SETTINGS
    )
    scores = model.score(add_conflicting_columns(documents(spark, rows)))
    assert model.train_tokens == counts.total()
    assert_rows_equal(scores.drop("score"), expected, 1e-9)
    assert all(-math.inf < row[-1] < 0 for row in collect_sorted_rows(scores))


def test_skip_gram_features_predict_held_out_text_regardless_of_partitioning(spark):
    train_rows = [(seed, generate_markov_text(seed)) for seed in range(300)]
    held_out_rows = [(seed, generate_markov_text(seed)) for seed in range(300, 320)]
    settings = ModelSettings(table_bits=12, shard_tokens=8000)
    scores, repartitioned_scores = (
        train_language_model(docs, settings).score(documents(spark, held_out_rows))
        for docs in (
            documents(spark, train_rows),
            documents(spark, train_rows[::-1]).repartition(5),
        )
    )
    assert all(
        score > 0.5 * base_score
        for *_, base_score, score in collect_sorted_rows(scores)
    )
    assert_rows_equal(repartitioned_scores, collect_sorted_rows(scores), 1e-9)


def test_text_probabilities_sum_to_one(spark):
    rng = random.Random(0)
    train_rows = [
        (doc_id, " ".join(rng.choices("aaaabbc", k=rng.choice([0] * 12 + [1, 2]))))
        for doc_id in range(3000)
    ]
    texts = [""]
    for _ in range(6):
        texts = [
            "",
            *(f"{word} {text}" for word in ("a", "b", "c", "unseen") for text in texts),
        ]
    model = train_language_model(
        documents(spark, train_rows),
        ModelSettings(classes=2, table_bits=10, frequent_tokens=3),
    )
    total = sum(
        10 ** row[-1]
        for row in collect_sorted_rows(
            model.score(documents(spark, list(enumerate(texts))))
        )
    )
    assert total == pytest.approx(1, abs=1e-3)


def test_empty_tables(spark, no_documents):
    model = train_language_model(no_documents, SMALL_SETTINGS)
    assert collect_sorted_rows(model.score(no_documents)) == []
    assert_rows_equal(
        model.score(documents(spark, [(1, "two words")])), [(1, 3, 0, 0.0, 0.0)]
    )
