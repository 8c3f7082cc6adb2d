"""Tests for the trained models, evaluated on held-out data."""

import hashlib
import itertools
import os
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from basketloom.operators.baskets.completion import AssociationRules
from basketloom.operators.baskets.segments import segment_baskets
from basketloom.operators.similarity.judgements import repeat_classifier
from basketloom.operators.similarity.scoring import jaccard_scores
from basketloom.plans import families, items, judged_pairs
from basketloom.plans.purchase_log import load_valid_lines
from tests import brute_force
from tests.comparing import assert_rows_equal, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def compute_holdout_errors(spark, data_dir: str) -> tuple[float, float]:
    """Check which reviews are scored, then return the summed squared errors of the classifier and Jaccard baseline."""
    labels = {
        row["review_id"]: row["is_repeat"]
        for row in brute_force.read_table_rows(data_dir, "pair_reviews")
    }
    scores = {
        row[0]: row[-1]
        for row in run_sql(judged_pairs.JACCARD_SCORES_SQL, data_dir)[1]
        if row[-1] is not None
    }
    predictions = collect_sorted_rows(judged_pairs.repeat_classifier(spark, data_dir))
    assert [key for key, _ in predictions] == sorted(
        key for key in scores if key % 5 == 0 or labels[key] not in (0, 1)
    )
    assert all(0 <= probability <= 1 for _, probability in predictions)
    holdout = [
        (labels[key], probability, scores[key])
        for key, probability in predictions
        if labels[key] in (0, 1)
    ]
    return sum((label - probability) ** 2 for label, probability, _ in holdout), sum(
        (label - baseline) ** 2 for label, _, baseline in holdout
    )


def test_repeat_classifier_beats_jaccard_baseline(spark, medium_tables):
    classifier_error, baseline_error = compute_holdout_errors(spark, medium_tables)
    assert classifier_error < baseline_error


def test_repeat_classifier_scores_expected_pairs_on_edge_cases(spark, awkward_tables):
    compute_holdout_errors(spark, awkward_tables)


def test_repeat_classifier_does_not_leak_holdout_labels(spark, small_tables):
    scored_df = jaccard_scores(
        judged_pairs.judged_pairs(spark, small_tables),
        load_valid_lines(spark, small_tables),
    )
    is_train = col("review_id") % 5 != 0
    flipped_df = scored_df.withColumn(
        "is_repeat", when(is_train, col("is_repeat")).otherwise(1 - col("is_repeat"))
    )
    predictions_df, flipped_predictions_df = (
        repeat_classifier(df, is_train).select("review_id", "probability")
        for df in (scored_df, flipped_df)
    )
    assert_rows_equal(predictions_df, collect_sorted_rows(flipped_predictions_df), 1e-6)


def completion_hit_rates(spark, data_dir: str) -> tuple[float, float]:
    """Validate the output rows, then return the hidden-item hit rates of the model and a popularity baseline."""
    baskets = brute_force.baskets(data_dir)
    train_counts = Counter(
        item for (year, _), basket in baskets.items() if year < 2023 for item in basket
    )
    popular_items = sorted(train_counts, key=lambda item: (-train_counts[item], item))
    rows = collect_sorted_rows(items.complete_baskets(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        key for key, basket in baskets.items() if key[0] >= 2023 and len(basket) >= 3
    )
    hits = baseline_hits = 0
    for year, record_id, hidden, suggestions in rows:
        basket = baskets[year, record_id]
        known_items = basket - {hidden}
        assert hidden == min(
            basket, key=lambda item: hashlib.md5(item.encode()).hexdigest()
        )
        assert len(set(suggestions)) == len(suggestions) <= 10
        assert set(suggestions) <= train_counts.keys() and known_items.isdisjoint(
            suggestions
        )
        hits += hidden in suggestions
        baseline_hits += (
            hidden
            in [
                item
                for item in popular_items[: 10 + len(known_items)]
                if item not in known_items
            ][:10]
        )
    return hits / len(rows), baseline_hits / len(rows)


def test_basket_completion_beats_popularity_baseline(spark, medium_tables):
    model_hit_rate, baseline_hit_rate = completion_hit_rates(spark, medium_tables)
    assert model_hit_rate >= baseline_hit_rate + 0.15


@pytest.mark.usefixtures("as_if_large")
def test_basket_completion_on_edge_cases(spark, awkward_tables):
    model_hit_rate, baseline_hit_rate = completion_hit_rates(spark, awkward_tables)
    assert model_hit_rate > baseline_hit_rate


def test_association_rules_count_all_item_pairs_regardless_of_basket_size(spark):
    rng = random.Random(0)
    baskets = [
        rng.sample([f"item {n}" for n in range(120)], size)
        for size in [2, 5, 25, 40, 70, 110] * 4
    ]
    rows = [(2020, basket_id, basket) for basket_id, basket in enumerate(baskets)]
    model = AssociationRules.learn(
        spark.createDataFrame(rows, "year int, id long, basket array<string>"), 2, 0.5
    )
    freq = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.permutations(basket, 2)
    )
    confidences = {
        pair: count * 10**6 // (freq[pair[0]] + 2)
        for pair, count in pair_counts.items()
    }
    item_names = {key: item for key, item, _ in collect_sorted_rows(model.items)}
    actual = {
        (item_names[antecedent], item_names[consequent]): confidence
        for antecedent, consequents in collect_sorted_rows(model.rules)
        for consequent, confidence in consequents
    }
    assert actual == {
        pair: confidence
        for pair, confidence in confidences.items()
        if confidence >= 500_000
    }


def test_segments_use_all_words_when_vocabulary_exceeds_feature_width(spark):
    def make_basket(basket_id: int) -> list[str]:
        return [f"everywhere{i}" for i in range(70)] + [
            ["garden", "office"][basket_id % 2]
        ]

    rows = [(2020, basket_id, 71, make_basket(basket_id)) for basket_id in range(40)]
    baskets_df = spark.createDataFrame(
        rows, "year int, id bigint, size int, basket array<string>"
    )
    actual = {
        (row[1] % 2, row[3][0])
        for row in collect_sorted_rows(
            segment_baskets(baskets_df, segments=2, width=64)
        )
    }
    assert actual == {(0, "garden"), (1, "office")}


def test_segments_recover_ground_truth_departments(spark):
    rng = random.Random(0)
    departments = [
        "garden seed pot spade hose",
        "kitchen pan whisk bowl knife",
        "office pen ink clip stamp",
    ]

    def make_basket(department: str) -> list[str]:
        return [
            "carrier bag",
            *(" ".join(rng.sample(department.split(), 2)) for _ in range(3)),
        ]

    rows = [
        (2020, basket_id, 4, make_basket(departments[basket_id % 3]))
        for basket_id in range(300)
    ]
    baskets_df = spark.createDataFrame(
        rows, "year int, id bigint, size int, basket array<string>"
    )
    actual = {
        (basket_id % 3, segment, keywords)
        for _, basket_id, segment, keywords in collect_sorted_rows(
            segment_baskets(baskets_df, 3)
        )
    }
    assert len(actual) == len({segment for _, segment, _ in actual}) == 3
    assert all(
        set(keywords) == set(departments[department].split())
        for department, _, keywords in actual
    )


def test_every_basket_is_assigned_a_segment(spark, awkward_tables):
    rows = collect_sorted_rows(families.basket_segments(spark, awkward_tables))
    assert [row[:2] for row in rows] == sorted(brute_force.baskets(awkward_tables))
    assert 1 < len({row[2] for row in rows}) <= 8
