"""Check that training and scoring avoid expensive operations while exactly matching the reference formulas."""

from types import SimpleNamespace
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from basketloom.llm import language_model as lm
from basketloom.llm.arrays import Lists
from tests.llm.corpora import random_words

# Synthetic data: random words, an empty text, and one repeated word that keeps hitting the same weights.
TEXTS = [
    *(" ".join(random_words(seed, 900, vocabulary=3000)) for seed in range(4)),
    "",
    "again " * 200,
]
BATCH = pa.record_batch({"doc_id": range(len(TEXTS)), "text": TEXTS})
SETTINGS = [
    lm.ModelSettings(),
    lm.ModelSettings(features=((1, 2),), classes=6, table_bits=6),
]


def make_network(settings: lm.ModelSettings, largest_weight: int = 1) -> lm._Network:
    counts = pa.Table.from_batches(lm._count_tokens([BATCH]))
    bins = lm._bin_tokens(
        counts,
        counts["count"].to_numpy().sum() + settings.smoothing * (len(counts) + 1),
        settings,
    )
    shape = (1 << settings.table_bits, settings.classes)
    max_quantized = round(largest_weight / lm._QUANTIZATION_STEP)
    weights = (
        np.random.default_rng(0)
        .integers(-max_quantized, max_quantized + 1, shape)
        .astype(np.float32)
        * lm._QUANTIZATION_STEP
    )
    return lm._Network(
        settings, SimpleNamespace(value=bins), SimpleNamespace(value=weights)
    )


def reference_probabilities(network: lm._Network, weights: np.ndarray):
    bins = network.bins.value
    for batch in lm._build_softmax_batches(
        network._numbered(lm._tokenize(BATCH["text"])), bins["cells"], network.settings
    ):
        odds = (
            np.exp(sum(weights[batch.rows]).clip(-lm._MAX_LOGIT, lm._MAX_LOGIT))
            * bins["priors"][batch.priors]
        )
        yield batch, odds, odds @ np.ones(odds.shape[1], np.float32), (
            np.arange(len(odds)),
            batch.outcomes,
        )


@pytest.mark.parametrize("settings", SETTINGS)
def test_shard_update_matches_reference_gradient_descent(settings):
    network = make_network(settings)
    weights = network.weights.value.copy()
    update_counts = np.full(len(weights), lm._PRIOR_COUNT, np.float32)
    for batch, gradient, normalizer, target_index in reference_probabilities(
        network, weights
    ):
        gradient[target_index] -= normalizer
        np.add.at(update_counts, batch.rows, 1)
        step_sizes = -settings.learning_rate / (
            np.sqrt(update_counts[batch.rows]) * normalizer
        )
        np.add.at(weights, batch.rows, gradient * step_sizes[..., None])
    (result,) = network.descend([BATCH])
    expected = np.rint(
        (weights - network.weights.value) / lm._QUANTIZATION_STEP
    ).ravel()
    assert expected.any() and np.array_equal(
        np.concatenate(list(map(lm._decompress_update, result["update"]))), expected
    )


@pytest.mark.parametrize("largest_weight", [1, 15, 16, 48])
@pytest.mark.parametrize("settings", SETTINGS)
def test_scores_match_reference_softmax(settings, largest_weight):
    network = make_network(settings, largest_weight)
    ratios = [
        odds[target_index]
        / normalizer.astype(np.float64)
        / network.bins.value["priors"][batch.priors, batch.outcomes]
        for batch, odds, normalizer, target_index in reference_probabilities(
            network, network.weights.value
        )
    ]
    (scored,) = network.score([BATCH])
    expected = Lists(
        np.log10(np.concatenate(ratios)), 2 * lm._tokenize(BATCH["text"]).offsets
    ).sums()
    assert np.array_equal(scored["gain"].to_numpy(), expected)


def test_most_weight_updates_avoid_scatter_add():
    network = make_network(settings := lm.ModelSettings())
    with mock.patch.object(np, "add", wraps=np.add) as add_spy:
        (result,) = network.descend([BATCH])
    scatter_add_count = (
        sum(np.asarray(call.args[2]).nbytes for call in add_spy.at.call_args_list)
        / np.float32().itemsize
    )
    assert scatter_add_count < 0.5 * (
        2 * result["tokens"][0].as_py() * len(settings.features) * settings.classes
    )


def test_scoring_exp_count_is_independent_of_input_size():
    network = make_network(lm.ModelSettings())

    def count_exp_evaluations(num_batches: int) -> int:
        with mock.patch.object(np, "exp", wraps=np.exp) as exp_spy:
            list(network.score([BATCH] * num_batches))
        return sum(call.args[0].size for call in exp_spy.call_args_list)

    assert count_exp_evaluations(3) == count_exp_evaluations(1)
