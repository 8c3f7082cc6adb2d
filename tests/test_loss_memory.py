"""Tests for memory usage and numerical stability of the token loss with a large vocabulary."""

import tracemalloc

import numpy as np
import pytest

from basketloom.operators.training.generation import _compute_token_nll


@pytest.mark.parametrize("offset", [0, -500, -95, 85, 500])
def test_token_nll_is_numerically_stable_without_copying_logits(offset):
    rng = np.random.default_rng(0)
    logits = rng.normal(offset, 3, (1, 64, 32_000)).astype(np.float32)
    token_ids = rng.integers(32_000, size=65)
    tracemalloc.start()
    try:
        actual = _compute_token_nll(
            lambda *inputs: (logits, None), token_ids, np.zeros((1, 3, 2, 2))
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    logits_f64 = logits[0].astype(float)
    assert actual == pytest.approx(
        np.logaddexp.reduce(logits_f64, axis=1)
        - logits_f64[np.arange(64), token_ids[1:]],
        abs=1e-5,
    )
    assert peak_bytes < logits.nbytes / 10
