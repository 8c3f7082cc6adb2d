"""Tests for a task's peak memory usage when encoding or decoding one large batch of texts."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketloom.functions import tokens


@pytest.fixture
def in_this_process(monkeypatch, vocabulary):
    """Provide a helper that runs a UDF in-process on one batch and returns its result and peak Python memory in MB."""
    monkeypatch.setattr(F, "arrow_udf", lambda result_type: lambda func: func)

    def run_udf(func, batch: pa.Array) -> tuple[list, float]:
        output_batches = func(iter([batch]), vocabulary)
        tracemalloc.start()
        try:
            result = pa.concat_arrays(list(output_batches))
            peak_bytes = tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
        return result.to_pylist(), peak_bytes / 1e6

    return run_udf


def test_encoding_does_not_materialize_entire_batch(in_this_process):
    token_ids, peak_mb = in_this_process(
        tokens.encode_text, pa.array([" ".join(["Hi"] * 1000), None, ""] * 1500)
    )
    assert token_ids == [[1] + [15359] * 1000, [1], [1]] * 1500
    assert peak_mb < 4


def test_decoding_does_not_materialize_entire_batch(in_this_process):
    texts, peak_mb = in_this_process(
        tokens.decode_ids, pa.array([[15359] * 128, []] * 8000)
    )
    assert texts == [" ".join(["Hi"] * 128), ""] * 8000
    assert peak_mb < 20
