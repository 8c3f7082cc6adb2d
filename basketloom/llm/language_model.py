"""Score texts with a hashed maximum-entropy language model (Goodman, 2001; Mikolov et al., 2011).

Tokens are binned by frequency into a square grid of *cells*. The model predicts the grid row (the class) and then the
cell within that class, so each token costs two small softmaxes. A cell's probability is divided among its tokens in
proportion to their exact corpus counts. Both softmaxes start from count-based priors and add the weights of n-gram and
skip-gram features, which are hashed into a single fixed-size table.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010). In each pass, every shard runs stochastic
gradient descent from the shared weights, and Spark averages their updates. Each document is in one shard of one pass.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    log10,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    zeroifnull,
)

from basketloom.llm.arrays import Lists, mix64
from basketloom.llm.documents import select_keyed_texts, sanitized_text
from basketloom.llm.frequent import collect_most_frequent
from basketloom.llm.words import Words, slice_text_batches
from basketloom.operators.common.skew import lookup
from basketloom.sources.scratch import dropping_shuffle_files, materialize

# Hash value of the end-of-text token.
_END_TOKEN = 0

_COUNT_BATCH_SIZE = 2_000_000
_BATCH_TOKENS = 1024
_MAX_LOGIT = 40
_CACHE_LINE_BYTES = 128

# Initial update count of each weight row, which dampens its early learning rate.
_PRIOR_COUNT = 200

# Updates are quantized to 16-bit multiples of this step, so their sums do not depend on arrival order.
_QUANTIZATION_STEP = 1 / 2048
_UPDATE_BLOCKS = 64
_AVERAGING_FAN_IN = 128
_UPDATE_SCHEMA = "block int, shard int, tokens bigint, update binary"

_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, gain double, "
    "rare array<struct<token:bigint,uses:bigint>>"
)


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters.

    ``features`` lists each feature's lookback distances; the defaults are the bigram, the trigram and two skip-grams.
    The ``frequent_tokens`` most frequent tokens are distinguished as context and distributed over the cells. All others
    share one context id and the last cell, where each still has its own count. ``smoothing`` is added to every count.
    """

    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    classes: int = 32
    table_bits: int = 17
    frequent_tokens: int = 1 << 17
    smoothing: float = 0.1
    learning_rate: float = 0.5
    passes: int = 3
    shard_tokens: int = 4_000_000

    def __post_init__(self):
        if (
            self.classes < 2
            or self.classes % 2
            or not self.features
            or self.smoothing <= 0
        ):
            raise ValueError(
                "A model needs an even number of classes, a feature and a positive smoothing"
            )


def _tokenize(texts: pa.Array) -> Lists:
    """Return the hashes of each text's ASCII-lowercased words, followed by the end-of-text token."""
    words = Words.split(texts, lower=True).hashes
    return Lists(
        np.insert(words.values, words.offsets[1:], _END_TOKEN),
        words.offsets + np.arange(len(words) + 1),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(chunks: list[np.ndarray]) -> pa.RecordBatch:
        tokens, counts = np.unique(np.concatenate(chunks), return_counts=True)
        return pa.record_batch({"token": tokens.view(np.int64), "count": counts})

    buffer = []
    for batch in slice_text_batches(batches):
        buffer.append(_tokenize(batch["text"]).values)
        if sum(map(len, buffer)) >= _COUNT_BATCH_SIZE:
            yield aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield aggregate_counts(buffer)


def _bin_tokens(frequent: pa.Table, total_mass: float, settings: ModelSettings) -> dict:
    """Return the frequent-token index, the cell and log10 probability per token id (rare tokens last), and priors."""
    frequent = frequent.sort_by([("count", "descending"), ("token", "ascending")])
    mass = frequent["count"].to_numpy() + settings.smoothing
    last_cell = settings.classes**2 - 1
    num_dedicated = min(len(mass), last_cell // 2)
    preceding_mass = np.cumsum(mass[num_dedicated:]) - mass[num_dedicated:]
    shared_cells = num_dedicated + (
        preceding_mass
        / max(mass[num_dedicated:].sum(), 1)
        * (last_cell - num_dedicated)
    ).astype(np.int64)
    cells = np.concatenate([np.arange(num_dedicated), shared_cells, [last_cell]])
    cell_mass = (
        np.bincount(cells, np.append(mass, total_mass - mass.sum())).reshape(
            settings.classes, -1
        )
        / total_mass
    )
    class_mass = cell_mass.sum(axis=1)
    priors = np.vstack(
        [cell_mass / np.maximum(class_mass, 1e-300)[:, None], class_mass]
    )
    return {
        "index": pd.Index(frequent["token"].to_numpy().view(np.uint64)),
        "cells": cells,
        "log10": np.log10(np.append(mass, settings.smoothing) / total_mass),
        "priors": priors.astype(np.float32),
    }


@dataclass(frozen=True)
class _SoftmaxBatch:
    """Sparse inputs to both softmaxes for a batch of tokens: prior indices, weight row indices and target outcomes."""

    priors: np.ndarray
    rows: np.ndarray
    outcomes: np.ndarray

    def odds(
        self, priors: np.ndarray, exp_logits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each softmax's unnormalized probabilities, their sum, and the flat index of its target outcome.

        ``exp_logits`` is overwritten in place.
        """
        odds = np.multiply(exp_logits, priors.take(self.priors, axis=0), out=exp_logits)
        width = odds.shape[1]
        return (
            odds,
            odds @ np.ones(width, np.float32),
            np.arange(0, odds.size, width) + self.outcomes,
        )


def _build_softmax_batches(
    token_ids: Lists, cells: np.ndarray, settings: ModelSettings
) -> Iterator[_SoftmaxBatch]:
    """Yield batches in which entry ``2 i`` predicts the class of token ``i`` and entry ``2 i + 1`` its cell."""
    positions = np.arange(len(token_ids.values)) - token_ids.offsets[token_ids.owners]
    symbols = (token_ids.values + 2).astype(np.uint64)
    contexts = []
    for feature_index, distances in enumerate(settings.features):
        context = np.full(len(positions), (feature_index + 1) << 48, np.uint64)
        for distance in distances:
            context = mix64(
                context + np.roll(symbols, distance) * (positions >= distance)
            )
        contexts.append((context >> (64 - settings.table_bits)).view(np.int64))
    classes, columns = np.divmod(cells[token_ids.values], settings.classes)
    prior_indices = np.stack(
        [np.full(len(positions), settings.classes), classes], axis=1
    ).ravel()
    rows = np.repeat(contexts, 2, axis=1)
    rows += prior_indices
    rows &= (1 << settings.table_bits) - 1
    outcomes = np.stack([classes, columns], axis=1).ravel()
    for start in range(0, len(prior_indices), 2 * _BATCH_TOKENS):
        batch_slice = slice(start, start + 2 * _BATCH_TOKENS)
        yield _SoftmaxBatch(
            prior_indices[batch_slice], rows[:, batch_slice], outcomes[batch_slice]
        )


def _allocate_aligned(num_rows: int, width: int, dtype: type) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned array, so that reading a row fetches as few lines as possible."""
    num_bytes = num_rows * width * np.dtype(dtype).itemsize
    buffer = np.empty(num_bytes + _CACHE_LINE_BYTES, np.uint8)
    start = -buffer.ctypes.data % _CACHE_LINE_BYTES
    return buffer[start : start + num_bytes].view(dtype).reshape(num_rows, width)


class _ShardTrainer:
    """Trains one shard's copy of the weights, taking one gradient descent step per batch."""

    def __init__(
        self, weights: np.ndarray, priors: np.ndarray, settings: ModelSettings
    ):
        max_lookups = 2 * _BATCH_TOKENS * len(settings.features)
        self._priors = priors
        self._rate = settings.learning_rate
        # The last row is a dummy target for writes that should be discarded.
        self._table = _allocate_aligned(len(weights) + 1, settings.classes, np.float32)
        self.weights = self._table[:-1]
        self.weights[:] = weights
        self._visits = np.full(len(weights), _PRIOR_COUNT)
        self._used = _allocate_aligned(max_lookups, settings.classes, np.float32)
        self._turns = np.arange(max_lookups, dtype=np.min_scalar_type(max_lookups))
        self._first_turns = np.empty(len(weights), self._turns.dtype)
        self._columns = np.tile(np.arange(settings.classes // 2), max_lookups)

    def learn(self, batch: _SoftmaxBatch) -> None:
        rows = batch.rows.ravel()
        width = self._table.shape[1]
        gathered = self._table.take(
            rows, axis=0, out=self._used[: len(rows)], mode="clip"
        )
        by_feature = gathered.reshape(len(batch.rows), -1)
        logits = by_feature[0].copy()
        for weights in by_feature[1:]:
            logits += weights
        exp_logits = np.exp(
            logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits
        )
        gradient, normalizer, target_indices = batch.odds(
            self._priors, exp_logits.reshape(-1, width)
        )
        gradient.ravel()[target_indices] -= normalizer
        np.add.at(self._visits, rows, 1)
        step_sizes = -self._rate / (
            np.sqrt(self._visits.take(batch.rows), dtype=np.float32) * normalizer
        )

        # Scatter-add is slow, so apply each row's first update to the gathered copy and write the whole row back.
        for weights, step_size in zip(by_feature, step_sizes):
            delta = step_size.repeat(width)
            weights += np.multiply(delta, gradient.ravel(), out=delta)
        duplicates = self._repeats(rows)
        write_rows = rows.copy()
        write_rows[duplicates] = len(self.weights)
        row_dtype = np.dtype((np.void, gathered.strides[0]))
        self._table.view(row_dtype).put(
            write_rows, gathered.view(row_dtype), mode="clip"
        )
        deltas = gradient.take(duplicates, axis=0, mode="wrap").ravel()
        deltas *= step_sizes.take(duplicates).repeat(width)
        self._scatter(rows[duplicates], deltas)

    def _repeats(self, rows: np.ndarray) -> np.ndarray:
        """Return the positions of duplicates in ``rows``, excluding each first occurrence."""
        positions = self._turns[: len(rows)]
        self._first_turns.put(rows[::-1], positions[::-1])
        return np.flatnonzero(self._first_turns.take(rows) != positions)

    def _scatter(self, rows: np.ndarray, deltas: np.ndarray) -> None:
        """Scatter-add into rows that may repeat. Viewing the weights as complex numbers halves the additions."""
        complex_view = self._table.view(np.complex64)
        flat_indices = np.repeat(rows * complex_view.shape[1], complex_view.shape[1])
        flat_indices += self._columns[: len(flat_indices)]
        np.add.at(complex_view.ravel(), flat_indices, deltas.view(np.complex64))


class _Scorer:
    """Scores with quantized weights, so logits are sums of small integers that index a lookup table of exponentials."""

    def __init__(self, weights: np.ndarray, priors: np.ndarray):
        fits_int16 = max(weights.max(), -weights.min()) < 2**15 * _QUANTIZATION_STEP
        self._steps = _allocate_aligned(
            *weights.shape, np.int16 if fits_int16 else np.int32
        )
        np.divide(weights, _QUANTIZATION_STEP, out=self._steps, casting="unsafe")
        self._priors = priors
        self._middle = round(_MAX_LOGIT / _QUANTIZATION_STEP)
        self._factors = np.exp(
            np.arange(-self._middle, self._middle + 1, dtype=np.float32)
            * _QUANTIZATION_STEP
        )

    def ratios(self, batch: _SoftmaxBatch) -> np.ndarray:
        """Return the ratio of each target outcome's predicted probability to its prior."""
        exp_indices = np.add(
            self._steps.take(batch.rows[0], axis=0), self._middle, dtype=np.int32
        )
        for rows in batch.rows[1:]:
            exp_indices += self._steps.take(rows, axis=0)
        odds, normalizer, target_indices = batch.odds(
            self._priors, self._factors.take(exp_indices, mode="clip")
        )
        return (
            odds.take(target_indices)
            / normalizer.astype(np.float64)
            / self._priors[batch.priors, batch.outcomes]
        )


def _compress_update(update: np.ndarray) -> bytes:
    """Compress an update, so that its size scales with the weights the shard changed rather than the whole table."""
    return zstandard.compress(update.tobytes(), 1)


def _decompress_update(update: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(update.as_py()), np.int16)


def _average_block(updates: pa.Table) -> pa.Table:
    token_counts = updates["tokens"].to_numpy()
    weighted_sum = sum(
        _decompress_update(update) * count
        for update, count in zip(updates["update"], token_counts)
    )
    mean = _compress_update(np.rint(weighted_sum / token_counts.sum()).astype(np.int16))
    first_row = updates.slice(0, 1)
    return pa.table(
        {
            "block": first_row["block"],
            "shard": first_row["shard"],
            "tokens": [token_counts.sum()],
            "update": [mean],
        }
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` is the materialized ``(token, count)`` table of all 64-bit training token hashes."""

    settings: ModelSettings
    counts: DataFrame
    train_tokens: int
    network: "_Network"

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_tokens, n_known, base_score, score)`` for every row.

        ``score`` is the model's log10 probability of the text, and ``base_score`` is that under the smoothed unigram
        counts alone. All out-of-vocabulary tokens are treated as one outcome; ``n_known`` counts the remaining tokens.
        A null or empty text consists of just the end-of-text token, and duplicate rows each get the same scores.
        """
        texts = docs.select(
            col("doc_id").cast("bigint"), sanitized_text().alias("text")
        )
        scored = texts.mapInArrow(self.network.score, _SCORE_SCHEMA)
        scored = materialize(
            scored.withColumn("row", monotonically_increasing_id()), "scored"
        )

        # Tasks scored rare tokens as out-of-vocabulary. Join with the counts table to correct their probabilities.
        correction = col("uses") * log10(1 + col("count") / self.settings.smoothing)
        rare_corrections = (
            lookup(scored.select("row", inline("rare")), self.counts, ["token"])
            .groupBy("row")
            .agg(
                F.sum("uses").alias("known"),
                F.sum(correction.cast("decimal(28,12)")).cast("double").alias("lift"),
            )
        )
        base_score = col("base_score") + zeroifnull("lift")
        return scored.join(rare_corrections, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + zeroifnull("known")).alias("n_known"),
            base_score.alias("base_score"),
            (base_score + col("gain")).alias("score"),
        )


@dataclass(frozen=True)
class _Network:
    """The model state that is broadcast to executors. Its size is bounded by the settings."""

    settings: ModelSettings
    bins: Broadcast
    weights: Broadcast

    def _numbered(self, tokens: Lists) -> Lists:
        """Map each token to its id in the frequent-token index, or -1 if it is absent."""
        return tokens.with_values(self.bins.value["index"].get_indexer(tokens.values))

    def descend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Train a copy of the weights on one shard and yield the quantized weight deltas."""
        bins, num_tokens = self.bins.value, 0
        trainer = _ShardTrainer(self.weights.value, bins["priors"], self.settings)
        for batch in slice_text_batches(batches):
            token_ids = self._numbered(_tokenize(batch["text"]))
            num_tokens += len(token_ids.values)
            for softmax_batch in _build_softmax_batches(
                token_ids, bins["cells"], self.settings
            ):
                trainer.learn(softmax_batch)
        if num_tokens:
            delta = trainer.weights - self.weights.value
            delta /= _QUANTIZATION_STEP
            update = (
                np.rint(delta, out=delta)
                .clip(-(2**15), 2**15 - 1, out=delta)
                .astype(np.int16)
            )
            yield pa.record_batch(
                {
                    "block": pa.array(range(_UPDATE_BLOCKS), pa.int32()),
                    "tokens": [num_tokens] * _UPDATE_BLOCKS,
                    "update": list(
                        map(_compress_update, np.array_split(update, _UPDATE_BLOCKS))
                    ),
                }
            )

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = self.bins.value
        scorer = _Scorer(self.weights.value, bins["priors"])
        for batch in slice_text_batches(batches):
            tokens = _tokenize(batch["text"])
            token_ids = self._numbered(tokens)
            ratios = list(
                map(
                    scorer.ratios,
                    _build_softmax_batches(token_ids, bins["cells"], self.settings),
                )
            )
            rare_tokens = tokens.where(token_ids.values < 0)
            distinct_rare, counts = rare_tokens.distinct_hashes()
            rare_structs = pa.StructArray.from_arrays(
                [distinct_rare.values.view(np.int64), counts], ["token", "uses"]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": tokens.sizes,
                    "n_known": tokens.sizes - rare_tokens.sizes,
                    "base_score": token_ids.with_values(
                        bins["log10"][token_ids.values]
                    ).sums(),
                    "gain": Lists(
                        np.log10(np.concatenate(ratios)), 2 * tokens.offsets
                    ).sums(),
                    "rare": pa.ListArray.from_arrays(
                        distinct_rare.offsets, rare_structs
                    ),
                }
            )


def _train_and_average_shards(
    network: _Network, texts: DataFrame, num_shards: int
) -> np.ndarray | float:
    """Train one replica per shard and average the updates by tree aggregation, which bounds each task's fan-in."""
    updates = (
        texts.repartition(num_shards, "row_hash")
        .sortWithinPartitions("row_hash")
        .select("text")
        .mapInArrow(network.descend, "block int, tokens bigint, update binary")
        .withColumn("shard", spark_partition_id())
    )
    while True:
        num_shards = math.ceil(num_shards / _AVERAGING_FAN_IN)
        updates = updates.withColumn("shard", col("shard") % num_shards)
        updates = updates.groupBy("block", "shard").applyInArrow(
            _average_block, _UPDATE_SCHEMA
        )
        if num_shards == 1:
            break
    with dropping_shuffle_files(texts.sparkSession):
        blocks = list(
            map(_decompress_update, updates.toArrow().sort_by("block")["update"])
        )
    return (
        np.concatenate(blocks).reshape(-1, network.settings.classes)
        * _QUANTIZATION_STEP
        if blocks
        else 0.0
    )


def train_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Train a model on every token of every row. With empty input, the model assigns probability 1 to every text.

    Shard assignment and order within shards come from a row hash, so the result is independent of input partitioning.
    """
    sc = docs.sparkSession.sparkContext
    texts = select_keyed_texts(docs)
    counts = texts.select("text").mapInArrow(
        _count_tokens, "token bigint, count bigint"
    )
    counts = materialize(
        counts.groupBy("token").agg(F.sum("count").alias("count")), "token-counts"
    )
    total_tokens, vocab_size = counts.agg(
        zeroifnull(F.sum("count")), F.count("*")
    ).first()
    frequent = collect_most_frequent(counts, settings.frequent_tokens)
    bins = _bin_tokens(
        frequent, total_tokens + settings.smoothing * (vocab_size + 1), settings
    )

    weights = np.zeros((1 << settings.table_bits, settings.classes), np.float32)
    network = _Network(settings, sc.broadcast(bins), sc.broadcast(weights))
    num_shards = max(
        1, math.ceil(total_tokens / settings.passes / settings.shard_tokens)
    )
    for pass_index in range(settings.passes):
        weights += _train_and_average_shards(
            network,
            texts.where(pmod("row_hash", settings.passes) == pass_index),
            num_shards,
        )
        network.weights.destroy()
        network = replace(network, weights=sc.broadcast(weights))
    return LanguageModel(settings, counts, total_tokens, network)
