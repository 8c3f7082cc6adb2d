"""Exact substring deduplication (Lee et al., 2022) with a sparse suffix array (Grabowski and Raniszewski, 2015).

Each window of ``min_words`` words selects one position by content, its minimiser, so identical windows select the same
relative position. Only the suffixes at these positions are kept. A global sort makes suffixes with a common prefix
adjacent. Comparing adjacent suffixes extends each match to the right, and doing the same on the reversed prefixes
extends it to the left. A window is a duplicate if both extensions are long enough. Overlapping windows are merged into
passages.

A suffix stores only the words of the windows that selected it, so comparing a pair never requires fetching the text.
Its leading words, the *head*, are stored as one 64-bit hash, and the context words on either side as 32-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, struct

from basketloom.llm.arrays import Lists, mix64, run_start_mask
from basketloom.llm.cutting import remove_word_spans
from basketloom.llm.documents import ROW_KEY, ROW_KEY_SCHEMA, select_keyed_texts
from basketloom.llm.words import Words, slice_text_batches
from basketloom.operators.common.skew import lookup
from basketloom.sources.scratch import materialize

_HEAD_SCHEMA = f"{ROW_KEY_SCHEMA}, position bigint, head bigint"
_SUFFIX_SCHEMA = f"{_HEAD_SCHEMA}, right binary, left binary"
_MATCH_SCHEMA = f"{ROW_KEY_SCHEMA}, start bigint, end bigint, open_window bigint"


def _common_prefix_lengths(heads: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Return the number of leading context words each row shares with the previous row, or -1 if the heads differ."""
    matches_previous = (context == np.roll(context, 1, axis=0)) & (context != 0)
    return np.where(
        run_start_mask(heads),
        -1,
        np.logical_and.accumulate(matches_previous, axis=1).sum(axis=1),
    )


def _rank_by_keys(*keys: np.ndarray) -> np.ndarray:
    """Return the dense rank of each row, ordered by ``keys``."""
    order = np.lexsort(keys[::-1])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(
        np.any([run_start_mask(key[order]) for key in keys], axis=0)
    )
    return ranks


@dataclass(frozen=True)
class _SparseSuffixArray:
    min_words: int
    head_words: int
    lower: bool = False

    @property
    def reach(self) -> int:
        """The number of words in a window outside its head."""
        return self.min_words - self.head_words

    def _located(self, batch: pa.RecordBatch, words: Words, starts: np.ndarray) -> dict:
        text_indices = words.text_of(starts)
        return {name: batch[name].take(text_indices) for name in ROW_KEY} | {
            "position": starts - words.offsets[text_indices],
            "head": words.phrase_hashes(starts, self.head_words).view(np.int64),
        }

    def heads(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = Words.split(batch["text"], self.lower)
            starts, _, _ = words.minimisers(
                words.offsets, self.min_words, self.head_words
            )
            yield pa.record_batch(self._located(batch, words, starts))

    def suffixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the suffixes at each text's ``positions``. Both contexts run outwards from the head, zero-padded."""
        context_offsets = np.arange(self.reach)
        for batch in slice_text_batches(batches):
            words = Words.split(batch["text"], self.lower)
            positions = Lists.from_arrow(batch["positions"])
            minimisers = np.stack(
                words.minimisers(words.offsets, self.min_words, self.head_words)
            )
            minimisers = minimisers[
                :,
                np.searchsorted(
                    minimisers[0], positions.values + words.offsets[positions.owners]
                ),
            ]
            starts, first_window, last_window = minimisers[:, :, None]
            columns = self._located(batch, words, minimisers[0])
            for side, word_indices in (
                ("right", starts + self.head_words + context_offsets),
                ("left", starts - 1 - context_offsets),
            ):
                word_hashes = (
                    words.hashes.values.take(word_indices, mode="clip").astype(
                        np.uint32
                    )
                    | 1
                )
                word_hashes[
                    (word_indices < first_window)
                    | (word_indices >= last_window + self.min_words)
                ] = 0
                contexts = pa.Array.from_buffers(
                    pa.binary(4 * self.reach),
                    len(word_hashes),
                    [None, pa.py_buffer(word_hashes)],
                )
                columns[side] = contexts.cast(pa.binary())
            yield pa.record_batch(columns)

    def matches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the spans that duplicate an earlier span in the same batch of the suffix array.

        A run of equal suffixes may continue into the next batch, or across thousands of batches. For runs at a batch
        boundary, the first occurrence of each window is therefore also emitted, with its hash as ``open_window``, to
        be resolved across batches.
        """
        for batch in batches:
            heads, positions = batch["head"].to_numpy(), batch["position"].to_numpy()
            right, left = (
                np.frombuffer(b"".join(batch[side].to_pylist()), np.uint32).reshape(
                    -1, self.reach
                )
                for side in ("right", "left")
            )
            occurrence_ranks = _rank_by_keys(
                *(batch[name].to_numpy() for name in ROW_KEY), positions
            )
            is_duplicate, at_boundary = self._repeated_windows(
                heads, right, left, occurrence_ranks
            )

            def build_spans(
                rows: np.ndarray,
                max_left: np.ndarray,
                min_left: np.ndarray,
                hashes: pa.Array,
            ):
                return pa.record_batch(
                    {name: batch[name].take(rows) for name in ROW_KEY}
                    | {
                        "start": positions[rows] - max_left,
                        "end": positions[rows] - min_left + self.min_words,
                    }
                    | {"open_window": hashes}
                )

            rows = np.flatnonzero(is_duplicate.any(axis=1))
            max_left, min_left = self.reach - is_duplicate[rows, ::-1].argmax(
                axis=1
            ), is_duplicate[rows].argmax(axis=1)
            yield build_spans(rows, max_left, min_left, pa.nulls(len(rows), pa.int64()))

            rows, left_counts = np.nonzero(at_boundary & ~is_duplicate)
            hashes = mix64(heads[rows].view(np.uint64) + left_counts.astype(np.uint64))
            for offset in range(self.reach):
                hashes = mix64(
                    hashes
                    + np.where(
                        offset < left_counts,
                        left[rows, offset],
                        right[rows, offset - left_counts],
                    )
                )
            yield build_spans(
                rows, left_counts, left_counts, pa.array(hashes.view(np.int64))
            )

    def _repeated_windows(
        self,
        heads: np.ndarray,
        right: np.ndarray,
        left: np.ndarray,
        occurrence_ranks: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of duplicate windows and of windows in boundary runs, indexed by suffix and left word count."""
        left_order = np.lexsort((*left.T[::-1], heads))
        right_lcp = _common_prefix_lengths(heads, right)
        left_lcp = _common_prefix_lengths(heads[left_order], left[left_order])
        right_lengths = np.count_nonzero(right, axis=1)
        left_lengths = np.count_nonzero(left, axis=1)
        is_duplicate, at_boundary = np.zeros((2, len(heads), self.reach + 1), bool)
        for left_count in range(self.reach + 1):
            right_count = self.reach - left_count
            right_run = np.cumsum(right_lcp < right_count)
            left_run = np.empty(len(heads), np.int64)
            left_run[left_order] = np.cumsum(left_lcp < left_count)
            _, window_ids = np.unique(
                right_run * len(heads) + left_run, return_inverse=True
            )
            min_ranks = np.full(len(heads), len(heads))
            np.minimum.at(min_ranks, window_ids, occurrence_ranks)
            is_duplicate[:, left_count] = occurrence_ranks > min_ranks[window_ids]
            is_complete = (left_lengths >= left_count) & (right_lengths >= right_count)
            at_boundary[:, left_count] = is_complete & (
                (right_run == right_run[0]) | (right_run == right_run[-1])
            )
        return is_duplicate, at_boundary


def find_repeated_spans(
    docs: DataFrame, min_words: int = 50, lower: bool = False
) -> DataFrame:
    """Return spans (row key, ``start`` and ``end`` word offsets) that cover exactly the previously seen windows.

    ``lower`` makes matching case-insensitive for A-Z.
    """
    if min_words < 2:
        raise ValueError(f"A repeat needs at least two words, got {min_words}")
    index = _SparseSuffixArray(min_words, head_words=min_words * 2 // 3, lower=lower)
    texts = select_keyed_texts(docs)

    # Most heads are unique. Their suffixes cannot match anything, so filter them out before the sort.
    heads = materialize(texts.mapInArrow(index.heads, _HEAD_SCHEMA), "heads")
    shared_heads = materialize(
        heads.groupBy("head").agg(count("*").alias("uses")).where("uses > 1"),
        "shared-heads",
    )
    candidate_positions = lookup(heads, shared_heads, ["head"], uses="uses").groupBy(
        *ROW_KEY
    )
    candidate_positions = candidate_positions.agg(
        collect_set("position").alias("positions")
    )
    suffixes = materialize(
        texts.join(candidate_positions, ROW_KEY).mapInArrow(
            index.suffixes, _SUFFIX_SCHEMA
        ),
        "suffixes",
    )

    sort_cols = ["head", "right", "left", *ROW_KEY, "position"]
    suffix_array = suffixes.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    matches = materialize(
        suffix_array.mapInArrow(index.matches, _MATCH_SCHEMA), "matches"
    )

    span_key = struct(*ROW_KEY, "start")
    boundary_windows = matches.where("open_window IS NOT NULL")
    first_occurrences = boundary_windows.groupBy("open_window").agg(
        F.min(span_key).alias("first")
    )
    boundary_duplicates = (
        boundary_windows.join(first_occurrences, "open_window")
        .where(span_key > col("first"))
        .select(matches.columns)
    )
    return (
        matches.where("open_window IS NULL")
        .union(boundary_duplicates)
        .drop("open_window")
    )


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove from ``text`` every window of ``min_words`` words that occurred earlier in the same or another text.

    Matching is case-sensitive and ignores whitespace differences. See ``remove_word_spans`` for the added columns.
    Null, empty and shorter texts are unchanged. Rows with the same id and text are treated as one document: they get
    the same result and do not count as duplicates of each other.
    """
    return remove_word_spans(docs, find_repeated_spans(docs, min_words))
