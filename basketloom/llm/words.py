"""Vectorized tokenization and hashing of text batches, avoiding per-word Python loops in tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from basketloom.llm.arrays import (
    Lists,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
)

# Bytes that separate words.
WHITESPACE = b" \t\n\x0b\x0c\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_SLICE_BYTES = 1 << 19
_LONG_WORD_BYTES = 64
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Base of the rolling hash: an odd number close to 2^64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about 512 KiB of ``text`` to keep intermediate arrays small."""
    for batch in batches:
        byte_offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        boundaries = [
            *np.flatnonzero(run_start_mask(byte_offsets // _SLICE_BYTES)),
            batch.num_rows,
        ]
        yield from (
            batch.slice(start, end - start)
            for start, end in zip(boundaries, boundaries[1:])
        )


def hash_bytes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range in ``data``. Eight bytes of padding must follow the last range."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(
        (blocks[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _HASH_BASE
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (blocks[starts[pending] + offset] & _BYTE_MASKS[np.minimum(remaining, 8)])
        )
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, indexed consecutively. Text ``i`` has the words ``offsets[i]:offsets[i + 1]``."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, lower: bool = False, separators: bytes = WHITESPACE
    ) -> "Words":
        """Tokenize non-null texts. ``lower`` lowercases A-Z only."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        data = b"\n".join([b"", *encoded, b" " * 8])
        data = data.lower() if lower else data
        in_word = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        text_starts = (
            sizes_to_offsets(np.array([len(text) + 1 for text in encoded], np.int64))
            + 1
        )
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @cached_property
    def hashes(self) -> Lists:
        return Lists(
            hash_bytes(self.data, self.starts, self.ends - self.starts), self.offsets
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def line_offsets(self) -> np.ndarray:
        """Return word offsets like ``offsets``, but for each line that contains a word."""
        newlines = np.flatnonzero(np.frombuffer(self.data, np.uint8) == ord("\n"))
        return np.unique(np.searchsorted(self.starts, newlines))

    def code_points(
        self, text_indices: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets from the start of the given texts."""
        continuations = np.flatnonzero(np.frombuffer(self.data, np.uint8) >> 6 == 0b10)
        text_starts = self.text_starts[text_indices]
        return (
            byte_offsets
            - text_starts
            - (
                np.searchsorted(continuations, byte_offsets)
                - np.searchsorted(continuations, text_starts)
            )
        )

    @cached_property
    def _rolling(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.cumprod(np.full(len(self.starts), base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        return sizes_to_offsets(self.hashes.values * powers), inverse_powers

    def phrase_hashes(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return a position-independent hash of the n-gram of ``lengths`` words at each of ``start_indices``."""
        prefix_sums, inverse_powers = self._rolling
        return mix64(
            (prefix_sums[start_indices + lengths] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        )

    def shingle_sets(self, offsets: np.ndarray, width: int) -> Lists:
        """Hash the distinct ``width``-word shingles of each offset range. A shorter range gives one shorter shingle."""
        lengths = np.diff(offsets)
        widths = np.minimum(lengths, width)
        counts = np.where(lengths > 0, lengths - widths + 1, 0)
        hashes = self.phrase_hashes(
            concat_ranges(offsets[:-1], counts), np.repeat(widths, counts)
        )
        return Lists(hashes, sizes_to_offsets(counts)).distinct_hashes()[0]

    def minimisers(
        self, offsets: np.ndarray, window_size: int, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Select the ``width``-word n-gram with the lowest hash in each ``window_size``-word window of each offset range.

        Identical windows select the same n-gram, and adjacent windows usually do (Roberts et al., 2004). Returns the
        starting word index of each selected n-gram, and those of the first and last window that selected it.
        """
        window_starts = concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - window_size + 1, 0)
        )
        ngram_starts = np.arange(max(len(self.starts) - width + 1, 0))
        min_keys = (
            self.phrase_hashes(ngram_starts, width) << 32
        ) | ngram_starts.astype(np.uint64)
        covered = 1
        ngrams_per_window = window_size - width + 1
        while step := min(covered, ngrams_per_window - covered):
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            covered = covered + step
        minimiser_starts = (min_keys[window_starts] & 0xFFFFFFFF).astype(np.int64)
        is_run_start = run_start_mask(minimiser_starts)
        return (
            minimiser_starts[is_run_start],
            window_starts[is_run_start],
            window_starts[np.roll(is_run_start, -1)],
        )
