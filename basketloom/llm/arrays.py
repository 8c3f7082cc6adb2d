"""NumPy helpers for executor-side code: ragged arrays and 64-bit hashing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading zero."""
    totals = np.cumsum(sizes)
    return np.concatenate([np.zeros(1, totals.dtype), totals])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


@dataclass(frozen=True)
class Lists:
    """A ragged array stored as flat values and offsets. List ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "Lists":
        """Convert an Arrow list array, treating null lists as empty."""
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), sizes_to_offsets(sizes))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def with_values(self, values: np.ndarray) -> "Lists":
        return Lists(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Lists":
        """Filter each list to the values for which ``mask`` is true."""
        return Lists(self.values[mask], sizes_to_offsets(mask)[self.offsets])

    def take(self, indices: np.ndarray) -> "Lists":
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        return Lists(
            self.values[concat_ranges(self.offsets[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def sums(self) -> np.ndarray:
        """Return the sum of each list. Sums of hashes wrap around on overflow."""
        non_empty = self.sizes > 0
        sums = np.zeros(len(self), self.values.dtype)
        sums[non_empty] = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        return sums

    def distinct_hashes(self) -> tuple["Lists", np.ndarray]:
        """Return each list's distinct values in ascending order, and their counts. Values must be hashes."""
        # Sorting on one packed key (list index, then the hash's high bits) is many times faster than a two-key sort.
        list_indices = self.owners
        bits = len(self).bit_length()
        values = self.values[
            np.argsort(
                (list_indices.astype(np.uint64) << (64 - bits)) | (self.values >> bits)
            )
        ]
        is_first = run_start_mask(values) | run_start_mask(list_indices)
        return self.with_values(values).where(is_first), np.diff(
            np.flatnonzero(is_first), append=len(values)
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array. Hashes are reinterpreted as int64, since Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)
