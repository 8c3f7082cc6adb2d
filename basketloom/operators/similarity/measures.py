"""Set similarity measures and the overlap bounds derived from them.

The bounds are only used for pruning. They are lowered slightly so that floating-point error never drops a match that
lies exactly on the threshold: for example, ``0.28 * 25`` evaluates to slightly more than 7.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import ceil, col, expr, floor, greatest, least, lit, when

_ROUNDING_FACTOR = 1 - 1e-12

# Require one extra shared prefix token per ``_OVERLAP_PER_PREFIX_MATCH`` tokens of required overlap, up to a limit.
_OVERLAP_PER_PREFIX_MATCH = 32
_MAX_PREFIX_MATCHES = 5


def jaccard_similarity() -> Column:
    """Compute intersection size over union size from the ``overlap``, ``size1`` and ``size2`` columns."""
    return expr("overlap / (size1 + size2 - overlap)")


def jaccard_percent() -> Column:
    """Compute the Jaccard similarity as a percentage, rounded down using exact integer arithmetic."""
    return expr("(100L * overlap) div (size1 + size2 - overlap)")


@dataclass(frozen=True)
class Jaccard:
    """Matches sets whose Jaccard similarity (intersection over union) is at least ``threshold``."""

    threshold: float
    bounds_sizes = True

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(f"threshold must be in (0, 1], got {self.threshold}")

    def least_overlap(self, size: Column, side: int = 1) -> Column:
        """Return the minimum overlap that a set of this size needs to match any other set."""
        return size * (self.threshold * _ROUNDING_FACTOR)

    def needed_overlap(self, size1: Column, size2: Column) -> Column:
        """Return the minimum overlap that two sets of these sizes need to match. Non-decreasing in both sizes."""
        return (size1 + size2) * (
            self.threshold / (1 + self.threshold) * _ROUNDING_FACTOR
        )

    def accepts(self) -> Column:
        return jaccard_similarity() >= self.threshold


@dataclass(frozen=True)
class TieBreakingJaccard(Jaccard):
    """Like :class:`Jaccard`, but may prune a pair exactly on the threshold unless its overlap exceeds ``overlap``."""

    overlap: int

    def needed_overlap(self, size1: Column, size2: Column) -> Column:
        overlap_at_threshold = super().needed_overlap(size1, size2)
        return when(
            overlap_at_threshold > self.overlap, overlap_at_threshold
        ).otherwise(overlap_at_threshold / _ROUNDING_FACTOR**2)


@dataclass(frozen=True)
class Overlap:
    """Matches sets that share at least ``items`` items and at least the fraction ``of_first`` of the set on side 1."""

    items: int
    of_first: float = 0.0
    bounds_sizes = False

    def __post_init__(self) -> None:
        if self.items < 1 or not 0 <= self.of_first <= 1:
            raise ValueError(
                f"an overlap needs at least one item and a fraction in [0, 1], got {self}"
            )

    def least_overlap(self, size: Column, side: int = 1) -> Column:
        return (
            greatest(lit(self.items), size * (self.of_first * _ROUNDING_FACTOR))
            if side == 1
            else lit(self.items)
        )

    def needed_overlap(self, size1: Column, size2: Column) -> Column:
        return self.least_overlap(size1)

    def accepts(self) -> Column:
        return (col("overlap") >= self.items) & (
            col("overlap") / col("size1") >= self.of_first
        )


Measure = Jaccard | Overlap


@dataclass(frozen=True)
class ExtendedPrefixMeasure:
    """Relaxes a measure's bounds for unweighted sets so that long matching sets share several prefix tokens.

    If two sets share ``k`` tokens, each of the first ``w`` starts a suffix of at least ``k - w + 1`` tokens in both
    sets (Wang, Li and Feng, 2012). Unrelated long sets often share one rare token by chance, but rarely several.
    """

    measure: Measure

    @staticmethod
    def _witnesses(overlap: Column) -> Column:
        return least(
            floor(ceil(overlap) / _OVERLAP_PER_PREFIX_MATCH) + 1,
            lit(_MAX_PREFIX_MATCHES),
        )

    def _lowered(self, overlap: Column) -> Column:
        return ceil(overlap) - self._witnesses(overlap) + 1

    def least_overlap(self, size: Column, side: int = 1) -> Column:
        return self._lowered(self.measure.least_overlap(size, side))

    def needed_overlap(self, size1: Column, size2: Column) -> Column:
        return self._lowered(self.measure.needed_overlap(size1, size2))

    def witnesses(self, size1: Column, size2: Column) -> Column:
        """Return the minimum number of tokens that matching sets of these sizes share in their extended prefixes."""
        return self._witnesses(self.measure.needed_overlap(size1, size2))
