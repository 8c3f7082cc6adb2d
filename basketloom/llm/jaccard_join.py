"""Exact Jaccard self-join of documents on word shingles, using PartEnum (Arasu, Ganti and Kaushik, 2006).

Within a band of set sizes, a Jaccard threshold bounds the Hamming distance between two similar sets. The shingle space
is hash-partitioned into enough *parts* that some part must contain few of the differences, and each part is further
partitioned into *cells*. A signature hashes a set's shingles in one subset of a part's cells, for every subset of a
fixed size. If two sets differ little within a part, some subset excludes all differences and they share its signature.

Slightly more parts are used than this pigeonhole argument requires. Similar sets then share a known minimum number of
signatures, so each set can drop one fewer than that number. It drops its most frequent signatures, so that boilerplate
generates no candidate pairs.
"""

import itertools
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, struct

from basketloom.llm.arrays import Lists, mix64, sizes_to_offsets, concat_ranges
from basketloom.llm.documents import MAX_ID, ROW_KEY, deduplicate_rows
from basketloom.llm.similar_sets import (
    Shingling,
    SignatureLists,
    cluster_units,
    exact_threshold,
)
from basketloom.sources.scratch import materialize

# Maximum set size in each size band. Two sets are compared in the band of the larger one.
_BAND_UPPER_BOUNDS = np.ceil(4 * 1.5 ** np.arange(52)).astype(np.int64)

# Ratio of the number of parts created to the minimum required.
_SURPLUS_FACTOR = 1.25


@dataclass(frozen=True)
class PartEnum:
    """PartEnum signature scheme. Each part has ``cells`` cells, and each signature excludes ``omitted`` of them."""

    threshold: Fraction
    cells: int = 3
    omitted: int = 1

    def expected_signatures(self, num_sets: int, num_shingles: int) -> float:
        num_bands = 1 + math.log(1 / self.threshold, 1.5)
        differences = (
            2
            * num_shingles
            * (1 - self.threshold)
            / (1 + self.threshold)
            / self.threshold
            + 2 * num_sets
        )
        return (
            num_bands
            * _SURPLUS_FACTOR
            * differences
            / (self.omitted + 1)
            * math.comb(self.cells, self.omitted)
        )

    def _most_differences(self, size1: np.ndarray, size2: np.ndarray) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        return (size1 + size2) * (denominator - numerator) // (denominator + numerator)

    def sign(self, sets: Lists) -> SignatureLists:
        """Return one signature list per size band, from each set's own band to that of its largest possible match."""
        max_match_size = (
            sets.sizes * self.threshold.denominator // self.threshold.numerator
        )
        first_band = np.searchsorted(_BAND_UPPER_BOUNDS, sets.sizes)
        num_bands = np.searchsorted(_BAND_UPPER_BOUNDS, max_match_size) - first_band + 1
        set_indices = np.repeat(np.arange(len(sets)), num_bands)
        upper_bounds = _BAND_UPPER_BOUNDS[concat_ranges(first_band, num_bands)]
        num_parts = np.ceil(
            _SURPLUS_FACTOR
            * (self._most_differences(upper_bounds, upper_bounds) + 1)
            / (self.omitted + 1)
        ).astype(np.int64)
        cell_sums = self._cell_contents(sets.take(set_indices), num_parts)

        subsets = list(
            itertools.combinations(range(self.cells), self.cells - self.omitted)
        )
        subset_sums = np.stack(
            [sum(cell_sums[cell] for cell in subset) for subset in subsets], axis=1
        ).ravel()
        salts = concat_ranges(upper_bounds << 32, num_parts * len(subsets)).view(
            np.uint64
        )
        signatures = Lists(
            mix64(subset_sums + salts), sizes_to_offsets(num_parts * len(subsets))
        )

        # Empty signatures would make all small sets collide. Each non-empty cell of a part, up to omitted + 1,
        # guarantees one shared non-empty signature, and each difference removes at most one. A set keeps its empty
        # signatures only if this lower bound is less than one.
        guaranteed = Lists(
            np.minimum((cell_sums != 0).sum(axis=0), self.omitted + 1),
            sizes_to_offsets(num_parts),
        ).sums()
        min_shared = guaranteed - self._most_differences(
            sets.sizes[set_indices],
            np.minimum(upper_bounds, max_match_size[set_indices]),
        )
        keep_mask = (subset_sums != 0) | np.repeat(min_shared < 1, signatures.sizes)
        return SignatureLists(
            signatures.where(keep_mask), set_indices, np.maximum(min_shared - 1, 0)
        )

    def _cell_contents(self, sets: Lists, num_parts: np.ndarray) -> np.ndarray:
        """Sum the shingle hashes in each cell, returning one row per cell and one column per part of each set."""
        part = (sets.values >> 32).view(np.int64) * np.repeat(
            num_parts, sets.sizes
        ) >> 32
        cell = (sets.values & 0xFFFFFFFF).view(np.int64) * self.cells >> 32
        offsets = sizes_to_offsets(num_parts)
        cell_sums = np.zeros(self.cells * offsets[-1], np.uint64)
        np.add.at(
            cell_sums,
            cell * offsets[-1] + np.repeat(offsets[:-1], sets.sizes) + part,
            sets.values,
        )
        return cell_sums.reshape(self.cells, -1)


def _cluster_documents(
    docs: DataFrame, threshold: float, shingle_words: int, count_links: bool
) -> DataFrame:
    return cluster_units(
        docs,
        Shingling(shingle_words),
        PartEnum(exact_threshold(threshold)),
        count_links,
    )


def jaccard_join(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for every row.

    Each document is represented by its distinct shingles of ``shingle_words`` ASCII-lowercased words, or by a single
    shingle of all its words if it is shorter. Two rows are linked if their Jaccard similarity is at least
    ``threshold``, so duplicate rows are linked, while a text without words has no links. ``component_id`` is the
    smallest id in the row's connected component, including its own, or null if all of those ids are null. ``n_links``
    is the number of rows directly linked to the row.
    """
    component_id = coalesce(nullif("first.id_order", lit(MAX_ID)), "doc_id")
    return _cluster_documents(docs, threshold, shingle_words, count_links=True).select(
        "doc_id", "n_shingles", component_id.alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the first row of each ``jaccard_join`` component, unchanged, and deduplicate rows by id and text."""
    duplicates = _cluster_documents(
        docs, threshold, shingle_words, count_links=False
    ).where(col("first") != struct(*ROW_KEY, "start"))
    duplicate_keys = materialize(duplicates.select(*ROW_KEY).distinct(), "dropped")
    return (
        deduplicate_rows(docs)
        .join(duplicate_keys, ROW_KEY, "left_anti")
        .select("row.*")
    )
