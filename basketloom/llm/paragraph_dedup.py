"""Remove exact and near-duplicate paragraphs using MinHash LSH banding (Broder, 1997).

Paragraphs that share a MinHash band are candidate pairs, which are verified by exact Jaccard similarity. Verified
pairs form connected components, and the earliest paragraph of each component is kept.
"""

import itertools
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from basketloom.llm.arrays import Lists, mix64
from basketloom.llm.cutting import remove_word_spans
from basketloom.llm.documents import ROW_KEY
from basketloom.llm.similar_sets import (
    Shingling,
    SignatureLists,
    cluster_units,
    exact_threshold,
)
from basketloom.llm.suffix_dedup import find_repeated_spans


@dataclass(frozen=True)
class MinHashBands:
    """LSH banding scheme with one signature for each of ``bands`` bands of ``rows`` MinHash values."""

    threshold: Fraction
    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, threshold: Fraction, recall: float, max_hashes: int = 48
    ) -> "MinHashBands":
        """Choose the longest bands (fewest false positives) that achieve ``recall`` for pairs at the threshold."""
        if not 0 < recall < 1:
            raise ValueError(f"The recall must be between 0 and 1, got {recall}")

        def with_min_bands(rows: int) -> "MinHashBands":
            miss_prob = 1 - float(threshold) ** rows
            return cls(
                threshold,
                math.ceil(math.log(1 - recall, miss_prob)) if miss_prob else 1,
                rows,
            )

        configs = map(with_min_bands, itertools.count(2))
        return [
            with_min_bands(1),
            *itertools.takewhile(
                lambda cfg: cfg.bands * cfg.rows <= max_hashes, configs
            ),
        ][-1]

    def recall_at(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def expected_signatures(self, num_sets: int, num_shingles: int) -> float:
        return num_sets * self.bands

    def sign(self, sets: Lists) -> SignatureLists:
        # Shingle hashes are already well mixed, so multiplying by an odd number acts as a random permutation.
        factors = (
            mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        shingles = sets.values.astype(np.uint32)
        minhashes = np.stack(
            [
                np.minimum.reduceat(shingles * factor, sets.offsets[:-1])
                for factor in factors
            ]
        )
        signatures = np.arange(self.bands, dtype=np.uint64)[:, None] << 32
        for row in minhashes.reshape(self.rows, self.bands, len(sets)):
            signatures = mix64(signatures + row)
        set_ids = np.arange(len(sets))
        return SignatureLists(
            Lists(signatures.T.ravel(), np.arange(len(sets) + 1) * self.bands),
            set_ids,
            0 * set_ids,
        )


def cluster_paragraphs(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.995,
) -> DataFrame:
    """Return one row per paragraph (a line with at least one word) with the ``first`` paragraph of its component.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs with higher
    probability. Pairs below the threshold are never linked. See ``cluster_units`` for the output columns.
    """
    bands = MinHashBands.tuned(exact_threshold(threshold), recall)
    return cluster_units(docs, Shingling(shingle_words, by_line=True), bands)


def remove_repeated_paragraphs(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.995,
    min_words: int = 32,
    pasted_words: int | None = 50,
) -> DataFrame:
    """Remove all but the first paragraph of each component from ``text``; see ``remove_word_spans`` for added columns.

    Only runs of duplicate paragraphs totalling at least ``min_words`` words are removed, which preserves headings and
    stock phrases. A document consisting only of duplicate paragraphs has them removed regardless of its length.

    Paragraph-level similarity misses a passage pasted into otherwise different paragraphs. Every word inside a
    previously seen window of ``pasted_words`` words is therefore also removed, regardless of line breaks, so a
    verbatim passage of at least that length is removed entirely. Pass None to disable this.

    Duplicates within a document are included. Null and empty texts are unchanged. Rows with the same id and text are
    treated as one document: they get the same result and do not count as duplicates of each other.
    """
    if min_words < 1 or (pasted_words is not None and pasted_words < min_words):
        raise ValueError("min_words must be at least 1, and at most pasted_words")

    paragraphs = cluster_paragraphs(docs, threshold, shingle_words, recall)
    duplicate_spans = paragraphs.where(
        col("first") != struct(*ROW_KEY, "start")
    ).select(*ROW_KEY, "start", "end")
    if pasted_words is not None:
        duplicate_spans = duplicate_spans.unionByName(
            find_repeated_spans(docs, pasted_words, lower=True)
        )
    return remove_word_spans(docs, duplicate_spans, min_words)
