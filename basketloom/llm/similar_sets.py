"""Cluster similar shingle sets of whole texts or lines, using any signature scheme.

Identical sets are deduplicated first. Signatures are shuffled without their sets, and only the sets that share enough
signatures are rebuilt from their texts and verified. Shingles are compared as 64-bit hashes, and sets are identified
by a 128-bit key.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from basketloom.llm.arrays import Lists, mix64, sizes_to_offsets
from basketloom.llm.collisions import (
    PACK_SCHEMA,
    compute_buckets,
    pack_signatures,
    find_shared_buckets,
    estimate_slot_count,
)
from basketloom.llm.documents import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    select_keyed_texts,
    row_key,
    sanitized_text,
)
from basketloom.llm.linking import link_sets
from basketloom.llm.words import Words, slice_text_batches
from basketloom.operators.common.skew import lookup
from basketloom.sources.scratch import materialize

_SET_KEY = ["set_hash", "set_check"]
_SET_KEY_SCHEMA = "set_hash bigint, set_check bigint"
_UNIT_SCHEMA = f"doc_id bigint, {ROW_KEY_SCHEMA}, {_SET_KEY_SCHEMA}, start bigint, end bigint, n_shingles bigint"
_CANDIDATE_SCHEMA = f"{_SET_KEY_SCHEMA}, copies bigint, centrality bigint, shingles array<bigint>, signatures array<bigint>"


def exact_threshold(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, got {threshold}"
        )
    return Fraction(threshold).limit_denominator(10**6)


@dataclass(frozen=True)
class SignatureLists:
    """Signature lists, where list ``i`` belongs to set ``sets[i]``. ``sets`` is ascending and may repeat a set.

    Similar sets still share a signature after the ``spare`` most frequent signatures are dropped from each list.
    """

    lists: Lists
    sets: np.ndarray
    spare: np.ndarray


class SignatureScheme(Protocol):
    threshold: Fraction

    def sign(self, sets: Lists) -> SignatureLists:
        """Compute the signatures of non-empty sets."""

    def expected_signatures(self, num_sets: int, num_shingles: int) -> float:
        """Estimate the number of signatures from the number of sets and their total shingle count."""


@dataclass(frozen=True)
class Shingling:
    """Shingle each *unit* (a whole text, or a line with a word) into ``width``-word n-grams, lowercasing A-Z."""

    width: int = 5
    by_line: bool = False

    def __post_init__(self):
        if self.width < 1:
            raise ValueError(f"A shingle needs at least one word, got {self.width}")

    def units(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        """Return the tokenized words, the word offsets of the units, and the text index of each unit."""
        words = Words.split(texts, lower=True)
        if not self.by_line:
            return words, words.offsets, np.arange(len(texts))
        offsets = words.line_offsets()
        return words, offsets, words.text_of(offsets[:-1])


def _compute_set_key(sets: Lists) -> dict[str, np.ndarray]:
    return dict(
        zip(
            _SET_KEY,
            (
                lists.sums().view(np.int64)
                for lists in (sets, sets.with_values(mix64(sets.values)))
            ),
        )
    )


def _describe_units(
    shingling: Shingling, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words, offsets, text_indices = shingling.units(batch["text"])
        sets = words.shingle_sets(offsets, shingling.width)
        yield pa.record_batch(
            {name: batch[name].take(text_indices) for name in ("doc_id", *ROW_KEY)}
            | _compute_set_key(sets)
            | {
                "start": offsets[:-1] - words.offsets[text_indices],
                "end": offsets[1:] - words.offsets[text_indices],
            }
            | {"n_shingles": sets.sizes}
        )


def _compute_unit_signatures(
    shingling: Shingling,
    scheme: SignatureScheme,
    slots: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def build_postings(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words, offsets, _ = shingling.units(batch["text"])
        sets = words.shingle_sets(offsets, shingling.width)
        set_hashes, unique_indices = np.unique(
            sets.sums().view(np.int64), return_index=True
        )
        non_empty = sets.sizes[unique_indices] > 0
        signature_lists = scheme.sign(sets.take(unique_indices[non_empty]))
        return signature_lists.lists.values, np.repeat(
            set_hashes[non_empty][signature_lists.sets], signature_lists.lists.sizes
        )

    return pack_signatures(map(build_postings, slice_text_batches(batches)), slots)


def _prune_signatures(
    signature_lists: SignatureLists, bucket_sizes: np.ndarray, num_sets: int
) -> Lists:
    """Return each set's signatures, dropping the ``spare`` most frequent ones and those no other set shares."""
    lists = signature_lists.lists
    list_indices = signature_lists.lists.owners
    order = np.lexsort((lists.values, -bucket_sizes, list_indices))
    keep_mask = (
        np.arange(len(order)) - lists.offsets[list_indices]
        >= signature_lists.spare[list_indices]
    ) & (bucket_sizes[order] > 1)
    return Lists(
        lists.values[order][keep_mask],
        sizes_to_offsets(
            np.bincount(
                signature_lists.sets[list_indices][keep_mask], minlength=num_sets
            )
        ),
    )


def _build_candidates(
    shingling: Shingling,
    scheme: SignatureScheme,
    slots: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words, offsets, _ = shingling.units(batch["text"])
        candidate_units = batch["wanted"].flatten()
        starts = (
            np.repeat(words.offsets[:-1], batch["wanted"].value_lengths())
            + candidate_units.field("start").to_numpy()
        )
        sets = words.shingle_sets(offsets, shingling.width).take(
            np.searchsorted(offsets, starts, "right") - 1
        )
        signature_lists = scheme.sign(sets)

        shared_buckets = candidate_units.field("buckets").flatten()
        unique_buckets, first_indices = np.unique(
            shared_buckets.field("bucket").to_numpy(), return_index=True
        )
        buckets = compute_buckets(signature_lists.lists.values, slots)
        bucket_indices = np.searchsorted(unique_buckets, buckets) % len(unique_buckets)
        is_shared = unique_buckets[bucket_indices] == buckets
        bucket_sizes = shared_buckets.field("members").to_numpy()[first_indices][
            bucket_indices[is_shared]
        ]
        signature_lists = SignatureLists(
            signature_lists.lists.where(is_shared),
            signature_lists.sets,
            signature_lists.spare,
        )
        signatures = _prune_signatures(signature_lists, bucket_sizes, len(sets))
        centrality = np.bincount(
            signature_lists.sets[signature_lists.lists.owners], bucket_sizes, len(sets)
        ).astype(np.int64)
        yield pa.record_batch(
            _compute_set_key(sets)
            | {"copies": candidate_units.field("copies"), "centrality": centrality}
            | {"shingles": sets.to_arrow(), "signatures": signatures.to_arrow()}
        ).filter(signatures.sizes > 0)


def _find_candidates(
    docs: DataFrame, sets: DataFrame, shingling: Shingling, scheme: SignatureScheme
) -> DataFrame:
    """Return the distinct sets that may match another set, with their shingles and the signatures to match on."""
    totals = sets.agg(
        zeroifnull(F.sum("copies")),
        zeroifnull(F.sum(col("copies") * col("n_shingles"))),
    ).first()
    slots = estimate_slot_count(scheme.expected_signatures(*totals))
    texts = select_keyed_texts(docs)
    # Packing depends on row order. Sort so that a retried task produces identical packs.
    sorted_texts = texts.sortWithinPartitions("row_hash").select("text")
    packs = sorted_texts.mapInArrow(
        partial(_compute_unit_signatures, shingling, scheme, slots), PACK_SCHEMA
    )
    shared_buckets = materialize(find_shared_buckets(packs), "shared")
    bucket_sizes = materialize(
        shared_buckets.groupBy("bucket").agg(count("*").alias("members")),
        "bucket-sizes",
    )
    candidate_units = (
        lookup(shared_buckets, bucket_sizes, ["bucket"], uses="members")
        .groupBy(col("owner").alias("set_hash"))
        .agg(collect_list(struct("bucket", "members")).alias("buckets"))
        .join(sets, "set_hash")
        .groupBy(*(f"first.{name}" for name in ROW_KEY))
        .agg(collect_list(struct("first.start", "copies", "buckets")).alias("wanted"))
    )
    build_candidates = partial(_build_candidates, shingling, scheme, slots)
    return (
        texts.join(candidate_units, ROW_KEY)
        .mapInArrow(build_candidates, _CANDIDATE_SCHEMA)
        .dropDuplicates(_SET_KEY)
    )


def cluster_units(
    docs: DataFrame,
    shingling: Shingling,
    scheme: SignatureScheme,
    count_links: bool = False,
) -> DataFrame:
    """Return one row per unit: ``doc_id``, row key, ``start`` and ``end`` word offsets, ``n_shingles`` and ``first``.

    Two units are linked if their sets are equal and non-empty, or share a signature and meet the scheme's threshold.
    ``first`` is the row key and start of the earliest unit in the connected component, possibly the unit itself. With
    ``count_links``, ``n_links`` is the number of other units that a unit is directly linked to.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"), *row_key(), sanitized_text().alias("text")
    )
    units = materialize(
        texts.mapInArrow(partial(_describe_units, shingling), _UNIT_SCHEMA), "units"
    )
    unit_key = struct(*ROW_KEY, "start")
    sets = units.where("n_shingles > 0").groupBy(*_SET_KEY, "n_shingles")
    sets = materialize(
        sets.agg(count("*").alias("copies"), F.min(unit_key).alias("first")), "sets"
    )
    nodes = _find_candidates(docs, sets, shingling, scheme).withColumn(
        "node", monotonically_increasing_id()
    )
    nodes = materialize(nodes, "candidates")

    linked_sets = link_sets(nodes, scheme.threshold, count_links).join(
        nodes.select("node", *_SET_KEY), "node"
    )
    linked_sets = materialize(
        linked_sets.join(sets.select(*_SET_KEY, "first"), _SET_KEY), "linked"
    )
    clusters = linked_sets.groupBy("component").agg(
        F.min("first").alias("class_first"), count("*").alias("members")
    )
    linked_sets = lookup(
        linked_sets.drop("first"),
        materialize(clusters, "classes"),
        ["component"],
        uses="members",
    )
    duplicate_sets = (
        sets.drop("n_shingles")
        .join(linked_sets, _SET_KEY, "left")
        .where("copies > 1 OR class_first IS NOT NULL")
    )
    link_count = coalesce(col("copies") - 1, lit(0)) + coalesce("links", lit(0))
    # Empty units match no set. Salt their join key with the row hash so they do not all land in one partition.
    units = units.withColumn("set_hash", expr("if(n_shingles > 0, set_hash, row_hash)"))
    return lookup(
        units, materialize(duplicate_sets, "repeated"), _SET_KEY, "left", uses="copies"
    ).select(
        *(name for name in units.columns if name not in _SET_KEY),
        coalesce("class_first", "first", unit_key).alias("first"),
        *([link_count.alias("n_links")] if count_links else []),
    )
