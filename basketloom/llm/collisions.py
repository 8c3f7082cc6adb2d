"""Find the few signatures shared by different sets, among a large number of unique ones.

A corpus has about as many signatures as words, so shuffling one row per signature would move far more data than the
corpus itself. Signatures are instead packed into arrays, one per *slot* (a partition of the hash space), and only the
shared ones are expanded into rows.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketloom.llm.arrays import Lists, run_start_mask

PACK_SCHEMA = "slot bigint, tails array<int>, owners array<bigint>, shared array<bigint>, shared_owners array<bigint>"

_SIGNATURES_PER_SLOT = 500_000
_PACK_BATCH_SIZE = 500_000


def estimate_slot_count(num_signatures: float) -> int:
    """Return the number of slots needed for each to fit comfortably in a task's memory."""
    return max(1, math.ceil(num_signatures / _SIGNATURES_PER_SLOT))


def compute_buckets(signatures: np.ndarray, slots: int) -> np.ndarray:
    """Combine each signature's slot and low 32 bits into a bucket id. Occasional collisions only add candidates."""
    return (((signatures >> 32) % slots << 32) | (signatures & 0xFFFFFFFF)).view(
        np.int64
    )


def _sort_by_bucket(buckets: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the postings sorted by bucket, each with the minimum and maximum owner of its bucket."""
    order = np.argsort(buckets)
    buckets, owners = buckets[order], owners[order]
    starts = np.flatnonzero(run_start_mask(buckets))
    sizes = np.diff(starts, append=len(buckets))
    return (
        buckets,
        owners,
        *(
            np.repeat(ufunc.reduceat(owners, starts), sizes)
            for ufunc in (np.minimum, np.maximum)
        ),
    )


def _pack_postings(
    signatures: np.ndarray, owners: np.ndarray, slots: int
) -> pa.RecordBatch:
    """Pack postings into one row per slot, sending only a bucket's minimum and maximum owners to its own slot.

    Any other owners are already known to share the bucket, so they are spread over all slots to avoid skew.
    """
    buckets, owners, min_owners, max_owners = _sort_by_bucket(
        compute_buckets(signatures, slots), owners
    )
    is_min_or_max = (owners == min_owners) | (owners == max_owners)
    shared_indices = np.flatnonzero(~is_min_or_max)
    shared_indices = shared_indices[np.argsort(owners[shared_indices] % slots)]
    bucket_slots = buckets[is_min_or_max] >> 32
    shared_slots = owners[shared_indices] % slots
    used_slots = np.union1d(
        bucket_slots[run_start_mask(bucket_slots)],
        shared_slots[run_start_mask(shared_slots)],
    )

    def group_by_slot(values: np.ndarray, slot_ids: np.ndarray) -> pa.ListArray:
        return Lists(
            values, np.append(np.searchsorted(slot_ids, used_slots), len(slot_ids))
        ).to_arrow()

    return pa.record_batch(
        {
            "slot": used_slots,
            "tails": group_by_slot(
                buckets[is_min_or_max].astype(np.int32), bucket_slots
            ),
            "owners": group_by_slot(owners[is_min_or_max], bucket_slots),
            "shared": group_by_slot(buckets[shared_indices], shared_slots),
            "shared_owners": group_by_slot(owners[shared_indices], shared_slots),
        }
    )


def pack_signatures(
    postings: Iterable[tuple[np.ndarray, np.ndarray]], slots: int
) -> Iterator[pa.RecordBatch]:
    """Buffer a task's ``(signatures, owners)`` arrays and pack them into rows of ``PACK_SCHEMA``."""
    buffer, count = [], 0
    for signatures, owners in postings:
        buffer.append((signatures, owners))
        count += len(signatures)
        if count >= _PACK_BATCH_SIZE:
            yield _pack_postings(*map(np.concatenate, zip(*buffer)), slots)
            buffer, count = [], 0
    if count:
        yield _pack_postings(*map(np.concatenate, zip(*buffer)), slots)


def _find_slot_collisions(packs: pa.Table) -> pa.Table:
    def flatten_column(name: str) -> np.ndarray:
        return packs[name].combine_chunks().flatten().to_numpy()

    buckets = (packs["slot"][0].as_py() << 32) | flatten_column("tails").view(
        np.uint32
    ).astype(np.int64)
    buckets, owners, min_owners, max_owners = _sort_by_bucket(
        buckets, flatten_column("owners")
    )
    return pa.table(
        {
            "bucket": np.concatenate(
                [buckets[min_owners != max_owners], flatten_column("shared")]
            ),
            "owner": np.concatenate(
                [owners[min_owners != max_owners], flatten_column("shared_owners")]
            ),
        }
    )


def find_shared_buckets(packs: DataFrame) -> DataFrame:
    """Return the distinct ``(bucket, owner)`` pairs of all buckets that have more than one owner."""
    return (
        packs.groupBy("slot")
        .applyInArrow(_find_slot_collisions, "bucket bigint, owner bigint")
        .distinct()
    )
