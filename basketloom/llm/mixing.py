"""Mix sources to target weights by sampling whole documents, hitting word targets exactly where lengths allow.

Each source is first repeated for as many full epochs as fit in its target. The remainder is a subset-sum problem in
which documents of equal length are interchangeable. It is therefore solved on the document count per length, and a
seeded ordering decides which documents of each length are sampled.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from basketloom.llm.documents import (
    ROW_KEY,
    deduplicate_rows,
    row_key,
    sanitized_text,
    split_words,
)
from basketloom.operators.common.ranking import with_position
from basketloom.operators.common.skew import lookup
from basketloom.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

# Approximate number of budget words left to the knapsack solver, so its cost does not grow with the source size.
_KNAPSACK_BUDGET_WORDS = 1 << 15


def fixed_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Assign the given weights to the named sources, and ``default`` to all others, including null."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("Weights must not be negative")
    weight_map = map_from_arrays(
        lit(list(weights)), lit(list(map(float, weights.values())))
    )
    weight = try_element_at(weight_map.cast("map<string,double>"), col("source"))
    return lambda sources: sources.withColumn(
        "weight", coalesce(weight, lit(float(default)))
    )


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    if not cycle or min(cycle) < 0:
        raise ValueError("Give at least one weight, and no negative one")

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight = lit(list(map(float, cycle)))[
            (col("position") % len(cycle)).cast("int")
        ]
        return with_position(sources, [asc_nulls_last("source")]).select(
            *sources.columns, weight.alias("weight")
        )

    return assign_weights


def compute_source_targets(
    sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target`` word count to a materialized ``(source_size, weight)`` DataFrame.

    Allocates ``share`` of the total word count in proportion to weight. Each target is capped at ``max_epochs`` times
    the source size, and the excess is redistributed by weight until no target exceeds its cap. If every source is
    capped, the targets sum to less than the requested share.
    """
    size = col("source_size")
    weight = col("weight")
    cap = (size * max_epochs).cast("double")
    scale = 0.0
    while True:
        is_capped = weight * scale > cap
        remaining_words = F.sum(size) * share - zeroifnull(F.sum(when(is_capped, cap)))
        next_scale = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", least(weight * scale, cap))
        scale = next_scale


def solve_bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Return how many of each size to select, up to its count, to sum closest to ``budget``. Ties go to the lower sum."""
    # Binary splitting: bundles of 1, 2, 4, ... plus a remainder can form any quantity, giving a 0/1 knapsack.
    bundles = [
        (index, min(1 << bit, int(counts[index]) - (1 << bit) + 1))
        for bit in range(int(counts.max(initial=0)).bit_length())
        for index in np.flatnonzero((counts >> bit > 0) & (sizes > 0))
    ]
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    last_bundle = np.zeros(len(reachable), np.int64)
    for bundle_id, (index, count) in enumerate(bundles):
        if reachable[budget]:
            break
        bundle_size = sizes[index] * count
        new_totals = (
            np.flatnonzero(reachable[:-bundle_size] & ~reachable[bundle_size:])
            + bundle_size
        )
        reachable[new_totals], last_bundle[new_totals] = True, bundle_id

    totals = np.flatnonzero(reachable)
    total = totals[np.argmin(np.abs(totals - budget))]
    selected = np.zeros(len(sizes), np.int64)
    while total:
        index, count = bundles[last_bundle[total]]
        selected[index] += count
        total -= sizes[index] * count
    return selected


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each distinct size to sample for a budget of ``budget`` words.

    The bulk is sampled at the same rate for every size, which preserves the length distribution. The knapsack solver
    fills the remainder.
    """
    selected = np.zeros(len(sizes), np.int64)
    order = np.argsort(-sizes)[: np.count_nonzero(sizes)]
    bulk_budget = max(budget - _KNAPSACK_BUDGET_WORDS, 0)
    total_words = int(sizes @ counts)
    carry = 0
    for index in order:
        size = int(sizes[index])
        count = int(counts[index])
        carry += bulk_budget * size * count
        selected[index] = min(count, carry // (total_words * size))
        carry -= int(selected[index]) * total_words * size
    order = np.random.default_rng(seed).permutation(order)
    selected[order] += solve_bounded_knapsack(
        sizes[order], (counts - selected)[order], budget - int(sizes @ selected)
    )
    return selected


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to use it as a null-safe join key."""
    return struct("source").alias("group")


def _compute_quotas(
    length_counts: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Add the source's full ``epochs`` and the ``quota`` of documents sampled once more to each (source, size) row."""
    target_words = F.round("target").cast("bigint")
    divisor = greatest("source_size", lit(1))
    budgets = targets.select(
        _source_join_key(),
        "source_size",
        "target",
        call_function("div", target_words, divisor).alias("epochs"),
        (target_words % divisor).alias("budget"),
    )
    joined = (
        length_counts.join(budgets, "group")
        .withColumn("source", col("group.source"))
        .drop("group")
    )

    def add_quota(counts: pa.Table) -> pa.Table:
        quota = fit_budget(
            counts["size"].to_numpy(),
            counts["documents"].to_numpy(),
            counts["budget"][0].as_py(),
            seed,
        )
        return counts.append_column("quota", pa.array(quota))

    # Each group has one row per distinct length, regardless of how many documents the source contains.
    schema = joined.withColumn("quota", lit(None).cast("bigint")).schema
    return (
        joined.groupBy("source")
        .applyInArrow(add_quota, schema)
        .withColumn("group", _source_join_key())
        .drop("source")
    )


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row of ``docs`` go into the mix. ``docs`` must also have a ``source`` column.

    Returns ``doc_id``, the row key, ``source``, ``size`` in words, the source's ``source_size`` and ``target`` (see
    ``compute_source_targets``), ``copies`` and ``taken`` (copies times size). Null is treated as a regular source.
    Duplicate rows count as separate documents, and documents without words are never sampled. The plan is
    deterministic for a given input and seed.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1"
        )
    size = F.size(split_words(sanitized_text())).cast("bigint")
    doc_sizes = materialize(
        docs.select(
            "doc_id", *row_key("source"), _source_join_key(), size.alias("size")
        ),
        "sizes",
    )
    length_counts = materialize(
        doc_sizes.groupBy("group", "size").agg(F.count("*").alias("documents")),
        "lengths",
    )
    sources = length_counts.groupBy("group.source").agg(
        F.sum(col("size") * col("documents")).alias("source_size")
    )
    targets = compute_source_targets(
        materialize(weighting(sources), "sources"), share, max_epochs
    )
    quotas = materialize(_compute_quotas(length_counts, targets, seed), "quotas")

    ranked = with_position(
        doc_sizes, [xxhash64(lit(seed), "row_hash"), *ROW_KEY], by=["group", "size"]
    )
    extra_copy = (col("position") < col("quota")).cast("bigint")
    copies = when(col("size") > 0, col("epochs") + extra_copy).otherwise(0)
    return lookup(ranked, quotas, ["group", "size"], uses="documents").select(
        "doc_id",
        *ROW_KEY,
        "group.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate the rows of ``docs`` according to the plan, after deduplicating them on id, text and source."""
    copies = materialize(plan.where("copies > 0").select(*ROW_KEY, "copies"), "copies")
    sampled = copies.join(deduplicate_rows(docs, "source"), ROW_KEY)
    return sampled.select("row", explode(sequence(lit(1), "copies"))).select("row.*")
