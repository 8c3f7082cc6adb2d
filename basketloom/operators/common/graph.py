"""Graph algorithms over edge tables with 64-bit node IDs.

Both algorithms are iterative. In each iteration, every task resolves what it can within its own bounded partition of
the edges, joins propagate the results across partitions, and the remaining edges are materialized as a smaller graph
for the next iteration.
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by

from basketloom import settings
from basketloom.operators.common.sides import join_sides
from basketloom.operators.common.skew import lookup
from basketloom.sources.scratch import materialize


def _shares(edges: DataFrame) -> int:
    return max(
        1, math.ceil(edges.count() / settings.EDGES_PER_TASK.get(edges.sparkSession))
    )


def label_components(ends: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node from 0 to ``num_nodes`` - 1 with the lowest node in its connected component.

    Edges run between ``ends[0]`` and ``ends[1]``.
    """
    root = np.arange(num_nodes)
    while (roots_differ := root[ends[0]] != root[ends[1]]).any():
        ends = root[ends[:, roots_differ]]
        np.minimum.at(root, ends.max(axis=0), ends.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return root


def _contract_partition(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Label every node in the partition with the lowest-priority node in its local connected component."""
    ends = [
        np.stack([batch["node1"].to_numpy(), batch["node2"].to_numpy()])
        for batch in batches
    ]
    if not ends:
        return
    ends = np.concatenate(ends, axis=1).ravel()
    # The hash is a bijection on 64-bit values, so deduplicating by hash never drops a node.
    hashes = pd.util.hash_array(ends ^ seed).view(np.int64)
    priority, first_index, inverse_index = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    root = label_components(inverse_index.reshape(2, -1), len(priority))
    yield pa.record_batch(
        {
            "node": ends[first_index],
            "component": ends[first_index][root],
            "priority": priority[root],
        }
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map edge endpoints to their components, then drop self-loops and duplicate edges."""
    ends = least("component1", "component2").alias("node1"), greatest(
        "component1", "component2"
    ).alias("node2")
    return (
        join_sides(edges, mapping, mapping, ["node"])
        .select(*ends)
        .where("node1 != node2")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in the ``(node1, node2)`` edges.

    The component ID is an arbitrary node of that component. Each iteration contracts nodes towards their neighbour
    with the lowest random priority. This removes a constant fraction of the nodes even from a single long path
    (Łącki, Mirrokni and Włodarczyk, 2018), so the number of iterations is logarithmic.
    """
    edges = materialize(edges.select("node1", "node2"), "edges")
    mappings = []
    for seed in itertools.count():
        num_partitions = _shares(edges)
        labels = edges.repartition(num_partitions, "node1", "node2").mapInArrow(
            partial(_contract_partition, seed),
            "node bigint, component bigint, priority bigint",
        )
        mapping = materialize(
            labels.groupBy("node").agg(
                min_by("component", "priority").alias("component")
            ),
            "merge",
        )
        mappings.append(mapping)
        if num_partitions == 1:
            break
        edges = materialize(_contract_edges(edges, mapping), "edges")

    components = mappings.pop()
    for mapping in reversed(mappings):
        resolved = lookup(
            mapping, components.toDF("component", "final"), ["component"], "left"
        )
        components = materialize(
            resolved.select("node", coalesce("final", "component").alias("component")),
            "merge",
        )
    return components


def _find_covered_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Resolve a range of ``later`` nodes one frontier at a time and yield those guaranteed to be covered."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    nodes, later_index = np.unique(edges["later"].to_numpy(), return_inverse=True)
    earlier_index = pd.Index(nodes).get_indexer(edges["earlier"].to_numpy())
    order = np.argsort(earlier_index)
    offsets = np.searchsorted(earlier_index[order], np.arange(len(nodes) + 1))
    targets = later_index[order]

    def get_successors(frontier: np.ndarray) -> np.ndarray:
        out_degrees = offsets[frontier + 1] - offsets[frontier]
        return targets[
            np.arange(out_degrees.sum())
            + np.repeat(offsets[frontier + 1] - np.cumsum(out_degrees), out_degrees)
        ]

    is_covered = np.zeros(len(nodes), bool)
    in_degrees = np.bincount(later_index)
    reached = later_index[edges["waits"].is_null().to_numpy()]
    while len(frontier := np.unique(reached[~is_covered[reached]])):
        is_covered[frontier] = True
        successors, edge_counts = np.unique(
            get_successors(frontier), return_counts=True
        )
        in_degrees[successors] -= edge_counts
        reached = get_successors(successors[in_degrees[successors] == 0])
    yield pa.record_batch({"node": nodes[is_covered]})


def find_greedily_covered_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes excluded from the greedy maximal independent set, as a single ``node`` column.

    The greedy algorithm visits nodes in order and selects each one that has no previously selected neighbour. Edges
    are ``(earlier, later, place)``, where ``place`` is any sortable value giving the later node's visit order. Each
    iteration resolves at least the next partition, and at least two more edges of every dependency chain.
    """
    edges = edges.select("earlier", "later", "place")
    covered_dfs = []
    while True:
        num_partitions = _shares(edges)
        dependent_nodes = edges.select(
            col("later").alias("earlier"), lit(True).alias("waits")
        ).distinct()
        covered = materialize(
            lookup(edges, dependent_nodes, ["earlier"], "left")
            .repartitionByRange(num_partitions, "place")
            .sortWithinPartitions("place")
            .select("later", "earlier", "waits")
            .mapInArrow(_find_covered_in_partition, "node bigint"),
            "covered",
        )
        covered_dfs.append(covered)
        if num_partitions == 1:
            return reduce(DataFrame.union, covered_dfs)
        for endpoint_col in ("earlier", "later"):
            edges = edges.join(covered.toDF(endpoint_col), endpoint_col, "left_anti")
        edges = materialize(edges, "edges")
