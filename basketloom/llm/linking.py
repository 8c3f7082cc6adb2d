"""Verify candidate sets that share a signature, without materializing a row per pair.

Each set is compared with its pivot (``home``), the most central set in its signature buckets. Sets that are ``close``
to the same pivot need no pairwise comparison, so a cluster of near-duplicates costs one comparison per member. For the
remaining pairs, each pivot's sets are split into blocks of bounded size. Every pair of blocks that shares a signature
forms a *tile*, which a task compares by matrix multiplication, emitting one row per set. Buckets are never truncated,
so no link is missed.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from basketloom.llm.arrays import Lists
from basketloom.operators.common.graph import connected_components, label_components
from basketloom.operators.common.skew import salted_join, lookup
from basketloom.settings import Setting
from basketloom.sources.scratch import materialize

# Target number of shingles per block of sets. Controls task size and never affects results.
BLOCK_SHINGLES = Setting("spark.basketloom.blockShingles", 1 << 17)

# Each set counts as at least this many shingles, which bounds the number of sets per block.
_LEAST_SHINGLES = 512

_MATRIX_COLUMNS = 4096


def _count_overlaps(left: Lists, right: Lists) -> np.ndarray:
    """Return the matrix of intersection sizes between each left list and each right list."""
    common = np.intersect1d(left.values, right.values)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    if not len(common):
        return overlaps

    def iter_indicator_chunks(lists: Lists) -> Iterator[np.ndarray]:
        order = np.argsort(lists.values)
        columns = np.searchsorted(common, lists.values[order]) % len(common)
        is_common = common[columns] == lists.values[order]
        rows = lists.owners[order[is_common]]
        columns = columns[is_common]
        for start in range(0, len(common), _MATRIX_COLUMNS):
            chunk = np.zeros(
                (len(lists), min(_MATRIX_COLUMNS, len(common) - start)), np.float32
            )
            chunk_slice = slice(
                *np.searchsorted(columns, (start, start + _MATRIX_COLUMNS))
            )
            chunk[rows[chunk_slice], columns[chunk_slice] - start] = 1
            yield chunk

    for left_chunk, right_chunk in zip(
        iter_indicator_chunks(left), iter_indicator_chunks(right)
    ):
        overlaps += (left_chunk @ right_chunk.T).astype(np.int64)
    return overlaps


def _link_tile(
    left: pa.StructArray, right: pa.StructArray, threshold: Fraction
) -> np.ndarray:
    """Compare two blocks and return three rows: linked nodes, their component representatives and linked copy counts."""
    shingles, signatures = (
        [Lists.from_arrow(block.field(name)) for block in (left, right)]
        for name in ("shingles", "signatures")
    )
    nodes, copies = (
        [block.field(name).to_numpy() for block in (left, right)]
        for name in ("node", "copies")
    )
    is_linked = (_count_overlaps(*signatures) > 0) & (nodes[0][:, None] != nodes[1])
    if is_linked.any():
        intersection = _count_overlaps(*shingles)
        union = shingles[0].sizes[:, None] + shingles[1].sizes - intersection
        is_linked &= intersection * threshold.denominator >= union * threshold.numerator
    if nodes[0][0] in nodes[1]:
        is_linked &= nodes[0][:, None] < nodes[1]
    edges = np.stack(np.nonzero(is_linked)) + [[0], [len(left)]]
    nodes = np.concatenate(nodes)
    link_counts = np.concatenate([is_linked @ copies[1], copies[0] @ is_linked])
    return np.stack([nodes, nodes[label_components(edges, len(nodes))], link_counts])[
        :, link_counts > 0
    ]


def _link_tiles(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [
            _link_tile(left.values, right.values, threshold)
            for left, right in zip(batch["left"], batch["right"])
        ]
        yield pa.record_batch(
            list(np.concatenate(results, axis=1)), names=["node1", "node2", "links"]
        )


def _assign_families(nodes: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Give each node that shares a bucket a ``family``: its pivot, and whether they reach ``min_similarity``."""
    postings = nodes.select(
        "node", "centrality", explode("signatures").alias("signature")
    )
    buckets = postings.groupBy("signature").agg(
        count("*").alias("members"), F.max(struct("centrality", "node")).alias("centre")
    )
    buckets = materialize(buckets.where("members > 1"), "buckets")
    pivots = lookup(postings, buckets, ["signature"], uses="members").groupBy("node")
    pivots = materialize(pivots.agg(F.max("centre")["node"].alias("home")), "homes")
    pivot_shingles = nodes.select(
        col("node").alias("home"), col("shingles").alias("centre")
    )
    intersection = size(array_intersect("shingles", "centre")).cast("bigint")
    total_size = size("shingles").cast("bigint") + size("centre")
    is_close = (
        intersection * (min_similarity.numerator + min_similarity.denominator)
        >= total_size * min_similarity.numerator
    )
    return lookup(
        nodes.join(pivots, "node"), pivot_shingles, ["home"], uses=pivots, wide=True
    ).select(
        "node",
        "copies",
        "shingles",
        "signatures",
        struct("home", is_close.alias("close")).alias("family"),
    )


def _build_tiles(blocked_nodes: DataFrame) -> DataFrame:
    """Return ``(left, right)`` sets for each block pair sharing a signature, except within close or singleton families."""
    blocks = blocked_nodes.select(
        explode("signatures").alias("signature"), "block", "family", "members"
    ).distinct()
    blocks = materialize(blocks, "blocks")
    left_blocks = (
        blocks.select("signature", "members", col("block").alias("block1"))
        .join(blocks.select("signature", "family").distinct(), "signature")
        .where(
            "block1.family < family OR (block1.family = family AND NOT family.close AND members > 1)"
        )
    )
    right_blocks = blocks.select("signature", "family", col("block").alias("block2"))
    pairs = (
        salted_join(left_blocks, right_blocks, ["signature", "family"])
        .where("block1 <= block2")
        .select("block1", "block2")
    )
    tiles = pairs = materialize(pairs.distinct(), "tiles")
    block_sets = blocked_nodes.groupBy("block").agg(
        collect_list(struct("node", "copies", "shingles", "signatures"))
    )
    for join_key, side in (("block1", "left"), ("block2", "right")):
        tiles = lookup(
            tiles, block_sets.toDF(join_key, side), [join_key], uses=pairs, bulky=True
        )
    return tiles.select("left", "right")


def link_sets(nodes: DataFrame, threshold: Fraction, count_links: bool) -> DataFrame:
    """Return ``(node, component)`` for sets that share a signature and meet the Jaccard ``threshold`` with another set.

    ``nodes`` is a materialized table of ``node``, ``copies``, ``shingles``, ``signatures`` and ``centrality``; the last
    only affects performance. Nodes without links may be omitted. If ``count_links`` is set, the result also has a
    ``links`` column, the sum of ``copies`` over each node's neighbors.
    """
    # By the triangle inequality, sets within half the allowed Jaccard distance of one pivot all link to each other.
    assigned_nodes = materialize(
        _assign_families(nodes, (1 + threshold) / 2 if count_links else threshold),
        "seated",
    )
    total_shingles = F.sum(greatest(size("shingles"), lit(_LEAST_SHINGLES)))
    families = assigned_nodes.groupBy("family").agg(
        count("*").alias("members"),
        F.sum("copies").alias("all_copies"),
        ceil(total_shingles / BLOCK_SHINGLES.get(nodes.sparkSession)).alias("blocks"),
    )
    blocked_nodes = lookup(
        assigned_nodes,
        materialize(families, "families"),
        ["family"],
        uses="members",
        wide=True,
    ).withColumn(
        "block", struct("family", pmod(xxhash64("node"), "blocks").alias("number"))
    )
    tile_edges = _build_tiles(blocked_nodes).mapInArrow(
        partial(_link_tiles, threshold), "node1 bigint, node2 bigint, links bigint"
    )
    pivot_edges = blocked_nodes.where("family.close").select(
        "node", "family.home", col("all_copies") - col("copies")
    )
    edges = materialize(tile_edges.union(pivot_edges), "links")
    components = connected_components(edges.where("node1 != node2"))
    if not count_links:
        return components
    return components.join(
        edges.groupBy(col("node1").alias("node")).agg(F.sum("links").alias("links")),
        "node",
    )
