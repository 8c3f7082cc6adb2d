"""Group similar baskets into clusters and reorder chains, and select representative baskets."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    inline,
    lit,
    struct,
)

from basketloom.operators.common.graph import (
    connected_components,
    find_greedily_covered_nodes,
)
from basketloom.operators.common.ranking import top_n_per_group
from basketloom.operators.common.sides import (
    add_side_suffix,
    join_sides,
    symmetrize_pairs,
    orient_pairs,
)
from basketloom.operators.common.skew import lookup
from basketloom.operators.similarity.counting import with_match_counts
from basketloom.operators.similarity.joins import similar_sets
from basketloom.operators.similarity.measures import Jaccard, jaccard_similarity
from basketloom.operators.similarity.neighbours import nearest, find_set_links
from basketloom.operators.similarity.scoring import with_overlap
from basketloom.operators.similarity.sets import SetCollection
from basketloom.sources.scratch import materialize

# For any two neighbours, at least one of three duplicates of a set has a different id from both and so connects them.
_REPRESENTATIVES_PER_SET = 3


def _assign_clusters(
    collection: SetCollection, links: DataFrame, members: DataFrame
) -> DataFrame:
    """Cluster ``members`` by the matches among them, adding each cluster's identifier and size.

    The graph omits redundant matches. A few representatives of each set carry all of its links, and the remaining
    duplicates attach through anchor matches, which yields the same connected components.
    """
    representatives = top_n_per_group(
        members, _REPRESENTATIVES_PER_SET, ["set_key"], ["id"]
    )
    representatives = materialize(
        representatives.select("set_key", "node", "id"), "delegates"
    )
    links = join_sides(
        links.select("set_key1", "set_key2", "copies1", "copies2"),
        representatives,
        representatives,
        ["set_key"],
    )
    neighbour = struct("id2", "node2")
    anchors = (
        symmetrize_pairs(
            links.where(greatest("copies1", "copies2") > _REPRESENTATIVES_PER_SET)
        )
        .where(col("copies1") > _REPRESENTATIVES_PER_SET)
        .groupBy("set_key1")
        .agg(array(F.min(neighbour), F.max(neighbour)).alias("anchors"))
    )
    anchor_edges = collection.unfold(anchors, 1, members=members).select(
        "id1", "node1", inline("anchors")
    )
    edges = anchor_edges.unionByName(links.select(*anchor_edges.columns)).where(
        "id1 != id2"
    )

    labelled = members.join(connected_components(edges), "node", "left")
    labelled = labelled.select(
        *members.columns, coalesce("component", "node").alias("component")
    )
    clusters = (
        labelled.groupBy("component")
        .agg(
            F.min(struct("year", "id")).alias("first"), count("*").alias("cluster_size")
        )
        .selectExpr(
            "component",
            "first.year AS cluster_year",
            "first.id AS cluster_id",
            "cluster_size",
        )
    )
    return lookup(
        labelled, materialize(clusters, "clusters"), ["component"], uses="cluster_size"
    )


def basket_clusters(collection: SetCollection, threshold: float) -> DataFrame:
    """Assign every basket to its connected component of matches, identified by its smallest ``(year, id)``."""
    clustered = _assign_clusters(
        collection, find_set_links(collection, threshold), collection.members
    )
    return clustered.select("year", "id", "cluster_year", "cluster_id", "cluster_size")


def _assign_border_members(
    collection: SetCollection, links: DataFrame, non_cores: DataFrame, cores: DataFrame
) -> DataFrame:
    """Assign each non-core member to the cluster of its most similar core member, if it matches any."""
    links = symmetrize_pairs(links.select("set_key1", "set_key2", "similarity"))
    links = materialize(
        links.join(
            add_side_suffix(non_cores, 1).select("set_key1").distinct(), "set_key1"
        ),
        "sparse-links",
    )
    # Two duplicates per set are enough, since at least one has a different id from any given neighbour.
    core_representatives = top_n_per_group(cores, 2, ["set_key"], ["id"])
    candidate = expr("struct(-similarity, year2, id2, cluster_year2, cluster_id2)")
    candidates = (
        lookup(links, add_side_suffix(core_representatives, 2), ["set_key2"])
        .groupBy(col("set_key1").alias("set_key"))
        .agg(collect_list(candidate).alias("options"))
    )
    return (
        collection.unfold(candidates, how="left", members=non_cores)
        .withColumn("core", expr("array_min(filter(options, core -> core.id2 != id))"))
        .selectExpr(
            "year",
            "id",
            "core.cluster_year2 AS cluster_year",
            "core.cluster_id2 AS cluster_id",
        )
    )


def dense_basket_clusters(
    collection: SetCollection, threshold: float, min_matches: int
) -> DataFrame:
    """Cluster baskets with DBSCAN (Ester et al., 1996) and return each basket's ``kind`` and cluster.

    A ``core`` basket has at least ``min_matches`` matches, and only matches between cores connect a cluster. A
    ``border`` basket joins the cluster of its most similar core. All other baskets are ``noise``.
    """
    links = find_set_links(collection, threshold)
    match_counts = materialize(with_match_counts(collection, links), "counted")
    is_core = col("matches") >= min_matches
    cores = _assign_clusters(
        collection, links, match_counts.where(is_core).drop("matches")
    )
    cores = materialize(
        cores.select("set_key", "year", "id", "cluster_year", "cluster_id"), "cores"
    )
    non_cores = match_counts.where(~is_core).drop("node")
    labelled = (
        _assign_border_members(collection, links, non_cores.where("matches > 0"), cores)
        .unionByName(non_cores.where("matches = 0"), allowMissingColumns=True)
        .withColumn("kind", expr("if(cluster_id IS NULL, 'noise', 'border')"))
        .unionByName(cores.withColumn("kind", lit("core")), allowMissingColumns=True)
    )
    return labelled.select("year", "id", "kind", "cluster_year", "cluster_id")


def _resolve_roots(parents: DataFrame) -> DataFrame:
    """Replace side 2 of each ``(child, parent)`` pair with its root and add the ``depth``.

    Uses pointer jumping, so each iteration doubles the distance covered.
    """
    ancestor_cols = ["node2", "set_key2", "year2", "id2"]
    chains = materialize(
        parents.withColumns({"depth": lit(1), "at_root": lit(False)}), "chains"
    )
    while True:
        ancestors = chains.select(
            col("node1").alias("node2"),
            struct(*ancestor_cols, "depth", "at_root").alias("above"),
        )
        updated_chains = lookup(chains, ancestors, ["node2"], "left").withColumns(
            {name: expr(f"coalesce(above.{name}, {name})") for name in ancestor_cols}
            | {
                "depth": expr("depth + coalesce(above.depth, 0)"),
                "at_root": expr("coalesce(above.at_root, true)"),
            }
        )
        chains = materialize(updated_chains.drop("above"), "chains")
        if chains.where("NOT at_root").isEmpty():
            return chains.drop("at_root")


def reorder_chains(collection: SetCollection, threshold: float) -> DataFrame:
    """Return every basket with its parent (the best match from an earlier year) and the root of its parent chain."""
    links = orient_pairs(find_set_links(collection, threshold), "year1 > year2")
    parents = nearest(collection, links, 1, years=desc("year2")).selectExpr(
        "node1",
        "set_key1",
        "node2",
        "set_key2",
        "year2",
        "id2",
        "year2 AS parent_year",
        "id2 AS parent_id",
    )
    sets = collection.sets.select("set_key", "size", "tokens")
    chains = with_overlap(
        _resolve_roots(parents), sets, sets, ["set_key"]
    ).withColumnRenamed("node1", "node")
    return collection.members.join(chains, "node", "left").select(
        "year",
        "id",
        "parent_year",
        "parent_id",
        coalesce("year2", "year").alias("root_year"),
        coalesce("id2", "id").alias("root_id"),
        coalesce("depth", lit(0)).alias("depth"),
        coalesce(jaccard_similarity(), lit(1.0)).alias("root_similarity"),
    )


def representative_baskets(collection: SetCollection, threshold: float) -> DataFrame:
    """Assign every basket a representative. The collection must not be partitioned by year.

    Baskets are processed in descending order of size, with ties broken by year and id. A basket is assigned to the
    first earlier representative that it matches, or becomes a representative itself if there is none.
    """
    collection.require(cross_year=False, whole=True)
    first_members = collection.members.groupBy("set_key").agg(
        F.min(struct("year", "id")).alias("first")
    )
    with_sort_key = collection.sets.join(first_members, "set_key").selectExpr(
        "* EXCEPT (first)", "struct(-size, first.*) AS place"
    )
    sets = materialize(with_sort_key, "sets")
    links = orient_pairs(
        similar_sets(replace(collection, sets=sets), Jaccard(threshold)),
        "place1 < place2",
    )
    candidate_expr = "struct(place1, similarity) AS offer"
    edges = materialize(
        links.selectExpr(
            "node1 AS earlier", "node2 AS later", "place2 AS place", candidate_expr
        ),
        "edges",
    )
    first_candidates = (
        edges.join(
            find_greedily_covered_nodes(edges).toDF("earlier"), "earlier", "left_anti"
        )
        .groupBy(col("later").alias("node"))
        .agg(F.min("offer").alias("offer"))
    )
    assignments = sets.join(first_candidates, "node", "left").selectExpr(
        "set_key",
        "coalesce(offer.place1, place).year AS rep_year",
        "coalesce(offer.place1, place).id AS rep_id",
        "coalesce(offer.similarity, 1D) AS similarity",
    )
    return collection.unfold(assignments).select(
        "year", "id", "rep_year", "rep_id", "similarity"
    )
