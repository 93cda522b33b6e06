"""Count similarity links in dense near-duplicate clusters without a neighbor search per member.

A dense cluster consists of a center and vectors linked to it. Only the center is added to the
graph. Members within half the threshold angle of the center form the inner class, and the rest
form the outer class. Each class is summarized as one row with a weight and a radius. Every
unclustered vector that the search finds nearby forms a singleton class.

For most class pairs, the triangle inequality proves that either all or none of their vector pairs
are linked. Only the remaining class pairs are compared pairwise, in tiles that return counts.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelshelf.llm.runtime import (
    assign_tiles,
    skew_safe_join,
    materialize_lookup,
    stage,
    stage_and_measure,
)
from reelshelf.llm.vector_graph import ANGLE_ERROR, to_normalized_matrix, split_tile


def choose_centers(pivots: pa.Table, threshold: float) -> np.ndarray:
    """Return a boolean mask of the pivots chosen as cluster centers.

    Pivots are sampled at random, so a link between two of them indicates a dense cluster.
    """
    vectors = to_normalized_matrix(pivots)
    is_center = pivots["is_center"].to_numpy().copy()
    is_link = vectors @ vectors.T >= threshold
    np.fill_diagonal(is_link, False)
    for pivot in np.flatnonzero(is_link.any(axis=1) & pivots["is_home"].to_numpy()):
        is_center[pivot] |= not is_link[pivot, is_center].any()
    return is_center


def find_dense_cluster_links(
    nodes: DataFrame,
    assigned_nodes: DataFrame,
    candidate_pairs: DataFrame,
    threshold: float,
    tile_size: Column,
) -> DataFrame:
    """Return (node, links, partners) rows for all links with an endpoint in a dense cluster.

    `assigned_nodes` (node, vector, weight, center, angle) holds the vectors assigned to a center.
    `candidate_pairs` (center, other, apart) holds the pairs of graph nodes whose clusters may be
    linked. An unclustered vector is its own center.
    """
    self_pairs = (
        assigned_nodes.select("center").distinct().selectExpr("center", "center", "0D")
    )
    pair_keys = F.expr("least(center, other) AS center"), F.expr(
        "greatest(center, other) AS other"
    )
    pairs = stage(
        candidate_pairs.union(self_pairs)
        .groupBy(*pair_keys)
        .agg(F.min("apart").alias("apart")),
        "near-crowds",
    )
    center_ids = pairs.select(
        F.explode(F.array("center", "other")).alias("node")
    ).distinct()
    centers = nodes.join(materialize_lookup(center_ids, "centers"), "node").selectExpr(
        "node", "vector", "weight", "node AS center", "0D AS angle"
    )
    is_outer = F.col("angle") > math.acos(threshold) / 2 - ANGLE_ERROR
    class_id = 2 * F.col("center") + is_outer.cast("long")
    members = stage(
        assigned_nodes.unionByName(centers).withColumn("class", class_id),
        "crowd-members",
    )

    classes = members.groupBy("center", "class").agg(F.max("angle"), F.sum("weight"))
    classes = materialize_lookup(
        classes.toDF("center", "class", "radius", "total"), "classes"
    )
    other_classes = classes.toDF("other", "other_class", "other_radius", "other_total")
    angle_margin = F.col("radius") + F.col("other_radius") + ANGLE_ERROR
    class_pairs, n_unresolved = stage_and_measure(
        pairs.join(classes, "center")
        .join(other_classes, "other")
        .filter("class <= other_class")
        .filter(F.col("apart") - angle_margin <= math.acos(threshold))
        .withColumn(
            "is_settled", F.col("apart") + angle_margin <= math.acos(threshold)
        ),
        "meetings",
        "count_if(NOT is_settled)",
    )
    links = _infer_guaranteed_links(members, class_pairs.filter("is_settled"))
    if n_unresolved:
        unresolved_pairs = class_pairs.filter("NOT is_settled")
        links = links.union(
            _compute_pairwise_links(members, unresolved_pairs, threshold, tile_size)
        )
    return stage(
        links.selectExpr("node", "links", "array(partner) AS partners"), "crowd-links"
    )


def _infer_guaranteed_links(members: DataFrame, class_pairs: DataFrame) -> DataFrame:
    """Return (node, links, partner) rows for class pairs in which every vector pair is linked."""
    both_directions = (
        "stack(2, class, other_class, other_total, other_class, class, total)"
    )
    directed_pairs = class_pairs.selectExpr(
        f"{both_directions} AS (class, other_class, total)"
    ).distinct()
    class_totals = directed_pairs.groupBy("class").agg(
        F.sum("total").alias("total"),
        F.expr("some(class = other_class) AS meets_itself"),
    )
    memberships = members.select("node", "weight", "center", "class")
    member_totals = skew_safe_join(
        memberships, *stage_and_measure(class_totals, "class-links"), "class", "node"
    )
    return (
        member_totals.selectExpr(
            "node", "total - if(meets_itself, weight, 0) links", "center AS partner"
        )
        .union(memberships.selectExpr("node", "0", "center"))
        .union(class_pairs.selectExpr("other", "0", "center"))
    )


def _compute_pairwise_links(
    members: DataFrame, class_pairs: DataFrame, threshold: float, tile_size: Column
) -> DataFrame:
    """Return (node, links, partner) rows by comparing all vectors of each class pair.

    The class with the larger total weight (`host`) supplies the base vectors, and the other
    supplies the queries.
    """

    def count_tile_links(tile: pa.Table) -> pa.Table:
        base, queries = split_tile(tile)
        is_link = (
            to_normalized_matrix(base) @ to_normalized_matrix(queries).T >= threshold
        )
        is_link &= base["node"].to_numpy()[:, None] != queries["node"].to_numpy()
        # Avoid double counting: within a class, every vector also appears as a query.
        is_cross_class = queries["class"].to_numpy() != queries["host"].to_numpy()
        base_links = is_link @ (queries["weight"].to_numpy() * is_cross_class)
        links = np.append(base_links, base["weight"].to_numpy() @ is_link)
        linked_nodes = np.append(base["node"], queries["node"])[links > 0]
        partner = np.full(len(linked_nodes), base["center"][0].as_py())
        return pa.table(
            {"node": linked_nodes, "links": links[links > 0], "partner": partner}
        )

    ordered_pair_expr = (
        "if(total >= other_total, array(class, other_class), array(other_class, class))"
    )
    ordered_pairs = class_pairs.selectExpr(f"{ordered_pair_expr} AS ends")
    ordered_pairs = ordered_pairs.selectExpr("ends[0] AS host", "ends[1] AS class")
    base_df, query_df = (
        skew_safe_join(members, *stage_and_measure(side, "roles"), "class", "node")
        for side in (
            ordered_pairs.selectExpr("host", "host AS class").distinct(),
            ordered_pairs,
        )
    )
    tiles = assign_tiles(base_df, query_df, ["host"], "node", tile_size).groupBy(
        "host", "tile"
    )
    return tiles.applyInArrow(count_tile_links, "node long, links long, partner long")
