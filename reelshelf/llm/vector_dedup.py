"""Near-duplicate embedding detection using range search on a single-layer proximity graph.

1. Collapse identical vectors into one weighted node.
2. Partition the nodes into overlapping shards of bounded size, with one home shard per node. A
   dense cluster of near-duplicates is represented in the shards by its center only, and
   `vector_crowds` counts its links. The cluster's other nodes are called followers.
3. Build a graph per shard with robust pruning, then merge each node's adjacency lists.
4. Search for each node, starting from the medoids of its shards. When a match also belongs to
   other shards, continue the search in those, until no unvisited shards are reached.
5. Repeat a sample of the searches by brute force to estimate recall.

Each shard returns link counts for its home nodes and a spanning forest instead of all linked pairs.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelshelf.llm.arrays import flatten_lists, to_list_array, lengths_to_offsets
from reelshelf.llm.runtime import (
    make_batch_udf,
    broadcast_if_small,
    assign_tiles,
    materialize_lookup,
    stage,
    stage_and_measure,
    stage_settings,
)
from reelshelf.llm.vector_crowds import choose_centers, find_dense_cluster_links
from reelshelf.llm.vector_graph import (
    VISITS_SCHEMA,
    to_normalized_matrix,
    build_pruned_adjacency,
    search_shard,
    split_tile,
    l2_normalize,
)
from reelshelf.operators.frames import union_all
from reelshelf.operators.graphs import connected_components
from reelshelf.operators.ordered import add_row_numbers
from reelshelf.operators.ranking import top_per_group
from reelshelf.sources.scratch import release_scratch_tables

TARGET_RECALL = 0.9

_MOST_PIVOTS = 64
_log = logging.getLogger(__name__)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    shard_size: int = 1000,
    audit_every: int = 100,
) -> DataFrame:
    """Find near-duplicates in `embeddings` (vec_id, embedding, label).

    Vectors with the same label and dimension are linked if the search finds them with a cosine
    similarity of at least `threshold`. Identical vectors are always linked. A vector is never
    linked if its label is null, or if it is null, empty, all zeros, or has a null or non-finite
    element. Repeated rows count as ordinary duplicates. A row with a null `vec_id` can link other
    rows, but never supplies a component ID and is never kept.

    Returns one row per input row, with these columns:
        vec_id: The input ID.
        n_links: The number of links to other rows.
        component_id: The smallest ID in the row's connected component.
        kept: Whether `vec_id` equals `component_id`.
        recall: The fraction of `audited_links` that was found, or null if there are none.
        audited_links: The exact link count for vectors whose ID is divisible by `audit_every`.

    Other input columns are ignored, and empty input produces empty output.

    The cost of a cluster of near-duplicates is linear in its size. Its vectors are compared
    pairwise, across tasks, only where their similarity is too close to the threshold to infer.
    """
    if not 0 < threshold <= 1 or shard_size < 8:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shard_size at least 8"
        )
    rows, nodes = _build_rows_and_nodes(embeddings, audit_every)
    # Size each block to fit a whole shard, or all of a shard's pivots, with headroom.
    share = F.lit(1 / (2 * max(shard_size, _MOST_PIVOTS)))
    with _build_overlapping_shards(nodes, threshold, shard_size, share) as (
        members,
        followers,
    ):
        followers, n_followers = stage_and_measure(followers, "followers")
        adjacency = stage(_merge_neighbor_lists(members), "adjacency-lists")
    radii = followers.groupBy(F.col("center").alias("node")).agg(
        F.max("angle").alias("radius")
    )
    graph = nodes.select("node", "vector", "weight").join(adjacency, "node")
    graph = stage(graph.join(radii, "node", "left"), "vector-graph")
    release_scratch_tables(adjacency)
    links = visits = _search(graph, threshold, share)
    release_scratch_tables(graph)
    if n_followers:
        candidates = visits.select(F.col("node").alias("center"), F.inline("near"))
        links = union_all(
            [
                visits,
                find_dense_cluster_links(
                    nodes, followers, candidates, threshold, share
                ),
            ]
        )

    link_counts = links.groupBy("node").agg(F.sum("links").alias("found"))
    edges = links.select(F.col("node").alias("src"), F.explode("partners").alias("dst"))
    node_results = stage(
        nodes.drop("vector")
        .join(link_counts, "node")
        .join(connected_components(edges), "node", "left")
        .withColumn("component", F.coalesce("component", "node")),
        "searched-nodes",
    )
    recall, audited_links = _estimate_recall(nodes, node_results, threshold, share)
    component_ids = node_results.groupBy("component").agg(
        F.min("first_id").alias("smallest_id")
    )
    node_lookup = materialize_lookup(
        node_results.join(
            materialize_lookup(component_ids, "component-names"), "component"
        ),
        "named-nodes",
    )
    release_scratch_tables(nodes, followers, node_results)
    return rows.join(node_lookup, ["space", "digest"], "left").selectExpr(
        "vec_id",
        "nvl(found + weight - 1, 0) AS n_links",
        "nvl(smallest_id, vec_id) AS component_id",
        "nvl(vec_id = component_id, false) AS kept",
        f"double({'NULL' if recall is None else recall}) AS recall",
        f"{audited_links}L AS audited_links",
    )


def _build_rows_and_nodes(
    embeddings: DataFrame, audit_every: int
) -> tuple[DataFrame, DataFrame]:
    """Return rows (vec_id, space, digest) and one numbered node per distinct unit vector and space.

    `space` is a hash of the label and dimension. `digest` is null for vectors that can't be linked.
    """

    def hash_vector(vector: np.ndarray) -> bytes | None:
        is_valid = vector.any() and np.isfinite(vector).all()
        return xxhash.xxh3_128_digest(l2_normalize(vector)) if is_valid else None

    def hash_batch(vectors: pa.Array) -> pa.Array:
        values, offsets = flatten_lists(vectors)
        return pa.array(map(hash_vector, np.split(values, offsets[1:-1])), pa.binary())

    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    vector = F.when(F.col("label").isNotNull(), vector)
    digest = make_batch_udf(embeddings.sparkSession, hash_batch, "binary")(vector)
    rows = embeddings.select(
        "vec_id", F.xxhash64("label", F.size(vector)), digest, vector
    )
    rows = stage(rows.toDF("vec_id", "space", "digest", "vector"), "vectors")
    distinct_vectors = (
        rows.filter("digest IS NOT NULL")
        .groupBy("space", "digest")
        .agg(
            F.first("vector").alias("vector"),
            F.count("*").alias("weight"),
            F.min("vec_id").alias("first_id"),
            F.some(F.col("vec_id") % audit_every == 0).alias("is_audited"),
        )
    )
    with stage_settings(embeddings.sparkSession):
        nodes = add_row_numbers(distinct_vectors, ["digest", "space"], "node")
    row_keys = stage(rows.drop("vector"), "vector-rows")
    release_scratch_tables(rows)
    return row_keys, nodes


@contextmanager
def _build_overlapping_shards(
    nodes: DataFrame, threshold: float, shard_size: int, share: Column
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the shard members (shard, node, vector, weight, is_home) and the cluster followers.

    Shards with more than `shard_size` rows are repeatedly split around sampled pivots, so dense
    regions get more pivots. Each row is assigned to its nearest pivot, and home rows are also
    replicated to the second nearest. A row linked to a dense cluster's center becomes a follower,
    and the center replaces its replicas.
    """
    rows = nodes.selectExpr(
        "space AS shard",
        "node",
        "vector",
        "weight",
        "true AS is_home",
        "false AS is_center",
    )
    schema = ", ".join(
        map(" ".join, [*rows.dtypes, ("pivot", "long"), ("angle", "double")])
    )
    followers = [
        rows.selectExpr("node", "vector", "weight", "node center", "0D angle").limit(0)
    ]
    final_shards, scratch_tables = [], []
    for depth in count():
        sizes = rows.groupBy("shard").count().filter(F.col("count") > shard_size)
        sizes, n_oversized = stage_and_measure(sizes, "large-shards")
        if not n_oversized:
            break
        sizes = broadcast_if_small(sizes, n_oversized)
        final_shards.append(rows.join(sizes, "shard", "left_anti"))
        oversized = rows.join(sizes, "shard")
        sampled = top_per_group(
            oversized, ["shard"], [F.xxhash64("node", F.lit(depth))], _MOST_PIVOTS
        )
        pivots = sampled.filter(f"position <= ceil(4 * count / {shard_size})").drop(
            "position"
        )
        tiles = assign_tiles(oversized, pivots, ["shard"], "node", share).groupBy(
            "shard", "tile"
        )
        assignments = tiles.applyInArrow(
            lambda tile: _split_by_pivots(*split_tile(tile), threshold), schema
        )
        assignments, n_followers = stage_and_measure(
            assignments, "shards", "count(angle)"
        )
        scratch_tables.append(assignments)
        rows = assignments.filter("angle IS NULL").withColumn(
            "shard", F.xxhash64("shard", "pivot")
        )
        rows = rows.drop("pivot", "angle")
        if n_followers:
            new_followers = assignments.filter("angle IS NOT NULL")
            followers.append(
                new_followers.selectExpr(
                    "node", "vector", "weight", "pivot center", "angle"
                )
            )
            center_lookup = broadcast_if_small(
                followers[-1].select("node", "center"), n_followers
            )
            rows = stage(
                _replace_followers_with_centers(
                    union_all([*final_shards, rows]), center_lookup, nodes
                ),
                "shards",
            )
            final_shards = []
            scratch_tables.append(rows)
    yield union_all([*final_shards, rows]).drop("is_center"), union_all(followers)
    release_scratch_tables(*scratch_tables)


def _replace_followers_with_centers(
    rows: DataFrame, followers: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Remove `followers` from each shard, adding one replica of their center if it is missing."""
    required_centers = (
        rows.join(followers, "node").selectExpr("shard", "center AS node").distinct()
    )
    existing = rows.select("shard", "node")
    missing_centers = materialize_lookup(
        required_centers.join(existing, required_centers.columns, "left_anti"),
        "stand-ins",
    )
    replicas = nodes.join(missing_centers, "node").withColumns(
        {"is_home": F.lit(False), "is_center": F.lit(False)}
    )
    return rows.join(followers, "node", "left_anti").unionByName(
        replicas.select(rows.columns)
    )


def _split_by_pivots(rows: pa.Table, pivots: pa.Table, threshold: float) -> pa.Table:
    """Assign a `pivot` to each row and new replica. Followers also get their `angle` to it."""
    centers = pivots.filter(choose_centers(pivots, threshold))

    def get_follower_mask(table: pa.Table) -> np.ndarray:
        if not len(centers):
            return np.zeros(len(table), bool)
        is_eligible = table["is_home"].to_numpy() & ~table["is_center"].to_numpy()
        is_eligible &= ~np.isin(table["node"], centers["node"])
        return is_eligible & (
            (to_normalized_matrix(table) @ to_normalized_matrix(centers).T).max(axis=1)
            >= threshold
        )

    pivots = pivots.filter(~get_follower_mask(pivots))
    is_follower = get_follower_mask(rows)
    cosines = to_normalized_matrix(rows) @ to_normalized_matrix(pivots).T
    # Break ties randomly so that even indistinguishable vectors are spread across pivots.
    noise = np.random.default_rng(rows["node"][0].as_py()).random(cosines.shape)
    scores = cosines + 1e-12 * noise
    is_excluded = is_follower[:, None] & ~np.isin(pivots["node"], centers["node"])
    nearest = np.arange(len(rows)), np.where(is_excluded, -np.inf, scores).argmax(
        axis=1
    )
    angles, scores[nearest] = np.arccos(cosines[nearest].clip(-1, 1)), -np.inf

    is_home = rows["is_home"].to_numpy()
    is_center = rows["is_center"].to_numpy() | np.isin(rows["node"], centers["node"])
    replica_indices = np.flatnonzero(is_home & (len(pivots) > 1))
    pivot_indices = np.append(nearest[1], scores[replica_indices].argmax(axis=1))
    replica_padding = np.zeros(len(replica_indices), bool)
    output_rows = rows.take(np.append(np.arange(len(rows)), replica_indices))
    return pa.table(
        {
            **{
                name: output_rows[name]
                for name in ("shard", "node", "vector", "weight")
            },
            "is_home": np.append(is_home, replica_padding),
            "is_center": np.append(is_center, replica_padding),
            "pivot": pivots["node"].take(pivot_indices),
            "angle": pa.array(
                np.append(angles, replica_padding),
                mask=~np.append(is_follower, replica_padding),
            ),
        }
    )


def _merge_neighbor_lists(members: DataFrame) -> DataFrame:
    """Return each `node` with its `shards`, `home` shard and `neighbors` merged across shards."""

    def build_neighbor_lists(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        edges = build_pruned_adjacency(to_normalized_matrix(shard))
        neighbor_ids = shard["node"].to_numpy()[edges.nonzero()[1]]
        neighbors = to_list_array(lengths_to_offsets(edges.sum(axis=1)), neighbor_ids)
        return shard.select(["shard", "node", "is_home"]).append_column(
            "neighbors", neighbors
        )

    neighbor_lists = members.groupBy("shard").applyInArrow(
        build_neighbor_lists,
        "shard long, node long, is_home boolean, neighbors array<long>",
    )
    # A node has one list per split level, and a cluster center has one per surrounding shard.
    return neighbor_lists.groupBy("node").agg(
        F.array_distinct(F.flatten(F.collect_list("neighbors"))).alias("neighbors"),
        F.collect_list("shard").alias("shards"),
        F.max_by("shard", "is_home").alias("home"),
    )


def _search(graph: DataFrame, threshold: float, share: Column) -> DataFrame:
    """Search for every node and return one `VISITS_SCHEMA` row per node and visited shard."""

    def search_own_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        return search_shard(
            shard.append_column("entry", shard["node"]), shard, threshold
        )

    members = graph.withColumn("shard", F.explode("shards"))
    members = members.withColumn("is_home", F.col("shard") == F.col("home"))
    visits = [
        stage(
            members.groupBy("shard").applyInArrow(search_own_shard, VISITS_SCHEMA),
            "visits",
        )
    ]
    while True:
        frontier, frontier_size = stage_and_measure(
            visits[-1]
            .select("node", F.inline("onward"))
            .groupBy("node", "shard")
            .agg(F.min("entry").alias("entry"))
            .join(union_all(visits), ["node", "shard"], "left_anti"),
            "onward-visits",
        )
        if not frontier_size:
            return union_all(visits)
        frontier = broadcast_if_small(frontier, frontier_size)
        queries = graph.select("node", "vector", "radius").join(frontier, "node")
        tiles = assign_tiles(queries, members, ["shard"], "node", share).groupBy(
            "shard", "tile"
        )
        new_visits = tiles.applyInArrow(
            lambda tile: search_shard(*split_tile(tile), threshold), VISITS_SCHEMA
        )
        visits.append(stage(new_visits, "visits"))


def _estimate_recall(
    nodes: DataFrame, node_results: DataFrame, threshold: float, share: Column
) -> tuple[float | None, int]:
    """Return the recall on the audited nodes and their exact link count, found by brute force."""

    def count_links(tile: pa.Table) -> pa.Table:
        queries, candidates = split_tile(tile)
        is_link = (
            to_normalized_matrix(queries) @ to_normalized_matrix(candidates).T
            >= threshold
        )
        is_link &= queries["node"].to_numpy()[:, None] != candidates["node"].to_numpy()
        return pa.table(
            {"links": [is_link.sum(axis=0) @ candidates["weight"].to_numpy()]}
        )

    columns = ["space", "node", "vector", "weight"]
    audited_nodes = nodes.filter("is_audited").select(columns)
    tiles = assign_tiles(audited_nodes, nodes.select(columns), ["space"], "node", share)
    exact_counts = tiles.groupBy("space", "tile").applyInArrow(
        count_links, "links long"
    )
    true_links = exact_counts.agg(F.sum("links")).first()[0]
    if not true_links:
        return None, 0
    recall = (
        node_results.filter("is_audited").agg(F.sum("found")).first()[0] / true_links
    )
    if recall < TARGET_RECALL:
        _log.warning(
            "the search found only %.1f%% of the links; raise shard_size", 100 * recall
        )
    return recall, true_links
