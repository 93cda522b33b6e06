"""Iterative graph algorithms built on joins and aggregations. Node ids are 64-bit integers.

A node's full adjacency list is never collected, so high-degree nodes are safe. Each iteration is
materialized to shared storage, which keeps query plans short and limits recomputation after an
executor failure to part of one iteration.
"""

import heapq
from collections import defaultdict
from collections.abc import Callable
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshelf.operators.frames import union_all
from reelshelf.operators.ordered import add_row_numbers
from reelshelf.operators.skew import prepare_for_skew_join
from reelshelf.sources.scratch import (
    materialize,
    materialize_and_measure,
    release_scratch_tables,
)

_STEPS_PER_PASS = 10

# Arrow batches that a task processes at a time: five million edges at Spark's default batch size.
_BATCHES_PER_CHUNK = 500

_LINKS_PER_SLICE = 250_000

# How an iteration of `nearest_sources` keeps or extends a link, given the paths into its `src`.
_KEPT_LINK = """
    CASE WHEN ways_in > 1 THEN struct(src, struct(steps, label, false AS is_new) AS rank) END
"""
_EXTENDED_LINK = """
    CASE WHEN ways_in = 1 OR way_in.src IS NULL
    THEN struct(
        way_in.src, struct(steps + way_in.steps AS steps, way_in.label, true AS is_new) AS rank
    ) END
"""


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node connected to another by undirected `edges` (src, dst).

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node
    into its neighbor with the lowest hash. The graph shrinks by a constant factor, so even a long
    chain takes a logarithmic number of iterations and the total work is linear.
    """
    merges = _contract_graph(edges, _rewire_local_stars)
    return _build_lineages(merges).select(
        "node", F.col("lineage")[0].alias("component")
    )


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return (node, steps, label) for `sources` (node, label) and every node reachable from them.

    `steps` is the shortest-path distance along `edges` (src, dst) from any source, and `label` is
    the smallest label among the sources at that distance.

    Paths are rows (src, dst, steps, label). A path with a null `src` starts at a source; the rest
    are links between nodes. Each iteration extends the source paths by one edge, as in
    breadth-first search. It also contracts every node with in-degree 1, which halves each chain,
    so a chain of n nodes takes about log n iterations. A reached node with no remaining links is
    final and is excluded from later iterations.

    If three iterations don't halve the link count, the remaining nodes have multiple incoming
    paths. Neighboring links are then grouped into partitions of bounded size, and every later
    iteration also runs a full search within each partition. A path then takes one iteration per
    partition crossed instead of one per edge.
    """
    links = edges.selectExpr("src", "dst", "1L AS steps")
    source_paths = sources.selectExpr("node AS dst", "0L AS steps", "label")
    paths = links.unionByName(source_paths, allowMissingColumns=True)
    # Converged when no links remain, or when no source path was added or improved.
    not_converged = F.expr("some(src IS NOT NULL) AND some(src IS NULL AND is_new)")
    metrics = F.array(not_converged.cast("long"), F.count("src"))
    final_paths = []
    to_release = []
    partitioned_links = []
    link_counts = []
    while True:
        shortened, (should_continue, link_count) = materialize_and_measure(
            _shorten_paths(paths), "paths", metrics
        )
        link_counts.append(link_count)
        release_scratch_tables(*to_release)
        if not should_continue:
            break
        final_paths.append(materialize(shortened.filter("is_final"), "final-paths"))
        paths = shortened.filter("NOT is_final")
        to_release = [shortened]
        if (
            not partitioned_links
            and len(link_counts) > 3
            and 2 * link_count > link_counts[-4]
        ):
            partitioned_links.append(
                _partition_by_locality(paths.filter("src IS NOT NULL"), link_count)
            )
        if partitioned_links:
            to_release.append(
                materialize(
                    _search_slices(*partitioned_links, paths.filter("src IS NULL")),
                    "paths",
                )
            )
            paths = union_all([paths, to_release[-1]])
    release_scratch_tables(*partitioned_links)
    reached = union_all([*final_paths, shortened.filter("src IS NULL")])
    shortest = reached.groupBy("dst").agg(
        F.min(F.struct("steps", "label")).alias("best")
    )
    return shortest.selectExpr("dst AS node", "best.*")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return the PageRank (node, score) of each destination node in `edges` (src, dst, share).

    score(t) = 1 - damping + damping * sum(score(s) * share), so all other nodes score
    `1 - damping`. A node's outgoing shares must sum to at most 1.

    Each score has a relative error of at most `tolerance`. Scores converge from below, and if none
    grew by more than a fraction g over the second half of the steps, the remaining relative error
    is at most g * g / (1 - g).
    """
    base_score = 1 - damping
    edges = materialize(edges, "edges")
    incoming_sum = F.sum(F.coalesce("score", F.lit(base_score)) * F.col("share"))
    next_score = (base_score + damping * incoming_sum).alias("score")
    target = F.col("dst").alias("src")

    def propagate_scores(scores: DataFrame, num_steps: int) -> DataFrame:
        # The output is already partitioned by the next join key, so each step needs one shuffle.
        for _ in range(num_steps):
            contributions = edges.join(
                scores.select("src", "score").hint("shuffle_hash"), "src", "left"
            )
            scores = contributions.groupBy(target).agg(next_score)
        return scores

    # The first step gives every node the base score, so the second needs no join.
    initial_scores = (
        edges.withColumn("score", F.lit(base_score)).groupBy(target).agg(next_score)
    )
    history = [
        materialize(propagate_scores(initial_scores, _STEPS_PER_PASS - 2), "scores")
    ]
    while True:
        halfway_scores = history[(len(history) - 1) // 2].selectExpr(
            "src", "score AS halfway"
        )
        scores, growth = materialize_and_measure(
            propagate_scores(history[-1], _STEPS_PER_PASS).join(halfway_scores, "src"),
            "scores",
            F.expr("max(score / halfway - 1)"),
        )
        if growth is None or growth * growth <= tolerance * (1 - growth):
            release_scratch_tables(edges, *history)
            return scores.selectExpr("src AS node", "score")
        history.append(scores)
        release_scratch_tables(*history[: (len(history) - 1) // 2])


def _contract_graph(
    edges: DataFrame, rewire: Callable[[DataFrame, int], DataFrame]
) -> list[DataFrame]:
    """Contract the graph until no edges remain, returning each iteration's (node, component) map.

    `rewire` takes the distinct edges and the iteration's seed, and must return edges whose `dst`
    is the endpoint with the lower hash.
    """
    merges, to_release = [], []
    for seed in count():
        pairs = edges.filter("src != dst").selectExpr(
            "least(src, dst)", "greatest(src, dst)"
        )
        rewired = rewire(pairs.distinct().toDF("src", "dst"), seed)
        edges, edge_count = materialize_and_measure(rewired, "edges", F.count("*"))
        release_scratch_tables(*to_release)
        to_release = [edges]
        if merges and not edge_count:
            release_scratch_tables(edges)
            return merges
        lowest_neighbor = F.min_by("dst", F.xxhash64("dst", F.lit(seed))).alias(
            "component"
        )
        endpoints = edges.withColumn("node", F.explode(F.array("src", "dst")))
        merges.append(
            materialize(endpoints.groupBy("node").agg(lowest_neighbor), "merges")
        )
        for endpoint in ("src", "dst"):
            relabeled = edges.join(merges[-1].toDF(endpoint, "merged"), endpoint)
            edges = relabeled.drop(endpoint).withColumnRenamed("merged", endpoint)


def _build_lineages(merges: list[DataFrame]) -> DataFrame:
    """Return each `node` with its `lineage`: the components it was merged into, latest first."""
    lineages = merges[-1].selectExpr("node", "array(component) AS lineage")
    for mapping in reversed(merges[:-1]):
        joined = mapping.join(lineages.toDF("component", "later"), "component", "left")
        lineages = joined.selectExpr(
            "node", "nvl(later, array()) || array(component) AS lineage"
        )
    return lineages


def _partition_by_locality(links: DataFrame, size: int) -> DataFrame:
    """Add a sort position, `place`, that clusters `links` whose nodes merge early in contraction."""

    def orient_by_hash(edges: DataFrame, seed: int) -> DataFrame:
        is_oriented = f"xxhash64(src, {seed}) > xxhash64(dst, {seed})"
        return edges.selectExpr(
            f"if({is_oriented}, src, dst) AS src", f"if({is_oriented}, dst, src) AS dst"
        )

    if size <= _LINKS_PER_SLICE:
        # All links fit in one partition, so their order doesn't matter.
        return materialize(links.withColumn("place", F.lit(0)), "links")
    merges = _contract_graph(links, orient_by_hash)
    with_lineage = links.select("src", "dst", "steps").join(
        _build_lineages(merges).toDF("src", "at"), "src"
    )
    numbered = add_row_numbers(with_lineage, ["at", "src", "dst"], "place")
    release_scratch_tables(*merges)
    return numbered


def _search_slices(links: DataFrame, source_paths: DataFrame) -> DataFrame:
    """Extend `source_paths` to the shortest paths (dst, steps, label) within each partition."""

    # Nested so that it is pickled by value and executors don't need to import this package.
    def run_dijkstra(partition: pa.Table) -> pa.Table:
        adjacency = defaultdict(list)
        queue = []
        shortest = {}
        columns = partition.select(
            ["src", "dst", "length", "steps", "label"]
        ).to_pydict()
        for src, dst, length, steps, label in zip(*columns.values()):
            adjacency[src].append((dst, length))
            if steps is not None:
                heapq.heappush(queue, (steps + length, label, dst))
        while queue:
            steps, label, node = heapq.heappop(queue)
            if node not in shortest:
                shortest[node] = (node, steps, label)
                for dst, length in adjacency[node]:
                    heapq.heappush(queue, (steps + length, label, dst))
        paths = np.array(list(shortest.values()), np.int64).reshape(-1, 3)
        return pa.table(list(paths.T), ["dst", "steps", "label"])

    partitioned = links.selectExpr(
        f"place DIV {_LINKS_PER_SLICE} slice", "src", "dst", "steps length"
    )
    joined = partitioned.join(
        source_paths.selectExpr("dst AS src", "steps", "label"), "src", "left"
    )
    return joined.groupBy("slice").applyInArrow(
        run_dijkstra, "dst long, steps long, label long"
    )


def _rewire_local_stars(edges: DataFrame, seed: int) -> DataFrame:
    """Rewire each partition-local component into a star whose `dst` is its lowest-hash node.

    This preserves the components and adds no edges. Once the graph is small, it eliminates all
    remaining iterations.
    """

    # Nested so that it is pickled by value and executors don't need to import this package.
    def rewire(batches):
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            src, dst, *hashes = (
                c.to_numpy() for c in pa.Table.from_batches(chunk).columns
            )
            # Assign dense, 0-based node indices in hash order.
            endpoints = np.concatenate([src, dst])
            hash_order = np.lexsort((endpoints, np.concatenate(hashes)))
            is_new_node = np.append(
                True, endpoints[hash_order[1:]] != endpoints[hash_order[:-1]]
            )
            nodes = endpoints[hash_order[is_new_node]]
            node_indices = np.empty_like(endpoints)
            node_indices[hash_order] = np.cumsum(is_new_node) - 1

            # Union-find: attach each edge's higher endpoint to the lower one and compress paths,
            # until the endpoints of every edge share a root.
            parent = np.arange(len(nodes))
            pairs = node_indices.reshape(2, -1)
            while pairs.size:
                np.minimum.at(parent, pairs.max(axis=0), pairs.min(axis=0))
                while not np.array_equal(parent, parent[parent]):
                    parent = parent[parent]
                pairs = parent[pairs]
                pairs = pairs[:, pairs[0] != pairs[1]]
            is_leaf = nodes != nodes[parent]
            yield pa.record_batch(
                [nodes[is_leaf], nodes[parent[is_leaf]]], names=["src", "dst"]
            )

    hash_cols = {
        f"{endpoint}_hash": F.xxhash64(endpoint, F.lit(seed))
        for endpoint in ("src", "dst")
    }
    return edges.withColumns(hash_cols).mapInArrow(rewire, "src long, dst long")


def _shorten_paths(paths: DataFrame) -> DataFrame:
    """Run one iteration of `nearest_sources`, flagging added or improved paths with `is_new`."""
    endpoints = paths.selectExpr(
        "stack(2, dst, struct(src, steps, label), src, NULL) AS (dst, way_in)"
    )
    # Nulls sort first, so `min(way_in)` selects the source path if the node has one.
    incoming = (
        endpoints.groupBy("dst")
        .agg(
            *map(
                F.expr,
                ["min(way_in) way_in", "count(way_in) ways_in", "count(*) mentions"],
            )
        )
        .filter("ways_in > 0")
    )
    source_paths = incoming.filter("way_in.src IS NULL").selectExpr(
        "way_in.src",
        "dst",
        "mentions = 1 AS is_final",
        "struct(way_in.steps, way_in.label, false AS is_new) AS rank",
    )
    links = (
        paths.join(
            prepare_for_skew_join(incoming.withColumnRenamed("dst", "src")), "src"
        ).selectExpr(
            "dst", "false AS is_final", f"inline(array({_KEPT_LINK}, {_EXTENDED_LINK}))"
        )
        # Self-loops never shorten a path, and lengths in a closed cycle would double indefinitely.
        .filter(f"src IS DISTINCT FROM dst AND rank.steps < {2**62}")
    )
    return (
        source_paths.unionByName(links)
        .groupBy("src", "dst", "is_final")
        .agg(F.expr("min(rank) AS rank"))
        .selectExpr("src", "dst", "is_final", "rank.*")
    )
