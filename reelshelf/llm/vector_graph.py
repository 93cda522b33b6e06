"""Build and search the proximity graph for a single bounded-size shard of unit vectors."""

import math

import numpy as np
import pyarrow as pa

from reelshelf.llm.arrays import flatten_lists, to_list_array, lengths_to_offsets

# Upper bound on the floating-point error accumulated over a few angles, in radians.
ANGLE_ERROR = 1e-6
VISITS_SCHEMA = """
    node long, shard long, links long, partners array<long>,
    near array<struct<other: long, apart: double>>, onward array<struct<shard: long, entry: long>>
"""

_DEGREE = 16
_CANDIDATES = 48
# Random edges keep a search from being trapped in a tight cluster.
_SHORTCUTS = 2
# Prune an edge if an already selected neighbor is closer to its target by this factor.
_ALPHA = 1.2
_BEAM_WIDTH = 8
_QUERY_BATCH_SIZE = 128


def to_normalized_matrix(table: pa.Table) -> np.ndarray:
    """Return the vectors as an L2-normalized float64 matrix. Tables store the original values."""
    return l2_normalize(flatten_lists(table["vector"])[0].reshape(len(table), -1))


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= abs(vectors).max(axis=-1, keepdims=True)
    return vectors / np.sqrt(np.square(vectors).sum(axis=-1, keepdims=True))


def split_tile(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split a tile into its left and right rows, each sorted by node."""
    tile = tile.sort_by("node")
    is_left = tile["is_left"].to_numpy()
    return tile.filter(is_left), tile.filter(~is_left)


def build_pruned_adjacency(vectors: np.ndarray) -> np.ndarray:
    """Build a symmetric adjacency matrix using robust pruning (Subramanya et al., 2019)."""
    n_nodes = len(vectors)
    distances = np.sqrt(np.maximum(2 - 2 * vectors @ vectors.T, 0))
    np.fill_diagonal(distances, 0)
    nodes = np.arange(n_nodes)[:, None]
    candidates = np.argsort(distances, axis=1)[:, : _CANDIDATES + 1]
    edge_lengths = distances[nodes, candidates]
    is_eligible = candidates != nodes

    edges = np.zeros((n_nodes, n_nodes), bool)
    for _ in range(_DEGREE):
        rows = np.flatnonzero(is_eligible.any(axis=1))
        nearest = candidates[rows, is_eligible[rows].argmax(axis=1)]
        edges[rows, nearest] = True
        is_eligible[rows] &= (
            _ALPHA * distances[nearest[:, None], candidates[rows]] > edge_lengths[rows]
        )
    edges[
        nodes, np.random.default_rng(0).integers(n_nodes, size=(n_nodes, _SHORTCUTS))
    ] = True
    return edges | edges.T


def medoid(vectors: np.ndarray) -> int:
    return int(np.argmax(vectors @ vectors.sum(axis=0)))


def range_search(
    vectors: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    expansion_thresholds: np.ndarray,
) -> np.ndarray:
    """Return each query's cosine similarity to the nodes it visits, and -inf for all others.

    All queries advance in lockstep, starting from the medoid and their own entry point. A greedy
    beam search first converges on each query. The search then keeps expanding nodes whose
    similarity meets the query's expansion threshold, so the number of results is not capped.
    """
    cosines = np.full((len(queries), len(vectors)), -np.inf)
    unexpanded = cosines.copy()
    is_unvisited = np.ones(cosines.shape, bool)

    def visit_nodes(rows: np.ndarray, is_reached: np.ndarray) -> None:
        row_indices, nodes = np.nonzero(is_reached & is_unvisited[rows])
        pairs = rows[row_indices], nodes
        if 32 * len(nodes) > is_reached.size:
            # With this many pairs, one matrix multiplication is cheaper than per-pair dot products.
            unique_nodes, inverse = np.unique(nodes, return_inverse=True)
            pair_cosines = (queries[rows] @ vectors[unique_nodes].T)[
                row_indices, inverse
            ]
        else:
            pair_cosines = np.einsum("ij,ij->i", queries[pairs[0]], vectors[nodes])
        cosines[pairs] = unexpanded[pairs] = pair_cosines
        is_unvisited[pairs] = False

    rows, is_entry = np.arange(len(queries)), np.zeros(cosines.shape, bool)
    is_entry[rows, entry_points] = is_entry[:, medoid(vectors)] = True
    visit_nodes(rows, is_entry)
    beams = np.full((len(queries), _BEAM_WIDTH), -np.inf)
    while len(rows):
        best = unexpanded[rows].argmax(axis=1)
        worst = beams[rows].argmin(axis=1)
        is_active = unexpanded[rows, best] > beams[rows, worst]
        rows, best, worst = rows[is_active], best[is_active], worst[is_active]
        beams[rows, worst], unexpanded[rows, best] = unexpanded[rows, best], -np.inf
        visit_nodes(rows, edges[best])

    while (should_expand := unexpanded >= expansion_thresholds[:, None]).any():
        unexpanded[should_expand] = -np.inf
        rows, nodes = np.flatnonzero(should_expand.any(axis=1)), np.flatnonzero(
            should_expand.any(axis=0)
        )
        visit_nodes(
            rows,
            np.matmul(should_expand[rows][:, nodes], edges[nodes], dtype=np.float32)
            > 0,
        )
    return cosines


def search_shard(queries: pa.Table, shard: pa.Table, threshold: float) -> pa.Table:
    """Search a shard and return one `VISITS_SCHEMA` row per query.

    `links` is the total weight of the home nodes linked to the query, and `partners` holds enough
    links to preserve the connected components. Pairs involving a dense cluster's center are only
    listed as candidates in `near`. `onward` lists all shards of the matched nodes, where the
    search continues.
    """
    node_ids = shard["node"].to_numpy()
    query_ids = queries["node"].to_numpy()
    max_angle = math.acos(threshold)
    radii = shard["radius"].to_numpy()
    query_radii = queries["radius"].to_numpy()[:, None]
    has_no_center = np.isnan(query_radii) & np.isnan(radii)
    radii = np.nan_to_num(radii)
    query_radii = np.nan_to_num(query_radii)
    # If two clusters are close enough to link, the wider one's search reaches the other's center.
    cosines = _range_search_shard(
        queries, shard, np.cos(np.minimum(2 * (max_angle + query_radii[:, 0]), np.pi))
    )
    cosines[query_ids[:, None] == node_ids] = -np.inf
    is_link = has_no_center & (cosines >= threshold)

    rows, nodes = np.nonzero(~has_no_center & np.isfinite(cosines))
    angles = np.arccos(cosines[rows, nodes].clip(-1, 1))
    is_candidate = (
        angles <= max_angle + query_radii[rows, 0] + radii[nodes] + ANGLE_ERROR
    )
    rows = rows[is_candidate]
    nodes = nodes[is_candidate]
    angles = angles[is_candidate]
    is_match = is_link.copy()
    is_match[rows, nodes] = True
    return pa.table(
        {
            "node": query_ids,
            "shard": queries["shard"],
            "links": is_link
            @ (shard["weight"].to_numpy() * shard["is_home"].to_numpy()),
            "partners": _select_spanning_links(is_link, node_ids),
            "near": _build_struct_lists(
                len(queries), rows, other=node_ids[nodes], apart=angles
            ),
            "onward": _find_next_shards(is_match, shard),
        }
    )


def _range_search_shard(
    queries: pa.Table, shard: pa.Table, expansion_thresholds: np.ndarray
) -> np.ndarray:
    """Run `range_search` on the subgraph of the merged graph induced by the shard's nodes."""
    node_ids = shard["node"].to_numpy()
    vectors = to_normalized_matrix(shard)
    neighbors, offsets = flatten_lists(shard["neighbors"])
    src = np.repeat(np.arange(len(node_ids)), np.diff(offsets))
    dst = np.searchsorted(node_ids, neighbors)
    is_in_shard = node_ids.take(dst, mode="clip") == neighbors
    edges = np.zeros((len(node_ids), len(node_ids)), bool)
    edges[src[is_in_shard], dst[is_in_shard]] = True
    query_columns = (
        np.searchsorted(node_ids, queries["entry"].to_numpy()),
        to_normalized_matrix(queries),
        expansion_thresholds,
    )
    split_points = range(_QUERY_BATCH_SIZE, len(queries), _QUERY_BATCH_SIZE)
    batches = zip(*(np.split(column, split_points) for column in query_columns))
    return np.concatenate([range_search(vectors, edges, *batch) for batch in batches])


def _select_spanning_links(is_link: np.ndarray, node_ids: np.ndarray) -> pa.Array:
    """Select one link from each query to each component it matches.

    Nodes matched by one query are connected through it, so later queries need only one edge to them.
    """
    partners = [[] for _ in is_link]
    components = np.arange(len(node_ids))
    for row in np.flatnonzero(is_link.any(axis=1)):
        is_linked_root = np.zeros(len(node_ids), bool)
        is_linked_root[components[is_link[row]]] = True
        partners[row] = node_ids[is_linked_root].tolist()
        components[is_linked_root[components]] = is_linked_root.argmax()
    return pa.array(partners, pa.list_(pa.int64()))


def _find_next_shards(is_match: np.ndarray, shard: pa.Table) -> pa.Array:
    """List the shards of each query's matches, with the first match in each as its entry point."""
    shard_ids, offsets = flatten_lists(shard["shards"])
    node_indices = np.repeat(np.arange(len(shard)), np.diff(offsets))
    routes = []
    matched_queries = np.flatnonzero(is_match.any(axis=1))
    matches_by_node = is_match[matched_queries].T.copy()
    for target in np.unique(shard_ids):
        shared_nodes = node_indices[shard_ids == target]
        routed_indices = np.flatnonzero(matches_by_node[shared_nodes].any(axis=0))
        entry_points = shared_nodes[
            matches_by_node[shared_nodes][:, routed_indices].argmax(axis=0)
        ]
        routes.append(
            (
                matched_queries[routed_indices],
                np.full(len(routed_indices), target),
                entry_points,
            )
        )
    rows, targets, entry_points = map(np.concatenate, zip(*routes))
    return _build_struct_lists(
        len(is_match), rows, shard=targets, entry=shard["node"].to_numpy()[entry_points]
    )


def _build_struct_lists(
    n_rows: int, row_indices: np.ndarray, **fields: np.ndarray
) -> pa.Array:
    """Build structs from `fields` and group them by `row_indices` into `n_rows` lists."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    sorted_structs = structs.take(np.argsort(row_indices, kind="stable"))
    return to_list_array(
        lengths_to_offsets(np.bincount(row_indices, minlength=n_rows)), sorted_structs
    )
