"""Test graph algorithms against reference versions on chains, cycles, hubs and random graphs."""

import random
from collections import defaultdict
from itertools import pairwise
from pathlib import Path
from unittest import mock

import numpy as np
import pytest

from reelshelf.operators import graphs
from reelshelf.plans.reports import recommendation_rank
from reelshelf.schemas import KINDS
from reelshelf.sources.scratch import new_scratch_path
from tests.support.comparison import collect_tuples
from tests.support.tables import read_deduplicated_documents


def create_edge_df(spark, edges):
    return spark.createDataFrame(edges, "src long, dst long")


def random_edges(seed: int, nodes: range, count: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [tuple(rng.sample(nodes, 2)) for _ in range(count)]


@pytest.fixture
def passes():
    """Spy on materialize_and_measure to count the passes an algorithm materializes."""
    original = graphs.materialize_and_measure
    with mock.patch.object(graphs, "materialize_and_measure", wraps=original) as spy:
        yield spy


def test_connected_components(spark, spread_out, passes):
    edges = [
        *pairwise(range(2000)),
        *[(-1, spoke) for spoke in range(3000, 4000)],
        *random_edges(1, range(5000, 5300), 160),
        *[(7000, 7001), (7001, 7000), (7001, 7001)],
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        smaller, larger = sorted(
            (component_by_node[src], component_by_node[dst]), key=len
        )
        larger |= smaller
        component_by_node.update(dict.fromkeys(smaller, larger))

    actual = defaultdict(set)
    for node, component in collect_tuples(
        graphs.connected_components(create_edge_df(spark, edges))
    ):
        actual[component].add(node)
    assert {*map(frozenset, actual.values())} == {
        *map(frozenset, component_by_node.values())
    }
    assert passes.call_count <= 14


def breadth_first_search(edges, sources) -> dict[int, tuple[int, int]]:
    successors = defaultdict(list)
    for src, dst in edges:
        successors[src].append(dst)
    frontier = {node: (0, node) for node in sources}
    visited = dict(frontier)
    while frontier:
        candidates = [
            ((distance + 1, label), dst)
            for node, (distance, label) in frontier.items()
            for dst in successors[node]
            if dst not in visited
        ]
        frontier = {
            dst: candidate for candidate, dst in sorted(candidates, reverse=True)
        }
        visited |= frontier
    return visited


def assert_nearest_sources(spark, edges):
    source_nodes = {src for src, _ in edges} - {dst for _, dst in edges}
    sources_df = spark.createDataFrame(
        [(node, node) for node in source_nodes], "node long, label long"
    )
    actual = collect_tuples(
        graphs.nearest_sources(create_edge_df(spark, edges), sources_df)
    )
    assert {
        node: (distance, label) for node, distance, label in actual
    } == breadth_first_search(edges, source_nodes)


def test_nearest_sources_on_random_and_cyclic_graphs(spark):
    graph_specs = [
        (seed, range(100 * seed, 100 * seed + 30), 20 + seed) for seed in range(1, 60)
    ]
    unreachable_cycle_with_tail = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (6, 5)]
    generated_edges = [edge for spec in graph_specs for edge in random_edges(*spec)]
    assert_nearest_sources(spark, [*unreachable_cycle_with_tail, *generated_edges])


def test_long_chain_converges_in_few_passes(spark, passes):
    unreachable_cycle = [*pairwise(range(5000, 5007)), (5006, 5000)]
    assert_nearest_sources(
        spark, [*pairwise(range(2000)), (1999, 1000), *unreachable_cycle]
    )
    assert passes.call_count <= 16


@pytest.mark.parametrize("links_per_slice, most_passes", [(250_000, 16), (1500, 30)])
def test_chain_with_skip_edges_converges_in_few_passes_and_cleans_up_scratch(
    spark, passes, monkeypatch, links_per_slice, most_passes
):
    monkeypatch.setattr(graphs, "_LINKS_PER_SLICE", links_per_slice)
    scratch_dir = Path(new_scratch_path(spark, "probe").removeprefix("file:")).parent
    initial_count = len(list(scratch_dir.glob("paths-*")))
    ids = random.Random(2).sample(range(2000), 2000)
    assert_nearest_sources(spark, [*zip(ids, ids[1:]), *zip(ids, ids[2:])])
    assert passes.call_count <= most_passes
    assert len(list(scratch_dir.glob("paths-*"))) == initial_count + 1


def compute_exact_ranks(documents: dict[int, dict]) -> dict[int, float]:
    index_by_id = {title_id: index for index, title_id in enumerate(documents)}
    weights = np.zeros((len(index_by_id), len(index_by_id)))
    for source_id, document in documents.items():
        for entry in filter(None, document["recommendations"] or []):
            if entry["id"] in index_by_id and entry["id"] != source_id:
                cell = index_by_id[entry["id"]], index_by_id[source_id]
                weights[cell] = max(weights[cell], entry["num_recommendations"] or 0)
    transition_matrix = weights / np.maximum(weights.sum(axis=0), 1)
    scores = np.linalg.solve(
        np.eye(len(index_by_id)) - 0.85 * transition_matrix,
        np.full(len(index_by_id), 0.15),
    )
    return dict(zip(documents, scores))


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir", "empty_dir"])
def test_recommendation_rank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = {
        (kind, title_id): score
        for kind in KINDS
        for title_id, score in compute_exact_ranks(
            read_deduplicated_documents(data_dir, kind)
        ).items()
    }
    actual = {
        (kind, title_id): score
        for kind, title_id, score in collect_tuples(
            recommendation_rank(spark, data_dir)
        )
    }
    assert actual == pytest.approx(expected, rel=0.01)


def test_page_rank_is_within_tolerance_without_dangling_nodes(spark):
    edges = [*[(spoke, 0, 1.0) for spoke in range(1, 1001)], (0, 1, 1.0)]
    edges_df = spark.createDataFrame(edges, "src long, dst long, share double")
    hub_score = (0.15 + 0.85 * 0.15 * 1000) / (1 - 0.85**2)
    expected = {0: hub_score, 1: 0.15 + 0.85 * hub_score}
    assert dict(collect_tuples(graphs.page_rank(edges_df))) == pytest.approx(
        expected, rel=0.01
    )
