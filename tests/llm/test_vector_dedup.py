from collections import Counter

import numpy as np
import pytest

from reelshelf.llm import vector_dedup, vector_graph
from reelshelf.llm.vector_dedup import find_near_duplicate_vectors
from tests.llm.support import (
    brute_force_connected_components,
    create_df,
    with_conflicting_columns,
)
from tests.support.comparison import collect_sorted_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_clustered_vectors(seed: int, cluster_sizes: list[int]) -> np.ndarray:
    """Generate unit vectors with within-cluster cosine similarities both above and below 0.98."""
    rng = np.random.default_rng(seed)
    vectors = np.repeat(
        rng.normal(size=(len(cluster_sizes), 24)), cluster_sizes, axis=0
    )
    vectors += rng.normal(size=vectors.shape) * 0.125
    return rng.permutation(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))


def run_deduplication(spark, vectors: np.ndarray, **options) -> tuple[np.ndarray, ...]:
    """Deduplicate vectors under one label; return the result columns, then the exact adjacency matrix."""
    vectors = vectors.astype(np.float32).astype(float)
    rows = [(n, vector, 1) for n, vector in enumerate(vectors.tolist())]
    float32_df = create_df(spark, rows, VECTOR_SCHEMA.replace("double", "float"))
    result_rows = collect_sorted_tuples(
        find_near_duplicate_vectors(float32_df, **options)
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return *map(np.array, zip(*result_rows)), unit_vectors @ unit_vectors.T >= 0.98


@pytest.fixture
def stages(monkeypatch) -> Counter:
    """Track the total rows staged as "visits" and the number of "shards" splitting rounds."""
    counts = Counter()
    original_stage = vector_dedup.stage
    original_stage_and_measure = vector_dedup.stage_and_measure

    def stage_and_count_visits(df, label):
        staged_df = original_stage(df, label)
        counts[label] += staged_df.count() if label == "visits" else 0
        return staged_df

    monkeypatch.setattr(vector_dedup, "stage", stage_and_count_visits)
    monkeypatch.setattr(
        vector_dedup,
        "stage_and_measure",
        lambda *args: counts.update([args[1]]) or original_stage_and_measure(*args),
    )
    return counts


def test_range_search_from_medoid_has_high_recall_on_sparse_graph():
    vectors = generate_clustered_vectors(1, [200, 50] + [3] * 100 + [1] * 300)
    adjacency = vector_graph.build_pruned_adjacency(vectors)
    medoid_index = vector_graph.medoid(vectors)
    entry_points = np.full(len(vectors), medoid_index)
    expansion_thresholds = np.full(len(vectors), 2 * 0.98**2 - 1)
    similarities = vector_graph.range_search(
        vectors, adjacency, entry_points, vectors, expansion_thresholds
    )
    assert (similarities >= 0.98).sum() >= 0.98 * (vectors @ vectors.T >= 0.98).sum()
    assert np.isfinite(similarities).mean() < 0.4
    assert adjacency.mean() < 0.05


def test_finds_links_across_shards_without_false_positives(spark):
    vectors = generate_clustered_vectors(2, [240, 30] + [2] * 100 + [1] * 250)
    labels = np.arange(len(vectors)) % 7 // 6
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    result_df = find_near_duplicate_vectors(
        create_df(spark, rows, VECTOR_SCHEMA), shard_size=120, audit_every=10
    )
    ids, n_links, component_ids, is_kept, recall, audited_links = map(
        np.array, zip(*collect_sorted_tuples(result_df))
    )

    is_link = (vectors @ vectors.T >= 0.98) & (labels[:, None] == labels)
    expected_n_links = is_link.sum(axis=1) - 1
    expected_component_ids = np.array(
        list(
            brute_force_connected_components(
                ids.tolist(), lambda a, b: is_link[a, b]
            ).values()
        )
    )
    assert (n_links <= expected_n_links).all() and (
        expected_component_ids[component_ids] == expected_component_ids
    ).all()
    assert n_links.sum() >= 0.97 * expected_n_links.sum()
    assert n_links[expected_n_links == 1].mean() >= 0.95
    assert (component_ids == expected_component_ids).mean() >= 0.99
    assert (is_kept == (ids == component_ids)).all()
    assert set(recall) == {n_links[::10].sum() / expected_n_links[::10].sum()}
    assert set(audited_links) == {expected_n_links[::10].sum()}


def test_large_near_duplicate_clusters_get_exact_links_with_few_visits(spark, stages):
    rng = np.random.default_rng(3)
    tight_center, loose_center, offset = rng.normal(size=(3, 24))
    # Similarities between the two tight clusters and some scattered vectors are near the threshold.
    clusters = [
        (tight_center, 0.01, 1500),
        (tight_center + 0.25 * offset, 0.02, 600),
        (tight_center, 0.25, 100),
    ]
    clusters += [(loose_center, 0.08, 800), (0, 1, 60)]
    vectors = np.concatenate(
        [center + rng.normal(0, stddev, (n, 24)) for center, stddev, n in clusters]
    )
    _, n_links, component_ids, *_, is_link = run_deduplication(
        spark, vectors, shard_size=200
    )
    assert (n_links == is_link.sum(axis=1) - 1).all()
    assert 0 < is_link[:1500, 1500:2200].mean() < 1
    assert (component_ids[:, None] == component_ids)[is_link].all() and component_ids[
        2200
    ] == 2200
    assert stages["visits"] < len(vectors) / 2


def test_finds_isolated_pairs_after_three_levels_of_shard_splitting(
    spark, monkeypatch, stages
):
    monkeypatch.setattr(vector_dedup, "_MOST_PIVOTS", 5)
    anchors, orthogonals = np.random.default_rng(4).normal(size=(2, 1000, 64))
    orthogonals -= (
        anchors
        * ((anchors * orthogonals).sum(axis=1) / (anchors * anchors).sum(axis=1))[
            :, None
        ]
    )
    anchors, orthogonals = (
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        for matrix in (anchors, orthogonals)
    )
    vectors = np.concatenate(
        [anchors, 0.982 * anchors + np.sqrt(1 - 0.982**2) * orthogonals]
    )
    _, n_links, *_ = run_deduplication(spark, vectors, shard_size=150)
    assert stages["shards"] >= 3 and n_links.max() == 1 and n_links.mean() >= 0.9


def test_links_duplicates_but_not_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    singleton_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    singleton_rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
    ]
    singleton_rows += [(23, [1.0, 2.0, 0.0], 1), (24, [-1.0, -2.0], 1)]
    duplicate_rows = [
        (31, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (30, [1e300, 2.1e300], 1),
    ]
    embeddings_df = create_df(
        spark, [*singleton_rows, *duplicate_rows, (None, [2.0, 4.0], 1)], VECTOR_SCHEMA
    )
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(embeddings_df, "node", "vector", "kept")
    )
    assert set(collect_sorted_tuples(result_df, "recall", "audited_links")) == {
        (None, 0)
    }
    assert collect_sorted_tuples(result_df.drop("recall", "audited_links")) == [
        *[(vec_id, 0, vec_id, True) for vec_id, *_ in singleton_rows],
        *[(vec_id, 3, 30, vec_id == 30) for vec_id in (30, 31, 31, None)],
    ]


def test_empty_input_returns_empty_output(spark):
    assert (
        find_near_duplicate_vectors(create_df(spark, [], VECTOR_SCHEMA)).collect() == []
    )
