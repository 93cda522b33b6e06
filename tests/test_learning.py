"""Tests for the ML models: holdout accuracy, label leakage and determinism."""

from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelshelf.crawl.merge import first_copies
from reelshelf.learning import audiences, genres, recommendations, scores
from reelshelf.plans import learning
from reelshelf.schemas import COUNTERS, KINDS
from reelshelf.sources.crawl_folder import CrawlFolder
from tests.support import tables
from tests.support.comparison import collect_sorted_tuples, collect_tuples, values
from tests.support.planted import generate_synthetic_collections
from tests.support.sessions import MULTI_PARTITION_CONF, settings


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    return tables.write_tables(
        tmp_path_factory.mktemp("planted"), **generate_synthetic_collections()
    )


@pytest.fixture(scope="module", params=["sample_dir", "planted_dir"])
def titles(spark, request):
    return first_copies(
        CrawlFolder(spark, request.getfixturevalue(request.param)).documents()
    )


@pytest.fixture(scope="module")
def anime(titles):
    return titles.filter("kind = 'anime'")


def test_score_predictions_beat_mean_baseline_without_label_leakage(anime, target):
    snapshot = scores.write_score_predictions(anime, target)
    rows = snapshot.read("predictions").collect()
    train, test = (
        [row for row in rows if row.role == role] for role in ("train", "test")
    )
    labels = np.array([float(row.mean) for row in test])
    rmse = np.sqrt(np.mean((labels - [row.predicted_mean for row in test]) ** 2))
    baseline_rmse = np.sqrt(
        np.mean((labels - np.mean([float(row.mean) for row in train])) ** 2)
    )

    assert len(test) / len(train + test) == pytest.approx(0.2, abs=0.01)
    assert rmse <= 0.8 * baseline_rmse
    assert collect_tuples(snapshot.read("evaluation")) == [
        pytest.approx((len(test), rmse, baseline_rmse))
    ]

    is_test = F.col("id").isin([row.id for row in test])
    perturbed_df = anime.withColumns(
        {"mean": F.when(is_test, 1).otherwise(F.col("mean")), "rank": F.lit(1)}
    )
    rerun_predictions = dict(
        collect_tuples(scores.predict_scores(perturbed_df), "id", "predicted_mean")
    )
    assert rerun_predictions == pytest.approx(
        {row.id: row.predicted_mean for row in rows}, abs=1e-4
    )


@pytest.mark.parametrize("folder", ["messy_dir", "empty_dir"])
def test_every_anime_has_predicted_score_in_range(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = learning.predict_anime_mean(spark, data_dir).collect()
    docs_by_id = tables.read_deduplicated_documents(data_dir, "anime")
    assert sorted((row.id, row.mean) for row in rows) == sorted(
        (title_id, doc["mean"]) for title_id, doc in docs_by_id.items()
    )
    assert all(1 <= row.predicted_mean <= 10 for row in rows)
    assert all((row.role == "unscored") == (row.mean is None) for row in rows)


@pytest.mark.parametrize("has_numbers", [True, False])
def test_score_model_predicts_mean_without_informative_features(
    spark, crawl, has_numbers
):
    numeric_columns = (
        "num_list_users",
        "num_scoring_users",
        "num_episodes",
        "average_episode_duration",
    )
    constant_features = dict.fromkeys(numeric_columns, 1) | {
        "statistics": {"status": dict.fromkeys(COUNTERS, "1")}
    }
    fields = constant_features if has_numbers else {}
    data = crawl(
        anime_docs=[
            {"seq": n, "id": n, "mean": Decimal(n), **fields} for n in (4, 5, 9)
        ]
    )
    predictions = values(
        learning.predict_anime_mean(spark, data.folder), "predicted_mean"
    )
    assert predictions == pytest.approx([6.0] * 3, abs=0.01)


def test_score_model_learns_rare_genre_effect_at_high_cardinality(spark, crawl):
    def make_anime(n: int) -> dict:
        has_rare_genre = n % 50 == 0
        names = [f"genre {(40 * n + offset) % 1300}" for offset in range(40)] + [
            "gem"
        ] * has_rare_genre
        genre_entries = [{"name": name} for name in names]
        return {
            "seq": n,
            "id": n,
            "mean": Decimal(9 if has_rare_genre else 6),
            "genres": genre_entries,
        }

    data = crawl(anime_docs=list(map(make_anime, range(1300))))
    test_rows = (
        learning.predict_anime_mean(spark, data.folder)
        .filter("role = 'test'")
        .collect()
    )
    assert {row.mean for row in test_rows} == {6, 9}
    assert all(abs(row.predicted_mean - float(row.mean)) < 1 for row in test_rows)


def test_genre_suggestions_beat_most_frequent_baseline_without_label_leakage(
    titles, target
):
    snapshot = genres.write_genre_suggestions(titles, target)
    rows = snapshot.read("predictions").collect()
    train, test = (
        [row for row in rows if row.role == role] for role in ("train", "test")
    )
    ((most_frequent_genre, _),) = Counter(
        name for row in train for name in row.names
    ).most_common(1)
    accuracy = np.mean([row.suggested_genre in row.names for row in test])
    baseline_accuracy = np.mean([most_frequent_genre in row.names for row in test])

    assert len(test) / len(train + test) == pytest.approx(0.2, abs=0.01)
    assert accuracy >= baseline_accuracy + 0.5
    assert collect_tuples(snapshot.read("evaluation")) == [
        pytest.approx((len(test), accuracy, baseline_accuracy))
    ]

    is_test = F.concat("kind", "id").isin([f"{row.kind}{row.id}" for row in test])
    dummy_genres = F.array(F.struct(F.lit("Decoy").alias("name")))
    perturbed_df = titles.withColumns(
        {
            "genres": F.when(is_test, dummy_genres).otherwise(F.col("genres")),
            "synopsis": F.upper("synopsis"),
        }
    )
    columns = ("kind", "id", "role", "suggested_genre")
    rerun_predictions = collect_sorted_tuples(
        genres.suggest_genres(perturbed_df), *columns
    )
    assert rerun_predictions == collect_sorted_tuples(
        snapshot.read("predictions"), *columns
    )


def test_genre_suggestions_use_only_training_labels(spark, messy_dir, crawl):
    rows = genres.suggest_genres(
        first_copies(CrawlFolder(spark, messy_dir).documents())
    ).collect()
    train_genres = {name for row in rows if row.role == "train" for name in row.names}
    assert {row.suggested_genre for row in rows} <= train_genres

    unlabeled = crawl(anime_docs=[{"seq": 1, "id": 1, "synopsis": "Some words."}])
    assert collect_tuples(learning.suggest_genres(spark, unlabeled.folder)) == [
        ("anime", 1, 0, "unlabeled", None)
    ]


def test_audience_clusters_are_compact_and_deterministic(spark, anime, target):
    snapshot = audiences.write_audience_clusters(anime, target)
    rows = snapshot.read("members").collect()
    points = np.array([[row[name] for name in COUNTERS] for row in rows])
    clusters = np.array([row.cluster for row in rows])
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), clusters]

    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.995
    assert (assigned_distances**2).sum() <= 0.12 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    expected_summary = np.column_stack([range(4), np.bincount(clusters), centroids])
    assert np.array(collect_sorted_tuples(snapshot.read("clusters"))) == pytest.approx(
        expected_summary
    )
    with settings(spark, MULTI_PARTITION_CONF):
        rerun_assignments = collect_sorted_tuples(
            audiences.cluster_audiences(anime), "id", "cluster"
        )
    assert rerun_assignments == sorted((row.id, row.cluster) for row in rows)


@pytest.mark.parametrize(
    "watching, groups", [([], 0), ([5, 5], 1), (range(10_000, 10_300), 4)]
)
def test_audience_clustering_handles_empty_duplicate_and_dense_input(
    spark, crawl, watching, groups
):
    counters = [
        dict.fromkeys(COUNTERS, "10000") | {"watching": str(count)}
        for count in watching
    ]
    data = crawl(
        anime_docs=[
            {"seq": n, "id": n, "statistics": {"status": c}}
            for n, c in enumerate(counters)
        ]
    )
    assert set(
        values(learning.audience_clusters(spark, data.folder), "cluster")
    ) == set(range(groups))


def test_audience_clustering_separates_close_clusters_despite_outliers(spark, crawl):
    rng = np.random.default_rng(1)
    base_counts = np.array([21_000] * 4 + [14_000])
    centers = base_counts + 2500 * np.eye(5, dtype=int)[np.arange(400) % 4]
    outliers = base_counts + 7000 * np.eye(5, dtype=int)[:3]
    counts = np.vstack([centers + rng.integers(-60, 61, centers.shape), outliers])
    data = crawl(
        anime_docs=[
            {
                "seq": n,
                "id": n,
                "statistics": {"status": dict(zip(COUNTERS, map(str, row)))},
            }
            for n, row in enumerate(counts)
        ]
    )
    points = counts / counts.sum(axis=1, keepdims=True)
    distances = np.array(
        values(learning.audience_clusters(spark, data.folder), "distance")
    )
    assert (distances**2).sum() <= 0.03 * ((points - points.mean(axis=0)) ** 2).sum()


def test_recommendation_holdout_hit_rate_beats_popularity_baseline(titles):
    hit_rates = recommendations.compute_holdout_hit_rates(titles).collect()
    assert sorted(row.kind for row in hit_rates) == list(KINDS)
    assert all(row.hit_rate >= 1.5 * row.baseline_hit_rate > 0 for row in hit_rates)


@pytest.mark.parametrize("folder", ["messy_dir", "empty_dir"])
def test_every_title_gets_ten_new_recommendations(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows_by_title = defaultdict(list)
    for row in sorted(learning.learned_recommendations(spark, data_dir).collect()):
        rows_by_title[row.kind, row.id].append(row)
    docs_by_kind = {
        kind: tables.read_deduplicated_documents(data_dir, kind) for kind in KINDS
    }
    assert set(rows_by_title) == {
        (kind, title_id) for kind in KINDS for title_id in docs_by_kind[kind]
    }

    for (kind, title_id), rows in rows_by_title.items():
        entries = filter(None, docs_by_kind[kind][title_id]["recommendations"] or [])
        already_recommended = {
            entry["id"] for entry in entries if (entry["num_recommendations"] or 0) >= 1
        }
        candidate_ids = set(docs_by_kind[kind]) - already_recommended - {title_id}
        assert [row.position for row in rows] == list(range(1, 11))
        assert len({row.recommended_id for row in rows} & candidate_ids) == 10
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
