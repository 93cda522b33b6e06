"""Queries that train a model on the stored documents and apply it to all of them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshelf.crawl.merge import first_copies
from reelshelf.learning import audiences, genres, recommendations, scores
from reelshelf.schemas import TITLE_KEY
from reelshelf.sources.crawl_folder import CrawlFolder
from reelshelf.sources.scratch import new_scratch_path


def predict_anime_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a score for every anime, including unscored ones."""
    anime = _titles(spark, data_dir, "anime")
    return scores.write_score_predictions(
        anime, new_scratch_path(spark, "scores")
    ).read("predictions")


def suggest_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for every title with a synopsis, including unlabeled ones."""
    snapshot = genres.write_genre_suggestions(
        _titles(spark, data_dir), new_scratch_path(spark, "genres")
    )
    return snapshot.read("predictions").select(
        *TITLE_KEY,
        F.array_size("names").alias("genre_count"),
        "role",
        "suggested_genre"
    )


def audience_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each anime with viewers to one of four audience clusters."""
    anime = _titles(spark, data_dir, "anime")
    snapshot = audiences.write_audience_clusters(
        anime, new_scratch_path(spark, "audiences")
    )
    return snapshot.read("members").select("id", "viewers", "cluster", "distance")


def learned_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten new recommendations per title, each with its score and contributing genre."""
    titles = _titles(spark, data_dir)
    return recommendations.recommend(
        titles, recommendations.extract_recommendation_votes(titles)
    )


def recommendation_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's hit rate on held-out user recommendations with a popularity baseline."""
    return recommendations.compute_holdout_hit_rates(_titles(spark, data_dir))


def _titles(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    return first_copies(CrawlFolder(spark, data_dir).documents(*kinds))
