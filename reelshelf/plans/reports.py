"""Catalog report queries. All except `report_suite` read directly from the documents."""

from pyspark.sql import DataFrame, SparkSession

from reelshelf.catalog.load import rebuild_catalog
from reelshelf.catalog.tables import DocumentCatalog
from reelshelf.crawl.merge import first_copies
from reelshelf.operators.frames import row_counts
from reelshelf.reports import insights, links, standard
from reelshelf.sources.crawl_folder import CrawlFolder
from reelshelf.sources.scratch import new_scratch_path


def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog, write all standard reports from it and return their row counts."""
    documents = CrawlFolder(spark, data_dir).documents()
    catalog = rebuild_catalog(documents, new_scratch_path(spark, "catalog"))
    snapshot = standard.write_reports(catalog, new_scratch_path(spark, "reports"))
    return row_counts(
        {name: snapshot.read(name) for name in snapshot.tables()}, "report"
    )


def anime_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anime per genre."""
    return standard.genre_counts(_build_document_catalog(spark, data_dir), "anime")


def manga_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count manga per genre."""
    return standard.genre_counts(_build_document_catalog(spark, data_dir), "manga")


def studio_anime_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anime per studio, including studios with no anime."""
    return standard.studio_counts(_build_document_catalog(spark, data_dir, "anime"))


def top_studios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten studios by average score multiplied by number of scored anime."""
    return standard.top_studios(_build_document_catalog(spark, data_dir, "anime"))


def genre_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of anime with an adult genre."""
    return standard.genre_share(_build_document_catalog(spark, data_dir, "anime"))


def season_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anime by start season."""
    return standard.season_distribution(
        _build_document_catalog(spark, data_dir, "anime")
    )


def most_listed_anime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten anime that appear on the most user lists."""
    return standard.most_listed(
        _build_document_catalog(spark, data_dir, "anime"), "anime"
    )


def most_listed_manga(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten manga that appear on the most user lists."""
    return standard.most_listed(
        _build_document_catalog(spark, data_dir, "manga"), "manga"
    )


def highest_rated_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated titles of each kind."""
    return standard.highest_rated(_build_document_catalog(spark, data_dir))


def most_completed_anime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten anime completed by the most users."""
    return standard.most_completed(_build_document_catalog(spark, data_dir, "anime"))


def longest_running_anime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten longest-running anime."""
    return standard.longest_running(
        _build_document_catalog(spark, data_dir, "anime"), "anime"
    )


def longest_running_manga(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten longest-running manga."""
    return standard.longest_running(
        _build_document_catalog(spark, data_dir, "manga"), "manga"
    )


def top_anime_by_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten anime by mean score."""
    return standard.top_by_mean(
        _build_document_catalog(spark, data_dir, "anime"), "anime"
    )


def top_manga_by_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten manga by mean score."""
    return standard.top_by_mean(
        _build_document_catalog(spark, data_dir, "manga"), "manga"
    )


def longest_anime_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten anime with the longest title in any variant."""
    return standard.longest_titles(
        _build_document_catalog(spark, data_dir, "anime"), "anime"
    )


def longest_manga_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten manga with the longest title in any variant."""
    return standard.longest_titles(
        _build_document_catalog(spark, data_dir, "manga"), "manga"
    )


def genre_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles by score for each kind and genre."""
    return insights.genre_top_titles(_titles(spark, data_dir))


def approx_audience_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of audience size for each kind and genre."""
    return insights.audience_quantiles(_titles(spark, data_dir))


def score_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute ranks by score and by audience size across the catalog."""
    return insights.fresh_ranks(_titles(spark, data_dir))


def author_weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each manga author's weighted score using the same formula as for studios."""
    return insights.author_scores(_titles(spark, data_dir, "manga"))


def studio_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre distribution of each studio's anime."""
    return insights.studio_genre_profile(_titles(spark, data_dir, "anime"))


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring genre pairs with their lift."""
    return insights.genre_pairs(_titles(spark, data_dir))


def season_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate anime counts, audience sizes and scores by season."""
    return insights.season_trend(_titles(spark, data_dir, "anime"))


def completion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anime completion rates by media type and source."""
    return insights.completion_rates(_titles(spark, data_dir, "anime"))


def approx_similar_anime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbors for each anime by genre similarity."""
    return insights.similar_anime(_titles(spark, data_dir, "anime"))


def adaptation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each anime's score with that of the manga it was adapted from or into."""
    return links.adaptation_scores(_titles(spark, data_dir))


def franchise_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each title to a franchise based on its related-title links."""
    return links.franchises(_titles(spark, data_dir))


def sequel_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's position in its series."""
    return links.sequel_order(_titles(spark, data_dir))


def recommendation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's centrality in the user recommendation graph."""
    return links.recommendation_rank(_titles(spark, data_dir))


def _titles(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    return first_copies(CrawlFolder(spark, data_dir).documents(*kinds))


def _build_document_catalog(
    spark: SparkSession, data_dir: str, *kinds: str
) -> DocumentCatalog:
    return DocumentCatalog(CrawlFolder(spark, data_dir).documents(*kinds))
