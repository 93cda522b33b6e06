"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshelf.schemas import TITLE_KEY
from reelshelf.sources.crawl_folder import CrawlFolder
from reelshelf.sources.scratch import new_scratch_path
from reelshelf.streaming.jobs import STREAM_JOBS


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append documents and tombstones as responses arrive, and return all ingested records."""
    records = _run_stream_to_completion(spark, data_dir, "ingest")
    return records.select(
        "seq", *TITLE_KEY, "sink", F.length("body").alias("body_length")
    )


def stream_first_wins_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the response stream into the collections and return the first record per title."""
    return _run_stream_to_completion(spark, data_dir, "merge").select(
        *TITLE_KEY, "origin", "seq", "title"
    )


def stream_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of fetched titles per genre."""
    return _run_stream_to_completion(spark, data_dir, "genre-counts")


def stream_id_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the current status of each requested id."""
    return _run_stream_to_completion(spark, data_dir, "id-status")


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly crawl health metrics."""
    return _run_stream_to_completion(spark, data_dir, "fetch-health")


def stream_fetch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each fetcher's requests."""
    return _run_stream_to_completion(spark, data_dir, "fetch-sessions")


def stream_listing_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track whether each listing pagination run is complete, failed or waiting."""
    return _run_stream_to_completion(spark, data_dir, "listing-progress")


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    job = STREAM_JOBS[name]
    target = new_scratch_path(spark, name)
    job.start(CrawlFolder(spark, data_dir), target).awaitTermination()
    return job.read(spark, target)
