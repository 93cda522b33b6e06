"""Registry of streaming jobs, defining how to start each on a crawl folder and read its output."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelshelf.sources.crawl_folder import CrawlFolder
from reelshelf.streaming import documents, monitors


def _read_log_inputs(data: CrawlFolder, options: dict[str, str]) -> list[DataFrame]:
    return [data.fetch_log_stream(**options)]


def _read_document_and_log_inputs(
    data: CrawlFolder, options: dict[str, str]
) -> list[DataFrame]:
    return [data.documents(missing_ok=True), *_read_log_inputs(data, options)]


def _read_page_inputs(data: CrawlFolder, options: dict[str, str]) -> list[DataFrame]:
    return [data.listing_pages_stream(**options)]


@dataclass(frozen=True)
class StreamJob:
    """A streaming job definition.

    `launch` takes the DataFrames returned by `inputs`, a target folder and a trigger interval.
    `read` loads the job's output from that target.
    """

    inputs: Callable[[CrawlFolder, dict[str, str]], list[DataFrame]]
    launch: Callable[..., StreamingQuery]
    read: Callable[[SparkSession, str], DataFrame]

    def start(
        self,
        data: CrawlFolder,
        target: str,
        interval: str | None = None,
        **options: str
    ) -> StreamingQuery:
        """Start or resume the job. `options` are passed to Spark's file source."""
        return self.launch(*self.inputs(data, options), target, interval)


def _create_monitor_job(read_inputs: Callable, monitor: monitors.Monitor) -> StreamJob:
    return StreamJob(read_inputs, monitor.start, monitor.read)


STREAM_JOBS = {
    "ingest": StreamJob(
        _read_log_inputs, documents.start_ingest, documents.read_ingested
    ),
    "merge": StreamJob(
        _read_document_and_log_inputs, documents.start_merge, documents.read_merged
    ),
    "genre-counts": StreamJob(
        _read_log_inputs, documents.start_genre_counts, documents.read_genre_counts
    ),
    "id-status": _create_monitor_job(_read_log_inputs, monitors.ID_STATUS),
    "fetch-health": _create_monitor_job(_read_log_inputs, monitors.FETCH_HEALTH),
    "fetch-sessions": _create_monitor_job(_read_log_inputs, monitors.FETCH_SESSIONS),
    "listing-progress": _create_monitor_job(
        _read_page_inputs, monitors.LISTING_PROGRESS
    ),
}
