"""Test streaming jobs with out-of-order batches and interruptions before and after a publish."""

import os
import random

import pytest
from pyspark.sql import functions as F

from reelshelf.plans.definitions import get_sql_definition
from reelshelf.sources.snapshots import Snapshot
from reelshelf.streaming import documents, monitors
from reelshelf.streaming.jobs import STREAM_JOBS
from tests.support.comparison import (
    assert_same_rows,
    collect_sorted_tuples,
    run_sql,
    values,
)
from tests.support.messy import MessyCrawlGenerator
from tests.support.sessions import settings, stopped_at_publish
from tests.support.tables import append_rows, list_data_files, make_response

# Map each job to its source table and the reference query for its expected final result.
JOBS = {
    "ingest": ("fetch_log", "stream_ingest"),
    "merge": ("fetch_log", "stream_first_wins_merge"),
    "genre-counts": ("fetch_log", "stream_genre_counts"),
    "id-status": ("fetch_log", "stream_id_status"),
    "fetch-health": ("fetch_log", "stream_fetch_health"),
    "fetch-sessions": ("fetch_log", "stream_fetch_sessions"),
    "listing-progress": ("season_pages", "stream_listing_progress"),
}


class StreamFeeder:
    """Feed a streaming job batches of messy crawl data in random order."""

    def __init__(self, crawl, name: str, target: str):
        self.job, self.target = STREAM_JOBS[name], target
        self.table, self.query = JOBS[name]
        tables = MessyCrawlGenerator(seed=2).tables()
        self.rows = tables.pop(self.table)
        random.Random(0).shuffle(self.rows)
        self.data = crawl(**tables)

    def deliver(self, *batches: list[dict]) -> None:
        for batch in batches:
            append_rows(self.data.folder, self.table, batch)
        self.job.start(
            self.data, self.target, maxFilesPerTrigger="1"
        ).awaitTermination()

    def assert_final_result(self) -> None:
        expected = run_sql(self.data.folder, get_sql_definition(self.query))
        result_df = self.job.read(self.data.spark, self.target)
        if "body" in result_df.columns:
            result_df = result_df.withColumn("body_length", F.length("body"))
        assert_same_rows(result_df.select(*expected[0]).collect(), expected)


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.mark.parametrize("name", JOBS)
def test_result_is_independent_of_batching_and_restarts(crawl, target, name):
    feeder = StreamFeeder(crawl, name, target)
    feeder.deliver(feeder.rows[0::4])
    with stopped_at_publish():
        feeder.deliver(feeder.rows[1::4])
    with stopped_at_publish(afterwards=True):
        feeder.deliver()
    feeder.deliver([*feeder.rows[2::4], *feeder.rows[:50]], feeder.rows[3::4])
    feeder.assert_final_result()


@pytest.mark.parametrize(
    "name, table",
    [("merge", "documents"), ("id-status", "id_status"), ("ingest", "records")],
)
def test_micro_batches_are_compacted_into_few_parts(spark, crawl, target, name, table):
    feeder = StreamFeeder(crawl, name, target)
    feeder.deliver(*[feeder.rows[start::10] for start in range(10)])
    feeder.assert_final_result()
    assert len(Snapshot(spark, target).parts(table)) < 8


def test_long_running_ingest_compacts_parts_and_deduplicates_replayed_batch(
    spark, crawl, target
):
    feeder = StreamFeeder(crawl, "ingest", target)
    batches = [feeder.rows[start::50] for start in range(50)]
    feeder.deliver(*batches, batches[0])
    feeder.assert_final_result()
    snapshot = Snapshot(spark, target)
    assert snapshot.version >= 50
    assert len(snapshot.parts("records")) <= 8


def test_late_request_merges_two_sessions_in_running_stream(spark, crawl, target):
    data = crawl(
        fetch_log=[make_response(1, 1, second=0), make_response(2, 1, second=600)]
    )
    query = monitors.FETCH_SESSIONS.start(
        data.fetch_log_stream(), target, "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert values(monitors.FETCH_SESSIONS.read(spark, target), "requests") == [1, 1]
        append_rows(data.folder, "fetch_log", [make_response(3, 1, second=300)])
        query.processAllAvailable()
        assert values(monitors.FETCH_SESSIONS.read(spark, target), "requests") == [3]
        assert not query.lastProgress["stateOperators"]
        assert collect_sorted_tuples(Snapshot(spark, target).read("seen")) == [
            (1,),
            (2,),
            (3,),
        ]
    finally:
        query.stop()


def test_ingest_partitions_by_sink_and_kind(spark, crawl, target):
    data = crawl(
        fetch_log=[
            make_response(1, 1),
            make_response(2, 1, 404, kind="manga"),
            make_response(3, 2, 503),
        ]
    )
    documents.start_ingest(data.fetch_log_stream(), target).awaitTermination()
    snapshot = Snapshot(spark, target)
    partitions = {file.parts[-3:-1] for file in list_data_files(snapshot, "records")}
    assert partitions == {
        ("sink=documents", "kind=anime"),
        ("sink=tombstones", "kind=manga"),
    }
    assert [part.bounds for part in snapshot.parts("records")] == [[1, 2]]


def test_files_are_ingested_regardless_of_age(spark, crawl, target):
    job = STREAM_JOBS["ingest"]
    data = crawl(fetch_log=[make_response(2, 1)])
    job.start(data, target).awaitTermination()
    old_timestamp = 1_000_000_000
    os.utime(
        append_rows(data.folder, "fetch_log", [make_response(1, 1)]),
        (old_timestamp, old_timestamp),
    )
    job.start(data, target).awaitTermination()
    assert sorted(values(job.read(spark, target), "seq")) == [1, 2]


def test_rejects_existing_target_without_checkpoint(spark, crawl, target):
    Snapshot(spark, target).publish(batch_id=3)
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        documents.start_ingest(crawl().fetch_log_stream(), target)
