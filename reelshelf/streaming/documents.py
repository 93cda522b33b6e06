"""Streaming ingestion of fetched documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelshelf.crawl import responses
from reelshelf.crawl.merge import first_copies, deduplicate_full_documents
from reelshelf.functions.lists import genre_names
from reelshelf.operators.frames import conform_to_schema, union_all
from reelshelf.operators.ranking import first_per_key
from reelshelf.schemas import TITLE_KEY, collection_schema
from reelshelf.sources.scratch import cached
from reelshelf.sources.snapshots import Snapshot
from reelshelf.sources.upserts import UpsertTable
from reelshelf.streaming.runner import DeduplicationLog, start_publishing


def start_ingest(
    log: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Append hits and 404s to the `records` table, partitioned by `sink` and `kind`.

    The sinks are `documents`, with bodies unchanged, and `tombstones`. Refetched ids are appended
    again, but redelivered responses are dropped. The table itself serves as the deduplication
    state.
    """
    is_hit = responses.is_outcome(responses.DOCUMENT)
    columns = {
        "sink": F.when(is_hit, "documents").otherwise("tombstones"),
        "body": F.when(is_hit, F.col("body")),
    }

    def append_batch(snapshot: Snapshot, batch: DataFrame) -> None:
        records = DeduplicationLog(snapshot, "records")
        with responses.delivered_once(batch) as deduplicated:
            new_records = (
                responses.get_definitive_responses(records.unseen(deduplicated))
                .withColumns(columns)
                .drop("outcome")
            )
            records.add(new_records, partition_by=["sink", "kind"])

    return start_publishing(
        log.filter(~responses.is_refused()), target, append_batch, interval
    )


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """Read the records appended by `start_ingest`."""
    return Snapshot(spark, target).read("records")


def start_merge(
    stored: DataFrame, log: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Merge titles from `log` into the collection in `target`, initializing it from `stored`.

    Stored titles are never replaced. Every other title keeps the hit with the lowest `seq`, even
    if it arrives out of order. The remaining hits are dropped before being typed or written.
    """
    initial_table = _collection(Snapshot(log.sparkSession, target))
    if not initial_table.exists():
        titles = deduplicate_full_documents(stored).withColumn("origin", F.lit("main"))
        initial_table.upsert(conform_to_schema(titles, collection_schema()))
        initial_table.snapshot.publish()

    def merge_batch(snapshot: Snapshot, batch: DataFrame) -> None:
        collection = _collection(snapshot)
        with cached(first_copies(batch)) as incoming:
            joined = _join_existing_rows(incoming, collection, "origin")
            updates = joined.filter(
                ~F.col("held.origin").eqNullSafe("main") & _is_first_occurrence()
            )
            collection.upsert(responses.to_documents(updates, "fetched"))

    hits = responses.get_hits(log).select(*TITLE_KEY, "seq", "body")
    return start_publishing(hits, target, merge_batch, interval)


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    """Read the collection maintained by `start_merge`: one full document per (kind, id)."""
    return _collection(Snapshot(spark, target)).read()


def start_genre_counts(
    log: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain title counts per kind and genre in `genre_counts`, using each title's first hit.

    Counts are updated incrementally, never recomputed. If a hit with a lower `seq` arrives late,
    the genre counts of the hit it replaces are retracted.
    """
    total = F.sum("title_count").alias("title_count")

    def update_counts(snapshot: Snapshot, batch: DataFrame) -> None:
        counted_hits = UpsertTable(snapshot, "counted_hits", first_copies)
        with (
            cached(first_copies(batch)) as incoming,
            cached(
                _join_existing_rows(incoming, counted_hits, "names").filter(
                    _is_first_occurrence()
                )
            ) as updates,
        ):
            count_dfs = [
                _genre_count_deltas(updates, "names", 1),
                _genre_count_deltas(updates, "held.names", -1),
            ]
            if "genre_counts" in snapshot:
                count_dfs.append(snapshot.read("genre_counts"))
            totals = union_all(count_dfs).groupBy("kind", "genre_name").agg(total)
            snapshot.write("genre_counts", totals.filter(F.col("title_count") > 0))
            counted_hits.upsert(updates.drop("held"))

    hits = responses.get_hits(log, ["genres"]).select(
        *TITLE_KEY, "seq", genre_names().alias("names")
    )
    return start_publishing(hits, target, update_counts, interval)


def read_genre_counts(spark: SparkSession, target: str) -> DataFrame:
    """Read the counts maintained by `start_genre_counts`."""
    return Snapshot(spark, target).read("genre_counts")


def _collection(snapshot: Snapshot) -> UpsertTable:
    def deduplicate(documents: DataFrame) -> DataFrame:
        return first_per_key(
            documents, TITLE_KEY, [F.col("origin") == "fetched", "seq"]
        )

    return UpsertTable(snapshot, "documents", deduplicate)


def _join_existing_rows(
    incoming: DataFrame, table: UpsertTable, column: str
) -> DataFrame:
    """Add a `held` struct with `seq` and `column` from the title's row in `table`, if any."""
    existing = (
        table.read(incoming.select(*TITLE_KEY)) if table.exists() else incoming.limit(0)
    )
    lookup = existing.select(*TITLE_KEY, F.struct("seq", column).alias("held"))
    return incoming.join(lookup, TITLE_KEY, "left")


def _is_first_occurrence() -> Column:
    return F.col("held").isNull() | (F.col("seq") < F.col("held.seq"))


def _genre_count_deltas(hits: DataFrame, genres_column: str, delta: int) -> DataFrame:
    genres = hits.select("kind", F.explode(genres_column).alias("genre_name"))
    return genres.withColumn("title_count", F.lit(delta))
