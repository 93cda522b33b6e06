"""Streaming metrics for crawl traffic and listing pagination."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelshelf.crawl import listings, responses
from reelshelf.functions.dates import period_start
from reelshelf.schemas import TITLE_KEY
from reelshelf.sources.scratch import cached
from reelshelf.sources.snapshots import Snapshot
from reelshelf.sources.upserts import UpsertTable
from reelshelf.streaming.runner import DeduplicationLog, start_publishing

Transform = Callable[[DataFrame], DataFrame]

# A fetcher that is inactive for longer than this starts a new session.
SESSION_GAP_SECONDS = 300

_OUTCOME_COUNTS = {
    "documents": responses.DOCUMENT,
    "tombstones": responses.TOMBSTONE,
    "retries": responses.RETRY,
}
_STATUS_COUNTS = ("requests", "answered", "not_found")


@dataclass(frozen=True)
class Monitor:
    """A metrics table updated incrementally from a stream.

    `narrow` projects the stream to `seq` and the other required columns, and the result is
    deduplicated. `observe` maps those rows to the table's schema, `merge` aggregates them to one
    row per key, and `present` derives the final output on read.
    """

    table: str
    narrow: Transform
    observe: Transform
    merge: Transform
    present: Transform

    def start(
        self, stream: DataFrame, target: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume a query that upserts `stream` into the table in `target`."""

        def upsert_batch(snapshot: Snapshot, batch: DataFrame) -> None:
            dedup_log = DeduplicationLog(snapshot, "seen")
            with cached(dedup_log.unseen(batch).distinct()) as new_records:
                UpsertTable(snapshot, self.table, self.merge).upsert(
                    self.merge(self.observe(new_records))
                )
                dedup_log.add(new_records.select("seq"))

        return start_publishing(self.narrow(stream), target, upsert_batch, interval)

    def read(self, spark: SparkSession, target: str) -> DataFrame:
        """Return the metrics as of the last published batch."""
        return self.present(
            UpsertTable(Snapshot(spark, target), self.table, self.merge).read()
        )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _select_outcomes(log: DataFrame) -> DataFrame:
    return responses.classify_responses(log).select(
        "seq", *TITLE_KEY, "fetched_at", "outcome"
    )


def _observe_outcomes(routed: DataFrame) -> DataFrame:
    counts = [
        responses.is_outcome(outcome).cast("long").alias(name)
        for name, outcome in _OUTCOME_COUNTS.items()
    ]
    latest = F.struct("fetched_at", "seq", "outcome").alias("latest")
    return routed.select(*TITLE_KEY, *counts, latest)


def _merge_outcomes(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*TITLE_KEY).agg(
        *_sum_columns(*_OUTCOME_COUNTS), F.max("latest").alias("latest")
    )


def _finalize_outcomes(rows: DataFrame) -> DataFrame:
    latest_columns = {
        "last_outcome": F.col("latest.outcome"),
        "last_fetched_at": F.col("latest.fetched_at"),
    }
    return rows.withColumns(latest_columns).drop("latest")


def _select_requests(log: DataFrame) -> DataFrame:
    return log.select("seq", "kind", "fetcher_id", "fetched_at", "status_code")


def _with_status_counts(requests: DataFrame) -> DataFrame:
    return requests.withColumns(
        {
            "requests": F.lit(1).cast("long"),
            "answered": responses.has_status(responses.OK).cast("long"),
            "not_found": responses.has_status(responses.NOT_FOUND).cast("long"),
        }
    )


def _observe_hourly_counts(log: DataFrame) -> DataFrame:
    hour_start = period_start(F.col("fetched_at"), 3600).alias("hour_start")
    return _with_status_counts(log).select("kind", hour_start, *_STATUS_COUNTS)


def _merge_hourly_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("kind", "hour_start").agg(*_sum_columns(*_STATUS_COUNTS))


def _finalize_hourly_counts(rows: DataFrame) -> DataFrame:
    refused = F.col("requests") - F.col("answered") - F.col("not_found")
    return rows.withColumns(
        {"refused": refused, "refused_share": refused / F.col("requests")}
    )


def _observe_slots(log: DataFrame) -> DataFrame:
    """Bucket requests into time slots one session gap long, so no slot spans two sessions."""
    return _with_status_counts(log).select(
        "fetcher_id",
        period_start(F.col("fetched_at"), SESSION_GAP_SECONDS).alias("slot"),
        F.col("fetched_at").alias("started_at"),
        F.col("fetched_at").alias("ended_at"),
        *_STATUS_COUNTS,
    )


def _merge_slots(rows: DataFrame) -> DataFrame:
    return rows.groupBy("fetcher_id", "slot").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *_sum_columns(*_STATUS_COUNTS),
    )


def _sessionize_slots(slots: DataFrame) -> DataFrame:
    """Merge adjacent slots into sessions. A fetcher has at most 288 slots a day, limiting skew."""
    fetcher_window = Window.partitionBy("fetcher_id").orderBy("slot")
    gap_micros = F.unix_micros("started_at") - F.unix_micros(
        F.lag("ended_at").over(fetcher_window)
    )
    is_same_session = F.coalesce(
        gap_micros <= SESSION_GAP_SECONDS * 1_000_000, F.lit(False)
    )
    sessionized = slots.withColumn(
        "opens", F.when(~is_same_session, F.col("slot"))
    ).withColumn("slot", F.max("opens").over(fetcher_window))
    return _merge_slots(sessionized).drop("slot")


def _observe_pages(pages: DataFrame) -> DataFrame:
    return pages


# Per requested id: counts by outcome and the outcome of the latest request.
ID_STATUS = Monitor(
    "id_status",
    _select_outcomes,
    _observe_outcomes,
    _merge_outcomes,
    _finalize_outcomes,
)

# Per kind and UTC hour: total, successful and not-found request counts, and the refusal rate.
FETCH_HEALTH = Monitor(
    "hours",
    _select_requests,
    _observe_hourly_counts,
    _merge_hourly_counts,
    _finalize_hourly_counts,
)

# Per fetcher: session time ranges and request counts. A late request can merge two sessions.
FETCH_SESSIONS = Monitor(
    "slots", _select_requests, _observe_slots, _merge_slots, _sessionize_slots
)

# Per listing crawl: status (complete, failed or waiting) and pagination progress.
LISTING_PROGRESS = Monitor(
    "pages",
    listings.page_summaries,
    _observe_pages,
    listings.first_fetches,
    listings.walk_progress,
)
