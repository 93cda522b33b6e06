"""Crawl jobs that ingest recorded responses and update the crawl state.

Each step publishes atomically and skips known records, so the jobs are idempotent: an interrupted
job can be rerun without losing or duplicating data.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshelf.crawl import responses
from reelshelf.crawl.frontier import Sweep, get_known_ids, get_max_ids
from reelshelf.crawl.store import CrawlStore
from reelshelf.operators.id_ranges import MAX_ID
from reelshelf.schemas import DOCUMENT_FIELDS, TITLE_KEY
from reelshelf.session import run_concurrently
from reelshelf.sources.scratch import materialize_and_measure
from reelshelf.sources.snapshots import Snapshot

logger = logging.getLogger(__name__)


def compact(store: CrawlStore) -> None:
    """Merge staged documents into the main collection and clear staging, unless already merged."""
    if not store.is_merged():
        store.replace_main(store.main(), store.staged())
        store.publish()


def resume_crawl(
    store: CrawlStore, log: DataFrame, start: int | None = None, limit: int = MAX_ID
) -> None:
    """Ingest responses for ids from `start` to `limit` that are neither stored nor tombstoned.

    `start` defaults to the highest stored id plus one. Staged documents are merged in the same
    step. For duplicate ids, the order of precedence is stored, fetched, then staged.
    """
    main = store.main()
    if start is None:
        start = get_max_ids(main)[store.kind] + 1
        known_ids = store.tombstones()
    else:
        known_ids = get_known_ids(main, store.tombstones())
    documents, tombstones = _resolve_unknown_ids(
        log, Sweep(store.kind, start, limit), known_ids, "fetched"
    )
    run_concurrently(
        store.spark,
        [
            lambda: store.replace_main(main, documents, store.staged()),
            lambda: store.add_tombstones(tombstones),
        ],
    )
    store.publish()


def stage_gaps(store: CrawlStore, log: DataFrame, limit: int = MAX_ID) -> None:
    """Stage documents and record tombstones for ids up to `limit` that are not in the store."""
    known_ids = get_known_ids(store.main(), store.staged(), store.tombstones())
    documents, tombstones = _resolve_unknown_ids(
        log, Sweep(store.kind, 1, limit), known_ids, "recovered"
    )
    run_concurrently(
        store.spark,
        [lambda: store.stage(documents), lambda: store.add_tombstones(tombstones)],
    )
    store.publish()


def fill_gaps(store: CrawlStore, log: DataFrame, limit: int = MAX_ID) -> None:
    """Backfill the ids that earlier crawls missed and merge them into the main collection."""
    stage_gaps(store, log, limit)
    compact(store)


def append_tombstones(
    initial_tombstones: DataFrame, log: DataFrame, target: str
) -> DataFrame:
    """Append every 404 in `log` to the tombstones table in `target` and return the table.

    The table is partitioned by kind and seeded from `initial_tombstones`. An id gets one row per
    404 response. Responses are deduplicated by `seq`, which is null for the seed rows.
    """
    snapshot = Snapshot(log.sparkSession, target)
    not_found = log.filter(F.col("status_code") == responses.NOT_FOUND)
    tombstones = not_found.select(*TITLE_KEY, "seq").distinct()
    if "tombstones" in snapshot:
        existing = snapshot.read("tombstones").filter(F.col("seq").isNotNull())
        tombstones = tombstones.join(existing, tombstones.columns, "left_anti")
    else:
        tombstones = tombstones.unionByName(
            initial_tombstones.select(*TITLE_KEY), allowMissingColumns=True
        )
    snapshot.append("tombstones", tombstones, partition_by=["kind"])
    return snapshot.publish().read("tombstones")


def _resolve_unknown_ids(
    log: DataFrame, sweep: Sweep, known_ids: DataFrame, origin: str
) -> tuple[DataFrame, DataFrame]:
    """Return new documents and tombstones from each unknown id's first non-retry response."""
    in_sweep = (F.col("kind") == sweep.kind) & F.col("id").between(*sweep.bounds)
    new_responses = responses.get_first_new_responses(
        log.filter(in_sweep), known_ids.filter(in_sweep)
    )
    # Extract typed fields after deduplication, since that is the expensive part of parsing a body.
    first_responses = new_responses.select(*TITLE_KEY, "seq", "status_code", "body")
    classified = responses.classify_responses(
        first_responses, DOCUMENT_FIELDS[sweep.kind]
    )
    is_document = responses.is_outcome(responses.DOCUMENT)
    resolved, counts = materialize_and_measure(
        classified,
        "settled",
        F.array(F.count_if(is_document), F.count_if(~is_document)),
    )
    logger.info("%s: %d new documents and %d new tombstones", sweep.kind, *counts)
    return resolved.filter(is_document).withColumn(
        "origin", F.lit(origin)
    ), resolved.filter(~is_document)
