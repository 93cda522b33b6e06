"""Progress and consistency audits of the crawl state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelshelf.crawl import responses
from reelshelf.crawl.merge import first_copies
from reelshelf.functions.lists import linked_titles
from reelshelf.operators.frames import union_all
from reelshelf.schemas import KINDS, TITLE_KEY
from reelshelf.sources.crawl_folder import CrawlState


def count_rows_per_id(state: CrawlState) -> DataFrame:
    """Count the `main_rows`, `staged_rows` and `tombstone_rows` of each known (kind, id)."""
    collections = {
        "main": state.main,
        "staged": state.staged,
        "tombstone": state.tombstones,
    }
    keys = union_all(
        df.select(*TITLE_KEY, F.lit(name).alias("place"))
        for name, df in collections.items()
    )
    return keys.groupBy(*TITLE_KEY).agg(
        *[
            F.count_if(F.col("place") == name).alias(f"{name}_rows")
            for name in collections
        ]
    )


def is_present_in(collection: str) -> Column:
    """Check whether a `count_rows_per_id` id appears in `collection`. Null-safe for outer joins."""
    return F.coalesce(F.col(f"{collection}_rows"), F.lit(0)) > 0


def summarize_state(state: CrawlState) -> DataFrame:
    """Return the highest stored id and collection sizes per kind, including kinds without data."""
    metrics = {
        "last_id": F.max(F.when(is_present_in("main"), F.col("id"))),
        "main_rows": F.sum("main_rows"),
        "main_ids": F.count_if(is_present_in("main")),
        "staged_rows": F.sum("staged_rows"),
        "staged_new_ids": F.count_if(is_present_in("staged") & ~is_present_in("main")),
        "tombstone_rows": F.sum("tombstone_rows"),
        "tombstone_ids": F.count_if(is_present_in("tombstone")),
        "known_ids": F.count("*"),
    }
    totals = (
        count_rows_per_id(state)
        .groupBy("kind")
        .agg(*[expr.alias(name) for name, expr in metrics.items()])
    )
    one_row = state.main.sparkSession.range(1, numPartitions=1)
    kinds = one_row.select(F.explode(F.lit(list(KINDS))).alias("kind"))
    return kinds.join(totals, "kind", "left").fillna(0)


def compute_id_coverage(state: CrawlState, block_size: int = 1000) -> DataFrame:
    """Count the stored, staged, tombstoned and unknown ids in each block that has a known id."""
    ids = count_rows_per_id(state).filter(
        F.col("kind").isin(*KINDS) & (F.col("id") >= 1)
    )
    block_start = F.col("id") - (F.col("id") - 1) % block_size
    return ids.groupBy("kind", block_start.alias("first_id")).agg(
        F.count_if(is_present_in("main")).alias("stored_count"),
        F.count_if(~is_present_in("main") & is_present_in("staged")).alias(
            "staged_count"
        ),
        F.count_if(~is_present_in("main") & ~is_present_in("staged")).alias(
            "dead_count"
        ),
        (block_size - F.count("*")).alias("open_count"),
    )


def get_retry_backlog(state: CrawlState, log: DataFrame) -> DataFrame:
    """Return unknown ids that got only retryable responses, with attempt count and last status."""
    attempts = responses.classify_responses(log).select(
        "seq", *TITLE_KEY, "fetched_at", "status_code", "outcome"
    )
    attempt_stats = (
        attempts.distinct()
        .groupBy(*TITLE_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.min("fetched_at").alias("first_attempt"),
            F.max("fetched_at").alias("last_attempt"),
            F.max_by("status_code", responses.request_order()).alias("last_status"),
            F.every(responses.is_outcome(responses.RETRY)).alias("unsettled"),
        )
    )
    pending_retries = attempt_stats.filter("unsettled").drop("unsettled")
    return pending_retries.join(count_rows_per_id(state), TITLE_KEY, "left_anti")


def find_tombstone_conflicts(state: CrawlState, log: DataFrame) -> DataFrame:
    """Return tombstoned ids that also have a document. A tombstone would block them permanently."""
    response_stats = (
        responses.get_definitive_responses(log)
        .select("seq", *TITLE_KEY, "fetched_at", "outcome")
        .distinct()
        .groupBy(*TITLE_KEY)
        .agg(
            F.count_if(responses.is_outcome(responses.DOCUMENT)).alias("hits"),
            F.max_by("outcome", responses.request_order()).alias("last_answer"),
        )
    )
    return (
        count_rows_per_id(state)
        .filter(is_present_in("tombstone"))
        .join(response_stats, TITLE_KEY, "left")
        .select(
            *TITLE_KEY,
            is_present_in("main").alias("in_main"),
            is_present_in("staged").alias("in_staging"),
            F.coalesce("hits", F.lit(0)).alias("hits"),
            "last_answer",
        )
        .filter(F.col("in_main") | F.col("in_staging") | (F.col("hits") > 0))
    )


def find_missing_link_targets(state: CrawlState) -> DataFrame:
    """Return stored documents' related or recommended titles missing from the main collection."""
    link_targets = (
        first_copies(state.main)
        .select(F.inline(linked_titles(with_recommended=True)))
        .groupBy(*TITLE_KEY)
        .agg(F.count("*").alias("referrers"))
    )
    status = (
        F.when(is_present_in("staged"), "staged")
        .when(is_present_in("tombstone"), "dead")
        .otherwise("open")
    )
    return (
        link_targets.join(count_rows_per_id(state), TITLE_KEY, "left")
        .filter(~is_present_in("main"))
        .select(*TITLE_KEY, "referrers", status.alias("state"))
    )
