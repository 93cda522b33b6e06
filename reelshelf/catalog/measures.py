"""Track scores and audience counts over time.

Stored documents are never refreshed, so these tables are updated from later fetches of each title.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshelf.crawl.merge import first_copies
from reelshelf.crawl.responses import get_hits
from reelshelf.operators.ordered import collapse_runs
from reelshelf.operators.ranking import first_per_key
from reelshelf.schemas import TITLE_KEY
from reelshelf.sources.snapshots import Snapshot
from reelshelf.sources.upserts import UpsertTable

# Measures that later fetches overwrite, mapped to their source document fields.
_LIVE_MEASURES = {
    "mean": "mean",
    "users_listed": "num_list_users",
    "users_scored": "num_scoring_users",
}


def get_measures_table(spark: SparkSession, target: str) -> UpsertTable:
    """Return the table that `upsert_measures` maintains in `target`."""
    return UpsertTable(Snapshot(spark, target), "measures", _get_latest_observations)


def upsert_measures(documents: DataFrame, log: DataFrame, target: str) -> DataFrame:
    """Upsert each title's latest successful fetch into the measures table in `target` and return it.

    A new table is seeded from `documents`. `as_of` and `as_of_seq` identify the last fetch applied
    to a row, and `action` records its effect: inserted, updated or unchanged. Only a newer fetch
    replaces a row, so logs can be replayed or applied out of order. Only changed rows are written.
    """
    table = get_measures_table(log.sparkSession, target)
    if not table.exists():
        initial_rows = _to_observations(
            first_copies(documents), F.lit(None), F.lit(None)
        )
        table.upsert(initial_rows.withColumn("action", F.lit("unchanged")))

    fetched = get_hits(log, _LIVE_MEASURES.values())
    latest = _get_latest_observations(
        _to_observations(fetched, F.col("fetched_at"), F.col("seq"))
    )
    values = F.struct(*_LIVE_MEASURES)
    recency = F.struct("as_of", "as_of_seq")
    current = table.read().select(
        *TITLE_KEY, values.alias("old"), recency.alias("old_recency")
    )
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("old") == values, "unchanged")
        .otherwise("updated")
    )
    table.upsert(
        latest.join(current, TITLE_KEY, "left")
        .filter(F.col("old").isNull() | (recency > F.col("old_recency")))
        .select(*latest.columns, action.alias("action"))
    )
    table.snapshot.publish()
    return table.read()


def build_score_history(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each title's score, ordered by fetch time.

    Each version is valid until the next one starts. Reverting to an earlier score adds a version.
    """
    scores = (
        get_hits(log, ["mean"])
        .select(*TITLE_KEY, "fetched_at", "seq", "mean")
        .distinct()
    )
    return collapse_runs(scores, TITLE_KEY, ["fetched_at", "seq"], "mean").select(
        *TITLE_KEY,
        F.col("run_no").alias("version"),
        "mean",
        F.col("first.fetched_at").alias("valid_from"),
        F.col("follows.fetched_at").alias("valid_to"),
        F.col("rows").alias("observations"),
    )


def _to_observations(
    documents: DataFrame, as_of: Column, as_of_seq: Column
) -> DataFrame:
    return documents.select(
        *TITLE_KEY,
        *[F.col(field).alias(measure) for measure, field in _LIVE_MEASURES.items()],
        as_of.cast("timestamp_ltz").alias("as_of"),
        as_of_seq.cast("long").alias("as_of_seq"),
    )


def _get_latest_observations(observations: DataFrame) -> DataFrame:
    return first_per_key(
        observations, TITLE_KEY, [F.desc("as_of"), F.desc("as_of_seq")]
    )
