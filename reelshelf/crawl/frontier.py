"""The crawl frontier: ids that still need to be fetched."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshelf.operators.frames import union_all
from reelshelf.operators.id_ranges import MAX_ID, find_missing_ranges, take_smallest_ids
from reelshelf.schemas import KINDS, TITLE_KEY, check_kind
from reelshelf.sources.crawl_folder import CrawlState
from reelshelf.sources.snapshots import publish_table

# The default max id of a crawl, and the number of requests a fetcher makes between pauses.
DEFAULT_LIMIT = 70_000
BATCH_SIZE = 100


@dataclass(frozen=True)
class Sweep:
    """An inclusive id range from `start` to `limit` for one kind. Empty if `start = limit + 1`."""

    kind: str
    start: int = 1
    limit: int = MAX_ID
    label: str = ""

    def __post_init__(self) -> None:
        check_kind(self.kind)
        if self.start < 1:
            raise ValueError(f"ids run from 1, so a sweep can't start at {self.start}")
        if self.start > self.limit + 1:
            raise ValueError(f"start {self.start} lies beyond limit {self.limit}")

    @property
    def bounds(self) -> tuple[int, int]:
        """The first and last id, or (1, 0) for an empty sweep, whose start may overflow 64 bits."""
        return (self.start, self.limit) if self.start <= self.limit else (1, 0)


def get_known_ids(*dfs: DataFrame) -> DataFrame:
    """Return the (kind, id) of every row in the DataFrames, including duplicates."""
    return union_all(df.select(*TITLE_KEY) for df in dfs)


def get_max_ids(*dfs: DataFrame, at_least: int = 0) -> dict[str, int]:
    """Return the max id per kind across the DataFrames, with `at_least` as a lower bound."""
    max_ids = [F.max(F.when(F.col("kind") == kind, F.col("id"))) for kind in KINDS]
    row = (
        get_known_ids(*dfs)
        .agg(*[F.greatest(max_id, F.lit(at_least)) for max_id in max_ids])
        .first()
    )
    return dict(zip(KINDS, row))


def find_missing_id_ranges(known_ids: DataFrame, sweeps: Sequence[Sweep]) -> DataFrame:
    """Return the maximal contiguous id ranges in each sweep that are missing from `known_ids`.

    Columns: kind, label, first_id, last_id, id_count. All sweeps share one pass over `known_ids`.
    """
    sweep_ranges = F.array(
        *[
            F.struct(
                F.lit(sweep.kind).alias("kind"),
                F.lit(sweep.label).alias("label"),
                F.lit(sweep.bounds[0]).cast("long").alias("start"),
                F.lit(sweep.bounds[1]).cast("long").alias("limit"),
            )
            for sweep in sweeps
        ]
    )
    kinds = sorted({sweep.kind for sweep in sweeps})
    min_id = min(sweep.bounds[0] for sweep in sweeps)
    max_id = max(sweep.bounds[1] for sweep in sweeps)
    relevant_ids = known_ids.filter(F.col("kind").isin(kinds) & (F.col("id") >= min_id))
    # Add id 0 as a sentinel so the first range can start at 1, even for a kind without data.
    sentinels = known_ids.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(kinds)).alias("kind"), "id"
    )
    return (
        find_missing_ranges(get_known_ids(relevant_ids, sentinels), "kind", max_id)
        .withColumn("sweep", F.explode(sweep_ranges))
        .filter(F.col("kind") == F.col("sweep.kind"))
        .select(
            "kind",
            "sweep.label",
            F.greatest("first_id", "sweep.start").alias("first_id"),
            F.least("last_id", "sweep.limit").alias("last_id"),
        )
        .filter(F.col("first_id") <= F.col("last_id"))
        .withColumn("id_count", F.col("last_id") - F.col("first_id") + 1)
    )


def get_resume_frontier(state: CrawlState, sweeps: Sequence[Sweep]) -> DataFrame:
    """Return the id ranges to resume: neither stored nor tombstoned. Staged ids are refetched."""
    return find_missing_id_ranges(get_known_ids(state.main, state.tombstones), sweeps)


def get_gap_frontier(state: CrawlState, sweeps: Sequence[Sweep]) -> DataFrame:
    """Return the gaps left by earlier crawls: id ranges neither stored, staged nor tombstoned."""
    return find_missing_id_ranges(
        get_known_ids(state.main, state.staged, state.tombstones), sweeps
    )


def build_worklist(
    state: CrawlState, size: int = DEFAULT_LIMIT, batch: int = BATCH_SIZE
) -> DataFrame:
    """Return the `size` lowest unknown ids per kind, with a 1-based `position` and `batch_no`."""
    if size < 0 or batch < 1:
        raise ValueError(f"can't list {size} ids in batches of {batch}")
    known_ids = get_known_ids(state.main, state.staged, state.tombstones)
    upper_bound = size + known_ids.count()
    ids = take_smallest_ids(
        find_missing_id_ranges(known_ids, [Sweep(k, limit=upper_bound) for k in KINDS]),
        "kind",
        size,
    )
    return ids.withColumn("batch_no", F.ceil(F.col("position") / batch))


def write_worklist(
    state: CrawlState, target: str, size: int = DEFAULT_LIMIT, batch: int = BATCH_SIZE
) -> DataFrame:
    """Publish the next worklist for the fetchers, partitioned by kind and sorted by id."""
    sorted_worklist = build_worklist(state, size, batch).orderBy(*TITLE_KEY)
    return publish_table(sorted_worklist, target, "worklist", partition_by=["kind"])
