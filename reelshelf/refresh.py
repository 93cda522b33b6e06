"""End-to-end pipeline from crawl data to a report, in three stages: merge, load and report."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshelf.catalog.load import rebuild_catalog
from reelshelf.catalog.normalize import filter_by_kind
from reelshelf.catalog.tables import Catalog, StoredCatalog
from reelshelf.crawl.frontier import get_known_ids
from reelshelf.crawl.responses import (
    OK,
    get_first_new_responses,
    has_status,
    to_documents,
)
from reelshelf.crawl.store import CrawlStore
from reelshelf.functions.numbers import exact_average
from reelshelf.operators.frames import union_all
from reelshelf.schemas import KINDS, TITLE_KEY
from reelshelf.session import run_concurrently
from reelshelf.sources.crawl_folder import CrawlFolder
from reelshelf.sources.scratch import materialize
from reelshelf.sources.snapshots import Snapshot

STAGES = ("merge", "load", "report")


@dataclass(frozen=True)
class Refresh:
    """Pipeline run that refreshes `<target>/collections`, `<target>/catalog` and `<target>/report`.

    Each stage reads the previous stage's published output, so it can be run or rerun on its own.
    With a `run_id`, a restart also skips outputs already published under that id.
    """

    data: CrawlFolder
    target: str
    run_id: str | None = None

    def run(self, stages: Sequence[str] = STAGES) -> None:
        if unknown := set(stages) - set(STAGES):
            raise ValueError(f"stages are {STAGES}, not {sorted(unknown)}")
        for name, stage in zip(STAGES, (self._merge, self._load, self._report)):
            if name in stages:
                stage()

    def genre_report(self) -> DataFrame:
        """Read the published genre report."""
        return self._snapshot("report").read("genre_report")

    def _merge(self) -> None:
        run_concurrently(
            self.data.spark, [partial(self._merge_kind, kind) for kind in KINDS]
        )

    def _merge_kind(self, kind: str) -> None:
        """Merge documents in order of precedence: previously merged, stored, staged, fetched."""
        store = self._store(kind)
        if self._is_done(store.snapshot):
            return
        state = self.data.state(kind)
        existing = (store.main(), state.main, store.staged(), state.staged)
        ok_responses = filter_by_kind(self.data.fetch_log(), kind).filter(
            has_status(OK)
        )
        new_responses = get_first_new_responses(ok_responses, get_known_ids(*existing))
        store.replace_main(
            *existing,
            materialize(to_documents(new_responses, "fetched", kind), "fetched"),
        )
        store.publish(run_id=self.run_id)

    def _load(self) -> None:
        if not self._is_done(self._snapshot("catalog")):
            rebuild_catalog(
                self._documents(), f"{self.target}/catalog", run_id=self.run_id
            )

    def _report(self) -> None:
        snapshot = self._snapshot("report")
        if self._is_done(snapshot):
            return
        catalog = StoredCatalog.open(self.data.spark, f"{self.target}/catalog")
        snapshot.write("genre_report", genre_report(catalog, self._documents()))
        snapshot.publish(run_id=self.run_id, catalog_version=catalog.snapshot.version)

    def _documents(self) -> DataFrame:
        return union_all(self._store(kind).snapshot.read("main") for kind in KINDS)

    def _store(self, kind: str) -> CrawlStore:
        return CrawlStore(self.data.spark, f"{self.target}/collections", kind)

    def _snapshot(self, name: str) -> Snapshot:
        return Snapshot(self.data.spark, f"{self.target}/{name}")

    def _is_done(self, snapshot: Snapshot) -> bool:
        return self.run_id is not None and snapshot.notes.get("run_id") == self.run_id


def genre_report(catalog: Catalog, origins: DataFrame) -> DataFrame:
    """Return the title count, count added by the merge and average score per kind and genre.

    `origins` maps each (kind, id) to its `origin`.
    """

    def aggregate_by_genre(kind: str) -> DataFrame:
        titles = catalog.titles(kind, "mean")
        return (
            titles.join(
                filter_by_kind(origins, kind).select(*TITLE_KEY, "origin"), "id"
            )
            .join(catalog.table(f"{kind}_genre").toDF("id", "genre_id"), "id")
            .groupBy("kind", "genre_id")
            .agg(
                F.count("*").alias("title_count"),
                F.count_if(F.col("origin") != "main").alias("added_count"),
                F.count("mean").alias("scored_count"),
                exact_average("mean").alias("average_mean"),
            )
        )

    names = catalog.table("genre").toDF("genre_id", "genre_name")
    genre_stats = union_all(aggregate_by_genre(kind) for kind in KINDS).join(
        names, "genre_id"
    )
    return genre_stats.select(
        "kind",
        "genre_name",
        "title_count",
        "added_count",
        "scored_count",
        "average_mean",
    )
