"""Persistent state that the crawl jobs read and update."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshelf.crawl.merge import merge_collections
from reelshelf.operators.frames import conform_to_schema, empty_frame
from reelshelf.schemas import (
    TITLE_KEY,
    TOMBSTONES_SCHEMA,
    check_kind,
    collection_schema,
)
from reelshelf.sources.crawl_folder import CrawlState
from reelshelf.sources.snapshots import Snapshot

# Key in the snapshot notes that flags a restored main collection, which may contain duplicate ids.
_RESTORED_COLUMN = "is_restored"


class CrawlStore:
    """The main, staging and tombstone tables for one kind, stored in `<folder>/<kind>`.

    Until a table is first written, reads fall back to `initial` or to an empty DataFrame. `initial`
    is never modified. Changes become visible atomically when published.

    A tombstone has `kind`, `id` and the `seq` of its source response, null if it was inherited.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        kind: str,
        initial: CrawlState | None = None,
    ):
        self.spark = spark
        self.kind = check_kind(kind)
        self.snapshot = Snapshot(spark, f"{folder.rstrip('/')}/{kind}")
        self._initial = initial
        self._schemas = {
            "main": collection_schema(kind),
            "staged": collection_schema(kind),
            "tombstones": TOMBSTONES_SCHEMA[:].add("seq", "long"),
        }

    def main(self) -> DataFrame:
        return self._read("main")

    def staged(self) -> DataFrame:
        return self._read("staged")

    def tombstones(self) -> DataFrame:
        return self._read("tombstones")

    def state(self) -> CrawlState:
        return CrawlState(self.main(), self.staged(), self.tombstones())

    def is_merged(self) -> bool:
        """Return whether the main collection was produced by a merge and staging is empty."""
        was_merged = "main" in self.snapshot and not self.snapshot.notes.get(
            _RESTORED_COLUMN
        )
        return was_merged and self.staged().isEmpty()

    def stage(self, documents: DataFrame) -> None:
        self._append("staged", documents)

    def add_tombstones(self, responses: DataFrame) -> None:
        self._append("tombstones", responses.select(*TITLE_KEY, "seq"))

    def replace_main(self, *collections: DataFrame) -> None:
        """Overwrite main with the merged `collections` (must include staging), then clear staging."""
        self.snapshot.write(
            "main",
            conform_to_schema(merge_collections(*collections), self._schemas["main"]),
        )
        self.snapshot.truncate("staged", self._schemas["staged"])
        self.snapshot.notes.pop(_RESTORED_COLUMN, None)

    def restore(self, table: str, df: DataFrame) -> None:
        """Overwrite `table` with `df` without deduplicating. Tombstones keep their `position`."""
        schema = self._schemas[table]
        if table == "tombstones":
            schema = schema[:].add("position", "long")
        self.snapshot.write(table, conform_to_schema(df, schema))
        if table == "main":
            self.snapshot.notes[_RESTORED_COLUMN] = True

    def publish(self, **notes: str | None) -> None:
        self.snapshot.publish(**notes)

    def _read(self, table: str) -> DataFrame:
        if table in self.snapshot:
            return self.snapshot.read(table)
        if self._initial is None:
            return empty_frame(self.spark, self._schemas[table])
        initial_df = getattr(self._initial, table)
        return conform_to_schema(
            initial_df.filter(F.col("kind") == self.kind), self._schemas[table]
        )

    def _append(self, table: str, df: DataFrame) -> None:
        df = conform_to_schema(df, self._schemas[table])
        if table not in self.snapshot:
            df = self._read(table).unionByName(df)
        self.snapshot.append(table, df)
