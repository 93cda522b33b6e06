"""Incremental upserts whose cost scales with the size of the change rather than the table."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from reelshelf.sources import files
from reelshelf.sources.snapshots import TablePart, Snapshot


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read snapshot table whose changes are appended as new parts.

    `merge` reduces rows to one per key, preserving their columns. It must be associative and
    commutative, like a sum, a maximum or selecting the row with the lowest `seq`. Once the table
    has `max_parts` parts, the next upsert compacts the recent small ones into one.
    """

    snapshot: Snapshot
    name: str
    merge: Callable[[DataFrame], DataFrame]
    max_parts: int = 8

    def exists(self) -> bool:
        return self.name in self.snapshot

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current merged rows, optionally filtered to the given `keys`."""
        df = self.snapshot.read(self.name)
        if keys is not None:
            df = df.join(keys, keys.columns, "left_semi")
        return df if len(self.snapshot.parts(self.name)) == 1 else self.merge(df)

    def upsert(self, df: DataFrame, **options: Any) -> None:
        """Upsert `df`, which must have one row per key. Takes effect on publish.

        `options` are passed to `Snapshot.write`.
        """
        retained_parts, parts_to_compact = self._split_parts()
        if parts_to_compact:
            df = self.merge(
                df.unionByName(self.snapshot.read(self.name, parts_to_compact))
            )
        self.snapshot.write(self.name, df, keep=retained_parts, **options)

    def _split_parts(self) -> tuple[list[TablePart], list[TablePart]]:
        """Return the parts to retain and the parts to compact.

        An older part is compacted only if it is at most twice the combined size of newer parts.
        """
        parts = self.snapshot.parts(self.name)
        if len(parts) < self.max_parts:
            return parts, []
        sizes = [
            files.size_in_bytes(
                self.snapshot.spark, self.snapshot.path(self.name, part)
            )
            for part in parts
        ]
        split_index = len(parts) - 1
        while split_index > 0 and sizes[split_index - 1] <= 2 * sum(
            sizes[split_index:]
        ):
            split_index -= 1
        return parts[:split_index], parts[split_index:]
