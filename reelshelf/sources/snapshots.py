"""Versioned snapshots that publish changes to multiple tables atomically.

Data is written to new folders, `<folder>/<table>/part=<unique>`. A versioned manifest in
`<folder>/_versions`, written last, lists the parts of each table. Nothing is overwritten or
deleted, so an interrupted job leaves the previous version readable, and a job can read the table
it is replacing. Each folder supports a single writer; a concurrent writer fails on publish.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelshelf.operators.frames import empty_frame
from reelshelf.session import run_concurrently
from reelshelf.sources import files

logger = logging.getLogger(__name__)

DataFrameSource = DataFrame | Callable[[], DataFrame]


@dataclass(frozen=True)
class TablePart:
    """The output of one write to a table. `bounds` optionally holds a column's min and max."""

    name: str
    bounds: list[int | None] | None = None

    def overlaps(self, low: int | None, high: int | None) -> bool:
        """Return whether the part may contain values in [low, high]. Null bounds mean no rows."""
        if self.bounds is None:
            return True
        min_value, max_value = self.bounds
        return None not in (low, min_value) and min_value <= high and low <= max_value


class Snapshot:
    """The latest published tables of a folder, plus this object's unpublished changes."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.version = self._latest_version()
        manifest = {}
        if self.version:
            manifest = json.loads(
                files.read_text(spark, self._manifest_path(self.version))
            )
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})
        self.notes: dict[str, Any] = manifest.get("notes", {})

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def tables(self) -> list[str]:
        return sorted(self._tables)

    def parts(self, table: str) -> list[TablePart]:
        """Return the parts of `table`, oldest first, or an empty list if it does not exist."""
        return [
            TablePart(**part) for part in self._tables.get(table, {}).get("parts", [])
        ]

    def path(self, table: str, part: TablePart) -> str:
        return f"{self._folder_of(table)}/{part.name}"

    def read(self, table: str, parts: Sequence[TablePart] | None = None) -> DataFrame:
        """Read `table`, optionally restricted to the given `parts`."""
        if table not in self:
            raise FileNotFoundError(f"no table {table!r} is published in {self.folder}")
        metadata = self._tables[table]
        schema = StructType.fromJson(metadata["schema"])
        selected_parts = self.parts(table) if parts is None else parts
        if not selected_parts:
            return empty_frame(self.spark, schema)
        paths = [self.path(table, part) for part in selected_parts]
        if not metadata["partition_by"]:
            return self.spark.read.load(paths, metadata["format"], schema)
        df = self.spark.read.load(
            paths, metadata["format"], schema, basePath=self._folder_of(table)
        )
        # Partition paths encode empty strings and nulls identically. Partition keys are never
        # null, so restore the empty strings.
        return df.fillna("", metadata["partition_by"]).selectExpr(*schema.names)

    def write(
        self,
        table: str,
        df: DataFrame,
        *,
        keep: Sequence[TablePart] = (),
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        bounds_of: str | None = None,
    ) -> None:
        """Replace `table` with `df` plus the existing parts in `keep`. Takes effect on publish.

        `bounds_of` names an integer column whose min and max are recorded for the new part.
        """
        part = TablePart(f"part=v{self.version + 1}-{uuid.uuid4().hex[:12]}")
        path = self.path(table, part)
        observation = Observation()
        if bounds_of:
            df = df.observe(
                observation, F.min(bounds_of).alias("lo"), F.max(bounds_of).alias("hi")
            )
        df.write.save(
            path,
            file_format,
            partitionBy=list(partition_by) or None,
            **files.NO_SUCCESS_MARKER_OPTIONS,
        )
        if bounds_of:
            part = TablePart(part.name, [observation.get["lo"], observation.get["hi"]])
        # A partitioned write of an empty DataFrame produces no files to read.
        has_files = not partition_by or any(
            "=" in n for n in files.list_names(self.spark, path)
        )
        parts = [*keep, part] if has_files else keep
        self._define(table, df.schema, parts, partition_by, file_format)

    def append(self, table: str, df: DataFrame, **options: Any) -> None:
        """Append `df` to `table` without rewriting its files. `options` are passed to `write`."""
        self.write(table, df, keep=self.parts(table), **options)

    def write_all(
        self, tables: Mapping[str, DataFrameSource], append: bool = False
    ) -> None:
        """Write tables concurrently. Pass a callable for a DataFrame that is expensive to build."""
        write = self.append if append else self.write

        def write_table(table: str, source: DataFrameSource) -> None:
            write(table, source if isinstance(source, DataFrame) else source())

        run_concurrently(
            self.spark, [partial(write_table, *entry) for entry in tables.items()]
        )

    def truncate(self, table: str, schema: StructType) -> None:
        """Replace `table` with an empty table. Takes effect on publish."""
        self._define(table, schema, [])

    def publish(self, **notes: Any) -> "Snapshot":
        """Atomically commit all pending changes, storing `notes` as metadata in the manifest."""
        manifest = {"tables": self._tables, "notes": self.notes | notes}
        files.create_text_file(
            self.spark, self._manifest_path(self.version + 1), json.dumps(manifest)
        )
        self.version += 1
        self.notes = manifest["notes"]
        logger.info("published version %d of %s", self.version, self.folder)
        return self

    def unused_folders(self) -> list[str]:
        """List folders used only by older versions or unfinished runs, for a retention job."""
        return [
            f"{self._folder_of(table)}/{name}"
            for table in self.tables()
            for name in sorted(
                set(files.list_names(self.spark, self._folder_of(table)))
                - {part.name for part in self.parts(table)}
            )
        ]

    def _define(
        self,
        table: str,
        schema: StructType,
        parts: Sequence[TablePart],
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        self._tables[table] = {
            "format": file_format,
            "schema": schema.jsonValue(),
            "partition_by": list(partition_by),
            "parts": [asdict(part) for part in parts],
        }

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, relying on versions being contiguous.

        This avoids listing the many manifests that a streaming job produces.
        """

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _folder_of(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def _manifest_path(self, version: int) -> str:
        return f"{self.folder}/_versions/{version:010d}.json"


def publish_table(df: DataFrame, folder: str, table: str, **options: Any) -> DataFrame:
    """Replace one table in `folder` and read it back. `options` are passed to `Snapshot.write`."""
    snapshot = Snapshot(df.sparkSession, folder)
    snapshot.write(table, df, **options)
    return snapshot.publish().read(table)
