"""Export the catalog as COPY files and a load script, for a PostgreSQL database Spark can't reach.

Tasks write the files in parallel, without a shuffle. The script uses paths relative to the export
directory, so the directory can be copied anywhere and loaded there with `psql -f <script>`.
"""

import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelshelf.catalog import database, model
from reelshelf.catalog.tables import Catalog
from reelshelf.functions.copy_text import to_copy_lines, split_lines
from reelshelf.functions.titles import LEGACY_MISSING, title_to_json
from reelshelf.schemas import KINDS
from reelshelf.session import run_concurrently
from reelshelf.sources import files
from reelshelf.sources.snapshots import Snapshot

_PREAMBLE = (
    "-- Replaces the catalog in one transaction. Run it with psql -f from the folder it is in.",
    r"\set ON_ERROR_STOP on",
    r"\encoding UTF8",
    "SET standard_conforming_strings = on;",
    "BEGIN;",
)


@dataclass(frozen=True)
class BulkExport:
    """A published export: data files for the ten tables and a script that loads only those files."""

    snapshot: Snapshot

    @classmethod
    def open(cls, spark: SparkSession, export_dir: str) -> "BulkExport":
        """Open the latest export published in `export_dir`."""
        snapshot = Snapshot(spark, export_dir)
        if "script" not in snapshot.notes:
            raise FileNotFoundError(f"no bulk export is published in {export_dir}")
        return cls(snapshot)

    @property
    def script_path(self) -> str:
        return f"{self.snapshot.folder}/{self.snapshot.notes['script']}"

    def fields(self, table: str) -> DataFrame:
        """Read an exported table as raw fields: every column is an escaped, non-null string."""
        return split_lines(
            self.snapshot.read(table), self.snapshot.notes["columns"][table]
        )


def export_catalog(
    catalog: Catalog,
    target: str,
    missing_title: str | None = LEGACY_MISSING,
    max_enum_values: int = database.MAX_ENUM_VALUES,
) -> BulkExport:
    """Replace the export in `target` with the ten tables in COPY text format and a load script.

    The script drops and recreates the six enum types and the tables, with their keys, and loads
    parent tables before bridge tables. A missing title variant is written as `missing_title`. Each
    export has its own files and script, so an interrupted export leaves the previous one loadable.

    Values are not sanitized. PostgreSQL rejects NUL characters and enum values over 63 bytes, in
    which case the script aborts and leaves the database unchanged. The script inlines every enum
    value, so exceeding `max_enum_values` raises an error before anything is written.
    """
    tables = {
        name: _to_export_format(name, catalog.table(name), missing_title)
        for name in model.TABLES
    }
    domains = catalog.table("domains")
    enum_ddl = database.enum_statements(domains, max_enum_values)
    snapshot = Snapshot(domains.sparkSession, target)
    write = partial(snapshot.write, file_format="text")
    run_concurrently(
        snapshot.spark,
        [partial(write, name, to_copy_lines(df)) for name, df in tables.items()],
    )

    script_name = f"load-v{snapshot.version + 1}-{uuid.uuid4().hex[:12]}.sql"
    lines = _generate_script_lines(
        snapshot, {name: df.schema for name, df in tables.items()}, enum_ddl
    )
    files.create_text_file(
        snapshot.spark, f"{snapshot.folder}/{script_name}", "\n".join(lines) + "\n"
    )
    columns = {name: df.columns for name, df in tables.items()}
    return BulkExport(snapshot.publish(script=script_name, columns=columns))


def _to_export_format(
    name: str, table: DataFrame, missing_title: str | None
) -> DataFrame:
    """Cast primary key columns to 64-bit integers and serialize titles in the legacy JSON format."""
    converted = {key: F.col(key).cast("long") for key in model.TABLES[name].primary_key}
    if name in KINDS:
        converted["title"] = title_to_json(F.col("title"), missing_title)
    return table.withColumns(converted)


def _generate_script_lines(
    snapshot: Snapshot, schemas: Mapping[str, StructType], enum_ddl: list[str]
) -> Iterator[str]:
    yield from _PREAMBLE
    yield from (f'DROP TABLE IF EXISTS "{name}";' for name in reversed(model.TABLES))
    yield from (f"{statement};" for statement in enum_ddl)
    for name, schema in schemas.items():
        yield database.create_statement(
            name, schema, postgres=True, native_enums=True
        ) + ";"
    for name, schema in schemas.items():
        columns = ", ".join(f'"{column}"' for column in schema.names)
        for path in _list_data_files(snapshot, name):
            yield rf'\copy "{name}" ({columns}) FROM {database.text_literal(path)}'
    yield "COMMIT;"


def _list_data_files(snapshot: Snapshot, table: str) -> list[str]:
    """List a table's data files as paths relative to the export directory."""
    return [
        f"{table}/{part.name}/{name}"
        for part in snapshot.parts(table)
        for name in sorted(files.list_names(snapshot.spark, snapshot.path(table, part)))
        if not name.startswith(("_", "."))
    ]
