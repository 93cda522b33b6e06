"""Tests for the bulk export files and their load script. All edge-case values are synthetic."""

import json
import re
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from reelshelf.catalog import model
from reelshelf.catalog.bulk_export import BulkExport, export_catalog
from reelshelf.catalog.load import rebuild_catalog
from reelshelf.cli import main
from reelshelf.functions.copy_text import to_copy_lines, decode_copy_field, split_lines
from reelshelf.sources.crawl_folder import CrawlFolder
from tests.support.comparison import collect_tuples, values
from tests.support.sessions import settings, stopped_at_publish
from tests.support.tables import write_tables

MEDIA_TYPE = "o'va \"x\" \\'); --\n\\q"
COPY_COMMAND_PATTERN = re.compile(
    r"""^\\copy "(\w+)" \((.*)\) FROM '(.*)'\n""", re.MULTILINE
)


@pytest.fixture(scope="module")
def catalog(spark, tmp_path_factory):
    array_fields = {
        "genres": [{"name": "a\tb"}],
        "studios": [{"id": 2**40, "name": r"\N"}],
    }
    anime = [
        {
            "seq": 1,
            "id": 2**62,
            "title": "A\\\n",
            "media_type": MEDIA_TYPE,
            **array_fields,
        }
    ]
    data = CrawlFolder(
        spark, write_tables(tmp_path_factory.mktemp("in"), anime_docs=anime)
    )
    return rebuild_catalog(data.documents(), str(tmp_path_factory.mktemp("catalog")))


@pytest.fixture(scope="module")
def export(spark, catalog, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("export"))
    main(["bulk-export", f"--catalog={catalog.snapshot.folder}", f"--target={target}"])
    return BulkExport.open(spark, target)


def read_exported_rows(export: BulkExport) -> dict[str, list[dict]]:
    """Parse each table's rows as the script's COPY commands would, in script order."""

    def decode_field(field: str) -> str | None:
        escapes = {"\\": "\\", "t": "\t", "n": "\n", "r": "\r"}
        return (
            None
            if field == r"\N"
            else re.sub(r"\\(.)", lambda match: escapes[match[1]], field)
        )

    script, tables = Path(export.script_path), {}
    for table, columns, path in COPY_COMMAND_PATTERN.findall(script.read_text()):
        names = json.loads(f"[{columns}]")
        lines = (script.parent / path).read_bytes().decode().split("\n")[:-1]
        rows = [
            dict(zip(names, map(decode_field, line.split("\t")), strict=True))
            for line in lines
        ]
        tables.setdefault(table, []).extend(rows)
    return tables


def test_encodes_fields_in_copy_text_format(spark):
    # This local time is ambiguous in New York because daylight saving time ends that night.
    timestamp = datetime(2024, 11, 3, 6, 30, tzinfo=timezone.utc)
    rows = [
        (
            "a\\b\t\n\r\b語",
            ['"', None, "NULL", "\\", "\t"],
            date(999, 1, 2),
            timestamp,
            Decimal(7),
        ),
        ("", [], None, None, None),
        (r"\N", None, None, None, None),
    ]
    schema = "text string, list array<string>, day date, instant timestamp, mean decimal(4,2)"
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        lines = values(to_copy_lines(spark.createDataFrame(rows, schema)), "value")
    assert [line.split("\t") for line in lines] == [
        [
            r"a\\b\t\n\r" + "\b語",
            r'{"\\"",NULL,"NULL","\\\\","\t"}',
            *("0999-01-02", "2024-11-03 06:30:00+00", "7.00"),
        ],
        ["", "{}", *[r"\N"] * 3],
        [r"\\N", *[r"\N"] * 4],
    ]


def test_strings_round_trip_through_copy_encoding(spark):
    texts = [None, "", "\\", "\\\\", r"\N", r"\t", "\\\t\\", "\r\n", r"\\n", "\\."]
    rows = list(zip(texts, reversed(texts)))
    fields_df = split_lines(
        to_copy_lines(spark.createDataFrame(rows, "a string, b string")), ["a", "b"]
    )
    assert (
        collect_tuples(
            fields_df.select(*[decode_copy_field(F.col(name)) for name in "ab"])
        )
        == rows
    )


def test_script_loads_all_columns_and_rows_with_parent_tables_first(catalog, export):
    tables = read_exported_rows(export)
    assert list(tables) == [*model.PARENT_TABLES, *model.BRIDGE_TABLES]
    assert {name: len(rows) for name, rows in tables.items()} == dict(
        collect_tuples(catalog.row_counts())
    )
    assert all(
        list(row) == catalog.table(n).columns
        for n, rows in tables.items()
        for row in rows
    )
    (anime,) = tables["anime"]
    assert json.loads(anime["title"]) == [
        {"original": "A\\\n"},
        {"en": "None"},
        {"jp": "None"},
    ]
    assert anime["media_type"] == MEDIA_TYPE
    assert tables["studio"] == [{"id": str(2**40), "name": r"\N"}]
    assert tables["genre"] == [{"id": "1", "name": "a\tb"}]


def test_exported_rows_satisfy_ddl_types_and_constraints(export):
    script = Path(export.script_path).read_text()
    assert script.count("ON DELETE CASCADE") == 2 * len(model.BRIDGE_TABLES)
    # DuckDB accepts PostgreSQL syntax but supports neither cascades nor psql meta-commands.
    statements = COPY_COMMAND_PATTERN.sub("", script[script.index("BEGIN;") :]).replace(
        " ON DELETE CASCADE", ""
    )
    with duckdb.connect() as connection:
        connection.execute(statements)
        for table, rows in read_exported_rows(export).items():
            for row in rows:
                placeholders = ", ".join("?" * len(row))
                connection.execute(
                    f'INSERT INTO "{table}" VALUES ({placeholders})', list(row.values())
                )
        assert connection.sql("SELECT enum_range(NULL::media_type)").fetchall() == [
            ([MEDIA_TYPE],)
        ]
        for name, table in model.TABLES.items():
            columns = connection.sql(f'DESCRIBE "{name}"').fetchall()
            key_types = {
                column[0]: column[1] for column in columns if column[3] == "PRI"
            }
            assert key_types == dict.fromkeys(table.primary_key, "BIGINT")
        with pytest.raises(duckdb.ConstraintException):
            connection.execute("INSERT INTO anime_genre VALUES (1, 1)")


def test_export_is_replaced_atomically(spark, catalog, target):
    first = export_catalog(catalog, target)
    with stopped_at_publish():
        export_catalog(catalog, target, missing_title="stopped")
    assert BulkExport.open(spark, target).script_path == first.script_path
    export_catalog(catalog, target, missing_title="?")
    latest = BulkExport.open(spark, target)
    for export, missing_title in ((first, "None"), (latest, "?")):
        titles = [
            json.loads(row["title"]) for row in read_exported_rows(export)["anime"]
        ]
        assert [title[1] for title in titles] == [{"en": missing_title}]


def test_rejects_too_many_enum_values_before_writing(catalog, target):
    with pytest.raises(ValueError, match="more than 3 values"):
        export_catalog(catalog, target, max_enum_values=3)
    assert not Path(target).exists()
