"""Helpers for writing and reading small crawl folders as plain Python rows."""

import json
import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reelshelf import schemas

SCHEMAS = {
    **{
        f"{kind}_{suffix}": schemas.document_schema(kind)
        for kind in schemas.KINDS
        for suffix in ("docs", "staged")
    },
    "dead_ids": schemas.TOMBSTONES_SCHEMA,
    "fetch_log": schemas.FETCH_LOG_SCHEMA,
    "season_pages": schemas.LISTING_PAGES_SCHEMA,
    "title_dates": schemas.TITLE_DATES_SCHEMA,
}

START_TIME = datetime(2025, 7, 1, tzinfo=timezone.utc)


def append_rows(folder: Path | str, table: str, rows: list[dict]) -> Path:
    """Append rows to a table as one Parquet file and return its path. Omitted columns are null."""
    path = Path(folder, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table]))
    # Write to a temporary file and rename it, so a running stream never reads a partial file.
    pq.write_table(arrow_table, path / "_arriving")
    return (path / "_arriving").rename(path / f"{uuid.uuid4().hex}.parquet")


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write the given tables and create the remaining ones empty."""
    for table in SCHEMAS:
        append_rows(folder, table, tables.get(table, []))
    return str(folder)


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{table}.parquet")).to_pylist()


def list_data_files(snapshot, table: str, folder: str = "") -> list[Path]:
    """List the data files of a published table or a subfolder, sorted by name within each part."""
    part_dirs = [
        Path(snapshot.path(table, part), folder) for part in snapshot.parts(table)
    ]
    return [file for part_dir in part_dirs for file in sorted(part_dir.rglob("part-*"))]


def read_rows_in_file_order(snapshot, table: str, folder: str = "") -> list[dict]:
    files = list_data_files(snapshot, table, folder)
    return [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]


def read_deduplicated_documents(folder: str, kind: str) -> dict[int, dict]:
    """Return the stored documents of `kind` keyed by id, keeping the lowest `seq` for each id."""
    latest_first = sorted(
        read_rows(folder, f"{kind}_docs"), key=lambda row: -row["seq"]
    )
    return {row["id"]: row for row in latest_first}


def get_genre_names(document: dict) -> set[str]:
    return {genre["name"] for genre in document["genres"] or [] if genre} - {None}


def documents(*ids: int, label: str = "stored") -> list[dict]:
    """Build a document for each id, in order, with a title made of `label` and its `seq`."""
    return [
        {"seq": seq, "id": title_id, "title": f"{label} {seq}"}
        for seq, title_id in enumerate(ids, start=1)
    ]


def make_response(
    seq: int, title_id: int, status_code: int | None = 200, **overrides
) -> dict:
    """Build an anime fetch log row at `START_TIME` plus `second` seconds (default: `seq`)."""
    offset_seconds = overrides.pop("second", seq)
    document = {
        "id": title_id,
        "title": f"fetched {seq}",
        **overrides.pop("members", {}),
    }
    return {
        "seq": seq,
        "kind": "anime",
        "id": title_id,
        "fetcher_id": 1,
        "fetched_at": START_TIME + timedelta(seconds=offset_seconds),
        "status_code": status_code,
        "body": json.dumps(document) if status_code == 200 else None,
        **overrides,
    }


def make_listing_page(
    seq: int, walk_id: int, page_no: int, ids: list[int], more: bool, **overrides
) -> dict:
    """Build a valid listing page containing `ids`, with a next-page link if `more` is true."""
    paging = (
        {"next": f"https://example.org/s?offset={100 * (page_no + 1)}"} if more else {}
    )
    body = json.dumps(
        {"data": [{"node": {"id": title_id}} for title_id in ids], "paging": paging}
    )
    return {
        "seq": seq,
        "walk_id": walk_id,
        "year": 2025,
        "season": "summer",
        "page_no": page_no,
        "status_code": 200,
        "body": body,
        **overrides,
    }
