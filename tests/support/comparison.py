"""Helpers for collecting Spark results and comparing them with DuckDB results."""

import json
import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb

TABLES = (
    "anime_docs",
    "manga_docs",
    "anime_staged",
    "manga_staged",
    "dead_ids",
    "fetch_log",
    "season_pages",
    "title_dates",
)

# JSON string columns, compared without regard to whitespace, escaping or key order.
_JSON_COLUMNS = ("item", "title_json")


def collect_tuples(df, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [tuple(row) for row in df.select(*columns or "*").collect()]


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    return sorted(collect_tuples(df, *columns), key=_sort_key)


def values(df, column: str) -> list:
    return [value for (value,) in collect_tuples(df, column)]


def run_sql(
    data_dir: str, statement: str, expected_columns: list[str] | None = None
) -> list[dict]:
    """Query the tables in `data_dir` with DuckDB, optionally checking the result's column names."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source}')"
            )
        result = connection.execute(statement)
        columns = [column[0] for column in result.description]
        assert expected_columns in (
            None,
            columns,
        ), f"{expected_columns} are not {columns}"
        return [dict(zip(columns, row)) for row in result.fetchall()]


def assert_same_rows(
    spark_rows: list, expected_rows: list[dict], ordered: bool = False
) -> None:
    actual = [_normalize_row(row.asDict()) for row in spark_rows]
    expected = [_normalize_row(row) for row in expected_rows]
    if not ordered:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _normalize_row(row: dict) -> tuple:
    def normalize_value(name, value):
        if isinstance(value, datetime):
            return value.astimezone(timezone.utc)
        if name in _JSON_COLUMNS:
            return json.dumps(json.loads(value), sort_keys=True)
        return value

    return tuple(normalize_value(name, value) for name, value in row.items())


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, value) for value in row if not isinstance(value, float)
    )


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted and type(got) is type(wanted)
