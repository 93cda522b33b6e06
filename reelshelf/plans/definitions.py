"""Reference implementations of the queries in DuckDB SQL, used by tests to compare results.

The statements read the crawl tables as views of the same names. Each file in `sql/shared` defines
a common table expression (CTE) named after the file, prepended to every statement that uses it.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def list_defined_queries() -> list[str]:
    """Return the names of the queries that have a SQL definition."""
    return sorted(_read_sql_files(_SQL_DIR))


def get_sql_definition(query: str) -> str:
    """Return a self-contained SQL statement for `query`, including the shared CTEs it needs."""
    shared_ctes = _read_sql_files(_SQL_DIR / "shared")
    statement = (_SQL_DIR / f"{query}.sql").read_text(encoding="utf-8")
    required_ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in shared_ctes and name not in required_ctes:
                collect_ctes(shared_ctes[name])
                required_ctes[name] = f"{name} AS (\n{shared_ctes[name]})"

    collect_ctes(statement)
    if not required_ctes:
        return statement
    return (
        "WITH "
        + ",\n".join(required_ctes.values())
        + f"\nSELECT * FROM (\n{statement})"
    )


def _read_sql_files(folder) -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in folder.iterdir()
        if file.name.endswith(".sql")
    }
