"""Validate a catalog's primary key, foreign key and domain constraints.

Each check returns its violations as (rule, subject, key, records) and makes a single pass over the
key columns of all the tables it covers.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelshelf.catalog import model
from reelshelf.catalog.tables import Catalog, StoredCatalog
from reelshelf.operators.constraints import find_invalid_keys, find_missing_parent_keys
from reelshelf.operators.frames import unpivot_fields, union_all
from reelshelf.session import run_concurrently

_MAX_ERROR_EXAMPLES = 5


class IntegrityError(ValueError):
    """Raised when data violates a catalog constraint. The data is not published."""


def primary_key_faults(catalog: Catalog) -> DataFrame:
    """Find null and duplicate primary keys in each table."""
    keys = union_all(
        catalog.table(name).selectExpr(
            f"'{name}' AS subject",
            f"bigint({spec.primary_key[0]}) AS head",
            f"bigint({spec.primary_key[-1]}) AS tail",
        )
        for name, spec in model.TABLES.items()
    )
    composite_key = F.when(
        F.col("subject").isin(*model.BRIDGE_TABLES), F.array("head", "tail")
    )
    return _format_violations(
        find_invalid_keys(keys, keys.columns),
        "primary_key",
        composite_key.otherwise(F.array("head")),
    )


def foreign_key_faults(
    catalog: Catalog, bridges: Sequence[str] = model.BRIDGE_TABLES
) -> DataFrame:
    """Find ids that are referenced by `bridges` but missing from the parent table."""

    def unpivot_foreign_keys(bridge: str) -> DataFrame:
        foreign_keys = model.TABLES[bridge].foreign_keys
        renamed = catalog.table(bridge).withColumnsRenamed(foreign_keys)
        return renamed.unpivot([], list(foreign_keys.values()), "subject", "id")

    referenced_ids = union_all(unpivot_foreign_keys(bridge) for bridge in bridges)
    parents = {
        name
        for bridge in bridges
        for name in model.TABLES[bridge].foreign_keys.values()
    }
    parent_ids = union_all(
        catalog.table(name).selectExpr(f"'{name}' AS subject", "bigint(id) AS id")
        for name in sorted(parents)
    )
    return _format_violations(
        find_missing_parent_keys(referenced_ids, parent_ids), "foreign_key", F.col("id")
    )


def domain_faults(catalog: Catalog) -> DataFrame:
    """Find enum values in the title tables that are not in their domain."""
    actual_values = union_all(
        unpivot_fields(catalog.table(kind), [], dict(zip(columns, columns)))
        for kind, columns in model.ENUM_COLUMNS.items()
    ).withColumnRenamed("field", "subject")
    allowed_values = catalog.table("domains").withColumnRenamed("domain", "subject")
    return _format_violations(
        find_missing_parent_keys(actual_values, allowed_values),
        "domain",
        F.col("value"),
    )


INTEGRITY_CHECKS = (primary_key_faults, foreign_key_faults, domain_faults)


def validate_catalog(catalog: StoredCatalog) -> None:
    """Raise `IntegrityError` if any row violates a primary key, foreign key or domain constraint."""

    def run_check(check) -> None:
        raise_on_violations(check(catalog), "the catalog breaks its constraints")

    run_concurrently(
        catalog.snapshot.spark,
        [partial(run_check, check) for check in INTEGRITY_CHECKS],
    )


def raise_on_violations(violations: DataFrame, message: str) -> None:
    """Raise `IntegrityError` with a few example rows if `violations` is not empty."""
    examples = violations.orderBy(*violations.columns).take(_MAX_ERROR_EXAMPLES)
    if examples:
        raise IntegrityError(
            f"{message}, for example: {[row.asDict() for row in examples]}"
        )


def _format_violations(df: DataFrame, rule: str, key: Column) -> DataFrame:
    return df.select(
        F.lit(rule).alias("rule"), "subject", key.cast("string").alias("key"), "records"
    )
