"""Primary key and foreign key checks, written as queries that return the violations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshelf.sources.scratch import materialize


def find_invalid_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return key values that are duplicated or contain a null, with a `records` count for each."""
    has_null = F.array_contains(F.array(*[F.col(name).isNull() for name in keys]), True)
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("records"))
    return key_counts.filter((F.col("records") > 1) | has_null)


def find_missing_parent_keys(child: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Return keys in `child` that are missing from `parent_keys`, with a `records` count for each.

    All columns of `parent_keys` form the join key. Aggregating before the join reduces a parent
    with many children to a single row.
    """
    join_keys = parent_keys.columns
    child_counts = child.groupBy(*join_keys).agg(F.count("*").alias("records"))
    return child_counts.join(parent_keys.distinct(), join_keys, "left_anti")


def find_orphan_rows(child: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Return the rows of `child` whose key is missing from `parent_keys`."""
    missing_keys = materialize(
        find_missing_parent_keys(child, parent_keys).drop("records"), "missing-parents"
    )
    return child.join(missing_keys, parent_keys.columns, "left_semi").select(
        *child.columns
    )
