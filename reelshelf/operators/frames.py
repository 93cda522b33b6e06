"""Helpers for unioning and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema`, filling missing ones with null.

    Unlike `DataFrame.to`, this doesn't rebuild nested values.
    """
    present = set(df.columns)
    nulls = {
        field.name: f"CAST(NULL AS {field.dataType.simpleString()})" for field in schema
    }
    return df.selectExpr(
        *[c if c in present else f"{null} AS {c}" for c, null in nulls.items()]
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    return conform_to_schema(spark.range(1).select(), schema).limit(0)


def row_counts(frames: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Compute the `row_count` of each named DataFrame, including empty ones, in a single job."""
    tagged = union_all(
        df.selectExpr(f"{i} AS frame") for i, df in enumerate(frames.values())
    )
    counts = tagged.selectExpr(
        *[f"count_if(frame = {i}) AS `{name}`" for i, name in enumerate(frames)]
    )
    return counts.unpivot([], None, name_col, "row_count")


def unpivot_fields(
    df: DataFrame, id_cols: Sequence[str], fields: Mapping[str, str]
) -> DataFrame:
    """Unpivot `fields` (name to column path) into (`id_cols`, field, value), dropping nulls."""
    # Unlike `unpivot`, `stack` still compiles when large expressions are built on its result.
    stack_args = ", ".join(f"'{name}', {path}" for name, path in fields.items())
    unpivoted = df.selectExpr(
        *id_cols, f"stack({len(fields)}, {stack_args}) AS (field, value)"
    )
    return unpivoted.filter("value IS NOT NULL")
