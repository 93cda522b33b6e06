"""Top-k selection and ranking within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelshelf.operators.ordered import add_running_total
from reelshelf.sources.scratch import materialize


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle, so each task shuffles at most `k` rows per
    group. This holds for `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(position_col, row_number).filter(F.col(position_col) <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first full row per key. Columns unused downstream are pruned before the shuffle."""
    return top_per_group(df, keys, order_by, 1, "_copy").drop("_copy")


def competition_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Return a rank lookup table with columns (`keys`, `value_col`, `rank_col`).

    The rank is 1 plus the number of rows in the group with a greater value. Only distinct values
    are sorted, so even a very frequent value contributes just one row.
    """
    counts = df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    cumulative = add_running_total(
        counts, keys, [F.desc(value_col)], F.col("count"), "above"
    )
    return materialize(
        cumulative.select(*keys, value_col, (F.col("above") + 1).alias(rank_col)),
        "ranks",
    )
