"""Ordered window operations for groups too large for a single task.

A regular window sends an entire group to one task. These operators range-partition by group and
sort key instead, splitting a large group into consecutive, evenly sized partitions. Each partition
is processed independently, and only one or two rows per partition are needed to combine results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelshelf.session import shuffle_partitions
from reelshelf.sources.scratch import materialize, materialize_and_measure

_PARTITION_ID_COLUMN = "_slice"


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers as `output_col`, sorted by `order_by` and starting at `after + 1`.

    The result is materialized, so each reuse costs only a scan.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {
        _PARTITION_ID_COLUMN: F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    indexed, max_partition_id = materialize_and_measure(
        sorted_df.withColumns(id_cols), "rows", F.max(_PARTITION_ID_COLUMN)
    )
    if not max_partition_id:
        return indexed.withColumn(output_col, F.col(output_col) + (after + 1)).drop(
            _PARTITION_ID_COLUMN
        )

    # Collect one row per partition. Its ids are already consecutive, from an arbitrary start.
    partition_stats = (
        indexed.groupBy(_PARTITION_ID_COLUMN)
        .agg(F.min(output_col), F.count("*"))
        .collect()
    )
    offsets = [0] * (max_partition_id + 1)
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = after + 1 - first_id
        after += row_count
    offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        F.col(_PARTITION_ID_COLUMN)
    ]
    return indexed.withColumn(output_col, F.col(output_col) + offset).drop(
        _PARTITION_ID_COLUMN
    )


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`: the sum of `weight` over the group's preceding rows, 0 for its first row."""

    def sum_preceding(
        value: Column, partition_by: Sequence[str], sort_by: Sequence[Column | str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*sort_by)
        return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    partition_keys = [*keys, _PARTITION_ID_COLUMN]
    partitioned = materialize(_range_partition(df, keys, order_by), "slices")
    # Only a group continued from the previous partition has an offset, so the broadcast holds at
    # most one row per partition.
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *partition_keys,
            sum_preceding(F.col("_weight"), keys, [_PARTITION_ID_COLUMN]).alias(
                "_carry"
            ),
        )
        .filter(F.col("_carry").isNotNull())
    )
    total = F.coalesce("_carry", F.lit(0)) + F.coalesce(
        sum_preceding(weight, partition_keys, order_by), F.lit(0)
    )
    with_offsets = _repartition_for_window(partitioned).join(
        F.broadcast(offsets), partition_keys, "left"
    )
    return with_offsets.select(*df.columns, total.alias(output_col))


def collapse_runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Collapse each group's consecutive rows with equal `value_col` into one (gaps and islands).

    Comparison is null-safe. `keys` must not be null and `order_by` must be unique within a group.
    Each run has `keys`, `value_col`, a 1-based `run_no`, a `rows` count, and three structs of the
    `order_by` columns: `first` and `last` for its first and last rows, and `follows` for the next.
    """
    local_runs = materialize(
        _collapse_partition_runs(df, keys, order_by, value_col), "runs"
    )
    is_boundary = (F.col("_piece") == 1) | F.col("follows").isNull()

    window = Window.partitionBy(*keys).orderBy(_PARTITION_ID_COLUMN, "_piece")
    prev_partition = F.lag(_PARTITION_ID_COLUMN).over(window)
    run_increment = (
        F.when(
            prev_partition == F.col(_PARTITION_ID_COLUMN),
            F.col("_piece") - F.lag("_piece").over(window),
        )
        .when(
            prev_partition.isNotNull()
            & F.lag(value_col).over(window).eqNullSafe(F.col(value_col)),
            0,
        )
        .otherwise(1)
    )
    boundary_runs = (
        local_runs.filter(is_boundary)
        .withColumn("follows", F.coalesce("follows", F.lead("first").over(window)))
        .withColumn("_begun", run_increment)
        .withColumn("run_no", F.sum("_begun").over(window))
    )
    merged_runs = boundary_runs.groupBy(*keys, value_col, "run_no").agg(
        F.sum("rows").alias("rows"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max_by("follows", _PARTITION_ID_COLUMN).alias("follows"),
    )

    # Only a group continued from the previous partition has an offset, so the broadcast holds at
    # most one row per partition.
    offsets = boundary_runs.filter(
        (F.col("_piece") == 1) & (F.col("run_no") > 1)
    ).select(*keys, _PARTITION_ID_COLUMN, (F.col("run_no") - 1).alias("_shift"))
    interior_runs = (
        local_runs.filter(~is_boundary)
        .join(F.broadcast(offsets), [*keys, _PARTITION_ID_COLUMN], "left")
        .withColumn("run_no", F.col("_piece") + F.coalesce("_shift", F.lit(0)))
    )
    return merged_runs.unionByName(interior_runs.select(*merged_runs.columns))


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return df.repartitionByRange(*keys, *order_by).withColumn(
        _PARTITION_ID_COLUMN, F.spark_partition_id()
    )


def _repartition_for_window(df: DataFrame) -> DataFrame:
    """Repartition by partition id for a window. Hashing would spread the ids unevenly over tasks."""
    return df.repartitionById(shuffle_partitions(df.sparkSession), _PARTITION_ID_COLUMN)


def _collapse_partition_runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    window = Window.partitionBy(*keys, _PARTITION_ID_COLUMN)
    ordered_window = window.orderBy(*order_by)
    is_first = F.row_number().over(ordered_window) == 1
    value_changed = ~F.lag(value_col).over(ordered_window).eqNullSafe(F.col(value_col))
    sort_key = F.struct(*order_by)
    return (
        _repartition_for_window(
            _range_partition(df.select(*keys, *order_by, value_col), keys, order_by)
        )
        .withColumn("_begins", is_first | value_changed)
        .withColumn("_piece", F.count_if("_begins").over(ordered_window))
        .groupBy(*keys, _PARTITION_ID_COLUMN, "_piece", value_col)
        .agg(
            F.count("*").alias("rows"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
        .withColumn("follows", F.lead("first").over(window.orderBy("_piece")))
    )
