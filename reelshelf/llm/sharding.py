"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Keys and each shard's virtual nodes are hashed onto a ring. A key is assigned to the next node
clockwise whose shard still has capacity. No shard exceeds its capacity, and adding a shard or
new rows reassigns few existing rows.

The ring is split into equal arcs (hash ranges), and assignment runs on per-arc row counts instead
of individual rows, so that table stays bounded for any input. Only DataFrame functions are used.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelshelf.llm.runtime import stage, stage_and_measure
from reelshelf.operators.ordered import add_running_total
from reelshelf.sources.scratch import release_scratch_tables

# The ring has 2**64 points, split into 65,536 arcs of 2**48 points each.
_ARC_BITS = 48
_NUM_ARCS = 1 << (64 - _ARC_BITS)
# This many extra rows in one arc have a negligible effect on task time.
_SKEW_ROW_THRESHOLD = 1000


def assign_shards(
    df: DataFrame,
    key_col: str,
    num_shards: int,
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Add or replace `shard` and `slot`, a consecutive index within the shard. Both start at 0.

    No shard gets more than `1 + slack` times the average row count, rounded up. With zero slack,
    shard sizes differ by at most one; with more, fewer rows are reassigned when the data changes.

    `key_col` should uniquely identify a row. Assignment ignores row contents, so duplicates and
    large sources are distributed like any other rows. Rows with null or duplicate keys are also
    assigned, in arbitrary relative order. Hot keys overflow to other shards as usual and are
    never collected in a single task. Each row counts as one regardless of text length, and empty
    input produces empty output.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    keyed_df = df.select(
        F.shiftright(F.xxhash64(key_col), _ARC_BITS).alias("arc"),
        F.col(key_col).alias("key"),
        F.struct("*").alias("row"),
    )
    arc_counts, total_rows = stage_and_measure(
        keyed_df.groupBy("arc").count(), "ring-arcs", "sum(count)"
    )
    assignments = _assign_arcs_to_shards(arc_counts, num_shards, slack, virtual_nodes)
    passthrough_cols = [
        F.col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    return (
        _rank_within_arcs(keyed_df, arc_counts, total_rows)
        # Safe to broadcast: each shard splits at most one range, giving at most arcs + shards rows.
        .join(F.broadcast(assignments), "arc")
        .filter("rank >= first_rank AND rank < first_rank + size")
        .select(
            *passthrough_cols, "shard", F.expr("first_slot + rank - first_rank AS slot")
        )
    )


def _rank_within_arcs(
    df: DataFrame, arc_counts: DataFrame, total_rows: int
) -> DataFrame:
    """Add a consecutive, zero-based `rank` within each arc, ordered by key.

    Distinct keys spread evenly. Arcs skewed by a hot key are ranked across multiple tasks.
    """
    rank = F.row_number().over(Window.partitionBy("arc").orderBy("key")) - 1
    skewed_arcs = arc_counts.filter(
        F.col("count") > 2 * total_rows // _NUM_ARCS + _SKEW_ROW_THRESHOLD
    )
    if skewed_arcs.isEmpty():
        return df.withColumn("rank", rank)
    unskewed_df = df.join(F.broadcast(skewed_arcs), "arc", "left_anti").withColumn(
        "rank", rank
    )
    skewed_df = df.join(F.broadcast(skewed_arcs), "arc", "left_semi")
    # Materialize the tie-breaker IDs so they stay stable across task retries.
    skewed_df = stage(
        skewed_df.withColumn("copy", F.monotonically_increasing_id()), "crowded-arcs"
    )
    ranked_df = add_running_total(skewed_df, ["arc"], ["key", "copy"], F.lit(1), "rank")
    return unskewed_df.unionByName(ranked_df.drop("copy"))


def _assign_arcs_to_shards(
    arc_counts: DataFrame, num_shards: int, slack: float, virtual_nodes: int
) -> DataFrame:
    """Assign all rows counted in `arc_counts` (arc, count) to shards.

    Returns rank ranges (arc, first_rank, size, shard, first_slot). Each pass fills at least one
    shard, and typically half of those with remaining capacity.
    """
    initial_ranges = arc_counts.selectExpr(
        "arc",
        "0L AS first_rank",
        "count AS size",
        "int(NULL) shard",
        "bigint(NULL) first_slot",
    )
    ranges, n_unassigned = stage_and_measure(initial_ranges, "ring-runs", "sum(size)")
    if slack:
        capacity = F.lit(math.ceil((1 + slack) * n_unassigned / num_shards))
    else:
        capacity = (F.col("shard") < n_unassigned % num_shards).cast(
            "long"
        ) + n_unassigned // num_shards

    ring = arc_counts.sparkSession.range(
        num_shards * virtual_nodes, numPartitions=1
    ).selectExpr(
        f"int(id DIV {virtual_nodes}) AS shard",
        f"xxhash64(shard, id % {virtual_nodes}) AS point",
    )
    unassigned_expr = "sum(if(shard IS NULL, size, 0))"
    while n_unassigned:
        previous_ranges = ranges
        ranges, n_unassigned = stage_and_measure(
            _run_assignment_pass(previous_ranges, ring, capacity),
            "ring-runs",
            unassigned_expr,
        )
        release_scratch_tables(previous_ranges)
    return ranges


def _run_assignment_pass(
    ranges: DataFrame, ring: DataFrame, capacity: Column
) -> DataFrame:
    """Assign each pending range to the next shard with capacity, leaving overflow unassigned."""
    ranges = ranges.coalesce(1)
    assigned = ranges.filter("shard IS NOT NULL")
    shard_loads = assigned.groupBy("shard").agg(F.sum("size").alias("load"))
    available_nodes = (
        ring.join(F.broadcast(shard_loads), "shard", "left")
        .fillna({"load": 0})
        .withColumn("room", capacity - F.col("load"))
        .filter("room > 0")
        .selectExpr("point", "struct(shard, load, room) AS node")
    )
    unassigned = ranges.filter("shard IS NULL").withColumn(
        "point", F.shiftleft("arc", _ARC_BITS)
    )

    descending_window = Window.orderBy(F.desc("point"), F.desc("node"))
    last_node = F.last("node", ignorenulls=True)
    next_node = last_node.over(
        descending_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    wraparound_node = last_node.over(
        descending_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    # Order arcs deterministically so the same ones overflow on every run.
    shard_window = Window.partitionBy("target.shard").orderBy(F.xxhash64("arc"), "arc")
    split_expr = """stack(
        2,
        first_rank, taken, target.shard, target.load + queued,
        first_rank + taken, size - taken, NULL, NULL
    ) AS (first_rank, size, shard, first_slot)"""
    split_ranges = (
        unassigned.unionByName(available_nodes, allowMissingColumns=True)
        .coalesce(1)
        .withColumn("target", F.coalesce(next_node, wraparound_node))
        .filter("arc IS NOT NULL")
        .withColumn("queued", F.sum("size").over(shard_window) - F.col("size"))
        .withColumn("taken", F.expr("least(size, greatest(target.room - queued, 0))"))
        .selectExpr("arc", split_expr)
    )
    return assigned.unionByName(split_ranges.filter("size > 0"))
