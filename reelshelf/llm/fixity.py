"""Audit the integrity of two replicas of a set of archives using Merkle trees.

Each site hashes its own replica, and only the trees are compared. Each leaf is a record. Each
branch hashes its children in order and covers a fixed offset range, so branches align across
replicas. Matching roots verify a whole file. The comparison descends only into branches that
differ or that cover bytes a site couldn't read.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelshelf.llm.runtime import materialize_lookup, stage
from reelshelf.operators.frames import union_all

# Bytes covered by a branch at each level above the leaves. The last level spans a whole file.
BRANCH_SPANS = (1 << 16, 1 << 21, 1 << 26, 1 << 62)
ROOT_LEVEL = len(BRANCH_SPANS)

_LEAF_FIELDS = ("offset", "length", "record_id", "digest", "fault")
# Keys for matching two leaves as the same record, from most to least reliable.
_MATCH_KEYS = (("offset", "digest"), ("digest",), ("record_id",), ("offset",))


def merkle_trees(ranges: DataFrame) -> DataFrame:
    """Build tree nodes (level, file, offset, digest, fault) for each file from `warc.read_ranges`.

    Leaves are at level 0 and keep their `length` and `record_id`. A branch inherits one of its
    children's faults. Ranges are deduplicated, other columns are ignored, and empty input gives
    empty output. Store the result partitioned by `level` to use it as a manifest for later audits.
    """
    levels = [stage(ranges.select("file", *_LEAF_FIELDS).distinct(), "leaves")]
    children = F.sort_array(F.collect_list(F.struct("offset", "digest")))
    for level, span in enumerate(BRANCH_SPANS, 1):
        digest = F.unhex(F.sha2(F.concat(F.lit(f"{level}:"), F.to_json(children)), 256))
        branches = (
            levels[-1]
            .groupBy("file", _get_branch_offset(span))
            .agg(digest, F.min("fault"))
        )
        levels.append(
            stage(branches.toDF("file", "offset", "digest", "fault"), "branches")
        )
    return union_all(
        nodes.select(F.lit(n).alias("level"), "*") for n, nodes in enumerate(levels)
    )


def locate_corruption(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Report differences between the `primary` and `replica` trees, and faults on either side.

    Columns: file, record_id, problem, and each side's offset, bytes and fault. The problem is
    `unreadable` if there is a fault, even when both sides hold the same bytes. Otherwise it is
    `changed`, `missing` from the replica, `extra` in it, or `moved`. Adjacent intact records with
    the same shift, such as those after a lost record, are merged into one row per 64 MB with no ID.

    The result is empty if and only if all files are fault-free and byte-identical. Duplicate nodes
    count once, and other columns are ignored.
    """
    nodes = union_all(
        trees.select(
            "level", "file", *_LEAF_FIELDS, F.lit(is_primary).alias("is_primary")
        )
        for trees, is_primary in ((primary, True), (replica, False))
    )
    digests_match = "min(is_primary) < max(is_primary) AND min(digest) = max(digest)"
    frontier = nodes.filter(F.col("level") == ROOT_LEVEL)
    for level in reversed(range(ROOT_LEVEL)):
        suspect_branches = (
            frontier.groupBy("file", F.col("offset").alias("branch"))
            .agg(F.expr(f"{digests_match} AND count(fault) = 0 AS is_clear"))
            .filter("NOT is_clear")
        )
        child_nodes = nodes.filter(F.col("level") == level)
        frontier = child_nodes.withColumn(
            "branch", _get_branch_offset(BRANCH_SPANS[level])
        ).join(
            materialize_lookup(suspect_branches, "suspect-branches"),
            ["file", "branch"],
            "left_semi",
        )
    return _build_findings(frontier)


def _get_branch_offset(span: int) -> Column:
    return F.col("offset") - F.col("offset") % span


def _build_findings(leaves: DataFrame) -> DataFrame:
    leaf = F.struct(*_LEAF_FIELDS)
    is_primary = F.col("is_primary")
    side_columns = F.when(is_primary, leaf).alias("ours"), F.when(
        ~is_primary, leaf
    ).alias("theirs")
    pairs = leaves.select("file", *side_columns).distinct()
    for key_fields in _MATCH_KEYS:
        pairs = _pair_unmatched_leaves(pairs, key_fields).filter(
            "NOT ours <=> theirs OR ours.fault IS NOT NULL"
        )

    problem_expr = """CASE
        WHEN nvl(ours.fault, theirs.fault) IS NOT NULL THEN 'unreadable'
        WHEN theirs IS NULL THEN 'missing'
        WHEN ours IS NULL THEN 'extra'
        WHEN ours.digest = theirs.digest THEN 'moved'
        ELSE 'changed'
    END AS problem"""
    # Gaps and islands: end offset minus running length is constant in a contiguous run of moves.
    shift = F.expr("theirs.offset - ours.offset")
    branch = F.expr(f"ours.offset DIV {BRANCH_SPANS[-2]}")
    shift_window = Window.partitionBy("file", "problem", shift, branch).orderBy(
        "ours.offset"
    )
    island_key = F.expr("ours.offset + ours.length") - F.sum("ours.length").over(
        shift_window
    )
    is_moved = F.col("problem") == "moved"
    offsets = F.array("ours.offset", "theirs.offset")
    findings = pairs.selectExpr("*", problem_expr).withColumns(
        {
            "record_id": F.when(
                ~is_moved, F.coalesce("ours.record_id", "theirs.record_id")
            ),
            "place": F.when(is_moved, F.array(shift, branch, island_key)).otherwise(
                offsets
            ),
        }
    )
    agg_exprs = [
        F.expr(f"{agg_func}({side}.{field}) AS {site}_{suffix}")
        for site, side in (("primary", "ours"), ("replica", "theirs"))
        for suffix, agg_func, field in (
            ("offset", "min", "offset"),
            ("bytes", "sum", "length"),
            ("fault", "min", "fault"),
        )
    ]
    return (
        findings.groupBy("file", "record_id", "problem", "place")
        .agg(*agg_exprs)
        .drop("place")
    )


def _pair_unmatched_leaves(pairs: DataFrame, key_fields: tuple[str, ...]) -> DataFrame:
    """Pair unmatched leaves on `key_fields` in offset order, returning (file, ours, theirs)."""
    leaf = F.coalesce("ours", "theirs")
    is_unmatched = F.col("ours").isNull() | F.col("theirs").isNull()
    # Rows that are already paired or have a null match key get a unique key and pass through.
    passthrough_key = F.when(
        ~is_unmatched | leaf[key_fields[-1]].isNull(),
        F.array("ours.offset", "theirs.offset"),
    )
    match_key = F.struct(
        *[leaf[field].alias(field) for field in key_fields],
        passthrough_key.alias("apart"),
    )
    side_window = Window.partitionBy("file", "key", F.col("ours").isNull()).orderBy(
        leaf["offset"]
    )
    return (
        pairs.withColumn("key", match_key)
        .repartition("file", "key")
        .withColumn("turn", F.row_number().over(side_window))
        .groupBy("file", "key", "turn")
        .agg(F.max("ours").alias("ours"), F.max("theirs").alias("theirs"))
        .drop("key", "turn")
    )
