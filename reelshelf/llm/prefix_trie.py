"""Build a prefix trie of conversation turns and measure the savings from prefix deduplication.

Each conversation is encoded as a path of turn digests to avoid shuffling the texts. Paths are
sorted and split into shards of bounded size, so a common prefix or a large group of duplicates just
spans more shards. Each shard builds its nodes independently with `turn_bitmaps`. Nearly all are
already final; only those on the two boundary paths of each shard are merged afterwards.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, starmap

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelshelf.llm.key_filter import KeyFilter
from reelshelf.llm.runtime import (
    skew_safe_join,
    map_rows,
    stage,
    stage_and_measure,
    normalize_text,
)
from reelshelf.llm.turn_bitmaps import (
    DIGEST_BYTES,
    SHARD_NODES_SCHEMA,
    SIZE_BYTES,
    Path,
    build_shard_nodes,
)
from reelshelf.sources.scratch import release_scratch_tables

_COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", *_COUNT_COLUMNS)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie whose nodes are keyed by `depth` and the minimum `conv_id` of their conversations."""

    # Non-key columns: parent_conv_id, n_convs, n_children, and subtree n_leaves and saved_tokens.
    nodes: DataFrame
    # `ends` lists the conversations that end at a node, ascending. One row per node and shard.
    endings: DataFrame


def build_conversation_paths(turns: DataFrame) -> DataFrame:
    """Return one row (conv_id, path) per conversation in `turns` (conv_id, turn, role, text).

    A path has 20 bytes per turn: a 128-bit digest of its role and text, and the text's byte length.
    A null role or text is treated as empty. Entries are ordered by turn (nulls first), then role,
    then text. Duplicate rows count as separate turns, rows with a null id are dropped, and other
    columns are ignored.
    """
    rows = _fill_null_turn_fields(turns)
    turn_key = F.xxhash64("conv_id", "turn")
    ties = rows.groupBy(turn_key.alias("place")).count().filter("count > 1")
    ties, n_ties = stage_and_measure(ties, "tied-turns")
    # Shuffle a text only if it may be needed as a tiebreaker.
    may_tie = KeyFilter.of(ties, F.col("place"), n_ties).admits(turn_key)
    release_scratch_tables(ties)
    digest = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    size = F.lpad(F.hex(F.octet_length("text")), 2 * SIZE_BYTES, "0")
    step = F.unhex(F.concat(F.substring(digest, 1, 2 * DIGEST_BYTES), size)).alias(
        "step"
    )
    entry = F.struct("turn", F.when(may_tie, F.struct("role", "text")), step).alias(
        "entry"
    )
    sorted_entries = F.sort_array(F.collect_list("entry"))
    return (
        rows.select("conv_id", entry)
        .groupBy("conv_id")
        .agg(sorted_entries["step"].alias("path"))
    )


def build_prefix_trie(paths: DataFrame, shard_size: int = 2048) -> PrefixTrie:
    """Build a prefix trie from the output of `build_conversation_paths`.

    Each distinct prefix of d turns is a node at depth d, whose members are the conversations with
    that prefix. The root contains all conversations. A node's savings are the UTF-8 byte length of
    its last text times (members - 1). Subtree totals include the node itself.

    A null path is treated as empty. Rows with a null id are dropped, rows with duplicate ids count
    as separate conversations, other columns are ignored, and an empty table yields no nodes. A task
    holds one shard in memory and processes each path in time linear in its turns. `shard_size` does
    not affect the resulting nodes.
    """
    if shard_size < 1:
        raise ValueError("shard_size must be positive")

    def build_partition_nodes(rows: Iterator[tuple]) -> Iterator[tuple]:
        while shard := list(starmap(Path, islice(rows, shard_size))):
            yield from build_shard_nodes(shard)

    concat_expr = "binary(concat_ws('', CAST(path AS array<string>))) AS path"
    valid_paths = paths.filter("conv_id IS NOT NULL")
    paths = stage(
        valid_paths.selectExpr("bigint(conv_id) AS conv_id", concat_expr), "paths"
    )
    sorted_paths = paths.repartitionByRange("path", "conv_id").sortWithinPartitions(
        "path", "conv_id"
    )
    numbered = sorted_paths.select(
        "conv_id", F.monotonically_increasing_id().alias("row"), "path"
    )
    shard_nodes = stage(
        map_rows(numbered, build_partition_nodes, SHARD_NODES_SCHEMA), "shard-nodes"
    )
    release_scratch_tables(paths)

    final = shard_nodes.filter("prefix IS NULL")
    partial = shard_nodes.filter("prefix IS NOT NULL")
    merged, n_merged = stage_and_measure(_merge_boundary_nodes(partial), "border-nodes")

    def resolve_ids(df: DataFrame, prefix_col: str, id_col: str) -> DataFrame:
        id_lookup = merged.select("prefix", "conv_id").toDF(prefix_col, "smallest")
        joined = skew_safe_join(df, id_lookup, n_merged, prefix_col, "conv_id")
        return joined.withColumn(id_col, F.col("smallest"))

    nodes = final.unionByName(
        _add_subtree_totals(merged, n_merged, partial), allowMissingColumns=True
    )
    nodes = nodes.select(*_NODE_COLUMNS, "parent_prefix")
    resolved = resolve_ids(
        nodes.filter("parent_prefix IS NOT NULL"), "parent_prefix", "parent_conv_id"
    )
    endings = final.unionByName(
        resolve_ids(partial, "prefix", "conv_id"), allowMissingColumns=True
    )
    return PrefixTrie(
        nodes.filter("parent_prefix IS NULL")
        .select(*_NODE_COLUMNS)
        .union(resolved.select(*_NODE_COLUMNS)),
        endings.filter("size(ends) > 0").select("conv_id", "depth", "ends"),
    )


def deduplicate_turns(trie: PrefixTrie, turns: DataFrame) -> DataFrame:
    """Deduplicate shared prefixes in `turns`, keeping the last turn of each non-root trie node.

    Columns: conv_id, depth, parent_conv_id, role and text.
    """
    window = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    ranked = (
        _fill_null_turn_fields(turns)
        .withColumn("depth", F.row_number().over(window))
        .drop("turn")
    )
    nodes = trie.nodes.select("conv_id", "depth", "parent_conv_id")
    return nodes.join(ranked, ["conv_id", "depth"])


def _fill_null_turn_fields(turns: DataFrame) -> DataFrame:
    text_columns = [normalize_text(name).alias(name) for name in ("role", "text")]
    return turns.filter("conv_id IS NOT NULL").select("conv_id", "turn", *text_columns)


def _merge_boundary_nodes(partial: DataFrame) -> DataFrame:
    """Merge per-shard partial rows into one row per boundary node.

    Leaf counts and savings do not yet include the contributions of boundary nodes. `owner`
    identifies one of the boundary paths that contain the node.
    """
    nodes = partial.groupBy("prefix", "parent_prefix", "depth", "turn_bytes").agg(
        F.min("conv_id").alias("conv_id"),
        F.min(F.array_min("borders")).alias("owner"),
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
    )
    child_counts = partial.groupBy("parent_prefix").agg(F.count_distinct("prefix"))
    joined = nodes.join(child_counts.toDF("prefix", "more"), "prefix", "left")
    return joined.withColumn("n_children", F.expr("n_children + nvl(more, 0)")).drop(
        "more"
    )


def _add_subtree_totals(
    merged: DataFrame, n_merged: int, partial: DataFrame
) -> DataFrame:
    """Add each boundary node's contribution to itself and its ancestors along its `owner` path."""
    path_nodes = partial.select("prefix", F.explode("borders").alias("border"))
    is_owner = F.expr("bigint(border = owner)")
    bottom_up_window = Window.partitionBy("border").orderBy(F.desc("depth"))
    metrics = {
        "n_leaves": "bigint(n_children = 0)",
        "saved_tokens": "(n_convs - 1) * turn_bytes",
    }
    running_sums = {
        f"more_{name}": F.sum(is_owner * F.expr(expr)).over(bottom_up_window)
        for name, expr in metrics.items()
    }
    totals = [(F.min(name) + F.sum(f"more_{name}")).alias(name) for name in metrics]
    summed = skew_safe_join(
        path_nodes, merged, n_merged, "prefix", "border"
    ).withColumns(running_sums)
    return stage(
        summed.groupBy(merged.drop(*metrics).columns).agg(*totals), "border-subtrees"
    )
