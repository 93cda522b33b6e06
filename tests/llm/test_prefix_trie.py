"""Prefix trie tests using synthetic conversations."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from reelshelf.llm import queries, runtime
from reelshelf.llm.prefix_trie import (
    build_conversation_paths,
    deduplicate_turns,
    build_prefix_trie,
)
from tests.llm.support import create_df, with_conflicting_columns
from tests.support.comparison import collect_sorted_tuples, collect_tuples

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force_trie_nodes(paths: list[tuple[int, tuple]]) -> Counter:
    """Compute the expected `describe_trie` rows from every prefix of each (conv_id, turns) path."""
    ids_by_prefix = defaultdict(list)
    terminal_ids = defaultdict(list)
    for conv_id, turns in sorted(paths):
        terminal_ids[turns].append(str(conv_id))
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    child_counts = Counter(p[:-1] for p in ids_by_prefix if p)
    leaf_counts = Counter()
    saved_bytes = Counter()
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not child_counts[prefix]
            saved_bytes[prefix[:depth]] += (
                (len(ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
            )
    return Counter(
        (
            ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(ids),
        )
        + (child_counts[prefix], leaf_counts[prefix], saved_bytes[prefix])
        + (hashlib.sha256(",".join(terminal_ids[prefix]).encode()).hexdigest(),)
        for prefix, ids in ids_by_prefix.items()
    )


def create_paths_df(spark, paths: list[tuple[int, tuple]]):
    rows = [
        (conv_id, n, *turn) for conv_id, turns in paths for n, turn in enumerate(turns)
    ]
    return build_conversation_paths(create_df(spark, rows, TURN_SCHEMA))


@pytest.mark.parametrize(
    "shard_size, broadcast_rows", [(7, 0), (2048, runtime.BROADCAST_ROWS)]
)
def test_trie_nodes_match_brute_force(
    spark, spread_out, monkeypatch, shard_size, broadcast_rows
):
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(7)
    turns = [("user", "hi"), ("bot", "hi"), ("use", "rhi"), ("user", "né 漢"), ("", "")]
    paths = [
        tuple(rng.choices(turns, [9, 3, 1, 1, 1], k=1 + n % 6)) for n in range(400)
    ]
    paths += [(turns[0], turns[3])] * 200 + [(turns[1],) * 150, (turns[1],) * 140]
    conversations = list(zip(rng.sample(range(-50, 2000), len(paths)), paths))
    trie = build_prefix_trie(create_paths_df(spark, conversations), shard_size)
    assert Counter(
        collect_tuples(queries.describe_trie(trie))
    ) == brute_force_trie_nodes(conversations)
    assert trie.endings.selectExpr("max(size(ends))").first()[0] <= shard_size


def test_edge_case_turns_are_ordered_deterministically_and_deduplicated(spark):
    long_text = "é" * 500_000
    rows = [
        (1, 1, "b", "x"),
        (1, 1, "a", "y"),
        (1, None, None, None),
        (None, 0, "a", "no id"),
    ]
    rows += [(2, 0, "", ""), (2, 5, "a", "y"), (2, 5, "a", "y")]
    rows += [
        (3, 0, "a", long_text),
        (4, 0, "a", long_text),
        *[(5, 0, "a", text) for text in "ebdac"],
    ]
    turns = with_conflicting_columns(
        create_df(spark, rows, TURN_SCHEMA), "path", "depth", "place", "entry"
    )
    empty_paths_df = spark.sql("VALUES (0L, NULL), (4L, array()), (NULL, array())")
    conversations = with_conflicting_columns(
        build_conversation_paths(turns).union(empty_paths_df), "row", "prefix"
    )
    shared_prefix = (("", ""), ("a", "y"))
    paths = [
        (1, (*shared_prefix, ("b", "x"))),
        (2, (*shared_prefix, ("a", "y"))),
        (0, ()),
        (4, ()),
    ]
    paths += [
        (3, (("a", long_text),)),
        (4, (("a", long_text),)),
        (5, tuple(zip("aaaaa", "abcde"))),
    ]

    trie = build_prefix_trie(conversations)
    assert Counter(
        collect_tuples(queries.describe_trie(trie))
    ) == brute_force_trie_nodes(paths)
    assert collect_sorted_tuples(deduplicate_turns(trie, turns)) == [
        (1, 1, 0, "", ""),
        (1, 2, 1, "a", "y"),
        (1, 3, 1, "b", "x"),
        (2, 3, 1, "a", "y"),
        (3, 1, 0, "a", long_text),
        *[
            (5, depth, 5 * (depth > 1), "a", text)
            for depth, text in enumerate("abcde", 1)
        ],
    ]


def test_empty_input_has_no_nodes(spark):
    assert (
        queries.describe_trie(build_prefix_trie(create_paths_df(spark, []))).collect()
        == []
    )
    with pytest.raises(ValueError):
        build_prefix_trie(create_paths_df(spark, []), shard_size=0)
