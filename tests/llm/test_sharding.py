import math
from bisect import bisect_left
from collections import Counter

import pytest

from reelshelf.llm.sharding import assign_shards
from tests.llm.support import create_df, make_edge_case_rows, with_conflicting_columns
from tests.support.comparison import collect_sorted_tuples, collect_tuples
from tests.support.sessions import MULTI_PARTITION_CONF, settings

NUM_ROWS = 20_003


def validate_and_count_shard_rows(assignments: list) -> list[int]:
    counts = Counter(row.shard for row in assignments)
    expected_slots = {
        (shard, slot) for shard, count in counts.items() for slot in range(count)
    }
    assert {(row.shard, row.slot) for row in assignments} == expected_slots
    return sorted(counts.values())


def test_shards_are_balanced_and_adding_a_shard_reassigns_few_rows(spark):
    before, after = (
        sorted(assign_shards(spark.range(NUM_ROWS), "id", n).collect()) for n in (8, 9)
    )
    assert validate_and_count_shard_rows(before) == [2500] * 5 + [2501] * 3
    assert validate_and_count_shard_rows(after) == [2222] * 4 + [2223] * 5
    assert (
        sum(old.shard != new.shard for old, new in zip(before, after))
        < 1.5 * NUM_ROWS / 9
    )


def test_hash_ring_lookup_skips_only_full_shards(spark):
    keys_df = spark.range(NUM_ROWS).selectExpr(
        "id", "shiftleft(shiftright(xxhash64(id), 48), 48) point"
    )
    assignments = assign_shards(keys_df, "id", 6, slack=0.05, virtual_nodes=3).collect()
    ring = collect_sorted_tuples(
        spark.range(18).selectExpr(
            "xxhash64(int(id DIV 3), id % 3) point", "id DIV 3 shard"
        )
    )
    capacity = math.ceil(1.05 * NUM_ROWS / 6)
    loads = Counter(row.shard for row in assignments)
    assert validate_and_count_shard_rows(assignments)[-1] == capacity
    for row in assignments:
        probe_order = [
            shard for _, shard in (ring * 2)[bisect_left(ring, (row.point,)) :]
        ]
        assert all(
            loads[shard] == capacity
            for shard in probe_order[: probe_order.index(row.shard)]
        )


@pytest.mark.parametrize("slack", [0, 0.05])
def test_assignments_match_sequential_hash_ring_reference(spark, slack):
    keys_df = spark.range(NUM_ROWS).selectExpr(
        "id", "shiftright(xxhash64(id), 48) AS arc"
    )
    queue = collect_sorted_tuples(keys_df.selectExpr("xxhash64(arc)", "arc", "id"))
    nodes_df = spark.range(28).selectExpr("xxhash64(int(id DIV 4), id % 4)", "id DIV 4")
    ring = collect_sorted_tuples(nodes_df)
    loads = [0] * 7
    expected = []
    capacities = [
        math.ceil(1.05 * NUM_ROWS / 7) if slack else len(range(n, NUM_ROWS, 7))
        for n in range(7)
    ]
    # If a row's shard fills up during a round, requeue the row to try the next available shard.
    while queue:
        available_nodes = [
            (point, shard) for point, shard in ring if loads[shard] < capacities[shard]
        ]
        current_round, queue = queue, []
        for priority, arc, key in current_round:
            _, shard = available_nodes[
                bisect_left(available_nodes, (arc << 48,)) % len(available_nodes)
            ]
            if loads[shard] == capacities[shard]:
                queue.append((priority, arc, key))
            else:
                expected.append((key, shard, loads[shard]))
                loads[shard] += 1
    sharded_df = assign_shards(keys_df, "id", 7, slack, virtual_nodes=4)
    assert collect_sorted_tuples(sharded_df, "id", "shard", "slot") == sorted(expected)


def test_edge_case_rows_and_hot_key_are_distributed_evenly(spark):
    rows = make_edge_case_rows() + [(7, "hot")] * 43
    documents_df = with_conflicting_columns(
        create_df(spark, rows), "arc", "row", "size", "shard", "a.b"
    )
    sharded_df = assign_shards(documents_df, "doc_id", 3)
    assert sharded_df.columns == [*documents_df.drop("shard").columns, "shard", "slot"]
    assert Counter(collect_tuples(sharded_df, "doc_id", "text")) == Counter(rows)
    assert validate_and_count_shard_rows(sharded_df.collect()) == [20, 20, 20]


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_hot_key_is_ranked_across_multiple_partitions(spark, hot_key):
    skewed_df = spark.range(NUM_ROWS).selectExpr(
        "id", f"if(id % 2 = 0, {hot_key}, id) AS name"
    )
    with settings(spark, MULTI_PARTITION_CONF):
        assignments = assign_shards(skewed_df, "name", 4).selectExpr(
            "*", "spark_partition_id() AS task"
        )
        assignments = assignments.collect()
    assert sorted(row.id for row in assignments) == list(range(NUM_ROWS))
    assert validate_and_count_shard_rows(assignments) == [5000, 5001, 5001, 5001]
    assert max(Counter(row.task for row in assignments).values()) < NUM_ROWS / 4


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(create_df(spark, []), "doc_id", 3).collect() == []
    with pytest.raises(ValueError):
        assign_shards(create_df(spark, []), "doc_id", 0)
