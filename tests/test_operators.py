"""Test generic operators against plain Python, with groups spanning many partitions."""

import random
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelshelf.operators.constraints import find_invalid_keys, find_orphan_rows
from reelshelf.operators.copies import deduplicate_and_sort
from reelshelf.operators.id_ranges import MAX_ID, find_missing_ranges, take_smallest_ids
from reelshelf.operators.ordered import (
    collapse_runs,
    add_row_numbers,
    add_running_total,
)
from reelshelf.operators.ranking import competition_ranks
from reelshelf.operators.scaling import min_max_scale
from reelshelf.operators.set_similarity import nearest_by_jaccard
from tests.support.comparison import collect_sorted_tuples, collect_tuples, values

pytestmark = pytest.mark.usefixtures("spread_out")


def generate_skewed_rows(seed: int, choices: list) -> list[tuple]:
    """Return sorted (key, place, value) rows, most of which share one hot key."""
    rng = random.Random(seed)
    keys = rng.choices("abhz", weights=[1, 2, 20, 1], k=300)
    return sorted(
        (key, position, rng.choice(choices)) for position, key in enumerate(keys)
    )


def create_random_order_df(spark, rows):
    return spark.createDataFrame(
        random.Random(0).sample(rows, len(rows)), "key string, place int, value int"
    )


def test_add_row_numbers(spark):
    rows = generate_skewed_rows(1, [0])
    numbered_df = add_row_numbers(
        create_random_order_df(spark, rows), ["key", "place"], "number", after=10
    )
    assert collect_sorted_tuples(numbered_df) == [
        (*row, number) for number, row in enumerate(rows, start=11)
    ]


def test_add_running_total(spark):
    rows = generate_skewed_rows(2, [0, 1, 5])
    expected = []
    for _, members in groupby(rows, key=lambda row: row[0]):
        group = list(members)
        totals = accumulate((value for _, _, value in group), initial=0)
        expected += [(*row, prior_total) for row, prior_total in zip(group, totals)]
    result_df = add_running_total(
        create_random_order_df(spark, rows),
        ["key"],
        ["place"],
        F.col("value"),
        "before",
    )
    assert collect_sorted_tuples(result_df) == expected


@pytest.mark.parametrize(
    "choices", [[1], [None], [1, None], [1, 2, 3, None], [*[1] * 60, 2]]
)
def test_collapse_runs(spark, choices):
    rows = generate_skewed_rows(len(choices), choices)
    expected = []
    for key, group in groupby(rows, key=lambda row: row[0]):
        runs = [
            (value, [row[1] for row in run])
            for value, run in groupby(group, lambda r: r[2])
        ]
        next_starts = [*[(positions[0],) for _, positions in runs[1:]], None]
        expected += [
            (
                key,
                run_no,
                value,
                len(positions),
                (positions[0],),
                (positions[-1],),
                next_start,
            )
            for run_no, ((value, positions), next_start) in enumerate(
                zip(runs, next_starts), start=1
            )
        ]
    result_df = collapse_runs(
        create_random_order_df(spark, rows), ["key"], ["place"], "value"
    )
    columns = ("key", "run_no", "value", "rows", "first", "last", "follows")
    assert collect_sorted_tuples(result_df, *columns) == expected


def test_competition_ranks(spark):
    rows = generate_skewed_rows(3, [*range(40), *[7] * 30, None])
    scored = [(key, value) for key, _, value in rows if value is not None]
    expected = {
        (key, value, 1 + sum(k == key and v > value for k, v in scored))
        for key, value in scored
    }
    result_df = competition_ranks(
        create_random_order_df(spark, rows), ["key"], "value", "rank"
    )
    assert collect_sorted_tuples(result_df) == sorted(expected)


def test_deduplicate_and_sort_with_hot_key(spark):
    df = spark.range(6000).selectExpr(
        "if(id < 3000, 77, id % 100) AS key", "-id AS place"
    )
    expected = [(key, -(5900 + key)) for key in range(100)]
    assert collect_tuples(deduplicate_and_sort(df, ["key"], ["place"])) == expected


def test_find_missing_ranges_across_word_and_block_boundaries(spark):
    rng = random.Random(4)
    boundaries = [64, 128, 2**25, 2**26, 2**44, 3 * 2**44, MAX_ID - 3]
    boundary_ids = [
        boundary + offset for boundary in boundaries for offset in range(-3, 4)
    ]
    known_ids = {
        "all": [0, *boundary_ids],
        "some": [0, *rng.sample(boundary_ids, 20), *rng.choices(range(500), k=400)],
        "none": [0],
    }
    expected = [
        (key, prev_id + 1, next_id - 1)
        for key, ids in sorted(known_ids.items())
        for prev_id, next_id in zip(sorted(ids), [*sorted(ids)[1:], MAX_ID + 1])
        if next_id - prev_id > 1
    ]
    df = spark.createDataFrame(
        [(key, n) for key in known_ids for n in known_ids[key]], "key string, id long"
    )
    assert collect_sorted_tuples(find_missing_ranges(df, "key")) == expected


def test_take_smallest_ids(spark):
    ranges = [
        ("a", 2, 3),
        ("a", 7, 7),
        ("a", 10, 25_000),
        ("a", 30_000, MAX_ID),
        ("b", 5, 6),
    ]
    df = spark.createDataFrame(ranges, "key string, first_id long, last_id long")
    ids = [2, 3, 7, *range(10, 25_001), *range(30_000, 30_100)][:25_050]
    expected = [
        *[("a", n, position) for position, n in enumerate(ids, start=1)],
        ("b", 5, 1),
        ("b", 6, 2),
    ]
    assert collect_sorted_tuples(take_smallest_ids(df, "key", 25_050)) == expected


def test_min_max_scale_maps_constant_column_to_lower_bound(spark):
    scaled_df = min_max_scale(
        spark.range(3).withColumn("value", F.lit(4)), "value", "scaled"
    )
    assert values(scaled_df, "scaled") == [1.0] * 3


def test_constraints_detect_invalid_keys_and_orphan_rows(spark):
    child_df = spark.createDataFrame(
        [(1, 1), (1, 1), (2, None), (99, 1)], "parent int, other int"
    )
    assert collect_sorted_tuples(find_invalid_keys(child_df, child_df.columns)) == [
        (1, 1, 2),
        (2, None, 1),
    ]
    assert collect_tuples(
        find_orphan_rows(child_df, spark.range(5).toDF("parent"))
    ) == [(99, 1)]


def test_jaccard_neighbors_within_one_block_are_exact(spark):
    rng = random.Random(5)
    sets = [
        *[rng.sample("abcdefghijklmnop", rng.randint(0, 7)) for _ in range(120)],
        *[["a"]] * 60,
        *[list("abcdefghijklmnopq")] * 2,
        ["alone"],
        ["", "pair"],
        [""],
    ]

    def jaccard(set_id: int, neighbor_id: int) -> float:
        return len({*sets[set_id]} & {*sets[neighbor_id]}) / len(
            {*sets[set_id], *sets[neighbor_id]} or [0]
        )

    df = spark.createDataFrame(enumerate(sets), "id long, elements array<string>")
    actual = collect_sorted_tuples(nearest_by_jaccard(df, 5))
    expected = []
    for set_id in range(len(sets)):
        scores = sorted(
            (jaccard(set_id, n) for n in range(len(sets)) if n != set_id), reverse=True
        )
        expected += [
            (set_id, rank, score)
            for rank, score in enumerate(scores[:5], start=1)
            if score
        ]
    assert [(set_id, rank, score) for set_id, rank, _, score in actual] == expected
    assert all(
        set_id != neighbor_id and jaccard(set_id, neighbor_id) == score
        for set_id, _, neighbor_id, score in actual
    )
    assert len({(set_id, neighbor_id) for set_id, _, neighbor_id, _ in actual}) == len(
        actual
    )


def test_jaccard_neighbors_are_near_optimal_for_many_sets_of_varying_size(spark):
    rng = random.Random(6)
    sets = [rng.sample(range(60), rng.randint(1, 30)) for _ in range(20_000)]
    membership = np.zeros((len(sets), 60))
    for row, elements in zip(membership, sets):
        row[elements] = 1
    intersection_sizes = membership[:400] @ membership.T
    sizes = membership.sum(axis=1)
    similarity = intersection_sizes / (sizes[:400, None] + sizes - intersection_sizes)
    np.fill_diagonal(similarity, 0)

    df = spark.createDataFrame(enumerate(sets), "id long, elements array<int>")
    totals = np.zeros(400)
    for set_id, _, neighbor_id, score in collect_tuples(
        nearest_by_jaccard(df, 5).filter("id < 400")
    ):
        assert score == similarity[set_id, neighbor_id] > 0
        totals[set_id] += score
    assert np.mean(totals >= 0.9 * np.sort(similarity)[:, -5:].sum(axis=1)) >= 0.99
