"""Approximate nearest neighbors by Jaccard similarity, at a fixed cost per set.

With low-cardinality elements almost every pair of rows overlaps, so enumerating pairs is
infeasible. Instead, sets are deduplicated and sorted by their MinHash sequences under several hash
functions. Similar sets tend to share a prefix and so sort close together. Each ordering is split
into fixed-size blocks, and a set's nearest neighbors are selected from all blocks containing it.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshelf.operators.ordered import add_row_numbers
from reelshelf.operators.ranking import top_per_group
from reelshelf.sources.scratch import (
    materialize,
    materialize_and_measure,
    release_scratch_tables,
)


def nearest_by_jaccard(
    df: DataFrame, k: int, num_hashes: int = 24, block_size: int = 512
) -> DataFrame:
    """Return up to `k` similar rows that share an element with each row of `df` (id, elements).

    Output columns are id, position (1-based), neighbor_id and the exact similarity. `elements` must
    be distinct and non-null. Increasing `num_hashes` or `block_size` improves recall.
    """
    non_empty = df.filter(F.array_size("elements") > 0)
    df = materialize(non_empty.withColumn("elements", F.sort_array("elements")), "sets")
    # Any k + 1 rows per set are enough: each row needs k neighbors after excluding itself.
    distinct_sets, set_count = materialize_and_measure(
        top_per_group(df, ["elements"], ["id"], k + 1)
        .groupBy("elements")
        .agg(F.min("id").alias("set_id"), F.collect_list("id").alias("ids")),
        "distinct-sets",
        F.count("*"),
    )
    hashed = distinct_sets.selectExpr(
        "*", f"explode(sequence(1, {num_hashes})) AS seed"
    ).selectExpr(
        "seed",
        "sort_array(transform(elements, e -> xxhash64(seed, e))) AS hashes",
        "set_id",
    )
    numbered = add_row_numbers(hashed, hashed.columns, "place", after=-1)
    block_id = F.expr(
        f"place % {set_count} * {math.ceil(set_count / block_size)} DIV {set_count}"
    )
    candidates = _find_nearest_in_blocks(numbered.withColumn("block", block_id), k + 1)
    shortlists = _build_shortlists(candidates.distinct(), distinct_sets, k + 1)
    release_scratch_tables(numbered, distinct_sets)

    neighbors = F.filter(
        "shortlist", lambda neighbor: neighbor["neighbor_id"] != F.col("id")
    )
    return (
        df.join(shortlists, "elements")
        .select("id", F.posexplode(F.slice(neighbors, 1, k)))
        .select(
            "id",
            (F.col("pos") + 1).alias("position"),
            "col.neighbor_id",
            "col.similarity",
        )
    )


def _find_nearest_in_blocks(blocked_sets: DataFrame, limit: int) -> DataFrame:
    """Return each set's `limit` most similar sets within each block, including itself."""

    # Nested so that it is pickled by value and executors don't need to import this package.
    def find_nearest(block: pa.Table) -> pa.Table:
        block = block.sort_by("set_id")
        ids = block["set_id"].to_numpy()
        sets = block["hashes"].combine_chunks()
        sizes = sets.value_lengths().to_numpy()
        _, elements, counts = np.unique(
            sets.flatten(), return_inverse=True, return_counts=True
        )
        # Elements unique to one set all map to column 0, which is excluded from the intersection.
        columns = np.cumsum(counts > 1) * (counts > 1)
        membership = np.zeros((len(ids), columns.max() + 1), np.float32)
        membership[np.repeat(np.arange(len(ids)), sizes), columns[elements]] = 1
        intersection = (membership[:, 1:] @ membership[:, 1:].T).astype(np.float64)
        np.fill_diagonal(intersection, sizes)
        similarity = intersection / (sizes[:, None] + sizes - intersection)

        top_indices = np.argsort(-similarity, axis=1, kind="stable")[:, :limit]
        set_idx, rank = np.take_along_axis(similarity, top_indices, axis=1).nonzero()
        other_idx = top_indices[set_idx, rank]
        return pa.table(
            {
                "set_id": ids[set_idx],
                "other_id": ids[other_idx],
                "similarity": similarity[set_idx, other_idx],
            }
        )

    blocks = blocked_sets.groupBy("seed", "block")
    return blocks.applyInArrow(
        find_nearest, "set_id long, other_id long, similarity double"
    )


def _build_shortlists(
    candidates: DataFrame, distinct_sets: DataFrame, limit: int
) -> DataFrame:
    """Return each set's `elements` and a `shortlist` of the most similar rows, including its own."""
    nearest_sets = top_per_group(
        candidates, ["set_id"], [F.desc("similarity"), "other_id"], limit
    )
    members = distinct_sets.selectExpr(
        "set_id AS other_id", "explode(ids) AS neighbor_id"
    )
    ranked_neighbors = F.sort_array(
        F.collect_list(F.struct("position", "neighbor_id", "similarity"))
    )
    shortlists = (
        nearest_sets.join(members, "other_id")
        .groupBy("set_id")
        .agg(F.slice(ranked_neighbors, 1, limit).alias("shortlist"))
    )
    return materialize(
        shortlists.join(distinct_sets, "set_id").select("elements", "shortlist"),
        "shortlists",
    )
