"""Group texts into connected components with an exact Jaccard self-join on word shingles.

Pairs are compared in size-banded tiles, first by bitmap signature and then by exact intersection
(`shingles.cluster_similar_sets`). With size filtering alone, tiles would still grow quadratically
with the corpus, so three lossless steps prune the candidates:

1. Drop texts that share too few shingles with the whole corpus to have a match. This removes most.
2. Deduplicate texts with identical shingle sets.
3. Apply prefix filtering: similar sets share one of their rarest shingles (Bayardo, Ma and Srikant,
   2007). Each such shingle groups its sets into a neighborhood, whose size bands form the cells
   that are split into tiles. Boilerplate is never rare, so it yields no candidates. Positional
   filtering also skips sets where too few more frequent shingles follow (Xiao et al., 2008).

In a large cell, near duplicates are first matched against one anchor set, in small blocks. The
remaining sets, such as templated texts, are compared by signature, and shingles are fetched only
for possible matches. Pairs are never materialized: a tile returns one row per set.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelshelf.llm.arrays import flatten_lists, to_list_array, lengths_to_offsets
from reelshelf.llm.runtime import (
    make_batch_udf,
    materialize_lookup,
    map_batches,
    stage,
    stage_and_measure,
    normalize_text,
)
from reelshelf.llm.shingles import (
    find_candidate_clusters,
    cluster_similar_sets,
    build_shingle_sets,
    signature,
)
from reelshelf.operators.graphs import connected_components
from reelshelf.sources.scratch import release_scratch_tables

_CELL_KEY = ["leader", "band"]
_SETS_PER_BLOCK = 2048
# Full shingle sets are shuffled in smaller blocks than their signatures.
_SETS_PER_SMALL_BLOCK = 64
_SHINGLES_PER_BUCKET = 2_000_000
# Sentinel for a shingle already known to be shared, and for the owner of a presence-only entry.
_BLANK = 0


def find_similarity_components(
    documents: DataFrame,
    percent: int = 80,
    width: int = 5,
    block_shingles: int = 1 << 20,
) -> DataFrame:
    """Return one row (doc_id, n_shingles, component_id) per row of `documents` (doc_id, text).

    Two texts are linked if the Jaccard similarity of their `width`-word shingle sets is at least
    `percent`. `component_id` is the smallest `doc_id` in the connected component, including the
    text's own. Null or empty texts have no shingles or links. Duplicate rows are treated like any
    other copies. A row with a null `doc_id` can link others but never supplies the component ID.

    Other columns are ignored, and empty input gives empty output. A text's full shingle set must
    fit in one task's memory. Shingles are compared by 64-bit hash. `block_shingles` controls the
    tile size and does not affect the result.
    """
    if not 0 < percent <= 100 or width < 1:
        raise ValueError("percent must be between 1 and 100, and width positive")
    texts = documents.select("doc_id", normalize_text().alias("text"))
    # A hash collision on `owner` only lets extra rows through the first pruning step.
    texts = texts.withColumn("owner", F.xxhash64("doc_id", "text"))
    profiles, total_shingles = stage_and_measure(
        _profile_texts(texts, width), "profiles", "sum(n_shingles)"
    )

    sets = stage(
        _find_candidate_sets(texts, profiles, total_shingles, percent, width),
        "shingle-sets",
    )
    components = connected_components(
        _find_similarity_edges(sets, percent, block_shingles)
    )
    grouped = sets.join(components, "node", "left")
    grouped = stage(
        grouped.selectExpr("digest", "first_id", "nvl(component, node) root"), "groups"
    )
    component_ids = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labeled_sets = grouped.join(
        materialize_lookup(component_ids, "group-names"), "root"
    ).select("digest", "component_id")
    labeled_sets = materialize_lookup(labeled_sets.distinct(), "named-sets")
    release_scratch_tables(sets, grouped)
    return profiles.join(labeled_sets, "digest", "left").selectExpr(
        "doc_id", "n_shingles", "nvl(component_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each component, with its columns unchanged.

    Texts without words are all kept. Rows with a null ID are dropped. Among rows that share an ID,
    the one with the smallest text hash is kept.
    """
    components = find_similarity_components(documents, percent, width)
    doc_status = components.groupBy("doc_id").agg(
        F.expr("some(doc_id = component_id) AS stays"), F.count("*").alias("rows")
    )
    duplicates = materialize_lookup(
        doc_status.filter("NOT stays OR rows > 1"), "duplicates"
    )
    docs_with_id = documents.filter("doc_id IS NOT NULL")
    duplicate_id_rows = docs_with_id.join(
        duplicates.filter("stays"), "doc_id", "left_semi"
    )
    first_row = F.min_by(F.struct("*"), F.xxhash64("text")).alias("row")
    deduplicated = duplicate_id_rows.groupBy("doc_id").agg(first_row).select("row.*")
    unique_rows = docs_with_id.join(
        duplicates, docs_with_id["doc_id"] == duplicates["doc_id"], "left_anti"
    )
    return unique_rows.unionByName(deduplicated)


def _build_min_overlap_sql(size: str, percent: int) -> str:
    """Build SQL for the minimum overlap with a similar set, which is also its minimum size."""
    return f"(({size}) * {percent}L + 99) DIV 100"


def _profile_texts(texts: DataFrame, width: int) -> DataFrame:
    def profile_batch(batch: pa.Array) -> pa.Array:
        sets = build_shingle_sets(batch, width)
        sizes = pa.array(map(len, sets), pa.int64())
        digests = pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
        return pa.StructArray.from_arrays([sizes, digests], ["n_shingles", "digest"])

    return_type = "struct<n_shingles: long, digest: binary>"
    profile_col = make_batch_udf(texts.sparkSession, profile_batch, return_type)("text")
    return texts.withColumn("profile", profile_col).select(
        "doc_id", "owner", "profile.*"
    )


def _find_candidate_sets(
    texts: DataFrame, profiles: DataFrame, total_shingles: int, percent: int, width: int
) -> DataFrame:
    """Return the distinct candidate sets (node, digest, first_id, size, shingles, signature).

    Only each set's prefix in hash order is checked: as many shingles as a similar set can lack,
    plus a quarter of the rest. The lowest shingles shared by two similar sets then fall in both
    prefixes, and there are at least as many of them as the smaller of the two quarters.
    """
    min_match_size = _build_min_overlap_sql("n_shingles", percent)
    shared_counts = _count_shared_prefix_shingles(
        texts, total_shingles // _SHINGLES_PER_BUCKET + 1, percent, width
    )
    candidates = (
        profiles.join(shared_counts, "owner")
        .filter(f"4 * shared >= {_build_min_overlap_sql(min_match_size, percent)}")
        .groupBy("digest", F.col("n_shingles").alias("size"))
        .agg(F.min("owner").alias("owner"), F.min("doc_id").alias("first_id"))
    )

    def build_sets_and_signatures(batch: pa.Array) -> pa.Array:
        sets = build_shingle_sets(batch, width)
        shingle_lists = to_list_array(
            lengths_to_offsets(list(map(len, sets))), np.concatenate(sets)
        )
        signatures = pa.array(map(signature, sets), pa.binary())
        return pa.StructArray.from_arrays(
            [shingle_lists, signatures], ["shingles", "signature"]
        )

    return_type = "struct<shingles: array<long>, signature: binary>"
    sets = texts.join(materialize_lookup(candidates, "chosen-texts"), "owner")
    sets = sets.withColumn(
        "set",
        make_batch_udf(texts.sparkSession, build_sets_and_signatures, return_type)(
            "text"
        ),
    )
    node = F.monotonically_increasing_id().alias("node")
    return sets.select(node, "digest", "first_id", "size", "set.*")


def _count_shared_prefix_shingles(
    texts: DataFrame, n_buckets: int, percent: int, width: int
) -> DataFrame:
    """Count the shingles in each `owner`'s prefix that are `shared` with another prefix."""

    def bucket_prefixes(batch: pa.RecordBatch) -> dict:
        prefixes = []
        for shingles in build_shingle_sets(batch["text"], width):
            min_overlap = -(-len(shingles) * percent // 100)
            prefixes.append(
                shingles[: len(shingles) - min_overlap + math.ceil(min_overlap / 4)]
            )
        shingles = np.concatenate(prefixes)
        owners = np.repeat(
            batch["owner"].to_numpy(), [len(prefix) for prefix in prefixes]
        )

        # Shingles duplicated within the batch are marked as shared here and shuffled only once.
        is_duplicate, duplicates = _find_duplicates(shingles)
        return _group_by_bucket(
            np.append(np.where(is_duplicate, owners, shingles), duplicates) % n_buckets,
            owners=np.append(owners, np.full(len(duplicates), _BLANK)),
            shingles=np.append(np.where(is_duplicate, _BLANK, shingles), duplicates),
        )

    def count_shared(bucket: pa.Table) -> pa.Table:
        shingles = flatten_lists(bucket["shingles"])[0]
        owners = flatten_lists(bucket["owners"])[0]
        is_shared = _find_duplicates(shingles)[0] | (shingles == _BLANK)
        owners, counts = np.unique(owners[is_shared], return_counts=True)
        return pa.table(
            _group_by_bucket(owners % n_buckets, owners=owners, counts=counts)
        )

    def sum_counts(bucket: pa.Table) -> pa.Table:
        owners, owner_indices = np.unique(
            flatten_lists(bucket["owners"])[0], return_inverse=True
        )
        shared_counts = np.bincount(owner_indices, flatten_lists(bucket["counts"])[0])
        return pa.table({"owner": owners, "shared": shared_counts.astype(np.int64)})

    base_schema = "bucket long, owners array<long>"
    bucketed = map_batches(
        texts.select("owner", "text"),
        bucket_prefixes,
        f"{base_schema}, shingles array<long>",
    )
    partial_counts = bucketed.groupBy("bucket").applyInArrow(
        count_shared, f"{base_schema}, counts array<long>"
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        sum_counts, "owner long, shared long"
    )


def _group_by_bucket(bucket_ids: np.ndarray, **columns: np.ndarray) -> dict:
    """Return one row per non-empty bucket, with values packed into lists for a cheaper shuffle."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(np.diff(bucket_ids[order], prepend=-1))
    offsets = np.append(starts, len(order))
    list_columns = {
        name: to_list_array(offsets, values[order]) for name, values in columns.items()
    }
    return {"bucket": bucket_ids[order[starts]], **list_columns}


def _find_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the values that occur more than once, and the distinct duplicated values."""
    order = np.argsort(values)
    sorted_values = values[order]
    duplicate_indices = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[duplicate_indices]] = is_duplicate[
        order[duplicate_indices + 1]
    ] = True
    return is_duplicate, np.unique(sorted_values[duplicate_indices])


def _build_neighborhoods(sets: DataFrame, percent: int) -> DataFrame:
    """Return rows (leader, node, size, oddity) such that any two similar sets share a `leader`.

    `oddity` is the fraction of a set's shingles unique to it. A shingle's leader is its set with
    the lowest oddity, so the many shingles of a near-duplicate group map to a few neighborhoods.
    """
    postings = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    frequencies = stage(
        postings.groupBy("shingle").count().filter("count > 1"), "frequencies"
    )
    # Prefix filter: drop each set's (minimum overlap - 1) most frequent shingles.
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    full_set_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_postings = stage(
        postings.join(frequencies, "shingle")
        .select(
            "shingle",
            "node",
            "size",
            (1 - F.count("*").over(full_set_window) / F.col("size")).alias("oddity"),
            F.row_number().over(frequency_window).alias("rank"),
        )
        .filter(f"rank >= {_build_min_overlap_sql('size', percent)}"),
        "rarest-shingles",
    )
    leader = F.min(F.struct("oddity", "node"))["node"].alias("leader")
    leaders = prefix_postings.groupBy("shingle").agg(
        leader, F.min("size").alias("smallest")
    )
    members = stage(
        prefix_postings.join(materialize_lookup(leaders, "leaders"), "shingle")
        # Positional filter: if this is two sets' rarest shared shingle, overlap is at most `rank`.
        .filter(f"{100 + percent}L * rank >= {percent} * (size + smallest)")
        .select("leader", "node", "size", "oddity")
        .distinct(),
        "neighborhoods",
    )
    release_scratch_tables(frequencies, prefix_postings)
    return members


def _find_similarity_edges(
    sets: DataFrame, percent: int, block_shingles: int
) -> DataFrame:
    """Return edges (src, dst) that yield the same connected components as all similar pairs."""
    # Bands are wide enough that similar sets fall in the same or adjacent bands. A cell spans two.
    size_band = F.floor(F.log("size") / math.log(100.1 / percent))
    members = _build_neighborhoods(sets, percent).withColumn(
        "band", F.explode(F.array(size_band, size_band + 1))
    )
    block_fraction = F.greatest(
        F.col("size") / block_shingles, F.lit(1 / _SETS_PER_BLOCK)
    )
    small_block_fraction = block_fraction * (_SETS_PER_BLOCK / _SETS_PER_SMALL_BLOCK)
    cells = members.groupBy(*_CELL_KEY).agg(
        F.min(F.struct("oddity", "node"))["node"].alias("anchor"),
        F.ceil(F.sum(F.least(small_block_fraction, F.lit(0.25)))).alias("blocks"),
        ((F.count("*") > 1) & F.some(F.col("band") == size_band)).alias("is_needed"),
    )
    members = members.join(
        materialize_lookup(cells.filter("is_needed"), "cells"), _CELL_KEY
    )

    # First pass: each small block forms a tile with the anchor, the cell's most typical set.
    block_ids_expr = "if(node = anchor, sequence(0, blocks - 1), array(pmod(xxhash64(node), blocks)))"
    anchor_tiles = members.selectExpr(
        "*", f"explode({block_ids_expr}) AS tile", "true AS is_left"
    )
    edges = stage(_compare_tiles(anchor_tiles, sets, percent), "links")

    # Second pass: sets linked to the anchor are already connected. Compare the rest to all blocks.
    node_roots = edges.withColumnRenamed("src", "node").dropDuplicates(
        [*_CELL_KEY, "node"]
    )
    split_members = members.filter("blocks > 1").join(node_roots, [*_CELL_KEY, "node"])
    split_members = split_members.selectExpr(
        *_CELL_KEY, "node", "size", "dst != anchor AS is_loose"
    )
    split_members, n_unanchored = stage_and_measure(
        split_members, "split-cells", "count_if(is_loose)"
    )
    if n_unanchored:
        candidates = _build_candidate_tiles(
            split_members, sets, percent, F.least(block_fraction, F.lit(0.5))
        )
        edges = edges.unionByName(
            stage(_compare_tiles(candidates, sets, percent), "links")
        )
    release_scratch_tables(split_members)
    return edges.select("src", "dst")


def _build_candidate_tiles(
    members: DataFrame, sets: DataFrame, percent: int, block_fraction: Column
) -> DataFrame:
    """Build small tiles of `members` whose signatures allow a match involving an unanchored set.

    Unanchored (`is_loose`) sets are those not linked to their cell's anchor. Each block's
    signatures are shuffled as one row. Each unanchored block is compared with itself and every
    later block, with anchored blocks ordered last.
    """
    is_unanchored = F.col("is_loose")
    block_counts = members.groupBy(*_CELL_KEY).agg(
        F.ceil(F.sum(F.when(is_unanchored, block_fraction))).alias("loose"),
        F.ceil(F.sum(F.when(is_unanchored, 0).otherwise(block_fraction))).alias("tied"),
    )
    block_id_expr = (
        "if(is_loose, pmod(xxhash64(node), loose), loose + pmod(xxhash64(node), tied))"
    )
    paired_blocks_expr = (
        "explode(sequence(0, if(block < loose, loose + tied, loose) - 1))"
    )
    blocks = (
        members.join(
            materialize_lookup(block_counts.filter("loose > 0"), "grids"), _CELL_KEY
        )
        .join(sets.select("node", "signature"), "node")
        .groupBy(*_CELL_KEY, "loose", "tied", F.expr(block_id_expr).alias("block"))
        .agg(
            F.sort_array(F.collect_list(F.struct("node", "size", "signature"))).alias(
                "sets"
            )
        )
        .withColumn("partner", F.expr(paired_blocks_expr))
        .withColumn(
            "tile", F.expr("least(block, partner) + loose * greatest(block, partner)")
        )
    )

    def filter_by_signature(tile: pa.Table) -> pa.Table:
        block_sets = tile.sort_by("block")["sets"].combine_chunks()
        (nodes, sizes, signatures), n_probes = block_sets.flatten().flatten(), len(
            block_sets[0]
        )
        clusters = find_candidate_clusters(
            signatures.to_pylist(), sizes.to_numpy(), n_probes, percent
        )
        parts = [
            part
            for cluster in clusters
            for part in _split_skewed_cluster(cluster, n_probes)
        ]
        candidate_indices = np.concatenate([np.zeros(0, int), *parts])
        return pa.table(
            {
                **{
                    key: pa.repeat(tile[key][0], len(candidate_indices))
                    for key in (*_CELL_KEY, "tile")
                },
                "part": np.repeat(np.arange(len(parts)), list(map(len, parts))),
                "node": nodes.take(candidate_indices),
                "is_left": candidate_indices < n_probes,
            }
        )

    schema = "leader long, band long, tile long, part long, node long, is_left boolean"
    candidates = blocks.groupBy(*_CELL_KEY, "tile").applyInArrow(
        filter_by_signature, schema
    )
    return candidates.withColumns(
        {"tile": F.xxhash64("tile", "part"), "oddity": F.lit(0.0)}
    )


def _split_skewed_cluster(cluster: np.ndarray, n_probes: int) -> list[np.ndarray]:
    """Chunk a cluster's larger side and replicate the smaller side, at most doubling the rows."""
    small_side, large_side = sorted(
        (cluster[cluster < n_probes], cluster[cluster >= n_probes]), key=len
    )
    chunk_size = (
        max(len(small_side), _SETS_PER_SMALL_BLOCK)
        if len(small_side)
        else len(large_side)
    )
    return [
        np.append(small_side, large_side[start : start + chunk_size])
        for start in range(0, len(large_side), chunk_size)
    ]


def _compare_tiles(tiles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare each tile's left sets with all of its sets.

    Each `src` is linked to the set with the lowest `oddity` in its cluster.
    """

    def build_tile_edges(tile: pa.Table) -> pa.Table:
        sort_keys = [
            ("is_left", "descending"),
            ("oddity", "ascending"),
            ("node", "ascending"),
        ]
        tile = tile.sort_by(sort_keys)
        shingles, offsets = flatten_lists(tile["shingles"])
        shingle_sets = [shingles[start:end] for start, end in pairwise(offsets)]
        roots = cluster_similar_sets(
            shingle_sets, tile["is_left"].to_numpy().sum(), percent
        )
        edges = tile.select(_CELL_KEY).append_column("src", tile["node"])
        return edges.append_column("dst", tile["node"].take(roots))

    tile_members = tiles.select(*_CELL_KEY, "tile", "is_left", "oddity", "node")
    grouped_tiles = tile_members.join(sets.select("node", "shingles"), "node").groupBy(
        *_CELL_KEY, "tile"
    )
    return grouped_tiles.applyInArrow(
        build_tile_edges, "leader long, band long, src long, dst long"
    )
