"""An inverted index from pairs of linked token ids to the documents that contain them.

Documents are numbered within blocks. In each block, a pair's per-document link counts are stored as
a bit-sliced index (O'Neil and Quass, 1997), with one bitmap per bit plane and only nonzero 64-bit
words retained. The OR of the planes is the pair's document set. Popcounts give corpus-level counts,
and the same bitmaps map those counts back to documents. Texts are therefore read once, and links
are never exploded into rows.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelshelf.llm.arrays import flatten_lists, to_list_array, sum_segments
from reelshelf.llm.runtime import (
    broadcast_with_code,
    materialize_lookup,
    map_batches,
    stage,
    normalize_text,
)
from reelshelf.llm.token_alignment import B_ID_BITS, Aligner

# Each entry of `places` encodes a word's position as its index in the bitmap * 64 + its bit plane.
_POSTINGS_SCHEMA = "a_id int, b_id int, places array<int>, words array<long>"
_DOCUMENTS_SCHEMA = "slot long, n_a long, n_b long, n_groups long, groups string"
_SCORE_COLUMNS = ("n_links", "n_best", "count_sum", "document_sum")
_WORD_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class PairIndex:
    # Columns: doc_id, block, slot, n_a, n_b, n_groups, groups.
    documents: DataFrame
    # Columns: block, a_id, b_id, places, words.
    postings: DataFrame


def index_pairs(
    documents: DataFrame,
    a_file: str,
    b_file: str,
    condense: Callable[[pa.Array], pa.Array] = lambda groups: groups,
) -> PairIndex:
    """Align every row of `documents` (doc_id, text) as `align_tokens` does, and index its links.

    Rows with null or duplicate ids are indexed as separate documents, other columns are ignored,
    and an empty table yields an empty index. `groups` are several times as long as their texts, so
    `condense` can map each batch of them to other strings, such as digests, before storage.
    """
    aligner = broadcast_with_code(documents.sparkSession, Aligner(a_file, b_file))

    def index_block(batch: pa.RecordBatch) -> dict:
        aligned = aligner.value.align(batch["text"])
        doc_columns = {
            "doc_id": batch["doc_id"],
            "slot": np.arange(len(batch)),
            "n_a": aligned["n_a"],
            "n_b": aligned["n_b"],
            "n_groups": aligned["links"].value_lengths().cast(pa.int64()),
            "groups": condense(aligned["groups"]),
        }
        tables = [pa.table(doc_columns), pa.table(_build_postings(aligned["links"]))]
        rows = pa.concat_tables(tables, promote_options="default")
        columns = {name: rows[name].combine_chunks() for name in rows.column_names}
        return {"block": np.full(len(rows), batch["row"][0].as_py()), **columns}

    row_id = F.monotonically_increasing_id().alias("row")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"block long, doc_id {id_type}, {_DOCUMENTS_SCHEMA}, {_POSTINGS_SCHEMA}"
    texts = documents.select(row_id, "doc_id", normalize_text().alias("text"))
    rows = stage(map_batches(texts, index_block, schema), "pair-index")
    postings = rows.filter("a_id IS NOT NULL").select(
        "block", "a_id", "b_id", "places", "words"
    )
    return PairIndex(
        rows.filter("slot IS NOT NULL").drop(*postings.columns[1:]), postings
    )


def count_pairs(index: PairIndex) -> DataFrame:
    """Count the `documents` and `links` of each linked (a_id, b_id) across the corpus.

    `is_best` flags the pairs with the most links for their `b_id`, including ties. One token of a
    pair is a suffix of the other, so the result is bounded by the vocabularies for any corpus size.
    """
    block_counts = map_batches(
        index.postings, _count, "a_id int, b_id int, documents long, links long"
    )
    totals = [F.sum(name).alias(name) for name in ("documents", "links")]
    is_best = F.col("links") == F.max("links").over(Window.partitionBy("b_id"))
    return (
        block_counts.groupBy("a_id", "b_id").agg(*totals).withColumn("is_best", is_best)
    )


def score_documents(index: PairIndex, counts: DataFrame) -> DataFrame:
    """Score each indexed document by the corpus frequency of its links, from `count_pairs`.

    Columns: doc_id, n_a, n_b, n_groups, n_links, n_best (links whose pair has `is_best`), count_sum
    and document_sum (the pair's `links` and `documents`, summed over all links), and groups.
    """
    weighted = index.postings.join(
        materialize_lookup(counts, "pair-counts"), ["a_id", "b_id"]
    )
    schema = ", ".join(f"{name} long" for name in ("block", "slot", *_SCORE_COLUMNS))
    partials = map_batches(weighted, _compute_partial_scores, schema)
    scores = partials.groupBy("block", "slot").agg(
        *[F.sum(name).alias(name) for name in _SCORE_COLUMNS]
    )
    scored = index.documents.join(scores, ["block", "slot"], "left").fillna(
        0, _SCORE_COLUMNS
    )
    return scored.select("doc_id", "n_a", "n_b", "n_groups", *_SCORE_COLUMNS, "groups")


def _build_postings(links: pa.Array) -> dict:
    """Build each pair's bit planes from the per-document link lists of one block."""
    encoded = links.flatten().dictionary_encode()
    slots = np.repeat(np.arange(len(links)), links.value_lengths())
    # Key layout, high to low bits: pair index, word index, plane (6 bits), bit offset (6 bits).
    keys = (
        encoded.indices.to_numpy().astype(np.int64) << 32
        | slots >> 6 << 12
        | slots & 63
    )
    keys, counts = np.unique(keys, return_counts=True)
    planes = range(int(counts.max(initial=1)).bit_length())
    keys = np.sort(
        np.concatenate([keys[counts >> n & 1 == 1] | n << 6 for n in planes])
    )

    run_starts = _find_run_starts(keys >> 6)
    words = np.bitwise_or.reduceat(1 << (keys & 63), run_starts)
    pairs = encoded.dictionary.to_numpy()
    offsets = np.searchsorted(keys[run_starts] >> 32, np.arange(len(pairs) + 1))
    return {
        "a_id": (pairs >> B_ID_BITS).astype(np.int32),
        "b_id": (pairs % (1 << B_ID_BITS)).astype(np.int32),
        "places": to_list_array(
            offsets, (keys[run_starts] % (1 << 32) >> 6).astype(np.int32)
        ),
        "words": to_list_array(offsets, words),
    }


def _count(postings: pa.RecordBatch) -> dict:
    """Count each posting's documents (popcount of ORed planes) and links (2**n per plane-n bit)."""
    words, positions, offsets = _get_bit_planes(postings)
    rows = np.repeat(np.arange(len(postings)), np.diff(offsets))
    run_starts = _find_run_starts(rows << 32 | positions >> 6)
    doc_counts = np.bitwise_count(np.bitwise_or.reduceat(words, run_starts))
    link_counts = np.bitwise_count(words).astype(np.int64) << (positions & 63)
    return {
        "a_id": postings["a_id"],
        "b_id": postings["b_id"],
        "documents": sum_segments(
            doc_counts, np.searchsorted(run_starts, offsets)
        ).astype(np.int64),
        "links": sum_segments(link_counts, offsets).astype(np.int64),
    }


def _compute_partial_scores(postings: pa.RecordBatch) -> dict:
    """Compute this batch's contribution to the scores of the documents in its bitmaps."""
    words, positions, offsets = _get_bit_planes(postings)
    rows = np.repeat(np.arange(len(postings)), np.diff(offsets))
    blocks, block_idx = np.unique(postings["block"].to_numpy(), return_inverse=True)
    word_keys, key_idx = np.unique(
        block_idx[rows] << 32 | positions >> 6, return_inverse=True
    )
    pair_stats = [
        postings[n].cast(pa.int64()).to_numpy()
        for n in ("is_best", "links", "documents")
    ]
    weights = np.array([np.ones(len(postings), np.int64), *pair_stats])

    sums = np.zeros((len(_SCORE_COLUMNS), 64 * len(word_keys)), np.int64)
    for start in range(0, len(words), _WORD_BATCH_SIZE):
        chunk = slice(start, start + _WORD_BATCH_SIZE)
        bits = np.unpackbits(
            words[chunk].astype("<u8").view(np.uint8), bitorder="little"
        )
        word, bit = np.divmod(np.flatnonzero(bits), 64)
        targets = 64 * key_idx[chunk][word] + bit
        for total, weight in zip(
            sums, weights[:, rows[chunk]] << (positions[chunk] & 63)
        ):
            np.add.at(total, targets, weight[word])

    nonzero = np.flatnonzero(sums[0])
    block, word_idx = np.divmod(word_keys[nonzero // 64], 1 << 32)
    scores = {name: total[nonzero] for name, total in zip(_SCORE_COLUMNS, sums)}
    return {"block": blocks[block], "slot": 64 * word_idx + nonzero % 64, **scores}


def _get_bit_planes(
    postings: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return flatten_lists(postings["words"])[0].view(np.uint64), *flatten_lists(
        postings["places"]
    )


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=-1))
