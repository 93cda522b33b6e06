"""Detect benchmark passages in training texts, allowing for word substitutions.

A text overlaps an item if 13 of 16 consecutive aligned words match. This subsumes the standard
13-gram overlap test. Shorter items must match in the same proportion, rounded up: 10 of 12 words,
6 of 7, or 5 of 5. Matching ignores case and punctuation, and each character counts as a word in
scripts written without spaces.

Spaced seeds (Ma, Tromp and Li, 2002) generate candidates: at every position, each mask hashes the
words at its 1 bits and ignores the rest. A size-bounded Bloom filter drops nearly all corpus seeds
before the join with the benchmark seeds. Only DataFrame functions are used.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelshelf.llm.key_filter import KeyFilter, exclude_ids
from reelshelf.llm.runtime import (
    broadcast_if_small,
    skew_safe_join,
    materialize_lookup,
    stage_and_measure,
    normalize_text,
)
from reelshelf.sources.scratch import release_scratch_tables

WINDOW_SIZE = 16
MIN_MATCHES = 13
# Keyed by window length. For any allowed substitutions, some mask fits the window and avoids them.
SEED_MASKS = {
    **{length: ("1" * length,) for length in range(1, 6)},
    6: ("1111", "11011"),
    7: ("11011",),
    8: ("11111", "111011"),
    9: ("111011",),
    10: ("1110111",),
    11: ("111101", "110010011"),
    12: ("11111", "111011"),
    **{length: ("1110111", "111010000011") for length in range(13, WINDOW_SIZE + 1)},
}

# Thai, Lao, Tibetan and Myanmar; Khmer; Chinese and Japanese, with half-width and rare forms.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{e00}-\x{109f}\x{1780}-\x{17ff}"
    r"\x{2e80}-\x{9fff}\x{f900}-\x{faff}\x{ff66}-\x{ff9f}\x{20000}-\x{3ffff}"
)
_WORD_CHARS = r"\p{L}\p{M}\p{N}"
# The first alternative is a fast path for the common case of the second.
_WORD_PATTERN = rf"[a-z]++(?=[ ,.\n])|[{_WORD_CHARS}&&[^{_UNSPACED_SCRIPT_RANGES}]]++|[{_WORD_CHARS}]"
_log = logging.getLogger(__name__)


def find_benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, min_words: int = 1
) -> DataFrame:
    """Return one row per alignment where a text (doc_id, text) overlaps an item (item_id, text).

    Columns: doc_id, item_id, the overlap's zero-based start in the text (`first_word`) and item
    (`first_item_word`), its length `n_words`, and `n_substitutions`. Null or empty texts and empty
    tables yield no overlaps. Items are deduplicated, while duplicate texts are reported once per
    occurrence. Other columns are ignored. Cost is linear in text length.

    All items are searched by default. Raise `min_words` if a benchmark has answers as common as
    "yes"; the number of skipped items is logged.
    """
    items, n_item_words, window_sizes = _prepare_benchmark_items(benchmark, min_words)
    texts = documents.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("doc_key"), "text"
    )
    alignments, n_alignments = _find_candidate_alignments(texts, items, window_sizes)

    # Generators stop Spark from rehashing a text for each filter bit or retokenizing it per hit.
    candidate_docs = (
        texts.select("doc_id", "text", F.explode(F.array("doc_key")).alias("doc_key"))
        .filter(
            KeyFilter.of(alignments, F.col("doc_key"), n_alignments).admits(
                F.col("doc_key")
            )
        )
        .select(
            "doc_id", "doc_key", F.explode(F.array(_tokenize_words())).alias("words")
        )
    )
    passages = candidate_docs.join(
        broadcast_if_small(alignments, n_alignments), "doc_key"
    ).select(
        "doc_id",
        *alignments.columns,
        F.expr("slice(words, shift + low + 1, size) AS passage"),
    )
    aligned = skew_safe_join(passages, items, n_item_words, "item_key", "doc_key")
    return _verify_alignments(
        aligned.withColumn("words", F.expr("slice(words, low + 1, size)"))
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, min_words: int = 1
) -> DataFrame:
    """Return every row of `documents` with four contamination columns added or replaced.

    The columns are `contaminated`, `n_items` (overlapping items), `matched_words` in the best
    overlap, and that overlap's `item_id` (the smallest on a tie). Clean texts get false, 0, 0 and
    null. Rows with the same `doc_id`, including null, count as one document and share a result.
    """
    matched_words = F.col("n_words") - F.col("n_substitutions")
    overlap_stats = materialize_lookup(
        find_benchmark_overlaps(documents, benchmark, min_words)
        .groupBy("doc_id")
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.max(matched_words).cast("long").alias("matched_words"),
            F.min(F.struct(-matched_words, "item_id"))["item_id"].alias("item_id"),
        ),
        "verdicts",
    )
    flag_columns = {
        "contaminated": overlap_stats["n_items"].isNotNull(),
        "n_items": F.coalesce(overlap_stats["n_items"], F.lit(0)),
        "matched_words": F.coalesce(overlap_stats["matched_words"], F.lit(0)),
        "item_id": overlap_stats["item_id"],
    }
    docs = documents.drop(*flag_columns)
    joined = docs.join(
        overlap_stats, docs["doc_id"].eqNullSafe(overlap_stats["doc_id"]), "left"
    )
    return joined.select(
        docs["*"], *[column.alias(name) for name, column in flag_columns.items()]
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, min_words: int = 1
) -> DataFrame:
    """Return the rows that `flag_contamination` considers clean, with their columns unchanged.

    Very few clean rows are shuffled, regardless of how many documents are contaminated.
    """
    return exclude_ids(
        documents, find_benchmark_overlaps(documents, benchmark, min_words)
    )


def _tokenize_words() -> Column:
    return F.regexp_extract_all(F.lower(normalize_text()), F.lit(_WORD_PATTERN), 0)


def _prepare_benchmark_items(
    benchmark: DataFrame, min_words: int
) -> tuple[DataFrame, int, list[int]]:
    """Return the items (item_id, item_key, words, window), total word count and window sizes."""
    items = benchmark.select("item_id", _tokenize_words().alias("words")).distinct()
    items, n_item_words = stage_and_measure(
        items.selectExpr(
            "*", "xxhash64(words) item_key", f"least(size(words), {WINDOW_SIZE}) window"
        ),
        "benchmark-items",
        "sum(size(words))",
    )
    has_min_words = F.size("words") >= max(min_words, 1)
    window_counts = (
        items.groupBy(F.when(has_min_words, F.col("window"))).count().collect()
    )
    if n_skipped := dict(window_counts).get(None):
        _log.warning(
            "left out %d benchmark items of under %d words",
            n_skipped,
            max(min_words, 1),
        )
    return (
        items.filter(has_min_words),
        n_item_words,
        [window for window, _ in window_counts if window],
    )


def _find_candidate_alignments(
    texts: DataFrame, items: DataFrame, window_sizes: list[int]
) -> tuple[DataFrame, int]:
    """Return alignments (doc_key, item_key, shift, low, size) with seed hits, and their count.

    Item word n aligns with text word `shift` + n. Every qualifying window contains a hit, so it
    lies within the `size` item words starting at `low`.
    """
    masks = sorted(
        {
            mask
            for window in window_sizes or [WINDOW_SIZE]
            for mask in SEED_MASKS[window]
        }
    )
    window_masks_sql = ", ".join(
        f"({window}, '{mask}')" for window in SEED_MASKS for mask in SEED_MASKS[window]
    )
    distinct_items = items.select(
        "item_key", "words", "window", F.size("words").alias("size")
    ).distinct()
    item_seeds, n_seeds = stage_and_measure(
        _seeds(distinct_items, masks, "item_key", "window", "size")
        .filter(
            f"(window, mask) IN ({window_masks_sql}) AND position + length(mask) <= size"
        )
        .selectExpr("seed", "item_key", "position AS item_position"),
        "benchmark-seeds",
    )
    seed_filter = KeyFilter.of(item_seeds, F.col("seed"), n_seeds)
    text_seeds = _seeds(
        texts.withColumn("words", _tokenize_words()), masks, "doc_key"
    ).drop("mask")
    candidates = text_seeds.filter(seed_filter.admits(F.col("seed")))
    alignments = stage_and_measure(
        skew_safe_join(candidates, item_seeds, n_seeds, "seed", "doc_key")
        .groupBy("doc_key", "item_key", F.expr("position - item_position AS shift"))
        .agg(
            F.min("item_position").alias("first_hit"),
            F.max("item_position").alias("last_hit"),
        )
        .withColumn(
            "low", F.expr(f"greatest(first_hit - {WINDOW_SIZE} + 1, -shift, 0)")
        )
        .selectExpr(
            "doc_key",
            "item_key",
            "shift",
            "low",
            f"last_hit + {WINDOW_SIZE} - low AS size",
        ),
        "alignments",
    )
    release_scratch_tables(item_seeds, seed_filter.bitmap)
    return alignments


def _seeds(texts: DataFrame, masks: Sequence[str], *passthrough_cols: str) -> DataFrame:
    """Compute the `seed` for each `mask` at each `position` of `words`, all in generated code."""
    seed_exprs = []
    for mask in masks:
        word_exprs = [
            f"get(words, position + {offset})"
            for offset, bit in enumerate(mask)
            if bit == "1"
        ]
        seed_exprs.append(
            f"'{mask}', xxhash64({int(mask, 2)}, {', '.join(word_exprs)})"
        )
    # With a plain `posexplode`, Spark would split each text again to filter out empty arrays.
    positions = texts.selectExpr(
        *passthrough_cols, "words", "posexplode_outer(words) AS (position, word)"
    )
    stack_expr = f"stack({len(masks)}, {', '.join(seed_exprs)}) AS (mask, seed)"
    return positions.selectExpr(*passthrough_cols, "position", stack_expr)


def _verify_alignments(aligned: DataFrame) -> DataFrame:
    """Compare each `passage` with its item's `words` and return the span of qualifying windows."""
    match_positions = (
        "transform(words, (word, at) -> if(get(passage, at) = word, at, NULL))"
    )
    is_window_start = f"get(agreeing, n + more) - at < {WINDOW_SIZE}"
    window_starts = f"transform(agreeing, (at, n) -> if({is_window_start}, n, NULL))"
    remaining_matches = f"int(ceil(window * {MIN_MATCHES} / {WINDOW_SIZE})) - 1 AS more"
    passthrough_cols = ["doc_id", "item_id", "shift", "low"]
    return (
        # Generators stop Spark from inlining these expressions into each other.
        aligned.selectExpr(
            *passthrough_cols,
            remaining_matches,
            f"explode(array(array_compact({match_positions}))) AS agreeing",
        )
        .selectExpr("*", f"explode(array({window_starts})) AS opening")
        .selectExpr(
            "*", "array_min(opening) AS first", "array_max(opening) + more AS last"
        )
        .filter("first IS NOT NULL")
        .selectExpr(
            "doc_id",
            "item_id",
            "shift + low + agreeing[first] AS first_word",
            "low + agreeing[first] AS first_item_word",
            "agreeing[last] - agreeing[first] + 1 AS n_words",
            "n_words - (last - first + 1) AS n_substitutions",
        )
    )
