"""Vectorized text statistics used by the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelshelf.llm.arrays import WHITESPACE, split_words, sum_segments

MEASURES = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in runs of eight that occur more than once, the first time included",
    "n_lines": "lines with a word",
    "n_bullet_lines": "lines that begin with a bullet or a dash",
    "n_ellipsis_lines": "lines that end in an ellipsis",
    "n_letter_words": "words with a letter",
    "n_capital_words": "words with a capital letter and no small one",
    "n_top_word": "occurrences of the commonest word",
}

_REPEATED_NGRAM_SIZE = 8
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def measure_texts(texts: pa.Array) -> pa.Array:
    """Return a struct of `MEASURES` for each text. `texts` must not contain nulls."""
    measures = _compute_word_measures(texts) | _compute_line_measures(texts)
    return pa.StructArray.from_arrays(
        [measures[m].astype(np.int64) for m in MEASURES], MEASURES
    )


def _compute_word_measures(texts: pa.Array) -> dict[str, np.ndarray]:
    words, offsets = split_words(texts, WHITESPACE)
    vocabulary = words.dictionary.cast(pa.large_string())
    codes = words.indices.to_numpy()
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))

    def sum_per_text(word_values: pa.Array) -> np.ndarray:
        return sum_segments(word_values.to_numpy(zero_copy_only=False)[codes], offsets)

    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, *_count_occurrences(text_indices, codes))
    return {
        "n_words": np.diff(offsets),
        "word_chars": sum_per_text(pc.utf8_length(vocabulary)),
        "n_symbols": sum_per_text(pc.count_substring_regex(vocabulary, "[#*$%&|<>]")),
        "n_repeat_words": sum_segments(
            _is_in_repeated_ngram(text_indices, codes), offsets
        ),
        "n_letter_words": sum_per_text(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_capital_words": sum_per_text(
            pc.match_substring_regex(vocabulary, r"^\P{Ll}*\p{Lu}\P{Ll}*$")
        ),
        "n_top_word": top_word_counts,
    }


def _compute_line_measures(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()
    trimmed = pc.ascii_trim_whitespace(lines)
    has_word = pc.binary_length(trimmed).to_numpy() > 0

    def count_matching_lines(pattern: str) -> np.ndarray:
        matches = pc.match_substring_regex(trimmed, pattern).to_numpy(
            zero_copy_only=False
        )
        return np.bincount(text_indices[matches], minlength=len(texts))

    codes = lines.dictionary_encode().indices.to_numpy()
    line_text_indices, line_counts = _count_occurrences(
        text_indices[has_word], codes[has_word]
    )
    return {
        "n_lines": np.bincount(line_text_indices, line_counts, len(texts)),
        "n_dup_lines": np.bincount(line_text_indices, line_counts - 1, len(texts)),
        "n_bullet_lines": count_matching_lines("^[-*•‣◦▪–]"),
        "n_ellipsis_lines": count_matching_lines(r"(\.\.\.|…)$"),
    }


def _count_occurrences(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text index, code) pair."""
    pairs, counts = np.unique(text_indices << 32 | codes, return_counts=True)
    return pairs >> 32, counts


def _is_in_repeated_ngram(text_indices: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Flag words in n-grams that repeat within their text. N-grams are compared by 64-bit hash."""
    ngram_hashes = (text_indices << 32 | codes).view(np.uint64)
    width = 1
    while width < _REPEATED_NGRAM_SIZE:
        mixed = ngram_hashes[:-width] + np.uint64(width)
        for _ in range(2):
            mixed *= _ODD_MULTIPLIER
            mixed ^= mixed >> np.uint64(29)
        ngram_hashes = mixed + ngram_hashes[width:]
        width = 2 * width

    starts = np.flatnonzero(
        text_indices[: len(ngram_hashes)] == text_indices[_REPEATED_NGRAM_SIZE - 1 :]
    )
    starts = starts[np.argsort(ngram_hashes[starts])]
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[starts]) == 0)
    repeated_starts = np.append(
        starts[duplicate_indices], starts[duplicate_indices + 1]
    )
    is_covered = np.zeros(len(codes), bool)
    for offset in range(_REPEATED_NGRAM_SIZE):
        is_covered[repeated_starts + offset] = True
    return is_covered
