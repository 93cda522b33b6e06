"""Language identification with one unigram model of word pieces per language.

The pieces come from a fixed public byte-level vocabulary. Only their probabilities are learned, by
expectation maximisation (Kudo, 2018). Instead of choosing one tokenization, the forward algorithm
marginalises over all segmentations of a text. Pieces never cross word boundaries, so the likelihood
factorises over words, and each distinct word is scored once per batch.

Words are lower-cased, delimited by any non-letter ASCII character, and may have any length.
"""

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelshelf.llm.arrays import make_batch_slices, split_words, sum_segments
from reelshelf.llm.piece_lattice import MIN_PROBABILITY, Lattice, PieceTrie
from reelshelf.llm.runtime import (
    make_batch_udf,
    map_batches,
    stage,
    stage_and_measure,
    normalize_text,
)
from reelshelf.llm.vocabularies import read_ranks
from reelshelf.sources.scratch import release_scratch_tables

UNDETERMINED = "und"

_SEPARATORS = bytes(
    code for code in range(128) if chr(code) not in string.ascii_lowercase
)
# Limit the bytes and languages per batch so that the forward sums fit in the CPU cache.
_BATCH_BYTES = 1 << 16
_LANGUAGE_BATCH_SIZE = 8


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    trie: PieceTrie
    # One row per language and one column per piece.
    probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with one row per language and one column per text."""
        words, offsets = _tokenize_words(texts)
        word_scores = np.empty((len(self.languages), len(words.dictionary)))
        for chunk in make_batch_slices(
            pc.binary_length(words.dictionary).to_numpy(), _BATCH_BYTES
        ):
            lattice = Lattice(self.trie, words.dictionary[chunk])
            for start in range(0, len(self.languages), _LANGUAGE_BATCH_SIZE):
                rows = slice(start, start + _LANGUAGE_BATCH_SIZE)
                word_scores[rows, chunk] = lattice.log_likelihoods(
                    self.probabilities[rows].T.copy()
                ).T
        return np.array(
            [sum_segments(row.take(words.indices), offsets) for row in word_scores]
        )


def fit_language_model(
    labelled: DataFrame,
    ranks_file: str,
    sample_per_language: int = 2000,
    iterations: int = 3,
    max_languages: int = 1000,
) -> LanguageModel:
    """Fit a model on `labelled` (doc_id, text, lang). Rows with a null `lang` are ignored.

    Languages with more than `sample_per_language` rows are downsampled to about that many by a hash
    of `doc_id`. Texts are not truncated. Null and empty texts contribute no counts, duplicate rows
    are each counted, and an empty table yields a model with no languages.

    Every task holds the model in memory, at about 300 KB per language, so more than
    `max_languages` distinct labels raises a ValueError.
    """
    trie = PieceTrie(load_word_pieces(ranks_file))
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)
    rows = labelled.filter(F.col("lang").isNotNull())
    rows = rows.select("lang", normalize_text().alias("text"), sample_key.alias("draw"))
    lang_counts, n_languages = stage_and_measure(
        rows.groupBy("lang").count(), "languages"
    )
    if n_languages > max_languages:
        raise ValueError(
            f"lang has {n_languages} values; raise max_languages to learn them"
        )
    languages = sorted(row["lang"] for row in lang_counts.collect())
    sample = rows.join(F.broadcast(lang_counts), "lang").filter(
        f"draw * count < {sample_per_language}"
    )

    counts = map_batches(
        sample, _count_words, "lang string, word binary, occurrences long"
    )
    counts = counts.groupBy("lang", "word").agg(
        F.sum("occurrences").alias("occurrences")
    )
    counts = stage(counts, "language-words")
    model = LanguageModel(
        languages, trie, np.full((len(languages), trie.size), 1 / trie.size)
    )
    for _ in range(iterations):
        model = _run_em_step(model, counts)
    release_scratch_tables(lang_counts, counts)
    return model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred` and `score` on every row, using only `text`.

    `score` is the posterior probability of the predicted language under a uniform prior. Ties are
    broken alphabetically. A text that is null or has no letters gets `und` with score 0, as does
    every text if the model has no languages. Texts are scored in full, in linear time. Duplicate
    rows get the same prediction, and an empty table stays empty.
    """
    prediction = _predict_language(documents, model)
    return documents.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose predicted language scores above `min_score`. Columns are unchanged."""
    return documents.filter(_predict_language(documents, model)["score"] > min_score)


def load_word_pieces(ranks_file: str) -> list[bytes]:
    """Load the pieces that can occur in a word.

    They include every single byte a word can contain, so any word can be segmented.
    """
    return [
        piece
        for piece in read_ranks(ranks_file)
        if piece and not any(byte in _SEPARATORS for byte in piece.removeprefix(b" "))
    ]


def _tokenize_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    return split_words(pc.utf8_lower(texts), _SEPARATORS)


def _count_words(batch: pa.RecordBatch) -> dict:
    words, offsets = _tokenize_words(batch["text"])
    langs = batch["lang"].take(np.repeat(np.arange(len(batch)), np.diff(offsets)))
    pairs = pa.table({"lang": langs, "word": words.cast(pa.binary())})
    counts = pairs.group_by(["lang", "word"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    columns = {"lang": "lang", "word": "word", "occurrences": "count_all"}
    return {name: counts[source].combine_chunks() for name, source in columns.items()}


def _run_em_step(model: LanguageModel, word_counts: DataFrame) -> LanguageModel:
    """Run one EM iteration. The data collected to the driver is bounded by the model size."""

    def compute_expected_counts(batch: pa.RecordBatch) -> dict:
        piece_counts = np.zeros_like(model.probabilities)
        for lang in batch["lang"].unique().to_pylist():
            group = batch.filter(pc.equal(batch["lang"], lang))
            row = model.languages.index(lang)
            lattice = Lattice(model.trie, group["word"])
            occurrences = group["occurrences"].to_numpy()
            piece_counts[row] = lattice.expected_counts(
                model.probabilities[row], occurrences
            )
        flat_indices = np.flatnonzero(piece_counts)
        return {"cell": flat_indices, "uses": piece_counts.flat[flat_indices]}

    partial_counts = map_batches(
        word_counts, compute_expected_counts, "cell long, uses double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    # Apply additive smoothing so that an unseen piece doesn't rule out a language.
    piece_counts = np.full_like(model.probabilities, 0.01)
    piece_counts.flat[totals["cell"].to_numpy()] += totals["uses"].to_numpy()
    probabilities = piece_counts / piece_counts.sum(axis=1, keepdims=True)
    return replace(model, probabilities=np.maximum(probabilities, MIN_PROBABILITY))


def _predict_language(documents: DataFrame, model: LanguageModel) -> Column:
    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )

    def predict_batch(texts: pa.Array) -> pa.Array:
        scores = model.log_likelihoods(texts)
        best = pa.array(model.languages).take(scores.argmax(axis=0))
        posterior = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        columns = [
            pc.if_else(has_letter, best, UNDETERMINED),
            pc.if_else(has_letter, posterior, 0),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return_type = "struct<lang_pred: string, score: double>"
    return make_batch_udf(documents.sparkSession, predict_batch, return_type)(
        normalize_text()
    )
