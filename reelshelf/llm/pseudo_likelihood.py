"""Score texts by masked pseudo-likelihood (Salazar et al., 2020).

Each token is masked in turn and predicted from its left and right context, and a text's score is
the sum of those log-probabilities. Per token, scrambled text scores lower than fluent text and
repetitive spam scores higher, so a filter should trim both tails.

Tokens are lowercased words and single ASCII punctuation marks. The most frequent each have a
dedicated network output. The rest are hashed into buckets, which the network predicts from context
in the same way. The few words that share a bucket are distinguished by their corpus-wide counts.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reelshelf.llm.arrays import (
    MAX_VARINT_VALUE,
    WHITESPACE,
    to_list_array,
    encode_varints,
    split_words,
    sum_segments,
)
from reelshelf.llm.lane_training import pad_tokens, train
from reelshelf.llm.rare_words import BUCKET_CLASSES, Lexicon, Spelled, fit_rare_words
from reelshelf.llm.runtime import (
    materialize_lookup,
    map_batches,
    stage,
    stage_and_measure,
    normalize_text,
)
from reelshelf.llm.window_network import (
    FREQUENCY_CLASSES,
    WindowNetwork,
    assign_frequency_classes,
)
from reelshelf.operators.ranking import first_per_key
from reelshelf.sources.scratch import release_scratch_tables

_MAX_VOCABULARY_SIZE = MAX_VARINT_VALUE - len(BUCKET_CLASSES)
_PUNCTUATION = string.punctuation.encode()
_SCORING_BATCH_SIZE = 65_536
_SCORES_SCHEMA = "text_key long, tokens long, total double, lacking array<long>"


@dataclass(frozen=True)
class TokenPredictor:
    # A word's token ID is its vocabulary index. IDs for out-of-vocabulary buckets follow.
    vocabulary: pa.Array
    network: WindowNetwork
    weights: np.ndarray

    def score(self, texts: pa.Array, lexicon: Lexicon) -> dict:
        """Return each text's token count (`tokens`) and summed score (`total`).

        `lacking` lists the hashes of its rare words whose gains are missing from the lexicon.
        """
        words, offsets = _split_lowercase_words(texts)
        distinct_words = Spelled.of(words.dictionary)
        word_indices = words.indices.to_numpy()
        token_ids = _get_token_ids(words.dictionary, distinct_words, self.vocabulary)
        in_bucket_log_probs, is_missing = lexicon.look_up(distinct_words)
        is_rare = token_ids >= len(self.vocabulary)
        scores = (in_bucket_log_probs * is_rare)[word_indices]
        tokens, positions = pad_tokens(self.network, token_ids[word_indices], offsets)
        for start in range(0, len(positions), _SCORING_BATCH_SIZE):
            chunk = slice(start, start + _SCORING_BATCH_SIZE)
            scores[chunk] += self.network.log_probabilities(
                self.weights, tokens, positions[chunk]
            )
        missing_positions = np.flatnonzero((is_missing & is_rare)[word_indices])
        missing_hashes = distinct_words.hashes[word_indices[missing_positions]]
        return {
            "tokens": np.diff(offsets),
            "total": sum_segments(scores, offsets),
            "lacking": to_list_array(
                np.searchsorted(missing_positions, offsets), missing_hashes
            ),
        }


@dataclass(frozen=True)
class MaskedModel:
    predictor: TokenPredictor
    lexicon: Lexicon
    # (word_hash, gain) for every recurring word that is not in the broadcast lexicon.
    stored_words: DataFrame


def fit_masked_model(
    documents: DataFrame,
    vocabulary_size: int = 8192,
    epochs: int = 1,
    lane_tokens: int = 1 << 18,
    broadcast_words: int = 500_000,
) -> MaskedModel:
    """Count the words in every `text` and train on all tokens of the deduplicated texts.

    Apart from rounding, the model depends only on the texts, not on their order or partitioning.
    Null and empty texts contribute nothing. A model fit on an empty table scores by spelling alone.

    The top `vocabulary_size` words get a dedicated output. Each task trains on `lane_tokens` tokens
    at a time, but never splits a longer text. `broadcast_words` limits how much of the word count
    table is broadcast and does not affect scores.
    """
    if not 0 <= vocabulary_size <= _MAX_VOCABULARY_SIZE or lane_tokens < 1:
        raise ValueError(
            f"give 0 to {_MAX_VOCABULARY_SIZE} words, and lanes of at least one token"
        )
    texts = documents.select(normalize_text().alias("text"))
    counts = map_batches(texts, _count_words, "word binary, n long")
    counts = counts.groupBy("word").agg(F.sum("n").alias("n"))
    counts, total_tokens = stage_and_measure(counts, "word-counts", "sum(n)")
    top_words = {
        bytes(word): n for word, n in _get_most_frequent_words(counts, vocabulary_size)
    }
    lexicon, stored_words = fit_rare_words(counts, top_words, broadcast_words)
    release_scratch_tables(counts)

    vocabulary = pa.array(list(top_words), pa.large_binary())
    top_counts = list(top_words.values())
    network = WindowNetwork(
        np.append(top_counts, lexicon.buckets.occurrences),
        np.append(
            assign_frequency_classes(top_counts), FREQUENCY_CLASSES + BUCKET_CLASSES
        ),
    )

    def tokenize(batch: pa.RecordBatch) -> dict:
        words, offsets = _split_lowercase_words(batch["text"].unique())
        token_ids = _get_token_ids(
            words.dictionary, Spelled.of(words.dictionary), vocabulary
        )
        return {"tokens": encode_varints(token_ids[words.indices.to_numpy()], offsets)}

    tokenized = map_batches(texts, tokenize, "tokens binary")
    weights = train(network, tokenized, total_tokens, lane_tokens, epochs)
    return MaskedModel(
        TokenPredictor(vocabulary, network, weights), lexicon, stored_words
    )


def score_documents(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Score the full `text` of every row, adding or replacing three columns.

    The columns are `n_tokens`, `pseudo_log_likelihood` in nats, and `log_perplexity`, the mean
    negative log-likelihood per token. A text that is null or has no tokens gets 0, 0 and null.
    Texts are keyed by a 64-bit hash, so duplicates score the same regardless of other columns.
    Cost is linear in text length, and empty input produces empty output.
    """
    input_df = documents.drop("n_tokens", "pseudo_log_likelihood", "log_perplexity")
    # Precompute the join key as a column so texts are never shuffled if the caller drops them.
    keyed_df = input_df.select("*", F.xxhash64(normalize_text()))
    temp_names = [f"c{i}" for i in range(len(input_df.columns))]
    scores = _score_distinct_texts(documents, model)
    return (
        keyed_df.toDF(*temp_names, "text_key")
        .join(scores, "text_key", "left")
        .select(
            *[
                F.col(temp_name).alias(name)
                for temp_name, name in zip(temp_names, input_df.columns)
            ],
            F.col("tokens").alias("n_tokens"),
            F.col("total").alias("pseudo_log_likelihood"),
            F.expr("try_divide(-total, tokens) AS log_perplexity"),
        )
    )


def _score_distinct_texts(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Return one (text_key, tokens, total) row per distinct text."""
    predictor = model.predictor
    lexicon = model.lexicon

    def score_batch(batch: pa.RecordBatch) -> dict:
        keys, first_indices = np.unique(batch["text_key"].to_numpy(), return_index=True)
        return {
            "text_key": keys,
            **predictor.score(batch["text"].take(first_indices), lexicon),
        }

    texts = documents.select(normalize_text().alias("text")).withColumn(
        "text_key", F.xxhash64("text")
    )
    scored = first_per_key(
        map_batches(texts, score_batch, _SCORES_SCHEMA), ["text_key"], ["total"]
    )
    scored = stage(scored, "scored-texts")
    missing_words = scored.select("text_key", F.explode("lacking").alias("word_hash"))
    gains = missing_words.join(model.stored_words, "word_hash").selectExpr(
        "text_key", "0L", "gain"
    )
    partial_scores = scored.drop("lacking").union(gains).groupBy("text_key")
    agg_exprs = [F.sum(name).alias(name) for name in ("tokens", "total")]
    scores = materialize_lookup(partial_scores.agg(*agg_exprs), "text-scores")
    release_scratch_tables(scored)
    return scores


def _split_lowercase_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    return split_words(pc.utf8_lower(texts), WHITESPACE, _PUNCTUATION)


def _get_token_ids(
    words: pa.Array, spellings: Spelled, vocabulary: pa.Array
) -> np.ndarray:
    indices = pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
    return np.where(indices < 0, len(vocabulary) + spellings.buckets, indices).astype(
        np.int32
    )


def _count_words(batch: pa.RecordBatch) -> dict:
    words, _ = _split_lowercase_words(batch["text"])
    return {
        "word": words.dictionary.cast(pa.binary()),
        "n": np.bincount(words.indices.to_numpy()),
    }


def _get_most_frequent_words(counts: DataFrame, limit: int) -> list[Row]:
    """Return the top `limit` rows of `counts` by frequency.

    Prefiltering with a histogram avoids collecting a full set of top rows from every task.
    """
    tier = F.floor(F.log2("n"))
    min_tier, n_candidates = 0, 0
    for min_tier, n_words in sorted(
        counts.groupBy(tier).count().collect(), reverse=True
    ):
        if (n_candidates := n_candidates + n_words) >= limit:
            break
    return counts.filter(tier >= min_tier).orderBy(F.desc("n"), "word").take(limit)
