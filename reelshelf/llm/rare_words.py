"""Estimate probabilities for rare words that share a network's hashed outputs.

Each hashed output is a bucket. A word's first two bytes select the bucket class, which therefore
reflects its script and language, and its hash selects the bucket within that class.

Within a bucket, probabilities are estimated from exact corpus-wide counts by absolute discounting
(Ney, Essen and Kneser, 1994). Each distinct word's count is discounted by one, and that mass is
redistributed over all possible words according to their spelling. Noise that occurs only once thus
gets no benefit from being counted, while every recurring word has a `gain`: how far its
log-probability exceeds the spelling-only estimate, in nats.

The gains table grows with the corpus. Its most frequent words, which include all hot keys, are
broadcast. The rest stay in shared storage and use a shuffle join. Both are keyed by 64-bit hash.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshelf.llm.arrays import sum_segments
from reelshelf.llm.runtime import frequency_tier, find_tier_cutoff, map_batches, stage

_CLASS_BITS = 5
_BUCKETS_PER_CLASS = 128
BUCKET_CLASSES = np.arange(_BUCKETS_PER_CLASS << _CLASS_BITS) // _BUCKETS_PER_CLASS


@dataclass(frozen=True)
class Spelled:
    """Space-terminated words in a flat byte array (`letters`), with their hashes and buckets."""

    letters: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    buckets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "Spelled":
        words = words.to_numpy(zero_copy_only=False).tolist()
        word_bytes = np.frombuffer(b" ".join([*words, b""]), np.uint8)
        offsets = np.append(0, np.flatnonzero(word_bytes == ord(" ")) + 1)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64).view(
            np.int64
        )
        classes = _hash_to_class(word_bytes[offsets[:-1]], word_bytes[offsets[:-1] + 1])
        buckets = classes * _BUCKETS_PER_CLASS + hashes % _BUCKETS_PER_CLASS
        return cls(word_bytes, offsets, hashes, buckets)


@dataclass(frozen=True)
class Buckets:
    """Distinct word and occurrence counts per bucket, plus the relative frequency of each byte."""

    distinct: np.ndarray
    occurrences: np.ndarray
    byte_shares: np.ndarray

    def log_spelled_counts(self, words: Spelled) -> np.ndarray:
        """Return the log of each word's spelling-based pseudo-count.

        Each bucket redistributes its discounted occurrences plus one extra for smoothing.
        """
        classes = _hash_to_class(*np.indices((256, 256))).ravel()
        class_probs = np.bincount(
            classes, np.outer(self.byte_shares, self.byte_shares).ravel()
        )
        bucket_probs = class_probs[BUCKET_CLASSES] / _BUCKETS_PER_CLASS
        log_probs = sum_segments(np.log(self.byte_shares)[words.letters], words.offsets)
        in_bucket_log_probs = np.minimum(
            log_probs - np.log(bucket_probs)[words.buckets], 0
        )
        return in_bucket_log_probs + np.log1p(self.distinct)[words.buckets]


@dataclass(frozen=True)
class Lexicon:
    """Lookup data for every task: bucket counts, and sorted hashes and gains of `common` words."""

    buckets: Buckets
    common: Broadcast

    def look_up(self, words: Spelled) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's log-probability in its bucket, and whether a gain may be missing."""
        known_hashes, gains = self.common.value
        indices = np.searchsorted(known_hashes, words.hashes)
        is_known = indices < len(known_hashes)
        is_known[is_known] = known_hashes[indices[is_known]] == words.hashes[is_known]
        log_counts = self.buckets.log_spelled_counts(words)
        log_counts[is_known] += gains[indices[is_known]]
        return log_counts - np.log1p(self.buckets.occurrences)[words.buckets], ~is_known


def fit_rare_words(
    counts: DataFrame, vocabulary: dict[bytes, int], broadcast_words: int
) -> tuple[Lexicon, DataFrame]:
    """Return a lexicon of at most `broadcast_words` words and the remaining (word_hash, gain) rows.

    `counts` holds (word, n) for the whole corpus. `vocabulary` holds the words that are not
    bucketed.
    """
    buckets = _count_buckets(counts, list(vocabulary))

    def compute_gains(batch: pa.RecordBatch) -> dict:
        words = Spelled.of(batch["word"])
        log_discounted_counts = np.log(batch["n"].to_numpy() - 1)
        gains = np.logaddexp(
            0, log_discounted_counts - buckets.log_spelled_counts(words)
        )
        return {"word_hash": words.hashes, "gain": gains, "tier": batch["tier"]}

    recurring = counts.filter("n > 1").withColumn("tier", frequency_tier(F.col("n")))
    gains = stage(
        map_batches(recurring, compute_gains, "word_hash long, gain double, tier long"),
        "gains",
    )
    is_common = gains["tier"] >= find_tier_cutoff(gains, broadcast_words, F.lit(1))
    common = gains.filter(is_common).drop("tier").toArrow().sort_by("word_hash")
    common = counts.sparkSession.sparkContext.broadcast(
        [c.to_numpy() for c in common.columns]
    )
    return Lexicon(buckets, common), gains.filter(~is_common).drop("tier")


def _count_buckets(counts: DataFrame, vocabulary: list[bytes]) -> Buckets:
    def assign_buckets(batch: pa.RecordBatch) -> dict:
        rare = batch.filter(
            pc.invert(pc.is_in(batch["word"], pa.array(vocabulary, pa.binary())))
        )
        return {"bucket": Spelled.of(rare["word"]).buckets, "n": rare["n"]}

    bucketed_words = map_batches(counts, assign_buckets, "bucket long, n long")
    totals = bucketed_words.groupBy("bucket").agg(F.count("*"), F.sum("n")).toArrow()
    bucket_counts = np.zeros((2, len(BUCKET_CLASSES)), np.int64)
    bucket_counts[:, totals[0].to_numpy()] = totals[1].to_numpy(), totals[2].to_numpy()
    byte_counts = (
        np.bincount(np.frombuffer(b" ".join(vocabulary), np.uint8), minlength=256) + 1
    )
    return Buckets(*bucket_counts, byte_counts / byte_counts.sum())


def _hash_to_class(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Map two bytes to a bucket class with a multiplicative hash."""
    return (first.astype(np.int64) << 8 | second) * 40503 % (1 << 16) >> (
        16 - _CLASS_BITS
    )
