"""Prefilter rows against the join keys of a table too large to broadcast, without a shuffle.

The keys are stored in a blocked Bloom filter, with all bits of a key in one word (Putze, Sanders
and Singler, 2007). The filter is built and probed using only DataFrame functions.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelshelf.llm.runtime import broadcast_if_small, stage, stage_and_measure

# The filter is sent to every task, so it is capped at 32 MB.
MOST_WORDS = 1 << 22

_KEYS_PER_WORD = 2
_BITS_PER_KEY = 5
_WORDS_PER_BLOCK = 4096


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter with no false negatives and a false positive rate of 1 in 2,000.

    The false positive rate increases beyond 8 million keys.
    """

    # A single row holding all 64-bit words as an array.
    bitmap: DataFrame
    words: int

    @classmethod
    def of(cls, table: DataFrame, key: Column, n_rows: int) -> "KeyFilter":
        """Build a filter from `table`, sized for `n_rows` rows. `key` must be a 64-bit hash."""
        words = min(n_rows // _KEYS_PER_WORD + 1, MOST_WORDS)
        zero_words = table.sparkSession.range(words).select("id", F.lit(0).cast("long"))
        key_masks = table.select(
            _get_word_index(key, words).alias("word"), _get_bit_mask(key).alias("bits")
        )
        bitmap = (
            key_masks.union(zero_words)
            .groupBy("word")
            .agg(F.bit_or("bits").alias("bits"))
            .groupBy(F.expr(f"word DIV {_WORDS_PER_BLOCK} AS block"))
            .agg(F.expr("sort_array(collect_list(struct(word, bits))).bits AS bits"))
            .agg(
                F.expr(
                    "flatten(sort_array(collect_list(struct(block, bits))).bits) AS bits"
                )
            )
        )
        return cls(stage(bitmap, "key-filter"), words)

    def admits(self, key: Column) -> Column:
        word = F.get(self.bitmap.scalar(), _get_word_index(key, self.words).cast("int"))
        return F.bitwise_not(word).bitwiseAND(_get_bit_mask(key)) == 0


def exclude_ids(df: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `df` with `excluded` on `doc_id` (null-safe), shuffling very few retained rows."""
    ids, n_ids = stage_and_measure(excluded.select("doc_id").distinct(), "unwanted-ids")
    join_condition = df["doc_id"].eqNullSafe(ids["doc_id"])
    if (broadcast_ids := broadcast_if_small(ids, n_ids)) is not ids:
        return df.join(broadcast_ids, join_condition, "left_anti")
    might_match = KeyFilter.of(ids, F.xxhash64("doc_id"), n_ids).admits(
        F.xxhash64("doc_id")
    )
    return df.filter(~might_match).union(
        df.filter(might_match).join(ids, join_condition, "left_anti")
    )


def _get_word_index(key: Column, words: int) -> Column:
    return F.shiftrightunsigned(key, 6 * _BITS_PER_KEY) % words


def _get_bit_mask(key: Column) -> Column:
    bit_positions = (
        F.shiftright(key, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
