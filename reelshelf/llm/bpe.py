"""Byte-level BPE tokenization that encodes each distinct word once through a lookup table.

A corpus has far fewer distinct words than total words. Spark splits the texts and counts the words,
the tokenizer encodes that table, and two joins map the token IDs back to their positions:

- The most frequent words are broadcast. They cover all hot keys and nearly all positions.
- Rare words use a shuffle join, while each text is staged as a compact list of word IDs.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelshelf.llm.arrays import (
    MAX_VARINT_VALUE,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    encode_varints,
    lookup_vocabulary_indices,
    make_batch_slices,
    decode_varints,
)
from reelshelf.llm.runtime import (
    make_batch_udf,
    frequency_tier,
    find_tier_cutoff,
    stage,
    normalize_text,
)
from reelshelf.llm.vocabularies import (
    get_byte_level_pieces,
    encode_each,
    load_byte_level,
)
from reelshelf.sources.scratch import release_scratch_tables

# Common word IDs start at 1.
_RARE_WORD_ID = 0
# A batch of packed texts expands to many times its size, so it is processed in slices.
_VALUES_AT_ONCE = 1 << 18
_ENCODE_BATCH_BYTES = 1 << 12
_BYTES_PER_PLACE = 64


def encode(
    documents: DataFrame, tokenizer_file: str, broadcast_words: int = 500_000
) -> DataFrame:
    """Tokenize `documents` (doc_id, text), returning one row (doc_id, token_ids) per input row.

    The IDs match the tokenizer's output for the whole text, without added special tokens,
    truncation or padding. Null or empty text yields no tokens. Rows with a null or duplicate
    `doc_id` are encoded normally, other columns are ignored, and empty input gives empty output.
    Cost is linear in text length. `broadcast_words` limits the broadcast size and does not
    affect the result.
    """
    if not 0 <= broadcast_words <= MAX_VARINT_VALUE:
        raise ValueError(f"broadcast_words must be between 0 and {MAX_VARINT_VALUE}")
    sc = documents.sparkSession.sparkContext
    tokenizer = load_byte_level(tokenizer_file)
    texts = documents.select(
        "doc_id", _pretokenize(normalize_text(), tokenizer).alias("words")
    )

    word_table = stage(_build_word_table(texts, sc.broadcast(tokenizer)), "words")
    is_common = F.col("tier") >= find_tier_cutoff(
        word_table, broadcast_words, _places()
    )
    common_table = (
        word_table.filter(is_common).toArrow().sort_by([("tier", "descending")])
    )
    common_words = sc.broadcast(common_table["word"].combine_chunks())
    common_ids = sc.broadcast(common_table["ids"].combine_chunks())

    encoded_texts = stage(
        _dictionary_encode_words(texts, common_words), "numbered-texts"
    )
    rare_ids = stage(
        encoded_texts.select(
            "row", F.posexplode("rare_words").alias("position", "word")
        ).join(word_table.filter(~is_common), "word")
        # A text's rare words span partitions, so partial aggregation would only add shuffle bytes.
        .repartition("row")
        .groupBy("row")
        .agg(F.expr("sort_array(collect_list(struct(position, ids))).ids AS rare_ids")),
        "rare-ids",
    )
    release_scratch_tables(word_table)
    return _resolve_token_ids(encoded_texts.join(rare_ids, "row", "left"), common_ids)


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace the `text` column by decoding `token_ids`, keeping special tokens.

    The piece table is bounded by the vocabulary size, so each task looks up IDs in its own copy
    without a shuffle. Null and unknown IDs are skipped, a null list decodes to an empty string, and
    invalid UTF-8 becomes U+FFFD. Other columns are preserved, and empty input gives empty output.
    """
    spark = encoded.sparkSession
    piece_table = spark.sparkContext.broadcast(
        get_byte_level_pieces(load_byte_level(tokenizer_file))
    )

    def decode_slice(token_ids: pa.Array) -> pa.Array:
        pieces = piece_table.value
        matched = pieces["piece"].take(pc.index_in(token_ids.flatten(), pieces["id"]))
        offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        texts = pc.binary_join(to_list_array(offsets, matched.fill_null(b"")), b"")
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def decode_batch(token_ids: pa.Array) -> pa.Array:
        slices = make_batch_slices(
            token_ids.value_lengths().fill_null(0).to_numpy(), _VALUES_AT_ONCE
        )
        return pa.concat_arrays([decode_slice(token_ids[rows]) for rows in slices])

    return encoded.withColumn(
        "text", make_batch_udf(spark, decode_batch, "string")("token_ids")
    )


def _pretokenize(text: Column, tokenizer: Tokenizer) -> Column:
    """Split text at guaranteed token boundaries: before whitespace and after letters.

    There is no split between a letter and a code point unassigned in Java, which a newer Unicode
    version may classify as a letter, or a character that follows a letter in a special token.
    """
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    no_split_chars = {
        b
        for token in special_tokens
        for a, b in pairwise(token)
        if a.isalpha() > b.isalpha()
    }

    def escape_chars(characters: set[str]) -> str:
        return "".join(rf"\x{{{ord(character):x}}}" for character in sorted(characters))

    word_pattern = rf"(?=.)\s*+[^\p{{L}}\s]*+\p{{L}}*+(?:[\p{{Cn}}{escape_chars(no_split_chars)}]\S*+)?"
    # Fast path for the common ASCII case: Java matches the same words twice as fast.
    ascii_pattern = (
        " ?[A-Za-z]++(?=["
        + escape_chars(set(" ,.\n") - no_split_chars)
        + "])|[,.](?= )"
    )
    return F.regexp_extract_all(text, F.lit(f"(?sU){ascii_pattern}|{word_pattern}"), 0)


def _places() -> Column:
    """Return the broadcast slots a `word` uses. Longer words must be more frequent to qualify."""
    return F.ceil(F.octet_length("word") / _BYTES_PER_PLACE)


def _build_word_table(texts: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Return each distinct `word` with its token `ids` and a `tier` that rises with frequency."""

    def encode_words(words: pa.Array) -> pa.Array:
        slices = make_batch_slices(
            pc.binary_length(words).to_numpy(), _ENCODE_BATCH_BYTES
        )
        return pa.concat_arrays(
            [encode_each(words[rows], tokenizer.value) for rows in slices]
        )

    encode_udf = make_batch_udf(texts.sparkSession, encode_words, "array<int>")
    tier = frequency_tier(F.col("count") / _places())
    # With a plain `explode`, Spark would split each text a second time to filter out empty arrays.
    words = texts.select(F.explode_outer("words").alias("word")).filter(
        "word IS NOT NULL"
    )
    word_counts = words.groupBy("word").count()
    return word_counts.select(
        "word", encode_udf("word").alias("ids"), tier.alias("tier")
    )


def _dictionary_encode_words(texts: DataFrame, common_words: Broadcast) -> DataFrame:
    """Encode each text as packed word IDs (`numbers`) plus its out-of-dictionary `rare_words`."""

    def encode_batch(word_lists: pa.Array) -> pa.Array:
        words = word_lists.flatten()
        offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        word_ids = lookup_vocabulary_indices(words, common_words.value) + 1
        rare_indices = np.flatnonzero(word_ids == _RARE_WORD_ID)
        rare_words = to_list_array(
            np.searchsorted(rare_indices, offsets), words.take(rare_indices)
        )
        columns = [encode_varints(word_ids, offsets), rare_words]
        return pa.StructArray.from_arrays(columns, ["numbers", "rare_words"])

    return_type = "struct<numbers: binary, rare_words: array<string>>"
    encoded_col = make_batch_udf(texts.sparkSession, encode_batch, return_type)(
        "words"
    ).alias("numbered")
    encoded_texts = texts.select("doc_id", encoded_col).select("doc_id", "numbered.*")
    return encoded_texts.withColumn("row", F.monotonically_increasing_id())


def _resolve_token_ids(encoded_texts: DataFrame, common_ids: Broadcast) -> DataFrame:
    def resolve_batch(packed: pa.Array, rare_ids: pa.Array) -> pa.Array:
        common_id_lists = common_ids.value
        id_lists = pa.concat_arrays(
            [common_id_lists, rare_ids.flatten().cast(common_id_lists.type)]
        )
        chunks, rare_offset = [], len(common_id_lists)
        for rows in make_batch_slices(
            pc.binary_length(packed).to_numpy(), _VALUES_AT_ONCE
        ):
            word_ids, text_offsets = decode_varints(packed[rows])
            is_rare = word_ids == _RARE_WORD_ID
            lookup_indices = (
                np.where(is_rare, rare_offset + np.cumsum(is_rare), word_ids) - 1
            )
            rare_offset += np.count_nonzero(is_rare)
            token_ids, word_offsets = flatten_lists(id_lists.take(lookup_indices))
            chunks.append(to_list_array(word_offsets[text_offsets], token_ids))
        return pa.concat_arrays(chunks)

    resolve_udf = make_batch_udf(
        encoded_texts.sparkSession, resolve_batch, "array<int>"
    )
    return encoded_texts.select(
        "doc_id", resolve_udf("numbers", "rare_ids").alias("token_ids")
    )
