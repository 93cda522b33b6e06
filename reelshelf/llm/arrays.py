"""Vectorized word and list operations on Arrow batches, avoiding per-element Python objects."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"
MAX_VARINT_VALUE = (1 << 21) - 1

_SEPARATOR, _WORD, _MARK = range(3)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def make_batch_slices(lengths: np.ndarray, target_size: int) -> list[slice]:
    """Split rows into contiguous slices whose `lengths` sum to about `target_size`."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(lengths)[:-1] // target_size, prepend=-1)
    ).tolist()
    return list(map(slice, starts, [*starts[1:], len(lengths)]))


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a list array's flattened values and offsets. Null lists are treated as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values, lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def lookup_vocabulary_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in `vocabulary`, or -1 if it is out of vocabulary.

    Words must be non-null and vocabulary entries unique. The hash table is built from the batch's
    distinct words, which are far fewer than the vocabulary's.
    """
    encoded = words.dictionary_encode()
    codes = pc.index_in(vocabulary, encoded.dictionary).fill_null(-1).to_numpy()
    matched_indices = np.flatnonzero(codes >= 0)
    vocab_indices = np.full(len(encoded.dictionary), -1, np.int32)
    vocab_indices[codes[matched_indices]] = matched_indices
    return vocab_indices[encoded.indices.to_numpy()]


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each segment of `values` as varints: seven data bits and a continuation bit per byte."""
    varint_bytes = np.empty((len(values), 3), np.uint8)
    is_used = np.ones((len(values), 3), bool)
    for byte_index in range(3):
        varint_bytes[:, byte_index] = values >> 7 * byte_index & 127
    for byte_index in (1, 2):
        is_used[:, byte_index] = values >> 7 * byte_index
        varint_bytes[:, byte_index - 1] |= is_used[:, byte_index] * np.uint8(128)
    data = varint_bytes[is_used]
    byte_offsets = np.append(0, np.flatnonzero(data < 128) + 1)[offsets].astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def decode_varints(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_varints` into the original values and offsets."""
    segments = encoded.to_pylist()
    data = np.frombuffer(b"".join(segments), np.uint8)
    end_indices = np.flatnonzero(data < 128)
    values = data[end_indices].astype(np.int32)
    byte_lengths = np.diff(end_indices, prepend=-1)
    for lookback in (1, 2):
        pending = np.flatnonzero(byte_lengths > lookback)
        values[pending] = (
            values[pending] << 7 | data[end_indices[pending] - lookback] & 127
        )
    return values, np.searchsorted(
        end_indices, lengths_to_offsets([len(segment) for segment in segments])
    )


def split_words(
    texts: pa.Array, separators: bytes, punctuation: bytes = b""
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize texts into a flat array of words, as bytes, and each text's offset into it.

    Words are delimited by the bytes in `separators`, which must include the space. Each byte in
    `punctuation` is emitted as a separate word.
    """
    encoded = texts.cast(pa.large_binary()).to_pylist()
    joined = b" ".join([b"", *encoded, b""])
    class_table = [
        _SEPARATOR if b in separators else _MARK if b in punctuation else _WORD
        for b in range(256)
    ]
    byte_classes = np.frombuffer(joined.translate(bytes(class_table)), np.uint8)
    is_boundary = (byte_classes[1:] != _WORD) | (byte_classes[:-1] != _WORD)
    word_starts = np.flatnonzero(is_boundary & (byte_classes[1:] != _SEPARATOR))
    word_offsets = lengths_to_offsets(
        np.flatnonzero(is_boundary & (byte_classes[:-1] != _SEPARATOR)) - word_starts
    )
    text_offsets = np.searchsorted(
        word_starts, lengths_to_offsets([len(text) + 1 for text in encoded])
    )
    buffers = [
        None,
        pa.py_buffer(word_offsets),
        pa.py_buffer(joined.translate(None, separators)),
    ]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
    return words.dictionary_encode(), text_offsets


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum `values` between consecutive offsets. Empty segments sum to 0."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros(len(is_nonempty))
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.float64
    )
    return sums
