"""Align the tokens of a byte-level tokenizer A with those of a SentencePiece model B.

Both encode the text with a leading space. Token boundaries at the same byte offset split the two
sequences into groups, and the last A token and last B token of each group form a link.

Neither tokenizer has a token that spans a word and the following space. Texts can therefore be
split at those points, and each distinct segment is encoded and aligned only once.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelshelf.llm.arrays import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    lookup_vocabulary_indices,
    make_batch_slices,
    sum_segments,
)
from reelshelf.llm.runtime import make_batch_udf, broadcast_with_code, normalize_text
from reelshelf.llm.vocabularies import (
    get_byte_level_pieces,
    encode_each,
    load_byte_level,
)

# A link is packed into one integer: A's token ID in the high bits, B's in this many low bits.
B_ID_BITS = 32

_SPACE_MARK = "▁"
_REMEMBERED_BYTES = 32 << 20
_ENCODE_BATCH_BYTES = 1 << 12
_ALIGN_BATCH_BYTES = 1 << 18
_SPACES = [chr(code).encode() for code in range(0x3001) if chr(code).isspace()]


def align_tokens(documents: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Add or replace four columns describing the token alignment of each row's full `text`.

    The columns are the token counts `n_a` and `n_b`, the token ID `groups` formatted as
    `a1,a2|b1;a3|b2,b3`, and the ordered `links` (a_id, b_id). Special token strings are treated
    as ordinary text. A text has no tokens if it is null or empty, or if either tokenizer fails to
    round-trip it (e.g. B with U+2581). Time and memory are linear in text length. Empty input
    produces empty output.
    """
    aligner = broadcast_with_code(documents.sparkSession, Aligner(a_path, b_path))

    def align(texts: pa.Array) -> pa.Array:
        return aligner.value.align(texts).to_struct_array()

    def unpack_link(link):
        ids = {"a_id": F.shiftright(link, B_ID_BITS), "b_id": link % (1 << B_ID_BITS)}
        return F.struct(*[value.cast("int").alias(name) for name, value in ids.items()])

    return_type = "struct<n_a: long, n_b: long, groups: string, links: array<long>>"
    alignment = make_batch_udf(documents.sparkSession, align, return_type)(
        normalize_text()
    )
    columns = {name: alignment[name] for name in ("n_a", "n_b", "groups")}
    return documents.withColumns(
        columns | {"links": F.transform(alignment["links"], unpack_link)}
    )


class Aligner:
    """Aligns the output of two tokenizers, with a bounded cache of recent segment alignments."""

    def __init__(self, a_path: str, b_path: str):
        self._a = load_byte_level(a_path, special_tokens=False)
        self._b = SentencePieceProcessor(model_file=b_path)
        self._a_pieces = get_byte_level_pieces(self._a).sort_by("id")["piece"]
        self._b_pieces = _get_sentencepiece_bytes(self._b)
        self._recent = None

    def align(self, texts: pa.Array) -> pa.RecordBatch:
        """Return (n_a, n_b, groups, links) for each text. `texts` must not contain nulls."""
        segments, text_offsets = _split_segments(texts)
        alignments = self._look_up(segments.dictionary)
        codes = segments.indices.to_numpy()
        is_lossy = (
            sum_segments(alignments["n_a"].to_numpy()[codes] == 0, text_offsets) > 0
        )
        is_aligned = ~is_lossy & (pc.binary_length(texts).to_numpy() > 0)
        codes = codes[np.repeat(is_aligned, np.diff(text_offsets))]
        text_offsets = lengths_to_offsets(np.diff(text_offsets) * is_aligned)

        ordered = alignments.drop_columns("segment").take(codes)
        links, link_offsets = flatten_lists(ordered["links"])
        counts = {
            name: sum_segments(ordered[name].to_numpy(), text_offsets)
            for name in ("n_a", "n_b")
        }
        return pa.record_batch(
            {
                **{name: count.astype(np.int64) for name, count in counts.items()},
                "groups": pc.binary_join(
                    to_list_array(text_offsets, ordered["groups"]), ";"
                ),
                "links": to_list_array(link_offsets[text_offsets], links),
            }
        )

    def _look_up(self, segments: pa.Array) -> pa.RecordBatch:
        """Return alignments for the distinct `segments` in input order, computing cache misses."""
        if self._recent is None:
            self._recent = self._aligned(segments[:0])
        cache_indices = lookup_vocabulary_indices(segments, self._recent["segment"])
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._recent) + np.arange(len(misses))
        uncached = segments.take(misses)
        slices = make_batch_slices(
            pc.binary_length(uncached).to_numpy(), _ALIGN_BATCH_BYTES
        )
        cache = pa.concat_batches(
            [self._recent, *(self._aligned(uncached[s]) for s in slices)]
        )
        alignments = cache.take(cache_indices)
        self._recent = cache if cache.nbytes < _REMEMBERED_BYTES else alignments
        return alignments

    def _aligned(self, segments: pa.Array) -> pa.RecordBatch:
        """Compute (segment, n_a, n_b, groups, links). Lossily encoded segments get no tokens."""
        strings = segments.cast(pa.string())
        slices = make_batch_slices(
            pc.binary_length(strings).to_numpy(), _ENCODE_BATCH_BYTES
        )
        a_ids = pa.concat_arrays(
            [encode_each(strings[s], self._a) for s in slices or [slice(0)]]
        )
        # B adds the leading space itself, unless its input is empty.
        b_ids = self._b.encode(
            [text[1:] for text in strings.to_pylist()], num_threads=1
        )
        space_ids = [self._b.piece_to_id(_SPACE_MARK)]
        b_ids = pa.array([ids or space_ids for ids in b_ids], a_ids.type)

        sides = (a_ids, self._a_pieces), (b_ids, self._b_pieces)
        is_lossless = pc.and_(
            *(pc.equal(_decode_token_ids(*side), segments) for side in sides)
        )
        tokens, token_offsets = zip(
            *(flatten_lists(pc.if_else(is_lossless, ids, None)) for ids, _ in sides)
        )
        byte_ends = [
            np.cumsum(pc.binary_length(pieces).to_numpy()[ids])
            for ids, (_, pieces) in zip(tokens, sides)
        ]
        _, *group_ends = np.intersect1d(
            *byte_ends, assume_unique=True, return_indices=True
        )
        groups_by_side = [
            pc.binary_join(
                to_list_array(np.append(0, ends + 1), pc.cast(ids, pa.string())), ","
            )
            for ids, ends in zip(tokens, group_ends)
        ]
        groups = pc.binary_join_element_wise(*groups_by_side, "|")
        links = (
            tokens[0][group_ends[0]].astype(np.int64) << B_ID_BITS
            | tokens[1][group_ends[1]]
        )
        group_offsets = np.searchsorted(group_ends[0], token_offsets[0])
        return pa.record_batch(
            {
                "segment": segments,
                "n_a": np.diff(token_offsets[0]).astype(np.int32),
                "n_b": np.diff(token_offsets[1]).astype(np.int32),
                "groups": pc.binary_join(to_list_array(group_offsets, groups), ";"),
                "links": to_list_array(group_offsets, links),
            }
        )


def _get_sentencepiece_bytes(model: SentencePieceProcessor) -> pa.Array:
    """Return the bytes of each piece, indexed by token ID."""
    pieces = [model.id_to_piece(n) for n in range(model.get_piece_size())]
    if any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces):
        raise ValueError("the SentencePiece model has pieces that reach across spaces")
    return pa.array(
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(n)
            else piece.replace(_SPACE_MARK, " ").encode()
        )
        for n, piece in enumerate(pieces)
    )


def _decode_token_ids(id_lists: pa.Array, pieces: pa.Array) -> pa.Array:
    ids, offsets = flatten_lists(id_lists)
    return pc.binary_join(to_list_array(offsets, pieces.take(ids)), b"")


def _split_segments(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Prefix each text with a space and split before every space that follows a word.

    Returns the dictionary-encoded segments and each text's offset into them.
    """
    encoded = texts.cast(pa.large_binary()).to_pylist()
    joined = b" ".join([b"", *encoded])
    data = np.frombuffer(joined, np.uint8)
    text_starts = lengths_to_offsets([len(text) + 1 for text in encoded])

    # Matching on trailing bytes can give false positives. These skip a split but change no tokens.
    is_space_suffix = np.zeros((256, 256), bool)
    for space in _SPACES:
        is_space_suffix[space[-2] if len(space) > 1 else slice(None), space[-1]] = True
    is_boundary = np.append(data == ord(" "), False)
    spaces = np.flatnonzero(is_boundary)
    is_boundary[
        spaces[is_space_suffix[data.take(spaces - 2, mode="clip"), data[spaces - 1]]]
    ] = False
    is_boundary[text_starts] = True

    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(joined)]
    segments = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return segments.dictionary_encode(), np.searchsorted(offsets, text_starts)
