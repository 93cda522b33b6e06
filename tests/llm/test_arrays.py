import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelshelf.llm.arrays import (
    MAX_VARINT_VALUE,
    lengths_to_offsets,
    encode_varints,
    lookup_vocabulary_indices,
    split_words,
    sum_segments,
    decode_varints,
)


@settings(deadline=None)
@given(st.lists(st.text("ab é,.\n")))
def test_batch_split_matches_per_text_regex(texts):
    words, offsets = split_words(pa.array(texts, pa.string()), b" \n", b",.")
    actual = [words[start:end].to_pylist() for start, end in pairwise(offsets)]
    assert actual == [re.findall(rb"[,.]|[^ \n,.]+", text.encode()) for text in texts]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.integers(0, MAX_VARINT_VALUE) | st.sampled_from([127, 128, 1 << 14])
        )
    )
)
def test_varints_round_trip(segments):
    values = np.array(sum(segments, []), np.int64)
    offsets = lengths_to_offsets([len(segment) for segment in segments])
    assert all(
        map(
            np.array_equal,
            decode_varints(encode_varints(values, offsets)),
            (values, offsets),
        )
    )


@settings(deadline=None)
@given(
    st.lists(st.text("aé", max_size=2)),
    st.lists(st.text("aé", max_size=2), unique=True),
)
def test_vocabulary_lookup_returns_word_indices(words, vocabulary):
    indices = lookup_vocabulary_indices(
        pa.array(words, pa.string()), pa.array(vocabulary, pa.string())
    )
    assert indices.tolist() == [
        vocabulary.index(w) if w in vocabulary else -1 for w in words
    ]


def test_empty_segments_sum_to_zero():
    assert sum_segments(np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        4,
        0,
    ]
    assert sum_segments(np.array([]), np.array([0, 0])).tolist() == [0]
