import math
import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from reelshelf.llm import language_id
from reelshelf.llm.piece_lattice import MIN_PROBABILITY, Lattice, PieceTrie
from reelshelf.llm.vocabularies import vocabulary_file
from tests.llm.support import (
    create_df,
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
)

RANKS_FILE = vocabulary_file("byte_bpe_multi_50k.tiktoken")
LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages. The first two have identical letter frequencies.
SYLLABLES = {
    "aa": "ta ne ri so",
    "bb": "at en ir os",
    "cc": "да не ми ру",
    "dd": "か な 語 字",
}
PIECES = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"aba", b" bab"]


def make_labelled_rows(
    start_id: int, rows_per_language: int, num_words: int
) -> list[tuple]:
    return [
        (n, " ".join(generate_words(n, num_words, SYLLABLES[lang])), lang)
        for n, lang in enumerate(list(SYLLABLES) * rows_per_language, start_id)
    ]


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    prefix_ids = [n for n, piece in enumerate(PIECES) if word.startswith(piece)]
    return [
        [n, *rest]
        for n in prefix_ids
        for rest in enumerate_segmentations(word[len(PIECES[n]) :])
    ]


def forward_log_likelihood(text: str, log_probabilities: dict[bytes, float]) -> float:
    """Compute a text's log-likelihood over all segmentations with a bytewise forward pass."""
    data = b"".join(
        b" " + word for word in re.findall(rb"[a-z\x80-\xff]+", text.lower().encode())
    )
    log_alpha = [0.0]
    max_piece_length = max(map(len, log_probabilities))
    for end in range(1, len(data) + 1):
        pieces = {
            start: data[start:end]
            for start in range(max(end - max_piece_length, 0), end)
        }
        path_scores = [
            log_alpha[n] + log_probabilities[p]
            for n, p in pieces.items()
            if p in log_probabilities
        ]
        log_alpha.append(np.logaddexp.reduce(path_scores))
    return log_alpha[-1]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, "ta ne", "aa"),
        (900, None, "bb"),
        (901, "", "bb"),
        (902, "unlabelled", None),
    ]
    labelled_df = create_df(
        spark, make_labelled_rows(0, 60, 50) + edge_case_rows, LABELLED_SCHEMA
    )
    return language_id.fit_language_model(
        with_conflicting_columns(labelled_df, "count", "draw"), RANKS_FILE, 30
    )


def test_lattice_likelihoods_and_expected_counts_match_brute_force():
    words = [b"a", b"abab", b"bababa", b"bb", b"bbbbbaba" * 5]
    word_counts = np.arange(1, 6)
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)))
    likelihoods = []
    piece_counts = np.zeros(len(PIECES))
    for word, count in zip(words, word_counts):
        segmentations = enumerate_segmentations(b" " + word)
        likelihoods.append(
            sum(probabilities[piece_ids].prod() for piece_ids in segmentations)
        )
        for piece_ids in segmentations:
            np.add.at(
                piece_counts,
                piece_ids,
                count * probabilities[piece_ids].prod() / likelihoods[-1],
            )
    lattice = Lattice(PieceTrie(PIECES), pa.array(words))
    assert lattice.log_likelihoods(probabilities) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(probabilities, word_counts) == pytest.approx(
        piece_counts
    )


def test_minimum_probability_word_does_not_underflow():
    lattice = Lattice(PieceTrie([b" ", b"a"]), pa.array([b"a" * 5000]))
    probabilities = np.full(2, MIN_PROBABILITY)
    expected = 5001 * math.log(MIN_PROBABILITY)
    assert lattice.log_likelihoods(probabilities) == pytest.approx([expected])
    piece_counts = lattice.expected_counts(probabilities, np.array([1e12]))
    assert piece_counts == pytest.approx([1e12, 1e12 * 5000])


def test_scores_match_reference_forward_pass_for_long_unspaced_texts(spark, model):
    # Use two nearly identical languages so scores don't saturate at 0 or 1 and mask errors.
    noise = np.random.default_rng(2).normal(1, 1e-3, model.trie.size)
    probabilities = model.probabilities.mean(axis=0) * np.array(
        [np.ones_like(noise), noise]
    )
    ambiguous_model = replace(
        model, languages=["aa", "bb"], probabilities=probabilities
    )
    unspaced = "".join(generate_words(3, 1400, SYLLABLES["dd"]))
    texts = [
        unspaced,
        "".join(generate_words(4, 2000)),
        f"Ta-ne, {unspaced[:22]} 3 more: {' '.join(generate_words(5, 50))}",
    ]
    assert len(unspaced.encode()) > 10_000

    log_prob_tables = [
        dict(zip(language_id.load_word_pieces(RANKS_FILE), np.log(row)))
        for row in probabilities
    ]
    expected = np.array(
        [
            [forward_log_likelihood(text, table) for text in texts]
            for table in log_prob_tables
        ]
    )
    assert ambiguous_model.log_likelihoods(pa.array(texts)) == pytest.approx(
        expected, rel=1e-10
    )
    documents = create_df(spark, list(enumerate(texts)))
    rows = sorted(language_id.identify_languages(documents, ambiguous_model).collect())
    assert [row.lang_pred for row in rows] == [
        ambiguous_model.languages[n] for n in expected.argmax(axis=0)
    ]
    confidence = 1 / (1 + np.exp(-np.ptp(expected, axis=0)))
    assert [row.score for row in rows] == pytest.approx(
        confidence
    ) and confidence.max() < 0.99


def test_tie_resolves_to_first_language(spark, model):
    tied_model = replace(model, probabilities=model.probabilities[[0, 2, 2, 3]])
    row = language_id.identify_languages(
        create_df(spark, [(1, "дане мируда " * 9)]), tied_model
    ).first()
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(0.5))


def test_exceeding_max_languages_raises(spark):
    labelled_df = create_df(spark, make_labelled_rows(0, 1, 5), LABELLED_SCHEMA)
    with pytest.raises(ValueError, match="4 values"):
        language_id.fit_language_model(labelled_df, RANKS_FILE, max_languages=3)


def test_short_unseen_texts_are_identified(spark, model):
    holdout_df = create_df(spark, make_labelled_rows(1000, 50, 4), LABELLED_SCHEMA)
    predictions = language_id.identify_languages(holdout_df, model).collect()
    assert sum(row.lang_pred == row.lang for row in predictions) >= 0.99 * len(
        predictions
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    documents = with_conflicting_columns(
        create_df(spark, make_edge_case_rows()), "score", "lang"
    )
    predictions = language_id.identify_languages(documents, model).collect()
    assert len(predictions) == len(make_edge_case_rows())
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0.25 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    filtered_df = language_id.filter_by_language_score(documents, model, min_score=0)
    assert filtered_df.columns == documents.columns
    assert filtered_df.count() == sum(row.lang_pred != "und" for row in predictions)


def test_long_text_is_scored_without_truncation(spark, model):
    text = " ".join(
        generate_words(1, 20_000, SYLLABLES["aa"])
        + generate_words(2, 60_000, SYLLABLES["bb"])
    )
    row = language_id.identify_languages(create_df(spark, [(1, text)]), model).first()
    assert row.lang_pred == "bb"


def test_fit_and_predict_handle_empty_input(spark, model):
    empty_model = language_id.fit_language_model(
        create_df(spark, [], LABELLED_SCHEMA), RANKS_FILE
    )
    row = language_id.identify_languages(
        create_df(spark, [(1, "text")]), empty_model
    ).first()
    assert (row.lang_pred, row.score) == ("und", 0)
    assert language_id.identify_languages(create_df(spark, []), model).collect() == []
