import math
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelshelf.llm.pseudo_likelihood import fit_masked_model, score_documents
from reelshelf.llm.rare_words import Spelled, fit_rare_words
from reelshelf.llm.window_network import (
    CONTEXT_RADIUS,
    WindowNetwork,
    assign_frequency_classes,
)
from tests.llm.support import (
    create_df,
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
)
from tests.support.comparison import values

WORD_COUNTS = 1000 // np.arange(1, 201)
NETWORK = WindowNetwork(WORD_COUNTS, assign_frequency_classes(WORD_COUNTS))
WEIGHTS = np.random.default_rng(1).normal(0, 0.3, len(NETWORK.initial_weights()))


def generate_markov_words(seed: int, length: int = 200) -> list[str]:
    """Generate words from a Markov chain in which each word has two possible successors."""
    rng = random.Random(seed)
    word_ids = [rng.randrange(40)]
    while len(word_ids) < length:
        word_ids.append((7 * word_ids[-1] + rng.randrange(2)) % 40)
    return [f"w{word_id}" for word_id in word_ids]


def score_token_by_token(text: str, model, word_counts: Counter) -> float:
    """Compute a reference pseudo-log-likelihood token by token, using exact corpus word counts."""
    network = model.predictor.network
    vocabulary = model.predictor.vocabulary.to_pylist()
    embedding, hidden_weights, hidden_bias, output_weights, output_bias = (
        network.layers(model.predictor.weights)
    )
    punctuation = re.escape(string.punctuation)
    words = re.findall(
        rf"[{punctuation}]|[^\s{punctuation}]+".encode(), text.lower().encode()
    )
    word_to_bucket = {
        word: Spelled.of(pa.array([word])).buckets[0] for word in {*word_counts, *words}
    }
    word_to_token = {
        word: len(vocabulary) + bucket for word, bucket in word_to_bucket.items()
    }
    word_to_token |= {word: n for n, word in enumerate(vocabulary)}
    tokens = (
        [network.padding] * CONTEXT_RADIUS
        + [word_to_token[w] for w in words]
        + [network.padding] * CONTEXT_RADIUS
    )

    total = 0
    for pos, word in enumerate(words, CONTEXT_RADIUS):
        token, context = (
            tokens[pos],
            tokens[pos - CONTEXT_RADIUS : pos]
            + tokens[pos + 1 : pos + CONTEXT_RADIUS + 1],
        )
        logits = (
            output_weights
            @ np.tanh(embedding[context].ravel() @ hidden_weights + hidden_bias[0])
            + output_bias[:, 0]
        )
        token_scores, class_scores = np.split(
            np.exp(logits.astype(float)), [network.padding]
        )
        token_class = network.class_of[token]
        total += math.log(class_scores[token_class] / class_scores.sum())
        total += math.log(
            token_scores[token] / token_scores[network.class_of == token_class].sum()
        )
        if word not in vocabulary:
            log_spelling_count = model.lexicon.buckets.log_spelled_counts(
                Spelled.of(pa.array([word]))
            )[0]
            bucket_total = sum(
                n for other, n in word_counts.items() if word_to_token[other] == token
            )
            total += math.log(
                (max(word_counts[word] - 1, 0) + math.exp(log_spelling_count))
                / (bucket_total + 1)
            )
    return total


def compute_scores(spark, model, texts: list[list[str]], column: str) -> list[float]:
    scored_df = score_documents(
        create_df(spark, list(enumerate(map(" ".join, texts)))), model
    )
    return values(scored_df.orderBy("doc_id"), column)


@pytest.fixture(scope="module")
def corpus(spark):
    return create_df(
        spark, [(n, " ".join(generate_markov_words(n))) for n in range(1500)]
    )


@pytest.fixture(scope="module")
def model(corpus):
    """Fit a model whose vocabulary covers half the distinct words; the rest use hash buckets."""
    return fit_masked_model(
        corpus.repartition(2), vocabulary_size=20, lane_tokens=50_000
    )


def test_masked_token_distribution_depends_on_left_and_right_context():
    def predict_distribution(left, right):
        tokens = np.array([[3, left, token, right, 5] for token in range(200)]).ravel()
        return np.exp(NETWORK.log_probabilities(WEIGHTS, tokens, np.arange(2, 1000, 5)))

    assert predict_distribution(1, 2).sum() == pytest.approx(1, abs=1e-5)
    assert not np.allclose(predict_distribution(1, 2), predict_distribution(9, 2))
    assert not np.allclose(predict_distribution(1, 2), predict_distribution(1, 9))


def test_log_probabilities_are_independent_of_batch_size():
    tokens = np.random.default_rng(3).integers(200, size=5004)
    positions = np.arange(2, 5002)
    small_batch_scores = [
        NETWORK.log_probabilities(WEIGHTS, tokens, batch)
        for batch in np.split(positions, 50)
    ]
    full_batch_scores = NETWORK.log_probabilities(WEIGHTS, tokens, positions)
    assert full_batch_scores == pytest.approx(np.concatenate(small_batch_scores))


def test_large_weights_do_not_overflow():
    tokens = np.array([[3, 1, token, 2, 5] for token in range(200)]).ravel()
    weights = (300 * WEIGHTS).astype(np.float32)
    scores = NETWORK.log_probabilities(weights, tokens, np.arange(2, 1000, 5))
    assert np.isfinite(scores).all() and np.exp(scores).sum() == pytest.approx(
        1, abs=1e-3
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    tokens = rng.integers(200, size=60)
    positions = np.arange(2, 58)
    gradient = np.zeros_like(WEIGHTS)
    NETWORK.log_probabilities(WEIGHTS, tokens, positions, gradient)
    for step in rng.normal(0, 1e-3, (5, len(WEIGHTS))):
        scores_plus, scores_minus = (
            NETWORK.log_probabilities(WEIGHTS + s, tokens, positions)
            for s in (step, -step)
        )
        assert (scores_plus - scores_minus).sum() / 2 == pytest.approx(
            gradient @ step, abs=1e-4
        )


def test_unseen_fluent_text_has_lower_perplexity_than_shuffled_text(spark, model):
    words = generate_markov_words(-5000)
    texts = [
        words,
        random.Random(1).sample(words, len(words)),
        [f"zq{n}x" for n in range(200)],
    ]
    fluent_ppl, shuffled_ppl, gibberish_ppl = np.exp(
        compute_scores(spark, model, texts, "log_perplexity")
    )
    assert fluent_ppl < 4 and 40 < shuffled_ppl < gibberish_ppl


def test_rare_word_probabilities_depend_on_context(spark, model):
    words = generate_markov_words(-5001)
    vocabulary = set(model.predictor.vocabulary.to_pylist())
    positions = {
        word: pos
        for pos, word in enumerate(words[2:-2], 2)
        if word.encode() not in vocabulary
    }
    rare_words = list(positions)[:2]
    texts = [
        [
            *words[positions[original] - 2 : positions[original]],
            word,
            *words[positions[original] + 1 : positions[original] + 3],
        ]
        for original in rare_words
        for word in rare_words
    ]
    first_original, first_swapped, second_swapped, second_original = compute_scores(
        spark, model, texts, "log_perplexity"
    )
    assert first_original + 1 < first_swapped and second_original + 1 < second_swapped


def test_scores_match_token_by_token_reference(spark, model):
    word_counts = Counter(
        word.encode() for n in range(1500) for word in generate_markov_words(n)
    )
    texts = [
        generate_markov_words(-5002, 60),
        ["w3"],
        ["Never", "seen:", "naïve,", *generate_markov_words(7, 9), "字"],
    ]
    expected = [
        score_token_by_token(" ".join(words), model, word_counts) for words in texts
    ]
    assert compute_scores(
        spark, model, texts, "pseudo_log_likelihood"
    ) == pytest.approx(expected, 1e-4)


def test_model_weights_are_independent_of_partitioning(spread_out, corpus, model):
    repartitioned_model = fit_masked_model(
        corpus.repartition(48), vocabulary_size=20, lane_tokens=50_000
    )
    assert np.allclose(
        repartitioned_model.predictor.weights, model.predictor.weights, atol=1e-3
    )


def test_rare_word_probabilities_use_discounted_counts_within_bucket(spark):
    candidates = pa.array([b"ab%d" % n for n in range(2000)])
    buckets = Spelled.of(candidates).buckets
    colliding_words = candidates.filter(buckets == buckets[0])[:4]
    word_counts = {
        b"the": 90,
        b"elsewhere": 5,
        **dict(zip(colliding_words.to_pylist(), [7, 2, 1])),
    }
    word_counts_df = create_df(spark, list(word_counts.items()), "word binary, n long")
    lexicon, stored_words_df = fit_rare_words(
        word_counts_df, {b"the": 90}, broadcast_words=10
    )
    spelling_counts = np.exp(
        lexicon.buckets.log_spelled_counts(Spelled.of(colliding_words))
    )
    discounted_counts = (
        11 * np.exp(lexicon.look_up(Spelled.of(colliding_words))[0]) - spelling_counts
    )
    assert discounted_counts == pytest.approx([6, 1, 0, 0])
    assert discounted_counts.sum() + lexicon.buckets.distinct[
        buckets[0]
    ] + 1 == pytest.approx(11)
    assert stored_words_df.isEmpty()


def test_recurring_words_score_the_same_whether_broadcast_or_joined(spark):
    rows = [(n, " ".join(generate_words(n % 30, 80))) for n in range(200, 240)]
    word_counts = Counter(word for _, text in rows for word in text.split())
    scoring_rows = [*rows, *make_edge_case_rows()]
    documents_df = with_conflicting_columns(
        create_df(spark, scoring_rows), "gain", "text_key", "c0", "a.b"
    )

    def fit_and_score(broadcast_words):
        model = fit_masked_model(
            create_df(spark, rows), 5, epochs=0, broadcast_words=broadcast_words
        )
        scored_df = score_documents(documents_df, model)
        assert scored_df.columns[:-3] == documents_df.columns
        scores = values(scored_df.orderBy("doc_id", "text"), "pseudo_log_likelihood")
        return model.stored_words.count(), scores

    (
        (n_stored_broadcast, broadcast_scores),
        (n_stored_mixed, mixed_scores),
        (n_stored_joined, joined_scores),
    ) = map(fit_and_score, (10_000, 100, 0))
    assert (
        0
        == n_stored_broadcast
        < n_stored_mixed
        < n_stored_joined
        == sum(n > 1 for n in word_counts.values())
    )
    assert len(broadcast_scores) == len(scoring_rows)
    assert mixed_scores == pytest.approx(
        broadcast_scores
    ) and joined_scores == pytest.approx(broadcast_scores)


@pytest.mark.parametrize(
    "training_rows", [make_edge_case_rows(), []], ids=["odd", "empty"]
)
def test_fits_and_scores_edge_case_rows_without_truncation(spark, training_rows):
    model = fit_masked_model(create_df(spark, training_rows), lane_tokens=20_000)
    documents_df = with_conflicting_columns(
        create_df(spark, make_edge_case_rows()), "n_tokens", "total"
    )
    scored_rows = score_documents(documents_df, model).collect()
    assert len(scored_rows) == len(make_edge_case_rows())
    assert max(row.n_tokens for row in scored_rows) == 30_000
    for row in scored_rows:
        if (row.text or "").strip():
            assert (
                0
                <= row.log_perplexity
                == -row.pseudo_log_likelihood / row.n_tokens
                < math.inf
            )
        else:
            assert (row.n_tokens, row.pseudo_log_likelihood, row.log_perplexity) == (
                0,
                0,
                None,
            )
    duplicate_scores = [
        row.pseudo_log_likelihood for row in scored_rows if row.text == "told twice"
    ]
    assert duplicate_scores[0] == pytest.approx(duplicate_scores[1])
    assert score_documents(create_df(spark, []), model).collect() == []
