import random
from collections import Counter

import numpy as np
import pytest

from reelshelf.llm import jaccard, runtime
from reelshelf.llm.shingles import cluster_similar_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_connected_components,
    create_df,
    generate_words,
    shuffled_bytes,
    with_conflicting_columns,
)
from tests.support.comparison import collect_sorted_tuples, collect_tuples


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, 1))
        if words
    }


def generate_templated_texts(count: int, slots: int = 20) -> list[str]:
    """Generate 200-word texts with `slots` slots, ten words apart, each set to one of three values."""
    rng, texts = random.Random(count), []
    for _ in range(count):
        words = generate_words(77, 200)
        words[5 : 10 * slots : 10] = [
            f"slot{n}-{rng.randrange(3)}" for n in range(slots)
        ]
        texts.append(" ".join(words))
    return texts


def generate_near_duplicates() -> list[str]:
    """Generate near-duplicates of varying lengths, plus texts with shared passages.

    Some of the edited copies fall just below the similarity threshold.
    """
    rng, texts = random.Random(3), []
    for seed, (length, num_copies) in enumerate(
        [(4, 6), (9, 12), (14, 12), (60, 90), (300, 25)]
    ):
        for _ in range(num_copies):
            words = generate_words(seed, length)[: length - rng.randint(0, length // 5)]
            for _ in range(rng.randint(0, length // 30)):
                words[rng.randrange(len(words))] = f"typo{rng.randrange(2)}"
            texts.append(" ".join(words))
    source_words = generate_words(50, 400)
    texts += [
        " ".join(source_words[start : start + 100]) for start in range(0, 300, 10)
    ]
    texts += [
        " ".join(generate_words(51, 80) + generate_words(100 + n, n)) for n in range(40)
    ]
    texts += generate_templated_texts(60, slots=12)
    rng.shuffle(texts)
    return [
        *texts,
        texts[0].upper(),
        "É one",
        "é one",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize(
    "percent, width, block_shingles, broadcast_rows",
    [(80, 5, 500, 0), (55, 2, 1 << 20, 1000)],
)
def test_components_match_brute_force(
    spark, spread_out, monkeypatch, percent, width, block_shingles, broadcast_rows
):
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(jaccard, "_SHINGLES_PER_BUCKET", 3000)
    texts = generate_near_duplicates()
    sets = [shingles(text, width) for text in texts]

    def is_similar(a, b):
        return sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(
            sets[a] | sets[b]
        )

    documents = create_df(spark, list(enumerate(texts)))
    components_df = jaccard.find_similarity_components(
        documents, percent, width, block_shingles
    )
    expected = brute_force_connected_components(range(len(texts)), is_similar)
    assert collect_sorted_tuples(components_df) == [
        (n, len(sets[n]), root) for n, root in expected.items()
    ]


def test_shuffle_bytes_grow_at_most_6x_for_4x_templated_texts(spark):
    shuffle_sizes = []
    for texts in (generate_templated_texts(2000), generate_templated_texts(8000)):
        with shuffled_bytes(spark) as get_shuffle_bytes:
            actual = collect_sorted_tuples(
                jaccard.find_similarity_components(
                    create_df(spark, [*enumerate(texts)])
                )
            )
        shuffle_sizes.append(get_shuffle_bytes())
    assert shuffle_sizes[1] <= 6 * shuffle_sizes[0]

    # Two of these texts meet the threshold if and only if they differ in at most four slots.
    slot_values = np.array(
        [[int(word[-1]) for word in text.split()[5::10]] for text in texts], np.int8
    )
    roots = np.arange(len(texts))
    for doc_slots in slot_values:
        neighbor_roots = roots[(slot_values != doc_slots).sum(axis=1) <= 4]
        roots[np.isin(roots, neighbor_roots)] = neighbor_roots.min()
    assert [root for *_, root in actual] == roots.tolist() != list(range(len(texts)))


def test_similarity_threshold_is_inclusive():
    hashes = np.sort(np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 100))
    assert cluster_similar_sets([hashes, hashes[:80], hashes[21:]], 3, 80).tolist() == [
        0,
        0,
        2,
    ]


def test_deduplication_keeps_one_row_per_component(spark):
    text = " ".join(generate_words(1, 100))
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (None, "alone"),
    ]
    rows += [(7, None), (8, None), (9, "other")]
    documents = with_conflicting_columns(
        create_df(spark, rows), "stays", "rows", "row", "owner", "a.b"
    )
    deduplicated_df = jaccard.drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert Counter(collect_tuples(deduplicated_df, "doc_id", "text")) == Counter(
        [rows[1], *rows[-3:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard.find_similarity_components(create_df(spark, [])).collect() == []
