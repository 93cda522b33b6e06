import math
import random
import time
from itertools import combinations

import pytest

from reelshelf.llm import decontamination, runtime
from reelshelf.llm.decontamination import SEED_MASKS, MIN_MATCHES, WINDOW_SIZE
from tests.llm.support import (
    create_df,
    make_edge_case_rows,
    generate_words,
    shuffled_bytes,
    with_conflicting_columns,
)
from tests.support.comparison import collect_sorted_tuples

ITEM_SCHEMA = "item_id long, text string"


def min_required_matches(window: int) -> int:
    return math.ceil(window * MIN_MATCHES / WINDOW_SIZE)


def brute_force_overlaps(doc_words, item_words):
    extra_matches = min_required_matches(min(WINDOW_SIZE, len(item_words))) - 1
    for shift in range(-len(item_words), len(doc_words)):
        aligned_words = dict(enumerate(doc_words, -shift))
        match_positions = [
            n for n, word in enumerate(item_words) if aligned_words.get(n) == word
        ]
        windows = [
            (low, high)
            for low, high in zip(match_positions, match_positions[extra_matches:])
            if high - low < WINDOW_SIZE
        ]
        if windows:
            low, high = windows[0][0], windows[-1][1]
            size = high - low + 1
            yield shift + low, low, size, size - sum(
                low <= n <= high for n in match_positions
            )


@pytest.mark.parametrize("window", range(1, WINDOW_SIZE + 1))
def test_seed_masks_have_no_false_negatives(window):
    mask_positions = [
        {n for n, bit in enumerate(mask) if bit == "1"} for mask in SEED_MASKS[window]
    ]
    shifted_masks = [
        {n + shift for n in mask}
        for mask in mask_positions
        for shift in range(window - max(mask))
    ]
    for substituted in combinations(
        range(window), window - min_required_matches(window)
    ):
        assert any(mask.isdisjoint(substituted) for mask in shifted_masks)


@pytest.mark.parametrize("broadcast_rows", [runtime.BROADCAST_ROWS, 0])
def test_overlaps_match_brute_force(spark, spread_out, monkeypatch, broadcast_rows):
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(runtime, "_ROWS_PER_SALT", 5)
    rng = random.Random(2)
    items = [generate_words(n, size) for n, size in enumerate([*range(1, 18), 25, 60])]
    items.append(["tick", "tock"] * 10)
    texts = []
    for n in range(400):
        passage = rng.choice(items)[rng.choice([0, 0, 1, 3]) :]
        passage = ["other" if rng.random() < n % 4 / 12 else word for word in passage]
        texts.append(
            generate_words(100 + n, n % 3 * 9)
            + passage
            + generate_words(900 + n, n % 5 * 4)
        )

    documents = create_df(spark, list(enumerate(map(" ".join, texts))))
    benchmark = create_df(spark, list(enumerate(map(" ".join, items))), ITEM_SCHEMA)
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
        for overlap in brute_force_overlaps(words, item)
    ]
    overlaps_df = decontamination.find_benchmark_overlaps(documents, benchmark)
    assert collect_sorted_tuples(overlaps_df) == sorted(expected)
    assert {overlap[-1] for overlap in expected} >= {0, 1, 2, 3}


def test_detects_short_unspaced_and_near_match_items(spark, caplog):
    short_item = "Which planet is closest to the sun?"
    item_words = generate_words(1, 12)
    unspaced = "".join(chr(0x4E00 + 7 * n) for n in range(58))
    texts = [
        f"Quiz: {short_item} Mercury.",
        f"前言{unspaced[:20]}，{unspaced[20:]}后记",
        " ".join([*item_words[:5], "swapped", *item_words[6:]]),
        "Which planet is largest? Not the sun.",
        unspaced[::-1],
    ]
    documents = create_df(spark, list(enumerate(texts)))
    benchmark = create_df(
        spark,
        list(enumerate([short_item, unspaced, " ".join(item_words)])),
        ITEM_SCHEMA,
    )
    flagged_df = decontamination.flag_contamination(documents, benchmark)
    expected = [(0, 0, 7), (1, 1, 58), (2, 2, 11), (3, None, 0), (4, None, 0)]
    assert (
        collect_sorted_tuples(flagged_df, "doc_id", "item_id", "matched_words")
        == expected
    )

    clean_df = decontamination.drop_contaminated(documents, benchmark, min_words=8)
    assert collect_sorted_tuples(clean_df, "doc_id") == [(0,), (3,), (4,)]
    assert "left out 1 benchmark items" in caplog.text


def test_long_repetitive_text_completes_within_time_limit(spark):
    documents = create_df(spark, [(1, "ha " * 100_000)])
    benchmark = create_df(spark, [(1, "ha " * 100)])
    start_time = time.monotonic()
    overlaps_df = decontamination.find_benchmark_overlaps(
        documents, benchmark.toDF("item_id", "text")
    )
    assert overlaps_df.count() == 100_000 + 100 - 2 * MIN_MATCHES + 1
    assert time.monotonic() - start_time < 120


def test_corpus_is_not_shuffled_when_benchmark_exceeds_broadcast_threshold(
    spark, spread_out, monkeypatch
):
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", 0)
    items = [" ".join(generate_words(-n, 30)) for n in range(5000, 5020)]
    texts = [" ".join(generate_words(n, 500)) for n in range(1500)] + items[:3]
    documents = create_df(spark, list(enumerate(texts)))
    with shuffled_bytes(spark) as get_shuffle_bytes:
        benchmark = create_df(spark, list(enumerate(items)), ITEM_SCHEMA)
        clean_rows = collect_sorted_tuples(
            decontamination.drop_contaminated(documents, benchmark)
        )
    assert clean_rows == list(enumerate(texts[:1500]))
    assert 0 < get_shuffle_bytes() < sum(map(len, texts)) / 20


@pytest.mark.parametrize("broadcast_rows", [runtime.BROADCAST_ROWS, 0])
def test_flags_reformatted_passage_but_not_edge_case_rows(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", broadcast_rows)
    item = generate_words(1, 20)
    reformatted = "Quoted: “" + ",\n".join(item).upper() + "”"
    rows = [*make_edge_case_rows(), (200, reformatted), (200, reformatted)]
    documents = with_conflicting_columns(
        create_df(spark, rows), "words", "doc_key", "item_id", "bits", "a.b"
    )
    items = [
        (7, " ".join(item)),
        (7, " ".join(item)),
        (3, " ".join(item)),
        (4, None),
        (None, ""),
    ]
    benchmark = create_df(spark, items, ITEM_SCHEMA)

    flagged_rows = decontamination.flag_contamination(documents, benchmark).collect()
    assert len(flagged_rows) == len(rows)
    for row in flagged_rows:
        expected = (True, 2, 20, 3) if row.doc_id == 200 else (False, 0, 0, None)
        assert (row.words, *row[-4:]) == ("mine", *expected)
    clean_df = decontamination.drop_contaminated(documents, benchmark)
    assert (clean_df.columns, clean_df.count()) == (
        documents.columns,
        len(make_edge_case_rows()),
    )


def test_empty_tables_have_no_overlaps(spark):
    rows = [(1, " ".join(generate_words(1, 20)))]
    for documents, items in ((rows, []), ([], rows)):
        benchmark = create_df(spark, items, ITEM_SCHEMA)
        clean_df = decontamination.drop_contaminated(
            create_df(spark, documents), benchmark
        )
        assert collect_sorted_tuples(clean_df) == documents
