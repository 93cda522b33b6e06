import random
import re

import pytest

from reelshelf.llm.licenses import NOTICES, Notice, scan_licenses
from tests.llm.support import (
    create_df,
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
)


def tokenize_words(text: str | None) -> list[str]:
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for a in source:
        prev_row, row = row, [row[0] + 1]
        for n, b in enumerate(target):
            row.append(min(prev_row[n] + (a != b), prev_row[n + 1] + 1, row[n] + 1))
    return row[-1]


def brute_force_min_edit_distances(text: str) -> dict[str, int]:
    """Return each phrase's minimum edit distance to any word n-gram, if within its edit limit."""
    words, min_distances = tokenize_words(text), {}
    ngrams = {
        " ".join(words[start:end])
        for end in range(len(words) + 1)
        for start in range(end)
    }
    for phrase, (_, max_edits) in NOTICES.items():
        distances = [
            edit_distance(ngram, phrase)
            for ngram in ngrams
            if abs(len(ngram) - len(phrase)) <= max_edits
        ]
        if distances and min(distances) <= max_edits:
            min_distances[phrase] = min(distances)
    return min_distances


def test_fuzzy_matching_agrees_with_brute_force_edit_distance(spark):
    rng, texts = random.Random(4), []
    # Deliberately inject typos into the notices.
    for n, phrase in enumerate(list(NOTICES) * 20):
        for _ in range(n % 5):
            position = rng.randrange(len(phrase) + 1)
            typo = rng.choice(["", "x", " ", "é"])
            phrase = phrase[:position] + typo + phrase[position + rng.randrange(2) :]
        texts.append(
            " ".join([*generate_words(n, n % 3), phrase, *generate_words(-n, n % 2)])
        )
    for row in scan_licenses(create_df(spark, list(enumerate(texts)))).collect():
        notices = sorted(row.notices, key=lambda notice: -notice.edits)
        assert {n.phrase: n.edits for n in notices} == brute_force_min_edit_distances(
            row.text
        ), row.text


def test_notice_offsets_refer_to_original_text(spark):
    text = "Größe 😀: ALL  rights\nreservd. (CC-BY, cc by) acc by; cc bye"
    row = scan_licenses(create_df(spark, [(1, text)])).first()
    assert [(n.label, n.edits, n.word, text[n.start : n.end]) for n in row.notices] == [
        ("reserved", 1, 2, "ALL  rights\nreservd"),
        ("cc-by", 0, 5, "CC-BY"),
        ("cc-by", 0, 7, "cc by"),
    ]


def test_max_edit_distance_applies_per_phrase(spark):
    documents = create_df(spark, [(1, "MIT licence, BSD licence, CC BX")])
    assert [n.label for n in scan_licenses(documents).first().notices] == ["mit", "bsd"]
    custom_notices = {"MIT License": Notice("mit", 0), "cc by": Notice("cc-by", 1)}
    assert [
        n.label for n in scan_licenses(documents, custom_notices).first().notices
    ] == ["cc-by"]
    with pytest.raises(ValueError):
        scan_licenses(documents, {"gpl": Notice("gpl", 3)})


def test_overlapping_matches_prefer_exact_then_closest_then_first(spark):
    texts = ["free free free", "fray free frey", "frex free frey"]
    scanned_df = scan_licenses(
        create_df(spark, list(enumerate(texts))), {"free free": Notice("free", 2)}
    )
    actual = [
        [(n.word, n.edits) for n in row.notices] for row in sorted(scanned_df.collect())
    ]
    assert actual == [[(0, 0), (1, 0)], [(1, 1)], [(0, 1)]]


def test_edge_case_rows_are_scanned_without_truncation(spark):
    rows = [*make_edge_case_rows(), (200, "word " * 50_000 + "cc by " * 2000)]
    scanned_rows = scan_licenses(
        with_conflicting_columns(create_df(spark, rows), "notices")
    ).collect()
    assert len(scanned_rows) == len(rows)
    for row in scanned_rows:
        assert row.n_words == len(tokenize_words(row.text))
        assert len(row.notices) == (2000 if row.doc_id == 200 else 0)
    assert scan_licenses(create_df(spark, [])).collect() == []
