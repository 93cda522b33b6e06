import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from reelshelf.llm import bpe
from reelshelf.llm.vocabularies import vocabulary_file
from tests.llm.support import create_df, make_edge_case_rows, with_conflicting_columns

VOCABULARY_FILE = vocabulary_file("byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(VOCABULARY_FILE)
EDGE_CASE_FRAGMENTS = [
    *"  \n\n\t\r,.'|<>!1é漢\u00a0\u2003\x85\x1f\u180e\u0301²\U00031350😀",
    *["'s", "'ll", "the", "It", "<|endoftext|>", "<|", "|>", "endoftext"],
]


@pytest.mark.parametrize("broadcast_words", [0, 40, 500_000])
def test_encode_matches_reference_tokenizer_and_round_trips(
    spark, monkeypatch, broadcast_words
):
    monkeypatch.setattr(bpe, "_VALUES_AT_ONCE", 1000)
    rng = random.Random(broadcast_words)
    random_texts = ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=40)) for _ in range(600)]
    rows = make_edge_case_rows() + list(enumerate(random_texts, 1000))
    documents = with_conflicting_columns(
        create_df(spark, rows), "word", "row", "token_ids"
    )
    decoded = bpe.decode(
        bpe.encode(documents, VOCABULARY_FILE, broadcast_words), VOCABULARY_FILE
    ).collect()

    def build_expected_row(doc_id, text):
        ids = TOKENIZER.encode(text or "", add_special_tokens=False).ids
        return doc_id, tuple(ids), text or ""

    actual = Counter((row.doc_id, tuple(row.token_ids), row.text) for row in decoded)
    assert actual == Counter(build_expected_row(*row) for row in rows)


def test_frequent_long_word_is_broadcast(spark, monkeypatch):
    original_stage, staged_dfs = bpe.stage, {}
    monkeypatch.setattr(
        bpe,
        "stage",
        lambda df, name: staged_dfs.setdefault(name, original_stage(df, name)),
    )
    texts = ["=" * 200] * 50 + ["-" * 200]
    encoded = bpe.encode(
        create_df(spark, list(enumerate(texts))), VOCABULARY_FILE
    ).collect()
    assert [ids for _, ids in sorted(encoded)] == [
        TOKENIZER.encode(text).ids for text in texts
    ]
    assert staged_dfs["rare-ids"].count() == 1


def test_word_ids_of_every_varint_width_round_trip(spark):
    text = " ".join(map(str, range(70_000)))
    encoded = bpe.encode(create_df(spark, [(1, text)]), VOCABULARY_FILE).first()
    assert encoded.token_ids == TOKENIZER.encode(text).ids


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(spark):
    rng = random.Random(1)
    id_lists = [
        rng.choices(range(limit), k=30) for limit in (256, 50_300) for _ in range(50)
    ]
    rows = [*enumerate([*id_lists, [50_256], []]), (-1, None), (-2, [None, -5, 64])]
    decoded = bpe.decode(
        create_df(spark, rows, "doc_id long, token_ids array<int>"), VOCABULARY_FILE
    )
    expected = {
        n: TOKENIZER.decode(ids, skip_special_tokens=False) for n, ids in rows[:-2]
    }
    assert {row.doc_id: row.text for row in decoded.collect()} == expected | {
        -1: "",
        -2: "a",
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.decode(
            bpe.encode(create_df(spark, []), VOCABULARY_FILE), VOCABULARY_FILE
        ).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(create_df(spark, []), vocabulary_file("word_bpe_49k.json"))
