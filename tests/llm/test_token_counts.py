import random
from collections import Counter

from tokenizers import Tokenizer

from reelshelf.llm.count_store import CountStore
from reelshelf.llm.token_counts import (
    LEAF_CHARS,
    CountTree,
    apply_edits,
    build_count_trees,
)
from reelshelf.llm.vocabularies import vocabulary_file
from reelshelf.sources.snapshots import Snapshot
from tests.llm.support import (
    create_df,
    make_edge_case_rows,
    generate_words,
    shuffled_bytes,
    with_conflicting_columns,
)
from tests.support.comparison import collect_sorted_tuples, collect_tuples

RANKS_FILE = vocabulary_file("byte_bpe_50k.tiktoken")
EDIT_SCHEMA = "doc_id long, seq long, start long, deleted long, inserted string"
TOKENIZER = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
TOKENIZER.encode_special_tokens = True


def count(text: str) -> int:
    return len(TOKENIZER.encode(text, add_special_tokens=False))


def test_incremental_count_matches_full_recount_after_random_edits():
    rng = random.Random(5)
    fragments = [*"  \n\n\t,.'1é字。\u00a0\x1c", "'s", "ll", "the", "ing", "..."]
    tree, text = CountTree(count), ""
    for _ in range(600):
        start = rng.randint(0, len(text))
        num_deleted = rng.choice([0, 0, 1, 5, 90, 2000])
        inserted_text = "".join(rng.choices(fragments, k=rng.choice([0, 1, 1, 3, 500])))
        tree.replace(start, num_deleted, inserted_text)
        text = text[:start] + inserted_text + text[start + num_deleted :]
        assert (tree.text, tree.as_row(1, 0)["n_tokens"]) == (text, count(text))


def test_stored_tree_retokenizes_only_edited_region(spark, target):
    text = " ".join(generate_words(1, 20_000))
    build_count_trees(create_df(spark, [(1, text)]), RANKS_FILE).write.parquet(target)
    edits_df = create_df(spark, [(1, 1, 50_000, 4, "a new phrase")], EDIT_SCHEMA)
    row = apply_edits(spark.read.parquet(target), edits_df, RANKS_FILE).first()
    assert row.text == text[:50_000] + "a new phrase" + text[50_004:]
    assert (row.n_tokens, row.token_change) == (
        count(row.text),
        count(row.text) - count(text),
    )
    assert row.encoded_chars < 3 * LEAF_CHARS


def test_editing_one_percent_of_trees_shuffles_about_one_percent_of_data(spark, target):
    texts = [" ".join(generate_words(n, 400)) for n in range(1000)]
    build_count_trees(
        create_df(spark, list(enumerate(texts))), RANKS_FILE
    ).write.parquet(target)
    edits_df = create_df(
        spark, [(n, 1, 0, 0, "new ") for n in range(0, 1000, 100)], EDIT_SCHEMA
    )
    with shuffled_bytes(spark) as get_shuffle_bytes:
        edited_df = apply_edits(spark.read.parquet(target), edits_df, RANKS_FILE)
        rows = collect_sorted_tuples(edited_df, "doc_id", "text", "n_edits")
    assert rows == [
        (n, "new " * (n % 100 == 0) + text, n % 100 == 0)
        for n, text in enumerate(texts)
    ]
    assert 0 < get_shuffle_bytes() < 0.015 * sum(map(len, texts))


def test_store_rewrites_only_edited_trees_and_applies_batches_idempotently(
    spark, target
):
    texts = [" ".join(generate_words(n, 100)) for n in range(10)]
    store = CountStore(spark, target, RANKS_FILE)
    store.load(create_df(spark, list(enumerate(texts))))
    base_parts = Snapshot(spark, target).parts("base")

    def append_suffix(batch_id: int, doc_ids: list[int]) -> Snapshot:
        store.edit(
            create_df(
                spark, [(n, 1, 10_000, 0, " more") for n in doc_ids], EDIT_SCHEMA
            ),
            batch_id,
        )
        return Snapshot(spark, target)

    for batch_id in (1, 1, 2):
        snapshot = append_suffix(batch_id, [0, batch_id - 1])
    assert snapshot.parts("base") == base_parts
    assert collect_sorted_tuples(snapshot.read("edited"), "doc_id") == [(0,), (1,)]
    assert append_suffix(3, [2]).parts("edited") == []
    expected_texts = [
        text + " more" * {0: 2, 1: 1, 2: 1}.get(n, 0) for n, text in enumerate(texts)
    ]
    actual = collect_sorted_tuples(store.trees(), "doc_id", "text", "n_tokens")
    assert actual == [(n, text, count(text)) for n, text in enumerate(expected_texts)]


def test_handles_edge_case_rows_and_edits(spark):
    edits = [
        (0, 1, None, None, "was null"),
        (4, 2, 99, 5, "z"),
        (4, 2, 99, 5, "z"),
        (4, 2, -3, -1, "b"),
        (4, None, 0, 0, "c"),
        (5, 1, 2, 999, None),
        (100, 1, 0, 4, ""),
        (None, 1, 0, 1, "ignored"),
        (777, 1, 0, 1, "ignored"),
    ]
    edited_texts = {None: "was null", "a": "bcaz", "12 345 !!": "12"}
    edited_texts |= {"told twice": " twice", "and once more": "once more"}
    trees_df = build_count_trees(
        with_conflicting_columns(
            create_df(spark, make_edge_case_rows()), "n_tokens", "seq"
        ),
        RANKS_FILE,
    )
    edited_df = apply_edits(
        trees_df,
        with_conflicting_columns(create_df(spark, edits, EDIT_SCHEMA), "text"),
        RANKS_FILE,
    )
    expected = [
        (doc_id, edited_texts.get(text, text)) for doc_id, text in make_edge_case_rows()
    ]
    assert Counter(collect_tuples(edited_df, "doc_id", "text", "n_tokens")) == Counter(
        (doc_id, text, count(text)) for doc_id, text in expected
    )


def test_counts_tokens_in_long_whitespace_runs(spark):
    texts = ["a" + " " * 1_100_000 + "b", "a" + "\n" * 5001 + " \n\nb" + "\n" * 5000]
    trees_df = build_count_trees(create_df(spark, list(enumerate(texts))), RANKS_FILE)
    assert dict(collect_tuples(trees_df, "doc_id", "n_tokens")) == dict(
        enumerate(map(count, texts))
    )


def test_empty_input_returns_empty_output(spark):
    trees_df = build_count_trees(create_df(spark, []), RANKS_FILE)
    assert (
        apply_edits(trees_df, create_df(spark, [], EDIT_SCHEMA), RANKS_FILE).collect()
        == []
    )
