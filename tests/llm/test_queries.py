"""Tests for the built-in queries against the sample and edge-case datasets."""

import hashlib
import struct
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from reelshelf.llm import queries
from reelshelf.llm.__main__ import main
from reelshelf.llm.licenses import BASE_NOTICES
from tests.llm import test_token_alignment, test_token_counts
from tests.llm.support import assert_equals_sql, write_edge_case_corpus
from tests.llm.test_bpe import TOKENIZER
from tests.llm.test_licenses import edit_distance, tokenize_words
from tests.support.comparison import collect_sorted_tuples, collect_tuples


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_corpus(tmp_path_factory.mktemp("odd-corpus"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_texts(data_dir: str) -> list[tuple[int | None, str]]:
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return [(row["doc_id"], row["text"] or "") for row in rows]


def read_column_by_id(data_dir: str, table: str, column: str) -> dict:
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return {row["doc_id"]: row[column] for row in rows}


def assert_per_text_results(rows: list[tuple], data_dir: str, compute_expected) -> None:
    assert Counter(rows) == Counter(
        (doc_id, *compute_expected(text)) for doc_id, text in read_texts(data_dir)
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.benchmark_contamination, queries.BENCHMARK_CONTAMINATION_SQL),
        (queries.near_duplicate_texts, queries.NEAR_DUPLICATE_TEXTS_SQL),
        (queries.conversation_prefixes, queries.CONVERSATION_PREFIXES_SQL),
        (queries.document_quality, queries.DOCUMENT_QUALITY_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_equals_sql(query(spark, data_dir), data_dir, statement)


def test_bpe_round_trip_digests_match_reference_tokenizer(spark, data_dir):
    def compute_expected(text):
        ids = TOKENIZER.encode(text).ids
        payloads = (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        return len(ids), *[hashlib.sha256(data).hexdigest() for data in payloads]

    assert_per_text_results(
        collect_tuples(queries.bpe_round_trip(spark, data_dir)),
        data_dir,
        compute_expected,
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    languages = read_column_by_id(sample_dir, "documents", "lang")
    rows = queries.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(languages)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_predicts_language_only_for_edge_case_texts_with_letters(spark, odd_dir):
    rows = collect_tuples(
        queries.document_languages(spark, odd_dir), "doc_id", "lang_pred"
    )
    has_language = [(doc_id, lang in ("aa", "bb")) for doc_id, lang in rows]
    assert_per_text_results(
        has_language, odd_dir, lambda text: [any(map(str.isalpha, text))]
    )


def test_embedding_duplicates_returns_one_row_per_edge_case_embedding(spark, odd_dir):
    result_df = queries.embedding_duplicates(spark, odd_dir)
    expected = [(0, 2, 0), (0, 2, 0), (3, 0, 3), (4, 0, 4), (5, 0, 5), (None, 2, 0)]
    assert (
        collect_sorted_tuples(result_df, "vec_id", "n_links", "component_id")
        == expected
    )


def test_flags_every_document_containing_a_benchmark_item(spark, sample_dir):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    flags = dict(
        row[:2] for row in queries.benchmark_contamination(spark, sample_dir).collect()
    )
    contaminated_ids = [
        doc_id
        for doc_id, text in read_texts(sample_dir)
        if any(item in text for item in items)
    ]
    assert (
        contaminated_ids
        and all(map(flags.get, contaminated_ids))
        and sum(flags.values()) <= 2 * len(contaminated_ids)
    )


def test_shards_are_balanced_with_correct_record_sizes_and_checksums(spark, data_dir):
    rows = queries.training_shards(spark, data_dir).collect()
    counts = [sum(row.shard == shard for row in rows) for shard in range(40)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert_per_text_results(
        [row[:3] for row in rows],
        data_dir,
        lambda text: (len(text.encode()) + 16, zlib.crc32(text.encode())),
    )


def test_computes_perplexity_for_every_non_blank_text(spark, data_dir):
    rows = queries.document_perplexities(spark, data_dir).collect()
    has_perplexity = [
        (row.doc_id, row.n_tokens > 0 and row.log_perplexity > 0) for row in rows
    ]
    assert_per_text_results(has_perplexity, data_dir, lambda text: [bool(text.strip())])


def test_base_notices_are_exact_phrase_matches(spark, data_dir):
    def compute_expected(text):
        words = tokenize_words(text)
        matches = {
            start: label
            for phrase, (label, _) in BASE_NOTICES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        match_stats = (
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        return len(words), *match_stats, ",".join(sorted(set(matches.values())))

    rows = queries.license_notices(spark, data_dir).collect()
    texts = dict(read_texts(data_dir))
    assert_per_text_results([row[:6] for row in rows], data_dir, compute_expected)
    for row in rows:
        assert {*row.base_labels.split(",")} <= {"", *row.labels.split(",")}
        assert bool(row.n_base) <= row.score <= 1 and bool(row.notices) == bool(
            row.labels
        )
        for notice in row.notices:
            matched_text = " ".join(
                tokenize_words(texts[row.doc_id][notice.start : notice.end])
            )
            assert edit_distance(matched_text, notice.phrase) == notice.edits


def test_token_counts_reflect_edits_table(spark, odd_dir):
    def compute_expected(text):
        before, after = map(
            test_token_counts.count, (text, "a cat" if text == "a" else text)
        )
        return before, text == "a", after

    rows = [row[:4] for row in queries.edited_token_counts(spark, odd_dir).collect()]
    assert_per_text_results(rows, odd_dir, compute_expected)


def test_alignment_counts_and_digests_match_brute_force(spark, data_dir):
    scores, _ = test_token_alignment.brute_force_scores(read_texts(data_dir))
    assert Counter(
        collect_tuples(queries.tokenizer_alignment(spark, data_dir))
    ) == Counter(
        (*counts, groups and hashlib.sha256(groups.encode()).hexdigest(), document_sum)
        for *counts, document_sum, groups in scores.elements()
    )


def test_quality_decisions_agree_with_labels(spark, sample_dir):
    labels = read_column_by_id(sample_dir, "labels", "quality")
    rows = (
        queries.document_quality(spark, sample_dir).filter("NOT base_failed").collect()
    )
    is_correct = [
        row.kept == labels[row.doc_id] for row in rows if row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.9 * len(is_correct)


def test_query_runs_from_cli(spark, odd_dir, target):
    main(["quality-rule-costs", "--data", odd_dir, "--target", target])
    failure_counts = dict(
        collect_tuples(spark.read.parquet(target), "rule", "n_failed")
    )
    assert failure_counts["few_words"] == sum(
        len(text.split()) < 20 for _, text in read_texts(odd_dir)
    )
