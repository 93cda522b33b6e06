import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from reelshelf.llm import pair_index, token_alignment
from reelshelf.llm.token_alignment import B_ID_BITS, Aligner, align_tokens
from reelshelf.llm.vocabularies import read_ranks, vocabulary_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
)
from tests.llm.test_token_counts import RANKS_FILE, TOKENIZER
from tests.support.comparison import collect_tuples
from tests.support.sessions import settings

VOCABULARY_FILES = vocabulary_file("byte_bpe_50k.json"), vocabulary_file(
    "piece_bpe_32k.model"
)
A_TOKEN_BYTES = {rank: piece for piece, rank in read_ranks(RANKS_FILE).items()}
MODEL = SentencePieceProcessor(model_file=VOCABULARY_FILES[1])


def get_b_token_bytes(token_id: int) -> bytes:
    piece = MODEL.id_to_piece(token_id).replace("▁", " ")
    return bytes([int(piece[1:-1], 16)]) if MODEL.is_byte(token_id) else piece.encode()


def align_unchunked_text(
    text: str | None,
) -> tuple[int, int, str, list[tuple[int, int]]]:
    """Return the reference (n_a, n_b, groups, links), encoding the full text with each tokenizer."""
    a_ids = TOKENIZER.encode(f" {text}", add_special_tokens=False).ids
    b_ids = MODEL.encode(text or "")
    token_bytes = [A_TOKEN_BYTES[token_id] for token_id in a_ids], [
        get_b_token_bytes(token_id) for token_id in b_ids
    ]
    if not text or any(b"".join(side) != f" {text}".encode() for side in token_bytes):
        return 0, 0, "", []
    a_ends, b_ends = (
        {end: n for n, end in enumerate(accumulate(map(len, side), initial=0))}
        for side in token_bytes
    )
    shared_boundaries = [(a_ends[end], b_ends[end]) for end in a_ends if end in b_ends]
    groups = [
        (a_ids[i:k], b_ids[j:m]) for (i, j), (k, m) in pairwise(shared_boundaries)
    ]
    serialized_groups = ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )
    return (
        len(a_ids),
        len(b_ids),
        serialized_groups,
        [(left[-1], right[-1]) for left, right in groups],
    )


def brute_force_scores(rows: list[tuple]) -> tuple[Counter, dict]:
    """Return expected `score_documents` rows and each pair's (document count, link count, is_best)."""
    alignments = [(doc_id, *align_unchunked_text(text)) for doc_id, text in rows]
    link_counts = Counter(pair for *_, pairs in alignments for pair in pairs)
    document_counts = Counter(pair for *_, pairs in alignments for pair in set(pairs))
    max_links_by_b_id = defaultdict(int)
    for (_, b_id), n in link_counts.items():
        max_links_by_b_id[b_id] = max(max_links_by_b_id[b_id], n)
    pair_stats = {
        pair: (document_counts[pair], n, n == max_links_by_b_id[pair[1]])
        for pair, n in link_counts.items()
    }
    scores = Counter(
        (doc_id, n_a, n_b, len(pairs), len(pairs))
        + tuple(sum(pair_stats[pair][column] for pair in pairs) for column in (2, 1, 0))
        + (groups,)
        for doc_id, n_a, n_b, groups, pairs in alignments
    )
    return scores, pair_stats


def test_chunked_alignment_matches_unchunked_reference(monkeypatch):
    monkeypatch.setattr(token_alignment, "_REMEMBERED_BYTES", 100_000)
    rng = random.Random(8)
    aligner = Aligner(*VOCABULARY_FILES)
    fragments = [
        *"     \n\r\t,.'1é字😀  　\x85\x1c\x00—",
        "'s",
        "the",
        "ing",
        "<s>",
        "<0x41>",
    ]
    for size in (0, 1, 2, 5, 12, 40):
        texts = ["".join(rng.choices(fragments, k=size)) for _ in range(400)] + [
            "a ▁b c"
        ]
        alignments = zip(*aligner.align(pa.array(texts)).to_pydict().values())
        for text, (*fields, links) in zip(texts, alignments, strict=True):
            assert (
                *fields,
                [divmod(link, 1 << B_ID_BITS) for link in links],
            ) == align_unchunked_text(text)


def test_edge_case_alignments_match_unchunked_reference(spark):
    documents_df = with_conflicting_columns(
        create_df(spark, make_edge_case_rows()), "links", "a.b"
    )
    alignments = align_tokens(documents_df, *VOCABULARY_FILES).collect()
    assert len(alignments) == len(make_edge_case_rows())
    for row in alignments:
        assert (
            row.n_a,
            row.n_b,
            row.groups,
            list(map(tuple, row.links)),
        ) == align_unchunked_text(row.text)


def test_bitmap_index_counts_match_brute_force(spark, spread_out):
    texts = [" ".join(generate_words(n, n % 40)) for n in range(500)] + [
        "lossy ▁ text",
        "the " * 1000,
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, 200)]
    documents_df = with_conflicting_columns(
        create_df(spark, rows), "block", "slot", "row"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "150"}):
        index = pair_index.index_pairs(documents_df, *VOCABULARY_FILES)
        pair_counts_df = pair_index.count_pairs(index)
        scores = Counter(
            collect_tuples(pair_index.score_documents(index, pair_counts_df))
        )
    assert (
        scores,
        {row[:2]: row[2:] for row in collect_tuples(pair_counts_df)},
    ) == brute_force_scores(rows)


def test_tied_pairs_all_count_as_best_and_empty_input_returns_empty_output(spark):
    for texts in (["1", "a1"], EDGE_CASE_TEXTS[:2], []):
        index = pair_index.index_pairs(
            create_df(spark, list(enumerate(texts))), *VOCABULARY_FILES
        )
        scores = pair_index.score_documents(
            index, pair_index.count_pairs(index)
        ).collect()
        assert (
            Counter(map(tuple, scores)) == brute_force_scores(list(enumerate(texts)))[0]
        )
        assert all(row.n_best == row.n_links for row in scores)
