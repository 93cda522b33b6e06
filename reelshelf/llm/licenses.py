"""Fuzzy matching of short license notices in texts, tolerant of typos and OCR errors.

Texts and notices are normalized to words separated by single spaces. A word is a run of ASCII
letters (lower-cased), digits and non-ASCII characters.

A notice that allows k edits is split into k + 1 seeds, at least one of which must match exactly.
One Aho-Corasick pass finds all seeds, and fuzzy matching checks only the resulting candidate spans.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reelshelf.llm.arrays import lengths_to_offsets
from reelshelf.llm.runtime import make_batch_udf, normalize_text


class Notice(NamedTuple):
    label: str
    # Maximum edit distance: character insertions, deletions and substitutions.
    max_edits: int


# Phrases that distinguish open, copyleft and proprietary texts.
BASE_NOTICES = {
    "cc by": Notice("cc-by", 0),
    "general public license": Notice("gpl", 2),
    "all rights reserved": Notice("reserved", 2),
}
# Names and opening words of common licenses. Match exactly where one letter changes the terms.
NOTICES = BASE_NOTICES | {
    "affero general public license": Notice("agpl", 3),
    "apache license": Notice("apache", 1),
    "bsd license": Notice("bsd", 1),
    "redistribution and use in source and binary forms": Notice("bsd", 3),
    "creative commons attribution": Notice("cc-by", 3),
    "cc by nc": Notice("cc-by-nc", 0),
    "cc by nd": Notice("cc-by-nd", 0),
    "cc by sa": Notice("cc-by-sa", 0),
    "lesser general public license": Notice("lgpl", 3),
    "mit license": Notice("mit", 1),
    "permission is hereby granted free of charge": Notice("mit", 3),
    "mozilla public license": Notice("mpl", 2),
    "public domain": Notice("public-domain", 1),
}

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALIZATION_TABLE = bytes(
    code if _WORD_PATTERN.match(chr(code)) else ord(" ") for code in range(256)
).lower()
_SCAN_SCHEMA = """struct<n_words: long, notices: array<struct<
    label: string, phrase: string, edits: int, word: long, start: long, end: long
>>>"""


def scan_licenses(
    documents: DataFrame, notices: Mapping[str, Notice] = NOTICES
) -> DataFrame:
    """Scan each row's `text` for license notices, adding or replacing `n_words` and `notices`.

    Each match has a `label`, `phrase`, edit distance (`edits`), first word index (`word`), and
    `start` and `end` character offsets in the text. Positions are zero-based, and matches align to
    word boundaries. Among overlapping matches of a phrase, all exact ones are kept; otherwise the
    lowest edit distance wins, then the earliest. A null or empty text has no words and no notices.

    Texts are scanned in full, in linear time. Duplicate rows are each scanned, other columns are
    unchanged, and an empty table stays empty.
    """
    rules = {
        b" ".join(_tokenize_words(phrase)).decode(): Notice(*rule)
        for phrase, rule in notices.items()
    }
    if not rules or not all(
        0 <= rule.max_edits < len(phrase) for phrase, rule in rules.items()
    ):
        raise ValueError(
            "give at least one notice, each with more characters than edits"
        )
    arrow_type = to_arrow_type(DataType.fromDDL(_SCAN_SCHEMA))

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = _NoticeFinder(rules)
        for texts in batches:
            yield pa.array(map(finder.scan, texts.to_pylist()), arrow_type)

    result = make_batch_udf(documents.sparkSession, scan_batches, _SCAN_SCHEMA)(
        normalize_text()
    )
    return documents.withColumns(
        {"n_words": result["n_words"], "notices": result["notices"]}
    )


def _tokenize_words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


class _NoticeFinder:
    def __init__(self, notices: Mapping[str, Notice]):
        self._notices = notices
        self._patterns = {}
        self._seeds = ahocorasick.Automaton()
        for phrase, notice in notices.items():
            n_seeds = notice.max_edits + 1
            self._patterns[phrase] = [
                regex.compile(f"(?:{regex.escape(phrase)}){{e<={n}}}")
                for n in range(n_seeds)
            ]
            for start, end in pairwise(
                len(phrase) * n // n_seeds for n in range(n_seeds + 1)
            ):
                seed = phrase[start:end]
                self._seeds.add_word(seed, [*self._seeds.get(seed, []), (phrase, end)])
        self._seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        words = _tokenize_words(text)
        normalized = f" {b' '.join(words).decode()} "
        candidates = defaultdict(set)
        for last, seed_entries in self._seeds.iter(normalized):
            for phrase, seed_end in seed_entries:
                start = last + 1 - seed_end
                edits = self._notices[phrase].max_edits
                candidates[phrase].update(
                    _find_candidate_spans(normalized, start, phrase, edits)
                )
        matches = [
            match
            for item in candidates.items()
            for match in self._verify(normalized, *item)
        ]
        if not matches:
            return len(words), []

        word_offsets = (
            lengths_to_offsets([len(word.decode()) + 1 for word in words]) + 1
        )
        source_spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
        notices = []
        for start, end, phrase, edits in sorted(matches):
            first = bisect_left(word_offsets, start)
            last = bisect_left(word_offsets, end) - 1
            span = (source_spans[first][0], source_spans[last][1])
            notices.append((self._notices[phrase].label, phrase, edits, first, *span))
        return len(words), notices

    def _verify(
        self, text: str, phrase: str, spans: set[tuple[int, int]]
    ) -> Iterator[tuple]:
        patterns, matches = self._patterns[phrase], []
        for start, end in spans:
            if patterns[-1].fullmatch(words := text[start:end]):
                edits = next(
                    n for n, pattern in enumerate(patterns) if pattern.fullmatch(words)
                )
                matches.append((edits, start, end))
        covered = set()
        for edits, start, end in sorted(matches):
            if not edits or covered.isdisjoint(range(start, end)):
                covered.update(range(start, end))
                yield start, end, phrase, edits


def _find_candidate_spans(
    text: str, start: int, phrase: str, max_edits: int
) -> list[tuple[int, int]]:
    """Return word-aligned spans that could match `phrase`, given its expected `start` offset."""

    def find_nearby_spaces(position: int) -> list[int]:
        window = range(
            max(position - max_edits, 0), min(position + max_edits + 1, len(text))
        )
        return [i for i in window if text[i] == " "]

    ends = find_nearby_spaces(start + len(phrase))
    return [
        (space_idx + 1, end)
        for space_idx in find_nearby_spaces(start - 1)
        for end in ends
    ]
