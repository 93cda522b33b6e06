"""Tests for the quality rules, using synthetic low-quality texts that each violate one rule."""

import random
import re
from collections import Counter
from dataclasses import replace
from unicodedata import category

import pyarrow as pa

from reelshelf.llm import quality_rules
from reelshelf.llm.quality_rules import LATEST_POLICY, POLICIES, RULES, Policy
from reelshelf.llm.text_measures import MEASURES, measure_texts
from tests.llm.support import (
    create_df,
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
)
from tests.support.comparison import collect_sorted_tuples, collect_tuples

WHITESPACE = " \t\n\v\f\r"


def measure_plainly(text: str | None) -> tuple[int, ...]:
    words = re.findall(f"[^{WHITESPACE}]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(WHITESPACE)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    word_categories = [set(map(category, word)) for word in words]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(
            {
                n + offset
                for n, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(8)
            }
        ),
        len(lines),
        sum(line.strip(WHITESPACE)[0] in "-*•‣◦▪–" for line in lines),
        sum(line.strip(WHITESPACE).endswith(("...", "…")) for line in lines),
        sum(any(map(str.isalpha, word)) for word in words),
        sum(
            "Lu" in categories and "Ll" not in categories
            for categories in word_categories
        ),
        max(Counter(words).values(), default=0),
    )


def keeps(policy: Policy, failed_rules: set[str]) -> bool:
    return (
        failed_rules.isdisjoint(policy.fatal)
        and len(failed_rules & set(policy.minor)) <= policy.tolerance
    )


def test_batch_metrics_match_per_text_reference():
    rng = random.Random(9)
    fragments = [
        "a b c d ",
        "a ",
        "É ",
        "x\n",
        "x\r\n",
        "\n",
        " \n",
        "- ",
        "...\n",
        "#|",
        "字 ",
        "7",
    ]
    for size in (0, 1, 3, 10, 60):
        texts = [
            "".join(rng.choices(fragments, [9] + [1] * 11, k=size)) for _ in range(200)
        ]
        for batch in (texts, texts[:1]):
            actual = [
                tuple(row.values())
                for row in measure_texts(pa.array(batch)).to_pylist()
            ]
            assert actual == list(map(measure_plainly, batch))


def test_edge_case_metrics_match_reference(spark):
    documents_df = with_conflicting_columns(
        create_df(spark, make_edge_case_rows()), "n_words", "failures"
    )
    ledger_df = quality_rules.build_rule_ledger(documents_df)
    decisions_df = quality_rules.apply_policy(
        with_conflicting_columns(ledger_df, "kept", "rule")
    )
    assert Counter(
        collect_tuples(decisions_df, "doc_id", *MEASURES, "kept")
    ) == Counter(
        (doc_id, *measure_plainly(text), False)
        for doc_id, text in make_edge_case_rows()
    )


def test_stored_ledger_reports_failed_rule_for_each_low_quality_text(spark, target):
    words = list(dict.fromkeys(generate_words(1, 200)))[:100]
    lines = [" ".join(words[n : n + 5]) for n in range(0, 100, 5)]
    failing_texts = {
        "few_words": " ".join(words[:19]),
        "repeated_passages": " ".join(words[:84] + words[:16]),
        "symbols": " ".join(words) + "#" * 11,
        "shouting": " ".join(words).upper(),
        "duplicate_lines": "\nshare this\n".join(lines),
        "dominant_word": " buy ".join(words),
        "few_letters": " ".join(f"{word} {n}00" for n, word in enumerate(words)),
        "word_length": " ".join(word * 3 for word in words),
        "bullets": "\n".join(f"•{line}" for line in lines),
        "ellipses": "...\n".join(lines),
    }
    # Each of these is exactly at a threshold.
    passing_texts = [
        " ".join(words[:20]),
        " ".join(words[:85] + words[:15]),
        " ".join(words) + "#" * 10,
    ]
    texts = [*failing_texts.values(), *passing_texts]
    quality_rules.build_rule_ledger(
        create_df(spark, list(enumerate(texts)))
    ).write.parquet(target)
    decisions_df = quality_rules.apply_policy(spark.read.parquet(target)).orderBy(
        "doc_id"
    )
    assert collect_tuples(decisions_df, "failed_rules", "kept") == [
        *[([rule], rule in LATEST_POLICY.minor) for rule in RULES],
        *[([], True)] * len(passing_texts),
    ]


def test_ablations_match_applying_policy_without_each_rule(spark):
    rng = random.Random(10)
    failures_by_doc = [
        {rule for rule in list(RULES)[:-1] if rng.random() < 0.2} for _ in range(500)
    ]
    failures_by_doc = [
        rules | {"bullets"} if "symbols" in rules else rules
        for rules in failures_by_doc
    ]
    rows = [
        (n, n, quality_rules.build_rule_mask(rules))
        for n, rules in enumerate(failures_by_doc)
    ]
    ledger_df = with_conflicting_columns(
        create_df(spark, rows, "doc_id long, n_words long, failures long"), "bit"
    )

    expected, decisive_rules = [], {}
    for rule in RULES:
        fatal, minor = (
            set(rules) - {rule} for rules in (LATEST_POLICY.fatal, LATEST_POLICY.minor)
        )
        ablated_policy = replace(LATEST_POLICY, fatal=fatal, minor=minor)
        recovered_ids = [
            n
            for n, rules in enumerate(failures_by_doc)
            if keeps(ablated_policy, rules) > keeps(LATEST_POLICY, rules)
        ]
        other_failures = [rules - {rule} for rules in failures_by_doc if rule in rules]
        implied_rules = [
            other
            for other in RULES
            if other_failures and all(other in rules for rules in other_failures)
        ]
        expected.append(
            (
                rule,
                len(other_failures),
                len(recovered_ids),
                sum(recovered_ids),
                implied_rules,
            )
        )
        decisive_rules = dict.fromkeys(recovered_ids, rule) | decisive_rules
    assert collect_sorted_tuples(
        quality_rules.compute_rule_ablations(ledger_df)
    ) == sorted(expected)
    decisions_df = quality_rules.apply_policy(ledger_df).filter(
        "decisive_rule IS NOT NULL"
    )
    assert (
        dict(collect_tuples(decisions_df, "doc_id", "decisive_rule")) == decisive_rules
    )

    transitions = collect_tuples(
        quality_rules.compare_policies(ledger_df, POLICIES[1], POLICIES[2])
    )
    expected_transitions = Counter(
        (keeps(POLICIES[1], rules), keeps(POLICIES[2], rules))
        for rules in failures_by_doc
    )
    assert {
        (kept_before, kept_after): n for kept_before, kept_after, n, _ in transitions
    } == expected_transitions


def test_empty_input_returns_empty_output(spark):
    ledger_df = quality_rules.build_rule_ledger(create_df(spark, []))
    assert quality_rules.apply_policy(ledger_df).collect() == []
    assert quality_rules.compute_rule_ablations(ledger_df).collect() == []
