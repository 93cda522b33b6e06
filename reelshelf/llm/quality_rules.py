"""Heuristic quality rules, with results stored in a ledger table so texts are scanned only once.

The ledger holds each text's metrics and a bitmask of the rules it fails. Applying a policy,
comparing policy versions and computing rule ablations are all bitwise operations on that small
table. Thresholds follow Rae et al. (2021) where the paper has the same rule.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelshelf.llm.runtime import make_batch_udf, normalize_text
from reelshelf.llm.text_measures import MEASURES, measure_texts

# Failure condition for each rule. Append only: a rule's position is its bit in stored ledgers.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "shouting": "2 * n_capital_words > n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "dominant_word": "100 * n_top_word > 30 * n_words",
    "few_letters": "100 * n_letter_words < 80 * n_words",
    "word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "bullets": "100 * n_bullet_lines > 90 * n_lines",
    "ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
}


def build_rule_mask(rules: Iterable[str]) -> int:
    rule_bits = {rule: 1 << position for position, rule in enumerate(RULES)}
    return sum({rule_bits[rule] for rule in rules})


@dataclass(frozen=True)
class Policy:
    """Rejects a text that fails any `fatal` rule or more than `tolerance` of the `minor` rules."""

    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, failures: Column) -> Column:
        fatal, minor = (
            failures.bitwiseAND(build_rule_mask(rules))
            for rules in (self.fatal, self.minor)
        )
        return (fatal == 0) & (F.bit_count(minor) <= self.tolerance)


# Keyed by version. Released policies must not change, so earlier corpora stay reproducible.
POLICIES = {
    1: Policy(fatal=("few_words", "repeated_passages")),
    2: Policy(
        fatal=("few_words", "repeated_passages", "symbols", "shouting"),
        minor=(
            "duplicate_lines",
            "dominant_word",
            "few_letters",
            "word_length",
            "bullets",
            "ellipses",
        ),
        tolerance=1,
    ),
}
LATEST_POLICY = POLICIES[max(POLICIES)]


def build_rule_ledger(documents: DataFrame) -> DataFrame:
    """Return one ledger row per input row: doc_id, the `MEASURES` and the `failures` bitmask.

    A null text is treated as empty, so its metrics are zero and it fails `few_words`. Rows with
    null or duplicate IDs are measured as usual, other columns are ignored, and empty input produces
    empty output. Each text is measured in full, in linear time and memory. No shuffle is needed.
    """
    return_type = f"struct<{', '.join(f'{measure}: long' for measure in MEASURES)}>"
    measures = make_batch_udf(documents.sparkSession, measure_texts, return_type)(
        normalize_text()
    )
    bit_exprs = [
        f"if({condition}, {build_rule_mask([rule])}L, 0L)"
        for rule, condition in RULES.items()
    ]
    measured = documents.select("doc_id", measures.alias("measures")).select(
        "doc_id", "measures.*"
    )
    return measured.withColumn("failures", F.expr(" | ".join(bit_exprs)))


def apply_policy(ledger: DataFrame, policy: Policy = LATEST_POLICY) -> DataFrame:
    """Evaluate `policy` on every ledger row, adding or replacing three columns.

    The columns are `kept`, `failed_rules` (the names of all failed rules) and `decisive_rule`, the
    rule whose removal would let a rejected text pass. If several rules qualify, the first is used.
    If none does, it is null.
    """
    failures = F.col("failures")
    failed = [
        F.when(failures.bitwiseAND(build_rule_mask([rule])) != 0, rule)
        for rule in RULES
    ]
    decisive = [
        F.when(_is_rescued(policy, F.lit(build_rule_mask([rule]))), rule)
        for rule in RULES
    ]
    return ledger.withColumns(
        {
            "kept": policy.keeps(failures),
            "failed_rules": F.array_compact(F.array(*failed)),
            "decisive_rule": F.coalesce(*decisive),
        }
    )


def compute_rule_ablations(
    ledger: DataFrame, policy: Policy = LATEST_POLICY
) -> DataFrame:
    """Return one row per rule with the effect of disabling it, or no rows for an empty ledger.

    Columns: `rule`, `n_failed` (texts that fail it), `n_rescued` (rejected texts that `policy`
    would keep without it), `rescued_words` (their word count) and `also_fail` (other rules failed
    by every text that fails this one).
    """
    stack_args = ", ".join(f"'{rule}', {build_rule_mask([rule])}L" for rule in RULES)
    pairs = _patterns(ledger).selectExpr(
        "*", f"stack({len(RULES)}, {stack_args}) AS (rule, bit)"
    )
    fails_rule = F.expr("failures & bit != 0")
    is_rescued = _is_rescued(policy, F.col("bit"))
    shared_mask = F.bit_and(F.when(fails_rule, F.expr("failures ^ bit")))
    names = [
        F.when(shared_mask.bitwiseAND(build_rule_mask([rule])) != 0, rule)
        for rule in RULES
    ]
    return pairs.groupBy("rule").agg(
        F.sum(fails_rule.cast("long") * F.col("n_texts")).alias("n_failed"),
        F.sum(is_rescued.cast("long") * F.col("n_texts")).alias("n_rescued"),
        F.sum(is_rescued.cast("long") * F.col("n_words")).alias("rescued_words"),
        F.array_compact(F.array(*names)).alias("also_fail"),
    )


def compare_policies(ledger: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Return total `n_texts` and `n_words` for each (was_kept, is_kept) combination that occurs."""
    failures = F.col("failures")
    kept_flags = old.keeps(failures).alias("was_kept"), new.keeps(failures).alias(
        "is_kept"
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("n_texts", "n_words")]
    return _patterns(ledger).groupBy(*kept_flags).agg(*agg_exprs)


def _patterns(ledger: DataFrame) -> DataFrame:
    """Count texts and words per failure bitmask. The rules alone bound the number of rows."""
    agg_exprs = F.count("*").alias("n_texts"), F.sum("n_words").alias("n_words")
    return ledger.groupBy("failures").agg(*agg_exprs)


def _is_rescued(policy: Policy, rule_bit: Column) -> Column:
    failures = F.col("failures")
    return ~policy.keeps(failures) & policy.keeps(
        failures.bitwiseAND(F.bitwise_not(rule_bit))
    )
