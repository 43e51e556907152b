"""Heuristic quality rules, with results stored as bitmasks in a ledger table.

The corpus is scanned once, and the ledger stores each document's text metrics with one bit per
failed rule. A policy is a versioned bitmask of the rules it enforces. Applying a policy, comparing
two policies, or running rule ablations then needs only the ledger and never rescans the text.
Everything is Spark SQL; computing the metrics requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A quality rule, where ``fails_when`` is a SQL predicate over the text metrics. A bit's
    meaning must never change, so changing a threshold requires a new rule with a new bit.
    """

    bit: int
    name: str
    fails_when: str

    @property
    def mask(self) -> int:
        return 1 << self.bit


@dataclass(frozen=True)
class Policy:
    version: int
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        return sum({rule.mask for rule in self.rules})

    def rejects(self) -> Column:
        return F.col("failures").bitwiseAND(self.mask) != 0


RULES = (
    Rule(0, "too_few_words", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(3, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(
        4, "odd_word_lengths", "word_chars < 2 * n_words OR word_chars > 12 * n_words"
    ),
    Rule(5, "mostly_capitals", "100 * n_capitals > 40 * word_chars"),
    Rule(6, "mostly_digits", "100 * n_digits > 40 * word_chars"),
)
BASE_POLICY = Policy(1, RULES[:2])
STANDARD_POLICY = Policy(2, RULES[:7])

# Regex for a single word, and the characters counted as symbols.
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"


def build_ledger(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Return each row's ``doc_id``, metrics over its full ``text``, and two bitmasks.

    ``evaluated`` has a bit set for each of ``rules``, and ``failures`` for each failed rule.

    - ``n_words``, ``word_chars``: words delimited by ASCII whitespace, and their code points.
    - ``n_symbols``, ``n_capitals``, ``n_digits``: characters in ``#*$%&|<>``, A-Z and 0-9.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.

    All metrics are 0 for null or empty text. Null and duplicate ids are passed through, no other
    column is read, and empty input produces an empty ledger.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not set(bits) <= set(range(63)):
        raise ValueError("every rule needs a bit of its own from 0 to 62")
    # Use a generator so the metrics are computed once, however many rules reference them.
    metrics = F.inline(F.array(_compute_text_metrics(F.coalesce("text", F.lit("")))))
    failure_masks = (
        F.when(F.expr(rule.fails_when), rule.mask).otherwise(0) for rule in rules
    )
    return documents.select("doc_id", metrics).withColumns(
        {
            "evaluated": F.lit(sum(rule.mask for rule in rules)).cast("long"),
            "failures": reduce(
                lambda a, b: a.bitwiseOR(b), failure_masks, F.lit(0).cast("long")
            ),
        }
    )


def write_ledger(
    documents: DataFrame, path: str, rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Write the ledger as Parquet to ``path``, which must not exist, and read it back."""
    ledger = build_ledger(documents, rules)
    ledger.write.parquet(path)
    return documents.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add ``kept``, ``policy_version`` and the names of the policy's ``failed_rules``.

    A document cannot pass if the ledger predates one of the policy's rules. In that case ``kept``
    is null, unless another rule rejects the document.
    """
    all_evaluated = F.col("evaluated").bitwiseAND(policy.mask) == policy.mask
    failed_names = [
        F.when(F.getbit("failures", F.lit(r.bit)) == 1, r.name) for r in policy.rules
    ]
    return ledger.withColumns(
        {
            "kept": F.when(policy.rejects(), False).when(all_evaluated, True),
            "policy_version": F.lit(policy.version),
            "failed_rules": F.concat_ws(",", *failed_names),
        }
    )


def compute_rule_ablations(
    ledger: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return ablation statistics for each ``rule`` in the policy, all zero for an empty ledger.

    ``n_failed`` counts the documents the rule rejects. ``n_regained`` and ``words_regained`` count
    the documents and words recovered by disabling it. ``overlaps`` is the bitmask of other rules
    that reject any of the same documents, and ``implies`` of those that reject all of them.
    """
    patterns = ledger.groupBy(
        F.col("failures").bitwiseAND(policy.mask).alias("pattern")
    ).agg(F.count("*").alias("documents"), F.sum("n_words").alias("words"))

    def build_stats(rule: Rule) -> Column:
        pattern = F.col("pattern")
        fails_rule = pattern.bitwiseAND(rule.mask) != 0
        is_only_failure = pattern == rule.mask
        other_failures = F.when(fails_rule, pattern.bitwiseXOR(rule.mask))
        aggregates = {
            "n_failed": F.sum(F.when(fails_rule, F.col("documents"))),
            "n_regained": F.sum(F.when(is_only_failure, F.col("documents"))),
            "words_regained": F.sum(F.when(is_only_failure, F.col("words"))),
            "overlaps": F.bit_or(other_failures),
            "implies": F.bit_and(other_failures),
        }
        stat_cols = (
            F.coalesce(agg, F.lit(0)).alias(name) for name, agg in aggregates.items()
        )
        return F.struct(F.lit(rule.name).alias("rule"), *stat_cols)

    return patterns.agg(F.array(*map(build_stats, policy.rules)).alias("all")).select(
        F.inline("all")
    )


def compare_policies(ledger: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Return ``n_documents`` and ``n_words`` grouped by ``kept_before`` and ``kept_after``."""
    group_keys = (~old.rejects()).alias("kept_before"), (~new.rejects()).alias(
        "kept_after"
    )
    aggregates = F.count("*").alias("n_documents"), F.sum("n_words").alias("n_words")
    return ledger.groupBy(*group_keys).agg(*aggregates)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``. Spark would recompute it on every use in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _compute_text_metrics(text: Column) -> Column:
    def count_chars(chars: str) -> Column:
        stripped = reduce(lambda acc, char: F.replace(acc, F.lit(char)), chars, text)
        return F.octet_length(text) - F.octet_length(stripped)

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_chars(_SYMBOLS),
            "n_capitals": F.regexp_count(text, F.lit("[A-Z]")),
            "n_digits": F.regexp_count(text, F.lit("[0-9]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    return _evaluate_once(
        all_words,
        lambda words: _evaluate_once(
            non_blank_lines, lambda lines: build_metrics(words, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Trigrams are compared by 64-bit hash. An O(n log n) sort within the row groups the duplicates.
    """
    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    trigrams = F.transform(
        first_words,
        lambda word, pos: F.struct(
            F.xxhash64(word, words[pos + 1], words[pos + 2]).alias("hash"),
            pos.alias("at"),
        ),
    )

    def find_duplicate_starts(sorted_trigrams: Column) -> Column:
        def has_duplicate(trigram: Column, idx: Column) -> Column:
            prev_hash, next_hash = (
                F.get(sorted_trigrams, idx + step)["hash"] for step in (-1, 1)
            )
            return (trigram["hash"] == prev_hash) | (trigram["hash"] == next_hash)

        return F.filter(sorted_trigrams, has_duplicate)["at"]

    duplicate_starts = _evaluate_once(F.sort_array(trigrams), find_duplicate_starts)
    positions = F.flatten(
        F.transform(duplicate_starts, lambda pos: F.array(pos, pos + 1, pos + 2))
    )
    return F.size(F.array_distinct(positions))
