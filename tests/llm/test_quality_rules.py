import re
from collections import Counter
from random import Random

import pytest

from chattally.llm import quality_rules
from chattally.llm.quality_rules import BASE_POLICY, RULES, STANDARD_POLICY, Policy
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_by_key,
    create_documents_df,
    generate_text,
    create_documents_df_with_ids,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, frame, collect_sorted_rows

FAILURES_SCHEMA = "failures long, n_words long"


def compute_expected_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_capitals": len(re.findall("[A-Z]", text)),
        "n_digits": len(re.findall("[0-9]", text)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def distinct_words(count):
    return [f"w{chr(97 + n % 26)}{chr(97 + n // 26)}" for n in range(count)]


def test_metrics_match_reference_implementation(spark):
    rng = Random(1)
    fragments = [
        "a ",
        "A ",
        "ab ",
        "b",
        "\n",
        "\r\n",
        " \n",
        "#<",
        "7",
        "é🙂",
        "\u00a0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)]
    texts += [*EDGE_CASE_TEXTS, "a a a", "a a a a", "ab c d a bc d"]
    texts += [generate_text(rng, 100_000), "x " * 100_000]
    ledger_df = quality_rules.build_ledger(
        create_documents_df(spark, texts).coalesce(2)
    )
    actual = collect_by_key(ledger_df)
    for doc_id, text in enumerate(texts):
        assert actual[doc_id].items() >= compute_expected_metrics(text or "").items()


def test_metrics_are_computed_in_single_jvm_pass(spark, samples):
    documents_df = spark.read.parquet(str(samples / "sf0.001" / "documents.parquet"))
    ledger_df = quality_rules.build_ledger(documents_df)
    plan = get_executed_plan(quality_rules.apply_policy(ledger_df).filter("kept"))
    assert (
        "Exchange" not in plan
        and "Python" not in plan
        and plan.count("sort_array") == 1
    )


def test_applies_policies_to_stored_ledger(spark, tmp_path):
    words = distinct_words(100)
    cases = {
        " ".join(words[:50]): "",
        " ".join(words[:49]): "too_few_words",
        " ".join(words[:75] + words[:25]): "",
        " ".join(words[:74] + words[:25]): "repeated_phrases",
        "# ".join(words): "many_symbols",
        "\nsame\n".join(words): "repeated_lines",
        " ".join(
            word * 5 for word in words
        ).upper(): "odd_word_lengths,mostly_capitals",
        " ".join(map(str, range(100, 200))): "mostly_digits",
        None: "too_few_words",
    }
    ledger_df = quality_rules.write_ledger(
        create_documents_df(spark, cases), str(tmp_path / "ledger")
    )
    verdicts = collect_by_key(quality_rules.apply_policy(ledger_df, STANDARD_POLICY))
    for doc_id, failed_rules in enumerate(cases.values()):
        assert (verdicts[doc_id]["failed_rules"], verdicts[doc_id]["kept"]) == (
            failed_rules,
            not failed_rules,
        )
    comparison_df = quality_rules.compare_policies(
        ledger_df, BASE_POLICY, STANDARD_POLICY
    ).drop("n_words")
    assert collect_sorted_rows(comparison_df) == [
        (False, False, 3),
        (True, False, 4),
        (True, True, 2),
    ]


def test_ledger_with_unevaluated_rules_never_marks_document_as_kept(spark):
    documents_df = create_documents_df(spark, ["short", " ".join(distinct_words(60))])
    ledger_df = quality_rules.build_ledger(documents_df, BASE_POLICY.rules)
    verdicts_df = quality_rules.apply_policy(ledger_df, STANDARD_POLICY).select(
        "doc_id", "kept"
    )
    assert collect_sorted_rows(verdicts_df) == [(0, False), (1, None)]


def test_ablations_report_impact_of_each_rule(spark):
    ledger_df = frame(
        spark,
        FAILURES_SCHEMA,
        [(0, 1), (0b001, 10), (0b1001, 20), (0b011, 1), (0b111, 1)],
    )
    assert collect_sorted_rows(
        quality_rules.compute_rule_ablations(ledger_df, Policy(9, RULES[:3]))
    ) == [
        ("many_symbols", 1, 0, 0, 0b011, 0b011),
        ("repeated_phrases", 2, 0, 0, 0b101, 0b001),
        ("too_few_words", 4, 2, 30, 0b110, 0),
    ]


def test_handles_null_and_duplicate_ids_conflicting_columns_and_empty_input(spark):
    documents_df = create_documents_df_with_ids(
        spark, [(None, "a"), (1, "b c"), (1, "b c")]
    )
    ledger_df = quality_rules.build_ledger(
        with_conflicting_columns(documents_df, "n_words", "failures", "x", "at")
    )
    assert collect_sorted_rows(ledger_df.select("doc_id", "n_words")) == [
        (None, 1),
        (1, 2),
        (1, 2),
    ]
    empty_ledger_df = quality_rules.build_ledger(create_documents_df(spark, []))
    assert quality_rules.apply_policy(empty_ledger_df).collect() == []
    assert {
        row.n_failed
        for row in quality_rules.compute_rule_ablations(empty_ledger_df).collect()
    } == {0}


def test_rejects_duplicate_rule_bits(spark):
    with pytest.raises(ValueError):
        quality_rules.build_ledger(create_documents_df(spark, []), (RULES[0], RULES[0]))
