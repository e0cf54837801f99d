"""Tests for quality metrics against a reference, and for policies and ablations against hand-computed results."""

import random

import pytest

from coaudience.llm import quality, queries
from tests.helpers import assert_same_rows, get_physical_plan, rows
from tests.llm import plain
from tests.llm.made_up import (
    create_documents_df,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_document_rows,
)

# Synthetic texts with deliberate defects, mapped to the rules that each one fails.
EXPECTED_REJECTION_REASONS = {
    generate_text(50, 1): "",
    generate_text(10, 2): "",
    generate_text(9, 3): "too_few_words",
    f"a b c d e {generate_text(40, 4)} a b c d e": "",
    f"a b c d e {generate_text(39, 4)} a b c d e": "repeated_passages",
    " ".join("abcdefghijklm"): "odd_word_length",
    generate_text(50, 5).replace(" ", "### "): "many_symbols",
    generate_text(50, 6) + "\nmenu" * 4: "duplicate_lines",
    " ".join(map(str, range(1000, 1050))): "many_digits",
    generate_text(50, 7).upper(): "shouting",
    generate_text(50, 8).upper().replace(" ", "$$ "): "many_symbols,shouting",
    f"{generate_text(20, 9)}...\n{generate_text(20, 10)}… ": "trailing_off",
}


@pytest.fixture(scope="module")
def ledger(spark):
    return quality.compute_quality_metrics(
        create_documents_df(spark, make_documents(EXPECTED_REJECTION_REASONS))
    )


def test_metrics_match_reference_on_edge_cases(spark):
    rng = random.Random(2)
    fragments = ["a ", "b ", "a\n", "\n", " \n", "B\t", "<é> "]
    random_texts = ["".join(rng.choices(fragments, k=size)) for size in range(150)]
    documents = make_edge_case_documents() + make_documents(random_texts)
    actual = [
        row[:6]
        for row in rows(
            quality.compute_quality_metrics(create_documents_df(spark, documents))
        )
    ]
    assert_same_rows(
        actual, [(row[0], *plain.quality_measurements(row[1])) for row in documents]
    )


def test_each_rule_sets_its_own_bit(ledger):
    verdicts_df = quality.apply_policy(ledger).orderBy("doc_id")
    expected = [
        (failed_rules, not failed_rules)
        for failed_rules in EXPECTED_REJECTION_REASONS.values()
    ]
    assert rows(verdicts_df["failed_rules", "kept"]) == expected


def test_policies_differ_only_in_rule_bitmask(ledger):
    kept_counts = [
        quality.apply_policy(ledger, policy).filter("kept").count()
        for policy in quality.POLICIES
    ]
    assert kept_counts == [10, 6, 3]
    with pytest.raises(ValueError, match="no such rules"):
        quality.QualityPolicy("v9", ("too_dull",))


def test_ablations_report_data_recovered_by_disabling_each_rule(ledger):
    ablations = rows(quality.rule_ablations(ledger))
    actual = {(policy, rule): stats for policy, rule, _, *stats in ablations}
    symbols_bit = quality.RULE_BITS["many_symbols"]
    uppercase_bit = quality.RULE_BITS["shouting"]
    assert len(actual) == 2 + 5 + 8
    assert actual["v2", "many_symbols"] == [
        2,
        2,
        100,
        symbols_bit,
        symbols_bit | uppercase_bit,
    ]
    assert actual["v3", "many_symbols"] == [
        2,
        1,
        50,
        symbols_bit,
        symbols_bit | uppercase_bit,
    ]


def test_metrics_plan_has_no_python_udf_or_shuffle(spark, small_dir):
    plan = get_physical_plan(
        quality.compute_quality_metrics(queries.read_documents(spark, small_dir))
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_verdicts_match_reference_on_sample_corpus(spark, medium_dir):
    actual = rows(queries.quality_verdicts(spark, medium_dir))
    documents = read_document_rows(medium_dir)
    expected_metrics = [
        (row[0], *plain.quality_measurements(row[1])) for row in documents
    ]
    expected = [
        (*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in expected_metrics
    ]
    assert_same_rows([row[:7] for row in actual], expected)
    assert not any(
        base_failed and kept for base_failed, kept in (row[6:8] for row in actual)
    )
    assert sum(row[7] for row in actual) > 0.8 * len(actual)
