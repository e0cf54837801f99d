"""Quality filtering with rule failures stored as a bitmask, using only built-in Spark functions.

Texts are scanned once to compute metrics and evaluate every rule. Filtering then applies a bitmask,
so evaluating a new policy or running a rule ablation needs only the narrow metrics table.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    count,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from coaudience.llm.corpus import WORD, bind_once, doc_id, text_or_empty, text_to_words

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 5

# Failure condition for each rule. Order determines the bit position, so append new rules at the end.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "many_symbols": "100 * n_symbols > 10 * word_chars",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "many_digits": "100 * n_digits > 40 * word_chars",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of quality rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self):
        if unknown := set(self.rules) - set(RULES):
            raise ValueError(f"no such rules: {sorted(unknown)}")

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def violations(self) -> Column:
        """Return the ``failures`` bitmask restricted to this policy's rules."""
        return col("failures").bitwiseAND(self.mask)


BASIC = QualityPolicy("v1", ("too_few_words", "repeated_passages"))
STANDARD = QualityPolicy(
    "v2", (*BASIC.rules, "odd_word_length", "many_symbols", "duplicate_lines")
)
STRICT = QualityPolicy(
    "v3", (*STANDARD.rules, "many_digits", "shouting", "trailing_off")
)
POLICIES = (BASIC, STANDARD, STRICT)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics and ``failures`` bitmask, without a shuffle.

    ``word_chars`` counts the code points in words. ``n_lines`` counts lines containing a word, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by repeated 5-grams. A null or empty text gets 0 for every metric and fails
    ``too_few_words``. A metric exactly at its threshold passes. Duplicate rows are preserved.

    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    text = col("text")
    tokenized_df = docs.select(doc_id(), text_or_empty()).select(
        "*",
        text_to_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    metric_exprs = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": bind_once(col("words"), _count_repeated_words),
        "n_lines": size("lines"),
        "n_digits": regexp_count(text, lit("[0-9]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_ellipsis_lines": size(F.filter("lines", _ends_with_ellipsis)),
    }
    metrics = tokenized_df.select(
        "doc_id",
        *(expr.cast("bigint").alias(name) for name, expr in metric_exprs.items()),
    )
    bits = (
        F.expr(f"if({condition}, {RULE_BITS[name]}L, 0L)")
        for name, condition in RULES.items()
    )
    return metrics.withColumn("failures", reduce(operator.add, bits))


def apply_policy(metrics: DataFrame, policy: QualityPolicy = STRICT) -> DataFrame:
    """Add the ``kept`` flag, ``policy`` version and ``failed_rules`` to the quality metrics."""
    failed_rules = (
        when(policy.violations().bitwiseAND(bit) != 0, name)
        for name, bit in RULE_BITS.items()
    )
    return metrics.withColumns(
        {
            "kept": policy.violations() == 0,
            "policy": lit(policy.version),
            "failed_rules": concat_ws(",", *failed_rules),
        }
    )


def rule_ablations(
    metrics: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Compute the impact of each ``rule`` in each ``policy`` from counts per failure bitmask.

    ``failing`` counts documents that fail the rule. ``regained`` and ``regained_words`` count those
    that fail no other rule in the policy, and so would be kept without it. ``always_with`` and
    ``ever_with`` are the bitwise AND and OR of the failing documents' bitmasks.
    """
    policy_rules = (
        struct(*map(lit, (policy.version, policy.mask, name, RULE_BITS[name])))
        for policy in policies
        for name in policy.rules
    )
    return (
        metrics.groupBy("failures")
        .agg(count("*").alias("documents"), F.sum("n_words").alias("words"))
        .select(
            "*", inline(array(*policy_rules)).alias("policy", "mask", "rule", "bit")
        )
        .groupBy("policy", "rule", "bit")
        .agg(
            F.expr("sum(if(failures & bit > 0, documents, 0)) AS failing"),
            F.expr("sum(if(failures & mask = bit, documents, 0)) AS regained"),
            F.expr("sum(if(failures & mask = bit, words, 0)) AS regained_words"),
            F.expr(
                "bit_and(failures) FILTER (WHERE failures & bit > 0) AS always_with"
            ),
            F.expr("bit_or(failures) FILTER (WHERE failures & bit > 0) AS ever_with"),
        )
    )


def _ends_with_ellipsis(line: Column) -> Column:
    return rtrim(line).endswith("...") | rtrim(line).endswith("…")


def _count_repeated_words(words: Column) -> Column:
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW_WORDS)
    windows = transform(
        starts,
        lambda start: concat_ws(
            " ", *(words[start + k] for k in range(REPEAT_WINDOW_WORDS))
        ),
    )

    def count_covered_words(all_windows: Column) -> Column:
        has_repeats = size(array_distinct(all_windows)) < size(all_windows)
        indexed = transform(
            all_windows,
            lambda window, start: struct(window.alias("text"), start.alias("start")),
        )
        return when(
            has_repeats, bind_once(sort_array(indexed), _count_duplicate_window_words)
        ).otherwise(0)

    return when(
        size(words) > REPEAT_WINDOW_WORDS, bind_once(windows, count_covered_words)
    ).otherwise(0)


def _count_duplicate_window_words(ordered: Column) -> Column:
    """Count the words covered by duplicate windows, which are adjacent in the sorted input."""

    def is_duplicate(window: Column, index: Column) -> Column:
        prev_window = get(ordered, index - 1)
        next_window = get(ordered, index + 1)
        return (window.text == prev_window.text) | (window.text == next_window.text)

    def accumulate_coverage(acc: Column, start: Column) -> Column:
        end = start + REPEAT_WINDOW_WORDS
        word_count = acc.words + end - greatest(start, acc.end)
        return struct(word_count.alias("words"), end.alias("end"))

    initial = struct(lit(0).alias("words"), lit(0).alias("end"))
    return aggregate(
        sort_array(F.filter(ordered, is_duplicate).start), initial, accumulate_coverage
    ).words
