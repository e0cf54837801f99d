"""Tests for source mixing: exact targets, sampled word counts and inclusion probabilities."""

from collections import Counter

import numpy as np
import pytest

from coaudience.llm import queries
from coaudience.llm.mixing import (
    mix_sources,
    resample_documents,
    named_weights,
    round_robin_weights,
)
from tests.helpers import assert_same_rows, rows
from tests.llm import plain
from tests.llm.made_up import (
    create_documents_df,
    make_documents,
    make_edge_case_documents,
    read_document_rows,
)

WEIGHTS = round_robin_weights((5, 2, 1))


def assert_meets_targets(mix, documents):
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    doc_sizes = [
        (doc_id, len(plain.words(text)), source)
        for doc_id, text, _, source in documents
    ]
    for _, size, source in doc_sizes:
        source_sizes[source] += size
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    targets = plain.compute_mix_targets(source_sizes)
    assert_same_rows(
        [
            (row.doc_id, row.size, row.source, row.source_size, row.target)
            for row in mix
        ],
        [(*doc, source_sizes[doc[2]], targets[doc[2]]) for doc in doc_sizes],
    )
    for row in mix:
        assert row.copies in (0, 1, 2) and row.taken == row.size * row.copies
        sampled_sizes[row.source] += row.taken
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2


def test_mix_meets_targets_on_sample_corpus(spark, medium_dir):
    mix = queries.source_mix(spark, medium_dir).collect()
    assert_meets_targets(mix, read_document_rows(medium_dir))


def test_edge_case_mix_is_independent_of_row_order(spark):
    documents = make_edge_case_documents()
    mix = mix_sources(create_documents_df(spark, documents), WEIGHTS).collect()
    assert_meets_targets(mix, documents)
    reordered_df = create_documents_df(spark, documents[::-1]).repartition(2)
    resampled_df = resample_documents(reordered_df, WEIGHTS)
    assert resampled_df.columns == reordered_df.columns
    assert_same_rows(
        [
            (doc_id, len(plain.words(text)), source)
            for doc_id, text, _, source, *_ in rows(resampled_df)
        ],
        [(row.doc_id, row.size, row.source) for row in mix for _ in range(row.copies)],
    )


def test_source_of_identical_rows_is_upsampled_to_exact_target(spark):
    docs = create_documents_df(spark, [(1, "the same row", "xx", "a")] * 3000)
    assert rows(
        resample_documents(docs, WEIGHTS, volume=1.4).groupBy("text").count()
    ) == [("the same row", 4200)]


def test_sample_has_fixed_size_and_unequal_inclusion_probabilities(spark):
    documents = make_documents(["a b c d e f g h i j", "a a a a a a a a a a"] * 2000)
    documents.append((1, "not wanted at all", "xx", "unweighted"))
    docs = create_documents_df(spark, documents)
    volume = 1.4 * 40_000 / 40_004
    mix = mix_sources(docs, named_weights({"a": 1}), volume).collect()
    assert Counter(row.copies for row in mix) == {2: 1600, 1: 2400, 0: 1}
    for parity, probability in ((0, 0.58), (1, 0.22)):
        group_rows = [
            row for row in mix if row.source == "a" and row.doc_id % 2 == parity
        ]
        assert [row.inclusion for row in group_rows] == pytest.approx(
            [probability] * 2000
        )
        assert np.mean([row.copies - 1 for row in group_rows]) == pytest.approx(
            probability, abs=0.025
        )
