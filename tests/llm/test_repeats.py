"""Tests for substring deduplication against brute-force counting and for suffix buckets against a naive sort."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coaudience.llm import queries
from coaudience.llm.repeats import remove_repeated_substrings
from coaudience.llm.suffix_buckets import bucket_pointers
from tests.helpers import assert_same_rows, rows
from tests.llm import plain
from tests.llm.made_up import (
    create_documents_df,
    edited,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_document_rows,
)


def expected_rows(documents, min_bytes):
    results = plain.remove_duplicate_spans(
        [text for _, text, *_ in documents], min_bytes
    )
    return [(row[0], *result) for row, result in zip(documents, results)]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"ab" * 9, b"\0" * 11])),
    st.integers(1, 50),
)
def test_bucket_pointers_order_suffixes_lexicographically(fragments, depth):
    data = b"".join(fragments)
    prefixes = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    pointers = bucket_pointers(np.frombuffer(data, np.uint8), depth)[: len(prefixes)]
    ranks = {prefix: rank for rank, prefix in enumerate(sorted(set(prefixes)))}
    assert np.unique(pointers, return_inverse=True)[1].tolist() == list(
        map(ranks.get, prefixes)
    )


def test_repeat_removal_matches_reference_on_edge_cases_and_skewed_buckets(spark):
    exact = generate_text(200, "exact", "abcdefg")[:400]
    short = generate_text(200, "short", "abcdefg")[:399]
    texts = [
        f"{generate_text(40, n)} {generate_text(90, 'passage')} {generate_text(40, -n)}"
        for n in range(1, 60)
    ]
    texts += [edited(generate_text(400, "copied"), 3, seed) for seed in range(10)]
    texts += [f"é{exact}é", f"ñ{exact}è", f"<{short}>", f"[{short}]", short, short]
    texts += [
        generate_text(100, "twice") * 2,
        "ab" * 200,
        "cd" * 201,
        exact[:200],
        exact[200:],
    ]
    documents = make_edge_case_documents() + make_documents(texts)
    result_df = remove_repeated_substrings(
        create_documents_df(spark, documents), bucket_bytes=3000
    )
    assert_same_rows(rows(result_df), expected_rows(documents, 400))


@pytest.mark.parametrize("min_bytes", [1, 13])
def test_repeat_removal_matches_reference_on_two_letter_alphabet(spark, min_bytes):
    rng = random.Random(min_bytes)
    documents = make_documents(
        ["c", *("".join(rng.choices("ab", k=size)) for size in range(90))]
    )
    result_df = remove_repeated_substrings(
        create_documents_df(spark, documents), min_bytes
    )
    assert_same_rows(rows(result_df), expected_rows(documents, min_bytes))


def test_repeat_removal_matches_reference_on_sample_corpus(spark, small_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in expected_rows(
            read_document_rows(small_dir), 400
        )
    ]
    assert_same_rows(rows(queries.repeated_passages(spark, small_dir)), expected)
