"""Tests for PII detection against reference regexes and for sanitisation against hand-computed results.

All names, addresses and numbers in this file are synthetic.
"""

import hashlib
import random

from coaudience.llm import queries
from coaudience.llm.personal_data import personal_data_spans, sanitise_documents
from tests.helpers import assert_same_rows, rows
from tests.llm import plain
from tests.llm.made_up import (
    create_documents_df,
    make_documents,
    make_edge_case_documents,
    read_document_rows,
)

CARD = "4111 1111 1111 1111"
EDGE_CASE_TEXTS = [
    "😀é a@example.com😀b@example.org",
    "a@example.com_b@example.com@example.com a@b",
    "192.0.2.1.7 256.1.1.1 0000000000000192.0.2.255 99999999999999999999.1.1.1 1.2.3.4.5.6.7.8",
    f"{CARD}, {CARD} 5, 4111-1111-1111-1112, {CARD.replace(' ', '  ')}, 000{CARD}",
    f"+1 (202) 555-0100 or +1234567 or +1 2 3 4 5 6 7 8) or +{CARD}",
    "+192.0.2.100@example.com",
    "1" * 50_000,
    "x@y" + ".z" * 20_000,
    "n@example.com and " * 3000,
]


def entity_spans(spans):
    return [tuple(span.values()) for span in spans if span["kind"] != "term"]


def test_entity_spans_match_reference_on_edge_cases(spark):
    rng = random.Random(4)
    fragments = [
        "1",
        "25",
        "300",
        ".",
        ".",
        " ",
        "-",
        "+",
        "@",
        "a",
        "😀",
        "(",
        "1.2.3",
        CARD,
        "b.c",
    ]
    random_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    documents = make_edge_case_documents() + make_documents(
        EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[:2] + random_texts
    )
    documents += [(None, EDGE_CASE_TEXTS[0], None, None)] * 2
    actual = rows(personal_data_spans(create_documents_df(spark, documents)))
    assert_same_rows(
        [
            (doc_id, entity_spans(spans), None if spans else text)
            for doc_id, text, spans in actual
        ],
        [
            (doc_id, spans := plain.find_entity_spans(text), None if spans else text)
            for doc_id, text, *_ in documents
        ],
    )


def test_identifying_terms_are_generalised_or_redacted(spark):
    padding = " to" * 40
    expected_by_input = {
        # "Marwick" only co-occurs with this address, but the prefix "mar" is common in the corpus.
        "write to Marwick at mw@example.com 😀": "write to mar… at [email] 😀",
        # No other word shares a prefix with "Quozzle", so it is redacted throughout this document.
        f"Quozzle: +1 202 555 0100{padding} quozzle": f"[term]: [phone]{padding} [term]",
        # Rare words are preserved when no entity is nearby.
        f"192.0.2.1{padding} zyxt": f"[ip]{padding} zyxt",
        "write to Vrumph": "write to Vrumph",
        # Overlapping entities are masked once.
        "at +192.0.2.100@example.com.": "at [email].",
        None: None,
    }
    background = ["write to the market at noon"] * 200
    docs_df = create_documents_df(
        spark, make_documents([*expected_by_input, *background])
    )
    sanitised_df = sanitise_documents(docs_df)
    assert sanitised_df.columns == docs_df.columns
    assert [row[1] for row in sorted(rows(sanitised_df))] == [
        *expected_by_input.values(),
        *background,
    ]


def test_spans_match_reference_on_sample_corpus(spark, medium_dir):
    actual = {row[0]: row[1:] for row in rows(queries.personal_data(spark, medium_dir))}
    documents = read_document_rows(medium_dir)
    assert len(actual) == len(documents)
    for doc_id, text, *_ in documents:
        spans = plain.find_entity_spans(text)
        kinds = [span[0] for span in spans]
        entity_spans_str = ",".join("%s:%d:%d" % span for span in spans)
        *counts, digest, all_spans_str = actual[doc_id]
        assert counts == list(map(kinds.count, ["email", "ip", "card", "phone"]))
        assert digest == hashlib.sha256(entity_spans_str.encode()).hexdigest()
        assert (
            all_spans_str == entity_spans_str
            or spans
            and all_spans_str.startswith(f"{entity_spans_str},term:")
        )
