"""Tests for language identification: held-out accuracy and correctness of the profiles."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from coaudience.llm import queries
from coaudience.llm.hypervectors import (
    LETTER_BITS,
    bundle_profiles,
    count_trigrams,
    build_letter_table,
)
from coaudience.llm.language import (
    LanguageProfiles,
    identify_languages,
    filter_known_languages,
)
from tests.helpers import rows
from tests.llm import plain
from tests.llm.made_up import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    read_document_rows,
)

GREEK_SYLLABLES = ("κα", "λο", "μη", "σου", "πε", "ρι")
RUSSIAN_SYLLABLES = ("да", "не", "то", "ми", "ры", "шу")


def count_ngrams(*texts):
    return count_trigrams(pa.array(texts), np.arange(len(texts)), build_letter_table())


@pytest.fixture(scope="module")
def profiles(spark):
    labelled_rows = [
        (1, generate_text(2000, 1), "xx", "a"),
        (2, generate_text(2000, 2, GREEK_SYLLABLES), "el", "a"),
    ]
    unusable_rows = [
        (3, "123", "digits", "a"),
        (4, None, "none", "a"),
        (5, "abc", None, "a"),
    ]
    return LanguageProfiles.learn(
        create_documents_df(spark, labelled_rows + unusable_rows)
    )


def test_trigrams_ignore_case_and_do_not_cross_documents():
    trigrams, counts = count_ngrams("", "É", "12", "Ab, 3ab!")
    decoded = [
        "".join(
            chr((trigram >> LETTER_BITS * index) % 2**LETTER_BITS or 32)
            for index in range(3)
        )
        for trigram in trigrams.tolist()
    ]
    actual = [+Counter(dict(zip(decoded, row))) for row in counts]
    assert actual == [{}, {" é ": 1}, {}, {" ab": 2, "ab ": 2, "b a": 1}]


def test_profiles_preserve_cosine_similarity_of_trigram_weights():
    trigrams, counts = count_ngrams(
        generate_text(50, 1),
        generate_text(500, 2),
        generate_text(500, 2)[::-1],
        generate_text(50, 1, GREEK_SYLLABLES),
    )

    def compute_cosine_matrix(vectors):
        normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return normalized @ normalized.T

    expected = compute_cosine_matrix(np.rint(np.sqrt(counts)))
    assert compute_cosine_matrix(
        bundle_profiles(trigrams, counts, 8192)
    ) == pytest.approx(expected, abs=0.05)


def test_predictions_for_edge_cases(spark, profiles):
    assert profiles.languages == ("el", "xx")
    documents = make_edge_case_documents() + [
        (20, generate_text(5, 9, GREEK_SYLLABLES).upper(), "xx", "a")
    ]
    actual = rows(identify_languages(create_documents_df(spark, documents), profiles))
    assert len(actual) == len(documents) and all(
        0 <= score <= 1 for *_, score in actual
    )
    undetermined = {(doc_id, score) for doc_id, lang, score in actual if lang == "und"}
    assert undetermined == {(doc_id, 0) for doc_id in (1, 2, 3, None, 2**62)}
    prose_predictions = {row[:2] for row in actual if row[0] in (-5, 8, 20)}
    assert prose_predictions == {(-5, "xx"), (8, "xx"), (20, "el")}


def test_ties_break_alphabetically_and_empty_profiles_return_undetermined(spark):
    docs = create_documents_df(
        spark, [(1, "same text", "b", "a"), (2, "same text", "a", "a")]
    )
    tied_profiles = LanguageProfiles.learn(docs)
    assert {row[1:] for row in rows(identify_languages(docs, tied_profiles))} == {
        ("a", 1.0)
    }
    empty_profiles = LanguageProfiles.learn(docs.limit(0))
    assert {row[1:] for row in rows(identify_languages(docs, empty_profiles))} == {
        ("und", 0.0)
    }


def test_unknown_languages_are_dropped_and_missing_labels_filled(spark, profiles):
    texts = [
        generate_text(40, 7),
        generate_text(40, 7, GREEK_SYLLABLES),
        generate_text(40, 7, RUSSIAN_SYLLABLES),
        "12 34",
        None,
    ]
    docs = create_documents_df(
        spark, [(doc_id, text, None, "a") for doc_id, text in enumerate(texts)]
    )
    filtered_df = filter_known_languages(docs, profiles)
    assert filtered_df.columns == docs.columns
    assert sorted(rows(filtered_df["doc_id", "lang"])) == [(0, "xx"), (1, "el")]


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    labels = {
        row[0]: row[2]
        for row in read_document_rows(medium_dir)
        if len(plain.words(row[1])) > 4
    }
    actual = rows(queries.document_languages(spark, medium_dir))
    is_correct = [
        lang == labels[doc_id]
        for doc_id, is_held_out, lang, _ in actual
        if is_held_out and doc_id in labels
    ]
    assert len(is_correct) > 200 and np.mean(is_correct) >= 0.98
