"""Tests comparing document scores with reference implementations of both language models."""

import math
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from coaudience.llm import queries
from coaudience.llm.lm_scoring import score_documents
from tests.helpers import assert_same_rows, rows
from tests.llm import plain
from tests.llm.made_up import (
    create_documents_df,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_document_rows,
)


def expected_word_scores(documents, held_out):
    scores = plain.compute_word_scores([text for _, text, *_ in documents], held_out)
    return [
        (row[0], is_held_out, *score)
        for row, is_held_out, score in zip(documents, held_out, scores)
    ]


@pytest.mark.parametrize("depth, head_bytes", [(2, 10**6), (4, 3000)])
def test_scores_match_reference_regardless_of_broadcast_size(spark, depth, head_bytes):
    documents = [row for row in make_edge_case_documents() if len(row[1] or "") < 2000]
    held_out = [row[0] in (2, 6, 7) for row in documents]
    scores_df = score_documents(
        create_documents_df(spark, documents),
        col("doc_id").isin(2, 6, 7),
        depth,
        head_bytes,
    )
    reference_model = plain.ReferenceContextTrees(
        [row[1] for row, is_held_out in zip(documents, held_out) if not is_held_out],
        depth,
    )
    expected = []
    for (_, text, *_), word_scores in zip(
        documents, expected_word_scores(documents, held_out)
    ):
        score = float(reference_model.log10p(text))
        num_bytes = len((text or "").encode())
        expected.append(
            (*word_scores, score, num_bytes, -score * math.log2(10) / (num_bytes + 1))
        )
    assert_same_rows(rows(scores_df), expected)


def test_held_out_text_has_fewer_bits_per_byte_than_reversed_text(spark):
    held_out_text = generate_text(300, "unseen")
    docs = create_documents_df(
        spark,
        make_edge_case_documents()
        + make_documents([held_out_text, held_out_text[::-1]]),
    )
    scores_df = score_documents(docs, col("doc_id").between(100, 101))
    bits_per_byte = dict(rows(scores_df["doc_id", "bits_per_byte"]))
    assert bits_per_byte[100] == pytest.approx(bits_per_byte[-5], rel=0.05)
    assert bits_per_byte[9] < 0.01 and bits_per_byte[100] < 2 and bits_per_byte[101] > 6


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    scores_df = score_documents(
        create_documents_df(spark, make_edge_case_documents()), lit(True)
    )
    for row in scores_df.collect():
        assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0)
        assert row.bits_per_byte == pytest.approx(8)


def test_scores_on_sample_corpus(spark, medium_dir):
    documents = read_document_rows(medium_dir)
    held_out = [zlib.crc32(str(row[0]).encode()) % 7 == 2 for row in documents]
    actual = rows(queries.language_model_scores(spark, medium_dir))
    assert_same_rows(
        [row[:6] for row in actual], expected_word_scores(documents, held_out)
    )
    assert np.median([row[-1] for row in actual if row[1]]) < 2.6
