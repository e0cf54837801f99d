"""Tests for tokenization against the reference tokenizer and for lossless sequence packing."""

import math
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coaudience.llm import queries
from coaudience.llm.corpus import (
    ARROW_BATCH_BYTES,
    ARROW_BATCH_SETTING,
    limit_arrow_batch_size,
)
from coaudience.llm.genetic import Island
from coaudience.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from coaudience.llm.tokens import (
    LETTERS,
    TRAILING_PUNCTUATION,
    CachingEncoder,
    TextEncoder,
    read_vocabulary,
    vocabulary_path,
)
from tests.helpers import assert_same_rows, rows, table
from tests.llm.made_up import (
    create_documents_df,
    make_edge_case_documents,
    read_document_rows,
)

FRAGMENTS = st.one_of(
    st.sampled_from(
        [" ", "\n", "\x1c", "\xa0", "'s", "<|endoftext|>", "J̌", "ΑΣ", "!", '."']
    ),
    st.text(LETTERS, max_size=6),
    st.text(max_size=3),
)


@cache
def encoders(name):
    path = vocabulary_path(name)
    return TextEncoder(read_vocabulary(path)), Tokenizer.from_file(path)


def expected_token_ids(text, name=queries.VOCABULARY):
    return encoders(name)[1].encode(text or "", add_special_tokens=False).ids + [1]


def expected_chunks(documents, capacity):
    for doc_id, text, *_ in documents:
        ids = np.array(expected_token_ids(text), "<u4")
        for start in range(0, len(ids), capacity):
            yield doc_id, start // capacity, start, ids[start : start + capacity]


def make_triplet_lengths(num_bins):
    """Return shuffled lengths forming ``num_bins`` triplets that each sum to 1000, a hard case for greedy packing."""
    rng = np.random.default_rng(5)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return rng.permutation(np.concatenate([first, second, 1000 - first - second]))


def count_sequences(packed_df, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        rows(packed_df["sequence_id", "offset", "length"])
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [queries.VOCABULARY, "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=200, database=None)
@given(
    texts=st.lists(
        st.lists(FRAGMENTS, max_size=12).map("".join), min_size=1, max_size=5
    )
)
def test_token_ids_match_reference_tokenizer(name, texts):
    ((_, ids, offsets),) = encoders(name)[0].encode(
        [pa.record_batch({"text": texts})], 1
    )
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert actual == [expected_token_ids(text, name) for text in texts]


def test_all_letters_and_trailing_punctuation_match_reference_tokenizer():
    texts = [
        f"{letter} a{letter}b{punctuation}"
        for letter in LETTERS
        for punctuation in TRAILING_PUNCTUATION
    ]
    encoder, _ = encoders(queries.VOCABULARY)
    ((_, ids, _),) = encoder.encode([pa.record_batch({"text": texts})], 1)
    assert ids.tolist() == [
        token_id for text in texts for token_id in expected_token_ids(text)
    ]


@pytest.mark.parametrize("max_bytes", [0, 100, 10**6])
@settings(deadline=None, database=None)
@given(calls=st.lists(st.lists(st.text("abé", max_size=3), unique=True), max_size=8))
def test_caching_encoder_is_correct_regardless_of_eviction(max_bytes, calls):
    cache_misses = []

    def encode_code_points(strings):
        cache_misses.extend(strings.to_pylist())
        return pa.array(
            [list(map(ord, text.as_py())) for text in strings], pa.list_(pa.uint32())
        )

    encode = CachingEncoder(encode_code_points, max_bytes)
    for strings in calls:
        actual = encode(pa.array(strings, pa.string())).to_pylist()
        assert actual == [list(map(ord, text)) for text in strings]
    assert max_bytes < 10**6 or len(cache_misses) == len(set(cache_misses))


def test_arrow_batch_size_is_limited_unless_already_configured(spark):
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(ARROW_BATCH_SETTING, 1000)
    for session in (default_session, configured_session):
        limit_arrow_batch_size(session)
    assert configured_session.conf.get(ARROW_BATCH_SETTING) == "1000"
    texts_df = default_session.range(0, 2000, 1, 1).selectExpr(
        "repeat('x', 10000) AS text"
    )
    batch_sizes_df = texts_df.mapInArrow(
        lambda batches: (
            pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches
        ),
        "bytes bigint",
    )
    assert max(rows(batch_sizes_df))[0] < 1.01 * ARROW_BATCH_BYTES


@settings(deadline=None, database=None)
@given(lengths=st.lists(st.integers(1, 20), min_size=1, max_size=40))
def test_crossover_assigns_all_items_within_bin_capacity(lengths):
    island = Island(np.array(lengths), 20, np.random.default_rng(0))
    best_fit = island.founders(1)[0]
    singleton_bins = np.arange(len(lengths))
    for parent, donor in (
        (singleton_bins, best_fit),
        (best_fit, singleton_bins),
        (best_fit, best_fit),
    ):
        bin_loads = island.fills(island.child(parent, donor))
        assert (
            bin_loads.sum() == sum(lengths)
            and 0 < bin_loads.min()
            and bin_loads.max() <= 20
        )


def test_genetic_packing_outperforms_best_fit_decreasing(spark):
    lengths = make_triplet_lengths(60)
    island = Island(lengths, 1000, np.random.default_rng(0))
    greedy_bin_count, _ = island.cost(island.founders(1)[0])
    pieces_df = table(
        spark, [(int(length), "old") for length in lengths], "length int, offset string"
    )
    packed_df = pack_pieces(pieces_df, 1000, EvolutionConfig(children_per_epoch=300))
    assert count_sequences(packed_df, 1000) <= 62 < greedy_bin_count - 3


def test_packing_round_trips_token_ids_on_edge_cases(spark):
    documents = make_edge_case_documents()
    vocab_path = vocabulary_path(queries.VOCABULARY)
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, documents), vocab_path, 1, 300
    )
    packed_df = pack_pieces(pieces_df, 300, EvolutionConfig(pool_pieces=100, epochs=2))
    unpacked = [
        (doc_id, piece.tolist())
        for _, ids, doc_ids, offsets in rows(assemble_sequences(packed_df))
        for doc_id, piece in zip(
            doc_ids, np.split(np.frombuffer(ids, "<u4"), offsets[1:])
        )
    ]
    expected = [
        (doc_id, ids.tolist()) for doc_id, *_, ids in expected_chunks(documents, 300)
    ]
    assert_same_rows(unpacked, expected)
    assert count_sequences(packed_df, 300) < len(expected)


def test_sample_corpus_packs_within_one_sequence_of_lower_bound(spark, medium_dir):
    packed_df = queries.packed_sequences(spark, medium_dir)
    pieces = list(expected_chunks(read_document_rows(medium_dir), 4096))
    expected = [(*metadata, len(ids), zlib.crc32(ids)) for *metadata, ids in pieces]
    assert_same_rows([row[:5] for row in rows(packed_df)], expected)
    assert (
        count_sequences(packed_df, 4096)
        <= math.ceil(sum(row[3] for row in expected) / 4096) + 1
    )


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(table(spark, [(5,), (None,), (0,), (11,)], "length int"), 10)
