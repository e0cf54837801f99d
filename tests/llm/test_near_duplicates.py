"""Tests for HyperMinHash sketches and near-duplicate detection against an all-pairs reference."""

import numpy as np
import pytest

from coaudience.llm import near_duplicates, queries
from coaudience.llm.hyperminhash import (
    DENSIFIED_FLAG,
    Sketches,
    expected_collisions,
    registers,
)
from coaudience.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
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


def build_sketch_registers(hash_sets):
    set_indices = np.repeat(np.arange(len(hash_sets)), list(map(len, hash_sets)))
    return registers(
        set_indices, np.concatenate(list(map(np.sort, hash_sets))), len(hash_sets)
    )


def random_hashes(shape):
    return np.random.default_rng(3).integers(2**64, size=shape, dtype=np.uint64)


def test_register_encodes_leading_zeros_and_mantissa():
    bucket_3_hash = int("00000011" + "001" + "1010101010" + "1" * 43, 2)
    (sketch,) = build_sketch_registers([np.array([bucket_3_hash], np.uint64)])
    assert sketch[3] == (2 + 1) << 10 | 0b1010101010
    assert set(np.delete(sketch, 3)) == {sketch[3] | DENSIFIED_FLAG}


@pytest.mark.parametrize("union", [8, 200, 20_000])
def test_jaccard_estimates_are_unbiased(union):
    estimates = []
    for hashes in random_hashes((50, union)):
        hash_sets = [hashes[union // 8 :], hashes[: -union // 8]]
        sketches = Sketches(
            build_sketch_registers(hash_sets), np.array(list(map(len, hash_sets)))
        )
        estimates.append(sketches.jaccard(0, np.array([1]))[0])
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.012)


def test_expected_collisions_match_observed_for_disjoint_sets():
    register_matrix = build_sketch_registers(list(random_hashes((300, 3000))))
    mean_collisions = (
        (register_matrix[:150, None] == register_matrix[150:]).sum(axis=2).mean()
    )
    assert mean_collisions == pytest.approx(
        expected_collisions(3000, np.array([3000]))[0], rel=0.15
    )


def test_groups_match_reference_on_edge_cases_chains_and_large_clusters(spark):
    chain = [generate_text(200, "chain")]
    for step in range(8):
        chain.append(edited(chain[-1], 4, step))
    cluster = [edited(generate_text(150, "crowd"), 1 + i % 7, i) for i in range(150)]
    shared_passage_texts = [
        f"{generate_text(100, 'passage')} {generate_text(5 + n, n)}" for n in range(80)
    ]
    threshold_texts = [
        "a b c d e f g h",
        "a b c d e f g",
        "p q r s t u v",
        "p q r s t u",
    ]
    documents = make_edge_case_documents() + make_documents(
        chain + cluster + shared_passage_texts + threshold_texts
    )
    groups_df = near_duplicate_groups(
        create_documents_df(spark, documents), block_load=8
    )
    assert_same_rows(rows(groups_df), plain.expected_near_duplicates(documents))


def test_boilerplate_and_large_duplicate_clusters_skip_cross_block_comparison(
    spark, monkeypatch
):
    member_counts = []
    original_connect = near_duplicates.connect_across_blocks

    def connect_spy(members_df, *args):
        member_counts.append(members_df.count())
        return original_connect(members_df, *args)

    monkeypatch.setattr(near_duplicates, "connect_across_blocks", connect_spy)
    mostly_boilerplate = [
        f"{generate_text(140, 'boilerplate')} {generate_text(60, n)}"
        for n in range(3000)
    ]
    copies = [f"{generate_text(200, 'copied')} {n}" for n in range(3000)]
    docs_df = create_documents_df(spark, make_documents(mostly_boilerplate + copies))
    assert near_duplicate_groups(docs_df, block_load=64).filter("kept").count() == 3001
    assert member_counts == [0]


def test_groups_match_reference_on_sample_corpus(spark, medium_dir):
    groups_df = queries.near_duplicate_documents(spark, medium_dir)
    assert groups_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert_same_rows(
        rows(groups_df), plain.expected_near_duplicates(read_document_rows(medium_dir))
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    documents = make_edge_case_documents()
    docs_df = create_documents_df(spark, documents)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = {
        row
        for row, group in zip(documents, plain.expected_near_duplicates(documents))
        if group[3]
    }
    assert_same_rows([row[:4] for row in rows(deduplicated_df)], expected)
