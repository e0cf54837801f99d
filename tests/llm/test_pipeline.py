"""End-to-end and per-stage pipeline tests, plus empty-input tests for every query."""

import subprocess
import sys
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

import corpus_pipeline
from coaudience.llm import (
    language,
    lm_scoring,
    near_duplicates,
    packing,
    queries,
    repeats,
    token_files,
    vector_duplicates,
)
from tests.helpers import assert_same_rows, rows, table
from tests.llm import plain
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    create_documents_df,
    make_edge_case_documents,
    read_document_rows,
)


@pytest.fixture(scope="module")
def no_corpus(small_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no-corpus")
    for name in ("documents.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(f"{small_dir}/{name}").empty_table(), data_dir / name
        )
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, small_dir, tmp_path):
    documents = read_document_rows(small_dir) + make_edge_case_documents()
    docs_df = table(spark, documents, DOCUMENT_SCHEMA).selectExpr("*", "0L AS n_chars")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    language_filtered, deduplicated, masked, mixed = map(rows, stage_dfs[:-1])

    assert all(any(map(str.isalpha, text)) for _, text, *_ in language_filtered)
    assert len(language_filtered) >= 0.97 * len(read_document_rows(small_dir))
    groups = plain.expected_near_duplicates(language_filtered)
    assert_same_rows(
        deduplicated, {row for row, group in zip(language_filtered, groups) if group[3]}
    )

    pii_free = [row[:4] for row in deduplicated if not plain.find_entity_spans(row[1])]
    assert len(pii_free) < len(deduplicated) == len(masked) and set(pii_free) < {
        row[:4] for row in masked
    }
    assert all(
        not plain.find_entity_spans(row[1]) and row[4] == len(row[1]) for row in masked
    )

    assert set(mixed) <= set(masked) and max(Counter(mixed).values()) == 2
    assert_same_rows(
        rows(packed_df.filter("piece = 0")[["doc_id"]]), [row[:1] for row in mixed]
    )


@pytest.fixture(scope="module")
def odd_table(spark):
    """Return unfiltered edge-case documents with extra columns that have conflicting names."""
    return create_documents_df(spark, make_edge_case_documents()).selectExpr(
        "*", "bigint(NULL) AS n_chars"
    )


def run_stage(stage, docs_df):
    """Run a stage and return (doc_id, text, lang, source) rows, asserting that the extra columns are preserved."""
    result_df = stage(docs_df.sparkSession, docs_df, "")
    assert result_df.dtypes == docs_df.dtypes
    result_rows = rows(result_df)
    assert {value for row in result_rows for value in row[4:-1]} == {"extra"}
    return [row[:4] for row in result_rows]


def test_language_stage_drops_rows_without_letters(odd_table):
    actual = run_stage(corpus_pipeline.identify_language, odd_table)
    assert all(
        lang == "xx" and any(map(str.isalpha, text)) for _, text, lang, _ in actual
    )
    assert Counter(row[0] for row in actual) >= Counter({8: 3, None: 2, -5: 1})


def test_deduplication_stage_keeps_one_row_per_group(odd_table):
    actual = run_stage(corpus_pipeline.remove_near_duplicates, odd_table)
    groups = plain.expected_near_duplicates(make_edge_case_documents())
    assert_same_rows(
        actual,
        {row for row, group in zip(make_edge_case_documents(), groups) if group[3]},
    )


def test_masking_stage_preserves_rows_without_pii(odd_table):
    actual = run_stage(corpus_pipeline.mask_personal_data, odd_table)
    assert_same_rows(actual, make_edge_case_documents())


def test_mixing_stage_samples_rows_with_words_at_most_twice(odd_table):
    mixed = run_stage(corpus_pipeline.mix_sources, odd_table)
    rows_with_words = [row for row in make_edge_case_documents() if plain.words(row[1])]
    assert Counter(mixed) <= Counter(2 * rows_with_words) and None in {
        row[3] for row in mixed
    }


def test_packing_stage_includes_every_row(spark, odd_table):
    packed_df = corpus_pipeline.pack_sequences(spark, odd_table, "")
    first_pieces = rows(packed_df.filter("piece = 0")["doc_id", "length"])
    assert Counter(row[0] for row in first_pieces) == Counter(
        row[0] for row in make_edge_case_documents()
    )
    assert {(1, 1), (2, 1), (3, 1), (-5, 4096)} <= set(first_pieces)


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.near_duplicate_embeddings,
        queries.language_model_scores,
        queries.quality_verdicts,
        queries.repeated_passages,
    ],
)
def test_empty_input_returns_empty_result(spark, no_corpus, query):
    assert query(spark, no_corpus).collect() == []


def test_task_code_unpickles_without_package_installed():
    tasks = [
        language._cosine_similarities,
        lm_scoring._score_by_broadcast,
        near_duplicates._make_exact_matcher,
        near_duplicates.SimilarityConfig(),
        packing._make_epoch_task(10, packing.EvolutionConfig(), 0),
        packing._tokenize_and_split,
        repeats._find_bucket_repeats,
        token_files._find_document_ends,
        vector_duplicates._prefilter_tiles,
        vector_duplicates._verify_tiles,
    ]
    unpickle_script = "import pickle, sys; sys.modules['coaudience'] = None; pickle.load(sys.stdin.buffer)"
    command = [sys.executable, "-c", unpickle_script]
    subprocess.run(command, input=cloudpickle.dumps(tasks), check=True, timeout=120)
