"""Queries that run each operator with production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from coaudience.llm import quality
from coaudience.llm.corpus import in_fold, read_documents, read_embeddings
from coaudience.llm.language import LanguageProfiles, identify_languages
from coaudience.llm.lm_scoring import score_documents
from coaudience.llm.mixing import mix_sources, round_robin_weights
from coaudience.llm.near_duplicates import near_duplicate_groups
from coaudience.llm.packing import tokenize_into_pieces, pack_pieces
from coaudience.llm.personal_data import DETECTORS, personal_data_spans
from coaudience.llm.repeats import remove_repeated_substrings
from coaudience.llm.token_files import document_token_counts, list_token_files
from coaudience.llm.tokens import vocabulary_path
from coaudience.llm.vector_duplicates import near_duplicate_vectors
from coaudience.workspace import materialize

SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a 75% similarity threshold on five-word shingles."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match and group near-duplicate vectors within each label at a cosine threshold of 0.93."""
    return near_duplicate_vectors(read_embeddings(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contribution to a mix 1.5x the corpus size, capped at two copies."""
    return mix_sources(
        read_documents(spark, data_dir), round_robin_weights(SOURCE_WEIGHTS)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in packed sequences of 4,096 tokens."""
    return packing_plan(read_documents(spark, data_dir))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token IDs with a checksum."""
    pieces = tokenize_into_pieces(docs, vocabulary_path(VOCABULARY), END_OF_DOCUMENT)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on six of the corpus's seven folds."""
    return score_documents(read_documents(spark, data_dir), held_out=in_fold(2, 7))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result under the latest policy.

    If a document fails exactly one rule, ``regained`` counts the documents only that rule rejects.
    """
    policy = quality.POLICIES[-1]
    metrics = materialize(
        quality.compute_quality_metrics(read_documents(spark, data_dir))
    )
    ablations = broadcast(
        quality.rule_ablations(metrics, [policy]).select("bit", "regained")
    )
    results = (
        quality.apply_policy(metrics, policy)
        .withColumn("base_failed", quality.BASIC.violations() != 0)
        .join(ablations, policy.violations() == col("bit"), "left")
        .drop("bit")
    )
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    leading_cols = ["doc_id", *base_cols, "kept"]
    return results.select(
        *leading_cols, *(name for name in results.columns if name not in leading_cols)
    )


def token_file_counts(
    spark: SparkSession, input_path: str, separator: int, id_type: str = "<u2"
) -> DataFrame:
    """Return each document's offset and length in flat token files (a file, directory or glob)."""
    return document_token_counts(
        list_token_files(spark, input_path), separator, id_type
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing repeated substrings of at least 400 bytes."""
    return remove_repeated_substrings(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (bytes, span) -> bytes + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind and all spans masked during sanitisation."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return concat_ws(",", formatted)

    return personal_data_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in DETECTORS
        ),
        sha2(format_spans(filter_spans(*DETECTORS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on three quarters of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = identify_languages(
        docs, LanguageProfiles.learn(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
