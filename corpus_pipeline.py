"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. All but the last
return documents, so a stage's output can be inspected or passed to a later stage manually.

Every stage accepts empty input, nulls in any column and texts of any length. Extra columns pass
through all stages but the last, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from coaudience.llm.corpus import read_documents
from coaudience.llm.language import LanguageProfiles, filter_known_languages
from coaudience.llm.mixing import resample_documents, round_robin_weights
from coaudience.llm.near_duplicates import drop_near_duplicates
from coaudience.llm.personal_data import sanitise_documents
from coaudience.llm.queries import SOURCE_WEIGHTS, packing_plan
from coaudience.workspace import make_scratch_path, short_lived_scratch, write_parquet


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that do not match any of the corpus's labelled languages.

    Null, empty and letterless texts are dropped. A null ``lang`` is imputed, breaking ties by name.
    """
    return filter_known_languages(docs, LanguageProfiles.learn(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates.

    Duplicate rows are kept once. Null texts and texts without words never count as near-duplicates.
    """
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data (PII) and the terms that reveal it, then recompute ``n_chars``.

    All rows are preserved, including duplicates, and a null text stays null.
    """
    return sanitise_documents(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source meets its target share of words.

    Null is a separate source. Null and zero-word texts are dropped; duplicates count separately.
    """
    return resample_documents(docs, round_robin_weights(SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, including duplicates, into sequences of 4,096 tokens.

    A null or empty text contributes only its end-of-text token.
    """
    return packing_plan(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents`` in ``sf_dir``, materializing each stage as Parquet.

    If ``output_path`` is set, each stage's output is kept in a new subdirectory named after it.
    """
    docs = read_documents(spark, sf_dir)
    with short_lived_scratch(spark) as materialize_outer:
        stages_dir = output_path or make_scratch_path(spark, "stages")
        for name, stage in STAGES:
            docs = write_parquet(stage(spark, docs, sf_dir), f"{stages_dir}/{name}")
        return docs if output_path else materialize_outer(docs)
