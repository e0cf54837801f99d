"""Corpus table readers, plus column expressions and scratch space shared by the operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    lpad,
    regexp_extract_all,
    transform,
    unhex,
    xxhash64,
)

from coaudience.workspace import session_defaults, short_lived_scratch

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

# Clean up shuffle files eagerly, or copies of the corpus stay on disk until JVM garbage collection.
PROMPT_SHUFFLE_CLEANUP = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Spark's default limit is 64 MB, and each task holds several off-heap copies of a batch.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``embeddings`` table: vec_id, embedding and label."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    The setting is not restored, because Spark only reads it when a lazy result is evaluated.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


@contextmanager
def working_space(rows: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open scratch space for an operator on ``rows`` and yield a function to persist its result."""
    spark = rows.sparkSession
    limit_arrow_batch_size(spark)
    with session_defaults(spark, PROMPT_SHUFFLE_CLEANUP), short_lived_scratch(
        spark
    ) as persist_result:
        yield persist_result


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit("")).alias("text")


def text_to_words(text: Column) -> Column:
    """Split ``text`` into an array of words."""
    return regexp_extract_all(text, lit(WORD), 0)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` by CRC32. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def fingerprint(*columns: Column | str) -> Column:
    """Hash ``columns`` into a 128-bit join key. A 64-bit key would collide in a large corpus."""
    hex_hashes = (
        lpad(F.hex(xxhash64(lit(seed), *columns)), 16, "0") for seed in (1, 2)
    )
    return unhex(concat(*hex_hashes))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return transform(array(value), func)[0]


def skew_safe_join(
    rows: DataFrame, aggregated: DataFrame, on: str | list[str], how="inner"
) -> DataFrame:
    """Join ``rows`` to their aggregate so that skewed keys can be split across tasks.

    Adaptive query execution (AQE) only splits a skewed join if both sides read directly from a
    shuffle, which an aggregate on the join key does not. Rebalancing it adds that shuffle.
    """
    return rows.join(aggregated.hint("rebalance"), on, how)
