"""Utilities for shared scratch storage and parallelism.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. Unlike cached blocks,
they survive executor loss, and their actual sizes let Spark decide what is safe to broadcast.
"""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from coaudience.filesystem import HadoopDirectory

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Spark estimates table size from bytes on disk. Dictionary encoding would compress millions of
# name pairs so well that Spark would broadcast them or process them in a single task.
PLAIN_ENCODING = {"parquet.enable.dictionary": "false"}

# About 32 MB of numeric values, or a few times that for names.
MAX_BROADCAST_VALUES = 4_000_000

_application_folders: dict[tuple[str, str], str] = {}
_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "scratch folder", default=None
)
_settings_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[int, str]] = Counter()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="coaudience-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    shared_dir = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = HadoopDirectory(
            spark, shared_dir
        ).new_until_exit()
    return _application_folders[cache_key]


def _get_scratch_folder(spark: SparkSession) -> str:
    return _scoped_scratch_folder.get() or _get_application_folder(spark)


def _make_unique_path(parent_dir: str, label: str) -> str:
    return f"{parent_dir}/{label}-{uuid.uuid4().hex[:12]}"


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the application's scratch directory, which is deleted on exit."""
    return _make_unique_path(_get_scratch_folder(spark), label)


@contextmanager
def short_lived_scratch(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the block's scratch data on exit, so that it does not accumulate in loops or streams.

    Yields a function that materializes a DataFrame in the enclosing scope, to outlive the block.
    """
    outer_scratch_dir = _get_scratch_folder(spark)

    def materialize_outer(df: DataFrame) -> DataFrame:
        return write_parquet(
            df, _make_unique_path(outer_scratch_dir, "table"), **PLAIN_ENCODING
        )

    with HadoopDirectory(spark, _get_application_folder(spark)).new_for_block() as path:
        token = _scoped_scratch_folder.set(path)
        try:
            yield materialize_outer
        finally:
            _scoped_scratch_folder.reset(token)


def write_parquet(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and return a DataFrame that reads from it."""
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and write it to scratch storage, truncating its lineage."""
    return write_parquet(
        df, make_scratch_path(df.sparkSession, "table"), **PLAIN_ENCODING
    )


def materialize_with_metrics(
    df: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and evaluate the SQL ``aggregates`` over the stored result."""
    materialized_df = materialize(df)
    (metrics_row,) = materialized_df.selectExpr(*aggregates.values()).collect()
    return materialized_df, dict(zip(aggregates, metrics_row))


def fits_broadcast(num_values: int) -> bool:
    """Return whether a table holding ``num_values`` values is small enough to broadcast."""
    return num_values <= MAX_BROADCAST_VALUES


def broadcast_if_small(df: DataFrame, num_values: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if the caller-supplied ``num_values`` is within the limit."""
    return broadcast(df) if fits_broadcast(num_values) else df


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for a stage whose output is much larger than its input.

    Adaptive query execution sizes a stage by its input bytes, so it would coalesce such a stage
    into too few tasks. Use the initial shuffle partition count, with at least one task per core.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not set on the session.

    Blocks may overlap across threads; a key is unset when the last block using it exits.
    """
    session_id = id(spark)
    with _settings_lock:
        applied_keys = [
            key
            for key in defaults
            if _setting_ref_counts[session_id, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            spark.conf.set(key, defaults[key])
            _setting_ref_counts[session_id, key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in applied_keys:
                _setting_ref_counts[session_id, key] -= 1
                if not _setting_ref_counts[session_id, key]:
                    spark.conf.unset(key)
