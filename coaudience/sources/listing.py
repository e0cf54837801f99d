"""Dump file discovery. Directories are listed breadth-first, in parallel on the executors."""

import re
from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import partial, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    nullif,
    regexp_extract,
    regexp_substr,
    substring_index,
)
from pyspark.sql.pandas.types import from_arrow_schema

from coaudience.filesystem import HadoopDirectory
from coaudience.shipping import register_module_by_value
from coaudience.sources.archive_io import locate
from coaudience.workspace import materialize_with_metrics, get_parallelism

register_module_by_value(__name__)

DUMP_SUFFIXES = (".zst", ".gz", ".json")

# For directories, ``size`` is null and ``pattern`` holds the glob segments left to match.
ENTRY_SCHEMA = pa.schema(
    {"uri": pa.string(), "size": pa.int64(), "pattern": pa.list_(pa.string())}
)


def list_dumps(
    spark: SparkSession,
    path: str,
    checksums_path: str | None = None,
    suffixes: tuple[str, ...] = DUMP_SUFFIXES,
) -> DataFrame:
    """List the dumps at ``path``: a single file, a directory (searched recursively) or a glob.

    Returns ``file_name``, ``uri``, ``size``, ``listed_sha256`` and ``archive_month``. The month
    (``yyyy-MM``) comes from the parent directory name, falling back to the file name.
    ``checksums_path`` is a file in ``sha256sum`` format, joined on file name. Globs support
    ``* ? [...]``.
    """
    file_name = substring_index("uri", "/", -1)
    month = coalesce(
        nullif(regexp_extract("uri", r"/(\d{4}-\d\d)/[^/]*$", 1), lit("")),
        regexp_substr(file_name, lit(r"\d{4}-\d\d")),
    )
    files_df = _walk(spark, path, suffixes).select(
        file_name.alias("file_name"), "uri", "size"
    )
    if checksums_path is None:
        files_df = files_df.selectExpr("*", "string(NULL) AS listed_sha256")
    else:
        checksums_by_file = spark.read.text(checksums_path).groupBy(
            expr("substring_index(substring(value, 67), '/', -1) AS file_name")
        )
        checksums_df = checksums_by_file.agg(
            expr("min(lower(left(value, 64))) AS listed_sha256")
        )
        files_df = files_df.join(checksums_df, "file_name", "left")
    return files_df.withColumn("archive_month", month)


def _walk(spark: SparkSession, path: str, suffixes: tuple[str, ...]) -> DataFrame:
    segments = HadoopDirectory(spark, path).uri().split("/")
    glob_start = next(
        (i for i, segment in enumerate(segments) if re.search(r"[*?\[]", segment)),
        len(segments),
    )
    root = {"uri": "/".join(segments[:glob_start]), "pattern": segments[glob_start:]}
    pending_df = spark.createDataFrame(pa.Table.from_pylist([root], ENTRY_SCHEMA))
    file_dfs, metrics = [], {"folders": 1}
    while metrics["folders"]:
        partitioned_df = pending_df.repartition(
            min(metrics["folders"], get_parallelism(spark))
        )
        entries_df, metrics = materialize_with_metrics(
            partitioned_df.mapInArrow(
                partial(_expand_entries, suffixes), from_arrow_schema(ENTRY_SCHEMA)
            ),
            folders="count_if(size IS NULL)",
            files="count(size)",
        )
        pending_df = entries_df.where("size IS NULL")
        if metrics["files"]:
            file_dfs.append(entries_df.where("size IS NOT NULL"))
    if not file_dfs:
        raise FileNotFoundError(f"no {' or '.join(suffixes)} files in {path}")
    return reduce(DataFrame.union, file_dfs)


def _expand_entries(
    suffixes: tuple[str, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for entry in batch.to_pylist():
            contents = _list_directory(entry["uri"], entry["pattern"], suffixes)
            yield pa.RecordBatch.from_pylist(list(contents), ENTRY_SCHEMA)


def _list_directory(
    uri: str, pattern: list[str], suffixes: tuple[str, ...]
) -> Iterator[dict]:
    filesystem, path = locate(uri)
    file_info = filesystem.get_file_info(path)
    if file_info.is_file and not pattern:
        yield {"uri": uri, "size": file_info.size}
    if file_info.type != fs.FileType.Directory:
        return
    name_pattern, *remaining_segments = pattern or ["*"]
    for child in filesystem.get_file_info(fs.FileSelector(path)):
        if fnmatchcase(child.base_name, name_pattern):
            if child.type == fs.FileType.Directory:
                yield {"uri": f"{uri}/{child.base_name}", "pattern": remaining_segments}
            elif (
                child.is_file
                and not remaining_segments
                and child.base_name.endswith(suffixes)
            ):
                yield {"uri": f"{uri}/{child.base_name}", "size": child.size}
