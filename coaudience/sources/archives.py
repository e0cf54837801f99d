"""Downloaded archives: Zstandard, gzip or plain JSON-lines files on shared storage.

A *listing* is a DataFrame with each file's ``file_name``, ``uri``, ``size``, ``archive_month`` and
``listed_sha256`` (the published checksum, or null).
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, lit, pmod, url_encode
from pyspark.sql.pandas.types import from_arrow_schema

from coaudience.filesystem import HadoopDirectory
from coaudience.shipping import register_module_by_value
from coaudience.sources.archive_io import ArchiveReader, save
from coaudience.sources.json_lines import write_lines
from coaudience.workspace import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    get_parallelism,
    make_scratch_path,
)

register_module_by_value(__name__)

# Estimated cost of opening a file, expressed as the equivalent number of bytes decoded.
FILE_OPEN_COST_BYTES = 2**12
# A file is hash-partitioned if this many files of its size fit in the target partition size.
SMALL_FILES_PER_PARTITION = 16

BATCH_BYTES = 2**22

STAGED_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "archive_month": pa.string(),
        "uri": pa.string(),
        "size": pa.int64(),
        "run": pa.binary(),
        "status": pa.string(),
        "unpacked_bytes": pa.int64(),
        "line_count": pa.int64(),
        "unpacked_sha256": pa.string(),
    }
)

Batches = Iterator[pa.RecordBatch]


def save_payloads(files_df: DataFrame) -> DataFrame:
    """Write each ``payload`` to a scratch file, one directory per month, and return the listing."""
    spark = files_df.sparkSession
    root_uri = HadoopDirectory(spark, make_scratch_path(spark, "archives")).uri()

    def build_path_segment(prefix: str, column: str) -> Column:
        # Prefix and URL-encode the value to prevent path traversal.
        return concat(lit(f"/{prefix}-"), url_encode(column))

    uri = concat(
        lit(root_uri),
        build_path_segment("month", "archive_month"),
        build_path_segment("dump", "file_name"),
    )
    size = length("payload").cast("bigint").alias("size")
    payloads_df = files_df.select(
        "file_name", uri.alias("uri"), size, "listed_sha256", "archive_month", "payload"
    )
    return materialize(
        payloads_df.mapInArrow(_save_files, payloads_df.drop("payload").schema)
    )


def repartition_by_size(listing_df: DataFrame, num_tasks: int) -> DataFrame:
    """Balance files by size across roughly ``num_tasks`` partitions.

    A partition exceeds the target size by at most one file. Large files are assigned by cumulative
    size. That window runs in a single task, but there are at most `SMALL_FILES_PER_PARTITION`
    large files per partition.
    """
    cost = col("size") + FILE_OPEN_COST_BYTES
    target_bytes = (listing_df.agg(F.sum(cost)).first()[0] or 0) // num_tasks + 1
    is_large = cost * SMALL_FILES_PER_PARTITION > target_bytes
    midpoint = (
        F.sum(cost).over(Window.partitionBy(is_large).orderBy(cost.desc(), "uri"))
        - cost / 2
    )
    large_df = listing_df.where(is_large).withColumn(
        "task", (midpoint / target_bytes).cast("int")
    )
    small_df = listing_df.where(~is_large).withColumn(
        "task", num_tasks + pmod(F.hash("uri"), lit(num_tasks))
    )
    return large_df.union(small_df).repartitionById(2 * num_tasks, "task").drop("task")


class Archives:
    """Reads the files in a listing, fully validating each one before exposing its lines.

    Each file is read once. During validation its lines are staged in scratch storage, where
    downstream tasks can read them in parallel. Lines from rejected files are filtered out.
    """

    def __init__(self, listing_df: DataFrame):
        files_df = repartition_by_size(
            listing_df, get_parallelism(listing_df.sparkSession)
        )
        self._staged, metrics = materialize_with_metrics(
            files_df.mapInArrow(_read_files, from_arrow_schema(STAGED_SCHEMA)),
            rejected="count_if(status <> 'ok')",
        )
        self.rejected_count = metrics["rejected"]

    def verdicts(self) -> DataFrame:
        """Return each file with its ``status``: ``ok``, ``bad_checksum`` or ``undecodable``."""
        return self._staged.where("status IS NOT NULL").drop("run")

    def report(self) -> DataFrame:
        """Return each file's name and status, plus its size, line count and checksum if valid."""
        return self.verdicts().drop("archive_month", "uri", "size")

    def rejected(self) -> DataFrame:
        """Return the name and status of each file that failed validation."""
        return self._staged.where("status <> 'ok'").select("file_name", "status")

    def lines(self) -> DataFrame:
        """Return each ``line`` of the valid files, with its ``file_name`` and ``archive_month``."""
        line_expr = r"explode(split(string(run), '\n')) AS line"
        return self._line_runs().selectExpr("file_name", "archive_month", line_expr)

    def unpack(self, path: str) -> None:
        """Write the lines of the valid files, byte for byte, as text files in a new directory."""
        write_lines(self._line_runs().selectExpr("string(run) AS line"), path)

    def _line_runs(self) -> DataFrame:
        rejected_df = self._staged.where("status <> 'ok'").select("uri")
        chunks_df = self._staged.where("run IS NOT NULL")
        return chunks_df.join(
            broadcast_if_small(rejected_df, self.rejected_count), "uri", "left_anti"
        )


def _save_files(batches: Batches) -> Batches:
    for batch in batches:
        for uri, payload in zip(batch["uri"], batch["payload"]):
            save(uri.as_py(), payload.as_buffer())
        yield batch.drop_columns("payload")


def _read_files(batches: Batches) -> Batches:
    rows, buffered_bytes = [], 0
    for file in (file for batch in batches for file in batch.to_pylist()):
        reader = ArchiveReader(file["uri"], file["listed_sha256"])
        for chunk in reader.line_runs():
            rows.append(file | {"run": chunk})
            buffered_bytes += len(chunk)
            if buffered_bytes > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, STAGED_SCHEMA)
                rows, buffered_bytes = [], 0
        rows.append(file | reader.verdict)
    yield pa.RecordBatch.from_pylist(rows, STAGED_SCHEMA)
