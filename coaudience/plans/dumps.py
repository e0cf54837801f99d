"""Jobs that ingest, validate and process raw dumps.

`import_dumps`, `json_files_to_overlap` and `archive_folder_to_overlap` read files directly. The
other jobs read the dumps from the ``archive_lines`` and ``archive_files`` tables, and stage them
in a scratch directory when they need file input.
"""

import logging
from collections.abc import Sequence
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coaudience.operators.activity import ACTIVITY_THRESHOLD
from coaudience.operators.overlap import community_overlap
from coaudience.sources import json_lines
from coaudience.sources.archives import Archives, save_payloads
from coaudience.sources.comment_table import CommentTable
from coaudience.sources.listing import list_dumps
from coaudience.sources.tables import read_table
from coaudience.workspace import make_scratch_path, write_parquet

log = logging.getLogger(__name__)


def import_dumps(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checksums_path: str | None = None,
) -> DataFrame:
    """Load downloaded dumps into the comment table, skipping files that are already imported.

    ``input_path`` is a file, a directory (read recursively) or a glob. To make the table available
    to other jobs, set ``output_path`` to ``forum_comments.parquet`` in their data directory. Files
    that are corrupt or do not match their checksum in ``checksums_path`` are reported and skipped.
    """
    return _import_dumps(list_dumps(spark, input_path, checksums_path), output_path)


def json_files_to_overlap(
    spark: SparkSession,
    input_path: str | Sequence[str],
    output_path: str,
    threshold: int = ACTIVITY_THRESHOLD,
    fraction: float = 1.0,
) -> DataFrame:
    """Compute community overlap from JSON Lines dumps and write it as Parquet.

    ``input_path`` is a file, a directory or a glob. Lines that are not a single JSON object are
    skipped.
    """
    lines = json_lines.read_lines(spark, input_path)
    return _save_overlap(lines, output_path, threshold, fraction)


def archive_folder_to_overlap(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checksums_path: str | None = None,
    threshold: int = ACTIVITY_THRESHOLD,
    fraction: float = 1.0,
) -> DataFrame:
    """Write overlap from downloaded archives to ``pairs`` and list invalid files in ``rejected``.

    ``input_path`` is a file, a directory (read recursively) or a glob. An entire file is rejected
    if it fails to decompress completely or does not match its checksum in ``checksums_path``, a
    manifest in ``sha256sum`` format.
    """
    archives = Archives(list_dumps(spark, input_path, checksums_path))
    return _save_archive_overlap(archives, output_path, threshold, fraction)


def import_dumps_to_table(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Incrementally load the stored archives into a comment table: the first month, then the rest.

    Each comment keeps the ``file_name`` and ``archive_month`` of its source dump. Files that are
    already in the table are skipped, so the job is idempotent.
    """
    output_path = output_path or make_scratch_path(spark, "comments")
    catalog = save_payloads(read_table(spark, data_dir, "archive_files"))
    if earliest_archive := catalog.orderBy("archive_month").first():
        first_month_dir = dirname(earliest_archive.uri)
        for input_dir in (first_month_dir, dirname(first_month_dir)):
            listing = list_dumps(spark, input_dir, suffixes=("",))
            _import_dumps(catalog.join(listing, "uri", "left_semi"), output_path)
    return CommentTable(spark, output_path).read()


def overlap_from_json_files(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Stage the stored dump lines as JSON Lines files, then compute and write their overlap."""
    output_path = output_path or make_scratch_path(spark, "overlap")
    return json_files_to_overlap(spark, _write_dump_lines(spark, data_dir), output_path)


def overlap_from_archives(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write overlap from the stored archives without extracting them, and list rejected files."""
    output_path = output_path or make_scratch_path(spark, "overlap")
    return _save_archive_overlap(_write_archive_files(spark, data_dir), output_path)


def read_comment_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dump lines into the documented comment schema, with the same types every month.

    Quoted integers are accepted, a timestamp in ``edited`` becomes true, and other invalid values
    become null. Lines that are not a single JSON object are skipped.
    """
    return json_lines.read_comments(spark, _write_dump_lines(spark, data_dir))


def infer_comment_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dump lines with an inferred schema, which includes undocumented keys."""
    return json_lines.read_with_inferred_schema(
        spark, _write_dump_lines(spark, data_dir)
    )


def read_archive_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid compressed archives directly into the documented comment schema."""
    return json_lines.parse_comments(_write_archive_files(spark, data_dir).lines())


def archive_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top-level keys and their JSON types in each month's dumps.

    No schema is assumed, so use this to detect schema drift in a new month. ``line_count`` is the
    number of lines with that key and type, out of the month's ``month_objects`` JSON objects.
    """
    return json_lines.compute_schema_drift(read_table(spark, data_dir, "archive_lines"))


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Quarantine dump lines that do not provide both an author and a community.

    The rejection reason is ``blank``, ``malformed``, ``no_community`` or ``no_author``. Both
    accepted and rejected lines are written with their raw text.
    """
    lines = read_table(spark, data_dir, "archive_lines")
    rejected = json_lines.quarantine(
        lines, output_path or make_scratch_path(spark, "checked-lines")
    )
    return rejected.select("line_id", "file_name", "reason")


def unpack_archives(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Validate the archives, extract the valid ones to ``lines`` and write a per-file ``report``.

    A file's status is ``ok``, ``bad_checksum`` or ``undecodable``. An invalid file does not fail
    the job, and none of its lines are written.
    """
    output_path = output_path or make_scratch_path(spark, "unpacked")
    archives = _write_archive_files(spark, data_dir)
    archives.unpack(f"{output_path}/lines")
    return write_parquet(archives.report(), f"{output_path}/report")


def _write_dump_lines(spark: SparkSession, data_dir: str) -> str:
    staging_dir = make_scratch_path(spark, "dumps")
    json_lines.write_lines(read_table(spark, data_dir, "archive_lines"), staging_dir)
    return staging_dir


def _write_archive_files(spark: SparkSession, data_dir: str) -> Archives:
    return Archives(save_payloads(read_table(spark, data_dir, "archive_files")))


def _import_dumps(listing: DataFrame, path: str) -> DataFrame:
    table = CommentTable(listing.sparkSession, path)
    table.load(listing)
    return table.read()


def _save_overlap(
    lines: DataFrame, path: str, threshold: int, fraction: float
) -> DataFrame:
    fields = ["author", "subreddit"] if fraction == 1 else ["author", "subreddit", "id"]
    comments = json_lines.parse_comments(lines, fields)
    return write_parquet(community_overlap(comments, threshold, fraction), path)


def _save_archive_overlap(
    archives: Archives,
    path: str,
    threshold: int = ACTIVITY_THRESHOLD,
    fraction: float = 1.0,
) -> DataFrame:
    archives.rejected().write.parquet(f"{path}/rejected")
    if rejected_count := archives.rejected_count:
        log.warning(
            "%d archives were rejected; they are listed in %s/rejected",
            rejected_count,
            path,
        )
    return _save_overlap(archives.lines(), f"{path}/pairs", threshold, fraction)
