"""The comment table that dumps are imported into.

    <path>/load=3f9c41d0/part-....parquet           comments from one import
                        /_files/part-....parquet    its source files and their status

Each import is written to a staging directory that readers ignore, then renamed on completion. The
table is therefore readable as plain Parquet, and a file counts as imported if and only if its
comments are visible. Requires atomic directory renames (as on HDFS) and a single writer.
"""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from coaudience.filesystem import HadoopDirectory
from coaudience.operators.ranking import get_top_n_per_group
from coaudience.sources.archives import Archives
from coaudience.sources.json_lines import with_comment_fields
from coaudience.sources.tables import COMMENT_FIELDS, COMMENT_SCHEMA, empty_table
from coaudience.workspace import materialize, short_lived_scratch

log = logging.getLogger(__name__)

LOGGED_REJECTS = 10

COLUMNS = ("file_name", "archive_month", *COMMENT_FIELDS)

# Deduplication key that identifies a dump file regardless of its location.
IDENTITY = ("file_name", "archive_month", "size")
FILE_SCHEMA = "file_name string, archive_month string, size bigint, status string"


class CommentTable:
    """The comment table stored at ``path``, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = HadoopDirectory(spark, path)

    def load(self, listing_df: DataFrame) -> None:
        """Import the listed files, skipping already imported ones without opening them.

        Rejected files are logged, recorded in `files`, and retried if they are listed again.
        """
        imported_df = self.files().filter("status = 'ok'")
        join_condition = [
            listing_df[column].eqNullSafe(imported_df[column]) for column in IDENTITY
        ]
        missing_df = listing_df.join(imported_df, join_condition, "left_anti")
        with short_lived_scratch(self._spark):
            new_files_df = materialize(
                get_top_n_per_group(missing_df, IDENTITY, ["uri"], 1, "place")
            )
            if new_files_df.isEmpty():
                return
            archives = Archives(new_files_df)
            load_id = uuid.uuid4().hex[:12]
            staging_path = self._folder / f"_unfinished-{load_id}"
            comments_df = with_comment_fields(archives.lines()).filter("is_object")
            comments_df.select(*COLUMNS).write.parquet(staging_path)
            archives.verdicts().write.parquet(f"{staging_path}/_files")
            self._folder.move(f"_unfinished-{load_id}", f"load={load_id}")
            if archives.rejected_count:
                examples = dict(
                    archives.rejected().orderBy("file_name").take(LOGGED_REJECTS)
                )
                log.warning(
                    "%d archives were rejected, such as %s",
                    archives.rejected_count,
                    examples,
                )

    def files(self) -> DataFrame:
        """Return one row per file import attempt, with its ``status``."""
        return self._read(FILE_SCHEMA, "load=*/_files/part-*")

    def read(self) -> DataFrame:
        """Return all comments, each with the ``file_name`` and ``archive_month`` of its dump."""
        return self._read(
            f"file_name string, archive_month string, {COMMENT_SCHEMA}", "load=*"
        )

    def _read(self, schema: str, pattern: str) -> DataFrame:
        if not self._folder.glob("load=*"):
            return empty_table(self._spark, schema)
        return self._spark.read.schema(schema).parquet(self._folder / pattern)
