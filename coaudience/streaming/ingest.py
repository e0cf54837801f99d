"""Append-only streaming jobs. Spark's file sink guarantees exactly-once output."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from coaudience.operators.selection import OVERLAP_COLUMNS
from coaudience.sources.json_lines import with_comment_fields
from coaudience.streaming.job import StreamingJob


class LineIngestJob(StreamingJob):
    """Parses dump lines into a narrow comment table and quarantines malformed lines.

    The input has ``line_id``, ``archive_month`` and ``line``. The table and the quarantine are the
    ``verdict=parsed`` and ``verdict=quarantined`` partitions of one sink, subpartitioned by month,
    so each line is parsed once and each micro-batch commits to both atomically.
    """

    SCHEMA = (
        "line_id bigint, author string, subreddit string, subreddit_id string, line string, "
        "verdict string, archive_month string"
    )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        classified_df = with_comment_fields(stream_df, OVERLAP_COLUMNS).selectExpr(
            "line_id",
            *OVERLAP_COLUMNS,
            "if(is_object, NULL, line) AS line",
            "if(is_object, 'parsed', 'quarantined') AS verdict",
            "archive_month",
        )
        sink = classified_df.writeStream.format("parquet").option(
            "path", self.output_path
        )
        return sink.partitionBy("verdict", "archive_month")

    def _stored(self, verdict: str, *columns: str) -> DataFrame:
        stored_df = self.spark.read.schema(self.SCHEMA).parquet(self.output_path)
        filtered_df = stored_df.filter(stored_df.verdict == verdict)
        # Partition paths do not distinguish an empty-string month from a null one.
        return filtered_df.select("line_id", "archive_month", *columns).fillna(
            "", "archive_month"
        )

    def result(self) -> DataFrame:
        return self._stored("parsed", *OVERLAP_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the lines that are not a single JSON object, with their raw text."""
        return self._stored("quarantined", "line")


class CommentDeduplicationJob(StreamingJob):
    """Deduplicates comments, regardless of how late a duplicate arrives."""

    SCHEMA = "id string, subreddit string, created_utc bigint"
    IDENTITY = ("id", "subreddit", "created_utc")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        deduplicated_df = (
            stream_df.filter("id IS NOT NULL").select(*self.IDENTITY).dropDuplicates()
        )
        return deduplicated_df.writeStream.format("parquet").option(
            "path", self.output_path
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(self.output_path)
