"""Input tables, each stored in the data directory as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

# Documented comment fields and the Spark SQL types they are stored as.
COMMENT_FIELDS = {
    "id": "string",
    "author": "string",
    "author_flair_css_class": "string",
    "author_flair_text": "string",
    "body": "string",
    "can_gild": "boolean",
    "controversiality": "bigint",
    "created_utc": "bigint",
    "distinguished": "string",
    "edited": "boolean",
    "gilded": "bigint",
    "is_submitter": "boolean",
    "link_id": "string",
    "parent_id": "string",
    "permalink": "string",
    "retrieved_on": "bigint",
    "score": "bigint",
    "stickied": "boolean",
    "subreddit": "string",
    "subreddit_id": "string",
}
COMMENT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in COMMENT_FIELDS.items()
)

SCHEMAS = {
    "forum_comments": COMMENT_SCHEMA,
    "comment_recrawls": COMMENT_SCHEMA,
    "archive_lines": "line_id bigint, file_name string, archive_month string, line string",
    "archive_files": "file_name string, archive_month string, listed_sha256 string, payload binary",
    "author_labels": "author string, is_bot boolean",
    "community_labels": "subreddit string, topic string",
    "excluded_authors": "author string, reason string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, dropping any partition columns."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return df.selectExpr(*(column.split()[0] for column in SCHEMAS[name].split(",")))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema)
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(1).select(*null_columns).limit(0)
