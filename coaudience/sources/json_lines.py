"""Read raw JSON-lines comment dumps, tolerating schema drift and malformed lines."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json

from coaudience.functions.json_objects import (
    END_KEY,
    STANDARD_JSON,
    restore_number_literals,
    parse_lenient_boolean,
    parse_lenient_integer,
    replace_noncanonical_numbers,
    with_json_object,
)
from coaudience.sources.tables import COMMENT_FIELDS
from coaudience.workspace import session_defaults

# Mixed-type field: false if unedited, otherwise true or the edit timestamp.
EDITED = "edited"


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read plain or gzip text into a ``line`` column. Accepts files, directories or globs."""
    return spark.read.text(paths, lineSep="\n").selectExpr("value AS line")


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write the ``line`` column unchanged as text files in a new directory."""
    lines_df.select("line").write.text(path, lineSep="\n")


def _json_type(field: str) -> str:
    if field == EDITED:
        return "variant"
    return "boolean" if COMMENT_FIELDS[field] == "boolean" else "string"


def _cast_field(field: str) -> Column:
    field_path = f"_comment.{field}"
    if field == EDITED:
        return parse_lenient_boolean(field_path)
    if COMMENT_FIELDS[field] == "boolean":
        return col(field_path)
    text_expr = restore_number_literals(field_path)
    return (
        parse_lenient_integer(text_expr)
        if COMMENT_FIELDS[field] == "bigint"
        else expr(text_expr)
    )


def with_comment_fields(
    lines_df: DataFrame, fields: Iterable[str] = COMMENT_FIELDS
) -> DataFrame:
    """Parse each ``line``, adding ``is_object`` and the typed comment ``fields`` as columns.

    A missing key or a value of the wrong type yields null without affecting the other fields.
    """
    fields = list(fields)
    fields_ddl = ", ".join(f"{field}: {_json_type(field)}" for field in fields)
    object_type = f"struct<{fields_ddl}, {END_KEY}: string>"
    return with_json_object(lines_df, col("line"), object_type, "_comment").select(
        *lines_df.columns,
        expr("_comment IS NOT NULL AS is_object"),
        *(_cast_field(field).alias(field) for field in fields),
    )


def parse_comments(
    lines_df: DataFrame, fields: Iterable[str] = COMMENT_FIELDS
) -> DataFrame:
    """Parse the comment ``fields``, skipping any ``line`` that is not a single JSON object."""
    fields = list(fields)
    return (
        with_comment_fields(lines_df.select("line"), fields)
        .filter("is_object")
        .select(*fields)
    )


def read_comments(
    spark: SparkSession,
    paths: str | Sequence[str],
    fields: Iterable[str] = COMMENT_FIELDS,
) -> DataFrame:
    """Read JSON-lines dumps with the declared comment schema. Fewer ``fields`` parse faster."""
    return parse_comments(read_lines(spark, paths), fields)


def read_with_inferred_schema(
    spark: SparkSession, paths: str | Sequence[str]
) -> DataFrame:
    """Read the dumps' JSON objects with an inferred schema, including undocumented fields.

    Intended for exploring unfamiliar dumps: inference takes an extra pass, and mixed-type fields
    are read as strings.
    """
    with session_defaults(spark, {"spark.sql.caseSensitive": "true"}):
        schema = spark.read.json(
            paths, lineSep="\n", mode="DROPMALFORMED", **STANDARD_JSON
        ).schema
    valid_df = with_comment_fields(read_lines(spark, paths), ["id"]).filter("is_object")
    return valid_df.select(from_json("line", schema).alias("comment")).select(
        "comment.*"
    )


def quarantine(lines_df: DataFrame, path: str) -> DataFrame:
    """Partition lines into ``verdict=accepted`` and ``verdict=quarantined`` in a new directory.

    A line is accepted if it has both an author and a community. Both partitions keep all input
    columns and are written in one pass. Returns the quarantined lines with their ``reason``.
    """
    reason_expr = r"""CASE WHEN line RLIKE r'\A[ \t]*\z' THEN 'blank'
                      WHEN NOT is_object THEN 'malformed'
                      WHEN subreddit IS NULL THEN 'no_community'
                      WHEN author IS NULL THEN 'no_author' END"""
    classified_df = (
        with_comment_fields(lines_df, ["author", "subreddit"])
        .selectExpr(*lines_df.columns, f"{reason_expr} AS reason")
        .selectExpr("*", "if(reason IS NULL, 'accepted', 'quarantined') AS verdict")
    )
    classified_df.write.partitionBy("verdict").parquet(path)
    stored_df = lines_df.sparkSession.read.schema(classified_df.schema).parquet(path)
    return stored_df.filter("verdict = 'quarantined'").drop("verdict")


def compute_schema_drift(lines_df: DataFrame) -> DataFrame:
    """Count JSON object lines by ``archive_month``, top-level key and JSON type."""
    json_type_expr = """CASE chr(initial) WHEN 'n' THEN 'null' WHEN ' ' THEN 'string'
                        WHEN '{' THEN 'object' WHEN '[' THEN 'array'
                        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END"""
    monthly_total_expr = (
        "sum(if(field_name IS NULL, line_count, 0)) OVER (PARTITION BY archive_month)"
    )
    return (
        _extract_top_level_keys(lines_df)
        .groupBy("archive_month", "field_name", "initial")
        .count()
        .groupBy("archive_month", "field_name", expr(json_type_expr).alias("json_type"))
        .agg(F.sum("count").alias("line_count"))
        .selectExpr("*", f"{monthly_total_expr} AS month_objects")
        .filter("field_name IS NOT NULL")
    )


def _extract_top_level_keys(lines_df: DataFrame) -> DataFrame:
    """Return one row per top-level key of each object, plus a null-key row for counting objects.

    ``initial`` is the code of the value's first character. Duplicate keys use their last value.

    When parsed as strings, ``"1"`` and ``1`` are indistinguishable, so the line is parsed again
    with a space after every quote. This preserves validity and key order, and only string values
    then start with a space, so the first character of a value identifies its type.
    """
    padded_values_expr = (
        """map_values(from_json(replace(tamed, '"', '" '), 'map<string, string>'))"""
    )
    is_overridden = (
        "repeats AND array_contains(slice(names, place + 2, size(names)), field_name)"
    )
    return (
        with_json_object(lines_df, col("line"), "map<string, string>", "entries")
        .filter("entries IS NOT NULL")
        .withColumn("tamed", replace_noncanonical_numbers(col("line"), "-1"))
        .selectExpr(
            "archive_month",
            "map_keys(entries) AS names",
            f"{padded_values_expr} AS texts",
        )
        .selectExpr("*", "size(array_distinct(names)) < size(names) AS repeats")
        .selectExpr("*", "posexplode(array_append(names, NULL)) AS (place, field_name)")
        .filter(f"field_name IS NULL OR NOT ({is_overridden})")
        .selectExpr(
            "archive_month",
            "field_name",
            "ascii(nvl(get(texts, place), 'n')) AS initial",
        )
    )
