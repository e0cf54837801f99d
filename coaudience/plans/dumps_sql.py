"""DuckDB reference queries for the jobs in `coaudience.plans.dumps`."""

from coaudience.plans.inputs_sql import stages
from coaudience.sources.tables import COMMENT_FIELDS

# `doc` is null unless the line is a single JSON object.
DOCUMENTS = """(
    SELECT *, CASE WHEN json_type(TRY_CAST(line AS JSON)) = 'OBJECT'
                   THEN TRY_CAST(line AS JSON) END AS doc
    FROM archive_lines)"""


def _typed_field_sql(field: str) -> str:
    value_sql = f"json_extract_string(doc, '$.{field}')"
    type_sql = f"json_type(doc, '$.{field}')"
    if COMMENT_FIELDS[field] == "bigint":
        return f"if(regexp_full_match({value_sql}, '-?[0-9]+'), TRY_CAST({value_sql} AS BIGINT), NULL)"
    if COMMENT_FIELDS[field] == "boolean":
        return f"""CASE WHEN {type_sql} = 'BOOLEAN' THEN {value_sql} = 'true'
                        WHEN '{field}' = 'edited' AND {type_sql} IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                        THEN true END"""
    return value_sql


def parsed(*fields: str) -> str:
    """Build a subquery of JSON object lines with their original columns and typed ``fields``."""
    columns = ", ".join(f"{_typed_field_sql(field)} AS {field}" for field in fields)
    return f"(SELECT *, {columns} FROM {DOCUMENTS} WHERE doc IS NOT NULL)"


OVERLAP_FROM_JSON_FILES = (
    f"{stages(parsed('author', 'subreddit'))} SELECT * FROM overlap"
)

READ_COMMENT_JSON = f"SELECT {', '.join(COMMENT_FIELDS)} FROM {parsed(*COMMENT_FIELDS)}"

ARCHIVE_SCHEMA_DRIFT = f"""
    WITH objects AS (
        SELECT *, count(*) OVER (PARTITION BY archive_month) AS month_objects
        FROM {DOCUMENTS} WHERE doc IS NOT NULL),
    entries AS (
        SELECT archive_month, month_objects, entry.key AS field_name,
               arg_max(entry.type, entry.id) AS kind
        FROM objects, json_each(doc) entry
        GROUP BY line_id, archive_month, month_objects, entry.key)
    SELECT archive_month, field_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type,
           count(*) AS line_count, month_objects
    FROM entries GROUP BY ALL"""

QUARANTINE_BAD_LINES = rf"""
    SELECT line_id, file_name,
           CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
                WHEN doc IS NULL THEN 'malformed'
                WHEN json_extract_string(doc, '$.subreddit') IS NULL THEN 'no_community'
                WHEN json_extract_string(doc, '$.author') IS NULL THEN 'no_author' END AS reason
    FROM {DOCUMENTS} WHERE reason IS NOT NULL"""
