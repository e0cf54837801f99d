"""Strict parsing of JSON lines, and casts that tolerate type drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    expr,
    from_json,
    lit,
    regexp_replace,
    when,
    xxhash64,
)

STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

END_KEY = "__end_of_line__"

# Spark parses numbers other than short integers as doubles, and rejects a line with a very long
# one. These *noncanonical numbers* are parsed as strings prefixed with this tag instead.
NUMBER_TAG = "__number_as_written__"
NONCANONICAL_NUMBER_HINT = r"[:,\[]\s*+(?:-0|-?[0-9]{1,18}+[0-9.eE])"
CANONICAL_TOKEN_PATTERN = (
    r'[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?[0-9]{1,18}+(?![0-9.eE])'
)
NUMBER_VALUE_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?=\s*+[,}\]])"
)


def replace_noncanonical_numbers(text: Column, replacement: str) -> Column:
    """Replace noncanonical JSON numbers; ``$2`` refers to the number. Most lines have none."""
    replaced = regexp_replace(
        text,
        rf"\G((?:{CANONICAL_TOKEN_PATTERN})*+)({NUMBER_VALUE_PATTERN})",
        f"$1{replacement}",
    )
    return when(text.rlike(NONCANONICAL_NUMBER_HINT), replaced).otherwise(text)


def with_json_object(
    df: DataFrame, text: Column, schema: str, output_col: str
) -> DataFrame:
    """Parse ``text`` into ``output_col``, which is null unless the text is exactly one JSON object.

    ``schema`` is a map of strings, or a struct that has the string field `END_KEY`. Read its
    strings through `restore_number_literals`.

    ``from_json`` alone ignores anything after the first value, so it would accept two concatenated
    lines. Here the text is parsed inside an array, followed by a sentinel containing the text's
    hash; the sentinel is the second element only if the text is a single complete object.
    """
    sentinel = xxhash64(text).cast("string")
    tagged = replace_noncanonical_numbers(text, f'"{NUMBER_TAG}$2"')
    wrapped = concat(lit("["), tagged, lit(f',{{"{END_KEY}":"'), sentinel, lit('"}]'))
    parsed = df.select(
        "*",
        sentinel.alias("_marker"),
        from_json(wrapped, f"array<{schema}>", STANDARD_JSON).alias("_values"),
    )
    is_complete = f"size(_values) = 2 AND get(_values, 1)['{END_KEY}'] = _marker"
    # A generator blocks predicate pushdown, so later filters cannot trigger a second parse.
    object_expr = (
        f"explode(array(if({is_complete}, get(_values, 0), NULL))) AS {output_col}"
    )
    return parsed.selectExpr("*", object_expr).drop("_marker", "_values")


def restore_number_literals(text: str) -> str:
    """Return SQL that restores tagged numbers in a parsed string to their original literals."""
    untagged = (
        rf"""regexp_replace({text}, r'\A{NUMBER_TAG}|"{NUMBER_TAG}([^"]*)"', '$1')"""
    )
    return f"if(contains({text}, '{NUMBER_TAG}'), {untagged}, {text})"


def parse_lenient_integer(text: str) -> Column:
    """Parse a quoted or unquoted JSON integer that fits in 64 bits; anything else is null."""
    return expr(rf"if({text} RLIKE r'\A-?[0-9]+\z', try_cast({text} AS BIGINT), NULL)")


def parse_lenient_boolean(variant: str) -> Column:
    """Parse a JSON boolean, treating any number as true; anything else is null."""
    return expr(
        f"""CASE WHEN schema_of_variant({variant}) = 'BOOLEAN' THEN CAST({variant} AS BOOLEAN)
                 WHEN schema_of_variant({variant}) = 'BIGINT' THEN true
                 WHEN startswith(CAST({variant} AS STRING), '{NUMBER_TAG}') THEN true END"""
    )
