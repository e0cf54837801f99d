"""Test helpers for running SQL against a data directory and comparing results."""

import math
from collections import defaultdict

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coaudience.plans.inputs_sql import FILTERED_STAGES
from coaudience.sources.tables import SCHEMAS


def query_arrow_table(data_dir, query):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(query).to_arrow_table()


def arrow_to_rows(arrow_table):
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def query_rows(data_dir, query):
    return arrow_to_rows(query_arrow_table(data_dir, query))


def rows(frame):
    return arrow_to_rows(frame.toArrow())


def group_values_by_key(pairs):
    """Group ``(key, value)`` pairs into ``{key: {value, ...}}``."""
    grouped = defaultdict(set)
    for key, value in pairs:
        grouped[key].add(value)
    return dict(grouped)


def audiences(data_dir, ctes=FILTERED_STAGES):
    """Return the set of active authors for each community."""
    return group_values_by_key(
        query_rows(data_dir, f"{ctes} SELECT community, author FROM members")
    )


def jaccard(left, right):
    return len(left & right) / len(left | right)


def assert_same_rows(actual, expected):
    """Assert that the rows match as multisets, comparing floats with a tolerance."""

    def non_float_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    actual = sorted(actual, key=non_float_key)
    expected = sorted(expected, key=non_float_key)
    assert list(map(non_float_key, actual)) == list(map(non_float_key, expected))
    for actual_row, expected_row in zip(actual, expected):
        float_pairs = [
            (a, b)
            for a, b in zip(actual_row, expected_row, strict=True)
            if isinstance(b, float)
        ]
        for a, b in float_pairs:
            assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12), (
                actual_row,
                expected_row,
            )


def get_physical_plan(frame):
    """Execute ``frame`` and return its final physical plan."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def table(spark, data, schema):
    """Create a DataFrame from tuples via Arrow, which avoids starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in data]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))
