"""Export overlap results for other tools, as CSV or as node and edge tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from coaudience.operators.pairs import join_pair_attributes
from coaudience.operators.ranking import with_global_rank
from coaudience.workspace import write_parquet

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a flat DataFrame as CSV to a new directory and return the data read back from it."""
    df.write.options(**CSV_OPTIONS, quoteAll=True).csv(path)
    return read_csv(df.sparkSession, path, df.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of `write_csv`. CSV has no null strings, so they are read as empty."""
    reader = spark.read.options(**CSV_OPTIONS, multiLine=True, mode="FAILFAST")
    return reader.schema(schema).csv(path).fillna("")


def write_graph(pairs_df: DataFrame, sizes_df: DataFrame, path: str) -> DataFrame:
    """Write ``nodes`` and ``edges`` tables under ``path`` and return the stored nodes.

    Each community in ``sizes_df`` gets a zero-based ``node_id`` in name order. Each edge has the
    smaller ID as ``source``, the larger as ``target``, and the shared author count as ``weight``.
    """
    nodes_df = with_global_rank(sizes_df, ["community"], "node_id", start=0)
    edges_df = join_pair_attributes(
        pairs_df, nodes_df.select("community", "node_id")
    ).selectExpr(
        "node_id_a AS source", "node_id_b AS target", "shared_authors AS weight"
    )
    node_stats_df = (
        write_parquet(edges_df, f"{path}/edges")
        .selectExpr("explode(array(source, target)) AS node_id", "weight")
        .groupBy("node_id")
        .agg(count("*").alias("degree"), F.sum("weight").alias("strength"))
    )
    enriched_nodes_df = nodes_df.join(node_stats_df, "node_id", "left").selectExpr(
        "community",
        "node_id",
        "comments AS comment_count",
        "coalesce(degree, 0) AS degree",
        "coalesce(strength, 0) AS strength",
    )
    return write_parquet(enriched_nodes_df, f"{path}/nodes")
