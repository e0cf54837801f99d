"""Ranking operators that avoid shuffling an entire DataFrame into a single partition.

``order_by`` must always define a total order, so that ranks do not depend on the partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from coaudience.workspace import materialize

SortOrder = Sequence[Column | str]


def get_top_n(
    df: DataFrame, order_by: SortOrder, limit: int, rank_column: str
) -> DataFrame:
    """Return the top ``limit`` rows, ranked from 1. Only these reach the unpartitioned window."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(limit).withColumn(rank_column, row_number)


def get_top_n_per_group(
    df: DataFrame,
    group_columns: Sequence[str],
    order_by: SortOrder,
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1.

    Spark also applies the limit before the shuffle, so a skewed group does not overload one task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_columns).orderBy(*order_by)
    )
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)


def with_global_rank(
    df: DataFrame, order_by: SortOrder, rank_column: str, start: int = 1
) -> DataFrame:
    """Add a consecutive global rank using a distributed sort and per-partition offsets."""
    indexed = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _row",
        )
    )
    partition_stats = sorted(
        indexed.groupBy("_part").agg(F.min("_row"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_part"] + 1 if partition_stats else 1)
    next_rank = start
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = next_rank - first_row_id
        next_rank += row_count
    offset_sql = f"array({', '.join(f'{value}L' for value in offsets)})[_part]"
    return indexed.withColumn(rank_column, expr(f"_row + {offset_sql}")).drop(
        "_part", "_row"
    )
