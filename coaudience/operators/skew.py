"""A lookup join that handles skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

HOT_KEY_ROW_THRESHOLD = 100_000
MAX_HOT_KEYS = 10_000


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    count_col: str,
    how: str = "inner",
    hot_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Inner or semi join ``df`` to ``lookup``, which must have one row per ``join_key``.

    The lookup's ``count_col`` holds the row count for each key. Up to `MAX_HOT_KEYS` of the most
    frequent keys use a broadcast join, so their rows are not shuffled. The rest are shuffled, and
    none has more than ``hot_rows`` rows or 1/`MAX_HOT_KEYS` of the table, whichever is greater.
    AQE skew handling does not help here: it skips joins where one side ends in an aggregate.
    """
    if how not in ("inner", "left_semi"):
        raise ValueError(f"how must be 'inner' or 'left_semi', not {how!r}")
    skewed_keys = lookup.filter(col(count_col) > hot_rows)
    hot_keys = broadcast(
        skewed_keys.orderBy(desc(count_col), join_key).limit(MAX_HOT_KEYS)
    )
    remaining_df = df.join(hot_keys, join_key, "left_anti")
    return df.join(hot_keys, join_key, how).unionByName(
        remaining_df.join(lookup, join_key, how)
    )
