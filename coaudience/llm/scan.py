"""Prefix scans over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import call_function, col, greatest, zeroifnull

# For each scan kind, combine the carry from earlier sections with the section-local prefix.
_SCAN_COMBINERS = {
    "sum": lambda carry, local: zeroifnull(carry) + zeroifnull(local),
    "max": greatest,
}


def prefix_scan(
    df: DataFrame,
    group_col: str,
    section_col: str,
    order_cols: Sequence[str],
    **scans: tuple[str, str]
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, excluding the current row.

    Rows are ordered by ``section_col``, then ``order_cols``. Each scan is ``name=(kind, column)``,
    where the kind is ``sum`` (0 for the first row) or ``max`` (null for the first row). A window
    partition holds one section's rows, or one summary per section of a group, never a whole group.
    """

    def aggregate_preceding(
        kind: str, column: str, partition_by: Sequence[str], order_by: Sequence[str]
    ):
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return call_function(kind, col(column)).over(frame)

    section_totals = df.groupBy(group_col, section_col).agg(
        *(
            call_function(kind, col(column)).alias(name)
            for name, (kind, column) in scans.items()
        )
    )
    section_prefixes = section_totals.withColumns(
        {
            name: aggregate_preceding(kind, name, [group_col], [section_col])
            for name, (kind, _) in scans.items()
        }
    )
    return df.join(section_prefixes, [group_col, section_col]).withColumns(
        {
            name: _SCAN_COMBINERS[kind](
                col(name),
                aggregate_preceding(kind, column, [group_col, section_col], order_cols),
            )
            for name, (kind, column) in scans.items()
        }
    )
