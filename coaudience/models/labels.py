"""Join manually assigned labels, which may be duplicated, missing or conflicting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from coaudience.functions.hashing import label_use


def with_label(
    df: DataFrame, labels: DataFrame, key_col: str, label_col: str
) -> DataFrame:
    """Left join ``label_col`` on ``key_col`` and add ``label_use``. Conflicts give a null label."""
    unanimous_label = when(F.min(label_col) == F.max(label_col), F.min(label_col))
    resolved_labels = labels.groupBy(key_col).agg(unanimous_label.alias(label_col))
    return df.join(resolved_labels, key_col, "left").withColumn(
        "label_use", label_use(key_col, label_col)
    )
