"""Hash functions for deterministic sampling, independent of partitioning and engine."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, shiftright

SEED = 42
HASH_RANGE = 2**32


def sample_hash(key_col: str = "id", seed: int = SEED) -> Column:
    """Return a uniform hash below `HASH_RANGE`: the first 8 MD5 hex digits of ``<seed>:<key>``."""
    digest = f"md5(concat('{int(seed)}:', coalesce({key_col}, '')))"
    return expr(f"CAST(conv(left({digest}, 8), 16, 10) AS BIGINT)")


def sample_bucket(num_buckets: int, key_col: str = "id", seed: int = SEED) -> Column:
    """Return the row's 1-based bucket. Buckets 1 to k form a nested k/``num_buckets`` sample."""
    return (shiftright(sample_hash(key_col, seed) * num_buckets, 32) + 1).cast("int")


def label_use(name_col: str, label_col: str) -> Column:
    """Assign a split: ``test`` (a fixed 25% of labelled names), ``train`` or ``unlabelled``."""
    return expr(f"""CASE WHEN {label_col} IS NULL THEN 'unlabelled'
                 WHEN left(md5({name_col}), 1) <= '3' THEN 'test'
                 ELSE 'train' END""")
