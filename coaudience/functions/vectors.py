"""SQL expressions for short vectors, unrolled per element so Spark can use code generation."""

from collections.abc import Iterable


def array_sql(elements: Iterable[str]) -> str:
    """Return SQL for an array of the given expressions."""
    return f"array({', '.join(elements)})"


def dot_product_sql(vector_col: str, weights: Iterable[float]) -> str:
    """Return SQL for the dot product of an array column with constant weights."""
    terms = (
        f"{float(weight)!r}D * {vector_col}[{i}]" for i, weight in enumerate(weights)
    )
    return f"({' + '.join(terms)})"


def seeded_noise_sql(key_col: str, seed: int) -> str:
    """Return SQL for a pseudorandom number between -1 and 1, determined by the key and seed."""
    return f"(xxhash64({key_col}, {seed}) / {2**63}D)"
