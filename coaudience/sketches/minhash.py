"""Set similarity search using MinHash LSH (Broder, 1997) to avoid an all-pairs comparison.

Two sets with Jaccard similarity J collide in a band of r hashes with probability J^r, and become
a candidate pair if they collide in any band. Bands are sized from the target similarity.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from coaudience.functions.vectors import array_sql
from coaudience.operators.pairs import (
    PAIR_COLUMNS,
    join_pair_attributes,
    generate_large_group_pairs,
)
from coaudience.sketches.audiences import overlap_sketches
from coaudience.workspace import materialize, get_parallelism

# False negative rate for a pair at exactly the target similarity.
MISS_RATE = 0.002
# Approximate per-band collision probability at the target similarity.
BAND_AGREEMENT = 0.15
# Maximum MinHash values per aggregation; with more, the generated code would not be compiled.
HASHES_PER_ROW = 36

# 2^10 retained hashes estimate Jaccard similarity to within about 0.015.
SCORING_PRECISION = 10


def find_candidate_pairs(
    elements: DataFrame, id_col: str, element_col: str, target: float
) -> DataFrame:
    """Find pairs ``<id_col>_a < <id_col>_b`` whose ``element_col`` sets share an LSH bucket."""
    if not 0 < target < 1:
        raise ValueError(f"the target score must lie between 0 and 1, not {target}")
    band_size = min(max(1, round(math.log(BAND_AGREEMENT, target))), HASHES_PER_ROW)
    bands_per_row = HASHES_PER_ROW // band_size
    num_seeds = math.ceil(math.log(MISS_RATE, 1 - target**band_size) / bands_per_row)

    def build_bucket_expr(band: int) -> str:
        minhash_exprs = (
            f"min(xxhash64(seeded ^ {band * band_size + i}))" for i in range(band_size)
        )
        return f"xxhash64({', '.join(minhash_exprs)})"

    buckets = (
        elements.selectExpr(
            id_col, element_col, f"explode(sequence(1, {num_seeds})) AS seed"
        )
        .selectExpr(id_col, "seed", f"xxhash64(seed, {element_col}) AS seeded")
        .groupBy(id_col, "seed")
        .agg(
            expr(array_sql(map(build_bucket_expr, range(bands_per_row)))).alias(
                "buckets"
            )
        )
        .selectExpr(id_col, "explode(buckets) AS bucket")
    )
    return (
        generate_large_group_pairs(buckets, "bucket", id_col).drop("bucket").distinct()
    )


def find_similar_communities(
    members: DataFrame, target: float, margin: float = 0.05
) -> DataFrame:
    """Find community pairs whose ``approx_jaccard`` is near or above ``target``.

    Candidates are scored from theta sketches, which are exact for small audiences. Pairs up to
    ``margin`` below the target are kept to avoid false negatives from underestimation.
    """
    members = materialize(members.select("author", "community"))
    candidates = find_candidate_pairs(members, "community", "author", target)
    jaccard_expr = """theta_sketch_estimate(theta_intersection(sketch_a, sketch_b))
                 / theta_sketch_estimate(theta_union(sketch_a, sketch_b))"""
    return (
        join_pair_attributes(
            candidates, materialize(overlap_sketches(members, SCORING_PRECISION))
        )
        .selectExpr(*PAIR_COLUMNS, f"least({jaccard_expr}, 1) AS approx_jaccard")
        .filter(col("approx_jaccard") >= target - margin)
    )


def find_similar_authors(
    memberships: DataFrame, min_jaccard: float, min_communities: int
) -> DataFrame:
    """Find author pairs with similar community sets, each of size ``min_communities`` or more.

    ``shared_communities`` and ``jaccard`` are exact. Authors with identical sets share a 128-bit
    fingerprint (``taste``) and are always matched. The search uses one representative per
    fingerprint, so a large group of duplicates costs no more than emitting its output pairs.
    """
    fingerprint_expr = """struct(count(*) AS size,
                      bit_xor(xxhash64(1, community)) AS low,
                      bit_xor(xxhash64(2, community)) AS high) AS taste"""
    memberships = materialize(memberships.select("author", "community").dropna())
    fingerprints = memberships.groupBy("author").agg(expr(fingerprint_expr))
    authors = materialize(fingerprints.filter(col("taste.size") >= min_communities))
    representatives = materialize(
        authors.groupBy("taste").agg(F.min("author").alias("author"))
    )

    exact_matches = generate_large_group_pairs(authors, "taste", "author").selectExpr(
        "author_a", "author_b", "taste.size AS shared_communities", "1D AS jaccard"
    )
    near_matches = (
        _find_similar_community_sets(memberships, representatives, min_jaccard)
        .join(authors.toDF("one", "taste_a"), "taste_a")
        .join(authors.toDF("other", "taste_b"), "taste_b")
        .selectExpr(
            "least(one, other)", "greatest(one, other)", "shared_communities", "jaccard"
        )
    )
    return exact_matches.union(near_matches)


def _find_similar_community_sets(
    memberships: DataFrame, representatives: DataFrame, min_jaccard: float
) -> DataFrame:
    """Return candidate pairs of distinct sets with exact similarity of at least ``min_jaccard``."""
    representative_memberships = memberships.join(
        representatives, "author", "left_semi"
    )
    elements = materialize(
        representative_memberships.repartition(
            get_parallelism(representatives.sparkSession), "author"
        )
    )
    candidates = find_candidate_pairs(elements, "author", "community", min_jaccard)
    size_ratio = expr(
        "least(taste_a.size, taste_b.size) / greatest(taste_a.size, taste_b.size)"
    )
    union_size = "(taste_a.size + taste_b.size - shared_communities)"
    return (
        join_pair_attributes(candidates, representatives, "author")
        .filter(size_ratio >= min_jaccard)
        .join(elements.toDF("author_a", "community"), "author_a")
        .join(
            elements.toDF("author_b", "community"),
            ["author_b", "community"],
            "left_semi",
        )
        .groupBy("taste_a", "taste_b")
        .agg(count("*").alias("shared_communities"))
        .selectExpr("*", f"shared_communities / {union_size} AS jaccard")
        .filter(col("jaccard") >= min_jaccard)
    )
