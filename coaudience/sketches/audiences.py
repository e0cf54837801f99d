"""Persistable audience sketches for estimating audience size and overlap."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    lit,
    theta_sketch_agg,
)

from coaudience.functions.times import is_valid_timestamp, format_month
from coaudience.operators.pairs import (
    PAIR_COLUMNS,
    join_pair_attributes,
    generate_member_pairs,
)

# 2^13 registers take at most 8 KiB and have a standard error of 1.2%.
HLL_PRECISION = 13
# 2^12 retained hashes take about 32 KiB and have a standard error of 1.6%.
THETA_PRECISION = 12

# Hash author names first because the sketches ignore empty strings.
AUTHOR_HASH = "if(author IS NULL, NULL, xxhash64(author))"

ALL_TIME = "all"


def build_monthly_size_sketches(comments: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of authors per ``community`` and ``comment_month``."""
    valid_comments = comments.filter(
        "author IS NOT NULL AND subreddit IS NOT NULL"
    ).filter(is_valid_timestamp())
    keys = [col("subreddit").alias("community"), format_month().alias("comment_month")]
    sketch = hll_sketch_agg(expr(AUTHOR_HASH), HLL_PRECISION)
    return valid_comments.groupBy(*keys).agg(sketch.alias("sketch"))


def estimate_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate each community's ``approx_authors`` per ``time_span``: monthly and all-time."""
    monthly = sketches.selectExpr("community", "comment_month AS time_span", "sketch")
    all_time = sketches.groupBy("community").agg(
        lit(ALL_TIME).alias("time_span"), hll_union_agg("sketch").alias("sketch")
    )
    return monthly.unionByName(all_time).selectExpr(
        "community", "time_span", "hll_sketch_estimate(sketch) AS approx_authors"
    )


def overlap_sketches(members: DataFrame, precision: int = THETA_PRECISION) -> DataFrame:
    """Build a theta ``sketch`` of non-null authors per ``community``, suited to intersections."""
    sketch = theta_sketch_agg(expr(AUTHOR_HASH), precision)
    return members.groupBy("community").agg(sketch.alias("sketch"))


def estimate_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate ``approx_shared`` authors for all pairs in a small set of community sketches."""
    communities = sketches.selectExpr("community", "sketch IS NOT NULL AS sketched")
    pairs = generate_member_pairs(communities, ["sketched"], block_size=16).select(
        *PAIR_COLUMNS
    )
    overlap_expr = (
        "theta_sketch_estimate(theta_intersection(sketch_a, sketch_b)) AS approx_shared"
    )
    return join_pair_attributes(pairs, sketches).selectExpr(*PAIR_COLUMNS, overlap_expr)
