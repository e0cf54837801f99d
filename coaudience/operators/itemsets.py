"""Frequent itemset mining to find sets of communities shared by many authors."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coaudience.operators.activity import audience_sizes, community_lists
from coaudience.sources.tables import empty_table
from coaudience.workspace import materialize_with_metrics, get_parallelism

ITEMSET_SCHEMA = "communities array<string>, set_size int, shared_authors bigint"


def find_frequent_itemsets(
    members: DataFrame, min_authors: int, support_divisor: int
) -> DataFrame:
    """Return every set of two or more communities that meets the minimum support.

    A set must be shared by at least ``min_authors`` authors and at least ``1 / support_divisor``
    of all authors. Infrequent communities are pruned before baskets are built, which bounds the
    basket size at ``support_divisor`` times the mean number of communities per author.
    """
    spark = members.sparkSession
    members, member_metrics = materialize_with_metrics(
        members.select("author", "community"), authors="count(DISTINCT author)"
    )
    min_count = max(min_authors, math.ceil(member_metrics["authors"] / support_divisor))
    frequent_communities = audience_sizes(members).filter(col("audience") >= min_count)
    num_partitions = get_parallelism(spark)
    filtered_members = members.join(frequent_communities, "community", "left_semi")
    author_communities = community_lists(
        filtered_members.repartition(num_partitions, "author")
    )
    baskets, basket_metrics = materialize_with_metrics(
        author_communities.filter("community_count > 1").select("communities"),
        baskets="count(*)",
    )
    if basket_metrics["baskets"] < min_count:
        return empty_table(spark, ITEMSET_SCHEMA)
    # FPGrowth uses ceil(minSupport * baskets); subtract 0.5 to guard against floating-point error.
    min_support = (min_count - 0.5) / basket_metrics["baskets"]
    return (
        FPGrowth(
            itemsCol="communities", minSupport=min_support, numPartitions=num_partitions
        )
        .fit(baskets)
        .freqItemsets.filter("size(items) > 1")
        .selectExpr(
            "sort_array(items) AS communities",
            "size(items) AS set_size",
            "freq AS shared_authors",
        )
    )
