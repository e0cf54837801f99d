"""Greedy maximum coverage: select a few communities that together cover the most authors.

Recomputing every community's marginal gain would take a full scan of the memberships per pick.
Since gains never increase, one pass shortlists the top communities and aggregates authors into
counts per combination of those communities. Picks are made from these counts as long as the best
candidate outranks everything outside the shortlist; only then are the memberships scanned again.
"""

from collections.abc import Iterator
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, desc, expr, lit

from coaudience.functions.vectors import array_sql
from coaudience.operators.activity import audience_sizes
from coaudience.workspace import materialize

# Each shortlisted community takes one bit of a 64-bit mask.
SHORTLIST_SIZE = 48
# Prefetch gains for combinations of this many top candidates, so one job serves several picks.
LOOKAHEAD = 10

PICK_SCHEMA = pa.schema(
    [
        ("pick_number", pa.int32()),
        ("community", pa.string()),
        ("new_authors", pa.int64()),
        ("covered_authors", pa.int64()),
    ]
)


def greedy_max_coverage(
    members: DataFrame, limit: int, shortlist_size: int = SHORTLIST_SIZE
) -> DataFrame:
    """Pick up to ``limit`` communities, each adding the most new authors; break ties by name."""
    if not 0 < shortlist_size < 64:
        raise ValueError("the shortlist must hold between 1 and 63 communities")
    picks = list(
        islice(
            _iter_greedy_picks(members.select("author", "community"), shortlist_size),
            limit,
        )
    )
    names = [name for name, _ in picks]
    gains = [gain for _, gain in picks]
    columns = [list(range(1, len(picks) + 1)), names, gains, list(accumulate(gains))]
    return members.sparkSession.createDataFrame(pa.table(columns, schema=PICK_SCHEMA))


def _iter_greedy_picks(
    uncovered: DataFrame, shortlist_size: int
) -> Iterator[tuple[str, int]]:
    """Yield each selected community and its marginal gain until every author is covered."""
    while True:
        uncovered = materialize(uncovered)
        ranked = audience_sizes(uncovered).orderBy(desc("audience"), "community")
        candidates = ranked.take(shortlist_size + 1)
        if not candidates:
            return
        selected = []
        for name, gain in _iter_shortlist_picks(
            uncovered, dict(candidates), shortlist_size
        ):
            selected.append(name)
            yield name, gain
        covered = uncovered.filter(col("community").isin(selected))
        uncovered = uncovered.join(covered, "author", "left_anti")


def _iter_shortlist_picks(
    uncovered: DataFrame, gains: dict[str, int], shortlist_size: int
) -> Iterator[tuple[str, int]]:
    """Yield shortlisted communities while they are guaranteed to be the best greedy choice.

    The last entry of ``gains`` is the best community outside the shortlist, if there is one.
    """
    shortlist = list(gains)[:shortlist_size]
    mask_counts = materialize(
        uncovered.filter(col("community").isin(shortlist))
        .withColumn("place", array_position(lit(shortlist), col("community")))
        .groupBy("author")
        .agg(expr("bit_or(shiftleft(1L, int(place) - 1)) AS mask"))
        .groupBy("mask")
        .count()
    )
    community_bits = {name: 1 << index for index, name in enumerate(shortlist)}
    gains_sql = array_sql(
        f"sum(count * getbit(mask, {index}))" for index in range(len(shortlist))
    )
    selected_mask = lookahead_mask = 0
    while True:
        ranked = sorted(gains, key=lambda name: (-gains[name], name))
        best = ranked[0]
        if best not in community_bits or gains[best] == 0:
            return
        yield best, gains[best]
        selected_mask |= community_bits[best]
        if selected_mask & ~lookahead_mask:
            lookahead_mask = selected_mask | sum(
                community_bits.get(name, 0) for name in ranked[1 : LOOKAHEAD + 1]
            )
            remaining = mask_counts.filter(f"mask & {selected_mask}L = 0")
            prefetched = (
                remaining.groupBy(expr(f"mask & {lookahead_mask}L"))
                .agg(expr(gains_sql))
                .collect()
            )
        remaining_gains = [
            mask_gains for mask, mask_gains in prefetched if not mask & selected_mask
        ]
        for index, name in enumerate(shortlist):
            gains[name] = sum(mask_gains[index] for mask_gains in remaining_gains)
