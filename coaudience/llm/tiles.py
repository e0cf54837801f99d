"""Pairwise comparison within groups of any size, without materializing a row per pair.

Each group is hash-partitioned into blocks of bounded load. A pair of blocks forms a *tile*, which a
task compares in memory. Tasks emit only the results, at most one row per member.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from coaudience.graph.components import label_components
from coaudience.llm.batches import Batches, rebatch_by_group
from coaudience.llm.corpus import skew_safe_join
from coaudience.shipping import register_module_by_value
from coaudience.workspace import get_parallelism

register_module_by_value(__name__)

BLOCK_LOAD = 1024

# Replicate one in this many members to a second block so that components can span blocks.
MEMBERS_PER_BRIDGE = 8

# Takes a tile's rows and returns a function that selects the candidate rows matching a given row.
Matcher = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]


def assign_tiles(
    members: DataFrame, group_cols: Sequence[str], block_load: int
) -> DataFrame:
    """Replicate members into tiles, covering each in-group pair with an ``active`` member once.

    Members have a ``node`` and a ``load``. A tile is keyed by group and two block IDs, ``low`` and
    ``high``. Members on ``side`` -1 are compared with side 1, and those on side 0 with each other.
    """
    active_blocks = f"ceil(sum(if(active, load, 0)) / {block_load})"
    passive_blocks = f"ceil(sum(if(active, 0, load)) / {block_load})"
    block_counts = (
        members.groupBy(*group_cols)
        .agg(
            expr(f"{active_blocks} AS active_blocks"),
            expr(
                f"if(sum(load) > {block_load}, {passive_blocks}, 0) AS passive_blocks"
            ),
            expr("count(*) AS members"),
        )
        .filter("members > 1 AND active_blocks > 0")
    )
    block_expr = """
        if(active OR passive_blocks = 0,
           pmod(xxhash64(node), active_blocks),
           active_blocks + pmod(xxhash64(node), passive_blocks))
    """
    partner_expr = (
        "explode(sequence(0, active_blocks + if(active, passive_blocks, 0) - 1))"
    )
    return (
        skew_safe_join(members, block_counts, list(group_cols))
        .selectExpr(
            *members.columns, f"{block_expr} AS block", f"{partner_expr} AS partner"
        )
        .selectExpr(
            *members.columns,
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
            "int(sign(block - partner)) AS side",
        )
    )


def apply_per_tile(
    tiles: DataFrame,
    payloads: DataFrame,
    group_cols: Sequence[str],
    task: Callable,
    schema: str,
) -> DataFrame:
    """Join payloads on ``node`` and run ``task(rows, offsets)`` on batches of complete tiles."""
    tile_cols = [*group_cols, "low", "high"]
    return (
        tiles.join(payloads, "node")
        .repartition(get_parallelism(tiles.sparkSession), *tile_cols)
        .sortWithinPartitions(*tile_cols, "side", desc("active"))
        .mapInArrow(partial(_run_tiles, tile_cols, task), schema)
    )


def _run_tiles(tile: Sequence[str], task: Callable, batches: Batches) -> Batches:
    for rows, offsets in rebatch_by_group(batches, tile):
        yield task(rows, offsets)


def connect_within_blocks(
    members: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return the component ``label`` of each ``node`` that ``matcher`` links within its block.

    Members have a ``group``, a ``node`` and the group's number of ``blocks``. Runs in linear time.
    Single-block groups are searched exhaustively; bridge members connect larger near-duplicate ones.
    """
    primary_block, secondary_block = (
        f"pmod(xxhash64({seed}, group, node), blocks)" for seed in (1, 2)
    )
    is_bridge = f"pmod(xxhash64(3, group, node), {MEMBERS_PER_BRIDGE}) = 0"
    block_expr = f"explode(array_distinct(array({primary_block}, if({is_bridge}, {secondary_block}, {primary_block}))))"
    tiles = members.selectExpr("group", "node", f"{block_expr} AS low").selectExpr(
        "*", "low AS high", "0 AS side", "true AS active", "node AS label"
    )
    return _find_components(tiles, payloads, matcher)


def connect_across_blocks(
    members: DataFrame, payloads: DataFrame, matcher: Matcher, block_load: int
) -> DataFrame:
    """Merge components linked by any match within a group, returning a new ``label`` per ``node``.

    Members have a ``group``, a ``node``, a ``load`` and their current component ``label``. These
    labels become the result's nodes. Pairs within a group's largest component are skipped.
    """
    largest_components = (
        members.groupBy("group", "label")
        .agg(F.sum("load").alias("load"))
        .groupBy("group")
        .agg(expr("max(struct(load, label)).label AS largest"))
    )
    flagged_members = skew_safe_join(members, largest_components, "group").selectExpr(
        "group", "node", "load", "label", "label <> largest AS active"
    )
    return _find_components(
        assign_tiles(flagged_members, ["group"], block_load), payloads, matcher
    )


def _find_components(
    tiles: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    task = partial(_find_spanning_links, matcher)
    return label_components(
        apply_per_tile(tiles, payloads, ["group"], task, "src binary, dst binary")
    )


def _find_spanning_links(
    matcher: Matcher, rows: pa.RecordBatch, offsets: np.ndarray
) -> pa.RecordBatch:
    """Return spanning forest edges between each tile's labels, skipping already connected pairs."""
    labels = rows["label"].dictionary_encode()
    codes = labels.indices.to_numpy()
    sides = rows["side"].to_numpy()
    is_probe = rows["active"].to_numpy(False) & (sides < 1)
    src, dst = [], []
    for start, stop in zip(offsets[:-1], offsets[1:]):
        find_matches = matcher(rows.slice(start, stop - start))
        component = codes[start:stop].copy()
        right_start = np.count_nonzero(sides[start:stop] < 0)
        for row in np.flatnonzero(is_probe[start:stop]).tolist():
            first = max(row + 1, right_start)
            candidates = first + np.flatnonzero(component[first:] != component[row])
            if len(candidates) and len(matches := find_matches(row, candidates)):
                for other_component in set(component[matches].tolist()):
                    src.append(component[row])
                    dst.append(other_component)
                    component[component == other_component] = component[row]
    endpoints = (
        labels.dictionary.take(np.array(indices, np.int32)) for indices in (src, dst)
    )
    return pa.record_batch(list(endpoints), ["src", "dst"])
