"""Bin packing of documents into fixed-length training sequences, splitting as few as possible.

Pieces are hash-partitioned into pools of bounded size, so each pool follows the corpus's length
distribution. Each pool is packed by an island-model genetic algorithm, with one Spark group per
island. Between epochs, a shuffle migrates each island's best packing to the next island in a ring.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from coaudience.llm.batches import Batches, sizes_to_offsets, offsets_to_parent_indices
from coaudience.llm.corpus import (
    limit_arrow_batch_size,
    doc_id,
    text_or_empty,
    working_space,
)
from coaudience.llm.genetic import Island
from coaudience.llm.tokens import TextEncoder, read_vocabulary
from coaudience.shipping import register_module_by_value
from coaudience.workspace import materialize, materialize_with_metrics, get_parallelism

register_module_by_value(__name__)

SEQUENCE_TOKENS = 4096
TOKEN_ID = np.dtype("<u4")

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
ISLAND_SCHEMA = (
    "pool bigint, island int, lengths array<int>, packings array<array<int>>"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Each pool leaves about half of its last sequence unused."""

    pool_pieces: int = 2048
    islands: int = 3
    population: int = 5
    epochs: int = 3
    children_per_epoch: int = 24
    seed: int = 0

    def __post_init__(self):
        if min(self.pool_pieces, self.islands, self.population, self.epochs) < 1:
            raise ValueError(
                "pools, islands, populations and epochs need a size of at least 1"
            )


def tokenize_into_pieces(
    docs: DataFrame, vocabulary_file: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split it only if it exceeds ``capacity``.

    Each piece has ``doc_id``, its index ``piece``, its ``start`` and ``length`` in tokens, and its
    token ``ids`` as little-endian 32-bit integers. Null or empty text produces only ``end_id``, and
    duplicate rows each get their own pieces.

    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    limit_arrow_batch_size(docs.sparkSession)
    tokenize_fn = partial(
        _tokenize_and_split, read_vocabulary(vocabulary_file), end_id, capacity
    )
    return docs.select(doc_id(), text_or_empty()).mapInArrow(tokenize_fn, PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Pack rows contiguously by ``length``, assigning each a ``sequence_id`` and an ``offset``.

    Existing columns with those two names are replaced; all others are preserved. Rows of equal
    length and duplicate rows are separate items. Raises ``ValueError`` if a length is null, below 1
    or above ``capacity``. No pool uses more sequences than best-fit decreasing would.
    """
    indexed_pieces, metrics = materialize_with_metrics(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            "length",
            monotonically_increasing_id().alias("item"),
        ),
        pieces="count(*)",
        misfits=f"count(*) - count_if(length BETWEEN 1 AND {capacity})",
    )
    if metrics["misfits"]:
        raise ValueError(
            f"{metrics['misfits']} pieces have no length between 1 and {capacity}"
        )
    pool_count = max(1, math.ceil(metrics["pieces"] / config.pool_pieces))
    with working_space(pieces) as persist_result:
        pools = materialize(
            indexed_pieces.groupBy(
                pmod(xxhash64("item"), lit(pool_count)).alias("pool")
            )
            .agg(
                expr(
                    "sort_array(collect_list(struct(item, int(length) AS length))) AS members"
                )
            )
            .selectExpr("pool", "members.item AS items", "members.length AS lengths")
        )
        assignments = persist_result(
            _assign_sequence_offsets(
                pools.join(_find_best_packings(pools, capacity, config), "pool")
            )
        )
    return indexed_pieces.join(assignments, "item").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id``, with its ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _tokenize_and_split(
    vocabulary: str, end_id: int, capacity: int, batches: Batches
) -> Batches:
    for batch, ids, offsets in TextEncoder(vocabulary).encode(batches, end_id):
        piece_offsets = sizes_to_offsets(-(-np.diff(offsets) // capacity))
        doc_idx = offsets_to_parent_indices(piece_offsets)
        piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
        boundaries = np.append(offsets[doc_idx] + piece_idx * capacity, len(ids))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": np.diff(boundaries),
                "ids": [
                    piece.tobytes()
                    for piece in np.split(ids.astype(TOKEN_ID), boundaries[1:-1])
                ],
            }
        )


def _find_best_packings(
    pools: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """For each ``pool``, return the ``packing`` with the fewest bins across its islands."""
    islands = pools.selectExpr(
        "pool",
        f"explode(sequence(0, {config.islands - 1})) AS island",
        "lengths",
        "cast(array() AS array<array<int>>) AS packings",
    )
    for epoch in range(config.epochs):
        islands = (
            islands.repartition(get_parallelism(pools.sparkSession), "pool", "island")
            .groupBy("pool", "island")
            .applyInArrow(_make_epoch_task(capacity, config, epoch), ISLAND_SCHEMA)
        )
    best_packing_expr = (
        "min(struct(array_max(packings[0]), packings[0] AS packing)).packing AS packing"
    )
    return islands.groupBy("pool").agg(expr(best_packing_expr))


def _make_epoch_task(capacity: int, config: EvolutionConfig, epoch: int):
    """Build a function that evolves one island, including its incoming migrant, for one epoch.

    The function also emits the island's best packing for migration to the next island.
    """

    def evolve_island(island_rows: pa.Table) -> pa.Table:
        pool_id = island_rows["pool"][0].as_py()
        island_id = island_rows["island"][0].as_py()
        lengths = (
            island_rows["lengths"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .astype(np.int64)
        )
        rng = np.random.default_rng([config.seed, pool_id, island_id, epoch])
        island = Island(lengths, capacity, rng)
        genes = island_rows["packings"].combine_chunks().flatten().flatten().to_numpy()
        # Row order is not guaranteed, so sort to keep task retries deterministic.
        packings = sorted(
            genes.reshape(-1, len(lengths)).astype(np.int64), key=np.ndarray.tobytes
        )
        survivors = island.evolve(
            packings or island.founders(config.population),
            config.population,
            config.children_per_epoch,
        )
        output_cols = {
            "pool": [pool_id, pool_id],
            "island": pa.array(
                [island_id, (island_id + 1) % config.islands], pa.int32()
            ),
            "lengths": pa.array([lengths, lengths[:0]]).cast(pa.list_(pa.int32())),
            "packings": pa.array([survivors, survivors[:1]]).cast(
                pa.list_(pa.list_(pa.int32()))
            ),
        }
        return pa.table(output_cols)

    return evolve_island


def _assign_sequence_offsets(pools: DataFrame) -> DataFrame:
    """Return the ``sequence_id`` and ``offset`` of each ``item``."""
    bin_assignments = pools.selectExpr(
        "pool", "inline(arrays_zip(items, lengths, packing))"
    )
    return bin_assignments.toDF("pool", "item", "length", "bin").selectExpr(
        "item",
        "shiftleft(pool, 24) + bin AS sequence_id",
        "sum(length) OVER (PARTITION BY pool, bin ORDER BY item) - length AS offset",
    )
