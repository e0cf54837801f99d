"""Find near-duplicate embeddings with cross-polytope LSH and exact cosine verification.

1. Identical vectors are deduplicated into one node. Only its id is replicated to its many buckets.
2. Most bucket collisions are false positives. A 16-byte sign-bit signature filters them down to
   *candidate* pairs, which are deduplicated across buckets.
3. Only candidates are joined to their vectors. Dense clusters of near duplicates are joined per
   tile rather than per pair.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    expr,
    monotonically_increasing_id,
    size,
    when,
)

from coaudience.graph.components import label_components, find_component_roots
from coaudience.llm.batches import (
    Batches,
    flatten_bytes,
    list_array,
    offsets_to_parent_indices,
)
from coaudience.llm.corpus import fingerprint, skew_safe_join, working_space
from coaudience.llm.cross_polytope import CODE_BITS, Hashing, normalize_rows
from coaudience.llm.hyperplanes import max_hamming_distance, compute_sign_bits
from coaudience.llm.tiles import BLOCK_LOAD, assign_tiles, apply_per_tile
from coaudience.shipping import register_module_by_value
from coaudience.workspace import materialize

register_module_by_value(__name__)

COMPARABLE = """
    label IS NOT NULL
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))
    AND exists(embedding, x -> x <> 0)
"""

BUCKET = ("bucket", "space")
TILE_MEMBER = (*BUCKET, "low", "high", "side", "active", "node")

# A tile that exceeds either limit is considered dense and is verified in full.
SCREENED_MEMBERS = 256
PAIRS_PER_MEMBER = 3

# Extra false negatives allowed from the sign-bit prefilter, as a fraction of the LSH miss rate.
SCREENING_SHARE_OF_MISSES = 0.01


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    miss_rate: float = 0.001,
    probes: int = 4,
    block_load: int = BLOCK_LOAD,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Two rows are linked if they have the same ``label``, embeddings of the same length, and a cosine
    similarity of at least ``min_cosine`` in double precision. There are no false positives. The
    false negative rate is about ``miss_rate`` at the threshold, much lower for more similar pairs,
    and zero for identical vectors.

    Rows with a null label, or an embedding that is null, empty, all zeros, or contains a null or
    non-finite value, are never linked. Repeated rows count as duplicates of each other.
    ``component_id`` is the smallest id in the connected component, and rows with that id are marked
    ``kept``; it is null only if every id in the component is null.

    Extra columns are ignored. Empty input returns no rows.
    """
    if not (0 < min_cosine <= 1 and 0 < miss_rate < 1 and probes >= 1):
        raise ValueError(
            "need 0 < min_cosine <= 1, 0 < miss_rate < 1 and at least one probe"
        )
    rows = vectors.select(
        col("vec_id").cast("bigint").alias("vec_id"),
        when(expr(COMPARABLE), fingerprint("label", "embedding")).alias("key"),
        fingerprint("label", size("embedding")).alias("space"),
        "embedding",
    )
    with working_space(vectors) as persist_result:
        nodes = materialize(
            rows.filter("key IS NOT NULL")
            .groupBy("key", "space")
            .agg(count("*").alias("copies"), any_value("embedding").alias("embedding"))
            .withColumn("node", monotonically_increasing_id())
        )
        hashing = Hashing.tuned(
            *_max_search_space(nodes), min_cosine, miss_rate, probes
        )
        hashed = materialize(_hash_vectors(nodes.drop("key"), hashing))
        max_differing = max_hamming_distance(
            min_cosine, miss_rate * SCREENING_SHARE_OF_MISSES
        )
        candidates = _candidate_tiles(hashed, probes, max_differing, block_load)
        edges = materialize(_verified_links(candidates, hashed, probes, min_cosine))
        degrees = edges.groupBy(col("src").alias("node")).agg(
            F.sum("links").alias("links")
        )
        labeled_nodes = (
            nodes.select("key", "node", "copies")
            .join(degrees, "node", "left")
            .join(label_components(edges), "node", "left")
            .selectExpr(
                "key",
                "copies - 1 + zeroifnull(links) AS n_links",
                "coalesce(label, node) AS label",
            )
        )
        return persist_result(
            _assign_component_ids(rows.select("vec_id", "key"), labeled_nodes)
        )


def _max_search_space(nodes: DataFrame) -> tuple[int, int]:
    """Return the maximum vector count and dimensionality over spaces with multiple vectors."""
    spaces = nodes.groupBy("space", size("embedding").alias("dimensions")).count()
    max_vectors, max_dimensions = (
        spaces.filter("count > 1").agg(F.max("count"), F.max("dimensions")).first()
    )
    return max_vectors or 1, max_dimensions or 1


def _hash_vectors(nodes: DataFrame, hashing: Hashing) -> DataFrame:
    schema = f"{nodes.schema.toDDL()}, buckets array<bigint>, signs binary"
    return nodes.mapInArrow(partial(_hash_batches, hashing), schema)


def _candidate_tiles(
    hashed: DataFrame, probes: int, max_differing: int, block_load: int
) -> DataFrame:
    """Return dense tiles, plus a two-node tile per other candidate pair, in its lowest bucket."""
    assignments = hashed.selectExpr(
        "space", "node", "posexplode(buckets) AS (place, bucket)"
    )
    members = assignments.selectExpr(
        *BUCKET, "node", f"place % {probes} = 0 AS active", "1 AS load"
    )
    tiles = assign_tiles(members, BUCKET, block_load).select(*TILE_MEMBER)
    prefilter = partial(_prefilter_tiles, max_differing)
    schema = f"{tiles.schema.toDDL()}, partner bigint"
    candidates = materialize(
        apply_per_tile(tiles, hashed.select("node", "signs"), BUCKET, prefilter, schema)
    )
    pairs = (
        candidates.filter("partner IS NOT NULL")
        .selectExpr(
            *BUCKET, "least(node, partner) AS one", "greatest(node, partner) AS other"
        )
        .groupBy("space", "one", "other")
        .agg(F.min("bucket").alias("bucket"))
    )
    # Negative ids prevent these tiles from colliding with block ids in the same bucket.
    pair_tiles = pairs.selectExpr(
        *BUCKET, "~one", "~other", "0", "true", "explode(array(one, other))"
    )
    return (
        candidates.filter("partner IS NULL")
        .drop("partner")
        .union(pair_tiles.toDF(*TILE_MEMBER))
    )


def _verified_links(
    tiles: DataFrame, hashed: DataFrame, probes: int, min_cosine: float
) -> DataFrame:
    """Return each linked node ``src`` with its per-tile ``links`` and component root ``dst``."""
    return apply_per_tile(
        tiles,
        hashed.select("node", "copies", "embedding", "buckets"),
        BUCKET,
        partial(_verify_tiles, probes, min_cosine),
        "src bigint, dst bigint, links bigint",
    )


def _assign_component_ids(rows: DataFrame, labeled_nodes: DataFrame) -> DataFrame:
    labeled_rows = materialize(skew_safe_join(rows, labeled_nodes, "key"))
    component_ids = labeled_rows.groupBy("label").agg(
        F.min("vec_id").alias("component_id")
    )
    invalid_rows = rows.filter("key IS NULL").selectExpr("vec_id", "0L", "vec_id")
    return (
        skew_safe_join(labeled_rows, component_ids, "label")
        .select("vec_id", "n_links", "component_id")
        .union(invalid_rows)
        .selectExpr("*", "vec_id <=> component_id AS kept")
    )


def _hash_batches(hashing: Hashing, batches: Batches) -> Batches:
    for batch in batches:
        lengths = pc.list_value_length(batch["embedding"])
        for dimensions in pc.unique(lengths):
            group = batch.filter(pc.equal(lengths, dimensions))
            vectors = normalize_rows(
                group["embedding"].flatten().to_numpy().reshape(len(group), -1)
            )
            buckets = hashing.buckets(vectors)
            bucket_lists = list_array(
                np.arange(len(group) + 1) * buckets[0].size, buckets.ravel()
            )
            signs = pa.array([row.tobytes() for row in compute_sign_bits(vectors)])
            yield group.append_column("buckets", bucket_lists).append_column(
                "signs", signs
            )


def _prefilter_tiles(
    max_differing: int, rows: pa.RecordBatch, offsets: np.ndarray
) -> pa.RecordBatch:
    """Return one row per pair within Hamming distance ``max_differing``, with ``partner`` set.

    Dense tiles instead return all their members, with a null ``partner``.
    """
    signs = flatten_bytes(rows["signs"])[0].view(np.uint64).reshape(len(rows), -1)
    sides = rows["side"].to_numpy()
    tile_ids = offsets_to_parent_indices(offsets)
    sizes = np.diff(offsets)
    is_dense = sizes > SCREENED_MEMBERS
    ends = offsets[1:][tile_ids]
    queries = np.flatnonzero(
        rows["active"].to_numpy(False) & (sides < 1) & ~is_dense[tile_ids]
    )
    pairs, step = [np.empty((2, 0), np.int64)], 1
    while len(queries := queries[queries + step < ends[queries]]):
        targets = queries + step
        distances = np.bitwise_count(signs[queries] ^ signs[targets]).sum(axis=1)
        is_candidate = (distances <= max_differing) & (
            sides[queries] == -sides[targets]
        )
        pairs.append(np.stack([queries[is_candidate], targets[is_candidate]]))
        step += 1
    left, right = np.concatenate(pairs, axis=1)
    is_dense |= (
        np.bincount(tile_ids[left], minlength=len(sizes)) > PAIRS_PER_MEMBER * sizes
    )
    in_sparse_tile = ~is_dense[tile_ids[left]]
    dense_indices = np.flatnonzero(is_dense[tile_ids])
    partners = [
        rows["node"].take(right[in_sparse_tile]),
        pa.nulls(len(dense_indices), pa.int64()),
    ]
    candidates = rows.select(TILE_MEMBER).take(
        np.concatenate([left[in_sparse_tile], dense_indices])
    )
    return candidates.append_column("partner", pa.concat_arrays(partners))


def _verify_tiles(
    probes: int, min_cosine: float, rows: pa.RecordBatch, offsets: np.ndarray
) -> pa.RecordBatch:
    values = rows["embedding"].values.to_numpy()
    bounds = rows["embedding"].offsets.to_numpy()
    probed_buckets = rows["buckets"].flatten().to_numpy().reshape(len(rows), -1, probes)
    buckets, sides, copies = (
        rows[name].to_numpy() for name in ("bucket", "side", "copies")
    )
    is_query = rows["active"].to_numpy(False) & (sides < 1)
    roots = np.arange(len(rows))
    link_counts = np.zeros(len(rows), np.int64)
    for start, stop in zip(offsets[:-1], offsets[1:]):
        unit_vectors = normalize_rows(
            values[bounds[start] : bounds[stop]].reshape(stop - start, -1)
        )
        right_start = np.count_nonzero(sides[start:stop] < 0)
        left, right = np.nonzero(
            unit_vectors[is_query[start:stop]] @ unit_vectors[right_start:].T
            >= min_cosine
        )
        right += right_start
        is_ordered = left < right
        if is_ordered.any():
            left, right = _filter_to_first_shared_bucket(
                buckets[start],
                probed_buckets[start:stop],
                left[is_ordered],
                right[is_ordered],
            )
            np.add.at(link_counts, start + left, copies[start + right])
            np.add.at(link_counts, start + right, copies[start + left])
            roots[start:stop] = start + find_component_roots(stop - start, left, right)
    edges = {"src": rows["node"], "dst": rows["node"].take(roots), "links": link_counts}
    return pa.record_batch(edges).filter(link_counts > 0)


def _filter_to_first_shared_bucket(
    bucket: int, probed_buckets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that collide in a lower bucket, so each link is counted once without a shuffle.

    Two vectors collide when one probes the other's primary bucket.
    """
    for table in range((bucket >> CODE_BITS) + 1):
        table_probes = probed_buckets[:, table]
        has_collision = np.zeros(len(left), bool)
        for target, query in ((left, right), (right, left)):
            primary_bucket = np.where(
                table_probes[:, 0] < bucket, table_probes[:, 0], -1
            )[target]
            for probe in table_probes.T:
                has_collision |= probe[query] == primary_bucket
        left = left[~has_collision]
        right = right[~has_collision]
        if not len(left):
            break
    return left, right
