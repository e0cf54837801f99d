"""Near-duplicate detection with HyperMinHash LSH, verified by exact Jaccard similarity.

1. Sketch every text in a single pass. Texts with the same shingle set become one node.
2. Assign nodes that match on a band of registers to the same LSH bucket.
3. Within buckets, connect nodes into *candidate clusters* by estimated Jaccard similarity.
4. Fetch only the texts of cluster members, and compare them exactly within each cluster.
5. Steps 3 and 4 process an *oversized* bucket or cluster block by block. A member can only have a
   missed match in another block if enough of its shingles occur in other components, which rules
   out documents that merely share boilerplate. The few that remain are compared across blocks.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import cache, partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, ceil, coalesce, expr, struct, xxhash64

from coaudience.graph.community_graph import resolve_labels
from coaudience.graph.components import label_components
from coaudience.llm.batches import (
    Batches,
    changes,
    flatten_bytes,
    list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    mix_hash64,
    slice_batches,
    split_words,
)
from coaudience.llm.corpus import (
    doc_id,
    fingerprint,
    skew_safe_join,
    text_or_empty,
    working_space,
)
from coaudience.llm.hyperminhash import BUCKETS, REGISTER, Sketches, registers
from coaudience.llm.tiles import (
    BLOCK_LOAD,
    connect_across_blocks,
    connect_within_blocks,
)
from coaudience.shipping import register_module_by_value
from coaudience.workspace import materialize

register_module_by_value(__name__)

SKETCH_SCHEMA = (
    "doc_id bigint, doc_key binary, n_shingles bigint, node binary, sketch binary"
)
SKETCH = ("node", "n_shingles", "sketch")

# Number of shingles for which a text adds one extra unit to its block's load.
SHINGLES_PER_LOAD = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH recall settings for near-duplicate matching.

    With five registers per band, a pair exactly at the default threshold shares no band a few
    times in a million. A pair remains a candidate if its Jaccard estimate is at most
    ``tolerated_deviations`` standard deviations below the threshold.
    """

    shingle_words: int = 5
    min_percent: int = 75
    band_registers: int = 5
    tolerated_deviations: float = 5.0

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "need at least one word per shingle, and 0 < min_percent <= 100"
            )
        if not 1 <= self.band_registers <= BUCKETS:
            raise ValueError(f"a band has 1 to {BUCKETS} registers")


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_load: int = BLOCK_LOAD,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Documents are compared as sets of word shingles, with ASCII letters lowercased. A text shorter
    than a shingle counts as one shingle; null texts and texts with no words have none and never
    match. ``component_id`` is the smallest id in the connected component, and all rows with that id
    are kept, including duplicates. Rows with null ids are matched too, but ``component_id`` is null
    only if the component has no other id.
    """
    return _group_near_duplicates(docs, similarity, block_load).drop(
        "doc_key", "keeper_key"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate each near-duplicate group to a single row with the group's smallest id."""
    canonical_docs = _group_near_duplicates(docs, similarity, BLOCK_LOAD).filter(
        "doc_key = keeper_key"
    )
    return (
        docs.select(_doc_key(), struct("*").alias("row"))
        .dropDuplicates(["doc_key"])
        .join(canonical_docs.select("doc_key").distinct(), "doc_key")
        .select("row.*")
    )


def _doc_key() -> Column:
    return fingerprint(doc_id(), text_or_empty()).alias("doc_key")


def _group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig, block_load: int
) -> DataFrame:
    texts = docs.select(doc_id(), _doc_key(), text_or_empty())
    with working_space(docs) as persist_result:
        sketches = materialize(
            texts.mapInArrow(
                partial(_compute_sketches, similarity.shingle_words), SKETCH_SCHEMA
            )
        )
        nodes = materialize(sketches.filter("n_shingles > 0").dropDuplicates(["node"]))
        components = _find_components(nodes, texts, similarity, block_load)
        return persist_result(
            _assign_component_ids(sketches.drop("sketch"), components)
        )


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig, block_load: int
) -> DataFrame:
    """Return the component ``label`` of each matched ``node``. Unmatched nodes may also appear."""
    sketch_matcher = partial(_make_sketch_matcher, similarity)
    exact_matcher = partial(_make_exact_matcher, similarity)
    buckets = materialize(_bucket_members(nodes, similarity.band_registers, block_load))
    oversized_buckets = buckets.filter("blocks > 1").select(
        fingerprint("group"), "node"
    )
    candidate_clusters = connect_within_blocks(
        buckets, nodes.select(*SKETCH), sketch_matcher
    )

    node_texts = materialize(
        _with_texts(candidate_clusters, oversized_buckets, nodes, texts)
    )
    payloads = node_texts.select(*SKETCH, "text")
    block_counts = node_texts.groupBy("group").agg(
        ceil(F.sum("load") / block_load).alias("blocks")
    )
    cluster_members = skew_safe_join(
        node_texts.select("group", "node"), block_counts, "group"
    )
    components = connect_within_blocks(cluster_members, payloads, exact_matcher)

    oversized_groups = materialize(
        cluster_members.filter("blocks > 1").drop("blocks").union(oversized_buckets)
    )
    if oversized_groups.isEmpty():
        return components
    oversized_group_nodes = node_texts.join(oversized_groups, "node", "left_semi").join(
        components, "node", "left"
    )
    labelled = oversized_group_nodes.withColumn("label", coalesce("label", "node"))
    candidates = materialize(_find_cross_component_candidates(labelled, similarity))
    # Merge oversized groups that share a candidate to avoid comparing a pair once per band.
    merged_groups = label_components(
        oversized_groups.join(candidates, "node", "left_semi").toDF("src", "dst")
    )
    members = materialize(candidates.join(merged_groups.toDF("node", "group"), "node"))
    within_block_labels = components.union(
        candidates.select("node", "label")
    ).distinct()
    cross_block_labels = connect_across_blocks(
        members, payloads, exact_matcher, block_load
    )
    return materialize(resolve_labels([within_block_labels, cross_block_labels]))


def _bucket_members(
    nodes: DataFrame, band_registers: int, block_load: int
) -> DataFrame:
    """Return the members of each multi-node LSH bucket, deduplicating identical small buckets."""
    band_bytes = band_registers * REGISTER.itemsize
    bands = nodes.selectExpr(
        "node",
        "sketch",
        f"explode(sequence(0, {BUCKETS // band_registers - 1})) AS band",
    ).selectExpr(
        "node",
        f"xxhash64(band, substring(sketch, band * {band_bytes} + 1, {band_bytes})) AS group",
    )
    buckets = (
        bands.groupBy("group")
        .agg(F.count("*").alias("size"), bit_xor(xxhash64("node")).alias("content"))
        .filter("size > 1")
        .groupBy("size", "content", expr(f"if(size > {block_load}, group, 0)"))
        .agg(F.min("group").alias("group"))
    )
    return bands.join(
        buckets.selectExpr("group", f"ceil(size / {block_load}) AS blocks"), "group"
    )


def _with_texts(
    candidate_clusters: DataFrame,
    extra_nodes: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
) -> DataFrame:
    """Join texts to cluster members and ``extra_nodes``. ``group`` is the cluster label, if any."""
    grouped_by_node = candidate_clusters.union(
        extra_nodes.selectExpr("node", "NULL")
    ).groupBy("node")
    node_sketches = grouped_by_node.agg(F.max("label").alias("group")).join(
        nodes, "node"
    )
    return (
        texts.select("doc_key", "text")
        .dropDuplicates(["doc_key"])
        .join(node_sketches, "doc_key")
        .selectExpr(
            "group", *SKETCH, "text", f"1 + n_shingles div {SHINGLES_PER_LOAD} AS load"
        )
    )


def _find_cross_component_candidates(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes that share enough shingles with other components to possibly match them.

    A match requires an overlap of at least ``min_percent`` of each node's shingles, so all other
    nodes can be safely pruned.
    """
    hashed = nodes.selectExpr(
        "node", "xxhash64(label) AS component", "text"
    ).mapInArrow(
        partial(_hash_shingles, similarity.shingle_words),
        "node binary, component bigint, shingles array<bigint>",
    )
    shingles = materialize(hashed).selectExpr(
        "node", "component", "explode(shingles) AS shingle"
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        expr("min(component) < max(component) AS crosses")
    )
    overlap_counts = (
        skew_safe_join(shingles, shingle_flags.filter("crosses"), "shingle")
        .groupBy("node")
        .count()
    )
    return (
        nodes.join(overlap_counts, "node")
        .filter(f"100 * count >= {similarity.min_percent} * n_shingles")
        .select("node", "label", "load")
    )


def _assign_component_ids(docs: DataFrame, components: DataFrame) -> DataFrame:
    labelled = docs.join(components, "node", "left").withColumn(
        "label", expr("if(n_shingles = 0, doc_key, coalesce(label, node))")
    )
    canonical_docs = labelled.groupBy("label").agg(
        expr("min(struct(doc_id IS NULL AS unnamed, doc_id, doc_key)) AS keeper")
    )
    return skew_safe_join(labelled, canonical_docs, "label").selectExpr(
        "doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "doc_id <=> keeper.doc_id AS kept",
        "doc_key",
        "keeper.doc_key AS keeper_key",
    )


def _compute_sketches(shingle_words: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        doc_idx, hashes = _shingle_hashes(batch["text"], shingle_words)
        n_shingles = np.bincount(doc_idx, minlength=len(batch))
        nodes = [
            xxhash.xxh3_128_digest(doc_hashes)
            for doc_hashes in np.split(hashes, sizes_to_offsets(n_shingles)[1:-1])
        ]
        sketches = [row.tobytes() for row in registers(doc_idx, hashes, len(batch))]
        yield pa.record_batch(
            [batch["doc_id"], batch["doc_key"], n_shingles, nodes, sketches],
            ["doc_id", "doc_key", "n_shingles", "node", "sketch"],
        )


def _hash_shingles(shingle_words: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        doc_idx, hashes = _shingle_hashes(batch["text"], shingle_words)
        shingles = list_array(
            doc_idx.searchsorted(np.arange(len(batch) + 1)), hashes.view(np.int64)
        )
        yield batch.drop_columns("text").append_column("shingles", shingles)


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each text's distinct shingles, sorted in that order."""
    unique_words, codes, offsets = split_words(texts)
    word_bytes = pc.ascii_lower(unique_words).cast(pa.binary()).to_numpy(False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(unique_words)
    )[codes]
    lengths = np.diff(offsets)
    shingle_offsets = sizes_to_offsets(
        np.maximum(lengths - shingle_words + 1, lengths > 0)
    )
    doc_idx = offsets_to_parent_indices(shingle_offsets)
    starts = np.arange(shingle_offsets[-1]) + (offsets - shingle_offsets)[doc_idx]
    doc_lengths = lengths[doc_idx]
    hashes = np.zeros(len(starts), np.uint64)
    for pos, factor in enumerate(mix_hash64(np.arange(shingle_words)) | 1):
        hashes += (
            word_hashes.take(starts + pos, mode="clip") * factor * (pos < doc_lengths)
        )
    hashes = mix_hash64(hashes)
    for doc_hashes in np.split(hashes, shingle_offsets[1:-1]):
        doc_hashes.sort()
    is_first = changes(doc_idx, hashes)
    return doc_idx[is_first], hashes[is_first]


def _make_sketch_matcher(similarity: SimilarityConfig, tile: pa.RecordBatch):
    """Build a matcher for pairs whose Jaccard estimate meets the threshold within tolerance."""
    register_matrix = (
        flatten_bytes(tile["sketch"])[0].view(REGISTER).reshape(len(tile), BUCKETS)
    )
    sketches = Sketches(register_matrix, tile["n_shingles"].to_numpy())
    threshold = similarity.min_percent / 100
    tolerance = similarity.tolerated_deviations * (threshold * (1 - threshold)) ** 0.5

    def find_matches(row: int, other_rows: np.ndarray) -> np.ndarray:
        estimates, n_samples = sketches.jaccard(row, other_rows)
        return other_rows[estimates >= threshold - tolerance / np.sqrt(n_samples)]

    return find_matches


def _make_exact_matcher(similarity: SimilarityConfig, tile: pa.RecordBatch):
    """Build a matcher that prefilters pairs by sketch, then checks exact Jaccard similarity."""
    find_candidates = _make_sketch_matcher(similarity, tile)
    shingle_to_id = defaultdict(count().__next__)

    @cache
    def get_shingle_ids(row: int) -> np.ndarray:
        words = tile["text"][row].as_buffer().to_pybytes().lower().split()
        width = min(similarity.shingle_words, len(words))
        shingles = set(map(b" ".join, zip(*(words[pos:] for pos in range(width)))))
        return np.fromiter(
            map(shingle_to_id.__getitem__, shingles), np.int64, len(shingles)
        )

    def find_matches(row: int, other_rows: np.ndarray) -> np.ndarray:
        candidates = find_candidates(row, other_rows)
        if not len(candidates):
            return candidates
        row_shingles = get_shingle_ids(row)
        candidate_shingles = list(map(get_shingle_ids, candidates.tolist()))
        shingle_mask = np.zeros(len(shingle_to_id), bool)
        shingle_mask[row_shingles] = True
        intersection_sizes = np.array(
            [np.count_nonzero(shingle_mask[ids]) for ids in candidate_shingles]
        )
        union_sizes = (
            len(row_shingles)
            + np.array(list(map(len, candidate_shingles)))
            - intersection_sizes
        )
        return candidates[
            100 * intersection_sizes >= similarity.min_percent * union_sizes
        ]

    return find_matches
