"""Remove long repeated substrings from the corpus using a partitioned suffix array.

A *window* is a substring of the minimum length to remove. Each window has an *anchor* (minimizer):
a q-gram inside it that depends only on the window's content, so identical windows have identical
anchors. Adjacent windows usually share an anchor and together form a text segment, or *stretch*.

1. Stretches are hashed into buckets by anchor. Nearly all buckets have a single anchor occurrence,
   so they contain no repeats and their suffixes do not need sorting.
2. Identical stretches are deduplicated and counted. Tasks then sort all suffixes of whole buckets
   by bucket-pointer refinement, and windows with equal pointers are the repeats.
3. A skewed bucket too large for one task, such as the boundary of a passage shared by millions of
   documents, is processed recursively with longer anchors. The recursion terminates because a
   bucket holds a single string once the anchor is the whole window.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    expr,
    inline,
    length,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)

from coaudience.llm.batches import (
    Batches,
    changes,
    flatten_bytes,
    list_array,
    offsets_to_parent_indices,
    chunk_ranges,
    slice_batches,
    rebatch_by_group,
)
from coaudience.llm.corpus import (
    bind_once,
    doc_id,
    fingerprint,
    skew_safe_join,
    text_or_empty,
    working_space,
)
from coaudience.llm.suffix_buckets import Q_GRAM_BYTES, bucket_pointers, leading_bytes
from coaudience.shipping import register_module_by_value
from coaudience.workspace import materialize, get_parallelism

register_module_by_value(__name__)

# Bytes of text per suffix-sorting batch, and the maximum bucket size before it is split.
SORT_BATCH_BYTES = 1 << 16
BUCKET_BYTES = 1 << 19

# Each bucket split divides the number of candidate anchor positions per window by this factor.
ANCHOR_NARROWING_FACTOR = 16

STRETCH_SCHEMA = """
    owner binary, start int, size int, bucket bigint, stretch binary, copies bigint, anchors int
"""
BUCKET_RESULT_SCHEMA = """
    stretch binary, copies bigint, crowded_data binary, ranges array<struct<start:int, end:int>>
"""


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed ``spans`` and ``kept_bytes``.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` bytes that also
    occurs elsewhere, in the same or another row, including overlaps. All occurrences are removed,
    so there is no tie-breaking, even between duplicate rows. Substrings never cross rows. Spans are
    the maximal removed byte ranges, as ``start`` and exclusive ``end``; they may split a multi-byte
    character. Null text is treated as empty.

    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    data = text_or_empty().cast("binary")
    texts = docs.select(doc_id(), fingerprint(data).alias("owner"), data.alias("data"))
    with working_space(docs) as materialize_result:
        corpus = texts.selectExpr("owner", "data", "1L AS copies")
        ranges = _find_repeated_ranges(
            corpus, min_bytes, min_bytes // 2 + 1, bucket_bytes
        )
        sorted_ranges = sort_array(collect_list(struct("start", "end")))
        spans = materialize_result(
            ranges.groupBy("owner").agg(sorted_ranges.alias("spans"))
        )
    return (
        texts.join(spans, "owner", "left")
        .withColumn("spans", coalesce("spans", array()))
        .select(
            "doc_id",
            length("data").cast("bigint").alias("n_bytes"),
            "spans",
            bind_once(col("data"), _remove_spans).alias("kept_bytes"),
        )
    )


def _remove_spans(data: Column) -> Column:
    starts = array_prepend(col("spans.end"), 0)
    ends = array_append(col("spans.start"), length(data))
    parts = zip_with(
        starts,
        ends,
        lambda start, end: data.substr(start + 1, end - start).cast("string"),
    )
    return concat_ws("", parts).cast("binary")


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges for each ``owner``."""
    window_spec = Window.partitionBy("owner").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.distinct()
        .withColumn("opens", col("start") > prev_max_end)
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy("owner", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span")
    )


def _find_repeated_ranges(
    texts: DataFrame, window: int, choices: int, bucket_bytes: int
) -> DataFrame:
    """Find the maximal ``start``/``end`` ranges of repeated windows in each ``owner``'s ``data``.

    Each row represents ``copies`` identical texts. An anchor starts within a window's first
    ``choices`` bytes and is ``window - choices + 1`` bytes long.
    """
    candidates = _get_candidate_stretches(texts, window, choices)
    is_oversized = (F.sum("size") > bucket_bytes) & lit(choices > 1)
    bucket_results = materialize(
        _deduplicate_stretches(candidates, texts, is_oversized)
        .repartition(get_parallelism(texts.sparkSession), "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_find_bucket_repeats, window), BUCKET_RESULT_SCHEMA)
    )
    ranges = bucket_results.select("stretch", inline("ranges"))
    oversized_df = bucket_results.filter("crowded_data IS NOT NULL").selectExpr(
        "stretch AS owner", "crowded_data AS data", "copies"
    )
    if not oversized_df.isEmpty():
        next_choices = -(-choices // ANCHOR_NARROWING_FACTOR)
        ranges = ranges.union(
            _find_repeated_ranges(oversized_df, window, next_choices, bucket_bytes)
        )
    return _merge_ranges(
        candidates.selectExpr("owner", "stretch", "start AS shift")
        .join(ranges, "stretch")
        .selectExpr("owner", "shift + start AS start", "shift + end AS end")
    )


def _get_candidate_stretches(texts: DataFrame, window: int, choices: int) -> DataFrame:
    with working_space(texts) as materialize_result:
        stretches = materialize(
            texts.mapInArrow(
                partial(_split_into_stretches, window, choices), STRETCH_SCHEMA
            )
        )
        anchor_counts = stretches.groupBy("bucket").agg(
            expr("sum(copies * anchors) AS anchors")
        )
        return materialize_result(
            skew_safe_join(
                stretches, anchor_counts.filter("anchors > 1"), "bucket", "left_semi"
            )
        )


def _deduplicate_stretches(
    stretches: DataFrame, texts: DataFrame, is_oversized: Column
) -> DataFrame:
    """Return distinct stretches with their text, rehashing oversized buckets by stretch."""
    distinct_df = materialize(
        stretches.groupBy("bucket", "stretch", "size")
        .agg(
            F.sum("copies").alias("copies"),
            F.min(struct("owner", "start")).alias("sample"),
        )
        .select("bucket", "stretch", "size", "copies", "sample.*")
    )
    slices_by_owner = (
        skew_safe_join(
            distinct_df,
            distinct_df.groupBy("bucket").agg(is_oversized.alias("crowded")),
            "bucket",
        )
        .withColumn("bucket", expr("if(crowded, xxhash64(stretch), bucket)"))
        .groupBy("owner")
        .agg(
            expr(
                "collect_list(struct(bucket, stretch, copies, crowded, start, size)) AS cuts"
            )
        )
    )

    def extract_stretches(data: Column) -> Column:
        return transform(
            "cuts",
            lambda span: span.withField("data", data.substr(span.start + 1, span.size)),
        )

    return (
        texts.select("owner", "data")
        .dropDuplicates(["owner"])
        .join(slices_by_owner, "owner")
        .select(inline(bind_once(col("data"), extract_stretches)))
        .drop("start", "size")
    )


def _window_start_mask(offsets: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of the start positions where a full window fits within a single text."""
    sizes = np.diff(offsets)
    window_counts = np.maximum(sizes - window + 1, 0)
    run_lengths = np.column_stack([window_counts, sizes - window_counts]).ravel()
    return np.repeat(np.tile([True, False], len(sizes)), run_lengths)


def _find_runs(
    mask: np.ndarray, is_run_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last indices of the true runs in ``mask``, split at ``is_run_start``."""
    boundaries = np.flatnonzero(np.append(is_run_start, True))
    is_selected = mask[boundaries[:-1]]
    return boundaries[:-1][is_selected], boundaries[1:][is_selected] - 1


def _find_minimizers(data: np.ndarray, anchor_bytes: int, choices: int) -> np.ndarray:
    """Return the leftmost minimum-hash position in each sliding window of ``choices`` positions."""
    ranks = leading_bytes(data, min(Q_GRAM_BYTES, anchor_bytes))
    ranks *= np.uint64(0x9E3779B97F4A7C15)
    ranks &= np.uint64(0xFFFFFFFF00000000)
    ranks |= np.arange(len(data), dtype=np.uint64)
    buffer, width = ranks.copy(), 1
    while width < choices:
        step = min(width, choices - width)
        np.minimum(ranks[:-step], ranks[step:], out=buffer[:-step])
        ranks, buffer, width = buffer, ranks, width + step
    return ranks.astype(np.uint32)


def _split_into_stretches(window: int, choices: int, batches: Batches) -> Batches:
    """Split texts into stretches, keyed by anchor hash (``bucket``) and content hash."""
    anchor_bytes = window - choices + 1
    for batch in slice_batches(batches, "data", 2 * SORT_BATCH_BYTES):
        data, offsets = flatten_bytes(batch["data"])
        is_window_start = _window_start_mask(offsets, window)
        if not is_window_start.any():
            continue
        anchors = _find_minimizers(data, anchor_bytes, choices)
        first_idx, last_idx = _find_runs(
            is_window_start, changes(anchors, is_window_start)
        )
        text = data.tobytes()
        q_grams = (
            text[pos : pos + anchor_bytes] for pos in anchors[first_idx].tolist()
        )
        buckets = np.fromiter(map(xxhash.xxh3_64_intdigest, q_grams), np.uint64).view(
            np.int64
        )
        row_idx = offsets.searchsorted(first_idx, "right") - 1
        starts = first_idx - offsets[row_idx]
        # In periodic text the same anchor recurs every few bytes; merge such runs into one stretch.
        first_runs = np.flatnonzero(changes(row_idx, buckets, starts // window))
        run_counts = np.diff(first_runs, append=len(first_idx))
        first_idx, ends = (
            first_idx[first_runs],
            last_idx[first_runs + run_counts - 1] + window,
        )
        contents = (
            text[first:end] for first, end in zip(first_idx.tolist(), ends.tolist())
        )
        yield pa.record_batch(
            {
                "owner": batch["owner"].take(row_idx[first_runs]),
                "start": starts[first_runs].astype(np.int32),
                "size": (ends - first_idx).astype(np.int32),
                "bucket": buckets[first_runs],
                "stretch": list(map(xxhash.xxh3_128_digest, contents)),
                "copies": batch["copies"].take(row_idx[first_runs]),
                "anchors": run_counts.astype(np.int32),
            }
        )


def _find_bucket_repeats(window: int, batches: Batches) -> Batches:
    """Yield each stretch with its repeated ``ranges``, or its text if its bucket is oversized."""
    for batch, bucket_offsets in rebatch_by_group(batches, ["bucket"]):
        row_idx = np.arange(len(batch))
        is_oversized = batch["crowded"].to_numpy(False)
        texts = batch["data"].take(pa.array(row_idx, mask=is_oversized)).fill_null(b"")
        deferred_texts = batch["data"].take(pa.array(row_idx, mask=~is_oversized))
        byte_offsets = flatten_bytes(texts)[1][bucket_offsets]
        chunks = (
            slice(bucket_offsets[start], bucket_offsets[stop])
            for start, stop in chunk_ranges(byte_offsets, SORT_BATCH_BYTES, len(batch))
        )
        copies = batch["copies"].to_numpy()
        ranges = [
            _find_local_repeated_ranges(texts[chunk], copies[chunk], window)
            for chunk in chunks
        ]
        yield pa.record_batch(
            [
                batch["stretch"],
                batch["copies"],
                deferred_texts,
                pa.concat_arrays(ranges),
            ],
            ["stretch", "copies", "crowded_data", "ranges"],
        )


def _find_local_repeated_ranges(
    texts: pa.Array, copies: np.ndarray, window: int
) -> pa.ListArray:
    data, offsets = flatten_bytes(texts)
    pointers = bucket_pointers(data, window)
    row_idx = offsets_to_parent_indices(offsets)
    is_window_start = _window_start_mask(offsets, window)
    occurrences = np.bincount(pointers, copies[row_idx] * is_window_start)
    is_repeated = is_window_start & (occurrences[pointers] > 1)
    first_idx, last_idx = _find_runs(is_repeated, changes(is_repeated, row_idx))
    bounds = (
        np.stack([first_idx, last_idx + window]) - offsets[row_idx[first_idx]]
    ).astype(np.int32)
    ranges = pa.StructArray.from_arrays(list(bounds), ["start", "end"])
    return list_array(first_idx.searchsorted(offsets), ranges)
