"""Document scoring with a context-tree language model and a unigram baseline.

Both models reduce to a lookup table of log probabilities, keyed by a byte in its context or by a
word. A document's score is the sum over its keys. The tables grow with the corpus, so only their
most frequent keys are broadcast. The few remaining keys in each document are looked up with a
join, which is not skewed because it contains no hot keys.
"""

import math
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from coaudience.llm.batches import (
    Batches,
    changes,
    list_array,
    offsets_to_parent_indices,
    slice_batches,
    split_words,
    summed,
)
from coaudience.llm.context_tree import (
    MAX_DEPTH,
    SUBTREE_DEPTH,
    with_gram_probabilities,
    extract_grams,
)
from coaudience.llm.corpus import doc_id, text_or_empty, working_space
from coaudience.shipping import register_module_by_value
from coaudience.workspace import materialize, materialize_with_metrics

register_module_by_value(__name__)

# Broadcast size limit per lookup table, and the size of a row excluding the word's own bytes.
MAX_BROADCAST_BYTES = 24 << 20
ROW_BYTES = 24

# Words are counted and looked up once per slice of this size.
WORD_SLICE_BYTES = 4 << 20

PARTIAL_SCHEMA = """
    doc_id bigint, held_out boolean, n_bytes bigint, n_words bigint, known_words bigint,
    word_score double, rare_words array<string>, gram_score double, rare_grams array<bigint>
"""


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    depth: int = 4,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Train both models on the rows that are not ``held_out``, then score every row's text.

    ASCII letters are lowercased. Besides ``doc_id`` and ``held_out``, the output columns are:

    - ``score``: log10 probability of the text's ``n_bytes`` bytes plus an end-of-text marker,
      using context-tree weighting with contexts of up to ``depth`` bytes;
    - ``bits_per_byte``: the corresponding code length, counting the end marker as a byte;
    - ``base_score``: log10 probability under a unigram model with add-one smoothing, over
      ``n_tokens`` tokens (the words plus the end marker), of which ``n_known`` occur among the
      ``train_tokens``.

    Null text is treated as empty, so only its end marker is scored. Duplicate rows are each used
    for training and scored. A null ``held_out`` is treated as false. With no training data, every
    byte costs eight bits.

    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be between {SUBTREE_DEPTH} and {MAX_DEPTH}")
    is_held_out = lit(False) if held_out is None else held_out.eqNullSafe(True)
    texts = docs.select(doc_id(), is_held_out.alias("held_out"), text_or_empty())
    with working_space(docs) as persist_result:
        gram_counts = materialize(
            _aggregate_key_counts(texts, partial(_count_grams, depth), "bigint")
        )
        gram_probs = materialize(with_gram_probabilities(gram_counts, depth))
        word_counts, metrics = materialize_with_metrics(
            _aggregate_key_counts(texts, _count_words, "string"),
            words="zeroifnull(sum(trained))",
            distinct="count_if(trained > 0)",
        )
        n_train_docs = texts.where("NOT held_out").count()
        n_train_tokens = metrics["words"] + n_train_docs
        smoothed_total = n_train_tokens + metrics["distinct"] + (n_train_docs > 0) + 1
        word_probs = word_counts.withColumn(
            "log10p", log10((col("trained") + 1) / smoothed_total)
        )
        return persist_result(
            _sum_key_scores(
                texts, word_probs, gram_probs, depth, max_broadcast_bytes
            ).selectExpr(
                "doc_id",
                "held_out",
                "n_words + 1 AS n_tokens",
                f"known_words + {int(n_train_docs > 0)} AS n_known",
                f"{n_train_tokens}L AS train_tokens",
                f"word_score + log10({n_train_docs + 1} / {smoothed_total}) AS base_score",
                "gram_score AS score",
                "n_bytes",
                f"-gram_score / {math.log10(2)}D / (n_bytes + 1) AS bits_per_byte",
            )
        )


def _aggregate_key_counts(texts: DataFrame, count_fn, key_type: str) -> DataFrame:
    """Count each ``key`` in the training texts (``trained``) and in all texts (``uses``)."""
    partial_counts = texts.mapInArrow(
        lambda batches: summed(count_fn(batches), ["key"]),
        f"key {key_type}, trained bigint, uses bigint",
    )
    return partial_counts.groupBy("key").agg(
        F.sum("trained").alias("trained"), F.sum("uses").alias("uses")
    )


def _count_grams(depth: int, batches: Batches):
    for batch in slice_batches(batches, "text"):
        grams, offsets = extract_grams(pc.ascii_lower(batch["text"]), depth)
        is_train = np.repeat(~batch["held_out"].to_numpy(False), np.diff(offsets))
        flagged_grams = np.sort(grams << 1 | is_train)
        run_starts = np.flatnonzero(changes(flagged_grams >> 1))
        yield pa.table(
            {
                "key": flagged_grams[run_starts] >> 1,
                "trained": np.add.reduceat(flagged_grams & 1, run_starts),
                "uses": np.diff(run_starts, append=len(flagged_grams)),
            }
        )


def _count_words(batches: Batches):
    for batch in slice_batches(batches, "text", WORD_SLICE_BYTES):
        unique_words, codes, offsets = split_words(pc.ascii_lower(batch["text"]))
        is_train = np.repeat(~batch["held_out"].to_numpy(False), np.diff(offsets))
        train_counts = np.bincount(codes[is_train], minlength=len(unique_words))
        counts = np.bincount(codes, minlength=len(unique_words))
        yield pa.table(
            {"key": unique_words, "trained": train_counts, "uses": counts}
        ).filter(counts > 0)


def _sum_key_scores(
    texts: DataFrame,
    word_probs: DataFrame,
    gram_probs: DataFrame,
    depth: int,
    max_broadcast_bytes: int,
) -> DataFrame:
    """Sum each row's word and n-gram scores, broadcasting frequent keys and joining the rest."""
    heads = texts.sparkSession.sparkContext.broadcast(
        (
            _collect_most_frequent(
                word_probs, octet_length("key"), max_broadcast_bytes
            ),
            _collect_most_frequent(gram_probs, 0, max_broadcast_bytes),
        )
    )
    partial_scores = texts.mapInArrow(
        partial(_score_by_broadcast, depth, heads), PARTIAL_SCHEMA
    )
    scored_docs = materialize(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    heads.destroy()
    return (
        scored_docs.drop("rare_words", "rare_grams")
        .join(_score_by_join(scored_docs, "rare_words", word_probs), "row", "left")
        .join(_score_by_join(scored_docs, "rare_grams", gram_probs), "row", "left")
        .withColumn("known_words", expr("known_words + zeroifnull(rare_words.known)"))
        .withColumn("word_score", expr("word_score + zeroifnull(rare_words.score)"))
        .withColumn("gram_score", expr("gram_score + zeroifnull(rare_grams.score)"))
    )


def _collect_most_frequent(
    key_probs: DataFrame, key_bytes: Column | int, max_bytes: int
) -> pa.Table:
    """Collect the most frequent keys, in whole frequency buckets, up to ``max_bytes``."""
    frequency_bucket = floor(4 * log2("uses"))
    bucket_sizes = (
        key_probs.groupBy(frequency_bucket)
        .agg(F.sum(lit(key_bytes) + ROW_BYTES))
        .collect()
    )
    cutoff, total_bytes = -1, 0
    for bucket, size in sorted(bucket_sizes, reverse=True):
        total_bytes += size
        if total_bytes > max_bytes:
            cutoff = bucket
            break
    frequent_keys = key_probs.where(frequency_bucket > cutoff).selectExpr(
        "key", "trained > 0 AS known", "log10p"
    )
    return frequent_keys.toArrow().combine_chunks()


def _score_by_join(docs: DataFrame, keys_col: str, key_probs: DataFrame) -> DataFrame:
    """Return the total ``score`` and ``known`` count of the keys in ``keys_col`` per ``row``."""
    totals = expr("struct(sum(log10p) AS score, count_if(trained > 0) AS known)").alias(
        keys_col
    )
    lookup_keys = docs.select("row", explode(keys_col).alias("key"))
    return lookup_keys.join(key_probs, "key").groupBy("row").agg(totals)


def _score_by_broadcast(depth: int, heads: Broadcast, batches: Batches) -> Batches:
    word_probs, gram_probs = heads.value
    gram_index = pd.Index(gram_probs["key"].to_numpy())
    # Missing keys get index -1, which selects the appended 0.
    gram_scores, word_scores, word_is_known = (
        np.append(column.to_numpy(), 0)
        for column in (gram_probs["log10p"], word_probs["log10p"], word_probs["known"])
    )

    def score_words(texts: pa.Array) -> dict:
        unique_words, codes, offsets = split_words(texts)
        matched_codes = (
            pc.index_in(word_probs["key"], value_set=unique_words)
            .fill_null(-1)
            .to_numpy()
        )
        lookup_idx = np.full(len(unique_words) + 1, -1)
        lookup_idx[matched_codes] = np.arange(len(matched_codes))
        lookup_idx = lookup_idx[codes]
        doc_idx = offsets_to_parent_indices(offsets)
        rare_idx = np.flatnonzero(lookup_idx < 0)
        return {
            "n_words": np.diff(offsets).astype(np.int64),
            "known_words": np.bincount(
                doc_idx, word_is_known[lookup_idx], len(texts)
            ).astype(np.int64),
            "word_score": np.bincount(
                doc_idx, word_scores[lookup_idx], len(texts)
            ).astype(float),
            "rare_words": list_array(
                rare_idx.searchsorted(offsets), unique_words.take(codes[rare_idx])
            ),
        }

    def score_grams(texts: pa.Array) -> dict:
        keys, offsets = extract_grams(texts, depth)
        lookup_idx = gram_index.get_indexer(keys)
        rare_idx = np.flatnonzero(lookup_idx < 0)
        return {
            "gram_score": np.add.reduceat(gram_scores[lookup_idx], offsets[:-1]),
            "rare_grams": list_array(rare_idx.searchsorted(offsets), keys[rare_idx]),
        }

    for batch in slice_batches(batches, "text", WORD_SLICE_BYTES):
        texts = pc.ascii_lower(batch["text"])
        n_bytes = pc.binary_length(texts).cast(pa.int64())
        base_cols = {
            "doc_id": batch["doc_id"],
            "held_out": batch["held_out"],
            "n_bytes": n_bytes,
        }
        for chunk in slice_batches(
            [pa.record_batch(base_cols | score_words(texts) | {"text": texts})], "text"
        ):
            passthrough_cols = {name: chunk[name] for name in chunk.column_names[:-1]}
            yield pa.record_batch(passthrough_cols | score_grams(chunk["text"]))
