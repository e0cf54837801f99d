"""Mixing sources to target weights by Pareto order sampling (Rosén, 1997).

If a source's target is 1.4 times its size, every document is included at least once. The remaining
0.4 is sampled without replacement, favoring lexically diverse documents over repetitive ones. The
sample size is a fixed number of documents, whereas the target is a word count, so the sample is
stratified by document length to control both.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    try_divide,
    try_element_at,
    when,
)

from coaudience.llm.corpus import (
    doc_id,
    fingerprint,
    skew_safe_join,
    text_or_empty,
    text_to_words,
    working_space,
)
from coaudience.llm.scan import prefix_scan
from coaudience.operators.ranking import with_global_rank
from coaudience.workspace import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

STRATA_PER_DOUBLING = 4

# ``variety`` is a document's type-token ratio, scaled to an integer so that sums are exact.
VARIETY_STEPS = 1000

# Approximate number of documents from a stratum that one task ranks.
RANKING_GROUP_SIZE = 256

# Rounds each sample size, carrying the error from a source's longest stratum to its shortest.
SAMPLE_SIZES = """
    aggregate(
        sort_array(strata, false),
        named_struct('owed', 0D, 'sizes', cast(map() AS map<int, bigint>)),
        (so_far, s) -> transform(
            array(greatest(0, least(s.documents, floor((s.words + so_far.owed) / s.mean + 0.5)))),
            n -> named_struct(
                'owed', so_far.owed + s.words - n * s.mean,
                'sizes', map_concat(so_far.sizes, map(s.length_class, n))))[0]
    ).sizes
"""


def round_robin_weights(pattern: Sequence[float]) -> Weighting:
    """Assign the weights in ``pattern`` round-robin to sources sorted by name, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_global_rank(sources, [asc_nulls_last("source")], "place", start=0)
        weights = array(*(lit(float(weight)) for weight in pattern))
        return ranked.withColumn("weight", weights[col("place") % len(pattern)]).drop(
            "place"
        )

    return add_weights


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name. Unlisted and null sources get ``default_weight``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        entries = (
            lit(item)
            for name, weight in weights.items()
            for item in (name, 1.0 * weight)
        )
        source_weight = try_element_at(create_map(*entries), col("source"))
        return sources.withColumn(
            "weight", coalesce(source_weight, lit(float(default_weight)))
        )

    return add_weights


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    volume: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    A budget of ``volume`` times the corpus word count is split across sources by weight. Each
    target is capped at ``max_copies`` times the source's size, and the excess is redistributed.
    Columns: ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``, ``taken``
    words, ``source``, ``copies``, and the document's ``inclusion`` probability for an extra copy.

    A null source is treated as a source of its own. Null texts and texts with no words have size 0
    and are never sampled. Duplicate rows are each counted; they tie on rank, so the sample cutoff
    may fall between them. The result depends only on the rows and the seed, not on row order or
    partitioning.

    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    return _build_mix_plan(docs, weighting, volume, max_copies, seed).drop("doc_key")


def resample_documents(
    docs: DataFrame,
    weighting: Weighting,
    volume: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each row as many times as `mix_sources` specifies. Copies keep their id.

    If only some of the rows with the same id, text and source are sampled, it is unspecified
    which of them get the extra copy.
    """
    plan = _build_mix_plan(docs, weighting, volume, max_copies, seed)
    copy_counts = plan.groupBy("doc_key").agg(
        expr("min(copies) AS copies"),
        expr("count(*) AS repeats"),
        expr("sum(copies) - count(*) * min(copies) AS further"),
    )
    keyed_docs = docs.select(_doc_key(), struct("*").alias("row"))
    docs_with_counts = skew_safe_join(
        keyed_docs, copy_counts.select("doc_key", "copies"), "doc_key"
    )
    resampled = docs_with_counts.select(
        explode(array_repeat("row", "copies")).alias("row")
    )
    extra_counts = copy_counts.filter("further > 0")
    if not extra_counts.isEmpty():
        resampled = resampled.union(
            _select_extra_copies(skew_safe_join(keyed_docs, extra_counts, "doc_key"))
        )
    return resampled.select("row.*")


def _select_extra_copies(docs: DataFrame) -> DataFrame:
    """Select exactly ``further`` rows per ``doc_key``, numbering them across salted buckets."""
    salt_expr = (
        f"pmod(xxhash64(place), ceil(repeats / {RANKING_GROUP_SIZE})) AS section"
    )
    indexed = materialize(docs.withColumn("place", monotonically_increasing_id()))
    salted = indexed.selectExpr("*", salt_expr, "1 AS one")
    numbered = prefix_scan(
        salted, "doc_key", "section", ["place"], ahead=("sum", "one")
    )
    return numbered.filter("ahead < further").select("row")


def _doc_key() -> Column:
    return fingerprint(doc_id(), text_or_empty(), "source").alias("doc_key")


def _build_mix_plan(
    docs: DataFrame, weighting: Weighting, volume: float, max_copies: int, seed: int
) -> DataFrame:
    if volume < 0 or max_copies < 1:
        raise ValueError("need a volume of at least 0, and at least one copy")
    with working_space(docs) as persist_result:
        doc_stats = materialize(_measured(docs))
        strata = materialize(
            doc_stats.groupBy("stratum").agg(
                count("*").alias("documents"),
                F.sum("size").alias("words"),
                F.sum("variety").alias("varieties"),
                expr("sum(variety * size) AS varied_words"),
            )
        )
        sources = strata.groupBy("stratum.origin").agg(
            F.sum("words").alias("source_size"),
            expr("sum(varied_words) / greatest(sum(words), 1) AS usual_variety"),
        )
        weighted_sources = weighting(sources.selectExpr("*", "origin.source AS source"))
        design = _build_sampling_design(
            strata, _with_targets(weighted_sources, volume, max_copies)
        )
        return persist_result(
            _draw_pareto_sample(skew_safe_join(doc_stats, design, "stratum"), seed)
        )


def _measured(docs: DataFrame) -> DataFrame:
    """Compute each row's word count, type-token ratio and stratum.

    The source is wrapped in a struct to make it a null-safe join key.
    """
    words = text_to_words(text_or_empty()).alias("words")
    length_class_expr = f"int({STRATA_PER_DOUBLING} * log2(size + 1)) AS length_class"
    return (
        docs.select(doc_id(), _doc_key(), struct("source").alias("origin"), words)
        .selectExpr(
            "*",
            "bigint(size(words)) AS size",
            "size(array_distinct(words)) AS different",
        )
        .selectExpr(
            "doc_id",
            "doc_key",
            "size",
            f"{VARIETY_STEPS}L * different div greatest(size, 1) AS variety",
            f"struct(origin, {length_class_expr}) AS stratum",
        )
    )


def _with_targets(sources: DataFrame, volume: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    Increases the words per unit of weight until no further source reaches its cap.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining_budget = F.sum("source_size") * float(volume) - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        (next_level,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level * (1 + 1e-12):
            return sources.withColumn("target", least(weight * level, cap))
        level = next_level


def _build_sampling_design(strata: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute guaranteed copies (``certain``), ``sample_size`` and coefficients per stratum.

    The inclusion probability is ``base + slope * variety``. It stays between 0 and 1, and its
    word-weighted mean over a source equals the fractional part of that source's sampling rate.
    """
    coefficients = (
        sources.selectExpr("*", "target / greatest(source_size, 1) AS rate")
        .selectExpr("*", "floor(rate) AS certain", "rate - floor(rate) AS fraction")
        .selectExpr("*", f"least(fraction, 1 - fraction) / {VARIETY_STEPS} AS slope")
        .selectExpr("*", "fraction - slope * usual_variety AS base")
    )
    expected_counts = coefficients.join(
        strata.selectExpr("*", "stratum.*"), "origin"
    ).selectExpr(
        "*",
        "base * words + slope * varied_words AS expected_words",
        "base * documents + slope * varieties AS expected_documents",
    )
    summary_expr = """
        named_struct(
            'length_class', length_class,
            'documents', documents,
            'words', expected_words,
            'mean', greatest(1, try_divide(expected_words, expected_documents)))
    """
    source_cols = ["source_size", "target", "certain", "base", "slope"]
    return (
        expected_counts.groupBy("origin", *source_cols)
        .agg(collect_list(expr(summary_expr)).alias("strata"))
        .selectExpr("*", f"{SAMPLE_SIZES} AS sizes")
        .selectExpr("origin", *source_cols, "sizes", "inline(strata)")
        .selectExpr(
            "struct(origin, length_class) AS stratum",
            *source_cols,
            "documents",
            "sizes[length_class] AS sample_size",
        )
    )


def _draw_pareto_sample(docs: DataFrame, seed: int) -> DataFrame:
    """Add one copy of the ``sample_size`` documents with the lowest Pareto rank in each stratum."""
    uniform_expr = (
        f"(shiftrightunsigned(xxhash64({int(seed)}L, doc_key), 12) + 0.5D) / pow(2, 52)"
    )
    # The Pareto rank is q = a / b, the random odds over the inclusion odds. q / (1 + q) sorts the
    # same way but is spread over [0, 1], so a large stratum can be split into equal-width buckets.
    ranked = materialize(
        docs.selectExpr(
            "*", "base + slope * variety AS inclusion", f"{uniform_expr} AS u"
        )
        .selectExpr("*", "u * (1 - inclusion) AS a", "(1 - u) * inclusion AS b")
        .selectExpr("*", "if(slope = 0, u, a / (a + b)) AS rank")
        .selectExpr(
            "*",
            f"floor(rank * documents / {RANKING_GROUP_SIZE}) AS section",
            "1 AS one",
        )
        .drop("u", "a", "b", "base", "slope", "variety", "documents")
    )
    numbered = prefix_scan(
        ranked, "stratum", "section", ["rank", "doc_key"], ahead=("sum", "one")
    )
    copies_expr = "if(size = 0, 0, certain + if(ahead < sample_size, 1, 0))"
    return numbered.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        f"size * {copies_expr} AS taken",
        "stratum.origin.source AS source",
        f"int({copies_expr}) AS copies",
        "inclusion",
        "doc_key",
    )
