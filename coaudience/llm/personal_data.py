"""Mask PII and the terms that could re-identify it, using only built-in Spark functions.

Regex patterns detect *protected entities*: email addresses, IP addresses, card and phone numbers.
Masking them is not enough if a nearby word, such as a rare surname, identifies the same entity. As
in C-sanitisation (Sánchez and Batet, 2016), a term t *discloses* the share PMI(c; t) / IC(c) of an
entity c, with all probabilities estimated from document frequencies in the corpus:

    IC(c) = log(N / n(c))        PMI(c; t) = log(N * n(c, t) / (n(c) * n(t)))

Here n(c, t) counts documents with t near c. A term above the disclosure threshold is generalised to
its prefix if that prefix is common enough to be safe, and fully redacted otherwise.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    element_at,
    explode,
    expr,
    forall,
    greatest,
    inline,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from coaudience.llm.corpus import (
    bind_once,
    doc_id,
    fingerprint,
    skew_safe_join,
    text_or_empty,
    working_space,
)
from coaudience.workspace import materialize

TERM_PATTERN = r"[\p{L}\p{M}]++"


def _digit_count(value: Column) -> Column:
    return regexp_count(value, lit("[0-9]"))


def _is_ip_address(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(octets, lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True))


def _is_card_number(value: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    reversed_digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0)
    checksum = aggregate(
        transform(reversed_digits, luhn_value), lit(0), lambda a, b: a + b
    )
    return _digit_count(value).between(16, 19) & (checksum % 10 == 0)


@dataclass(frozen=True)
class Detector:
    """A regex pattern and a validator for its matches. Invalid matches are discarded entirely."""

    pattern: str
    accepts: Callable[[Column], Column]


# The patterns neither recurse nor restart inside a run, so very long runs take linear time.
DETECTORS = {
    "email": Detector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": Detector(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address),
    "card": Detector(r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": Detector(
        r"\+[0-9][\x20().0-9-]+[0-9]", lambda value: _digit_count(value).between(8, 15)
    ),
}

# Every valid match contains this pattern, so texts without it can skip PII detection.
PII_PREFILTER_PATTERN = (
    r"[@+0-9](?:(?<=[@+])|\.[0-9]++\.[0-9]++\.[0-9]|(?:[\x20-]?[0-9]){15})"
)

SPAN_KINDS = (*DETECTORS, "term")
SPANS_TYPE = "array<struct<kind:string, start:int, end:int>>"


@dataclass(frozen=True)
class DisclosureConfig:
    """Disclosure threshold, context window size, and prefix length for generalised terms."""

    max_share: float = 0.9
    context_chars: int = 80
    stem_chars: int = 3


def personal_data_spans(
    docs: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, its sanitised ``text``, and the ``spans`` that were masked.

    A span has a ``kind``, and a ``start`` and exclusive ``end`` in code points of the original.
    Spans are sorted by kind, in `SPAN_KINDS` order, and then by start. Entities of different kinds
    may overlap or coincide; all are listed, and the text they cover is replaced once.

    A disclosing term is masked throughout each document in which it appears near the entity.
    Documents without an entity are unchanged, including null and empty texts. Duplicate rows
    each count as a document and get the same result.

    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    sanitised_df = _sanitise_rows(docs.select(doc_id(), "text"), config)
    return sanitised_df.select("row.doc_id", "text", "spans")


def sanitise_documents(
    docs: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return all rows and columns, with ``text`` sanitised as in `personal_data_spans`."""
    sanitised_df = _sanitise_rows(docs, config)
    return sanitised_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _sanitise_rows(docs: DataFrame, config: DisclosureConfig) -> DataFrame:
    """Return each input ``row`` as a struct, with its sanitised ``text`` and masked ``spans``."""
    rows = docs.select(struct("*").alias("row"), "text")
    may_contain_pii = text_or_empty().rlike(PII_PREFILTER_PATTERN)
    candidates = rows.filter(may_contain_pii).withColumn("key", fingerprint("text"))
    with working_space(docs) as materialize_result:
        texts = materialize(
            candidates.groupBy("key").agg(
                any_value("text").alias("text"), count("*").alias("copies")
            )
        )
        mentions = materialize(_detect_mentions(texts, config.context_chars))
        terms = materialize(_find_disclosing_terms(docs, mentions, config))
        masks = mentions.selectExpr(
            "key", "kind", "start", "end", "'[' || kind || ']' AS mask"
        )
        edits = materialize_result(
            _build_edits(masks.unionByName(_find_term_spans(texts, terms)))
        )
    masked_df = candidates.join(edits, "key", "left").select(
        "row",
        when(col("edits").isNull(), col("text"))
        .otherwise(_apply_edits())
        .alias("text"),
        coalesce("spans", array()).alias("spans"),
    )
    unchanged_df = rows.filter(~may_contain_pii).withColumn(
        "spans", array().cast(SPANS_TYPE)
    )
    return masked_df.unionByName(unchanged_df)


def _find_matches(
    texts: DataFrame, patterns: dict[str, str], context_chars: int = 0
) -> DataFrame:
    """Find the leftmost non-overlapping matches of each ``kind`` in the text of each ``key``.

    Spark's regex extraction does not return offsets, so they are computed as a running sum of the
    lengths of the matches and the gaps between them. The gaps also provide the ``context``.
    """

    def extract_matches(kind: str, pattern: str) -> Column:
        def build_match_structs(gaps: Column) -> Column:
            return transform(
                regexp_extract_all("text", lit(pattern), 0),
                lambda value, index: struct(
                    lit(kind).alias("kind"),
                    index.alias("number"),
                    value.alias("value"),
                    (F.length(gaps[index]) + F.length(value)).alias("advance"),
                    _extract_context(gaps[index], gaps[index + 1], context_chars).alias(
                        "context"
                    ),
                ),
            )

        return bind_once(split("text", pattern), build_match_structs)

    all_matches = concat(
        *(extract_matches(kind, pattern) for kind, pattern in patterns.items())
    )
    end = (
        F.sum("advance")
        .over(Window.partitionBy("key", "kind").orderBy("number"))
        .cast("int")
    )
    return (
        texts.select(*texts.drop("text").columns, inline(all_matches))
        .withColumn("end", end)
        .withColumn("start", col("end") - F.length("value"))
        .drop("number", "advance")
    )


def _extract_context(before: Column, after: Column, context_chars: int) -> Column:
    """Return up to ``context_chars`` characters on each side, dropping truncated terms."""
    if not context_chars:
        return lit("")
    left = F.right(concat(lit(" "), before), lit(context_chars + 1))
    right = F.left(concat(after, lit(" ")), lit(context_chars + 1))
    return regexp_replace(
        concat_ws(" ", left, right), rf"\A{TERM_PATTERN}|{TERM_PATTERN}\z", ""
    )


def _detect_mentions(texts: DataFrame, context_chars: int) -> DataFrame:
    patterns = {kind: detector.pattern for kind, detector in DETECTORS.items()}
    validity_checks = (
        (col("kind") == kind) & detector.accepts(col("value"))
        for kind, detector in DETECTORS.items()
    )
    return _find_matches(texts, patterns, context_chars).filter(
        reduce(operator.or_, validity_checks)
    )


def _distinct_terms(text_col: str) -> Column:
    terms = regexp_extract_all(lower(text_col), lit(TERM_PATTERN), 0)
    return explode(array_distinct(terms)).alias("term")


def _find_disclosing_terms(
    docs: DataFrame, mentions: DataFrame, config: DisclosureConfig
) -> DataFrame:
    """Return each ``term`` above the disclosure threshold and its ``mask``, per text ``key``."""
    stem = F.left("term", lit(config.stem_chars)).alias("stem")
    term_counts = materialize(
        docs.select(_distinct_terms("text"))
        .groupBy("term")
        .agg(count("*").alias("n_term"))
    )
    # A stem's most frequent term gives a lower bound on the stem's document frequency.
    stem_counts = term_counts.groupBy(stem).agg(F.max("n_term").alias("n_stem"))

    entity = fingerprint("kind", lower("value")).alias("entity")
    text_entities = mentions.select("key", "copies", entity).distinct()
    entity_counts = text_entities.groupBy("entity").agg(
        F.sum("copies").alias("n_entity")
    )
    context_terms = mentions.select(
        "key", "copies", entity, _distinct_terms("context")
    ).distinct()
    pair_counts = context_terms.groupBy("entity", "term").agg(
        F.sum("copies").alias("n_pair")
    )

    n_docs = f"{docs.count()}D"
    threshold = f"{config.max_share}D * ln({n_docs} / n_entity)"
    disclosing_pairs = (
        skew_safe_join(pair_counts, entity_counts, "entity")
        .join(term_counts, "term")
        .filter(f"ln({n_docs} * n_pair / n_entity / n_term) > {threshold}")
    )
    # A stem's PMI with an entity is bounded by the stem's own information content.
    stem_is_safe = f"ln({n_docs} / n_stem) <= {threshold} AND stem <> term"
    pairs_with_stems = skew_safe_join(
        disclosing_pairs.select("*", stem), stem_counts, "stem"
    )
    return (
        context_terms.join(pairs_with_stems, ["entity", "term"])
        .groupBy("key", "term", "stem")
        .agg(expr(f"if(every({stem_is_safe}), stem || '…', '[term]') AS mask"))
    )


def _find_term_spans(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Find all occurrences of each text's ``terms``. A 64-bit Bloom filter reduces shuffle size."""
    term_bit = "shiftleft(1L, pmod(hash(term), 64))"
    bloom_filters = terms.groupBy("key").agg(expr(f"bit_or({term_bit}) AS wanted"))
    return (
        _find_matches(texts.join(bloom_filters, "key"), {"term": TERM_PATTERN})
        .withColumn("term", lower("value"))
        .filter(f"wanted & {term_bit} <> 0")
        .join(terms, ["key", "term"])
        .select("key", "kind", "start", "end", "mask")
    )


def _build_edits(spans: DataFrame) -> DataFrame:
    """Collect ``spans`` and ``edits`` per ``key``. Each edit copies a gap and appends a mask."""
    ranked_spans = spans.withColumn(
        "rank", array_position(lit(list(SPAN_KINDS)), col("kind"))
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("start", desc("end"), "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans_expr = "collect_list(struct(rank, struct(kind, start, end) AS span))"
    edits_expr = (
        "collect_list(struct(end, covered, start, mask)) FILTER (WHERE end > covered)"
    )
    return (
        ranked_spans.withColumn(
            "covered", zeroifnull(F.max("end").over(preceding_window))
        )
        .filter("end > covered OR kind <> 'term'")
        .groupBy("key")
        .agg(
            expr(f"sort_array({spans_expr}).span AS spans"),
            expr(f"sort_array({edits_expr}) AS edits"),
        )
    )


def _apply_edits() -> Column:
    """Apply ``edits`` to ``text``, using a character array to avoid rescanning for each offset."""

    def build_masked_text(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            length = greatest(end - start, lit(0))
            return concat_ws("", F.slice(characters, start + 1, length))

        parts = transform(
            "edits",
            lambda edit: concat(slice_text(edit.covered, edit.start), edit.mask),
        )
        suffix = slice_text(element_at("edits", -1).end, size(characters))
        return concat_ws("", parts, suffix)

    return bind_once(split("text", ""), build_masked_text)
