"""Language identification by cosine similarity between character trigram hypervectors."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    struct,
    xxhash64,
)

from coaudience.llm.batches import Batches, slice_batches, summed
from coaudience.llm.corpus import limit_arrow_batch_size, doc_id, text_or_empty
from coaudience.llm.hypervectors import (
    WORD_BITS,
    bundle_profiles,
    count_trigrams,
    build_letter_table,
)
from coaudience.shipping import register_module_by_value
from coaudience.workspace import get_parallelism

register_module_by_value(__name__)

UNDETERMINED = "und"

# Caps the prototype matrix sent to every task: 8 MB at the default number of dimensions.
MAX_LANGUAGES = 500

# Each language's trigrams are hashed into this many buckets, bundled in parallel, then summed.
PARTS_PER_LANGUAGE = 32
SUM_OF_PARTS = """
    aggregate(slice(parts, 2, size(parts)), parts[0], (a, b) -> zip_with(a, b, (x, y) -> x + y))
"""

# Batch limits for one matrix multiplication, whose cost scales with texts * distinct trigrams.
PROFILE_BATCH_ROWS = 128
PROFILE_BATCH_BYTES = 1 << 19


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted ``languages`` and their ``prototypes``, one L2-normalized row per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def learn(cls, docs: DataFrame, dimensions: int = 2048) -> "LanguageProfiles":
        """Train one prototype per ``lang`` by bundling the trigrams of all its texts.

        Rows with no language or no letters are ignored. Duplicate rows are each counted.
        """
        if dimensions < 3 * WORD_BITS or dimensions % WORD_BITS:
            raise ValueError(
                f"dimensions must be a multiple of {WORD_BITS}, three at least"
            )
        limit_arrow_batch_size(docs.sparkSession)
        gram_bucket = pmod(xxhash64("gram"), lit(PARTS_PER_LANGUAGE))
        prototype_rows = (
            docs.filter("lang IS NOT NULL AND text IS NOT NULL")
            .select("lang", "text")
            .mapInArrow(_count_grams, "lang string, gram bigint, count bigint")
            .groupBy("lang", "gram")
            .agg(F.sum("count").alias("count"))
            .repartition(get_parallelism(docs.sparkSession), "lang", gram_bucket)
            .mapInArrow(
                partial(_bundle_parts, dimensions), "lang string, part array<double>"
            )
            .groupBy("lang")
            .agg(collect_list("part").alias("parts"))
            .selectExpr("lang", f"{SUM_OF_PARTS} AS prototype")
            .orderBy("lang")
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(prototype_rows) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
        prototypes = np.array([row.prototype for row in prototype_rows]).reshape(
            -1, dimensions
        )
        prototypes /= np.linalg.norm(prototypes, axis=1, keepdims=True)
        return cls(tuple(row.lang for row in prototype_rows), prototypes)

    def guess(self, text: Column) -> Column:
        """Return a struct of the nearest language, ``lang_pred``, and its cosine ``score``.

        Ties are broken alphabetically. If the text is null or has no letters, or no language was
        trained, the prediction is ``und`` with score 0. Scores range from 0 to 1 and increase with
        text length.
        """
        labels = pa.array([UNDETERMINED, *self.languages])
        prototypes = self.prototypes

        @arrow_udf("struct<lang_pred: string, score: double>")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            letters = build_letter_table()
            for texts in batches:
                cosines = np.concatenate(
                    list(_cosine_similarities(texts.fill_null(""), letters, prototypes))
                )
                predictions = [
                    labels.take(cosines.argmax(axis=1)),
                    cosines.max(axis=1).clip(0, 1),
                ]
                yield pa.StructArray.from_arrays(predictions, ["lang_pred", "score"])

        # Stop the optimizer from evaluating the UDF once for a filter and again for a projection.
        return predict_language.asNondeterministic()(text)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row; see `LanguageProfiles.guess`.

    Predictions depend only on the text, so duplicate rows get the same result.

    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    limit_arrow_batch_size(docs.sparkSession)
    predictions = docs.select(doc_id(), profiles.guess(text_or_empty()).alias("guess"))
    return predictions.select("doc_id", "guess.*")


def filter_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_z_score: float = 3.0
) -> DataFrame:
    """Drop rows that match no trained language, and fill a null ``lang`` with the prediction.

    A row is dropped if its language is undetermined, or if its score is less than ``min_z_score``
    standard deviations above that of a random vector.
    """
    limit_arrow_batch_size(docs.sparkSession)
    min_score = min_z_score / profiles.prototypes.shape[1] ** 0.5
    lang = coalesce("row.lang", "guess.lang_pred")
    return (
        docs.select(
            struct("*").alias("row"), profiles.guess(text_or_empty()).alias("guess")
        )
        .filter(
            (col("guess.lang_pred") != UNDETERMINED) & (col("guess.score") >= min_score)
        )
        .select(col("row").withField("lang", lang).alias("row"))
        .select("row.*")
    )


def _cosine_similarities(
    texts: pa.Array, letters: np.ndarray, prototypes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the cosine similarities between each text and each prototype.

    An extra first column represents ``und`` and is the argmax only for texts with no trigrams.
    """
    batch = pa.record_batch({"text": texts})
    for chunk in slice_batches(
        [batch], "text", PROFILE_BATCH_BYTES, PROFILE_BATCH_ROWS
    ):
        grams, counts = count_trigrams(chunk["text"], np.arange(len(chunk)), letters)
        profiles = bundle_profiles(grams, counts, prototypes.shape[1])
        profiles /= np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1)
        undetermined_scores = np.where(counts.any(axis=1), -2.0, 0.0)
        yield np.column_stack([undetermined_scores, profiles @ prototypes.T]).round(12)


def _count_grams(batches: Batches) -> Batches:
    letters = build_letter_table()

    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        languages = batch["lang"].dictionary_encode()
        grams, counts = count_trigrams(
            batch["text"], languages.indices.to_numpy(), letters
        )
        lang_idx, gram_idx = np.nonzero(counts)
        labels = languages.dictionary.take(lang_idx)
        return pa.table(
            {
                "lang": labels,
                "gram": grams[gram_idx],
                "count": counts[lang_idx, gram_idx],
            }
        )

    return summed(
        map(count_batch, slice_batches(batches, "text", PROFILE_BATCH_BYTES)),
        ["lang", "gram"],
    )


def _bundle_parts(dimensions: int, batches: Batches) -> Batches:
    partial_sums = {}
    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            lang_rows = batch.filter(pc.equal(batch["lang"], language))
            (profile,) = bundle_profiles(
                lang_rows["gram"].to_numpy(),
                lang_rows["count"].to_numpy()[None],
                dimensions,
            )
            partial_sums[language] = partial_sums.get(language, 0) + profile
    if partial_sums:
        yield pa.record_batch(
            {"lang": list(partial_sums), "part": list(partial_sums.values())}
        )
