"""Small test corpora with edge cases. All texts, names and numbers are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.helpers import arrow_to_rows, table

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    row node label group key size score spans kept copies rank length offset start end words data
    owner guess held_out doc_key turn n piece failures lines count target stratum dotted.name
""".split()


def generate_text(
    num_words,
    seed,
    syllables=("ka", "lo", "mi", "tren", "su", "va", "po", "dé", "ri", "ñu"),
):
    """Generate ``num_words`` random words, varied enough to avoid long accidental repeats."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edited(text, num_edits, seed):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_documents():
    """Return edge cases: nulls in each column, empty to huge texts, ties, duplicate rows and IDs."""
    typical_text = generate_text(120, "ordinary")
    return [
        (1, None, "xx", "a"),
        (2, "", "xx", "a"),
        (3, " \t\n\x0b\x0c\r", None, "b"),
        (4, "word", "xx", None),
        (5, "  WORD\n", "xx", "b"),
        (6, "one two\tthree four", "xx", "b"),
        (
            7,
            "İstanbul ΣΊΣΥΦΟΣ 😀\xa0x\x00y \x1c 中文 é   it's <|endoftext|>",
            "xx",
            "é",
        ),
        (8, typical_text, "xx", "a"),
        (8, typical_text, "xx", "a"),
        (8, generate_text(90, "same id"), "xx", "c"),
        (None, typical_text, "xx", "c"),
        (None, generate_text(80, "no id"), None, None),
        (None, None, None, None),
        (-5, generate_text(60_000, "very long"), "xx", "a"),
        (9, "z" * 100_000, "xx", "c"),
        (10, "again and again " * 3000, "xx", "c"),
        (2**62, "12 34 -- ??", "xx", ""),
    ]


def make_documents(texts, first_id=100):
    return [(first_id + index, text, "xx", "a") for index, text in enumerate(texts)]


def with_conflicting_columns(df):
    extra_cols = (name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns)
    return df.select("*", *(lit("extra").alias(name) for name in extra_cols))


def create_documents_df(spark, documents):
    """Create a three-partition documents DataFrame with extra columns to test name collisions."""
    return with_conflicting_columns(
        table(spark, documents, DOCUMENT_SCHEMA).repartition(3)
    )


def read_document_rows(data_dir):
    columns = ["doc_id", "text", "lang", "source"]
    return arrow_to_rows(
        pq.read_table(f"{data_dir}/documents.parquet", columns=columns)
    )
