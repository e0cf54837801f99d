"""Tests that scanning token files for separators recovers the original document lengths."""

from itertools import accumulate
from urllib.parse import quote

import numpy as np
import pytest

from coaudience import cli
from coaudience.llm.__main__ import JOBS
from coaudience.llm.token_files import document_token_counts, list_token_files
from tests.helpers import assert_same_rows, rows, table
from tests.llm.made_up import with_conflicting_columns

# The separator's bytes also span two adjacent filler ids; these unaligned matches must be ignored.
SEPARATOR, FILLER = 0x0102, 0x0201


def write_token_file(path, lengths, id_type, closed=True, extra=b""):
    ids = [token for length in lengths for token in [FILLER] * length + [SEPARATOR]]
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(np.array(ids if closed else ids[:-1], id_type).tobytes() + extra)
    starts = accumulate((length + 1 for length in lengths), initial=0)
    return [
        (
            quote(path.name),
            doc_index,
            start,
            length,
            closed or doc_index + 1 < len(lengths),
        )
        for doc_index, (start, length) in enumerate(zip(starts, lengths))
    ]


@pytest.mark.parametrize(
    "id_type, block_tokens", [("<u2", 1), ("<u4", 7), ("<u2", 10**6)]
)
def test_token_counts_are_independent_of_block_size(
    spark, tmp_path, id_type, block_tokens
):
    expected = [
        *write_token_file(tmp_path / "a.bin", [0, 0, 6, 6, 7, 5000, 1, 0, 13], id_type),
        *write_token_file(
            tmp_path / "deep" / "100% b.bin", [3, 2000], id_type, closed=False
        ),
        *write_token_file(
            tmp_path / "c.bin", [20], id_type, closed=False, extra=b"\x02"
        ),
        *write_token_file(tmp_path / "empty.bin", [], id_type),
    ]
    listing_df = list_token_files(spark, str(tmp_path))
    invalid_df = table(
        spark, [(None, 8), ("file:/nowhere", None)], "path string, length bigint"
    )
    files_df = with_conflicting_columns(listing_df.union(listing_df).union(invalid_df))
    actual = rows(document_token_counts(files_df, SEPARATOR, id_type, block_tokens))
    assert_same_rows(
        [(path.rpartition("/")[2], *rest) for path, *rest in actual], expected
    )


def test_cli_writes_token_counts(spark, tmp_path):
    write_token_file(tmp_path / "a.bin", [4, 9], "<u4")
    options = ["--id-type", "<u4", "--save", f"{tmp_path}/out"]
    cli.main(["token_file_counts", f"{tmp_path}/*.bin", str(SEPARATOR), *options], JOBS)
    assert sorted(rows(spark.read.parquet(f"{tmp_path}/out")[["n_tokens"]])) == [
        (4,),
        (9,),
    ]


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert (
        document_token_counts(list_token_files(spark, str(tmp_path)), SEPARATOR).count()
        == 0
    )


def test_rejects_out_of_range_separator(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot be 70000"):
        document_token_counts(list_token_files(spark, str(tmp_path)), 70_000)
