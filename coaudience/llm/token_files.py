"""Count tokens per document in flat token files that have no index.

Each file contains only fixed-width token ids, with a separator id after each document. Files are
split into fixed-size blocks that are searched for separators independently. A prefix scan then
gives each block the start offset of its first document and the number of preceding documents.
"""

from functools import partial
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from coaudience.llm.batches import Batches, list_array
from coaudience.llm.scan import prefix_scan
from coaudience.shipping import register_module_by_value
from coaudience.sources.archive_io import locate
from coaudience.workspace import materialize, get_parallelism

register_module_by_value(__name__)

BLOCK_TOKENS = 1 << 22
BLOCKS_PER_SECTION = 256

BLOCK_SCHEMA = "path string, block bigint, ends array<bigint>, unclosed boolean"


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List each file's ``path`` and byte ``length``, given a file, directory or glob."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files.selectExpr("_metadata.file_path AS path", "length")


def document_token_counts(
    files: DataFrame,
    separator: int,
    id_type: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in ``files``, which lists ``path`` (a URI) and byte ``length``.

    The output columns are ``path``, ``ordinal`` (zero-based document index within the file),
    ``start`` (token offset), ``n_tokens`` (excluding the separator) and ``closed`` (whether a
    separator terminates the document). Only a file's last document can be unterminated.
    Consecutive separators produce a document of 0 tokens. A document may span any number of blocks.

    Empty files and rows with a null path or length are skipped, and paths are deduplicated. Bytes
    after the last complete id and extra columns are ignored. Empty input returns no rows.
    """
    bytes_per_id = np.dtype(id_type).itemsize
    if not np.iinfo(id_type).min <= separator <= np.iinfo(id_type).max:
        raise ValueError(f"ids of type {id_type} cannot be {separator}")
    blocks = (
        files.filter(f"path IS NOT NULL AND length >= {bytes_per_id}")
        .groupBy("path")
        .agg(expr(f"max(length) div {bytes_per_id} AS tokens"))
        .selectExpr(
            "*", f"explode(sequence(0, (tokens - 1) div {block_tokens})) AS block"
        )
        .repartition(get_parallelism(files.sparkSession), "path", "block")
    )
    ends_by_block = materialize(
        blocks.mapInArrow(
            partial(_find_document_ends, separator, id_type, block_tokens), BLOCK_SCHEMA
        )
        .selectExpr(
            "*", "size(ends) AS documents", "try_element_at(ends, -1) AS last_end"
        )
        .selectExpr("*", f"block div {BLOCKS_PER_SECTION} AS section")
    )
    blocks_with_offsets = prefix_scan(
        ends_by_block,
        "path",
        "section",
        ["block"],
        documents_before=("sum", "documents"),
        end_before=("max", "last_end"),
    )
    documents_sql = """
        transform(ends, (stop, i) -> named_struct(
            'ordinal', documents_before + i,
            'start', coalesce(get(ends, i - 1), end_before, -1) + 1,
            'stop', stop,
            'closed', NOT (unclosed AND stop = last_end)))
    """
    return blocks_with_offsets.selectExpr(
        "path", f"inline({documents_sql})"
    ).selectExpr("path", "ordinal", "start", "stop - start AS n_tokens", "closed")


def _find_document_ends(
    separator: int, id_type: str, block_tokens: int, batches: Batches
) -> Batches:
    """Yield the document end positions in each block, as token offsets within the file."""
    bytes_per_id = np.dtype(id_type).itemsize
    for block in (row for batch in batches for row in batch.to_pylist()):
        start = block["block"] * block_tokens
        stop = min(start + block_tokens, block["tokens"])
        filesystem, path = locate(unquote(block["path"]))
        with filesystem.open_input_file(path) as file:
            data = file.read_at((stop - start) * bytes_per_id, start * bytes_per_id)
        if len(data) < (stop - start) * bytes_per_id:
            raise OSError(f"{block['path']} is shorter than its listed length")
        ids = np.frombuffer(data, id_type)
        ends = start + np.flatnonzero(ids == separator)
        is_unterminated = bool(stop == block["tokens"] and ids[-1] != separator)
        if is_unterminated:
            ends = np.append(ends, stop)
        yield pa.record_batch(
            {
                "path": [block["path"]],
                "block": [block["block"]],
                "ends": list_array(np.array([0, len(ends)]), ends),
                "unclosed": [is_unterminated],
            }
        )
