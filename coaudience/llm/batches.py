"""Helpers for the Arrow batches that tasks receive."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coaudience.shipping import register_module_by_value

register_module_by_value(__name__)

Batches = Iterator[pa.RecordBatch]

# Text worked on at once. The arrays made from it are about thirty times as large.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096

# Partial sums that a task holds before it hands them on.
MAX_BUFFERED_SUMS = 500_000


def slice_batches(
    batches: Batches, column: str, max_bytes=SLICE_BYTES, max_rows=SLICE_ROWS
) -> Batches:
    """The same rows in batches of at most ``max_bytes`` of ``column``, or of one longer value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in chunk_ranges(sizes_to_offsets(sizes), max_bytes, max_rows):
            yield batch.slice(start, stop - start)
    release_memory()


def release_memory() -> None:
    """Hand freed Arrow memory back. Workers outlive their tasks, and would keep it while idle."""
    pa.default_memory_pool().release_unused()


def chunk_ranges(
    offsets: np.ndarray, max_size: int, max_items: int
) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of the items that lie at ``offsets``, each as long as the limits allow."""
    start = 0
    while start < len(offsets) - 1:
        fitting = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        stop = max(start + 1, min(start + max_items, fitting))
        yield start, stop
        start = stop


def rebatch_by_group(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows sorted by ``keys`` in batches that split no group, with the groups' offsets."""
    unfinished = None
    for batch in batches:
        if not len(batch):
            continue
        rows = batch if unfinished is None else pa.concat_batches([unfinished, batch])
        offsets = np.flatnonzero(changes(*(rows[key].to_numpy(False) for key in keys)))
        if offsets[-1]:
            yield rows.slice(0, offsets[-1]), offsets
        unfinished = rows.slice(offsets[-1])
    if unfinished is not None:
        yield unfinished, np.array([0, len(unfinished)])


def summed(parts: Iterable[pa.Table], keys: Sequence[str]) -> Batches:
    """Add up a task's partial sums by ``keys``, as far as bounded memory allows."""

    def merged(tables: list[pa.Table]) -> pa.Table:
        names = tables[0].column_names
        values = [name for name in names if name not in keys]
        grouped = pa.concat_tables(tables).group_by(list(keys), use_threads=False)
        sums = grouped.aggregate([(name, "sum") for name in values])
        return sums.rename_columns({f"{name}_sum": name for name in values}).select(
            names
        )

    held = []
    for part in parts:
        held.append(part)
        if sum(map(len, held)) > 2 * MAX_BUFFERED_SUMS:
            held = [merged(held)]
            if len(held[0]) > MAX_BUFFERED_SUMS:
                yield from held.pop().to_batches(65_536)
    if held:
        yield from merged(held).to_batches(65_536)


class EncodedWords(NamedTuple):
    """The words of some texts. Text i has ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts, none of them null, at ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    offsets = lists.offsets.to_numpy()
    blanks = np.flatnonzero(codes == pc.index(coded.dictionary, "").as_py())
    return EncodedWords(
        coded.dictionary,
        np.delete(codes, blanks),
        offsets - blanks.searchsorted(offsets),
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries, none of them null, end to end, and each one's offset."""
    wide = values.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """The lists that ``offsets`` cut ``values`` into."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each position, the number of the item that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any column. The first row does."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each number, by the constants of SplitMix64."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
