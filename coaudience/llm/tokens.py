"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import json
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from coaudience.llm.batches import (
    SLICE_ROWS,
    Batches,
    list_array,
    sizes_to_offsets,
    chunk_ranges,
    release_memory,
    slice_batches,
    split_words,
)
from coaudience.shipping import register_module_by_value

register_module_by_value(__name__)

# Preprocessing config of a lowercasing tokenizer that drops whitespace and marks word ends.
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# That preprocessing splits Latin-1 letters followed by this punctuation into just two pieces:
# the lowercased letters and the punctuation.
LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
TRAILING_PUNCTUATION = '.,;:!?")#$%&*'
PLAIN_WORD_PATTERN = f"^[{LETTERS}]*[{TRAILING_PUNCTUATION}]*$"

# Batch sizes for deduplicating words, gathering their ids and encoding pieces, respectively.
WORD_DEDUP_BATCH_BYTES = 2_200_000
WORDS_PER_CHUNK = 200_000
PIECES_PER_CHUNK = 512

# Size limit for the strings and ids an encoder caches across batches.
MAX_CACHE_BYTES = 12 << 20


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> str:
    """Read a vocabulary file. Its contents ship with tasks, so executors do not need the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class CachingEncoder:
    """Encodes arrays of distinct strings with a FIFO cache, passing only misses to ``encode``."""

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.ListArray],
        max_bytes: int = MAX_CACHE_BYTES,
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._known: list[pa.RecordBatch] = []

    def __call__(self, strings: pa.Array) -> pa.ListArray:
        cached_strings = pa.chunked_array(
            [batch["string"] for batch in self._known], strings.type
        )
        input_indices = (
            pc.index_in(cached_strings, value_set=strings).fill_null(-1).to_numpy()
        )
        hit_masks = np.split(
            input_indices >= 0,
            np.cumsum([len(batch) for batch in self._known], dtype=int),
        )
        ids = [batch["ids"].filter(mask) for batch, mask in zip(self._known, hit_masks)]
        hit_indices = input_indices[input_indices >= 0]
        miss_indices = np.delete(np.arange(len(strings)), hit_indices)
        uncached_strings = strings.take(miss_indices)
        ids.append(self._encode(uncached_strings))
        if len(uncached_strings):
            self._known.append(
                pa.record_batch({"string": uncached_strings, "ids": ids[-1]})
            )
        while sum(batch.nbytes for batch in self._known) > self._max_bytes:
            self._known.pop(0)
        return pa.concat_arrays(ids).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )


class TextEncoder:
    """Produces the same ids as the underlying tokenizer, without adding special tokens.

    If the tokenizer drops whitespace, a word's ids do not depend on its neighbors. Each distinct
    word is then encoded once and cached, which is several times faster than encoding full texts.
    With ``literal_specials``, special token strings in the input are treated as ordinary text.
    """

    def __init__(self, vocabulary: str, literal_specials: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = literal_specials
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ends_piece = _word_end_flags(json.loads(vocabulary))
        self._piece_tokenizer = tokenizers.Tokenizer(self._tokenizer.model)
        self._byte_spellings = _byte_spellings(LETTERS + TRAILING_PUNCTUATION)

    def encode(
        self, batches: Batches, end_id: int
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield (batch slice, token ids, row offsets), appending ``end_id`` after each ``text``."""
        encode = self._by_texts if self._ends_piece is None else self._by_words
        for batch, ids, offsets in encode(batches):
            yield batch, np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )
        release_memory()

    def _by_texts(self, batches: Batches):
        for batch in slice_batches(batches, "text"):
            id_lists = self._whole(batch["text"])
            yield batch, id_lists.values.to_numpy(), id_lists.offsets.to_numpy()

    def _by_words(self, batches: Batches):
        piece_encoder = CachingEncoder(self._pieces)
        full_encoder = CachingEncoder(self._whole)
        for batch in slice_batches(
            batches, "text", WORD_DEDUP_BATCH_BYTES, max_rows=1 << 20
        ):
            distinct_words, word_indices, offsets = split_words(batch["text"])
            ids_by_word = _encode_distinct_words(
                distinct_words, piece_encoder, full_encoder
            )
            for start, stop in chunk_ranges(offsets, WORDS_PER_CHUNK, SLICE_ROWS):
                id_lists = ids_by_word.take(
                    word_indices[offsets[start] : offsets[stop]]
                )
                row_offsets = id_lists.offsets.to_numpy()[
                    offsets[start : stop + 1] - offsets[start]
                ]
                yield batch.slice(
                    start, stop - start
                ), id_lists.values.to_numpy(), row_offsets

    def _pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pre-tokenized pieces in chunks, then split the ids at end-of-word tokens."""

        def to_byte_level(chunk: pa.Array) -> list[str]:
            return (
                " ".join(chunk.to_numpy(False))
                .translate(self._byte_spellings)
                .split(" ")
            )

        encoded_chunks = (
            self._piece_tokenizer.encode_batch_fast(
                [to_byte_level(pieces[start : start + PIECES_PER_CHUNK])],
                is_pretokenized=True,
                add_special_tokens=False,
            )[0].ids
            for start in range(0, len(pieces), PIECES_PER_CHUNK)
        )
        ids = np.fromiter(chain.from_iterable(encoded_chunks), np.uint32)
        ends = np.concatenate([[0], np.flatnonzero(self._ends_piece[ids]) + 1])
        return list_array(
            ends[sizes_to_offsets(pc.binary_length(pieces).to_numpy() > 0)], ids
        )

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        ids = (
            encoding.ids
            for start in range(0, len(texts), PIECES_PER_CHUNK)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + PIECES_PER_CHUNK].to_pylist(),
                add_special_tokens=False,
            )
        )
        return pa.array(ids, pa.list_(pa.uint32()))


def _encode_distinct_words(
    words: pa.Array, piece_encoder: CachingEncoder, full_encoder: CachingEncoder
) -> pa.ListArray:
    """Return each distinct word's ids. Plain words skip the tokenizer's expensive preprocessing."""
    is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN).to_numpy(False)
    plain_words = words.filter(is_plain)
    letters = pc.utf8_lower(pc.ascii_rtrim(plain_words, TRAILING_PUNCTUATION))
    pieces = pa.concat_arrays(
        [letters, pc.utf8_ltrim(plain_words, LETTERS)]
    ).dictionary_encode()
    interleaved_indices = (
        pieces.indices.to_numpy().reshape(2, len(plain_words)).T.ravel()
    )
    piece_ids = piece_encoder(pieces.dictionary).take(interleaved_indices)
    plain_ids = list_array(piece_ids.offsets.to_numpy()[::2], piece_ids.values)
    combined_ids = pa.concat_arrays([plain_ids, full_encoder(words.filter(~is_plain))])
    input_order = (
        np.where(is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain))
        - 1
    )
    return combined_ids.take(input_order)


def _byte_spellings(characters: str) -> list[str]:
    """Build a `str.translate` table mapping these Latin-1 characters to their byte-level form.

    Running the byte-level pre-tokenizer on every piece would take as long as encoding the pieces.
    """
    byte_level = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    return [
        (
            byte_level.pre_tokenize_str(character)[0][0]
            if character in characters
            else character
        )
        for character in map(chr, range(256))
    ]


def _word_end_flags(config: dict) -> np.ndarray | None:
    """Return a mask of end-of-word token ids, or None if words cannot be encoded independently."""
    model = config["model"]
    suffix = model.get("end_of_word_suffix")
    alphabet = tokenizers.pre_tokenizers.ByteLevel.alphabet()
    supports_word_encoding = (
        suffix
        and (config["normalizer"] or {}).get("normalizers") == WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == WORD_PRE_TOKENIZERS
        and all(byte + suffix in model["vocab"] for byte in alphabet)
        and all(
            "<" in token["content"] and len(token["content"].split()) == 1
            for token in config["added_tokens"]
        )
    )
    if not supports_word_encoding:
        return None
    flags = np.zeros(max(model["vocab"].values()) + 1, bool)
    flags[
        [
            token_id
            for token, token_id in model["vocab"].items()
            if token.endswith(suffix)
        ]
    ] = True
    return flags
