"""Streaming I/O for a single archive file within a Spark task.

Spark's built-in readers are unsuitable: its Zstandard codec rejects the 2 GiB windows that dumps
are published with, and ``binaryFile`` loads the entire file into memory.
"""

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import zstandard
from pyarrow import fs

from coaudience.shipping import register_module_by_value

register_module_by_value(__name__)

MAX_WINDOW = 2**31
READ_BYTES = 2**17
# Kept small because each chunk's entire decompressed output is held in memory at once.
ZSTD_READ_BYTES = 2**13

DECODING_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error, zstandard.ZstdError)


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI, which is not percent-encoded, to a file system and path."""
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://"), ":/@"))


def save(uri: str, payload: bytes) -> None:
    """Write a file atomically, so task retries never expose partial output."""
    filesystem, path = locate(uri)
    parent = path.rpartition("/")[0]
    filesystem.create_dir(parent)
    temp_path = f"{parent}/.partial-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(payload)
    filesystem.move(temp_path, path)


def _pieces(stream: BinaryIO, size: int = READ_BYTES) -> Iterator[bytes]:
    while chunk := stream.read(size):
        yield chunk


def _decompress_zstd(stream: BinaryIO) -> Iterator[bytes]:
    """Decompress frame by frame, because the library's stream reader does not report truncation."""
    decompressor = zstandard.ZstdDecompressor(max_window_size=MAX_WINDOW)
    frame_decoder = decompressor.decompressobj()
    for chunk in _pieces(stream, ZSTD_READ_BYTES):
        while chunk:
            if frame_decoder.eof:
                frame_decoder = decompressor.decompressobj()
            yield frame_decoder.decompress(chunk)
            chunk = frame_decoder.unused_data if frame_decoder.eof else b""
    if not frame_decoder.eof:
        raise EOFError("the file ends inside a Zstandard frame")


class _ChecksumStream:
    """Stream wrapper that computes a SHA-256 checksum of all bytes read."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.digest = hashlib.sha256()

    def read(self, size: int) -> bytes:
        chunk = self._stream.read(size)
        self.digest.update(chunk)
        return chunk


class ArchiveReader:
    """Single-pass reader that decompresses a file based on its extension and validates it.

    Storage errors do not mean the file is corrupt, so they propagate and Spark retries the task.
    """

    def __init__(self, uri: str, listed_sha256: str | None = None):
        self._uri = uri
        self._listed_sha256 = listed_sha256
        self.verdict: dict = {}

    def line_runs(self) -> Iterator[bytes]:
        """Yield chunks of complete lines, with each chunk's trailing newline removed.

        Once the iterator is exhausted, `verdict` holds the file's validation ``status``. The chunks
        are valid only if it is ``ok``, in which case `verdict` also holds the size, line count and
        checksum of the decompressed content.
        """
        filesystem, path = locate(self._uri)
        with filesystem.open_input_file(path) as file:
            stream = _ChecksumStream(file)
            try:
                yield from self._measured(
                    _align_chunks_to_lines(self._unpacked(stream, file.size()))
                )
            except DECODING_ERRORS:
                self.verdict = {"status": "undecodable"}
            while self._listed_sha256 is not None and stream.read(READ_BYTES):
                continue
        if self._listed_sha256 not in (None, stream.digest.hexdigest()):
            self.verdict = {"status": "bad_checksum"}

    def _unpacked(self, stream: BinaryIO, size: int) -> Iterator[bytes]:
        if self._uri.endswith(".zst"):
            return _decompress_zstd(stream)
        if not self._uri.endswith(".gz"):
            return _pieces(stream)
        if size == 0:
            raise EOFError("an empty file is not gzip")
        return _pieces(gzip.GzipFile(fileobj=stream, mode="rb"))

    def _measured(self, chunks: Iterator[bytes]) -> Iterator[bytes]:
        digest, size, line_count = hashlib.sha256(), 0, 0
        for chunk in chunks:
            digest.update(chunk)
            size += len(chunk)
            line_count += chunk.count(b"\n", 0, -1) + 1
            yield chunk.removesuffix(b"\n")
        self.verdict = {
            "status": "ok",
            "unpacked_bytes": size,
            "line_count": line_count,
            "unpacked_sha256": digest.hexdigest(),
        }


def _align_chunks_to_lines(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Re-chunk a byte stream so that it is split only at line boundaries."""
    buffer = []
    for chunk in pieces:
        lines, newline, remainder = chunk.rpartition(b"\n")
        if newline:
            yield b"".join([*buffer, lines, newline])
            buffer = []
        buffer.append(remainder)
    if any(buffer):
        yield b"".join(buffer)
