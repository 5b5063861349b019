"""Streaming decoders that yield bounded-size chunks. Bytes are represented as Latin-1 strings."""

import base64
import bz2
import gzip
import io
import lzma
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO

import zstandard

from ticksieve.llm.escapes import MAX_ESCAPE_LENGTH, unescape

_CHUNK = 2**18
_TO_STANDARD_BASE64 = str.maketrans("-_", "+/", "\r\n")
_BASE64_PATTERN = re.compile(r"[A-Za-z0-9+/_\r\n-]*")
_DECOMPRESSION_ERRORS = (
    zlib.error,
    OSError,
    EOFError,
    lzma.LZMAError,
    zstandard.ZstdError,
)


def decode_base64(chunks: Iterable[str], offset: int) -> Iterator[str]:
    """Decode the contiguous base64 sequence that starts after the first ``offset`` characters."""
    buffer = ""
    for chunk in chunks:
        chunk, offset = chunk[offset:], max(offset - len(chunk), 0)
        encoded = _BASE64_PATTERN.match(chunk).group()
        buffer += encoded.translate(_TO_STANDARD_BASE64)
        aligned_length = len(buffer) - len(buffer) % 4
        yield base64.b64decode(buffer[:aligned_length]).decode("latin-1")
        buffer = buffer[aligned_length:]
        if len(encoded) < len(chunk):
            break
    if len(buffer) > 1:
        yield base64.b64decode(buffer + "==").decode("latin-1")


def decode_escapes(chunks: Iterable[str]) -> Iterator[str]:
    """Decode one level of escape sequences, including those that cross a chunk boundary."""
    buffer = ""
    for chunk in chunks:
        buffer += chunk
        escape_start = max(
            buffer.rfind(prefix, -MAX_ESCAPE_LENGTH) for prefix in "%\\&"
        )
        safe_end = len(buffer) if escape_start < 0 else escape_start
        yield unescape(buffer, 0, safe_end)[0]
        buffer = buffer[safe_end:]
    yield unescape(buffer, 0, len(buffer))[0]


def decode_utf16(chunks: Iterable[str]) -> Iterator[str]:
    """Decode ASCII text encoded as UTF-16, in either byte order, by stripping null bytes."""
    return (chunk.replace("\0", "") for chunk in chunks)


def decompress(chunks: Iterable[str], name: str) -> Iterator[str]:
    """Decompress a stream in one of the ``COMPRESSION_FORMATS``, stopping silently on bad data."""
    try:
        for content in COMPRESSION_FORMATS[name][1](
            io.BufferedReader(_ChunkReader(iter(chunks)))
        ):
            yield content.decode("latin-1")
    except _DECOMPRESSION_ERRORS:
        return


class _ChunkReader(io.RawIOBase):
    def __init__(self, chunks: Iterator[str]):
        self._chunks, self._current = chunks, io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not (bytes_read := self._current.readinto(buffer)):
            if (chunk := next(self._chunks, None)) is None:
                break
            self._current = io.BytesIO(chunk.encode("latin-1", "replace"))
        return bytes_read


def _read(opener: Callable[[BinaryIO], BinaryIO], source: BinaryIO) -> Iterator[bytes]:
    return iter(partial(opener(source).read1, _CHUNK), b"")


def _inflate(source: BinaryIO) -> Iterator[bytes]:
    decompressor = zlib.decompressobj()
    while not decompressor.eof and (
        data := decompressor.unconsumed_tail or source.read(_CHUNK)
    ):
        yield decompressor.decompress(data, _CHUNK)
    yield decompressor.flush()


def _open_zstd(source: BinaryIO) -> BinaryIO:
    return zstandard.ZstdDecompressor().stream_reader(source, read_across_frames=True)


# Magic bytes and reader function for each compression format.
COMPRESSION_FORMATS: dict[
    str, tuple[tuple[str, ...], Callable[[BinaryIO], Iterator[bytes]]]
] = {
    "gzip": (("\x1f\x8b",), partial(_read, gzip.open)),
    "zlib": (("x\x01", "x^", "x\x9c", "x\xda"), _inflate),
    "bzip2": (("BZh",), partial(_read, bz2.open)),
    "xz": (("\xfd7zXZ",), partial(_read, lzma.open)),
    "zstd": (("(\xb5/\xfd",), partial(_read, _open_zstd)),
}
