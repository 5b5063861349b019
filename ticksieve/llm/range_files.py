"""Multi-member gzip files that tasks write in a single pass and read back by byte range.

Each task attempt writes to a unique file name, and readers only use byte ranges returned by
completed tasks. A failed or retried task therefore leaves at most an orphaned file.
"""

import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby

from pyarrow import fs

ByteRange = tuple[str, int, int]

_GZIP = zlib.MAX_WBITS | 16


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


class MemberWriter:
    """Appends independently compressed gzip members to a new file in ``folder``."""

    def __init__(self, folder: str, suffix: str, level: int):
        self.uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
        self.size = 0
        self._level = level
        file_system, path = _resolve_filesystem(self.uri)
        self._stream = file_system.open_output_stream(
            path, compression=None, buffer_size=2**20
        )

    def append(self, content: bytes) -> ByteRange:
        member = zlib.compress(content, self._level, _GZIP)
        self._stream.write(member)
        self.size += len(member)
        return self.uri, self.size - len(member), len(member)

    def close(self) -> None:
        self._stream.close()


class MemberReader:
    """Reads gzip members from a single file by byte range."""

    def __init__(self, uri: str):
        file_system, path = _resolve_filesystem(uri)
        self._file = file_system.open_input_file(path)

    def read(self, offset: int, length: int) -> bytes:
        return zlib.decompress(self._file.read_at(length, offset), _GZIP)

    def close(self) -> None:
        self._file.close()


def read_members(byte_ranges: Iterable[ByteRange]) -> Iterator[bytes]:
    """Yield each range's decompressed content. Consecutive ranges in a file share one reader."""
    for uri, file_ranges in groupby(byte_ranges, lambda byte_range: byte_range[0]):
        reader = MemberReader(uri)
        try:
            yield from (
                reader.read(offset, length) for _, offset, length in file_ranges
            )
        finally:
            reader.close()
