"""Read and write multi-member gzip files. Each member can be fetched with a single range read."""

import gzip
import uuid
from typing import NamedTuple

from roomtide.llm.tasks import resolve_arrow_path

COMPRESSION_LEVEL = 3


class Extent(NamedTuple):
    """Byte range of a gzip member. ``file`` is relative to its folder."""

    file: str
    offset: int
    length: int


class MemberFolder:
    """Executor-side handle to a folder of multi-member gzip files."""

    def __init__(self, uri: str):
        self.file_system, self.path = resolve_arrow_path(uri)

    def read(self, file: str, offset: int, length: int) -> bytes:
        with self.file_system.open_input_file(f"{self.path}/{file}") as source:
            return gzip.decompress(source.read_at(length, offset))


class MemberWriter:
    """Write gzip members to a new file, uniquely named so that task attempts cannot conflict.

    The file name has an ``.open`` suffix until ``finish`` is called.
    """

    def __init__(self, folder: MemberFolder, extension: str):
        self.name = f"{uuid.uuid4().hex}.{extension}"
        self.size = 0
        self._file_system, self._path = folder.file_system, f"{folder.path}/{self.name}"
        self._stream = folder.file_system.open_output_stream(
            f"{self._path}.open", None, 1 << 20
        )

    def append(self, content: bytes) -> Extent:
        member = gzip.compress(content, COMPRESSION_LEVEL, mtime=0)
        self._stream.write(member)
        self.size += len(member)
        return Extent(self.name, self.size - len(member), len(member))

    def finish(self) -> None:
        self._stream.close()
        self._file_system.move(f"{self._path}.open", self._path)
