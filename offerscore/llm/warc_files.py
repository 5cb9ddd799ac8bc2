"""Executor-side byte access to WARC files, either uncompressed or with one gzip member per record."""

import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow import NativeFile
from pyarrow.fs import FileSystem

BLANK_LINE = b"\r\n\r\n"
MAX_HEADER_BYTES = 2**24
# The zlib ``wbits`` value that selects the gzip container format.
GZIP = 31

_RECORD_MAGIC = b"WARC/1."
_HEADER_START = re.compile(rb"WARC/1\.\d+\r\n[\w-]+:")
_GZIP_MAGIC = b"\x1f\x8b\x08"
_STEP_BYTES = 2**13


class BrokenRecordError(ValueError):
    """Raised when no complete WARC record starts at the given offset."""


def open_location(uri: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line of a WARC or HTTP header, keyed by lowercase name."""
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {
        name.strip().lower(): value.strip(" \t")
        for name, colon, value in lines
        if colon
    }


class ArchiveSplit:
    """A byte range of an archive, buffered in memory. Records that extend past the buffer are read from the file."""

    def __init__(self, file: NativeFile, start: int, end: int) -> None:
        self.file = file
        self.start = start
        self.end = end
        self.size = file.size()
        self.is_compressed = file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
        self.data = file.read_at(min(end + _STEP_BYTES, self.size) - start, start)

    def candidate_links(self) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each candidate record in the split, including any inside payloads."""
        magic = _GZIP_MAGIC if self.is_compressed else _RECORD_MAGIC
        for match in re.compile(re.escape(magic)).finditer(
            self.data, 0, self.end - self.start + len(magic) - 1
        ):
            offset = self.start + match.start()
            try:
                yield offset, (
                    self._inflate(offset, None)
                    if self.is_compressed
                    else self._plain_end(offset)
                )
            except BrokenRecordError:
                continue

    def record(self, offset: int) -> tuple[dict[str, str], bytes, int]:
        """Read the record at ``offset`` and return its header fields, content block and the next record's offset."""
        if self.is_compressed:
            chunks = []
            next_offset = self._inflate(offset, chunks)
            content = b"".join(chunks)
        else:
            next_offset = self._plain_end(offset)
            content = self._read(offset, next_offset - offset)
        header, _, rest = content.partition(BLANK_LINE)
        fields = parse_header_fields(header)
        if rest[_content_length(fields) :] != BLANK_LINE:
            raise BrokenRecordError("a gzip member must hold exactly one record")
        return fields, rest[: -len(BLANK_LINE)], next_offset

    def _read(self, offset: int, count: int) -> bytes:
        count = max(min(count, self.size - offset), 0)
        if not count or offset + count <= self.start + len(self.data):
            return self.data[offset - self.start : offset - self.start + count]
        return self.file.read_at(count, offset)

    def _plain_end(self, offset: int) -> int:
        head = self._read(offset, _STEP_BYTES)
        if not _HEADER_START.match(head):
            raise BrokenRecordError("there is no WARC header")
        while BLANK_LINE not in head:
            if len(head) >= min(MAX_HEADER_BYTES, self.size - offset):
                raise BrokenRecordError("the header does not end")
            head = self._read(offset, 2 * len(head))
        header = head[: head.index(BLANK_LINE)]
        end = (
            offset
            + len(header)
            + _content_length(parse_header_fields(header))
            + 2 * len(BLANK_LINE)
        )
        if self._read(end - len(BLANK_LINE), len(BLANK_LINE)) != BLANK_LINE:
            raise BrokenRecordError("the record does not end where its length says")
        return end

    def _inflate(self, offset: int, chunks: list[bytes] | None) -> int:
        """Validate the gzip member at ``offset`` and return its end, appending its content to ``chunks`` if given."""
        decompressor = zlib.decompressobj(GZIP)
        prefix = b""
        while not decompressor.eof:
            compressed = self._read(
                offset, _STEP_BYTES if offset < self.end else 16 * _STEP_BYTES
            )
            try:
                chunk = decompressor.decompress(compressed)
            except zlib.error as error:
                raise BrokenRecordError(
                    f"the gzip member is damaged ({error})"
                ) from error
            prefix += chunk[: len(_RECORD_MAGIC) - len(prefix)]
            if not compressed or not _RECORD_MAGIC.startswith(prefix):
                raise BrokenRecordError(
                    "the gzip member is cut short or holds no record"
                )
            if chunks is not None:
                chunks.append(chunk)
            offset += len(compressed)
        return offset - len(decompressor.unused_data)


def _content_length(fields: dict[str, str]) -> int:
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        raise BrokenRecordError("the header gives no Content-Length")
    return int(fields["content-length"])
