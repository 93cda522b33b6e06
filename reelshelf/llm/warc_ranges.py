"""Split one extent of a file into records, tolerating arbitrary corruption."""

import hashlib
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs

BLANK_LINE = b"\r\n\r\n"
GZIP_WINDOW = 16 + zlib.MAX_WBITS

_RECORD_START = b"WARC/1."
_RECORD_ID = re.compile(rb"(?im)^WARC-Record-ID: *<([!-=?-~]+)>")
_CONTENT_LENGTH = re.compile(rb"(?im)^Content-Length: *(\d{1,18}) *\r$")
_BUFFER_BYTES = 1 << 20
# Even at deflate's maximum compression ratio, a chunk decompresses to only 8 MB.
_CHUNK_BYTES = 1 << 13
_HEADER_STEP = 256
_MAX_HEADER_BYTES = 1 << 20
_BLOCK_BYTES = 1 << 16


class Range(NamedTuple):
    offset: int
    length: int
    record_id: str | None
    digest: bytes | None
    fault: str | None


def scan_extent(
    filesystem: fs.FileSystem, path: str, extent_start: int, extent_end: int
) -> Iterator[Range]:
    """Yield the ranges that start within the extent, plus any corrupt data directly after them."""
    readers = {".warc.gz": _GzipArchive, ".warc": _Archive}
    reader_cls = next(
        (reader_cls for suffix, reader_cls in readers.items() if path.endswith(suffix)),
        _BufferedFile,
    )
    offset = extent_start
    try:
        with filesystem.open_input_file(path) as stream:
            reader = reader_cls(stream)
            ranges = (
                reader.cut(extent_start, extent_end)
                if extent_end
                else [(0, 0, None, None)]
            )
            for start, end, record_id, fault in ranges:
                yield Range(
                    start, end - start, record_id, reader.digest(start, end), fault
                )
                offset = end
    except OSError as error:
        yield Range(offset, max(extent_end - offset, 0), None, None, str(error))


class _InvalidRecordError(Exception):
    """Raised when bytes can't be parsed as a valid WARC record."""


class _BufferedFile:
    """Buffered reader that splits a file of any format into fixed-size blocks."""

    def __init__(self, stream: pa.NativeFile):
        self._stream, self._size = stream, stream.size()
        self._buffer, self._buffered_from = b"", 0

    def cut(
        self, extent_start: int, extent_end: int
    ) -> Iterator[tuple[int, int, str | None, str | None]]:
        """Yield (start, end, record_id, fault) for each range in the extent."""
        for start in range(
            extent_start + -extent_start % _BLOCK_BYTES, extent_end, _BLOCK_BYTES
        ):
            yield start, min(start + _BLOCK_BYTES, self._size), None, None

    def digest(self, start: int, end: int) -> bytes:
        hasher = hashlib.sha256()
        for chunk in self._chunks(start, end):
            hasher.update(chunk)
        return hasher.digest()

    def _chunks(self, start: int, end: int) -> Iterator[bytes]:
        while start < min(end, self._size):
            if not 0 <= start - self._buffered_from < len(self._buffer):
                self._buffer = self._stream.read_at(
                    min(_BUFFER_BYTES, self._size - start), start
                )
                self._buffered_from = start
                if not self._buffer:
                    raise OSError("the file shrank while it was read")
            buffer_offset = start - self._buffered_from
            chunk = self._buffer[
                buffer_offset : buffer_offset + min(end - start, _CHUNK_BYTES)
            ]
            yield chunk
            start += len(chunk)


class _Archive(_BufferedFile):
    """Reader for uncompressed WARC files, using Content-Length to find record boundaries."""

    _marker = _RECORD_START

    def cut(
        self, extent_start: int, extent_end: int
    ) -> Iterator[tuple[int, int, str | None, str | None]]:
        start = extent_start and self._next_record(extent_start, extent_end)
        if start >= extent_end:
            return
        while start < self._size:
            header, fault = self._header(start), None
            if header and start >= extent_end:
                return
            try:
                end = self._end(start, _parse_record_size(header))
            except _InvalidRecordError as error:
                end, fault = self._next_record(start + 1, self._size), str(error)
            id_match = _RECORD_ID.search(header)
            yield start, end, id_match and id_match[1].decode(), fault
            start = end

    def _next_record(self, search_start: int, search_end: int) -> int:
        """Return the offset of the first header in the search range, or `search_end` if none."""
        for start in range(search_start, search_end, _CHUNK_BYTES):
            window = b"".join(
                self._chunks(start, start + _CHUNK_BYTES + len(self._marker) - 1)
            )
            for match in re.finditer(re.escape(self._marker), window):
                if self._header(start + match.start(), len(_RECORD_START)):
                    return min(start + match.start(), search_end)
        return search_end

    def _header(self, start: int, read_limit: int = _MAX_HEADER_BYTES) -> bytes:
        """Read the possibly partial header at `start`, or empty bytes if no record starts there."""
        header = b""
        for chunk in self._opening(start):
            header += chunk
            prefix_matches = _RECORD_START.startswith(header[: len(_RECORD_START)])
            if BLANK_LINE in header or len(header) >= read_limit or not prefix_matches:
                break
        return b"".join(header.partition(BLANK_LINE)[:2]) * header.startswith(
            _RECORD_START
        )

    def _opening(self, start: int) -> Iterator[bytes]:
        return self._chunks(start, self._size)

    def _end(self, start: int, size: int) -> int:
        if (
            b"".join(self._chunks(start + size - len(BLANK_LINE), start + size))
            != BLANK_LINE
        ):
            raise _InvalidRecordError("the record doesn't end where its header says")
        return start + size


class _GzipArchive(_Archive):
    """Reader for gzipped WARC files. A gzip member with several records counts as its first one."""

    _marker = b"\x1f\x8b\x08"

    def _opening(self, start: int) -> Iterator[bytes]:
        # Decompress in small steps to recover the header despite later corruption, which `_end` reports.
        decompressor = zlib.decompressobj(GZIP_WINDOW)
        with suppress(zlib.error):
            for chunk in self._chunks(start, self._size):
                while decompressed := decompressor.decompress(chunk, _HEADER_STEP):
                    yield decompressed
                    chunk = decompressor.unconsumed_tail
                if decompressor.eof:
                    return

    def _end(self, start: int, size: int) -> int:
        decompressor = zlib.decompressobj(GZIP_WINDOW)
        end = start
        for chunk in self._chunks(start, self._size):
            try:
                size -= len(decompressor.decompress(chunk))
            except zlib.error as error:
                raise _InvalidRecordError(error) from error
            end += len(chunk)
            if decompressor.eof:
                break
        if size > 0 or not decompressor.eof:
            raise _InvalidRecordError("the record is cut short")
        return end - len(decompressor.unused_data)


def _parse_record_size(header: bytes) -> int:
    """Return the total record size in bytes, based on the header's Content-Length."""
    length_match = _CONTENT_LENGTH.search(header)
    if not length_match or not header.endswith(BLANK_LINE):
        raise _InvalidRecordError(
            "the header is damaged" if header else "no record begins here"
        )
    return len(header) + int(length_match[1]) + len(BLANK_LINE)
