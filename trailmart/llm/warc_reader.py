"""A corruption-tolerant WARC reader that splits a file into hashed records using a buffer of a few megabytes."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

_HEADER_PATTERN = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]++\r\n){1,256})\r\n")
_WARC_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_TERMINATOR = b"\r\n\r\n"

_BUFFER_BYTES = 4 << 20
# A header must fit into one block.
_BLOCK_BYTES = 1 << 18
# A compressed chunk of this size decompresses to at most about 16 MB.
_INFLATE_BYTES = 1 << 14


class Record(NamedTuple):
    offset: int
    length: int
    digest: bytes
    target_uri: str | None
    sound: bool


class WarcReader:
    """Reader for an open WARC file. Per-record gzip compression is detected from the filename or magic bytes."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file, self.size = file, file.size()
        self._buffer_start = 0
        self._buffer = memoryview(b"")
        self._is_gzipped = (
            name.endswith(".gz") or self._read(0, len(_GZIP_MAGIC)) == _GZIP_MAGIC
        )

    def records(self, offset: int, stop: int) -> Iterator[Record]:
        """Yield the records that start before ``stop``, beginning at ``offset``. The last may end far past ``stop``."""
        if not self.size:
            yield Record(0, 0, self._digest("sha256", 0, 0), None, False)
        while offset < min(stop, self.size):
            end, fields, is_valid = (
                self._frame_gzipped(offset)
                if self._is_gzipped
                else self._frame_plain(offset)
            )
            end = end or self.find_record(offset + 1)
            digest = self._digest("sha256", offset, end)
            yield Record(
                offset, end - offset, digest, fields.get("warc-target-uri"), is_valid
            )
            offset = end

    def find_record(self, start: int) -> int:
        """Return the first candidate record offset at or after ``start``, or the file size if there is none."""
        if self._is_gzipped:
            candidates = (
                offset
                for offset in self._places_of(_GZIP_MAGIC, start)
                if self._frame_gzipped(offset)[0]
            )
        else:
            candidates = (
                offset
                for offset in self._places_of(_WARC_MAGIC, start)
                if _HEADER_PATTERN.match(self._read(offset))
            )
        return next(candidates, self.size)

    def _frame_plain(self, offset: int) -> tuple[int | None, dict[str, str], bool]:
        """Return the record's end offset (None if malformed), its header fields and whether its checksum passes."""
        fields, header_bytes = _parse_header(self._read(offset))
        if re.fullmatch("[0-9]{1,12}", fields.get("content-length", "")):
            start = offset + header_bytes
            stop = start + int(fields["content-length"])
            if self._read(stop, len(_RECORD_TERMINATOR)) == _RECORD_TERMINATOR:
                return (
                    stop + len(_RECORD_TERMINATOR),
                    fields,
                    self._fits_digest(fields.get("warc-block-digest", ""), start, stop),
                )
        return None, fields, False

    def _frame_gzipped(self, offset: int) -> tuple[int | None, dict[str, str], bool]:
        """Like ``_frame_plain``, for a gzip member. The end offset is None if it is truncated or fails its checksum."""
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        first_chunk = b""
        end = offset
        for block in self._blocks(offset, self.size, _INFLATE_BYTES):
            try:
                decompressed = decompressor.decompress(block)
            except zlib.error:
                break
            first_chunk = first_chunk or decompressed
            end = end + len(block)
            if decompressor.eof:
                return (
                    end - len(decompressor.unused_data),
                    _parse_header(first_chunk)[0],
                    True,
                )
        return None, {}, False

    def _fits_digest(self, expected_digest: str, start: int, stop: int) -> bool:
        algorithm, _, value = expected_digest.lower().partition(":")
        if algorithm not in ("md5", "sha1", "sha256", "sha512"):
            return True
        digest = self._digest(algorithm, start, stop)
        return value.rstrip("=") in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        )

    def _digest(self, algorithm: str, start: int, stop: int) -> bytes:
        hasher = hashlib.new(algorithm)
        for block in self._blocks(start, stop):
            hasher.update(block)
        return hasher.digest()

    def _places_of(self, magic: bytes, start: int) -> Iterator[int]:
        for offset in range(start, self.size, _BLOCK_BYTES):
            for match in re.finditer(
                re.escape(magic), self._read(offset, _BLOCK_BYTES + len(magic) - 1)
            ):
                yield offset + match.start()

    def _blocks(
        self, start: int, stop: int, size: int = _BLOCK_BYTES
    ) -> Iterator[memoryview]:
        return (
            self._read(offset, min(size, stop - offset))
            for offset in range(start, stop, size)
        )

    def _read(self, offset: int, length: int = _BLOCK_BYTES) -> memoryview:
        stop = min(offset + length, self.size)
        if stop <= offset:
            return self._buffer[:0]
        if offset < self._buffer_start or stop > self._buffer_start + len(self._buffer):
            self._buffer = memoryview(
                self._file.read_at(min(_BUFFER_BYTES, self.size - offset), offset)
            )
            self._buffer_start = offset
        return self._buffer[offset - self._buffer_start : stop - self._buffer_start]


def _parse_header(content: bytes | memoryview) -> tuple[dict[str, str], int]:
    """Parse the leading WARC header, if any, and return its fields keyed by lowercase name and its byte length."""
    match = _HEADER_PATTERN.match(content)
    if not match:
        return {}, 0
    lines = (
        line.partition(":") for line in match[1].decode(errors="replace").split("\r\n")
    )
    return {name.lower(): value.strip() for name, _, value in lines}, match.end()
