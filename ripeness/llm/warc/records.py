"""Serialize and parse WARC records: a version line, header fields, a blank line, a content block and two CRLFs."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

PAGE_ID_FIELD = "Page-ID"
NO_URL = "urn:ripeness:no-url"

_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_MAGIC_BYTES = 10
_FIRST_READ_BYTES = 1 << 12
_READ_AHEAD_BYTES = 1 << 16


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return b"".join([header, _BLANK_LINE, block, _BLANK_LINE])


@dataclass(frozen=True)
class Record:
    """A parsed WARC record with lowercase field names."""

    fields: dict[str, str]
    block: bytes

    @classmethod
    def parse(cls, data: bytes) -> Record:
        header_end = data.index(_BLANK_LINE)
        unfolded = re.sub(
            r"\r\n[ \t]+", " ", data[:header_end].decode(errors="replace")
        )
        field_parts = (line.partition(":") for line in unfolded.split("\r\n")[1:])
        fields = {name.lower(): value.strip(" \t") for name, _, value in field_parts}
        return cls(fields, data[header_end + len(_BLANK_LINE) : -len(_BLANK_LINE)])

    @property
    def payload(self) -> bytes:
        """The raw HTTP message body, or the whole block for non-HTTP records."""
        is_http = (
            self.fields.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


class ArchiveRange:
    """Reader for the records that start in one byte range of an archive. Records may extend past the range.

    In a compressed archive, each record is a separate gzip member.
    """

    def __init__(self, file: pa.NativeFile, start: int, stop: int):
        self._file = file
        self._size = file.size()
        self._start = start
        self._stop = stop
        self._loaded = file.read_at(
            min(stop + _READ_AHEAD_BYTES, self._size) - start, start
        )
        self._is_compressed = bool(_GZIP_MAGIC.match(self._read(0, _MAGIC_BYTES)))

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of anything that looks like a complete record, even inside a payload."""
        magic = _GZIP_MAGIC if self._is_compressed else _VERSION_LINE
        for match in magic.finditer(
            self._loaded, 0, self._stop - self._start + _MAGIC_BYTES
        ):
            offset = self._start + match.start()
            if offset < self._stop:
                successor = (
                    self._inflate(offset)[1]
                    if self._is_compressed
                    else self._end_of_plain(offset)
                )
                if successor is not None:
                    yield offset, successor

    def records_from(self, offset: int) -> Iterator[tuple[int, Record]]:
        """Yield consecutive (offset, record) pairs from a verified offset to the end of the range."""
        while offset < self._stop:
            if self._is_compressed:
                data, successor = self._inflate(offset)
            else:
                successor = self._end_of_plain(offset)
                data = self._read(offset, successor - offset)
            yield offset, Record.parse(data)
            offset = successor

    def _read(self, offset: int, length: int) -> bytes:
        length = min(length, self._size - offset)
        buffer_offset = offset - self._start
        if length <= 0:
            return b""
        if 0 <= buffer_offset <= len(self._loaded) - length:
            return self._loaded[buffer_offset : buffer_offset + length]
        return self._file.read_at(length, offset)

    def _end_of_plain(self, offset: int) -> int | None:
        length = _FIRST_READ_BYTES
        while _BLANK_LINE not in (header := self._read(offset, length)):
            # A version line cannot be a header field. Stopping at one avoids rereading a payload for each it contains.
            if len(header) < length or b"\r\nWARC/" in header:
                return None
            length *= 4
        size = _parse_record_size(header)
        is_terminated = (
            size
            and self._read(offset + size - len(_BLANK_LINE), len(_BLANK_LINE))
            == _BLANK_LINE
        )
        return offset + size if is_terminated else None

    def _inflate(self, offset: int) -> tuple[bytes, int | None]:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        data = b""
        length = _FIRST_READ_BYTES
        while not decompressor.eof:
            compressed = self._read(offset, length)
            try:
                data += decompressor.decompress(compressed)
            except zlib.error:
                return b"", None
            if (
                not compressed
                or len(data) >= _MAGIC_BYTES
                and not _VERSION_LINE.match(data)
            ):
                return b"", None
            offset = offset + len(compressed)
            length = 2 * length
        is_single_record = data.endswith(_BLANK_LINE) and _parse_record_size(
            data
        ) == len(data)
        return data, (
            offset - len(decompressor.unused_data) if is_single_record else None
        )


def _parse_record_size(data: bytes) -> int | None:
    """Return the total record size, or None without a Content-Length. `data` must start with the complete header."""
    header_size = data.index(_BLANK_LINE) + len(_BLANK_LINE)
    length_match = _CONTENT_LENGTH.search(data, 0, header_size)
    return (
        header_size + int(length_match[1]) + len(_BLANK_LINE) if length_match else None
    )
