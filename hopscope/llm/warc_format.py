"""Serialize and parse WARC files (ISO 28500) with one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 3
_READ_BYTES = 64 << 10
_MAX_HEADER_BYTES = 16 << 20


class CorruptRecordError(ValueError):
    """A member can't be inflated, isn't framed as one record, or doesn't match its digests."""


class Record(NamedTuple):
    """A verified WARC record. Header names are lowercase, and revisit records have no payload."""

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes | None
    payload_digest: str | None


def gzip_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a single gzip member."""
    fields = {**headers, "Content-Length": len(block)}
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    record = b"".join((header.encode(), _BLANK_LINE, block, _BLANK_LINE))
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP)


def read_archive(stream: BinaryIO) -> Iterator[tuple[int, Record | CorruptRecordError]]:
    """Yield ``(offset, record)`` per valid member and ``(offset, error)`` per corrupt region."""
    reader = _GzipMemberReader(stream)
    recovering = False
    while (offset := reader.open_next()) is not None:
        try:
            yield offset, _read_record(reader)
            recovering = False
        except CorruptRecordError as error:
            if not recovering:
                yield offset, error
            recovering = True
            reader.search_from(offset + 1)


class _GzipMemberReader:
    """Sequential reader for gzip members that decompresses only the bytes requested."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._pending = b""
        self._inflater = zlib.decompressobj(_GZIP)

    def open_next(self) -> int | None:
        """Open the next member and return its offset, or None at the end of the stream."""
        self._pending = self._pending or self._stream.read(_READ_BYTES)
        self._inflater = zlib.decompressobj(_GZIP)
        return self._stream.tell() - len(self._pending) if self._pending else None

    def read(self, size: int) -> bytes:
        """Read ``size`` decompressed bytes, or fewer if the current member ends first."""
        chunks, inflater = [], self._inflater
        while size > 0 and not inflater.eof:
            compressed = self._pending or self._stream.read(_READ_BYTES)
            try:
                chunks.append(inflater.decompress(compressed, size))
            except zlib.error as error:
                raise CorruptRecordError("the gzip member is broken") from error
            if not (compressed or chunks[-1] or inflater.eof):
                raise CorruptRecordError("the file ends within a gzip member")
            size -= len(chunks[-1])
            self._pending = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
        return b"".join(chunks)

    def search_from(self, offset: int) -> None:
        """Seek to the first gzip magic number at or after ``offset``."""
        self._stream.seek(offset)
        buffer = self._pending = b""
        while chunk := self._stream.read(_READ_BYTES):
            buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
            if (index := buffer.find(_GZIP_MAGIC)) >= 0:
                self._pending = buffer[index:]
                return


def _read_record(reader: _GzipMemberReader) -> Record:
    buffer = b""
    while _BLANK_LINE not in buffer:
        if len(buffer) > _MAX_HEADER_BYTES or not (
            chunk := reader.read(max(len(buffer), 1024))
        ):
            raise CorruptRecordError("the header doesn't end")
        buffer += chunk
    raw_headers, _, body = buffer.partition(_BLANK_LINE)
    headers = _parse_headers(raw_headers)
    raw_length = headers.get("content-length", "")
    if not raw_headers.startswith(b"WARC/1.") or not re.fullmatch(
        "[0-9]{1,18}", raw_length
    ):
        raise CorruptRecordError("the header lacks a version or a length")

    # Request one extra byte so the decompressor reaches the end of the member and checks its CRC.
    length = int(raw_length)
    body += reader.read(length + len(_BLANK_LINE) + 1 - len(body))
    if body[length:] != _BLANK_LINE:
        raise CorruptRecordError("the member doesn't end where Content-Length says")
    return _verify(headers, body[:length])


def _verify(headers: dict[str, str], block: bytes) -> Record:
    _verify_digest(headers, "warc-block-digest", block)
    raw_http_headers, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = block.partition(_BLANK_LINE)
    if headers.get("warc-type") == "revisit":
        payload = None
    # Revisit and truncated records lack the full payload, so its digest can't be verified.
    full_payload = None if "warc-truncated" in headers else payload
    digest = _verify_digest(headers, "warc-payload-digest", full_payload)
    return Record(headers, _parse_headers(raw_http_headers), payload, digest)


def _verify_digest(
    headers: dict[str, str], name: str, content: bytes | None
) -> str | None:
    """Return the base16 or base32 digest in header ``name`` as hex, or None if it is absent.

    The digest is verified against ``content`` unless ``content`` is None.
    """
    if name not in headers:
        return None
    algorithm, _, value = headers[name].partition(":")
    try:
        actual = hashlib.new(
            algorithm.lower().replace("-", ""), content or b""
        ).digest()
        if len(value.rstrip("=")) == 2 * len(actual):
            expected = bytes.fromhex(value)
        else:
            expected = base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)
    except (TypeError, ValueError) as error:
        raise CorruptRecordError(f"{name} can't be read") from error
    if content is not None and expected != actual:
        raise CorruptRecordError(f"{name} doesn't match")
    return expected.hex()


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    _, *lines = (
        re.sub(rb"\r\n[ \t]+", b" ", raw_headers).decode(errors="replace").split("\r\n")
    )
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}
