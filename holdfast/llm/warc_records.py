"""Encode and parse WARC records (ISO 28500), recovering from file corruption."""

import base64
import hashlib
import io
import re
import sys
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import takewhile
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_CANDIDATE_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_PATTERN.pattern
)
_RECORD_TERMINATOR = b"\r\n\r\n"
_MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_MAX_HEADER_BYTES = 1 << 24
_READ_BYTES = 1 << 13
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_TRUNCATED = "truncated gzip member"
_CORRUPT = "corrupt gzip member"

# Members with a larger decompressed size are not buffered, but decompressed again when read.
_HELD_BYTES = 1 << 22


class CorruptRecordError(ValueError):
    """Raised when a record fails validation."""


class Record(NamedTuple):
    """A valid record, with lowercase header names and its byte range in the file."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A byte range outside any valid record, with the first validation error found in it."""

    start: int
    end: int
    reason: str


def digest(content: bytes, algorithm: str = "sha1") -> str:
    return base64.b32encode(hashlib.new(algorithm, content).digest()).decode()


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize an uncompressed record, adding headers for the block's length and digest."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"".join(
        [b"WARC/1.1\r\n", lines.encode(), b"\r\n", block, _RECORD_TERMINATOR]
    )


def recover_records(stream: BinaryIO, max_bytes: int) -> Iterator[Record | Gap]:
    """Yield records and gaps, in order, covering every byte of a plain or gzipped file.

    After a validation failure, scanning resumes at the next byte and looks for a gzip member or
    version line that passes all checks. This also applies within a member. Records and gaps in a
    member share that member's byte range. A record larger than ``max_bytes`` is reported as a gap;
    members have no size limit.

    A truncated or corrupt member is read as far as it can be decompressed. From a corrupt member,
    only records verified by a block digest are recovered, and a single-record member is a gap.
    """
    read_items = partial(_read_unit, max_bytes=max_bytes)
    return _scan(stream, stream.seek(0, io.SEEK_END), read_items)


class _GzipMember:
    """A gzip member, decompressed up front to determine ``size``, ``end`` and any ``damage``."""

    def __init__(self, stream: BinaryIO):
        self._stream, self.start = stream, stream.tell()
        self._held, self.size, self.damage = [], 0, None
        for chunk in self._pieces():
            self.size += len(chunk)
            if self.size <= _HELD_BYTES:
                self._held.append(chunk)
        self.end = stream.tell()

    def items(self, max_bytes: int) -> Iterator[Record | Gap]:
        """Iterate over the member's records and gaps, with offsets into the decompressed data."""
        is_buffered = self.size <= _HELD_BYTES
        content = (
            io.BytesIO(b"".join(self._held))
            if is_buffered
            else _BufferedChunkReader(self._pieces())
        )
        return _scan(content, self.size, partial(_read_plain, max_bytes=max_bytes))

    def position_of(self, offset: int) -> int:
        """Return the file position reached after producing ``offset`` decompressed bytes."""
        for _ in self._pieces(offset):
            pass
        return self._stream.tell()

    def _pieces(self, remaining_bytes: int = sys.maxsize) -> Iterator[bytes]:
        self._stream.seek(self.start)
        decompressor = zlib.decompressobj(wbits=31)
        read_size = _READ_BYTES
        while remaining_bytes and not decompressor.eof:
            if not (compressed := self._stream.read(read_size)):
                self.damage = _TRUNCATED
                return
            checkpoint = decompressor.copy() if read_size > 1 else None
            try:
                chunk = decompressor.decompress(compressed, remaining_bytes)
            except zlib.error:
                if checkpoint is None:
                    self.damage = _CORRUPT
                    return
                # The error discards any valid output before it, so rewind and retry byte by byte.
                self._stream.seek(-len(compressed), io.SEEK_CUR)
                decompressor, read_size = checkpoint, 1
                continue
            remaining_bytes -= len(chunk)
            yield chunk
        self._stream.seek(
            -len(decompressor.unused_data or decompressor.unconsumed_tail), io.SEEK_CUR
        )


class _BufferedChunkReader:
    """A file-like reader over byte chunks. ``seek`` discards all data before the new position."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = chunks
        self._held = bytearray()
        self._first = 0
        self._at = 0

    def tell(self) -> int:
        return self._first + self._at

    def seek(self, position: int) -> None:
        while len(self._held) < position - self._first and self._grow():
            pass
        del self._held[: position - self._first]
        self._first, self._at = position, 0

    def read(self, size: int) -> bytes:
        while len(self._held) < self._at + size and self._grow():
            pass
        content = bytes(memoryview(self._held)[self._at : self._at + size])
        self._at += len(content)
        return content

    def readline(self, size: int) -> bytes:
        search_start, limit = self._at, self._at + size
        while (newline_idx := self._held.find(b"\n", search_start, limit)) < 0:
            if (search_start := len(self._held)) >= limit or not self._grow():
                return self.read(size)
        return self.read(newline_idx + 1 - self._at)

    def _grow(self) -> bool:
        chunk = next(filter(None, self._pieces), b"")
        self._held += chunk
        return bool(chunk)


def _scan(
    stream: BinaryIO,
    size: int,
    read_items: Callable[[BinaryIO], Iterator[Record | Gap]],
) -> Iterator[Record | Gap]:
    position, gap = 0, None
    while position < size:
        stream.seek(position)
        try:
            for item in read_items(stream):
                if gap:
                    yield gap._replace(end=item.start)
                position, gap = item.end, None
                yield item
        except CorruptRecordError as error:
            gap = gap or Gap(position, size, str(error))
            position = _find_next_candidate_start(stream, position + 1, size)
    if gap:
        yield gap


def _find_next_candidate_start(stream: BinaryIO, position: int, size: int) -> int:
    for start in range(position, size, _READ_BYTES):
        stream.seek(start)
        if match := _CANDIDATE_START_PATTERN.search(
            stream.read(_READ_BYTES + len(_VERSION_PATTERN.pattern))
        ):
            return start + match.start()
    return size


def _read_unit(stream: BinaryIO, max_bytes: int) -> Iterator[Record | Gap]:
    """Read the plain record, or the gzip member's records and gaps, at the current position."""
    magic = stream.read(len(_GZIP_MAGIC))
    stream.seek(-len(magic), io.SEEK_CUR)
    return (_read_member if magic == _GZIP_MAGIC else _read_plain)(stream, max_bytes)


def _read_plain(stream: BinaryIO, max_bytes: int) -> Iterator[Record]:
    start = stream.tell()
    record = _read_record(stream, max_bytes)
    yield Record(start, stream.tell(), *record)


def _read_member(stream: BinaryIO, max_bytes: int) -> Iterator[Record | Gap]:
    member = _GzipMember(stream)
    if member.damage:
        yield from _read_until_corruption(member, max_bytes)
        raise CorruptRecordError(member.damage)
    if not member.size:
        raise CorruptRecordError("no version line")
    for item in member.items(max_bytes):
        yield item._replace(start=member.start, end=member.end)


def _read_until_corruption(
    member: _GzipMember, max_bytes: int
) -> Iterator[Record | Gap]:
    """Yield a truncated or corrupt member's records and gaps, up to its last valid record."""

    def iter_validated_items() -> Iterator[Record | Gap]:
        for item in member.items(max_bytes):
            if (
                member.damage == _CORRUPT
                and isinstance(item, Record)
                and not _has_digest(item)
            ):
                item = Gap(item.start, item.end, _CORRUPT)
            yield item

    ranges = (item[:2] for item in iter_validated_items() if isinstance(item, Record))
    last_start, last_end = max(ranges, default=(0, 0))
    if last_start == 0 and last_end in (0, member.size):
        return
    # Stop a few bytes early: a truncated member may have consumed the start of the next member.
    end = member.position_of(last_end - 1) - len(_RECORD_TERMINATOR)
    for item in takewhile(lambda item: item.start < last_end, iter_validated_items()):
        yield item._replace(start=member.start, end=end)


def _read_record(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], bytes]:
    if not _VERSION_PATTERN.fullmatch(stream.readline(_READ_BYTES)):
        raise CorruptRecordError("no version line")
    headers = _read_headers(stream)
    if not all(map(headers.get, _MANDATORY_HEADERS)):
        raise CorruptRecordError("mandatory header missing")
    if not re.fullmatch(r"[0-9]{1,18}", headers["content-length"]):
        raise CorruptRecordError("unreadable length")
    if (length := int(headers["content-length"])) > max_bytes:
        raise CorruptRecordError("oversized")
    block = stream.read(length)
    if stream.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR:
        raise CorruptRecordError("block does not end at its length")
    if not _digest_matches(headers.get("warc-block-digest", ""), block):
        raise CorruptRecordError("block digest differs")
    return headers, block


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers = {}
    name = None
    remaining_bytes = _MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        text = line.decode(errors="replace")
        if name and text.startswith((" ", "\t")):
            headers[name] += f" {text.strip()}"
            continue
        name, colon, value = text.partition(":")
        name = name.lower()
        # A truncated header runs into the next record, which shows up as duplicate fields.
        if (
            not (colon and line.endswith(b"\r\n"))
            or name in _MANDATORY_HEADERS
            and name in headers
        ):
            raise CorruptRecordError("malformed header")
        headers[name] = value.strip()
    return headers


def _has_digest(record: Record) -> bool:
    return (
        record.headers.get("warc-block-digest", "").lower().partition(":")[0]
        in _DIGEST_ALGORITHMS
    )


def _digest_matches(expected_digest: str, block: bytes) -> bool:
    """Check ``block`` against a Base32 or hex digest. Unknown algorithms pass unchecked."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    if value.rstrip("=") == digest(block, algorithm).lower().rstrip("="):
        return True
    return value == hashlib.new(algorithm, block).hexdigest()
