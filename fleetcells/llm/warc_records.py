"""Encode WARC records as bytes and recover valid records from corrupt archives."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

# Records and decompressed gzip members above this size can't fit in a Spark value and are reported as gaps.
MAX_RECORD_BYTES = 1 << 30
MAX_HEADER_BYTES = 1 << 18

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 31
# A truncated header runs into the next record's version line. Stop there to avoid scanning lines twice.
_FIELDS = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]++(?<!WARC/1\.[01])\r\n)*+)(\r\n)?")
_POSSIBLE_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 13
_TRUNCATED = "truncated"


class Record(NamedTuple):
    """A valid record. `offset` is the start of the record or of its gzip member. Field names are lowercase."""

    offset: int
    fields: dict[str, str]
    http_headers: bytes
    payload: bytes


class Gap(NamedTuple):
    """A corrupt byte range [`offset`, `end`), with the reason validation failed at its start."""

    offset: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record fails validation. The message is used as the gap reason."""


def encode_record_member(
    fields: Mapping[str, str | None], block: bytes, level: int
) -> bytes:
    """Encode a record as one gzip member, adding the content length and block digest and omitting null fields."""
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{digest}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        b"".join((f"WARC/1.1\r\n{header}\r\n".encode(), block, _BLANK_LINE)),
        level,
        _GZIP_WINDOW,
    )


def parse_digest(digest: str) -> tuple[str, bytes] | None:
    """Parse a Base32 or hex digest such as `sha1:...` into (algorithm, value), or return None if unparseable."""
    algorithm, _, value = digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    value = value.rstrip("=")
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(value.upper() + "=" * (-len(value) % 8))
    except ValueError:
        return None


def _check_digest(fields: dict[str, str], name: str, content: bytes) -> None:
    expected = parse_digest(fields.get(name, ""))
    if expected and hashlib.new(expected[0], content).digest() != expected[1]:
        raise _CorruptRecordError("digest_mismatch")


def _read_record(data: bytes, offset: int) -> tuple[list[Record], int]:
    header = _FIELDS.match(data, offset, offset + MAX_HEADER_BYTES)
    if not header:
        raise _CorruptRecordError("no_record")
    lines = re.sub(r"\r\n[ \t]+", " ", header[1].decode(errors="replace")).split(
        "\r\n"
    )[:-1]
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    is_complete = (
        header[2]
        and re.fullmatch("[0-9]{1,18}", fields.get("content-length", ""))
        and "warc-type" in fields
    )
    if not is_complete or any(":" not in line for line in lines):
        raise _CorruptRecordError("bad_header")
    end = header.end() + int(fields["content-length"])
    if end - offset > MAX_RECORD_BYTES:
        raise _CorruptRecordError("oversized")
    if not data.startswith(_BLANK_LINE, end):
        raise _CorruptRecordError(
            _TRUNCATED if end + len(_BLANK_LINE) > len(data) else "bad_length"
        )

    block = data[header.end() : end]
    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers, _, payload = (
        block.partition(_BLANK_LINE) if is_http else (b"", b"", block)
    )
    _check_digest(fields, "warc-block-digest", block)
    if (
        "warc-block-digest" not in fields
        and fields["warc-type"] != "revisit"
        and "warc-truncated" not in fields
    ):
        _check_digest(fields, "warc-payload-digest", payload)
    return [Record(offset, fields, http_headers, payload)], end + len(_BLANK_LINE)


def _read_member(data: bytes, offset: int) -> tuple[list[Record | Gap], int]:
    decompressor, content, end = zlib.decompressobj(_GZIP_WINDOW), bytearray(), offset
    while not decompressor.eof:
        chunk = data[end : end + _CHUNK_BYTES]
        if not chunk or len(content) > MAX_RECORD_BYTES:
            raise _CorruptRecordError("oversized" if chunk else _TRUNCATED)
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise _CorruptRecordError("bad_gzip") from error
        end += len(chunk) - len(decompressor.unused_data)
    items = recover_records([bytes(content)], is_inflated=True)
    return [
        (
            Gap(offset, end, item.reason)
            if isinstance(item, Gap)
            else item._replace(offset=offset)
        )
        for item in items
    ], end


def _shift_offsets(item: Record | Gap, n_bytes: int) -> Record | Gap:
    item = item._replace(offset=item.offset + n_bytes)
    return item._replace(end=item.end + n_bytes) if isinstance(item, Gap) else item


def recover_records(
    chunks: Iterable[bytes], is_inflated: bool = False
) -> Iterator[Record | Gap]:
    """Yield the valid records of a plain or gzipped archive and the gaps between them, in file order.

    After a validation failure, parsing resumes at the next gzip member or version line that passes validation.
    Corrupt content inside an intact member yields a gap spanning that member, plus its remaining valid records.
    `chunks` may be split at any byte boundary. Only the chunks containing the current record are buffered.
    """
    chunks, data, base_offset = iter(chunks), b"", 0
    offset = 0
    gap = None
    has_more = True
    needs_refill = False
    while has_more or offset < len(data):
        if has_more and (needs_refill or len(data) - offset < MAX_HEADER_BYTES):
            chunk = next(chunks, None)
            data, base_offset = data[offset:] + (chunk or b""), base_offset + offset
            offset = 0
            has_more = chunk is not None
            needs_refill = False
            continue
        read = (
            _read_member
            if data.startswith(_GZIP_MAGIC, offset) and not is_inflated
            else _read_record
        )
        try:
            items, end = read(data, offset)
        except _CorruptRecordError as error:
            if not (needs_refill := has_more and str(error) == _TRUNCATED):
                gap = gap or Gap(base_offset + offset, -1, str(error))
                candidate = _POSSIBLE_START.search(data, offset + 1)
                # Keep the last few bytes in case a version line spans the chunk boundary.
                offset = (
                    candidate.start()
                    if candidate
                    else max(offset + 1, len(data) - len(b"WARC/1.1\r"))
                )
        else:
            if gap:
                yield gap._replace(end=base_offset + offset)
            yield from (_shift_offsets(item, base_offset) for item in items)
            offset, gap = end, None
    if gap:
        yield gap._replace(end=base_offset + len(data))
