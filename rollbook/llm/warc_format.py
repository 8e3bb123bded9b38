"""Encode and parse WARC records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_READ_BYTES = 1 << 14


class CorruptRecordError(ValueError):
    """Raised when a record has invalid framing or fails a digest check."""


class GzipMember(NamedTuple):
    """A gzip member's byte range in its file, with either its content or a read error."""

    offset: int
    length: int
    content: bytes | None
    error: str | None


class WarcRecord(NamedTuple):
    """A parsed record with lowercase header names. A non-HTTP block is used as the payload."""

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def labelled_digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member with its length and block digest, omitting None headers."""
    headers = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = (
        f"\r\n{name}: {value}" for name, value in headers.items() if value is not None
    )
    head = f"WARC/1.1{''.join(lines)}".encode()
    return zlib.compress(head + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP_WBITS)


def _seek_member(stream: BinaryIO, offset: int) -> tuple[int, bytes]:
    """Scan from ``offset`` for the gzip magic number; return its offset and the bytes read there."""
    stream.seek(offset)
    tail = b""
    while chunk := stream.read(_READ_BYTES):
        data = tail + chunk
        if (magic_idx := data.find(_GZIP_MAGIC)) >= 0:
            return offset - len(tail) + magic_idx, data[magic_idx:]
        offset = offset + len(chunk)
        tail = data[1 - len(_GZIP_MAGIC) :]
    return offset, b""


def read_members(stream: BinaryIO, max_bytes: int) -> Iterator[GzipMember]:
    """Incrementally decompress and yield each gzip member, resuming after corrupt ones."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        end = offset
        try:
            while not decompressor.eof:
                if not (chunk := pending or stream.read(_READ_BYTES)):
                    raise CorruptRecordError("the file ends inside a gzip member")
                content += decompressor.decompress(chunk, max_bytes + 1 - len(content))
                if len(content) > max_bytes:
                    raise CorruptRecordError(
                        f"the record is longer than {max_bytes} bytes"
                    )
                pending = decompressor.unused_data
                end += len(chunk) - len(pending)
        except (zlib.error, CorruptRecordError) as exc:
            end, pending = _seek_member(stream, offset + 1)
            yield GzipMember(offset, end - offset, None, str(exc))
        else:
            yield GzipMember(offset, end - offset, bytes(content), None)
        offset = end


def _parse_headers(head: bytes) -> dict[str, str]:
    """Parse the header fields after the start line, unfolding continuation lines."""
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _verify_digest(data: bytes, headers: dict[str, str], field: str) -> None:
    if field not in headers:
        return
    algorithm, _, expected = headers[field].lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        raise CorruptRecordError(f"{field} uses an unknown algorithm")
    digest = hashlib.new(algorithm, data).digest()
    base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
    if expected.rstrip("=") not in (base32_digest, digest.hex()):
        raise CorruptRecordError(f"{field} does not match")


def parse_record(content: bytes) -> WarcRecord:
    """Parse the single record in a gzip member, validating its Content-Length and digests."""
    head, _, rest = content.partition(_BLANK_LINE)
    headers = _parse_headers(head)
    length = headers.get("content-length", "")
    if not head.startswith(b"WARC/") or not length.isdecimal() or len(length) > 18:
        raise CorruptRecordError("the member does not start with a WARC header")
    block = rest[: int(length)]
    if rest[len(block) :] != _BLANK_LINE:
        raise CorruptRecordError("the member does not end where Content-Length says")
    _verify_digest(block, headers, "warc-block-digest")

    http_head, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
    # Revisit, truncated and segmented records lack the full payload that their digest covers.
    is_partial = "warc-truncated" in headers or "warc-segment-number" in headers
    if headers.get("warc-type") != "revisit" and not is_partial:
        _verify_digest(payload, headers, "warc-payload-digest")
    return WarcRecord(headers, _parse_headers(http_head), payload)
