"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"


def labelled_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def hex_digest(header_value: str | None) -> str | None:
    """Convert a base32 or base16 SHA-1 header value to lowercase hex. Return None if missing or not SHA-1."""
    algorithm, _, digest = (header_value or "").lower().partition(":")
    if algorithm != "sha1":
        return None
    return (
        base64.b32decode(digest, casefold=True).hex() if len(digest) == 32 else digest
    )


def format_http_headers(payload_bytes: int) -> bytes:
    """Build the HTTP status line and headers for a UTF-8 HTML response."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def http_payload(block: bytes) -> bytes:
    """Extract the body of an HTTP message."""
    return block.partition(_BLANK_LINE)[2]


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize an HTTP response as a WARC record, adding content headers for ``block`` and omitting None values."""
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_digest(hashlib.sha1(block).digest()),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (headers, block) per record, with lowercase header names. Raises ``ValueError`` on a corrupt stream."""
    for version_line in stream:
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"A record starts with {version_line[:40]!r}.")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers.get("content-length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(
                f"Record {headers.get('warc-record-id')} does not end where its length says."
            )
        yield headers, block
