"""Serialize and parse records in the Web ARChive (WARC) format, version 1.1 (ISO 28500:2017)."""

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

PAGE_HEADER = "Page-ID"

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_URI = re.compile(r'[\x00-\x20\x7f<>"]')
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class Capture(NamedTuple):
    """A captured page, with the hexadecimal SHA-256 digest of its payload."""

    page_id: int
    url: str | None
    digest: str

    def record_id(self) -> str:
        """Return a deterministic record id derived from the page id and payload digest."""
        return _record_id(f"page/{self.page_id}/{self.digest}")

    def uri(self) -> str:
        """Return the URL with header-unsafe characters percent-encoded, or a URN if it is missing."""
        escaped = _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), self.url or "")
        return escaped or f"urn:page:{self.page_id}"


def build_info_record(file_id: str, date: str) -> bytes:
    """Build the compressed ``warcinfo`` record that starts a file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"file/{file_id}"),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: pitchlake\r\nformat: WARC File Format 1.1\r\n"
    )


def build_response_record(page: Capture, payload: bytes, date: str) -> bytes:
    """Build a compressed ``response`` record containing the page's payload."""
    return _build_gzip_member(
        _build_page_headers("response", page, date),
        _build_http_headers(len(payload)) + payload,
    )


def build_revisit_record(
    page: Capture, content_length: int, original: Capture, date: str
) -> bytes:
    """Build a compressed ``revisit`` record that refers to ``original`` for its payload."""
    headers = _build_page_headers("revisit", page, date) | {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id(),
        "WARC-Refers-To-Target-URI": original.uri(),
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
    }
    return _build_gzip_member(headers, _build_http_headers(content_length))


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record of an uncompressed stream.

    Header names are lowercased. Raises ``ValueError`` if a record is truncated or does not match
    its SHA-256 block digest.
    """
    while version := stream.readline():
        if not version.startswith(b"WARC/1."):
            raise ValueError(f"expected a WARC record, found {version[:20]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip(" \t")
        block = stream.read(int(headers["content-length"]))
        digest = headers.get("warc-block-digest", "")
        digest_mismatch = digest.startswith("sha256:") and digest != _digest(block)
        if digest_mismatch or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(f"record {headers.get('warc-record-id')} is damaged")
        yield headers, block


def extract_http_payload(block: bytes) -> bytes:
    """Return the HTTP body from a response record's block."""
    return block.partition(_BLANK_LINE)[2]


def _build_page_headers(
    record_type: str, page: Capture, date: str
) -> dict[str, object]:
    return {
        "WARC-Type": record_type,
        "WARC-Record-ID": page.record_id(),
        "WARC-Date": date,
        "WARC-Target-URI": page.uri(),
        "WARC-Payload-Digest": f"sha256:{page.digest}",
        PAGE_HEADER: page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }


def _build_http_headers(content_length: int) -> bytes:
    prefix = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    return prefix + b"Content-Length: %d" % content_length + _BLANK_LINE


def _build_gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one record as a standalone gzip member with no timestamp."""
    headers = {
        **headers,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    header_bytes = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items()
    ).encode()
    return zlib.compress(
        b"".join([_VERSION, header_bytes, _BLANK_LINE, block, _BLANK_LINE]),
        wbits=_GZIP_WBITS,
    )


def _digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
