"""Serialization and parsing of individual WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "urn:x-page:no-url"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class Capture(NamedTuple):
    """The id and URL that identify a page in a WARC record."""

    page_id: int | None
    url: str | None

    @property
    def uri(self) -> str:
        """The URL, percent-encoded so that it is safe in a header line."""
        return quote(self.url, safe=string.punctuation) if self.url else _NO_URL

    def record_id(self, payload_digest: str) -> str:
        name = f"{self.page_id} {self.uri} {payload_digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


class Record(NamedTuple):
    """A parsed WARC record. A revisit omits the payload but includes its size and digest."""

    page_id: int | None
    url: str | None
    record_id: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def gzip_record(
    page: Capture, payload: bytes, original: Capture | None, date: str, level: int
) -> bytes:
    """Serialize a response record, or a revisit of `original`, as a standalone gzip member."""
    digest = _sha1(payload)
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    block = http_headers.encode() + (b"" if original else payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(digest),
        "WARC-Date": date,
        "WARC-Target-URI": page.uri,
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": _sha1(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original.page_id,
        }
    lines = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    record = b"".join([_VERSION, lines.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, level, _GZIP_WBITS)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Parse records from a decompressed archive. Raises ValueError on bad framing or digests."""
    while version := stream.readline():
        raw_headers = b"".join(iter(lambda: stream.readline() or b"\r\n", b"\r\n"))
        headers = _parse_headers(raw_headers)
        block = stream.read(int(headers.get("Content-Length", 0)))
        if version != _VERSION or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(
                "the archive holds something other than whole WARC 1.1 records"
            )
        http_headers, _, payload = block.partition(_BLANK_LINE)
        is_response = headers["WARC-Type"] == "response"
        digest = headers["WARC-Payload-Digest"]
        if (
            _sha1(block) != headers["WARC-Block-Digest"]
            or is_response
            and _sha1(payload) != digest
        ):
            raise ValueError(
                f"record {headers['WARC-Record-ID']} does not match its digests"
            )
        page_id = headers.get("WARC-Page-ID")
        refers_to = headers.get("WARC-Refers-To-Page-ID")
        yield Record(
            page_id=page_id and int(page_id),
            url=(
                None
                if headers["WARC-Target-URI"] == _NO_URL
                else headers["WARC-Target-URI"]
            ),
            record_id=headers["WARC-Record-ID"],
            record_type=headers["WARC-Type"],
            refers_to=refers_to and int(refers_to),
            payload_bytes=(
                len(payload) if is_response else _parse_content_length(http_headers)
            ),
            payload_digest=digest.removeprefix("sha1:"),
            payload=payload if is_response else None,
        )


def _parse_content_length(http_headers: bytes) -> int:
    return int(_parse_headers(http_headers)["Content-Length"])


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    return dict(
        line.split(": ", 1)
        for line in raw_headers.decode().split("\r\n")
        if ": " in line
    )
