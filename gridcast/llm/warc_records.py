"""Format and parse WARC 1.1 (ISO 28500) HTTP response records, one per gzip member."""

import base64
import gzip
import hashlib
from collections.abc import Mapping

from gridcast.llm.zip_directory import BadPackageError

PAGE_ID_FIELD = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32, the web archive convention."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def format_record(fields: Mapping[str, object], payload: bytes) -> bytes:
    """Build a gzipped record with the given WARC fields. Revisit records omit the HTTP body."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if fields["WARC-Type"] == "revisit" else payload
    )
    content_fields = {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    record = (
        _format_header("WARC/1.1", {**fields, **content_fields}) + block + _BLANK_LINE
    )
    return gzip.compress(record, compresslevel=1, mtime=0)


def _parse_header(data: bytes) -> tuple[str, dict[str, str], bytes]:
    """Return the first line, the fields keyed by lowercase name, and the bytes after the header."""
    header, _, rest = data.partition(_BLANK_LINE)
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    first_line, *lines = unfolded.split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return first_line, {name.lower(): value.strip() for name, _, value in pairs}, rest


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse an optionally gzipped record into its fields, keyed by lowercase name, and payload.

    The payload is the raw body for an HTTP message, or the whole content block otherwise.
    """
    version, fields, rest = _parse_header(
        gzip.decompress(data) if data[:2] == _GZIP_MAGIC else data
    )
    length = fields.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdigit()
        or int(length) > len(rest)
    ):
        raise BadPackageError("The range does not hold a whole WARC record.")
    block = rest[: int(length)]
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, block.partition(_BLANK_LINE)[2] if is_http else block
