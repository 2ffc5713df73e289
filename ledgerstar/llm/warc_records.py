"""Encode and decode pages as WARC 1.1 records, each compressed as a separate gzip member for random access."""

import base64
import hashlib
import re
import uuid
import zlib
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "urn:ledgerstar:no-url"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def encode_target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters so that the URL can't terminate its header line."""
    return (
        _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url) if url else NO_URL
    )


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{encode_target_uri(url)} {page_id} {digest}').urn}>"


def encode_record(page: dict, date: str, compression_level: int) -> bytes:
    """Encode a page as a ``response`` record, or as a ``revisit`` with only HTTP headers if ``refers_to`` is set."""
    is_revisit = page["refers_to"] is not None
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}"
    block = (
        http_header.encode() + _BLANK_LINE + (b"" if is_revisit else page["payload"])
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                page["refers_to"], page["refers_to_url"], page["digest"]
            ),
            "WARC-Refers-To-Target-URI": encode_target_uri(page["refers_to_url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page["refers_to"],
        }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE,
        compression_level,
        _GZIP_WBITS,
    )


def _fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])


def decode_record(gzip_member: bytes) -> dict:
    """Decode a record written by ``encode_record``. Raises if it is truncated or its payload digest doesn't match."""
    header, _, body = zlib.decompress(gzip_member, _GZIP_WBITS).partition(_BLANK_LINE)
    fields = _fields(header)
    http_header, _, payload = body[: int(fields["Content-Length"])].partition(
        _BLANK_LINE
    )
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    is_revisit = fields["WARC-Type"] == "revisit"
    if not is_revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of record {fields['WARC-Record-ID']} doesn't match its digest"
        )
    return {
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": (
            None if fields["WARC-Target-URI"] == NO_URL else fields["WARC-Target-URI"]
        ),
        "record_type": fields["WARC-Type"],
        "refers_to": int(fields["Refers-To-Page-ID"]) if is_revisit else None,
        "payload_digest": digest,
        "payload_bytes": (
            int(_fields(http_header)["Content-Length"]) if is_revisit else len(payload)
        ),
        "payload": None if is_revisit else payload,
    }
