"""Encode WARC 1.1 records (ISO 28500) as one gzip member each, and parse records from a stream."""

import hashlib
import zlib
from collections.abc import Iterator, Mapping
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder for a null URL, since a record must have a target URI.
MISSING_URI = "about:invalid"
DIGEST_LABEL = "sha256:"
GZIP_LEVEL = 4

_GZIP_WBITS = 31
_MAX_LINE_BYTES = 1 << 24


def encode_warcinfo_record(record_id: str, date: str) -> bytes:
    """Encode the ``warcinfo`` record that starts an archive."""
    fields = {"WARC-Type": "warcinfo", "WARC-Record-ID": record_id, "WARC-Date": date}
    block = b"software: ordermill\r\nformat: WARC File Format 1.1\r\n"
    return _encode_gzip_member(
        {**fields, "Content-Type": "application/warc-fields"}, block
    )


def encode_capture_record(record: Mapping) -> bytes:
    """Encode a response, or a revisit if ``original`` is set. A revisit keeps the HTTP headers but not the payload."""
    original = record["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": record["date"],
        "WARC-Target-URI": _encode_target_uri(record["url"]),
        "WARC-Page-ID": record["page_id"],
        "WARC-Payload-Digest": record["payload_digest"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Truncated"] = "length"
        fields["WARC-Refers-To"] = original["record_id"]
        fields["WARC-Refers-To-Target-URI"] = _encode_target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = original["date"]
    return _encode_gzip_member(
        fields, record["http_head"] + (b"" if original else record["payload"])
    )


def read_captures(stream: BinaryIO) -> Iterator[dict]:
    """Yield responses and revisits from decompressed WARC. Raises ``ValueError`` on a truncated or corrupt record."""
    for fields, block in _iter_records(stream):
        record_type = fields.get("warc-type")
        if record_type not in ("response", "revisit"):
            continue
        http_head, payload = _split_http(block)
        digest = fields.get("warc-payload-digest")
        if record_type == "response":
            actual_digest = _digest(payload)
            if (
                digest
                and digest.startswith(DIGEST_LABEL)
                and len(digest) == len(actual_digest)
                and digest.lower() != actual_digest
            ):
                raise ValueError(
                    f"The payload of {fields.get('warc-record-id')} doesn't match its digest"
                )
            digest = digest or actual_digest
        page_id = fields.get("warc-page-id", "")
        url = fields.get("warc-target-uri")
        yield {
            "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
            "url": None if url == MISSING_URI else url,
            "date": fields.get("warc-date"),
            "record_id": fields.get("warc-record-id"),
            "record_type": record_type,
            "payload_digest": digest,
            "payload_bytes": len(payload) if record_type == "response" else None,
            "http_head": http_head,
            "payload": payload if record_type == "response" else None,
        }


def _encode_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block),
        GZIP_LEVEL,
        _GZIP_WBITS,
    )


def _iter_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline(_MAX_LINE_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}")
        fields, name = {}, ""
        while (
            line := stream.readline(_MAX_LINE_BYTES)
            .decode(errors="replace")
            .rstrip("\r\n")
        ):
            if line[0] in " \t":
                fields[name] = f"{fields.get(name, '')} {line.strip()}".strip()
            else:
                raw_name, _, value = line.partition(":")
                name = raw_name.lower()
                fields[name] = value.strip()
        length = int(fields.get("content-length", -1))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError(f"The record {fields.get('warc-record-id')} is cut off")
        yield fields, block


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    if not block.startswith(b"HTTP/"):
        return b"", block
    headers, separator, payload = block.partition(b"\r\n\r\n")
    return headers + separator, payload


def _digest(data: bytes) -> str:
    return DIGEST_LABEL + hashlib.sha256(data).hexdigest()


def _encode_target_uri(url: str | None) -> str:
    return MISSING_URI if url is None else quote(url, safe=punctuation)
