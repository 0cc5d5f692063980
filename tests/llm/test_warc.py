import gzip
import hashlib
import io
import re
import zlib
from collections import Counter
from datetime import UTC, datetime

import pytest

from ordermill.llm import warc, warc_format
from tests.builders import collect_multiset
from tests.llm.corpus import LONG_TEXT, create_documents_df, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
SHARED, SMALL = "é" * 50, "x" * 99
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 5


def build_external_record(
    record_type: str, index: int, digest: str, block: bytes
) -> bytes:
    fields = f"warc-type: {record_type}\r\nWARC-Target-URI:\r\n http://a.example/{index}\r\nWARC-Date: 200{index}\r\n"
    header = f"WARC/1.0\r\n{fields}WARC-Payload-Digest: sha1:{digest}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def iter_gzip_members(data: bytes):
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


def test_edge_case_pages_round_trip_with_large_payloads_deduplicated(
    spark, either_join, tmp_path
):
    pages = {
        (1, None, None): None,
        (2, "", ""): None,
        (3, "http://a.example/small", SMALL): None,
        (4, "http://a.example/small", SMALL): None,
        (-5, "http://a.example/first", SHARED): None,
        (6, None, SHARED): -5,
        (None, "http://a.example/unnumbered", SHARED): -5,
        (7, "http://a.example/", WARC_LIKE_PAYLOAD): None,
        (7, "http://a.example/", LONG_TEXT): None,
        **{(n, "http://hot.example/", WARC_LIKE_PAYLOAD): 7 for n in range(10, 500)},
    }
    captures_df = warc.pages_to_captures(
        with_conflicting_columns(
            create_documents_df(spark, [*pages, *pages], PAGES_SCHEMA)
        )
    )
    warc.write_archives(
        warc.deduplicate(captures_df), str(tmp_path / "web archive"), file_bytes=50_000
    )
    stored_df = warc.read_archives(spark, str(tmp_path / "web archive"))
    assert collect_multiset(stored_df, "record_type") == {
        ("response",): 7,
        ("revisit",): 492,
    }
    expected = Counter()
    for (page_id, url, html), original_page_id in pages.items():
        payload = (html or "").encode()
        expected[
            page_id,
            url,
            payload,
            len(payload),
            f"sha256:{hashlib.sha256(payload).hexdigest()}",
            original_page_id,
        ] += 1
    columns = (
        "page_id",
        "url",
        "payload",
        "payload_bytes",
        "payload_digest",
        "refers_to",
    )
    assert collect_multiset(warc.resolve_revisits(stored_df), *columns) == expected


def test_writes_standard_warc_with_one_gzip_member_per_record(spark, tmp_path):
    pages_df = create_documents_df(
        spark,
        [(1, "http://a.example/é \r\nX: y", SHARED), (2, "http://b.example/", SHARED)],
        PAGES_SCHEMA,
    )
    records_df = warc.deduplicate(
        warc.pages_to_captures(pages_df, datetime(2025, 1, 2, tzinfo=UTC))
    )
    warc.write_archives(
        records_df.coalesce(1).sortWithinPartitions("page_id"), str(tmp_path)
    )
    (archive_path,) = tmp_path.glob("*/*.warc.gz")
    headers, blocks = zip(
        *(
            member.split(b"\r\n\r\n", 1)
            for member in iter_gzip_members(archive_path.read_bytes())
        )
    )
    info, response, revisit = parsed_headers = [
        dict(re.findall(r"\n(.*?): ([^\r]*)", header.decode())) for header in headers
    ]
    assert [int(fields["Content-Length"]) + 4 for fields in parsed_headers] == list(
        map(len, blocks)
    )
    assert [fields["WARC-Type"] for fields in parsed_headers] == [
        "warcinfo",
        "response",
        "revisit",
    ]
    assert (
        len(
            {
                info["WARC-Record-ID"],
                response["WARC-Record-ID"],
                revisit["WARC-Record-ID"],
            }
        )
        == 3
    )
    assert revisit["WARC-Refers-To"] == response["WARC-Record-ID"]
    assert (
        revisit["WARC-Refers-To-Target-URI"] == "http://a.example/%C3%A9%20%0D%0AX:%20y"
    )
    assert revisit["WARC-Refers-To-Date"] == "2025-01-02T00:00:00Z"
    assert [SHARED.encode() in block for block in blocks] == [False, True, False]


def test_resolves_and_rewrites_external_archives(spark, tmp_path):
    http_head = b"HTTP/1.0 404 Not Found\r\n\r\n"
    source_dir = tmp_path / "in coming"
    target_dir = str(tmp_path / "out")
    source_dir.mkdir()
    responses = [
        build_external_record("response", n, "AAAA", http_head + SHARED.encode())
        for n in (1, 2)
    ]
    (source_dir / "a.warc").write_bytes(
        b"".join([build_external_record("request", 0, "", b"GET"), *responses])
    )
    revisits = build_external_record(
        "revisit", 3, "AAAA", http_head
    ) + build_external_record("revisit", 4, "LOST", http_head)
    (source_dir / "b.warc.gz").write_bytes(gzip.compress(revisits))
    resolved_df = warc.resolve_revisits(warc.read_archives(spark, str(source_dir)))
    with pytest.raises(Exception, match="no payload"):
        warc.deduplicate(resolved_df)
    warc.write_archives(
        warc.deduplicate(resolved_df.dropna(subset=["payload"])), target_dir
    )
    assert set(
        collect_multiset(
            warc.read_archives(spark, target_dir), "url", "record_type", "http_head"
        )
    ) == {
        (f"http://a.example/{n}", "response" if n == 1 else "revisit", http_head)
        for n in (1, 2, 3)
    }


@pytest.mark.parametrize(
    "damage", [lambda data: data[:-9], lambda data: data.replace(b"hello", b"jello")]
)
def test_rejects_corrupt_record(damage):
    record = dict.fromkeys(("original", "record_id", "date", "url", "page_id"))
    digest = f"sha256:{hashlib.sha256(b'hello there').hexdigest()}"
    record |= {"http_head": b"", "payload": b"hello there", "payload_digest": digest}
    encoded = warc_format.encode_capture_record(record)
    with pytest.raises(ValueError):
        list(warc_format.read_captures(io.BytesIO(damage(gzip.decompress(encoded)))))


def test_empty_input(spark, tmp_path):
    warc.write_archives(
        warc.deduplicate(
            warc.pages_to_captures(create_documents_df(spark, [], PAGES_SCHEMA))
        ),
        str(tmp_path),
    )
    assert warc.resolve_revisits(warc.read_archives(spark, str(tmp_path))).count() == 0
