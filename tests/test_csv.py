"""Tests for strict CSV parsing. The corrupted files are synthetic."""

import codecs
import csv
import gzip
import hashlib
import io
import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordermill.operators.validation import (
    read_snapshot,
    validate_snapshot,
    validate_structure,
)
from ordermill.schema import RAW_COLUMNS
from ordermill.sources.csv_folder import read_delivery
from ordermill.sources.large_csv import split_large_files
from tests.builders import (
    CSV_HEADER,
    collect_multiset,
    make_csv_bytes,
    make_deliveries,
    make_order,
)

VALID_ROW = "1,Name,,,1,2024-01-01,1,[1]"
EDGE_CASE_TEXTS = [
    "",
    " ",
    "NULL",
    "\\N",
    "back\\",
    '"',
    '""',
    'a"b',
    "a,b",
    "a\nb",
    "a\r\nb",
    '",\n"',
    "\n\n\n",
    "Zoë 😀",
    " ",
]


def encode_lines(*lines: str) -> bytes:
    return "\n".join(lines).encode()


def by_standard_library(content: bytes) -> tuple:
    """Return the expected verdict, first bad record and row count, using Python's strict CSV and JSON parsers."""
    try:
        reader = csv.reader(
            io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True
        )
    except UnicodeDecodeError:
        return "encoding", None, None
    records = []
    try:
        records.extend(reader)
    except csv.Error:
        records.append([])

    def get_error(record: list[str]) -> str | None:
        if len(record) != len(RAW_COLUMNS):
            return "malformed"
        try:
            value = json.loads(record[-1])
        except ValueError:
            return "invalid_json"
        return None if type(value) is list and value else "not_array"

    if records[:1] != [list(RAW_COLUMNS)]:
        return "header", None, None
    errors = [
        (get_error(record), number, None)
        for number, record in enumerate(records[1:], 1)
        if get_error(record)
    ]
    return (
        errors[0]
        if errors
        else ("ok", None, len(records) - 1) if records[1:] else ("no_rows", None, None)
    )


def generate_mutated_files(seed: int, count: int) -> list[bytes]:
    rng = random.Random(seed)
    files = []
    for _ in range(count):
        rows = [
            make_order(
                n,
                customer_name=rng.choice(EDGE_CASE_TEXTS),
                order_items=rng.choice(["[1]", '[\n"a",\n2\n]', '[{"a":1,"a":2}]']),
            )
            for n in range(6)
        ]
        content = make_csv_bytes(
            *rows, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        )
        for _ in range(rng.choice([0, 1, 1, 2])):
            offset = rng.randrange(len(CSV_HEADER) - 5, len(content))
            content = (
                content[:offset]
                + rng.choice(
                    [b'"', b'"', b'""', b",", b"\n", b"\r", b"", b"x", b"\xe9"]
                )
                + content[offset + rng.randrange(2) :]
            )
        files.append(content.replace(b"\n", rng.choice([b"\n", b"\r\n", b"\r"])))
    return files


def test_verdicts_follow_precedence_order(spark):
    cases = {
        encode_lines(CSV_HEADER, VALID_ROW): ("ok", None, 1),
        codecs.BOM_UTF8
        + encode_lines(CSV_HEADER, VALID_ROW, VALID_ROW, ""): ("ok", None, 2),
        encode_lines(CSV_HEADER, VALID_ROW.replace("Name", 'a"b')): ("ok", None, 1),
        f'{CSV_HEADER}\r{VALID_ROW}\r\n{VALID_ROW[:-3]}"[1]"\r'.encode(): (
            "ok",
            None,
            2,
        ),
        encode_lines(CSV_HEADER, VALID_ROW.replace("Name", "a\rb")): (
            "malformed",
            1,
            None,
        ),
        b"wrong header \xe9": ("encoding", None, None),
        encode_lines(CSV_HEADER, VALID_ROW) + b"\xed\xa0\x80": ("encoding", None, None),
        b"": ("header", None, None),
        codecs.BOM_UTF8 * 2
        + encode_lines(CSV_HEADER, VALID_ROW): ("header", None, None),
        encode_lines(CSV_HEADER.upper(), VALID_ROW): ("header", None, None),
        encode_lines(",".join(reversed(RAW_COLUMNS)), VALID_ROW): (
            "header",
            None,
            None,
        ),
        encode_lines(CSV_HEADER + ",", VALID_ROW): ("header", None, None),
        encode_lines("", CSV_HEADER, VALID_ROW): ("header", None, None),
        encode_lines(CSV_HEADER): ("no_rows", None, None),
        encode_lines(CSV_HEADER, ""): ("no_rows", None, None),
        encode_lines(CSV_HEADER, VALID_ROW, "", ""): ("malformed", 2, None),
        encode_lines(CSV_HEADER, VALID_ROW + ","): ("malformed", 1, None),
        encode_lines(CSV_HEADER, VALID_ROW, VALID_ROW[2:]): ("malformed", 2, None),
        encode_lines(CSV_HEADER, VALID_ROW.replace("[1]", '"[1]')): (
            "malformed",
            1,
            None,
        ),
        encode_lines(CSV_HEADER, VALID_ROW.replace("Name", '"Name" ')): (
            "malformed",
            1,
            None,
        ),
        encode_lines(CSV_HEADER, VALID_ROW + " x", "short"): ("invalid_json", 1, None),
        encode_lines(
            CSV_HEADER, VALID_ROW, VALID_ROW.replace("[1]", "{}"), VALID_ROW + "]"
        ): ("not_array", 2, None),
    }
    verdicts = (
        validate_snapshot(make_deliveries(spark, {0: list(cases)}).parts)
        .orderBy("file_id")
        .collect()
    )
    assert [(row.verdict, row.bad_record, row.source_rows) for row in verdicts] == list(
        cases.values()
    )
    assert [row.sha256 for row in verdicts] == [
        hashlib.sha256(content).hexdigest() for content in cases
    ]


@pytest.mark.parametrize(
    "cutting", [{}, {"one_part_bytes": 0, "records_per_part": 2}], ids=["whole", "cut"]
)
def test_verdicts_match_stdlib_on_mutated_files(spark, cutting):
    files = generate_mutated_files(seed=1, count=600)
    verdicts = (
        validate_snapshot(make_deliveries(spark, {0: files}, **cutting).parts)
        .orderBy("file_id")
        .collect()
    )
    assert [(row.verdict, row.bad_record, row.source_rows) for row in verdicts] == list(
        map(by_standard_library, files)
    )
    assert {"ok", "encoding", "header", "malformed", "invalid_json"} <= {
        row.verdict for row in verdicts
    }


@pytest.mark.parametrize(
    "dialect", [{}, {"lineterminator": "\r\n", "quoting": csv.QUOTE_ALL}]
)
def test_fields_round_trip_exactly(spark, dialect):
    rows = [
        dict.fromkeys(RAW_COLUMNS, text)
        for text in [*EDGE_CASE_TEXTS, '"a",' * 100_000]
    ]
    records_df = read_snapshot(
        make_deliveries(
            spark, {0: [codecs.BOM_UTF8 + make_csv_bytes(*rows, **dialect)]}
        ).parts
    )
    assert [
        row.asDict()
        for row in records_df.orderBy("record_number").select(*RAW_COLUMNS).collect()
    ] == rows


def test_malformed_record_excludes_file_but_invalid_json_does_not(spark):
    parts_df = make_deliveries(
        spark,
        {
            0: [
                encode_lines(CSV_HEADER, VALID_ROW, "short"),
                encode_lines(CSV_HEADER, VALID_ROW + " x"),
            ]
        },
    ).parts
    assert collect_multiset(read_snapshot(parts_df), "file_id", "order_items") == {
        (1, "[1] x"): 1
    }


def test_counts_all_structural_errors_and_invalid_quoting_once(spark):
    files = [
        encode_lines(CSV_HEADER, "short", VALID_ROW, "", '"a"b', "short", "short"),
        encode_lines("wrong", "short"),
        encode_lines(CSV_HEADER),
        b"\xff",
    ]
    failures_df = validate_structure(*make_deliveries(spark, {1: files, 2: []}))
    assert failures_df.count() == 10
    assert set(collect_multiset(failures_df.filter("failures > 0"))) == {
        (1, "malformed", 3),
        (1, "header", 1),
        (1, "no_rows", 1),
        (1, "encoding", 1),
        (2, "no_files", 1),
    }


def test_splitting_large_landed_file_preserves_record_numbers(spark):
    content = make_csv_bytes(
        *[make_order(n, customer_name="Two\nlines") for n in range(1, 30_001)]
    )
    parts_df = make_deliveries(spark, {0: [content]}).parts
    assert parts_df.count() == 16
    assert read_snapshot(parts_df).filter("record_number = order_id").count() == 30_000


def test_read_delivery_includes_nested_and_empty_files_and_skips_marker_files(
    spark, tmp_path
):
    (tmp_path / "part two").mkdir()
    for name, content in {
        "a 1%.csv": encode_lines(CSV_HEADER, VALID_ROW),
        "part two/empty.csv": b"",
        "_SUCCESS": b"",
    }.items():
        (tmp_path / name).write_bytes(content)
    assert collect_multiset(
        validate_snapshot(read_delivery(spark, str(tmp_path)).parts), "verdict"
    ) == {("ok",): 1, ("header",): 1}


@pytest.mark.parametrize("chunk_bytes", [7, 100])
def test_chunked_read_matches_whole_file_read(spark, tmp_path, chunk_bytes):
    long_file = make_csv_bytes(
        *[
            dict.fromkeys(RAW_COLUMNS, text) | {"order_items": "[1]"}
            for text in EDGE_CASE_TEXTS * 20
        ]
    )
    unterminated = make_csv_bytes(make_order())[:-1]
    files = [
        gzip.compress(unterminated),
        *generate_mutated_files(seed=chunk_bytes, count=60),
        *(unterminated + ending for ending in (b"", b"\r", b"\r\r", b"\r\n", b"\n\r")),
        *(
            codecs.BOM_UTF8 + body
            for body in (b"", long_file, codecs.BOM_UTF8 + unterminated)
        ),
        long_file[:-1],
        long_file.replace(b"\n", b"\r"),
        encode_lines(CSV_HEADER),
    ]
    for index, content in enumerate(files):
        (tmp_path / f"export [{index}].csv{'' if index else '.gz'}").write_bytes(
            content
        )
    whole_df = read_delivery(spark, str(tmp_path)).parts
    chunked_df = read_delivery(
        spark, str(tmp_path), whole_file_bytes=0, chunk_bytes=chunk_bytes
    ).parts
    assert chunked_df.groupBy("file_id").count().agg(F.max("count")).first()[0] > 100
    verdicts_df = validate_snapshot(chunked_df)
    assert collect_multiset(
        verdicts_df, "verdict", "bad_record", "source_rows"
    ) == Counter(map(by_standard_library, files))
    assert collect_multiset(verdicts_df) == collect_multiset(
        validate_snapshot(whole_df)
    )
    assert collect_multiset(read_snapshot(chunked_df)) == collect_multiset(
        read_snapshot(whole_df)
    )
    loads_df = make_deliveries(spark, {0: []}).loads
    assert collect_multiset(
        validate_structure(loads_df, chunked_df)
    ) == collect_multiset(validate_structure(loads_df, whole_df))


def test_split_large_files_fails_fast_on_unsupported_filesystem(spark):
    with pytest.raises(OSError, match="through PyArrow"):
        split_large_files(spark, {"unheard-of://store/orders.csv": 1 << 30})
