"""Read and write deduplicated WARC archives: each payload is stored once, and duplicates become revisit records.

A *capture* is a row of ``page_id``, ``url``, ``date`` (in WARC format), ``http_head`` and ``payload``. To
deduplicate existing archives, pass the output of :func:`resolve_revisits` to :func:`deduplicate`.
"""

import io
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    format_string,
    isnotnull,
    length,
    lit,
    raise_error,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.frames import union_all
from ordermill.llm import blockfiles, warc_format
from ordermill.llm.documents import dedup_sort_key, remove_by_keys
from ordermill.operators.hot_keys import skew_aware_join, estimate_row_weight
from ordermill.sources.filesystem import SharedPath
from ordermill.sources.scratch import materialize, release

# Below this size a revisit record would save less than its extra header fields cost.
MIN_DEDUP_BYTES = 100
BLOCK_BYTES = 4 << 20

_HEADER_SCHEMA = (
    "page_id long, url string, date string, record_id string, record_type string, payload_digest string, "
    "payload_bytes long"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def pages_to_captures(
    pages: DataFrame, captured_at: datetime | None = None
) -> DataFrame:
    """Convert pages to captures dated ``captured_at`` (default: now). The payload is UTF-8 ``html``, empty if null."""
    payload = coalesce("html", lit("")).cast("binary")
    return pages.select(
        "page_id",
        "url",
        lit(_format_warc_date(captured_at)).alias("date"),
        format_string(_HTTP_HEADER_TEMPLATE, length(payload))
        .cast("binary")
        .alias("http_head"),
        payload.alias("payload"),
    )


def deduplicate(
    captures: DataFrame, min_dedup_bytes: int = MIN_DEDUP_BYTES
) -> DataFrame:
    """Return the records to write, with a recomputed ``record_id`` and ``payload_digest``, and ``original`` for revisits.

    Among captures with identical payloads of at least ``min_dedup_bytes``, the first by ``page_id`` and then date
    becomes the response and the rest become revisits. Rows with the same id, URL, date and payload count as one
    capture. A null payload, such as that of an unresolved revisit, fails the job instead of being silently dropped.

    Only headers are shuffled by digest, and they are aggregated first. Payloads go from the scan to the archives
    without a shuffle, unless there are too many revisits to broadcast.
    """
    payload = coalesce("payload", raise_error(lit("A capture has no payload")))
    digest = concat(lit(warc_format.DIGEST_LABEL), sha2(payload, 256))
    records = captures.select(
        "page_id", "url", "date", "http_head", "payload", digest.alias("payload_digest")
    )
    records = records.withColumn(
        "record_id", _record_id("page_id", "url", "date", "payload_digest")
    )
    key_cols = [
        "record_id",
        "page_id",
        "url",
        "date",
        "payload_digest",
        length("payload").alias("size"),
    ]
    distinct_headers = records.groupBy(*key_cols).agg(
        F.min("http_head").alias("http_head"), count("*").alias("n")
    )
    headers = materialize(distinct_headers)

    candidates = headers.where(col("size") >= min_dedup_bytes)
    originals = candidates.groupBy("payload_digest").agg(
        F.min(dedup_sort_key("page_id", "date", "record_id", "url")).alias("original"),
        count("*").alias("captures"),
    )
    capture_count = col("captures")
    row_weight = estimate_row_weight(
        "payload_digest", "original.record_id", "original.url"
    )
    matched = skew_aware_join(
        candidates,
        originals.where(capture_count > 1),
        ["payload_digest"],
        capture_count,
        row_weight=row_weight,
    )
    is_revisit = col("record_id") != col("original.record_id")
    revisits = materialize(matched.where(is_revisit).drop("size", "n", "captures"))

    duplicate_keys = headers.where(col("n") > 1).select(
        "record_id", lit(True).alias("spare_one")
    )
    removal_keys = duplicate_keys.unionByName(
        revisits.select("record_id", lit(False).alias("spare_one"))
    )
    removal_keys = removal_keys.groupBy("record_id").agg(
        bool_and("spare_one").alias("spare_one")
    )
    responses = remove_by_keys(records, removal_keys, ["record_id"])
    release(headers)
    return union_all([responses, revisits])


def write_archives(
    records: DataFrame, output_dir: str, file_bytes: int = blockfiles.TARGET_FILE_BYTES
) -> None:
    """Write the output of :func:`deduplicate` as ``.warc.gz`` files, with an index that makes them splittable.

    Whitespace, control and non-ASCII characters in URLs are percent-encoded.
    """
    warcinfo_date = _format_warc_date()

    def encode_file_header(file_key: str) -> bytes:
        return warc_format.encode_warcinfo_record(
            f"<{uuid5(NAMESPACE_URL, file_key).urn}>", warcinfo_date
        )

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[blockfiles.Block]:
        gzip_members = (
            warc_format.encode_capture_record(record)
            for batch in batches
            for record in batch.to_pylist()
        )
        return (
            (b"".join(chunk), {"records": len(chunk)})
            for chunk in _batch_by_size(gzip_members, len, min(BLOCK_BYTES, file_bytes))
        )

    blockfiles.write_blocks(
        records,
        output_dir,
        encode_blocks,
        "records long",
        ".warc.gz",
        encode_file_header,
        file_bytes=file_bytes,
    )


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read response and revisit records from :func:`write_archives` output, or any ``.warc`` or ``.warc.gz`` files.

    ``payload_bytes`` and ``payload`` are null for revisits. If ``payloads`` is false, ``http_head`` and ``payload`` are
    omitted, but records are still read and their digests verified. An unindexed file is streamed by a single task.
    """
    if (SharedPath(spark, path) / blockfiles.INDEX_FILE).exists():
        index = blockfiles.read_index(spark, path)
    else:
        reader = spark.read.format("binaryFile").options(
            recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
        )
        files = reader.load(path).select(
            col("_metadata.file_path").alias("file"), "length"
        )
        index = materialize(files.withColumn("offset", lit(0)))
    schema = _HEADER_SCHEMA + (", http_head binary, payload binary" if payloads else "")
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def decode_block(stream: pa.NativeFile, entry: dict) -> Iterator[pa.RecordBatch]:
        decompressed = (
            pa.CompressedInputStream(stream, "gzip")
            if entry["file"].endswith(".gz")
            else stream
        )
        captures = warc_format.read_captures(io.BufferedReader(decompressed, 1 << 16))
        for chunk in _batch_by_size(
            captures,
            lambda capture: 1000 + (capture["payload_bytes"] or 0),
            BLOCK_BYTES,
        ):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return blockfiles.read_blocks(index, decode_block, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload size, and payload if loaded, from the first response with the same digest.

    Adds ``refers_to``, the ``page_id`` of that response, which is null for responses. Unmatched revisits keep
    their nulls. ``records`` is scanned several times, so it should be materialized first.
    """
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    is_response = col("record_type") == "response"
    response_sort_key = when(
        is_response & isnotnull("payload_digest"),
        dedup_sort_key("page_id", "date", *payload_cols),
    )
    digests = records.groupBy("payload_digest").agg(
        F.min(response_sort_key).alias("first"), count_if(~is_response).alias("_n")
    )
    originals = digests.where(col("_n") > 0).select(
        "payload_digest",
        "_n",
        col("first.page_id").alias("refers_to"),
        *[f"first.{name}" for name in payload_cols],
    )
    row_weight = estimate_row_weight(
        *[name for name in ("payload_digest", "payload") if name in records.columns]
    )
    revisits = records.where(~is_response).drop(*payload_cols)
    resolved = skew_aware_join(
        revisits, originals, ["payload_digest"], col("_n"), "left", row_weight
    )
    return union_all([records.where(is_response), resolved.drop("_n")])


def _record_id(*columns: str) -> Column:
    """Derive a deterministic UUID for a capture, so that task retries write the same id and revisits can refer to it."""
    digest = sha2(to_json(struct(*columns)), 256)
    return regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-a$4-$5>"
    )


def _format_warc_date(timestamp: datetime | None = None) -> str:
    return (
        (timestamp or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )


def _batch_by_size(
    items: Iterable, size_fn: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Group consecutive items into batches, yielding each as soon as its total size reaches ``target_size``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_fn(item)
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
