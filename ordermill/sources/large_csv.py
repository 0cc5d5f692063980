"""Split CSV files of any size at record boundaries, so that multiple tasks can parse one file in parallel.

Quoted fields can contain line breaks, so a task that starts mid-file can't tell where its first record begins.
Each chunk of lines is therefore scanned speculatively for both start states: between two records, and inside a
quoted field. A pass over these small per-chunk statistics, in file order, resolves the actual state. This is
the two-pass method of Ge et al., "Speculative Distributed CSV Data Parsing for Big Data Analytics" (2019).
"""

import hashlib
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    last,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    udf,
    when,
)

from ordermill.frames import create_local_dataframe
from ordermill.functions.text import matches
from ordermill.session import run_in_parallel
from ordermill.sources.csv_records import (
    FIELD,
    LINE_END,
    QUOTED_TEXT,
    TERMINATED_RECORD,
    decode_utf8,
    strip_byte_order_mark,
)
from ordermill.sources.scratch import materialize
from ordermill.sources.task_files import open_file, require_access

CHUNK_BYTES = 4 << 20
CHUNKS_PER_TASK = 16

_CHUNK_KEY = ["file_name", "chunk"]
_UNTERMINATED_RECORD = rf'(?:{FIELD},)*+"{QUOTED_TEXT}'
_RECORD_CONTINUATION = rf'\A{QUOTED_TEXT}"(?:,{FIELD})*+{LINE_END}'
_PROBE_BYTES = 1 << 16


def split_large_files(
    spark: SparkSession, file_sizes: Mapping[str, int], chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Split files into parts, without file or load IDs. ``file_sizes`` maps each URI to its size in bytes."""
    require_access(next(iter(file_sizes)))
    files_df = create_local_dataframe(
        spark, file_sizes.items(), "file_name string, size_bytes bigint"
    )
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = max(
        num_cores, sum(file_sizes.values()) // (CHUNK_BYTES * CHUNKS_PER_TASK)
    )
    chunks_df, checksums_df = run_in_parallel(
        spark,
        lambda: materialize(
            _with_chunk_stats(
                _read_line_aligned_chunks(files_df, chunk_bytes, num_tasks)
            )
        ),
        lambda: materialize(
            _compute_checksums(files_df.repartition(min(len(file_sizes), num_cores)))
        ),
    )
    offsets_df = materialize(
        _compute_chunk_offsets(chunks_df).join(checksums_df, "file_name")
    )
    resolved_df = chunks_df.select(*_CHUNK_KEY, "text").join(offsets_df, _CHUNK_KEY)

    # When a record spans chunks, append its continuation to the chunk in which the record starts.
    text = col("text")
    continuation = when(
        col("begins_part"), regexp_extract(text, _RECORD_CONTINUATION, 0)
    ).otherwise(text)
    continuations_df = (
        resolved_df.filter("starts_inside")
        .withColumn("piece", struct("chunk", continuation.alias("text")))
        .groupBy("file_name", col("previous_part").alias("chunk"))
        .agg(sort_array(collect_list("piece"))["text"].alias("ending"))
    )
    part_text = when(
        col("starts_inside"), regexp_replace(text, _RECORD_CONTINUATION, "")
    ).otherwise(text)
    return (
        resolved_df.filter("begins_part")
        .join(materialize(continuations_df), _CHUNK_KEY, "left")
        .select(
            *checksums_df.columns,
            "first_record",
            concat(part_text, concat_ws("", "ending")).alias("text"),
        )
    )


def _read_line_aligned_chunks(
    files_df: DataFrame, chunk_bytes: int, num_tasks: int
) -> DataFrame:
    """Read raw file bytes as text chunks, split at the first line terminator after each multiple of ``chunk_bytes``."""

    def find_next_line_start(file: pa.NativeFile, offset: int, limit: int) -> int:
        """Return the start of the first line after ``offset``, or the file size if the search reaches ``limit``."""
        for position in range(offset, min(limit, file.size()), _PROBE_BYTES):
            if line_break := re.search(
                rb"[\r\n]", file.read_at(_PROBE_BYTES, position)
            ):
                return (
                    position
                    + line_break.end()
                    + (file.read_at(2, position + line_break.start()) == b"\r\n")
                )
        return file.size()

    def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, offset in zip(
                batch["file_name"].to_pylist(), batch["chunk"].to_pylist()
            ):
                with open_file(uri) as file:
                    start = (
                        find_next_line_start(file, offset, offset + chunk_bytes)
                        if offset
                        else 0
                    )
                    end = (
                        find_next_line_start(file, offset + chunk_bytes, file.size())
                        if start < file.size()
                        else start
                    )
                    if start < end:
                        content = file.read_at(end - start, start)
                        yield pa.record_batch(
                            {
                                "file_name": [uri],
                                "chunk": [offset],
                                "content": [content],
                            }
                        )

    offsets = sequence(lit(0), col("size_bytes") - 1, lit(chunk_bytes))
    splits_df = files_df.select(
        "file_name", explode(offsets).alias("chunk")
    ).repartition(num_tasks)
    chunks_df = splits_df.mapInArrow(
        read_chunks, "file_name string, chunk bigint, content binary"
    )
    text = col("text")
    return chunks_df.select(
        *_CHUNK_KEY, decode_utf8(col("content")).alias("text")
    ).withColumn(
        "text", when(col("chunk") == 0, strip_byte_order_mark(text)).otherwise(text)
    )


def _with_chunk_stats(chunks_df: DataFrame) -> DataFrame:
    """Add each chunk's count of terminated records and its end state, for both possible start states."""
    for start_state, text in (
        ("between", col("text")),
        ("inside", concat(lit('"'), "text")),
    ):
        remainder = col(start_state)
        stats = struct(
            regexp_count(text, lit(rf"\G{TERMINATED_RECORD}")).alias("records"),
            (remainder != "").alias("ends_inside"),
            ((remainder != "") & ~matches(remainder, _UNTERMINATED_RECORD)).alias(
                "is_broken"
            ),
        )
        trailing_text = regexp_replace(text, rf"\A(?:{TERMINATED_RECORD})*+", "")
        chunks_df = chunks_df.withColumn(start_state, trailing_text).withColumn(
            start_state, stats
        )
    return chunks_df


def _compute_chunk_offsets(chunks_df: DataFrame) -> DataFrame:
    """Resolve each chunk's start state and record offset. The windows process one narrow row per chunk, without text.

    Chunks that follow malformed quoting are dropped, unless they are needed to report invalid UTF-8 as well.
    """
    preceding = (
        Window.partitionBy("file_name")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    end_if_between = col("between.ends_inside")
    end_if_inside = col("inside.ends_inside")
    # A chunk preserves the quote state, flips it, or resets it to a fixed value. Only flips since the last reset count.
    flips = col("flips")
    last_reset = last(
        when(end_if_between == end_if_inside, flips + end_if_inside.cast("int")),
        ignorenulls=True,
    ).over(preceding)
    starts_inside = col("starts_inside")
    stats = when(starts_inside, col("inside")).otherwise(col("between"))
    is_undecodable = stats["records"].isNull()
    prior_record_count = coalesce(F.sum(stats["records"]).over(preceding), lit(0))
    return (
        chunks_df.withColumn(
            "flips", count_if(end_if_between & ~end_if_inside).over(preceding)
        )
        .withColumn("starts_inside", (flips + coalesce(last_reset, lit(0))) % 2 == 1)
        .withColumn(
            "begins_part", is_undecodable | ~starts_inside | (stats["records"] > 0)
        )
        .withColumns(
            {
                "first_record": prior_record_count + starts_inside.cast("int"),
                "previous_part": F.max(when(col("begins_part"), col("chunk"))).over(
                    preceding
                ),
                "is_needed": is_undecodable
                | (count_if(is_undecodable | stats["is_broken"]).over(preceding) == 0),
            }
        )
        .filter("is_needed")
        .select(
            *_CHUNK_KEY, "starts_inside", "begins_part", "first_record", "previous_part"
        )
    )


def _compute_checksums(files_df: DataFrame) -> DataFrame:
    """Add each file's SHA-256. The hash can't be parallelized, so one task streams each file in constant memory."""

    @udf("string", useArrow=True)
    def sha256_of_file(uri: str) -> str:
        with open_file(uri) as file:
            return hashlib.file_digest(file, "sha256").hexdigest()

    return files_df.withColumn("sha256", sha256_of_file("file_name"))
