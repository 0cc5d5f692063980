"""Reads a delivery from a CSV file or a directory of CSV files on any filesystem that Spark supports."""

from datetime import UTC, datetime
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from ordermill.frames import create_local_dataframe, union_all
from ordermill.schema import LOADS_SCHEMA
from ordermill.sources.csv_records import Deliveries, to_single_parts
from ordermill.sources.large_csv import CHUNK_BYTES, split_large_files

# Files up to this size are read by one task; larger ones are split. The raw bytes are validated identically either way.
MAX_WHOLE_FILE_BYTES = 64 << 20


def read_delivery(
    spark: SparkSession,
    source: str,
    load_id: int = 0,
    validate_only: bool = False,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> Deliveries:
    """Build one load request for all files at ``source``, excluding hidden files (prefixed with ``.`` or ``_``)."""
    scan_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source)
    )
    files_df = scan_df.select(
        col("_metadata.file_path").alias("file_name"), "length", "content"
    )
    # Collect only names and sizes, which doesn't require opening any files.
    file_sizes = dict(files_df.select("file_name", "length").collect())
    id_columns = {
        "file_id": xxhash64("file_name"),
        "load_id": lit(load_id).cast("bigint"),
    }

    # The scan skips zero-byte files. Add them back so that they cause the load to be rejected.
    scanned_paths = {_uri_to_path(name) for name in file_sizes}
    empty_file_rows = [
        (name, b"")
        for name in scan_df.inputFiles()
        if _uri_to_path(name) not in scanned_paths
    ]
    empty_files_df = create_local_dataframe(
        spark, empty_file_rows, "file_name string, content binary"
    )
    small_files_df = union_all(
        [files_df.filter(col("length") <= whole_file_bytes), empty_files_df]
    )
    part_dfs = [to_single_parts(small_files_df.withColumns(id_columns))]
    if large_file_sizes := {
        name: size for name, size in file_sizes.items() if size > whole_file_bytes
    }:
        part_dfs.append(
            split_large_files(spark, large_file_sizes, chunk_bytes).withColumns(
                id_columns
            )
        )

    load_request = (
        load_id,
        datetime.now(UTC).replace(tzinfo=None),
        "local",
        None,
        validate_only,
    )
    return Deliveries(
        create_local_dataframe(spark, [load_request], LOADS_SCHEMA), union_all(part_dfs)
    )


def _uri_to_path(uri: str) -> str:
    return unquote(urlsplit(uri).path)
