"""Task-side reading and writing of file formats that Spark has no writer for.

A folder contains large files of self-contained blocks, and ``index.parquet`` with one row per block: its ``file``,
``offset`` and ``length``, and its write order as ``task`` and ``number``. Readers locate blocks through the index,
so multiple tasks can read the same file.

Each file is written to a temporary path and renamed on completion, to a name that ends in a content hash. A retried
task therefore overwrites its own files, and the index lists only files from task attempts that Spark accepted. The
index is committed last, atomically. Tasks do their I/O through PyArrow, which needs its own file system access.
"""

from collections.abc import Callable, Iterator
from itertools import chain, count
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64

from ordermill.sources.filesystem import ManagedFolder, SharedPath, escape_glob
from ordermill.sources.scratch import materialize
from ordermill.sources.task_files import resolve_uri, open_file

INDEX_FILE = "index.parquet"
TARGET_FILE_BYTES = 1 << 30
TARGET_TASK_BYTES = 128 << 20

# A block's payload, and its values for the extra index columns.
Block = tuple[bytes, dict]


def write_blocks(
    rows: DataFrame,
    folder: str,
    encode: Callable[[Iterator[pa.RecordBatch]], Iterator[Block]],
    facts: str,
    suffix: str,
    make_header: Callable[[str], bytes] | None = None,
    extend_index: Callable[[DataFrame], DataFrame] | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Encode each partition with ``encode`` and write the blocks to a folder that has no index yet.

    ``facts`` is the DDL schema of the extra index columns. ``make_header`` builds a file's header from a key unique
    to that file. On failure, the files written by this call are deleted, so it is safe to retry.
    """
    root = SharedPath(rows.sparkSession, folder)
    if (root / INDEX_FILE).exists():
        raise FileExistsError(f"{root} has been written already")
    run_name = f"files-{uuid4().hex[:12]}"
    run_dir = ManagedFolder(root, run_name)
    root_uri = root.uri()
    schema = StructType.fromDDL(
        f"file string, offset long, length long, task int, number int, {facts}"
    )
    arrow_schema = to_arrow_schema(schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_uri(root_uri)
        partition_id = TaskContext.get().partitionId()
        block_numbers = count()
        blocks = encode(batches)
        for file_number, first_block in enumerate(blocks):
            temp_path, digest, entries = (
                f"{path}/{run_name}/.{uuid4().hex}",
                xxh3_64(),
                [],
            )
            with fs.open_output_stream(temp_path, compression=None) as out:
                if make_header:
                    out.write(make_header(f"{run_name}/{partition_id}/{file_number}"))
                for data, metadata in chain([first_block], blocks):
                    entries.append(
                        {
                            "offset": out.tell(),
                            "length": len(data),
                            "number": next(block_numbers),
                            **metadata,
                        }
                    )
                    out.write(data)
                    digest.update(data)
                    if out.tell() >= file_bytes:
                        break
            name = f"{run_name}/part-{partition_id:06d}-{entries[0]['number']:06d}-{digest.hexdigest()}{suffix}"
            fs.move(temp_path, f"{path}/{name}")
            yield pa.RecordBatch.from_pylist(
                [{"file": name, "task": partition_id, **entry} for entry in entries],
                arrow_schema,
            )

    try:
        index = rows.mapInArrow(write_partition, schema)
        index = extend_index(materialize(index)) if extend_index else index
        index.write.parquet(str(run_dir / INDEX_FILE))
        if not (run_dir / INDEX_FILE).rename_to_new(root / INDEX_FILE):
            raise FileExistsError(f"{root} has been written by another job")
    except Exception:
        run_dir.delete()
        raise


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's index, resolving each ``file`` to a full URI."""
    root = SharedPath(spark, folder)
    index = spark.read.parquet(escape_glob(str(root / INDEX_FILE)))
    return index.withColumn("file", concat(lit(f"{root.uri()}/"), "file"))


def read_blocks(
    index: DataFrame,
    decode: Callable[[pa.NativeFile, dict], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``decode`` to each block's byte stream and index row. The partition count scales with the total size."""
    num_blocks, total_bytes = index.agg(F.count("*"), F.sum("length")).first()
    num_partitions = min(
        num_blocks,
        max(
            index.sparkSession.sparkContext.defaultParallelism,
            (total_bytes or 0) // TARGET_TASK_BYTES,
        ),
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(entry["file"]) as file:
                yield from decode(
                    file.get_stream(entry["offset"], entry["length"]), entry
                )

    return index.repartitionByRange(
        max(num_partitions, 1), "file", "offset"
    ).mapInArrow(read_partition, schema)
