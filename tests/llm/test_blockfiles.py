import pyarrow as pa
import pytest
from pyspark.sql.functions import col, raise_error, when

from ordermill.llm import blockfiles


def write_numbers(df, output_dir, **options) -> None:
    def encode(batches):
        return (
            (b"%08d" % n, {"value": n})
            for batch in batches
            for n in batch["id"].to_pylist()
        )

    blockfiles.write_blocks(
        df, str(output_dir), encode, "value long", ".bin", **options
    )


def read_numbers(spark, input_dir) -> list[int]:
    def decode(stream, entry):
        yield pa.record_batch({"n": [int(stream.read(entry["length"]))]})

    index = blockfiles.read_index(spark, str(input_dir))
    return sorted(
        row.n for row in blockfiles.read_blocks(index, decode, "n long").collect()
    )


def test_rolls_over_files_and_ignores_orphans_from_failed_attempts(spark, tmp_path):
    write_numbers(spark.range(20, numPartitions=2), tmp_path, file_bytes=32)
    files = sorted(tmp_path.glob("files-*/*.bin"))
    assert len(files) == 6
    files[0].with_name("part-000000-000000-lost.bin").write_bytes(files[0].read_bytes())
    assert read_numbers(spark, tmp_path) == list(range(20))


def test_cleans_up_failed_write_and_never_overwrites_committed_output(spark, tmp_path):
    failing_column = (
        when(col("id") < 15, col("id"))
        .otherwise(raise_error("executor lost"))
        .alias("id")
    )
    with pytest.raises(Exception, match="executor lost"):
        write_numbers(spark.range(20, numPartitions=1).select(failing_column), tmp_path)
    assert list(tmp_path.iterdir()) == []
    write_numbers(spark.range(3), tmp_path)
    with pytest.raises(FileExistsError):
        write_numbers(spark.range(5), tmp_path)
    assert read_numbers(spark, tmp_path) == [0, 1, 2]
