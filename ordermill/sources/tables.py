"""Readers for the input tables in a data folder. Each table is a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.schema import INPUT_SCHEMAS
from ordermill.sources.filesystem import escape_glob

PARSE_TASKS_SETTING = "spark.ordermill.parseTasks"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Deal a scan out to ``spark.ordermill.parseTasks`` tasks, if the session sets that. By default, do nothing.

    Parsing costs far more than scanning, so it pays for a table that has fewer row groups than there are cores.
    """
    num_tasks = df.sparkSession.conf.get(PARSE_TASKS_SETTING, None)
    return df.repartition(int(num_tasks)) if num_tasks else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 16 << 30
) -> DataFrame:
    """Stream an input table's existing and newly arriving Parquet files in micro-batches of bounded size."""
    # By default Spark would skip a file that is moved in with a modification time over a week old.
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    # The file source requires a folder or a glob. Using a glob also supports single-file tables.
    return reader.parquet(table_path(escape_glob(data_dir), f"{{{name}}}"))
