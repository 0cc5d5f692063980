"""Range partitioning on a single key, so that updating a few keys rewrites only a few partitions."""

from collections.abc import Sequence
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, unix_date, when
from pyspark.sql.types import DateType

RANGE_COLUMN = "key_range"

# Target range size. A range that reaches twice this row count is split into ranges of about this size.
ROWS_PER_RANGE = 4_000_000
# Split points can be approximate, so they are estimated from a sample of this many keys per range.
SAMPLES_PER_BOUNDARY = 200

_POSITION = "_position"


def with_key_range(rows: DataFrame, key: str, cuts: Sequence[float]) -> DataFrame:
    """Add ``key_range``: the number of ascending split points in ``cuts`` at or below the numeric or date key.

    If there are split points, null keys get a dedicated range, -1, because dirty data puts them in almost every batch.
    """
    if not cuts:
        return rows.withColumn(RANGE_COLUMN, lit(0))
    bucketizer = Bucketizer(
        splits=[-inf, *cuts, inf], inputCol=_POSITION, outputCol=RANGE_COLUMN
    )
    bucketed_df = bucketizer.transform(
        rows.withColumn(_POSITION, coalesce(_position(rows, key), lit(0.0)))
    )
    range_id = when(isnull(key), -1).otherwise(col(RANGE_COLUMN).cast("int"))
    return bucketed_df.select(*rows.columns, range_id.alias(RANGE_COLUMN))


def collect_range_ids(rows: DataFrame, key: str, cuts: Sequence[float]) -> set[int]:
    """Collect the IDs of the ranges that contain rows. The result size is bounded by the table's partition count."""
    if not cuts:
        return {0}
    return {
        row[0]
        for row in with_key_range(rows.select(key), key, cuts)
        .select(RANGE_COLUMN)
        .distinct()
        .collect()
    }


def compute_split_points(
    rows: DataFrame, key: str, cuts: Sequence[float]
) -> set[float]:
    """Compute new split points for oversized ranges. Only the key column is read, and equal keys stay in one range."""
    bucketed_df = with_key_range(rows.select(key).dropna(), key, cuts)
    oversized_counts = dict(
        bucketed_df.groupBy(RANGE_COLUMN)
        .count()
        .filter(col("count") >= 2 * ROWS_PER_RANGE)
        .collect()
    )
    if not oversized_counts:
        return set()
    num_ranges = sum(oversized_counts.values()) // ROWS_PER_RANGE
    oversized_df = bucketed_df.filter(col(RANGE_COLUMN).isin(*oversized_counts)).select(
        _position(rows, key).alias(_POSITION)
    )
    sample_df = oversized_df.sample(
        min(SAMPLES_PER_BOUNDARY / ROWS_PER_RANGE, 1.0), seed=0
    )
    return set(
        sample_df.approxQuantile(
            _POSITION, [n / num_ranges for n in range(1, num_ranges)], 0.1 / num_ranges
        )
    ) - set(cuts)


def _position(rows: DataFrame, key: str) -> Column:
    """Cast the key to a double. Precision loss is harmless: keys that map to the same double share a range."""
    is_date = isinstance(rows.schema[key].dataType, DateType)
    return (unix_date(key) if is_date else col(key)).cast("double")
