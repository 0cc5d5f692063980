"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit, log1p, stddev_pop, when

from ordermill.session import run_in_parallel
from ordermill.sources.scratch import materialize_observing

RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def customer_segments(
    rfm_measures: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Add a k-means ``segment`` column, using the lowest-cost model out of ``num_runs`` seeded runs.

    The measures are log-transformed and standardized, so that neither their scales nor a few outliers
    dominate the clustering.
    """
    log_features = {name: log1p(name) for name in RFM_COLUMNS}
    customers, stats = materialize_observing(
        rfm_measures,
        customers=count("*"),
        **{f"mean_{name}": avg(value) for name, value in log_features.items()},
        **{
            f"spread_{name}": when(F.min(value) < F.max(value), stddev_pop(value))
            for name, value in log_features.items()
        },
    )
    if stats["customers"] == 0:
        return customers.withColumn("segment", lit(0))

    def standardize(name: str) -> Column:
        stddev = stats[f"spread_{name}"]
        return (
            (log_features[name] - stats[f"mean_{name}"]) / stddev
            if stddev
            else lit(0.0)
        )

    features_df = customers.withColumn(
        "features", array_to_vector(array(*map(standardize, RFM_COLUMNS)))
    )
    estimators = [
        KMeans(
            k=num_segments, seed=seed, maxIter=50, tol=0.005, predictionCol="segment"
        )
        for seed in range(num_runs)
    ]
    models = run_in_parallel(
        features_df.sparkSession,
        *[partial(estimator.fit, features_df) for estimator in estimators],
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
