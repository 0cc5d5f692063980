"""Product recommendations from a mixture model over customer purchases.

Each cluster (the ``taste`` column) is a probability distribution over products, estimated from its customers. Each
customer is assigned to the maximum-likelihood cluster and recommended its most probable unpurchased products. The
full catalogue is ranked once per cluster, so the result is exact without a customer-product cross join, and without
a candidate list that a customer with many purchases could exhaust.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    log,
    log1p,
    posexplode,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
)

from ordermill.frames import drop_null_rows, lookup_join, union_all
from ordermill.operators.ranking import with_exclusive_prefix_sums
from ordermill.session import run_in_parallel
from ordermill.sources.scratch import materialize, materialize_observing

# Pseudo-count added to each cluster, distributed by overall product popularity, to smooth small clusters.
PRIOR_PURCHASES = 200.0


def recommend_products(
    order_items: DataFrame, per_customer: int = 5, num_clusters: int = 16
) -> DataFrame:
    """Return the top unpurchased products for each customer, with their rank (``place``) and ``score``."""
    purchases = materialize(
        drop_null_rows(order_items, "customer_id", "product_id")
        .groupBy("customer_id", "product_id")
        .agg(log1p(count("*")).alias("strength"))
    )
    profiles = _fit_cluster_profiles(
        purchases, _init_clusters(purchases, num_clusters), num_clusters
    )
    scores = profiles.select(
        "product_id", posexplode("chances").alias("taste", "score")
    )
    customers, ranking = run_in_parallel(
        purchases.sparkSession,
        lambda: materialize(_assign_clusters(purchases, profiles, num_clusters)),
        lambda: materialize(
            with_exclusive_prefix_sums(
                scores, [desc("score"), "product_id"], ["taste"], position=lit(1)
            )
        ),
    )
    ranked_purchases = lookup_join(
        lookup_join(purchases, customers, ["customer_id"]),
        ranking,
        ["taste", "product_id"],
    )
    top_positions = _first_unpurchased_positions(
        customers, ranked_purchases, per_customer
    )
    return lookup_join(top_positions, ranking, ["taste", "position"], "inner").select(
        "customer_id", "place", "product_id", "score"
    )


def _init_clusters(purchases: DataFrame, num_clusters: int) -> DataFrame:
    """Seed one cluster per top product, and assign their buyers to the seed they have the highest affinity for."""
    popularity = purchases.groupBy("product_id").agg(count("*").alias("buyers"))
    seeds = popularity.orderBy(desc("buyers"), "product_id").limit(num_clusters)
    indexed_seeds = seeds.agg(
        sort_array(collect_list(struct("buyers", "product_id"))).alias("founders")
    ).select(posexplode("founders").alias("taste", "founder"))
    affinity = struct(col("strength") / sqrt("founder.buyers"), "taste")
    seed_purchases = purchases.join(
        broadcast(indexed_seeds), col("product_id") == col("founder.product_id")
    )
    return seed_purchases.groupBy("customer_id").agg(
        F.max(affinity)["taste"].alias("taste")
    )


def _fit_cluster_profiles(
    purchases: DataFrame, customers: DataFrame, num_clusters: int
) -> DataFrame:
    """Estimate each product's smoothed probability in each cluster, as the array column ``chances``."""
    cluster_columns = [f"taste_{cluster}" for cluster in range(num_clusters)]
    strengths = (
        lookup_join(purchases, customers, ["customer_id"])
        .groupBy("product_id")
        .agg(
            F.sum("strength").alias("overall"),
            *[
                F.sum(
                    when(col("taste") == cluster, col("strength")).otherwise(0)
                ).alias(name)
                for cluster, name in enumerate(cluster_columns)
            ],
        )
    )
    strengths, totals = materialize_observing(
        strengths,
        **{
            name: coalesce(F.sum(name), lit(1.0))
            for name in ("overall", *cluster_columns)
        },
    )
    prior = PRIOR_PURCHASES * col("overall") / totals["overall"]
    probabilities = [
        (col(name) + prior) / (totals[name] + PRIOR_PURCHASES)
        for name in cluster_columns
    ]
    return strengths.select("product_id", array(*probabilities).alias("chances"))


def _assign_clusters(
    purchases: DataFrame, profiles: DataFrame, num_clusters: int
) -> DataFrame:
    def log_likelihood(cluster: int) -> Column:
        return struct(
            F.sum(col("strength") * log(col("chances")[cluster])).alias("fit"),
            lit(cluster).alias("taste"),
        )

    return (
        lookup_join(purchases, profiles, ["product_id"])
        .groupBy("customer_id")
        .agg(
            array_max(array(*map(log_likelihood, range(num_clusters))))["taste"].alias(
                "taste"
            ),
            count("*").alias("products"),
        )
    )


def _first_unpurchased_positions(
    customers: DataFrame, ranked_purchases: DataFrame, top_n: int
) -> DataFrame:
    """Return the first ``top_n`` positions in each customer's ranking whose products they haven't purchased.

    Each such position is at most ``top_n`` steps after the start or after a purchased position, and is less than the
    customer's product count plus ``top_n``. Only those candidates need to be checked.
    """
    near_top = ranked_purchases.filter(col("position") < col("products") + top_n)
    occupied = union_all([near_top, customers.withColumn("position", lit(-1))])
    candidates = occupied.withColumn(
        "step", explode(sequence(lit(0), lit(top_n)))
    ).groupBy("customer_id", "taste", (col("position") + col("step")).alias("position"))
    unpurchased = candidates.agg(F.min("step").alias("step")).filter(col("step") > 0)
    rank = row_number().over(Window.partitionBy("customer_id").orderBy("position"))
    return unpurchased.withColumn("place", rank).filter(col("place") <= top_n)
