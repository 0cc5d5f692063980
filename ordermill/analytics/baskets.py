"""Market basket analysis. A basket is the set of product codes on all lines with the same order id.

Enumerating every pair in every basket is quadratic in the largest basket, and a reused order id can make that basket
the whole catalogue. Each product is therefore excluded from pair generation in its own largest basket (its ``home``
basket). Two products can co-occur only in the smaller of their two home baskets, which a single lookup checks. The
largest basket overall then generates no pairs, and the k-th largest at most k times the number of pairs that
co-occur more than once. All counts remain exact.
"""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
)

from ordermill.frames import (
    drop_null_rows,
    create_local_dataframe,
    lookup_join,
    union_all,
)
from ordermill.operators.graphs import CliqueGraph
from ordermill.session import run_in_parallel
from ordermill.sources.scratch import (
    broadcast_if_small,
    materialize,
    materialize_observing,
    release,
)

# Large baskets are split into blocks of about this many products, so each pair of blocks can run as a separate task.
BLOCK_SIZE = 256

_SETS_SCHEMA = "products string, set_size int, baskets bigint, support double"


class BasketItems:
    """Materialized, distinct ``(order_id, product_id)`` rows, with each product's largest (``home``) basket."""

    def __init__(self, items: DataFrame):
        self.items = items
        basket_sizes, metrics = materialize_observing(
            self.items.groupBy("order_id").count(), baskets=count("*")
        )
        self.count = metrics["baskets"]
        # Baskets are ordered by size, then by order id.
        self.members = lookup_join(self.items, basket_sizes, ["order_id"]).select(
            "product_id", struct(col("count").alias("size"), "order_id").alias("basket")
        )
        self.products = materialize(
            self.members.groupBy("product_id").agg(
                count("*").alias("orders"), F.max("basket").alias("home")
            )
        )

    def visits(self) -> DataFrame:
        """Return one row per product and basket, excluding each product's home basket."""
        with_home = lookup_join(self.members, self.products, ["product_id"])
        return with_home.filter(col("basket") != col("home")).select(
            "product_id", "basket"
        )

    def meetings(self, block_size: int = BLOCK_SIZE) -> DataFrame:
        """Return pairs that co-occur outside both home baskets, with that count (``away``) and ``share_home``."""
        return self.describe(_count_pairs(self.visits(), block_size))

    def describe(self, pairs: DataFrame) -> DataFrame:
        """Add ``orders_a``, ``orders_b`` and ``share_home`` to pairs of ``product_a`` and ``product_b``."""
        for side in "ab":
            product_stats = self.products.toDF(
                f"product_{side}", f"orders_{side}", f"home_{side}"
            )
            pairs = lookup_join(pairs, product_stats, [f"product_{side}"])
        probe_id = when(col("home_a") < col("home_b"), col("product_b")).otherwise(
            col("product_a")
        )
        probes = pairs.withColumns(
            {"order_id": least("home_a", "home_b")["order_id"], "product_id": probe_id}
        )
        joined = lookup_join(
            probes,
            self.items.withColumn("share_home", lit(True)),
            ["order_id", "product_id"],
        )
        return joined.fillna(False, subset=["share_home"]).drop(
            "order_id", "product_id", "home_a", "home_b"
        )


def product_pairs(order_items: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with their lift."""
    baskets = BasketItems(_distinct_basket_items(order_items))
    pairs = baskets.meetings(block_size).withColumn(
        "together", col("away") + col("share_home").cast("int")
    )
    lift = (
        col("together").cast("double")
        * baskets.count
        / (col("orders_a").cast("double") * col("orders_b"))
    )
    return pairs.filter(col("together") >= 2).select(
        "product_a", "product_b", "together", "orders_a", "orders_b", lift.alias("lift")
    )


def product_centrality(order_items: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each product's degree and PageRank in the co-purchase graph, with shared basket counts as edge weights.

    Small baskets are pre-aggregated into weighted edges. Scores propagate along those edges and through the large
    baskets, so each iteration is at most linear in the number of lines, and repeat purchases of a pair add no cost.
    """
    items = _distinct_basket_items(order_items)
    graph = CliqueGraph.compact(
        items.select(col("product_id").alias("node"), col("order_id").alias("clique"))
    )
    release(items)
    degrees, scores = run_in_parallel(
        order_items.sparkSession,
        lambda: materialize(_neighbour_counts(graph)),
        lambda: graph.page_rank(damping),
    )
    return degrees.join(scores.withColumnRenamed("node", "product_id"), "product_id")


def frequent_product_sets(
    order_items: DataFrame, min_support: float = 0.002, min_baskets: int = 5
) -> DataFrame:
    """Return all itemsets of two or more products that meet both ``min_support`` and ``min_baskets``.

    Infrequent products are pruned before baskets are collected. The number of frequent products is at most the
    mean basket size divided by ``min_support``, which bounds the size of every basket passed to FP-growth.
    """
    items = _distinct_basket_items(order_items)
    basket_count = items.select("order_id").distinct().count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * basket_count))
    frequent_items = (
        items.groupBy("product_id").count().filter(col("count") >= min_count)
    )
    pruned = (
        lookup_join(items, frequent_items, ["product_id"], "left_semi")
        .groupBy("order_id")
        .agg(collect_list("product_id").alias("items"))
    )
    baskets, metrics = materialize_observing(
        pruned.filter(size("items") > 1).select("items"), baskets=count("*")
    )
    if metrics["baskets"] < min_count:
        return create_local_dataframe(order_items.sparkSession, [], _SETS_SCHEMA)
    # FP-growth rounds minSupport up to a whole count; subtracting 0.5 keeps floating-point error from adding one.
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / metrics["baskets"])
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter(size("items") > 1).select(
        array_join(sort_array("items"), "|").alias("products"),
        size("items").alias("set_size"),
        col("freq").alias("baskets"),
        (col("freq") / basket_count).alias("support"),
    )


def _distinct_basket_items(order_items: DataFrame) -> DataFrame:
    return materialize(
        drop_null_rows(order_items, "order_id", "product_id")
        .select("order_id", "product_id")
        .distinct()
    )


def _count_pairs(memberships: DataFrame, block_size: int) -> DataFrame:
    num_blocks = ceil(col("basket.size") / block_size)
    replicated = memberships.select(
        "basket.order_id",
        "product_id",
        pmod(xxhash64("product_id"), num_blocks).alias("block"),
        explode(sequence(lit(0), num_blocks - 1)).alias("partner"),
    )
    low = least("block", "partner")
    high = greatest("block", "partner")
    block_pairs = replicated.groupBy(
        "order_id", low.alias("low"), high.alias("high")
    ).agg(
        collect_list(when(col("block") == low, col("product_id"))).alias("lows"),
        collect_list(when(col("block") == high, col("product_id"))).alias("highs"),
    )
    return (
        block_pairs.withColumn("one", explode("lows"))
        .withColumn("other", explode("highs"))
        .filter((col("low") < col("high")) | (col("one") < col("other")))
        .groupBy(
            least("one", "other").alias("product_a"),
            greatest("one", "other").alias("product_b"),
        )
        .agg(count("*").alias("away"))
    )


def _neighbour_counts(graph: CliqueGraph) -> DataFrame:
    """Count each product's distinct neighbours by inclusion-exclusion over large and small baskets.

    Products in exactly the same large baskets, identified by a 128-bit signature, are collapsed into one
    representative. Two representatives co-occur in the home basket of either one, or only outside both home baskets.
    """
    items = graph.members.select(
        col("clique").alias("order_id"), col("node").alias("product_id")
    )
    digests = [bit_xor(xxhash64(lit(seed), "order_id")) for seed in range(2)]
    signatures = materialize(
        items.groupBy("product_id").agg(array(*digests).alias("kind"))
    )
    reps = materialize(
        signatures.groupBy("kind").agg(
            F.min("product_id").alias("product_id"), count("*").alias("n")
        )
    )
    weighted_items = materialize(
        lookup_join(items, reps.drop("kind"), ["product_id"], "inner")
    )
    baskets = BasketItems(weighted_items.drop("n"))
    home_baskets = baskets.products.select("product_id", "home.order_id")

    def sum_by_basket(members: DataFrame) -> DataFrame:
        return members.groupBy("order_id").agg(F.sum("n").alias("n"))

    in_own_home = lookup_join(home_baskets, sum_by_basket(weighted_items), ["order_id"])
    other_baskets = baskets.visits().select("product_id", "basket.order_id")
    in_other_home = lookup_join(
        other_baskets,
        sum_by_basket(home_baskets.join(reps, "product_id")),
        ["order_id"],
        "inner",
    )
    both_directions = stack(
        lit(2), "product_a", "product_b", "product_b", "product_a"
    ).alias("product_id", "other")
    neighbour_weights = reps.select(col("product_id").alias("other"), "n")
    non_home_pairs = materialize(
        baskets.meetings()
        .filter(~col("share_home"))
        .select("product_a", "product_b", "away")
    )
    in_non_home = lookup_join(
        non_home_pairs.select(both_directions), neighbour_weights, ["other"]
    )
    rep_degrees = (
        union_all([in_own_home, in_other_home, in_non_home])
        .groupBy("product_id")
        .agg((F.sum("n") - 1).alias("n"))
    )
    signature_degrees = rep_degrees.join(
        reps.drop("n"), "product_id"
    ).withColumnRenamed("product_id", "twin")
    large_degrees, metrics = materialize_observing(
        lookup_join(signatures, signature_degrees, ["kind"]).drop("kind"),
        products=count("*"),
    )

    pairs = graph.edges
    rep_lookup = broadcast_if_small(
        large_degrees.select("product_id", "twin"), metrics["products"]
    )
    for endpoint in ("low", "high"):
        pairs = lookup_join(
            pairs, rep_lookup.toDF(endpoint, f"twin_{endpoint}"), [endpoint], "inner"
        )
    join_keys = {
        "product_a": least("twin_low", "twin_high"),
        "product_b": greatest("twin_low", "twin_high"),
    }
    pairs = lookup_join(
        baskets.describe(pairs.withColumns(join_keys)), non_home_pairs, list(join_keys)
    )
    double_counted = pairs.filter(col("share_home") | isnotnull("away"))

    def explode_endpoints(edges: DataFrame, delta: int) -> DataFrame:
        return edges.select(
            explode(array("low", "high")).alias("product_id"), lit(delta).alias("n")
        )

    counts = union_all(
        [
            large_degrees.drop("twin"),
            explode_endpoints(graph.edges, 1),
            explode_endpoints(double_counted, -1),
        ]
    )
    return counts.groupBy("product_id").agg(F.sum("n").alias("neighbours"))
