"""Iterative graph algorithms built from joins and aggregations.

Every iteration is materialized, so losing an executor costs only one iteration.
"""

from itertools import cycle
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from ordermill.frames import lookup_join, union_all
from ordermill.session import run_in_parallel
from ordermill.sources.scratch import (
    broadcast_if_small,
    materialize,
    materialize_observing,
    release,
)

# Up to this size, a clique's edges cost about as much as a scan of its members, even if no edge is repeated.
MAX_SMALL_CLIQUE_SIZE = 8


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in the two-column ``edge_list`` to its ``root``, the smallest node in its component.

    Root nodes get no row of their own.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). Path lengths halve rather than shrink by one, and the number of edges never grows.
    """
    endpoints = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    edges = materialize(edges.filter(col("node") != col("root")).distinct())
    steps = cycle((_large_star, _small_star))
    unchanged_steps = 0
    while unchanged_steps < 2:
        next_edges = (
            next(steps)(edges)
            .groupBy("node", "root")
            .agg(bool_or("moved").alias("moved"))
        )
        next_edges, metrics = materialize_observing(next_edges, moved=count_if("moved"))
        release(edges)
        edges = next_edges
        unchanged_steps = 0 if metrics["moved"] else unchanged_steps + 1
    return edges.drop("moved")


class CliqueGraph(NamedTuple):
    """An undirected graph defined by its cliques. An edge's weight is the number of cliques containing both endpoints.

    ``members`` has distinct (``node``, ``clique``) rows. ``edges`` optionally represents additional cliques as an
    edge list, with one row per (``low``, ``high``) node pair and their number of ``shared`` cliques. Both should be
    materialized.
    """

    members: DataFrame
    edges: DataFrame | None = None

    @classmethod
    def compact(cls, members: DataFrame) -> "CliqueGraph":
        """Build a materialized graph with small cliques aggregated into edges. Large cliques are never expanded.

        A node pair that appears in many small cliques then costs only one row per iteration.
        """
        sizes = members.groupBy("clique").count()
        large_cliques, metrics = materialize_observing(
            sizes.filter(col("count") > MAX_SMALL_CLIQUE_SIZE), cliques=count("*")
        )
        large_clique_ids = broadcast_if_small(
            large_cliques.select("clique"), metrics["cliques"]
        )
        # Repartition first to avoid a map-side sort of all rows; partial aggregation barely reduces groups this small.
        small_clique_members = lookup_join(
            members, large_clique_ids, ["clique"], "left_anti"
        ).repartition("clique")
        edges = (
            small_clique_members.groupBy("clique")
            .agg(collect_list("node").alias("nodes"))
            .withColumn("low", explode("nodes"))
            .withColumn("high", explode("nodes"))
            .filter(col("low") < col("high"))
            .groupBy("low", "high")
            .agg(count("*").alias("shared"))
        )
        large_clique_members = lookup_join(
            members, large_clique_ids, ["clique"], "left_semi"
        )
        graph = cls(
            *run_in_parallel(
                members.sparkSession,
                lambda: materialize(large_clique_members),
                lambda: materialize(edges),
            )
        )
        release(large_cliques)
        return graph

    def weights(self) -> DataFrame:
        """Return the weighted degree (``weight``) of each node with at least one edge."""
        members_with_size = lookup_join(
            self.members, self.members.groupBy("clique").count(), ["clique"]
        )
        contributions = [
            members_with_size.select("node", (col("count") - 1).alias("shared"))
        ]
        if self.edges is not None:
            contributions.append(_symmetrize_edges(self.edges).select("node", "shared"))
        return (
            union_all(contributions)
            .groupBy("node")
            .agg(F.sum("shared").alias("weight"))
            .filter(col("weight") > 0)
        )

    def inflow(self, values: DataFrame, name: str, nodes: int) -> DataFrame:
        """Add an ``inflow`` column to ``values``: the weighted sum of column ``name`` over each node's neighbours.

        ``nodes`` is the number of nodes in ``values``. A clique contributes its total minus the member's own value.
        """
        node_values = broadcast_if_small(values.select("node", name), nodes)
        clique_totals = (
            lookup_join(self.members, node_values, ["node"])
            .groupBy("clique")
            .agg(F.sum(name).alias("total"))
        )
        contributions = [
            lookup_join(self.members, clique_totals, ["clique"]).select(
                "node", "total", lit(1).alias("cliques")
            )
        ]
        if self.edges is not None:
            edge_values = lookup_join(
                _symmetrize_edges(self.edges), node_values, ["node"]
            )
            contributions.append(
                edge_values.select(
                    col("other").alias("node"),
                    (col("shared") * col(name)).alias("total"),
                )
            )
        by_node = union_all(contributions).groupBy("node")
        sums = values.join(
            by_node.agg(
                F.sum("total").alias("total"), count("cliques").alias("cliques")
            ),
            "node",
        )
        return sums.select(
            *values.columns, (col("total") - col("cliques") * col(name)).alias("inflow")
        )

    def page_rank(self, damping: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
        """Compute the PageRank ``score`` of each node with at least one edge.

        Expressed as score per unit of weight, the PageRank equations of an undirected graph are symmetric and
        positive definite. The conjugate gradient method solves them in far fewer passes than power iteration, and
        all the sums an iteration needs are observed while its state is materialized.
        """
        weight = col("weight")
        solution = col("solution")
        residual = col("residual")
        direction = col("direction")
        matvec = col("effect")
        state, initial_metrics = materialize_observing(
            self.weights().withColumns(
                {"solution": lit(0.0), "residual": lit(1.0), "direction": 1 / weight}
            ),
            nodes=count("*"),
            error=F.sum(1 / weight),
        )
        checkpoint = state
        error = initial_metrics["error"] or 0.0
        error_threshold = error * tolerance**2
        metric_exprs = {
            "error": F.sum(residual * residual / weight),
            "curvature": F.sum(direction * matvec),
            "overlap": F.sum(residual * matvec / weight),
            "effect": F.sum(matvec * matvec / weight),
        }
        while error > error_threshold:
            next_state = self.inflow(state, "direction", initial_metrics["nodes"])
            next_state = next_state.withColumn(
                "effect", weight * direction - damping * col("inflow")
            ).drop("inflow")
            state, metrics = materialize_observing(next_state, **metric_exprs)
            release(checkpoint)
            checkpoint = state
            if metrics["error"] <= error_threshold:
                break
            step_size = metrics["error"] / metrics["curvature"]
            error = (
                metrics["error"]
                - 2 * step_size * metrics["overlap"]
                + step_size**2 * metrics["effect"]
            )
            state = state.withColumns(
                {
                    "solution": solution + step_size * direction,
                    "residual": residual - step_size * matvec,
                }
            )
            state = state.withColumn(
                "direction", residual / weight + error / metrics["error"] * direction
            )
        return state.select(
            "node",
            (solution * weight * (1 - damping) / initial_metrics["nodes"]).alias(
                "score"
            ),
        )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directed_edges = [
        struct(col(src).alias("node"), col(dst).alias("other"))
        for src, dst in (("low", "high"), ("high", "low"))
    ]
    return edges.select(inline(array(*directed_edges)), "shared")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined = lookup_join(
        edges, _get_min_neighbours(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return joined.select(
        "node",
        coalesce("lowest", "root").alias("root"),
        isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and connect its other smaller neighbours to that minimum."""
    is_moved = col("root") != col("lowest")
    return lookup_join(edges, _get_min_neighbours(edges), ["node"]).select(
        when(is_moved, col("root")).otherwise(col("node")).alias("node"),
        col("lowest").alias("root"),
        is_moved.alias("moved"),
    )
