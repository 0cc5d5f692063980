"""Compare the distributed algorithms with brute-force reference implementations."""

import random
from collections import Counter
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from ordermill.analytics import baskets
from ordermill.analytics.identity import (
    customer_identity_clusters,
    match_similar_customers,
)
from ordermill.frames import create_local_dataframe
from ordermill.operators import graphs
from ordermill.operators.graphs import CliqueGraph, connected_components
from ordermill.operators.ranking import with_exclusive_prefix_sums
from ordermill.sources import scratch
from ordermill.sources.filesystem import SharedPath
from ordermill.sources.scratch import new_scratch_path, scratch_scope
from tests.builders import collect_multiset, make_order, make_orders_df, settings


def create_basket_lines_df(spark, contents: list[list[str]]):
    """Build order lines for the baskets, adding duplicates and lines with a null order or product ID."""
    lines = [
        (order_id, product)
        for order_id, basket in enumerate(contents)
        for product in basket
    ]
    null_key_lines = [(None, "p1"), (None, "p2"), (0, None), (-1, None)]
    return create_local_dataframe(
        spark, lines + lines[::7] + null_key_lines, "order_id bigint, product_id string"
    )


def generate_random_baskets(seed: int) -> list[list[str]]:
    rng = random.Random(seed)
    products = [f"p{n}" for n in range(50)] + ["P", "é", "😀", "～"]
    sizes = [rng.randint(1, 4) for _ in range(80)] + [15, 15, 25, 30]
    return [rng.sample(products, size) for size in sizes] + [["alone"], ["x", "y"]]


def count_itemsets(contents: list[list[str]], size: int) -> Counter:
    return Counter(
        itemset for basket in contents for itemset in combinations(sorted(basket), size)
    )


@pytest.mark.parametrize("block_size", [4, 256])
def test_product_pairs(spark, block_size):
    contents = generate_random_baskets(block_size)
    order_counts = count_itemsets(contents, 1)
    expected = Counter(
        (
            a,
            b,
            n,
            order_counts[a,],
            order_counts[b,],
            n * len(contents) / (order_counts[a,] * order_counts[b,]),
        )
        for (a, b), n in count_itemsets(contents, 2).items()
        if n >= 2
    )
    assert (
        collect_multiset(
            baskets.product_pairs(create_basket_lines_df(spark, contents), block_size)
        )
        == expected
    )


@pytest.mark.parametrize(
    "contents",
    [
        generate_random_baskets(1),
        [["a", "b"]],
        [["hub", f"leaf{n}"] for n in range(9)],
        list(pairwise("abcdefghijkl")),
    ],
    ids=["random", "one edge", "star", "path"],
)
def test_product_centrality(spark, contents):
    pair_counts = count_itemsets(contents, 2)
    nodes = sorted({product for pair in pair_counts for product in pair})
    weights = np.array(
        [[pair_counts[a, b] + pair_counts[b, a] for b in nodes] for a in nodes]
    )
    expected_scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0),
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    result = sorted(
        baskets.product_centrality(create_basket_lines_df(spark, contents)).collect()
    )
    assert [row[:2] for row in result] == list(zip(nodes, (weights > 0).sum(axis=0)))
    assert [row.score for row in result] == pytest.approx(expected_scores, rel=1e-7)


@pytest.mark.parametrize("broadcast_rows", [0, scratch.BROADCAST_ROWS])
def test_deduplicates_neighbours_across_small_and_large_baskets(
    spark, monkeypatch, broadcast_rows
):
    def pad_basket(size: int, *products: str) -> list[str]:
        return [*products, *[f"{size}-{n}" for n in range(size - len(products))]]

    monkeypatch.setattr(scratch, "BROADCAST_ROWS", broadcast_rows)
    large_baskets = [
        pad_basket(20, "a", "z", "c"),
        pad_basket(15, "b", "d"),
        pad_basket(9, "a", "z", "b"),
    ]
    in_same_large_baskets = ["a", "z"]
    in_largest_basket = ["z", "c"]
    in_other_large_basket = ["z", "b"]
    in_no_large_basket = ["c", "d"]
    small_baskets = [
        in_same_large_baskets,
        in_largest_basket,
        in_other_large_basket,
        in_other_large_basket,
        in_no_large_basket,
        ["a", "9-0"],
        pad_basket(8, "a", "b", "d"),
        ["c"],
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        test_product_centrality(spark, large_baskets + small_baskets)


def test_page_rank_reads_duplicate_pairs_once_per_iteration(spark, monkeypatch):
    rows_read = []

    def materialize_spy(df, **metrics):
        if "curvature" in metrics:
            rows_read.append(spark.read.parquet(*df.inputFiles()).count())
        return scratch.materialize_observing(df, **metrics)

    monkeypatch.setattr(graphs, "materialize_observing", materialize_spy)
    result_df = baskets.product_centrality(
        create_basket_lines_df(spark, [["a", "b", "c"], ["c", "d"], ["e"]] * 500)
    )
    assert {row.product_id: row.neighbours for row in result_df.collect()} == {
        "a": 2,
        "b": 2,
        "c": 3,
        "d": 1,
    }
    product_count, pair_count = 4, 4
    assert set(rows_read) == {product_count + pair_count}


def test_full_catalogue_basket_is_not_exploded_into_pairs(spark):
    catalogue = [f"p{n}" for n in range(100_000)]
    lines_df = create_basket_lines_df(spark, [catalogue, ["p1", "p2", "new"]])
    assert collect_multiset(
        baskets.product_pairs(lines_df), "product_a", "product_b", "together"
    ) == {("p1", "p2", 2): 1}
    degree_counts_df = (
        baskets.product_centrality(lines_df).groupBy("neighbours").count()
    )
    assert dict(degree_counts_df.collect()) == {99_999: 99_998, 100_000: 2, 2: 1}


def test_identical_large_baskets_are_not_exploded_into_pairs(spark):
    catalogue = [f"p{n}" for n in range(20_000)]
    result = baskets.product_centrality(
        create_basket_lines_df(spark, [catalogue, catalogue, ["x", "y"]])
    ).collect()
    assert Counter(row.neighbours for row in result) == {19_999: 20_000, 1: 2}
    assert [row.score for row in result] == pytest.approx(
        [1 / 20_002] * 20_002, rel=1e-7
    )


def test_iterative_algorithms_keep_only_final_scratch_table(spark):
    path_graph_df = create_local_dataframe(
        spark,
        [(n + offset, n) for n in range(6) for offset in (0, 1)],
        "node int, clique int",
    )
    with scratch_scope(spark):
        CliqueGraph(path_graph_df).page_rank()
        connected_components(path_graph_df)
        assert (
            len(
                SharedPath(
                    spark, new_scratch_path(spark, "probe").rpartition("/")[0]
                ).child_names()
            )
            == 2
        )


@pytest.mark.parametrize("share, needed", [(0.002, 5), (0.07, 14)])
def test_frequent_product_sets(spark, share, needed):
    rng = random.Random(5)
    contents = [rng.sample("abcdefgh", rng.randint(1, 6)) for _ in range(190)] + [
        [f"rare{n}"] for n in range(10)
    ]
    expected = Counter(
        ("|".join(itemset), size, n, n / 200)
        for size in range(2, 7)
        for itemset, n in count_itemsets(contents, size).items()
        if n >= needed
    )
    assert any(n == needed for _, _, n, _ in expected)
    assert (
        collect_multiset(
            baskets.frequent_product_sets(
                create_basket_lines_df(spark, contents), share
            )
        )
        == expected
    )


def test_connected_components_on_long_shuffled_paths_and_dense_subgraphs(spark):
    rng = random.Random(6)
    nodes = rng.sample(range(-500, 5000), 700)
    components = [nodes[:400], sorted(nodes[400:600]), nodes[600:698], nodes[698:]]
    edges = [edge for component in components for edge in pairwise(component)] + [
        rng.choices(components[2], k=2) for _ in range(300)
    ]
    roots_df = connected_components(
        create_local_dataframe(spark, edges, "a int, b int")
    )
    assert collect_multiset(roots_df) == Counter(
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    )


def test_identity_clusters_ignore_contacts_shared_by_more_than_twenty_customers(spark):
    rows = [
        make_order(
            n, customer=n, customer_phone="shared by 20" if n < 20 else "shared by 21"
        )
        for n in range(41)
    ]
    rows += [
        make_order(50, customer=50, customer_phone="c0@shop.example"),
        make_order(51, customer="x"),
    ]
    clusters = collect_multiset(
        customer_identity_clusters(make_orders_df(spark, *rows)),
        "cluster_id",
        "cluster_size",
    )
    assert clusters == {(0, 20): 20} | {(n, 1): 1 for n in [*range(20, 41), 50]}


def test_fuzzy_match_requires_similar_name_and_contact(spark):
    # Synthetic customer data.
    customers = {
        1: ("Mira Okonkwo", "+999-1234-5678", "mira.okonkwo@post.example"),
        2: ("Mira Okonkw", "", "mra.okonkwo@post.example"),
        3: ("OKONKWO, MIRA", "+999 1243 5678", ""),
        4: ("Mira Okonkwo", "+999-8765-4321", "another@post.example"),
        5: ("Teo Lindqvist", "+999-1234-5678", "mira.okonkwo@post.example"),
        6: ("Teo Lindqvist", "", "mira.okonkwo@post.example"),
        7: ("Sam Placeholder", "000-000-0000", ""),
        8: ("Sam Placeholde", "000-000-0000", ""),
        9: (None, "+999-1234-5678", ""),
        10: ("Long" + " name" * 500, "+999-1234-5678", ""),
    }
    rows = [
        make_order(
            n,
            customer=n,
            customer_name=name,
            customer_phone=phone,
            customer_email=email,
        )
        for n, (name, phone, email) in customers.items()
    ]
    matches = match_similar_customers(make_orders_df(spark, *rows, *rows)).collect()
    assert sorted(
        (row.customer_id, row.matched_customer_id, row.contact_kind) for row in matches
    ) == [(2, 1, "email"), (3, 1, "phone")]
    assert all(0.85 < row.similarity < 1 for row in matches)


def test_short_names_require_exact_match_and_similar_contact(spark):
    # Synthetic customer data.
    customers = {
        1: ("Li Na", "", "lina88@post.example"),
        2: ("Li Na", "", "lina8@post.example"),
        3: ("王小明", "", "xiaoming@post.example"),
        4: ("王小明", "", "xiaomign@post.example"),
        5: ("王小明", "", "someone.else@post.example"),
        6: ("王小红", "", "xiaoming@post.example"),
        7: ("Mira Okonkwo", "4711", ""),
        8: ("Mira Okonkw", "4711", ""),
        9: ("Mira Okonkwo", "4712", ""),
        10: ("Li Na", "none", ""),
        11: ("LI-NA", "unknown", ""),
    }
    rows = [
        make_order(
            n,
            customer=n,
            customer_name=name,
            customer_phone=phone,
            customer_email=email,
        )
        for n, (name, phone, email) in customers.items()
    ]
    matches = collect_multiset(
        match_similar_customers(make_orders_df(spark, *rows)),
        "customer_id",
        "matched_customer_id",
    )
    assert sorted(matches) == [(2, 1), (4, 3), (8, 7)]


def test_exclusive_prefix_sums_accumulate_across_range_partitions(spark):
    values = random.Random(7).sample(range(1000), 200)
    df = create_local_dataframe(
        spark, [(value % 2, value) for value in values], "parity int, value int"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = with_exclusive_prefix_sums(
            df, [desc("value")], ["parity"], before=col("value")
        )
    groups = [
        sorted((value for value in values if value % 2 == parity), reverse=True)
        for parity in (0, 1)
    ]
    assert collect_multiset(result_df, "value", "before") == Counter(
        pair for group in groups for pair in zip(group, accumulate(group, initial=0))
    )
