import random
from collections import Counter, defaultdict

import pytest

from ordermill.llm.mixing import (
    MixConfig,
    allocate_copies,
    round_robin_weights,
    mix,
    named_weights,
    water_fill,
)
from tests.builders import collect_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def compute_reference_targets(
    sizes: dict, weights: dict, total: float, max_epochs: float
) -> dict:
    targets, remaining = {}, {source for source in sizes if weights[source]}
    while remaining:
        level = (total - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            source
            for source in remaining
            if level * weights[source] > max_epochs * sizes[source]
        }
        targets |= {
            source: min(level * weights[source], max_epochs * sizes[source])
            for source in capped or remaining
        }
        remaining -= capped or remaining
    return dict.fromkeys(sizes, 0) | targets


@pytest.mark.parametrize("total", [0, 100, 3000, 10**6])
def test_multi_pass_water_filling_matches_reference(spark, total):
    sizes = {
        "a": 1,
        "b": 10,
        "c": 100,
        "d": 300,
        "e": 2000,
        "wordless": 0,
        "unwanted": 50,
    }
    weights = {
        "a": 9.0,
        "b": 5.0,
        "c": 2.0,
        "d": 1.0,
        "e": 0.5,
        "wordless": 1.0,
        "unwanted": 0.0,
    }
    rows = [(source, size, weights[source]) for source, size in sizes.items()]
    result = water_fill(
        create_documents_df(
            spark, rows, "source string, source_size long, weight double"
        ),
        total,
        3,
    )
    targets = dict(result.select("source", "target").collect())
    assert targets == pytest.approx(compute_reference_targets(sizes, weights, total, 3))


def test_each_source_is_within_half_a_document_of_its_target(spark, either_join):
    rng = random.Random(1)
    source_names = ["B", "a", "hot", "tiny", "～", "😀", None]
    sources = rng.choices(source_names, [50, 300, 2000, 1, 200, 10, 400], k=30_000)
    docs = create_documents_df(
        spark,
        [(n, "w " * rng.randrange(40), source) for n, source in enumerate(sources)],
        SOURCE_DOCUMENTS_SCHEMA,
    )
    rows = allocate_copies(docs, MixConfig(round_robin_weights(1, 2, 3))).collect()
    sizes = Counter()
    sampled_sizes = Counter()
    copies = defaultdict(set)
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
        copies[row.source].add(row.copies)
    targets = compute_reference_targets(
        sizes, dict(zip(source_names, [1, 2, 3] * 3)), sizes.total(), 3
    )
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= 20 for source in source_names
    )
    assert all(max(counts) - min(counts) <= 1 for counts in copies.values())
    assert (len(rows), copies["tiny"], copies["hot"]) == (30_000, {3}, {0, 1})


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs = create_documents_df(
        spark, [(n, "a b c", "xyz"[n % 3]) for n in range(300)], SOURCE_DOCUMENTS_SCHEMA
    )
    config = MixConfig(named_weights({"x": 1, "y": 3}), total_words=600)
    mixed = collect_multiset(mix(docs.coalesce(1), config), "doc_id")
    assert mixed == +Counter(
        {(row.doc_id,): row.copies for row in allocate_copies(docs, config).collect()}
    )
    assert Counter(doc_id % 3 for (doc_id,) in mixed.elements()) == {0: 50, 1: 150}
    assert mixed != collect_multiset(mix(docs, config._replace(seed=1)), "doc_id")


def test_upsamples_edge_case_rows_unchanged(spark):
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [(*row, None) for row in EDGE_CASE_ROWS], SOURCE_DOCUMENTS_SCHEMA
        )
    )
    mixed = mix(
        docs, MixConfig(named_weights({None: 1}), max_epochs=2, total_words=10**9)
    )
    assert (mixed.columns, collect_multiset(mixed)) == (
        docs.columns,
        collect_multiset(docs) + collect_multiset(docs),
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "wordless")]])
def test_allocates_no_copies_when_corpus_has_no_words(spark, rows):
    allocation = allocate_copies(
        create_documents_df(spark, rows, SOURCE_DOCUMENTS_SCHEMA),
        MixConfig(round_robin_weights(1)),
    )
    assert collect_multiset(allocation, "target", "copies") == Counter(
        [(0, 0)] * len(rows)
    )
