import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, shiftleft

from ordermill.llm import queries
from ordermill.llm.gray_index import GrayIndex, gray_rank
from ordermill.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.builders import collect_multiset, settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    fetch_sql_rows,
    with_conflicting_columns,
)


def plain_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[n : n + 3])
        for n in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_connected_components(codes: list[int], max_distance: int) -> list[int]:
    """Return the lowest index in each code's connected component, using all-pairs Hamming distances."""
    unsigned_codes = np.array([code % 2**64 for code in codes], np.uint64)
    adjacency = (
        np.bitwise_count(unsigned_codes[:, None] ^ unsigned_codes) <= max_distance
    )
    labels = np.arange(len(codes))
    while (
        labels != (new_labels := np.where(adjacency, labels, len(codes)).min(axis=1))
    ).any():
        labels = new_labels
    return labels.tolist()


def generate_clustered_codes(seed: int) -> list[int]:
    """Return sorted signed 64-bit codes: outliers, a random-walk chain, and a dense cluster varying across the full bit range."""
    rng = random.Random(seed)
    codes, chain_code, cluster_center = (
        {rng.getrandbits(64) for _ in range(300)} | {0, 2**64 - 1, 2**63},
        0,
        rng.getrandbits(64),
    )
    for _ in range(100):
        chain_code ^= sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 2, 3]))
        )
        codes.add(chain_code)
    codes |= {
        cluster_center
        ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randrange(2, 7)))
        for _ in range(500)
    }
    return sorted(code - 2**64 * (code >= 2**63) for code in codes)


def test_adjacent_codes_in_gray_order_differ_by_one_bit(spark):
    codes = (
        spark.range(256)
        .select(shiftleft("id", 56).alias("code"))
        .orderBy(gray_rank(col("code")))
        .collect()
    )
    unsigned_codes = np.array(codes, np.int64).ravel().view(np.uint64)
    assert unsigned_codes[0] == 0
    assert set(np.bitwise_count(unsigned_codes[1:] ^ unsigned_codes[:-1])) == {1}


@pytest.mark.parametrize("size", [1, 2, 5, 64, 777])
def test_index_search_matches_brute_force(size):
    codes = np.array(generate_clustered_codes(size)[:size], np.int64).view(np.uint64)
    match_batches = GrayIndex(codes).search(
        codes, np.zeros(size, int), np.full(size, size), 3
    )
    expected_indices = np.nonzero(np.bitwise_count(codes[:, None] ^ codes) <= 3)
    assert sorted(pair for batch in match_batches for pair in zip(*batch)) == list(
        zip(*expected_indices)
    )


@pytest.mark.parametrize(
    "max_distance, bucket_rows", [(0, 2), (2, 100_000), (2, 24), (3, 100)]
)
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, max_distance, bucket_rows
):
    codes = generate_clustered_codes(bucket_rows)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        roots_df = link_fingerprints(
            create_documents_df(spark, zip(codes), "fingerprint long"),
            max_distance,
            bucket_rows,
        )
    root_indices = brute_force_connected_components(codes, max_distance)
    assert dict(roots_df.collect()) == {
        code: codes[root]
        for code, root in zip(codes, root_indices)
        if code != codes[root]
    }


def test_sample_matches_brute_force(spark, sample):
    ids, texts = zip(
        *fetch_sql_rows(sample, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    )
    codes = list(map(plain_simhash, texts))
    expected = [
        (doc_id, f"{code:016x}", ids[root])
        for doc_id, code, root in zip(
            ids, codes, brute_force_connected_components(codes, 2)
        )
    ]
    assert collect_multiset(queries.near_duplicates(spark, str(sample))) == Counter(
        expected
    )


def test_assigns_fingerprints_and_groups_to_edge_case_rows(spark):
    groups_df = near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    )
    expected = [
        (doc_id, plain_simhash(text), 1 if doc_id in (2, 3) else doc_id)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in groups_df.collect()
    ]
    assert Counter(actual) == Counter(expected)


def test_keeps_exactly_one_row_per_group(spark, either_join):
    duplicate_rows = [
        (None, "ONE"),
        (4, " One "),
        *[(100 + n, "one") for n in range(3000)],
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS + duplicate_rows)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 4, 5, 6, 7, 8, 8, None, None, -9]
    )
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df) <= collect_multiset(docs_df)


def test_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0
