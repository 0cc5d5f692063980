import random
from collections import Counter

import pytest

from ordermill.llm import queries
from ordermill.llm.license_notices import Notice, common_notices
from ordermill.llm.licenses import choose_banding, min_jaccard_similarity, scan_licenses
from ordermill.sources import scratch
from tests.builders import collect_multiset
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_random_text,
    fetch_sql_rows,
    with_conflicting_columns,
)


def detect_licenses(spark, texts: list[str], *scan_args) -> list[list[str]]:
    return [
        row.licenses
        for row in sorted(
            scan_licenses(
                create_documents_df(spark, enumerate(texts)), *scan_args
            ).collect()
        )
    ]


def shingles(words: list[str]) -> set:
    return set(zip(words, words[1:], words[2:]))


def test_distinguishes_common_notices_at_any_offset(spark):
    rng = random.Random(1)
    notices = common_notices() * 3
    texts = [
        f"{generate_random_text(rng, rng.randrange(6))}\n# {text.upper()}\n{generate_random_text(rng, rng.randrange(3))}"
        for _, text in notices
    ]
    assert detect_licenses(spark, texts) == [[notice.license] for notice in notices]


def test_multi_pass_scan_matches_brute_force_on_edited_notices(spark, monkeypatch):
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", 3000)
    rng = random.Random(2)
    templates = {
        f"L{size}": [f"t{size}x{n}" for n in range(size)]
        for size in (3, 4, 5, 7, 12, 17, 30, 60)
    }

    def apply_random_edits(words: list[str]) -> list[str]:
        words = list(words)
        for _ in range(rng.randrange(5)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(2)] = ["edit"] * rng.randrange(2)
        return words

    texts = [
        f"{generate_random_text(rng, n % 7)} {' '.join(apply_random_edits(words))} end"
        for n in range(60)
        for words in templates.values()
    ]
    expected = Counter(
        (doc_id, name, containment)
        for doc_id, text in enumerate(texts)
        for name, words in templates.items()
        if (
            containment := len(shingles(words) & shingles(text.split()))
            / len(shingles(words))
        )
        >= 0.8
    )
    notices = [Notice(name, " ".join(words)) for name, words in templates.items()]
    matches = scan_licenses(
        create_documents_df(spark, enumerate(texts)), notices
    ).selectExpr("doc_id", "inline(matches)")
    assert collect_multiset(matches, "doc_id", "license", "containment") == expected
    assert any(containment == 0.8 for _, _, containment in expected)


def test_locates_multiple_licenses_and_ignores_scattered_words(spark):
    rows = [
        (1, "© Us. All rights reserved. Code under the MIT license."),
        (2, "all our rights are reserved"),
    ]
    first, second = sorted(scan_licenses(create_documents_df(spark, rows)).collect())
    assert first.matches == [
        (1, 4, "LicenseRef-All-Rights-Reserved", 1.0),
        (5, 9, "MIT", 1.0),
    ]
    assert second.matches == []


@pytest.mark.parametrize("containment", [0.5, 0.8, 1.0])
def test_banding_bounds_false_negative_rate_for_every_length(containment):
    shingle_counts = range(1, 255)
    num_bands, rows_per_band = choose_banding(shingle_counts, containment, 1e-4)
    assert all(
        (1 - min_jaccard_similarity(count, containment) ** r) ** num_bands <= 1e-4
        for count, r in zip(shingle_counts, rows_per_band)
    )


def test_flags_exactly_the_sample_documents_that_mention_a_license(spark, sample):
    expected_ids = fetch_sql_rows(
        sample,
        "SELECT doc_id FROM documents WHERE regexp_matches(text, 'icense|rights res')",
    )
    assert collect_multiset(
        queries.declared_licenses(spark, str(sample)).filter("n_licenses > 0"), "doc_id"
    ) == Counter(expected_ids)
    assert expected_ids


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (10, f"{LONG_TEXT} CC BY 4.0"),
        (None, "CC BY 4.0 " * 3000),
    ]
    result = dict(
        scan_licenses(with_conflicting_columns(create_documents_df(spark, rows)))
        .drop("matches")
        .collect()
    )
    assert result == {
        doc_id: ["CC-BY-4.0"] * (doc_id in (10, None)) for doc_id, _ in rows
    }
    assert detect_licenses(spark, []) == []
    with pytest.raises(ValueError, match="3 to 256 words"):
        detect_licenses(spark, [], [Notice("short", "two words")])
