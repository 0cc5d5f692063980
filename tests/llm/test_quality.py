import random
import re
from collections import Counter

import numpy as np
import pytest

from ordermill.llm import queries
from ordermill.llm.quality import (
    BUCKET_BITS,
    COUNT_COLUMNS,
    PRIOR_COUNT,
    fit_log_ratios,
    score_quality,
)
from ordermill.llm.standard import read_table
from tests.builders import collect_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_quality_metrics(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        repeated_word_count,
        len(words) < 20 or 100 * repeated_word_count > 30 * len(words),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "a\n",
        "é# ",
        "é# ",
        "\n",
        "\x0b",
        "a-rather-long-word|\r\n",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *[
            (n, "".join(rng.choices(fragments, k=rng.randrange(90))))
            for n in range(100, 500)
        ],
    ]
    scored_df = score_quality(
        with_conflicting_columns(create_documents_df(spark, rows)),
        np.zeros(1 << BUCKET_BITS),
    )
    expected = Counter(
        (doc_id, *brute_force_quality_metrics(text)) for doc_id, text in rows
    )
    assert (
        collect_multiset(scored_df, "doc_id", *COUNT_COLUMNS, "base_failed") == expected
    )
    assert set(collect_multiset(scored_df, "base_failed", "kept")) == {
        (True, False),
        (False, True),
    }


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    good_rows = [(n, "fine prose") for n in range(100)]
    junk_rows = [(n, "BUY !!!") for n in range(300)]
    log_ratios = fit_log_ratios(
        create_documents_df(spark, good_rows),
        create_documents_df(spark, good_rows + junk_rows),
    )
    good_score = np.log((100 + PRIOR_COUNT) / (25 + PRIOR_COUNT))
    junk_score = np.log(PRIOR_COUNT / (75 + PRIOR_COUNT))
    test_df = create_documents_df(
        spark, [(1, "fine prose"), (2, "BUY!!!"), (3, "fine BUY"), (4, None)]
    )
    scores = dict(
        score_quality(test_df, log_ratios).select("doc_id", "score").collect()
    )
    assert scores == pytest.approx(
        {1: good_score, 2: junk_score, 3: (good_score + junk_score) / 3, 4: 0}
    )


def test_log_ratios_are_zero_when_trusted_or_raw_corpus_is_empty(spark):
    empty_df = create_documents_df(spark, [])
    edge_case_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    assert not fit_log_ratios(empty_df, edge_case_df).any()
    assert score_quality(empty_df, fit_log_ratios(edge_case_df, empty_df)).count() == 0


def test_keeps_good_sample_documents_and_drops_junk_missed_by_base_rules(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.quality_verdicts(spark, data_dir).filter("NOT base_failed")
    outcomes = collect_multiset(
        scored_df.join(read_table(spark, data_dir, "labels"), "doc_id", "left"),
        "quality",
        "kept",
    )
    assert outcomes[1, False] < 0.01 * outcomes[1, True]
    assert outcomes[0, True] < 0.1 * outcomes[0, False]
    # Unlabeled documents are not part of the target distribution, but should not be dropped more often than labeled ones.
    assert (
        outcomes[None, False] / outcomes[None, True]
        < 1.2 * outcomes[0, False] / outcomes[1, True]
    )
