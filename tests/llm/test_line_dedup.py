import random
from collections import Counter

import pytest

from ordermill.llm.line_dedup import remove_repeated_lines
from tests.builders import collect_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)


def brute_force_line_dedup(texts: list[str], width: int) -> list[str]:
    seen, results = set(), []
    for text in texts:
        lines, removed = text.split("\n"), set()
        non_blank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for window in zip(*(non_blank_indices[offset:] for offset in range(width))):
            content = tuple(lines[index].strip() for index in window)
            if content in seen:
                removed.update(range(window[0], window[-1] + 1))
            seen.add(content)
        results.append(
            "\n".join(line for index, line in enumerate(lines) if index not in removed)
        )
    return results


@pytest.mark.parametrize("width", [1, 3])
def test_matches_brute_force_on_random_lines(spark, either_join, width):
    rng = random.Random(width)
    texts = [
        "\n".join(rng.choices([*"abcdefghé", "", " a\r", "ab"], k=rng.randrange(25)))
        for _ in range(120)
    ]
    result = remove_repeated_lines(create_documents_df(spark, enumerate(texts)), width)
    assert collect_multiset(result, "doc_id", "text") == Counter(
        enumerate(brute_force_line_dedup(texts, width))
    )


def test_merges_overlapping_windows_and_keeps_two_line_repeats(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\na\nb\n\nc\nd\ny\na\nb\nc"),
        (3, "a\nb\nz\nc\nd"),
        (None, "b\nc\nd"),
    ]
    result = {
        row.doc_id: row[1:]
        for row in remove_repeated_lines(create_documents_df(spark, rows)).collect()
    }
    assert result == {
        1: ("a\nb\nc\nd", 4, 0, []),
        2: ("x\ny", 10, 8, [(1, 6), (7, 10)]),
        3: ("a\nb\nz\nc\nd", 5, 0, []),
        None: ("", 3, 3, [(0, 3)]),
    }


def test_keeps_one_copy_of_lines_shared_by_documents_with_same_id(spark):
    result = remove_repeated_lines(
        create_documents_df(
            spark, [(1, "a\nb\nc\nx"), (1, "a\nb\nc\ny"), (2, "same\n" * 50_000)]
        )
    )
    assert collect_multiset(result, "doc_id", "n_removed") == {
        (1, 0): 1,
        (1, 3): 1,
        (2, 49_999): 1,
    }


def test_preserves_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    result = remove_repeated_lines(docs)
    assert collect_multiset(
        result.drop("n_lines", "n_removed", "removed_spans")
    ) == collect_multiset(docs.drop("n_lines"))
    assert collect_multiset(result.filter("doc_id IN (1, 2, 6)"), "n_lines") == {
        (0,): 1,
        (1,): 1,
        (15_000,): 1,
    }


def test_handles_empty_input(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).count() == 0
