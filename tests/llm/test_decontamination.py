import random
import re

import pytest

from ordermill.llm.decontamination import find_contamination, remove_contaminated
from tests.builders import collect_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(
    text: str | None, items: list[tuple], width: int
) -> tuple:
    words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        size = min(width, len(item_words))
        windows = {
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
            if size
        }
        for start in range(len(words) - size + 1):
            if words[start : start + size] in windows:
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        len(hit_positions),
        sorted(item_ids - {None}),
    )


def found(row) -> tuple:
    return (
        row.n_words,
        [position for span in row.hit_spans for position in range(*span)],
        row.n_hit,
        row.item_ids,
    )


@pytest.mark.parametrize(
    "vocabulary, shortest, width, gram",
    [("ab", 10, 10, 5), ("abcdefghÉé", 0, 10, 5), ("abc", 3, 6, 6)],
)
def test_matches_brute_force_on_texts_with_many_ties(
    spark, either_join, vocabulary, shortest, width, gram
):
    rng = random.Random(len(vocabulary))
    item_words = [rng.choices(vocabulary, k=size) for size in range(shortest, 25)]

    def generate_text() -> str:
        excerpt = rng.choice(item_words)[rng.randrange(4) :][: rng.randrange(8, 14)]
        words = [
            *rng.choices(vocabulary, k=rng.randrange(15)),
            *excerpt,
            *rng.choices(vocabulary, k=rng.randrange(9)),
        ]
        return "".join(
            rng.choice([word, word.upper()]) + rng.choice([" ", ",\n", "_"])
            for word in words
        )

    items = list(enumerate(map(" ".join, item_words)))
    texts = [generate_text() for _ in range(400)]
    rows = find_contamination(
        create_documents_df(spark, enumerate(texts)),
        create_documents_df(spark, items, ITEMS_SCHEMA),
        width,
        gram,
    ).collect()
    assert [found(row) for row in sorted(rows)] == [
        brute_force_contamination(text, items, width) for text in texts
    ]
    assert 0 < sum(row.n_hit > 0 for row in rows) < len(texts)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    passage = " ".join(f"W900x{k}" for k in range(10))
    items = [
        (1, None),
        (2, "?!"),
        (None, "ONE"),
        (3, passage),
        (3, passage),
        (4, "zoë s École"),
        (5, "lacks any"),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    benchmark = create_documents_df(spark, items, ITEMS_SCHEMA)
    expected = {
        row: brute_force_contamination(row[1], items, 10) for row in EDGE_CASE_ROWS
    }
    rows = find_contamination(docs, with_conflicting_columns(benchmark)).collect()
    assert sorted(map(found, rows)) == sorted(expected.values())
    clean_rows = [row for row in EDGE_CASE_ROWS if not expected[row][2]]
    assert len(clean_rows) == len(EDGE_CASE_ROWS) - 5
    assert collect_multiset(remove_contaminated(docs, benchmark)) == collect_multiset(
        with_conflicting_columns(create_documents_df(spark, clean_rows))
    )


def test_handles_empty_documents_or_benchmark(spark):
    single_doc = create_documents_df(spark, [(1, "a b")])
    empty_benchmark = create_documents_df(spark, [], ITEMS_SCHEMA)
    assert collect_multiset(
        find_contamination(single_doc, empty_benchmark), "n_words", "n_hit"
    ) == {(2, 0): 1}
    assert (
        remove_contaminated(
            create_documents_df(spark, []),
            create_documents_df(spark, [(1, "a")], ITEMS_SCHEMA),
        ).count()
        == 0
    )
