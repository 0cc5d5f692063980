import os
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordermill.llm import dac, queries, standard
from ordermill.llm.token_store import read_documents, lookup_tokens, write_tokens
from ordermill.llm.tokenizing import TextEncoder, Vocabulary, WordEncoder
from tests.builders import collect_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    fetch_sql_rows,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    "it's 's",
    "e ́ é",
    "ΟΔΟΣ ΟΔΟΣ.",
    "a\x1cb\x85c　d",
    "12 3.5",
    "a<|endoftext|>b",
    "ᄀ ᅡ",
]


class ReadCountingArray:
    def __init__(self, words: np.ndarray):
        self.words, self.reads = words, 0

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        self.reads += positions.size
        return self.words[positions]


def make_encoder(vocabulary: Vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary.path)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        vocabulary.end_id,
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.one_of(st.integers(0, 3), st.integers(0, 600), st.integers(0, 2**32 - 1))
    ),
    st.integers(1, 300),
)
def test_dac_round_trips_with_bulk_decode_and_random_access(values, repeats):
    array = np.array(values * repeats, np.uint32)
    reader = dac.DacReader(dac.encode(array))
    assert reader.decode().tolist() == array.tolist()
    assert reader.take(np.arange(len(array))[::-1]).tolist() == array[::-1].tolist()


def test_dac_compresses_small_values_and_bounds_reads_per_lookup():
    values = (np.random.default_rng(1).zipf(1.3, 1_000_000) % 50_000).astype(np.uint32)
    encoded = ReadCountingArray(dac.encode(values))
    assert encoded.words.nbytes < len(values)
    assert dac.DacReader(encoded).take(np.array([values.argmax()])) == values.max()
    assert encoded.reads < 13 * len(dac.optimal_chunk_widths(values))
    with pytest.raises(IndexError):
        dac.DacReader(encoded).take(np.array([len(values)]))


@pytest.mark.parametrize(
    "file, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_in_order_and_support_random_access(
    spark, either_join, tmp_path, file, by_word
):
    vocabulary = Vocabulary(f"{os.environ['TOKENIZER_DIR']}/{file}", 70_000, by_word)
    store_dir = str(tmp_path / "to kens%")
    rows = [*EDGE_CASE_ROWS, *enumerate(EDGE_CASE_TEXTS, 10)]
    encode = make_encoder(vocabulary)
    write_tokens(
        with_conflicting_columns(create_documents_df(spark, rows)),
        store_dir,
        vocabulary,
        segment_tokens=20,
    )
    stored_rows = read_documents(spark, store_dir).orderBy("start").collect()
    token_ids = [tuple(np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows]
    assert [row.doc_id for row in stored_rows] == sorted(
        (row[0] for row in rows), key=lambda n: (n is None, n or 0)
    )
    assert Counter(zip((row.doc_id for row in stored_rows), token_ids)) == Counter(
        (n, tuple(encode(text))) for n, text in rows
    )
    assert [row.start for row in stored_rows] == list(
        accumulate(map(len, token_ids), initial=0)
    )[:-1]

    all_tokens = [token for document in token_ids for token in document]
    valid_positions = [
        *range(0, len(all_tokens), 997),
        *range(len(all_tokens) - 200, len(all_tokens)),
    ]
    positions_df = create_documents_df(
        spark, zip([*valid_positions, 0, -1, len(all_tokens), None]), "position long"
    )
    assert collect_multiset(lookup_tokens(positions_df, store_dir)) == {
        (position, all_tokens[position]): 1 for position in valid_positions
    }


def test_word_encoder_matches_text_encoder_despite_cache_eviction(monkeypatch):
    monkeypatch.setattr("ordermill.llm.tokenizing.REMEMBERED_BYTES", 2000)
    tokenizer_json = Path(standard.get_vocabulary().path).read_text(encoding="utf-8")
    word_encoder = WordEncoder(tokenizer_json)
    text_encoder = TextEncoder(tokenizer_json)
    fragments = st.one_of(
        st.text(max_size=3), st.sampled_from([*EDGE_CASE_TEXTS, *" \t\n\x0b\x0c\r"])
    )

    @settings(deadline=None, max_examples=300)
    @given(st.lists(st.lists(fragments).map("".join).map(str.encode), min_size=1))
    def assert_encoders_match(texts):
        assert word_encoder.encode(texts) == text_encoder.encode(texts)

    assert_encoders_match()


def test_word_encoding_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    vocabulary = Vocabulary(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", 0, by_word=True
    )
    with pytest.raises(ValueError, match="white space"):
        write_tokens(create_documents_df(spark, []), str(tmp_path), vocabulary)


def test_empty_input(spark):
    assert standard.store_tokens(create_documents_df(spark, [])).count() == 0


def test_sample_matches_reference_tokenizer(spark, sample):
    encode = make_encoder(standard.get_vocabulary())
    offset = 0
    expected = Counter()
    for doc_id, text in fetch_sql_rows(
        sample, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ):
        token_ids = np.array(encode(text), "<u4")
        expected[doc_id, offset, len(token_ids), zlib.crc32(token_ids)] += 1
        offset += len(token_ids)
    assert collect_multiset(queries.stored_tokens(spark, str(sample))) == expected
