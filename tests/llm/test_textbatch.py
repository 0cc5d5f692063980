from hypothesis import given
from hypothesis import strategies as st

from ordermill.llm.textbatch import (
    WHITE_SPACE,
    TextBatch,
    all_bytes_except,
    build_byte_class_table,
)

BYTE_FRAGMENTS = st.sampled_from(
    [b" ", b"\n", b"\x00", b"a", b"b", b"\xc3\xa9", b"12345678", b"abcdefgh"]
)


@given(st.lists(st.lists(BYTE_FRAGMENTS).map(b"".join), min_size=1))
def test_tokens_match_split_and_hashes_are_consistent_and_collision_free(texts):
    batch = TextBatch(texts)
    starts, ends, text_indices = batch.tokens(
        build_byte_class_table(all_bytes_except(WHITE_SPACE))
    )
    words = [batch.joined[start:end] for start, end in zip(starts, ends)]
    assert list(zip(text_indices, words)) == [
        (index, word) for index, text in enumerate(texts) for word in text.split()
    ]
    hashes = batch.hashes(starts, ends).tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))
