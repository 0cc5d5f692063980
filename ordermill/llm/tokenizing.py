"""Encode texts as little-endian uint32 token ids using the ``tokenizers`` library."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKEN_DTYPE = np.dtype("<u4")

# Maximum size of an encoder's word cache: enough for about two million words.
REMEMBERED_BYTES = 80 << 20

_WORDS_PER_CALL = 256
_MAX_CHUNKS = 256
_SEPARATOR = "\n"


class Vocabulary(NamedTuple):
    """The path to a ``tokenizers`` JSON file, and the EOS token id appended to every document.

    Set ``by_word`` for a tokenizer that drops whitespace and never merges across it. Each distinct word is then
    encoded once and cached, which produces the same ids several times faster.
    """

    path: str
    end_id: int
    by_word: bool = False


class TextEncoder:
    """Encodes each text in full, without special tokens, truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of each UTF-8 text."""
        return [self._ids(text).tobytes() for text in texts]

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_DTYPE)


class WordEncoder(TextEncoder):
    """Encodes each text by concatenating the token ids of its words, tokenizing only the words that aren't cached."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._tokenizer.add_special_tokens([_SEPARATOR])
        self._memory = pa.table(
            {"word": pa.array([], pa.binary()), "ids": pa.array([], pa.large_binary())}
        )

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of each UTF-8 text."""
        word_lists = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        words = word_lists.flatten().view(pa.binary()).dictionary_encode()
        id_lists = pa.ListArray.from_arrays(
            word_lists.offsets, self._of_words(words.dictionary).take(words.indices)
        )
        return pc.binary_join(id_lists, pa.scalar(b"", pa.large_binary())).to_pylist()

    def _of_words(self, unique_words: pa.Array) -> pa.Array:
        """Return each word's ids. Cached words are looked up in ``unique_words``, so the cache needs no hash table."""
        match_indices = pc.index_in(self._memory["word"], unique_words)
        cache_hits = match_indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(unique_words)), cache_hits)
        ids = [
            *self._memory["ids"].filter(match_indices.is_valid()).chunks,
            self._learn(unique_words.take(cache_misses)),
        ]
        return pa.concat_arrays(ids).take(
            np.argsort(np.concatenate([cache_hits, cache_misses]))
        )

    def _learn(self, words: pa.Array) -> pa.Array:
        starts = range(0, max(len(words), 1), _WORDS_PER_CALL)
        ids = pa.concat_arrays(
            [self._each(words[start : start + _WORDS_PER_CALL]) for start in starts]
        )
        cache = pa.concat_tables([self._memory, pa.table({"word": words, "ids": ids})])
        # Frequent words tend to be cached early, so evict the newer half.
        while cache.nbytes > REMEMBERED_BYTES:
            cache = cache.slice(0, len(cache) // 2)
        self._memory = (
            cache.combine_chunks() if cache["word"].num_chunks > _MAX_CHUNKS else cache
        )
        return ids

    def _each(self, words: pa.Array) -> pa.Array:
        """Return each word's ids from a single tokenizer call, using a special token to separate the words."""
        ids = self._ids(
            _SEPARATOR.encode().join([*words.to_numpy(zero_copy_only=False), b""])
        )
        is_separator = ids == self._tokenizer.token_to_id(_SEPARATOR)
        offsets = (
            np.append(0, np.flatnonzero(is_separator) - np.arange(len(words)))
            * TOKEN_DTYPE.itemsize
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids[~is_separator])]
        return pa.Array.from_buffers(pa.large_binary(), len(words), buffers)
