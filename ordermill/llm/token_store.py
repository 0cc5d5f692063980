"""Store a corpus as one sequence of token ids with random access, so a trainer decodes only the tokens it reads.

The files (see ``blockfiles``) consist of segments, each holding whole documents. A segment is an array of
little-endian 64-bit words: the magic ``TOKENS01``; the document count; the document ids; for each document, twice its
end offset, plus 1 if its id is null; and the token ids as directly addressable codes (see ``dac``). The index records
each segment's ``start`` in the sequence and its ``tokens`` and ``documents`` counts.
"""

import os
from collections.abc import Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence, shiftright

from ordermill.llm import blockfiles, dac
from ordermill.llm.documents import select_with_key
from ordermill.llm.textbatch import iter_text_batches, to_utf8_bytes
from ordermill.llm.tokenizing import TOKEN_DTYPE, TextEncoder, Vocabulary, WordEncoder
from ordermill.operators.ranking import with_exclusive_prefix_sums
from ordermill.sources.task_files import open_file

MAGIC = b"TOKENS01"
SEGMENT_TOKENS = 1 << 21

_ENCODE_BATCH_BYTES = 4 << 20
_PAGE_WORDS = 512


def write_tokens(
    docs: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary,
    segment_tokens: int = SEGMENT_TOKENS,
) -> None:
    """Tokenize each row's text and write the token ids in ``doc_id`` order. EOS is the only special token added.

    A null or empty text produces just the EOS token. Duplicate rows are kept, and different texts with the same id are
    ordered by hash. The texts are shuffled once, to range-partition them by id; a task buffers one segment at a time.
    """
    tokenizer_json = Path(vocabulary.path).read_text(encoding="utf-8")
    encoder_cls = WordEncoder if vocabulary.by_word else TextEncoder
    sample_texts = [b" one two\n\nthree, four "]
    if encoder_cls(tokenizer_json).encode(sample_texts) != TextEncoder(
        tokenizer_json
    ).encode(sample_texts):
        raise ValueError(
            f"{vocabulary.path} encodes white space, so it can't be applied word by word"
        )
    # Workers keep broadcast values between tasks, so storing the encoder in one lets tasks reuse its word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )
    eos_bytes = np.array([vocabulary.end_id], TOKEN_DTYPE).tobytes()

    def encode_batch(rows: pa.RecordBatch) -> Iterator[bytes]:
        if "encoder" not in broadcast_state.value:
            # A task has one core, so the library's thread pool would only compete with other tasks.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            broadcast_state.value["encoder"] = encoder_cls(
                broadcast_state.value["definition"]
            )
        for batch in iter_text_batches(rows["text"], batch_bytes=_ENCODE_BATCH_BYTES):
            yield from broadcast_state.value["encoder"].encode(batch.texts)

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[blockfiles.Block]:
        buffer, size = [], 0
        for doc_id, ids in chain.from_iterable(
            zip(rows["doc_id"].to_pylist(), encode_batch(rows)) for rows in batches
        ):
            buffer.append((doc_id, ids + eos_bytes))
            size += len(ids) + len(eos_bytes)
            if size >= segment_tokens * TOKEN_DTYPE.itemsize:
                yield _encode_segment(buffer)
                buffer, size = [], 0
        if buffer:
            yield _encode_segment(buffer)

    def with_start_offsets(index: DataFrame) -> DataFrame:
        return with_exclusive_prefix_sums(
            index, ["task", "number"], start=col("tokens")
        )

    sort_keys = [col("doc_id").asc_nulls_last(), col("text_hash")]
    sorted_docs = (
        select_with_key(docs, to_utf8_bytes("text").alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    blockfiles.write_blocks(
        sorted_docs,
        output_dir,
        build_segments,
        "documents long, tokens long",
        ".dac",
        extend_index=with_start_offsets,
    )


def read_documents(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the sequence, and token ``ids`` as little-endian uint32."""

    def decode_segment(stream: pa.NativeFile, entry: dict) -> Iterator[pa.RecordBatch]:
        words = np.frombuffer(stream.read(entry["length"]), dac.WORD_DTYPE)
        ids = _open_segment_reader(words).decode().astype(TOKEN_DTYPE, copy=False)
        doc_ids, flagged_ends = (
            words[2 : 2 + 2 * int(words[1])].view("<i8").reshape(2, -1)
        )
        offsets = np.concatenate([[0], flagged_ends >> 1])
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, mask=(flagged_ends & 1).astype(bool)),
                "start": entry["start"] + offsets[:-1],
                "ids": pa.array(
                    [
                        ids[start:end].tobytes()
                        for start, end in zip(offsets, offsets[1:])
                    ],
                    pa.binary(),
                ),
            }
        )

    return blockfiles.read_blocks(
        blockfiles.read_index(spark, store_dir),
        decode_segment,
        "doc_id long, start long, ids binary",
    )


def lookup_tokens(positions: DataFrame, store_dir: str) -> DataFrame:
    """Look up the ``token_id`` at each distinct ``position`` in ``positions``, dropping any that are out of range.

    Reads only the pages that hold those tokens' DAC chunks, continuation bits and ranks.
    """
    position = col("position")
    start = col("start")
    end = col("start") + col("tokens")
    bin_bits = SEGMENT_TOKENS.bit_length() - 1
    bins = explode(sequence(shiftright(start, bin_bits), shiftright(end - 1, bin_bits)))
    index = blockfiles.read_index(positions.sparkSession, store_dir).withColumn(
        "tile", bins
    )
    binned_positions = (
        positions.select(position.cast("long"))
        .distinct()
        .withColumn("tile", shiftright(position, bin_bits))
    )
    matched_positions = binned_positions.join(index, "tile").filter(
        (position >= start) & (position < end)
    )

    def read_segment(rows: pa.Table) -> pa.Table:
        entry = rows.slice(0, 1).to_pylist()[0]
        with open_file(entry["file"]) as file:
            ids = _open_segment_reader(PagedWordReader(file, entry["offset"])).take(
                rows["position"].to_numpy() - entry["start"]
            )
        return pa.table(
            {"position": rows["position"], "token_id": ids.astype(np.int64)}
        )

    lookups = matched_positions.select(
        "file", "offset", "start", "position", shiftright(position, 16).alias("stretch")
    )
    return lookups.groupBy("file", "offset", "stretch").applyInArrow(
        read_segment, "position long, token_id long"
    )


class PagedWordReader:
    """Random access to a file's 64-bit words starting at byte ``offset``. Reads only the pages that are accessed."""

    def __init__(self, file: pa.NativeFile, offset: int):
        self._file, self._offset = file, offset

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        page_bytes = _PAGE_WORDS * dac.WORD_DTYPE.itemsize
        pages, page_indices = np.unique(positions // _PAGE_WORDS, return_inverse=True)
        data = b"".join(
            self._file.read_at(page_bytes, self._offset + page * page_bytes).ljust(
                page_bytes
            )
            for page in pages.tolist()
        )
        return np.frombuffer(data, dac.WORD_DTYPE)[
            page_indices.reshape(positions.shape) * _PAGE_WORDS
            + positions % _PAGE_WORDS
        ]


def _encode_segment(documents: Sequence[tuple[int | None, bytes]]) -> blockfiles.Block:
    doc_ids, encoded_docs = zip(*documents)
    ids = np.frombuffer(b"".join(encoded_docs), TOKEN_DTYPE)
    ends = np.cumsum([len(doc) // TOKEN_DTYPE.itemsize for doc in encoded_docs])
    flagged_ends = 2 * ends + [doc_id is None for doc_id in doc_ids]
    header = np.array(
        [len(doc_ids), *(doc_id or 0 for doc_id in doc_ids), *flagged_ends], "<i8"
    )
    return MAGIC + header.tobytes() + dac.encode(ids).tobytes(), {
        "documents": len(doc_ids),
        "tokens": len(ids),
    }


def _open_segment_reader(segment: dac.WordArray) -> dac.DacReader:
    header = segment[np.arange(2)]
    if header[:1].tobytes() != MAGIC:
        raise ValueError("Not a segment of token ids")
    return dac.DacReader(segment, 2 + 2 * int(header[1]))
