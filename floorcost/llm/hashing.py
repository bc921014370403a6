"""Vectorized word and shingle hashing for batches of texts in Arrow tasks.

Words and shingles are compared by 64-bit hash. A given pair collides with a probability of about
1 in 10**19.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20
SPACE = 0x20

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def _build_translation_table(is_word_byte: Callable[[bytes], bool]) -> bytes:
    """Build a ``bytes.translate`` table that lower-cases A-Z and maps delimiters to spaces."""
    return b"".join(
        byte.lower() if is_word_byte(byte) else b" "
        for byte in (bytes([n]) for n in range(256))
    )


NON_WHITESPACE_TABLE = _build_translation_table(lambda byte: not byte.isspace())
ALPHANUMERIC_TABLE = _build_translation_table(
    lambda byte: byte.isalnum() or not byte.isascii()
)


class HashedWords(NamedTuple):
    """Flattened word hashes for a batch of texts. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    first_two_bytes: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]`` span in 8-byte blocks."""
    blocks = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (blocks[positions] & LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * GOLDEN_GAMMA
        )

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        n_extra_blocks = (lengths[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, n_extra_blocks)
        first_block_idx = np.cumsum(n_extra_blocks) - n_extra_blocks
        byte_offsets = 8 * (
            np.arange(len(span_idx)) - np.repeat(first_block_idx, n_extra_blocks) + 1
        )
        block_hashes = hash_blocks(
            starts[span_idx] + byte_offsets, lengths[span_idx] - byte_offsets
        )
        hashes[long_spans] += np.add.reduceat(block_hashes, first_block_idx)
    return hashes


def hash_words(texts: Sequence[bytes], translation_table: bytes) -> HashedWords:
    data = np.frombuffer(
        b" ".join([b"", *texts, b""]).translate(translation_table), np.uint8
    )
    in_word = data != SPACE
    word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = word_boundaries[0::2]
    ends = word_boundaries[1::2]
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)]))
    first_two_bytes = data[starts].astype(np.uint16) << 8 | data[starts + 1]
    return HashedWords(hash_spans(data, starts, ends), bounds, first_two_bytes)


def hash_shingles(words: HashedWords, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and per-text bounds of all shingles of ``width`` words.

    A non-empty text with fewer than ``width`` words produces a single shingle.
    """
    word_counts = np.diff(words.bounds)
    remaining = np.repeat(words.bounds[1:], word_counts) - np.arange(len(words.hashes))
    hashes = words.hashes.copy()
    for offset in range(1, width):
        combined = hashes[:-offset] * GOLDEN_GAMMA + words.hashes[offset:]
        np.copyto(hashes[:-offset], combined, where=remaining[:-offset] > offset)
    is_shingle_start = remaining >= width
    is_shingle_start[words.bounds[:-1][word_counts > 0]] = True
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return mix64(hashes[is_shingle_start]), np.concatenate(
        [[0], np.cumsum(shingle_counts)]
    )


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def encode_text_as_last_column(df: DataFrame) -> DataFrame:
    """Move ``text`` to the last column and encode it as UTF-8 bytes, treating null as empty."""
    other_cols = [name for name in df.columns if name != "text"]
    return df.select(
        *other_cols, F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[list[pa.Array], list[bytes]]]:
    """Yield ``(other_cols, texts)`` in chunks of roughly ``chunk_bytes`` of text.

    Expects the column layout produced by ``encode_text_as_last_column``.
    """
    for batch in batches:
        lengths = pc.binary_length(batch.columns[-1]).to_numpy().astype(np.int64) + 1
        chunk_ids = (np.cumsum(lengths) - lengths) // chunk_bytes
        for start, end in pairwise(
            [*np.unique(chunk_ids, return_index=True)[1], len(chunk_ids)]
        ):
            *other_cols, texts = batch.slice(start, end - start).columns
            yield other_cols, texts.to_pylist()


def map_texts(
    df: DataFrame,
    added_schema: str,
    func: Callable[[list[bytes]], Sequence[np.ndarray | pa.Array]],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace ``text`` with the columns ``func`` returns, declared as DDL in ``added_schema``."""
    df = encode_text_as_last_column(df)
    schema = StructType(df.schema.fields[:-1] + StructType.fromDDL(added_schema).fields)
    names = schema.names

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for other_cols, texts in iter_text_chunks(batches, chunk_bytes):
            yield pa.record_batch([*other_cols, *func(texts)], names=names)

    return df.mapInArrow(map_batches, schema)
