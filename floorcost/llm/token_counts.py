"""Exact token counts at a fraction of the cost of full tokenization, without a shuffle.

A text's token count is the sum over its pre-tokens, most of which repeat. Each is looked up in a
broadcast table of frequent pre-tokens, then in a per-worker cache, and encoded only if both miss.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcost.llm.corpus import read_table
from floorcost.llm.hashing import (
    map_texts,
    iter_text_chunks,
    hash_spans,
    encode_text_as_last_column,
)
from floorcost.llm.pre_tokens import TOKENIZERS, Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
# 12 bytes per slot: 12 MB for the broadcast table and 25 MB for each worker's cache.
TABLE_SLOTS = 1 << 20
CACHE_SLOTS = 1 << 21


class TokenCountCache(NamedTuple):
    """Direct-mapped cache of token counts by 64-bit hash. Slot collisions evict the older entry."""

    hashes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def empty(cls, num_slots: int) -> TokenCountCache:
        return cls(np.zeros(num_slots, np.int64), np.full(num_slots, -1, np.int32))

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the cached token counts, with -1 for cache misses."""
        slots = hashes % len(self.hashes)
        return np.where(self.hashes[slots] == hashes, self.lengths[slots], -1)

    def put(self, hashes: np.ndarray, lengths: np.ndarray) -> None:
        slots = hashes % len(self.hashes)
        self.hashes[slots] = hashes
        is_stored = self.hashes[slots] == hashes
        self.lengths[slots[is_stored]] = lengths[is_stored]


class PreTokens:
    """Flattened pre-tokens for a batch of texts. Text ``i`` starts at pre-token ``bounds[i]``."""

    def __init__(self, texts: list[bytes], tokenizer: Tokenizer) -> None:
        texts = [text and tokenizer.lead + text for text in texts]
        text_offsets = np.cumsum([0, *map(len, texts)])
        self.tokenizer = tokenizer
        self.text = b"".join(texts)
        is_boundary = np.append(tokenizer.cuts(self.text), True)
        is_boundary[text_offsets] = True
        self.edges = np.flatnonzero(is_boundary)
        self.bounds = np.searchsorted(self.edges, text_offsets)
        data = np.frombuffer(self.text, np.uint8)
        self.hashes = hash_spans(data, self.edges[:-1], self.edges[1:]).view(np.int64)

    def lengths(self, indices: np.ndarray, cache: TokenCountCache) -> np.ndarray:
        """Return the token counts at ``indices``. Cache misses are encoded once and cached."""
        lengths = cache.get(self.hashes[indices])
        misses = indices[lengths < 0]
        new_hashes, first_indices, inverse = np.unique(
            self.hashes[misses], return_index=True, return_inverse=True
        )
        spans = zip(
            self.edges[misses[first_indices]].tolist(),
            self.edges[misses[first_indices] + 1].tolist(),
        )
        strings = [
            self.text[start:end].decode(errors="replace") for start, end in spans
        ]
        new_lengths = np.array(self.tokenizer.lengths(strings), np.int32)
        cache.put(new_hashes, new_lengths)
        lengths[lengths < 0] = new_lengths[inverse]
        return lengths


def _get_worker_state(model: Broadcast) -> tuple[Tokenizer, TokenCountCache]:
    """Return this process's tokenizer and cache, stored on the broadcast for reuse across tasks."""
    payload = model.value
    if "state" not in payload:
        payload["state"] = TOKENIZERS[payload["suffix"]](
            payload["file"]
        ), TokenCountCache.empty(payload["slots"])
    return payload["state"]


def _precompute_frequent_counts(
    texts: DataFrame, model: Broadcast, num_slots: int
) -> TokenCountCache:
    """Build a lookup table of token counts for the corpus's frequent pre-tokens.

    Globally frequent pre-tokens are frequent in most partitions, so no shuffle is needed. Each
    partition handles its own slice of the hash space and emits its share of ``num_slots`` entries.
    """
    num_partitions = max(texts.rdd.getNumPartitions(), 1)

    def find_top_pre_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        quota = len(range(partition_id, num_slots, num_partitions))
        tokenizer, cache = _get_worker_state(model)
        top_entries = np.empty((3, 0), np.int64)
        for _, chunk in iter_text_chunks(batches):
            pre_tokens = PreTokens(chunk, tokenizer)
            assigned = np.flatnonzero(
                (pre_tokens.hashes >> 32) % num_partitions == partition_id
            )
            chunk_entries = [
                pre_tokens.hashes[assigned],
                pre_tokens.lengths(assigned, cache),
                np.ones_like(assigned),
            ]
            hashes, lengths, counts = np.hstack([top_entries, chunk_entries])
            hashes, first_indices, inverse = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            counts = np.bincount(inverse, counts).astype(np.int64)
            top_entries = np.array([hashes, lengths[first_indices], counts])[
                :, np.argsort(-counts)[:quota]
            ]
        yield pa.record_batch(
            list(np.ascontiguousarray(top_entries)), names=["hash", "length", "n"]
        )

    entries = (
        texts.mapInArrow(find_top_pre_tokens, "hash long, length long, n long")
        .toArrow()
        .sort_by("n")
    )
    table = TokenCountCache.empty(num_slots)
    table.put(entries["hash"].to_numpy(), entries["length"].to_numpy())
    return table


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    table_slots: int = TABLE_SLOTS,
    cache_slots: int = CACHE_SLOTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each input row.

    ``tokenizer_path`` points to a ``tokenizers`` .json or a ``sentencepiece`` .model file on the
    driver. Counts match that library's, without added special tokens, truncation or padding.
    ``table_slots`` and ``cache_slots`` bound memory usage and affect speed but not results.

    Null or empty texts have a count of 0. Duplicate rows and rows with null ids are preserved.
    Other columns are ignored.
    """
    path = Path(tokenizer_path)
    sc = documents.sparkSession.sparkContext
    if path.suffix not in TOKENIZERS:
        raise ValueError(
            f"a tokenizer file must end in {' or '.join(TOKENIZERS)}: {path}"
        )
    payload = {"suffix": path.suffix, "file": path.read_bytes(), "slots": cache_slots}
    model = sc.broadcast(payload)
    table = _precompute_frequent_counts(
        encode_text_as_last_column(documents.select("text")), model, table_slots
    )
    broadcast_table = sc.broadcast(tuple(table))

    def count_batch(texts: list[bytes]) -> list:
        tokenizer, cache = _get_worker_state(model)
        pre_tokens = PreTokens(texts, tokenizer)
        lengths = TokenCountCache(*broadcast_table.value).get(pre_tokens.hashes)
        misses = np.flatnonzero(lengths < 0)
        lengths[misses] = pre_tokens.lengths(misses, cache)
        prefix_sums = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        return [
            np.array(list(map(len, texts)), np.int64),
            np.diff(prefix_sums[pre_tokens.bounds]),
        ]

    return map_texts(
        documents.select("doc_id", "text"), "n_bytes long, n_tokens long", count_batch
    )


def document_token_counts(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds a 512-token context."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    token_counts = count_tokens(read_table(spark, source_dir, "documents"), path)
    return token_counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
