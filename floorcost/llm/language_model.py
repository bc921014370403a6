"""Score whole documents with a recurrent language model trained on the corpus.

Texts are split on ASCII whitespace, with A-Z lower-cased and one EOS token appended per document.
The network predicts the most frequent words directly. For any other word it predicts a group,
found by hashing the word's first two bytes. Each group's probability is then distributed among its
words using exact corpus counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcost.llm import gru
from floorcost.llm.corpus import (
    DOCUMENT_KEYS,
    with_document_keys,
    read_table,
    checkpoint,
)
from floorcost.llm.hashing import (
    NON_WHITESPACE_TABLE,
    to_list_array,
    hash_words,
    map_texts,
    mix64,
    iter_text_chunks,
    encode_text_as_last_column,
)
from floorcost.operators.joins import lookup_join

NUM_GROUPS = 256
FIRST_GROUP_SYMBOL = gru.NUM_SYMBOLS - NUM_GROUPS
EOS_HASH = 0
# Additive smoothing constant for the unigram model. Also the absolute discount within the network's
# groups: it is subtracted from every word count and reserved for an equal number of unseen words.
PSEUDOCOUNT = 0.5
# Broadcast at most this many word counts (16 MB). Rarer words are looked up with a join.
BROADCAST_WORDS = 1_000_000
CHUNK_BYTES = 8 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Token counts for the training corpus.

    ``counts`` has ``word``, ``group`` and ``n`` for all training tokens, including EOS.
    ``frequent`` holds the ``words`` that occur at least ``min_frequent`` times (EOS first, then by
    descending count), their ``counts``, and the count of each of the network's ``symbols``.
    """

    counts: DataFrame
    frequent: Broadcast
    min_frequent: int
    tokens: int
    distinct: int


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    weights: np.ndarray


def _tokenize(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and group of every token, including EOS, and the per-text bounds."""
    words = hash_words(texts, NON_WHITESPACE_TABLE)
    prefix_to_group = (
        mix64(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(NUM_GROUPS)
    ).astype(np.int16)
    hashes = np.insert(words.hashes.view(np.int64), words.bounds[1:], EOS_HASH)
    groups = np.insert(prefix_to_group[words.first_two_bytes], words.bounds[1:], 0)
    return hashes, groups, words.bounds + np.arange(len(words.bounds))


def _encode_symbols(ranks: np.ndarray, groups: np.ndarray) -> np.ndarray:
    return np.where(
        (ranks >= 0) & (ranks < FIRST_GROUP_SYMBOL), ranks, FIRST_GROUP_SYMBOL + groups
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in iter_text_chunks(batches, CHUNK_BYTES):
        hashes, groups, _ = _tokenize(texts)
        codes, words = pd.factorize(hashes)
        word_groups = np.empty(len(words), np.int16)
        word_groups[codes] = groups
        yield pa.record_batch(
            [words, word_groups, np.bincount(codes)], names=["word", "group", "n"]
        )


def build_vocabulary(
    documents: DataFrame, broadcast_words: int = BROADCAST_WORDS
) -> Vocabulary:
    texts = encode_text_as_last_column(documents.select("text"))
    partial_counts = texts.mapInArrow(_count_words, "word long, group short, n long")
    counts = checkpoint(
        partial_counts.groupBy("word", "group").agg(F.sum("n").alias("n"))
    )
    # Safe to collect: at most 64 rows per group.
    histogram = (
        counts.groupBy("group", F.length(F.bin("n")).alias("bits"))
        .agg(F.count("*").alias("words"), F.sum("n").alias("n"))
        .toArrow()
        .to_pandas()
    )
    fits_broadcast = (
        histogram.words[histogram.bits > bits].sum() <= broadcast_words
        for bits in range(65)
    )
    min_frequent = 1 << list(fits_broadcast).index(True)

    frequent_words = counts.where(
        (F.col("n") >= min_frequent) | (F.col("word") == EOS_HASH)
    )
    frequent_words = (
        frequent_words.withColumn("is_end", F.col("word") == EOS_HASH)
        .toArrow()
        .to_pandas()
    )
    if frequent_words.empty:
        frequent_words = pd.DataFrame(
            {"word": [EOS_HASH], "group": 0, "n": 0, "is_end": True}
        )
    frequent_words = frequent_words.sort_values(
        ["is_end", "n", "word"], ascending=False
    )
    top_words = frequent_words[:FIRST_GROUP_SYMBOL]
    symbol_counts = np.zeros(gru.NUM_SYMBOLS)
    symbol_counts[: len(top_words)] = top_words.n
    symbol_counts[FIRST_GROUP_SYMBOL:] = np.bincount(
        histogram.group, histogram.n, NUM_GROUPS
    )
    symbol_counts[FIRST_GROUP_SYMBOL:] -= np.bincount(
        top_words.group, top_words.n, NUM_GROUPS
    )

    frequent = {
        "words": pd.Index(frequent_words.word),
        "counts": frequent_words.n.to_numpy(),
        "symbols": symbol_counts,
    }
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(frequent)
    totals = int(histogram.n.sum()), int(histogram.words.sum())
    return Vocabulary(counts, broadcast_vocab, min_frequent, *totals)


def _train_and_average(
    texts: DataFrame,
    broadcast_vocab: Broadcast,
    weights: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    def iter_symbol_streams(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, chunk in iter_text_chunks(batches, CHUNK_BYTES):
            hashes, groups, _ = _tokenize(chunk)
            yield _encode_symbols(
                broadcast_vocab.value["words"].get_indexer(hashes), groups
            )

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_weights, n_tokens = gru.train(
            weights, iter_symbol_streams(batches), learning_rate
        )
        if n_tokens:
            columns = [
                np.arange(len(local_weights)),
                local_weights.astype(float),
                np.full(len(local_weights), n_tokens),
            ]
            yield pa.record_batch(columns, names=["at", "weight", "seen"])

    partition_weights = encode_text_as_last_column(texts).mapInArrow(
        train_partition, "at long, weight double, seen long"
    )
    means = (
        partition_weights.groupBy("at")
        .agg(F.expr("sum(weight * seen) / sum(seen)"))
        .toArrow()
    )
    averaged = weights.copy()
    averaged[means[0].to_numpy()] = means[1].to_numpy()
    return averaged


def fit_language_model(
    documents: DataFrame,
    phases: int = 4,
    learning_rate: float = 0.03,
    seed: int = 0,
    broadcast_words: int = BROADCAST_WORDS,
) -> LanguageModel:
    """Build the vocabulary and train the network for one epoch.

    Documents are split by hash into ``phases``, each with twice the data and a lower learning rate
    than the previous one. Within a phase, every task starts from the same weights and the results
    are averaged, weighted by token count. The weights therefore depend slightly on the
    partitioning. With no documents, the model is uniform over its symbols.
    """
    documents = with_document_keys(documents)
    vocabulary = build_vocabulary(documents, broadcast_words)
    weights = gru.init_weights(vocabulary.frequent.value["symbols"], seed)
    bucket = F.pmod(F.xxhash64(F.lit(seed), *DOCUMENT_KEYS), F.lit(2**phases - 1)) + 1
    for phase in range(phases):
        texts = documents.where(F.shiftright(bucket, phase) == 1).select("text")
        phase_rate = learning_rate * (1 - phase / phases)
        weights = _train_and_average(texts, vocabulary.frequent, weights, phase_rate)
    return LanguageModel(vocabulary, weights)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``DOCUMENT_KEYS`` and the log10 probability of the full text for each document row.

    ``score`` comes from the network and ``unigram_score`` from a unigram model with add-0.5
    smoothing. ``n_known`` is how many of the ``n_tokens`` were seen in training. A null or empty
    text is scored as a single EOS token, and the hidden state carries through texts of any length.
    Duplicate rows and rows with null ids each get their own output row. Other columns are ignored.
    """
    vocabulary = model.vocabulary
    broadcast_vocab = model.vocabulary.frequent
    weights = model.weights

    def score_texts(texts: list[bytes]) -> list:
        hashes, groups, bounds = _tokenize(texts)
        ranks = broadcast_vocab.value["words"].get_indexer(hashes)
        symbols = _encode_symbols(ranks, groups)
        rare_idx = np.flatnonzero(ranks < 0)
        counts = broadcast_vocab.value["counts"][ranks]
        counts[rare_idx] = 0
        in_group_probs = np.maximum(counts - PSEUDOCOUNT, PSEUDOCOUNT) / (
            broadcast_vocab.value["symbols"][symbols] + PSEUDOCOUNT
        )
        scores = np.log10(np.where(symbols < FIRST_GROUP_SYMBOL, 1, in_group_probs))
        scores += gru.compute_log_probabilities(weights, symbols) / math.log(10)
        token_metrics = np.minimum(counts, 1), np.log10(counts + PSEUDOCOUNT), scores
        doc_totals = (np.add.reduceat(values, bounds[:-1]) for values in token_metrics)
        return [
            np.diff(bounds),
            *doc_totals,
            to_list_array(hashes[rare_idx], np.searchsorted(rare_idx, bounds)),
        ]

    added_schema = (
        "n_tokens long, n_known long, unigram double, score double, rare array<long>"
    )
    scored = map_texts(
        with_document_keys(documents), added_schema, score_texts, CHUNK_BYTES
    )
    scored = checkpoint(scored.withColumn("row", F.monotonically_increasing_id()))

    # Words missing from the broadcast vocabulary were scored as unseen, so correct their scores.
    rare_counts = vocabulary.counts.where(F.col("n") < vocabulary.min_frequent)
    corrections = (
        lookup_join(
            scored.select("row", F.explode("rare").alias("word")), rare_counts, "word"
        )
        .groupBy("row")
        .agg(
            F.count("*").alias("known_gain"),
            F.sum(F.log10((F.col("n") + PSEUDOCOUNT) / PSEUDOCOUNT)).alias(
                "unigram_gain"
            ),
            F.sum(F.log10((F.col("n") - PSEUDOCOUNT) / PSEUDOCOUNT)).alias(
                "score_gain"
            ),
        )
    )
    log_normalizer = F.col("n_tokens") * math.log10(
        vocabulary.tokens + PSEUDOCOUNT * (vocabulary.distinct + 1)
    )
    return scored.join(corrections, "row", "left").select(
        *DOCUMENT_KEYS,
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("known_gain")).alias("n_known"),
        (F.col("unigram") + F.zeroifnull("unigram_gain") - log_normalizer).alias(
            "unigram_score"
        ),
        (F.col("score") + F.zeroifnull("score_gain")).alias("score"),
    )


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on an 80% split of the documents and return every document's log10 probability."""
    documents = read_table(spark, source_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = fit_language_model(documents.where(~held_out))
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )
