"""Document quality filtering based on heuristic rules and similarity to trusted text.

Unigrams and bigrams are hashed into buckets, and one multinomial is fitted to the trusted text and
another to the raw corpus (Xie, Santurkar, Ma and Liang, "Data selection for language models via
importance resampling", 2023). A document's score is its mean log-likelihood ratio per n-gram.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcost.llm.columns import (
    NON_WHITESPACE_PATTERN,
    bind_once,
    index_range,
    with_column_no_inline,
    split_words,
)
from floorcost.llm.corpus import with_document_keys, checkpoint_lookup_table, read_table
from floorcost.operators.joins import lookup_join

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOL_PATTERN = "[#*$%&|<>]"

NUM_BUCKETS = 1 << 16
# Smoothing pseudocount added to each bucket in both models, so sparse buckets get a ratio near 1.
PRIOR_NGRAMS = 30
# Log ratios are stored as integer thousandths so that their sum is independent of order.
LOG_RATIO_SCALE = 1_000
# Corresponds to text that is 5% less likely per n-gram under the trusted model. 0 is neutral.
MIN_LOG_RATIO = -0.05


def _hash_ngrams(word: Column, next_word: Column, buckets: int) -> list[Column]:
    bigram_hash = F.hash(word, F.coalesce(next_word, F.lit("")))
    return [F.pmod(F.hash(word), F.lit(buckets)), F.pmod(bigram_hash, F.lit(buckets))]


def fit_log_ratios(
    documents: DataFrame, trusted: DataFrame, buckets: int = NUM_BUCKETS
) -> list[int]:
    """Fit per-bucket log ratios of documents with a ``doc_id`` in ``trusted`` to the full corpus.

    Every n-gram of every document is counted, but only per-bucket totals are collected to the
    driver. All ratios are 0 if there is no trusted text.
    """
    trusted_ids = checkpoint_lookup_table(
        trusted.select("doc_id", F.lit(1).alias("trusted")).distinct()
    )
    ngram_buckets = F.array(
        *_hash_ngrams(F.col("word"), F.expr("get(words, at + 1)"), buckets)
    )
    counts = (
        lookup_join(documents.select("doc_id", "text"), trusted_ids, "doc_id", "left")
        .select("trusted", split_words(F.col("text")).alias("words"))
        .select("*", F.posexplode_outer("words").alias("at", "word"))
        .filter(F.isnotnull("word"))
        .select("trusted", F.explode(ngram_buckets).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("raw"), F.count("trusted").alias("trusted"))
        .collect()
    )
    trusted_fraction = sum(row.trusted for row in counts) / max(
        sum(row.raw for row in counts), 1
    )
    ratios = [0] * buckets
    for row in counts:
        ratio = (row.trusted + PRIOR_NGRAMS) / (
            row.raw * trusted_fraction + PRIOR_NGRAMS
        )
        ratios[row.bucket] = round(math.log(ratio) * LOG_RATIO_SCALE)
    return ratios


def _mean_log_ratio(words: Column, ratios: Sequence[int]) -> Column:
    # Spark constant-folds this expression; a list would be sent to the JVM element by element.
    ratio_lookup = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<int>")

    def add_log_ratios(total: Column, i: Column) -> Column:
        unigram_bucket, bigram_bucket = _hash_ngrams(
            words[i], F.get(words, i + 1), len(ratios)
        )
        return total + (ratio_lookup[unigram_bucket] + ratio_lookup[bigram_bucket])

    total = F.aggregate(
        index_range(F.size(words)), F.lit(0).cast("long"), add_log_ratios
    )
    return total / (2.0 * LOG_RATIO_SCALE * F.greatest(F.size(words), F.lit(1)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams. Sorting makes duplicate trigrams adjacent."""
    num_trigrams = F.greatest(F.size(words) - 2, F.lit(0))
    shifted = (
        F.slice(words, offset + 1, num_trigrams).alias(name)
        for offset, name in enumerate("abc")
    )

    def count_covered_words(trigrams: Column) -> Column:
        def equals_next(i: Column) -> Column:
            left, right = trigrams[i], trigrams[i + 1]
            return (left.c == right.c) & (left.b == right.b) & (left.a == right.a)

        duplicate_indices = F.filter(index_range(num_trigrams - 1), equals_next)
        starts = F.flatten(
            F.transform(
                duplicate_indices,
                lambda i: F.array(trigrams[i].start, trigrams[i + 1].start),
            )
        )
        spans = F.transform(
            F.array_distinct(starts), lambda pos: F.array(pos, pos + 1, pos + 2)
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    return bind_once(
        F.sort_array(F.arrays_zip(*shifted, index_range(num_trigrams).alias("start"))),
        count_covered_words,
    )


def _count_repeated_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )
    return bind_once(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _add_quality_signals(
    df: DataFrame, ratios: Sequence[int], min_log_ratio: float
) -> DataFrame:
    text, words = F.col("text"), F.col("words")
    df = with_column_no_inline(df, "words", split_words(text))
    df = with_column_no_inline(
        df, "n_repeat_words", _count_repeated_words(words).cast("long")
    )
    df = with_column_no_inline(df, "log_ratio", _mean_log_ratio(words, ratios))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": _count_repeated_lines(text),
    }
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return (
        df.withColumns({name: count.cast("long") for name, count in counts.items()})
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive)
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("log_ratio") >= min_log_ratio)
        )
        .drop("text", "words")
    )


def evaluate_quality(
    documents: DataFrame, ratios: Sequence[int], min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return each row's document keys, quality signals and ``kept`` flag, without a shuffle.

    ``n_words`` counts words split on ASCII whitespace, and ``word_chars`` their code points.
    ``n_symbols`` counts ``SYMBOL_PATTERN`` matches, ``n_dup_lines`` non-blank lines that duplicate
    an earlier line, and ``n_repeat_words`` words in trigrams that occur more than once.
    ``base_failed`` flags texts that are too short or too repetitive, including null or empty ones.
    The others are ``kept`` if their ``log_ratio`` is at least ``min_log_ratio``.

    Long texts are not truncated. Duplicate rows and rows with null ids are preserved. Other
    columns are ignored.
    """
    return _add_quality_signals(with_document_keys(documents), ratios, min_log_ratio)


def filter_by_quality(
    documents: DataFrame, ratios: Sequence[int], min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return the documents that ``evaluate_quality`` keeps, with their original columns."""
    wrapped = with_document_keys(documents, F.struct("*").alias("document"))
    return (
        _add_quality_signals(wrapped, ratios, min_log_ratio)
        .filter("kept")
        .select("document.*")
    )


def filter_trusted_labels(labels: DataFrame) -> DataFrame:
    """Return the labels that mark a document as high quality and do not flag it as toxic."""
    return labels.filter((F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality signals, similarity to trusted text and ``kept`` flag."""
    documents, labels = (
        read_table(spark, source_dir, name) for name in ("documents", "labels")
    )
    return evaluate_quality(
        documents, fit_log_ratios(documents, filter_trusted_labels(labels))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "log_ratio",
    )
