"""Corpus sampling to match target token shares by source, language and topic.

Iterative proportional fitting finds a rate for each stratum, the product of one factor per
dimension, that meets all targets at once. Strata stay in a DataFrame, so there can be any number.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcost.llm.columns import (
    bind_once,
    index_range,
    with_column_no_inline,
    split_words,
)
from floorcost.llm.corpus import (
    DOCUMENT_KEYS,
    join_on_document_keys,
    with_document_keys,
    checkpoint_lookup_table,
    read_table,
    checkpoint,
)
from floorcost.operators.joins import lookup_join

log = logging.getLogger(__name__)

# Maps each dimension to per-value weights, or to an exponent applied to each value's token count:
# 1 preserves the corpus distribution and 0 makes it uniform.
Targets = Mapping[str, Mapping[str | None, float] | float]

BALANCED_TARGETS: Targets = {"source": 0.3, "lang": 0.7, "topic": 0.7}

NUM_TOPICS = 8
MIN_KEYWORD_CHARS = 6


def keyword_topic(words: Column, num_topics: int = NUM_TOPICS) -> Column:
    """Derive a placeholder topic by hashing the most frequent long word, or null if there is none.

    Ties are broken by binary sort order.
    """

    def find_most_frequent(sorted_words: Column) -> Column:
        def get_longest_run_word(run_starts: Column) -> Column:
            def build_sort_key(start: Column, run_index: Column) -> Column:
                end = F.coalesce(F.get(run_starts, run_index + 1), F.size(sorted_words))
                return F.array(start - end, start)

            return sorted_words[F.array_min(F.transform(run_starts, build_sort_key))[1]]

        indices = index_range(F.size(sorted_words))
        run_starts = F.filter(
            indices, lambda i: ~sorted_words[i].eqNullSafe(F.get(sorted_words, i - 1))
        )
        return bind_once(run_starts, get_longest_run_word)

    long_words = F.filter(words, lambda word: F.length(word) >= MIN_KEYWORD_CHARS)
    keyword = bind_once(F.sort_array(long_words), find_most_frequent)
    return F.concat(F.lit("topic-"), (F.crc32(keyword) % num_topics).cast("string"))


def extract_document_metadata(
    documents: DataFrame, topic: Column | None = None
) -> DataFrame:
    """Return each row's document keys, ``source``, ``lang``, ``topic`` and ``n_tokens`` (words).

    Pass ``topic`` to use existing topic labels; otherwise they are derived by ``keyword_topic``.
    Null text has no tokens, long texts are not truncated, and other columns are ignored.
    """
    topic_columns = [] if topic is None else [topic.alias("topic")]
    df = with_document_keys(documents, "source", "lang", *topic_columns)
    df = with_column_no_inline(df, "words", split_words(F.col("text")))
    topic = F.col("topic") if topic_columns else keyword_topic(F.col("words"))
    n_tokens = F.size("words").cast("long").alias("n_tokens")
    return df.select(*DOCUMENT_KEYS, "source", "lang", topic.alias("topic"), n_tokens)


def _lookup_weight(value: Column, weights: Mapping[str | None, float]) -> Column:
    non_null_weights = {
        key: weight for key, weight in weights.items() if key is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(non_null_weights)).cast("array<string>"),
        F.lit(list(non_null_weights.values())).cast("array<double>"),
    )
    matched_weight = F.when(value.isNull(), weights.get(None)).otherwise(
        F.try_element_at(weight_map, value)
    )
    return F.coalesce(matched_weight, F.lit(0.0))


def _with_token_targets(strata: DataFrame, targets: Targets, share: float) -> DataFrame:
    """Return the strata eligible for sampling, with a target token count per dimension value."""
    token_budget = share * (strata.agg(F.sum("tokens")).first()[0] or 0)
    weights = {}
    for dimension, target in targets.items():
        if isinstance(target, Mapping):
            weights[dimension] = _lookup_weight(F.col(dimension), target)
            strata = strata.filter(weights[dimension] > 0)
        else:
            weights[dimension] = F.pow("tokens", float(target))

    def add_token_target(df: DataFrame, dimension: str) -> DataFrame:
        marginals = strata.groupBy(dimension).agg(F.sum("tokens").alias("tokens"))
        target_tokens = (
            token_budget
            * weights[dimension]
            / marginals.agg(F.sum(weights[dimension])).scalar()
        )
        target_marginals = marginals.select(
            dimension, target_tokens.alias(f"{dimension}_goal")
        )
        return lookup_join(df, target_marginals, dimension, nulls_match=True)

    return reduce(add_token_target, targets, strata)


def fit_sampling_rates(
    metadata: DataFrame,
    targets: Targets,
    share: float,
    tolerance: float,
    max_sweeps: int,
) -> DataFrame:
    """Fit a sampling ``rate`` for each stratum that has tokens and positive target weights."""
    strata = (
        metadata.groupBy(*targets)
        .agg(F.sum("n_tokens").alias("tokens"))
        .filter("tokens > 0")
    )
    strata = checkpoint(
        _with_token_targets(checkpoint(strata), targets, share).withColumn(
            "rate", F.lit(float(share))
        )
    )
    for _ in range(max_sweeps):
        strata = strata.withColumns({"rate_before": F.col("rate"), "miss": F.lit(0.0)})
        for dimension in targets:
            marginals = strata.groupBy(dimension).agg(
                F.expr("sum(tokens * rate) AS reached")
            )
            factor = F.col(f"{dimension}_goal") / F.col("reached")
            updates = {
                "rate": F.col("rate") * factor,
                "miss": F.greatest("miss", F.abs(factor - 1)),
            }
            strata = lookup_join(
                strata, marginals, dimension, nulls_match=True
            ).withColumns(updates)
            strata = strata.drop("reached")
        strata = checkpoint(strata)
        relative_change = F.expr(
            "try_divide(sum(tokens * abs(rate - rate_before)), sum(tokens * rate))"
        )
        max_error, relative_change = strata.agg(F.max("miss"), relative_change).first()
        if not max_error or max_error <= tolerance:
            return strata.select(*targets, "rate")
        if relative_change <= tolerance**2:
            break
    log.warning(
        "not all target shares were met: one is off by up to %.1f%%", 100 * max_error
    )
    return strata.select(*targets, "rate")


def plan_mixture(
    metadata: DataFrame,
    targets: Targets = BALANCED_TARGETS,
    share: float = 0.5,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_sweeps: int = 100,
) -> DataFrame:
    """Add a sampling ``rate`` and number of ``copies`` to each ``extract_document_metadata`` row.

    In expectation, the sample has ``share`` of all tokens, distributed according to ``targets``. A
    rate is a sampling probability; above 1 it upsamples, and its integer part is the guaranteed
    copy count. Draws depend only on the document and ``seed``, so duplicates get the same result.

    Null is treated as a regular value. Documents without tokens and values missing from explicit
    weights get rate 0; weights are renormalized over the values that occur. If targets conflict,
    the last dimension is satisfied and a warning reports the largest error in the others.
    """
    if share <= 0 or not targets or max_sweeps < 1:
        raise ValueError(
            "a mixture needs targets, a positive share and at least one sweep"
        )
    metadata = checkpoint(metadata.select(*DOCUMENT_KEYS, *targets, "n_tokens"))
    rates = fit_sampling_rates(metadata, targets, share, tolerance, max_sweeps)
    # Round to remove floating-point noise caused by summation order.
    rate = F.coalesce(F.when(F.col("n_tokens") > 0, F.round("rate", 9)), F.lit(0.0))
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *DOCUMENT_KEYS), 16) / 2.0**48
    )
    metadata_with_rates = lookup_join(
        metadata, rates, list(targets), "left", nulls_match=True
    ).withColumn("rate", rate)
    return metadata_with_rates.withColumn(
        "copies", F.floor(F.col("rate") + uniform_draw)
    )


def sample_mixture(
    documents: DataFrame, topic: Column | None = None, **settings
) -> DataFrame:
    """Sample documents using ``plan_mixture``, with one row per copy and the original columns."""
    plan = plan_mixture(extract_document_metadata(documents, topic), **settings)
    copy_counts = checkpoint_lookup_table(
        plan.filter("copies > 0").select(*DOCUMENT_KEYS, "copies").distinct()
    )
    copy_index = F.explode(F.sequence(F.lit(1), "copies"))
    return (
        join_on_document_keys(documents, copy_counts, "inner")
        .select("document", copy_index)
        .select("document.*")
    )


def balanced_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's sampling rate and copy count, balancing source, language and topic."""
    return plan_mixture(
        extract_document_metadata(read_table(spark, source_dir, "documents"))
    ).drop("text_hash")
