"""Test quality signals against a Python reference, and filter decisions against held-out labels."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from floorcost.llm.corpus import read_table
from floorcost.llm.quality import (
    PRIOR_NGRAMS,
    fit_log_ratios,
    evaluate_quality,
    filter_trusted_labels,
)
from tests.llm.made_up import (
    collect_by_id,
    make_document_rows,
    get_executed_plan,
    random_words,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_signals(text: str) -> dict:
    words = WORD.findall(text)
    lines = list(filter(WORD.search, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_signals_match_reference_implementation(table, built_in_only):
    rng, fragments = random.Random(1), [
        "a ",
        "a ",
        "A ",
        "b\n",
        "\n",
        "\x0b",
        "\xa0",
        "𝄞#",
        "|\r",
    ]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(0, 200, 2)]
    texts += [
        None,
        random_words(1, 49),
        random_words(1, 50),
        random_words(2, 15) * 2 + random_words(3, 30),
        "x x x x",
    ]
    quality_df = built_in_only(evaluate_quality(table(make_document_rows(texts)), [0]))
    assert "Exchange" not in get_executed_plan(quality_df)
    actual = collect_by_id(quality_df)
    for doc_id, text in make_document_rows(texts):
        expected = reference_signals(text or "")
        assert {name: actual[doc_id][name] for name in expected} == expected
        assert actual[doc_id].kept != expected["base_failed"]


def test_score_is_mean_log_ratio(table):
    trusted_words = random_words(1, 50)
    untrusted_words = random_words(2, 50)
    docs_df = table(make_document_rows([trusted_words, untrusted_words] * 100))
    log_ratios = fit_log_ratios(docs_df, docs_df.filter("doc_id % 2 = 0"))
    actual = collect_by_id(evaluate_quality(docs_df, log_ratios))
    for doc_id, trusted_count in ((0, 100), (1, 0)):
        expected = math.log((trusted_count + PRIOR_NGRAMS) / (50 + PRIOR_NGRAMS))
        assert actual[doc_id].log_ratio == pytest.approx(expected, abs=0.02)
        assert actual[doc_id].kept == (doc_id == 0)
    assert set(fit_log_ratios(docs_df, docs_df.filter(F.lit(False)), buckets=64)) == {0}


def test_filter_accuracy_on_held_out_labels(spark, large_dir):
    docs_df, labels_df = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    log_ratios = fit_log_ratios(
        docs_df, filter_trusted_labels(labels_df.filter(~is_held_out))
    )
    quality_df = evaluate_quality(docs_df.filter(is_held_out), log_ratios).filter(
        "NOT base_failed"
    )
    retention_rates = (
        quality_df.join(labels_df, "doc_id")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    retention_rates = dict(retention_rates.collect())
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.1
