"""Tests for the GRU's forward pass and gradients, and for model scores on held-out text."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from floorcost.llm import gru
from floorcost.llm.language_model import (
    fit_language_model,
    language_model_scores,
    score_documents,
)
from tests.llm.made_up import (
    collect_by_id,
    make_document_rows,
    random_words,
    split_on_whitespace,
)

WEIGHTS = np.random.default_rng(1).normal(0, 0.3, sum(gru.PARAM_SIZES))


def reference_log_probs(weights: np.ndarray, stream: np.ndarray) -> list[float]:
    w = gru.unpack_weights(weights)
    prev_symbol = gru.EOS_SYMBOL
    log_probs = []
    for symbol in stream:
        if prev_symbol == gru.EOS_SYMBOL:
            state = np.zeros(gru.HIDDEN_DIM)
        input_proj = w.embedding[prev_symbol] @ w.input + w.bias[:, 0]
        hidden_proj = state @ w.recurrent
        reset, update = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_scores = np.exp(w.to_class @ state + w.class_bias[:, 0])
        member_scores = np.exp(w.to_member @ state + w.member_bias[..., 0])
        joint_probs = (class_scores / class_scores.sum() / member_scores.sum(axis=1))[
            :, None
        ] * member_scores
        assert joint_probs.sum() == pytest.approx(1)
        log_probs.append(math.log(joint_probs.flat[symbol]))
        prev_symbol = symbol
    return log_probs


def test_hidden_state_persists_across_windows_and_resets_between_documents(monkeypatch):
    monkeypatch.setattr(gru, "MAX_LANES", 4)
    rng = np.random.default_rng(2)
    texts = [
        rng.integers(1, gru.NUM_SYMBOLS, size) for size in (0, 5, 400, 0, 1, 37, 90, 3)
    ]
    stream = np.concatenate([np.append(text, gru.EOS_SYMBOL) for text in texts])
    assert gru.compute_log_probabilities(WEIGHTS, stream) == pytest.approx(
        reference_log_probs(WEIGHTS, stream)
    )


@pytest.mark.parametrize("part", gru.PARAM_SHAPES)
def test_gradient_matches_finite_differences(part):
    batch = np.array([[5, 700, 0, 5, 33, 0], [9, 9, 1000, 64, 2, 0]])
    state = np.zeros((2, gru.HIDDEN_DIM))
    gradient, _ = gru.compute_gradient(
        WEIGHTS, np.roll(batch, 1, axis=1).T, batch.T, state
    )
    perturbation = np.zeros_like(WEIGHTS)
    getattr(gru.unpack_weights(perturbation), part)[:] = np.random.default_rng(
        3
    ).normal(0, 1e-6, gru.PARAM_SHAPES[part])
    loss_plus, loss_minus = (
        -np.mean([reference_log_probs(WEIGHTS + delta, x) for x in batch])
        for delta in (perturbation, -perturbation)
    )
    assert gradient @ perturbation == pytest.approx(
        (loss_plus - loss_minus) / 2, rel=1e-5
    )


def test_model_learns_word_order_and_joins_rare_word_counts(table):
    rng = random.Random(4)
    cycle = random_words(4, 12) * 30
    rare_words = random_words(5, 1_500)
    train_texts = [
        cycle[seed % 12 :][:300] + rng.choices(rare_words, k=9) for seed in range(400)
    ]
    model = fit_language_model(
        table(make_document_rows(train_texts), files=2), broadcast_words=100
    )
    assert model.vocabulary.min_frequent > 2

    texts = [
        cycle[:100],
        rng.sample(cycle[:100], 100),
        rare_words[:200] + ["unseen"],
        None,
    ]
    actual = collect_by_id(score_documents(table(make_document_rows(texts)), model))
    assert actual[0].unigram_score == pytest.approx(actual[1].unigram_score)
    assert (
        actual[0].score > actual[0].unigram_score / 3
        and actual[1].score < actual[1].unigram_score
    )
    counts = Counter(token for words in train_texts for token in [*words, None])
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, words in enumerate(texts):
        token_counts = [counts[token] for token in [*(words or []), None]]
        unigram_score = sum(
            math.log10((count + 0.5) / denominator) for count in token_counts
        )
        assert actual[doc_id][2:5] == (
            len(token_counts),
            len(token_counts) - token_counts.count(0),
            pytest.approx(unigram_score),
        )


def test_model_trained_on_empty_corpus_scores_documents(table):
    (row,) = score_documents(
        table([(1, "a b")]), fit_language_model(table([]), phases=1)
    ).collect()
    assert (row.n_tokens, row.n_known, row.unigram_score) == (3, 0, pytest.approx(0))
    assert row.score == pytest.approx(-3 * math.log10(gru.NUM_SYMBOLS))


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    held_out_ids = {
        row.doc_id for row in documents if zlib.crc32(b"%d" % row.doc_id) % 5 == 1
    }
    train_tokens = sum(
        len(split_on_whitespace(r.text)) + 1
        for r in documents
        if r.doc_id not in held_out_ids
    )
    rows = language_model_scores(spark, sample_dir).filter("held_out").collect()
    assert {(row.doc_id, row.train_tokens) for row in rows} == {
        (doc_id, train_tokens) for doc_id in held_out_ids
    }
    gain_per_token = sum(row.score - row.base_score for row in rows) / sum(
        row.n_tokens for row in rows
    )
    assert gain_per_token > 0.1
