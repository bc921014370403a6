"""Tests that mixtures match target marginals in expectation and approximately when sampled."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from floorcost.llm.mixing import extract_document_metadata, sample_mixture, plan_mixture

UNIT_SCHEMA = "doc_id long, text_hash long, source string, lang string, topic string, n_tokens long"
DOCUMENT_SCHEMA = "doc_id long, text string, source string, lang string"


def test_matches_all_target_marginals_with_skewed_sources(table):
    rng, rows = random.Random(1), []
    for doc_id in range(30_000):
        source = "hot" if doc_id % 3 == 0 else f"site{rng.randrange(1_200)}"
        lang = rng.choices(
            ["en", "de", None, "xx"], [9 if source == "hot" else 2, 2, 1, 1]
        )[0]
        topic = rng.choice("aab" if lang == "en" else "abc")
        rows.append((doc_id, 0, source, lang, topic, rng.randint(0, 99)))
    targets = {
        "source": 0.5,
        "lang": {"en": 2, "de": 1, None: 1, "absent": 5},
        "topic": 0.0,
    }
    plan = (
        plan_mixture(table(rows, UNIT_SCHEMA), targets, share=0.3).toArrow().to_pandas()
    )

    plan = (
        plan.fillna("null")
        .eval("due = rate * n_tokens")
        .eval("got = copies * n_tokens")
    )
    assert not plan.query("lang == 'xx' or n_tokens == 0").rate.any()
    assert (plan.copies - plan.rate).abs().max() < 1
    token_budget = 0.3 * plan.n_tokens.sum()
    source_weights = plan.query("lang != 'xx'").groupby("source").n_tokens.sum() ** 0.5
    marginals = {
        "source": source_weights / source_weights.sum(),
        "lang": [0.25, 0.5, 0.25, 0],
        "topic": [1 / 3] * 3,
    }
    for dimension, expected in marginals.items():
        actual = plan.groupby(dimension)[["due", "got"]].sum() / token_budget
        assert actual.due.to_numpy() == pytest.approx(np.array(expected), rel=3e-3)
        assert actual.got.to_numpy() == pytest.approx(np.array(expected), abs=0.02)


def test_upsamples_to_meet_last_target_when_targets_conflict(
    table, caplog, built_in_only
):
    rows = [(i, "one two", "web", "en") for i in range(6)] + [
        (6, "eins zwei", "wiki", "de")
    ] * 2
    targets = {"source": {"web": 1, "wiki": 9}, "lang": {"en": 1, "de": 1}}
    sampled = built_in_only(
        sample_mixture(table(rows, DOCUMENT_SCHEMA), targets=targets, share=1.5)
    ).collect()
    assert sorted(sampled) == sorted(rows[:6] + rows[6:] * 3)
    assert "not all target shares were met" in caplog.text


def test_documents_with_same_keyword_share_a_topic(table):
    texts = [
        "harvest apples harvest",
        "a a a a orchard harvest zebras harvest",
        "so short",
        None,
    ]
    documents = table(
        [(i, text, "s", "en") for i, text in enumerate(texts)], DOCUMENT_SCHEMA
    )
    actual = sorted(extract_document_metadata(documents).collect())
    assert actual[0].topic == actual[1].topic is not None
    assert [(row.topic, row.n_tokens) for row in actual[2:]] == [(None, 2), (None, 0)]
    assert {
        row.topic
        for row in extract_document_metadata(documents, F.upper("lang")).collect()
    } == {"EN"}
