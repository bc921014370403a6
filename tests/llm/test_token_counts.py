"""Test that token counts match the tokenizer libraries' counts for the full text."""

from __future__ import annotations

import os
import random
import sys

import numpy as np
import pytest
import sentencepiece
import tokenizers

from floorcost.llm.corpus import read_table
from floorcost.llm.token_counts import (
    TokenCountCache,
    count_tokens,
    document_token_counts,
)
from tests.llm.made_up import make_document_rows, get_executed_plan

WHITE_SPACE = [
    chr(code_point) for code_point in range(sys.maxunicode) if chr(code_point).isspace()
]
TEXT_FRAGMENTS = [
    *"the The don 's 'll ' 12 3 . , !! <|endoftext|> <| |> <s> é ñ 漢字 😀 ▁ « ’ a".split(),
    *[
        "\x00",
        "\u180e",
        "\u200b",
        "\ufeff",
        "e\u0301",
        *[" "] * 12,
        *["\n"] * 3,
        *WHITE_SPACE,
    ],
]


def reference_token_counts(tokenizer_path: str, texts: list[str]) -> list[int]:
    if tokenizer_path.endswith(".model"):
        return list(
            map(
                len,
                sentencepiece.SentencePieceProcessor(model_file=tokenizer_path).encode(
                    texts
                ),
            )
        )
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path)
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize(
    "file, slots",
    [
        ("byte_bpe_50k.json", 1 << 16),
        ("byte_bpe_50k.json", 7),
        ("word_bpe_49k.json", 64),
        ("piece_bpe_32k.model", 1 << 10),
    ],
)
def test_counts_match_reference_tokenizer(table, file, slots):
    rng = random.Random(slots)
    tokenizer_path = f"{os.environ['TOKENIZER_DIR']}/{file}"
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 25))) for _ in range(3_000)
    ]
    texts += ["<|endof", "text|> x", "z" * 20_000, " " * 500]
    counts_df = count_tokens(
        table(make_document_rows(texts), files=2), tokenizer_path, slots, slots
    )
    assert "Exchange" not in get_executed_plan(counts_df)
    expected = zip(
        (len(text.encode()) for text in texts),
        reference_token_counts(tokenizer_path, texts),
    )
    assert [row[1:] for row in sorted(counts_df.collect())] == list(expected)


def test_cache_misses_on_slot_collision():
    cache = TokenCountCache.empty(4)
    cache.put(np.array([1, 5, -2]), np.array([10, 50, 20]))
    assert cache.get(np.array([0, 1, 5, -2, 2])).tolist() == [-1, -1, 50, 20, -1]


def test_sample_document_counts_match_reference(spark, sample_dir):
    texts = [
        row.text for row in sorted(read_table(spark, sample_dir, "documents").collect())
    ]
    expected = reference_token_counts(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", texts
    )
    actual = sorted(document_token_counts(spark, sample_dir).collect())
    assert [row[2:] for row in actual] == [(count, count > 512) for count in expected]
