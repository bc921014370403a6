"""Synthetic documents and pure Python reference implementations for the text operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Mapping
from itertools import combinations

from pyspark.sql import DataFrame

DOCUMENT_SCHEMA = "doc_id long, text string"

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_words(seed: int, count: int) -> list[str]:
    """Generate ``count`` random words, with little overlap between different seeds."""
    rng = random.Random(seed)
    letters = string.ascii_lowercase + "éß"
    return ["".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(count)]


def mutate_words(words: list[str], seed: int, num_edits: int) -> list[str]:
    mutated = list(words)
    for i, word in zip(
        random.Random(seed).sample(range(len(words)), num_edits),
        random_words(~seed, 99),
    ):
        mutated[i] = word
    return mutated


def make_document_rows(
    texts: Iterable[str | list[str] | None],
) -> list[tuple[int, str | None]]:
    return list(
        enumerate(" ".join(text) if isinstance(text, list) else text for text in texts)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def split_alphanumeric(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def make_ngrams(tokens: list[str] | str, n: int) -> list[tuple[str, ...]]:
    count = max(len(tokens) - n + 1, 1) if tokens else 0
    return [tuple(tokens[i : i + n]) for i in range(count)]


def cluster_by_brute_force(sets: Mapping[object, set]) -> dict:
    """Map each key to the smallest key in its connected component at Jaccard similarity >= 0.8."""
    roots = {key: key for key in sets}
    for (a, set_a), (b, set_b) in combinations(sets.items(), 2):
        overlap = len(set_a & set_b)
        if (
            overlap
            and 5 * overlap >= 4 * (len(set_a) + len(set_b) - overlap)
            and roots[a] != roots[b]
        ):
            min_root, max_root = sorted([roots[a], roots[b]])
            roots = {
                key: min_root if root == max_root else root
                for key, root in roots.items()
            }
    return roots


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
