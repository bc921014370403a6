"""Tests for decontamination and license scans against a brute-force sliding-window search."""

from __future__ import annotations

import math
import random

import pytest

from floorcost.llm import containment
from floorcost.llm.decontamination import benchmark_overlap, find_contamination
from floorcost.llm.license_texts import PHRASES, TEMPLATES
from floorcost.llm.licenses import license_labels, scan_licenses
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    collect_by_id,
    mutate_words,
    make_document_rows,
    split_alphanumeric,
    random_words,
    make_ngrams,
)

ITEM_SCHEMA = "item_id long, text string"


def max_containment(
    words: list[str], pattern: list[str], ngram_size: int, window_size: int
) -> float:
    ngram_size = min(ngram_size, len(pattern))
    pattern_ngrams = set(make_ngrams(pattern, ngram_size))
    text_ngrams = make_ngrams(words, ngram_size)
    windows = (
        text_ngrams[i : i + window_size - ngram_size + 1]
        for i in range(len(text_ngrams))
    )
    return max(
        (len(pattern_ngrams.intersection(window)) for window in windows), default=0
    ) / len(pattern_ngrams)


@pytest.mark.parametrize(
    "width, threshold, filter_cells", [(5, 0.8, 1 << 20), (2, 0.6, 2)]
)
def test_contamination_matches_brute_force(
    table, monkeypatch, width, threshold, filter_cells
):
    monkeypatch.setattr(containment, "MAX_FILTER_CELLS", filter_cells)
    rng = random.Random(width)
    items = [
        random_words(seed, size)
        for seed, size in enumerate([1, 3, 9, 10, 11, 25, 40, 60])
    ]
    items += [["a", "b"] * 6, ["la"] * 12, items[5][:15] + random_words(50, 9)]
    items.append(rng.choices("abc", k=14))
    texts = [None, "", "?!", ["b", "a"] * 5, ["la"] * 30, "-".join(items[3]).upper()]
    for seed in range(100, 160):
        item = rng.choice(items)
        rotated = item[7:] + item[:7]
        fragment = rng.choice(
            [item, item[1:], item[:12], mutate_words(item, seed, 1), rotated]
        )
        texts.append(
            random_words(seed, seed % 4)
            + fragment
            + rng.choices("abc", k=30)
            + fragment[:10]
        )
    benchmark = make_document_rows([*items, None, "..."])
    documents = make_document_rows(texts)

    tables = table(documents, files=2), table(benchmark * 2, ITEM_SCHEMA)
    actual = collect_by_id(
        find_contamination(*tables, shingle_words=width, threshold=threshold)
    )
    assert len(actual) == len(documents)
    for doc_id, text in documents:
        words, matched_positions, matched_ids = split_alphanumeric(text), set(), set()
        for item_id, item in enumerate(items):
            for start, ngram in enumerate(make_ngrams(words, min(len(item), 10))):
                if ngram in make_ngrams(item, 10):
                    matched_positions.update(range(start, start + len(ngram)))
                    matched_ids.add(str(item_id))
        scores = {
            str(i): max_containment(words, item, width, len(item))
            for i, item in enumerate(items)
        }
        scores = {item: score for item, score in scores.items() if score >= threshold}
        expected = (
            sorted(matched_positions),
            sorted(matched_ids),
            sorted(scores),
            max(scores.values(), default=0),
        )
        assert actual[doc_id][2:] == (len(words), *expected)


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir, by_sql):
    assert_same_rows(benchmark_overlap(spark, sample_dir), by_sql("benchmark_overlap"))


def test_detects_all_license_notices(table):
    rng, texts = random.Random(3), []
    for seed, (_, _, license_text) in enumerate(TEMPLATES * 3):
        notice = split_alphanumeric(license_text)
        notice = mutate_words(notice, seed, rng.randint(0, len(notice) // 3))
        notice[2:2] = random_words(seed + 500, rng.choice([0, 1, 4]))
        texts.append(
            random_words(seed, 20)
            + notice
            + random_words(seed + 1_000, 90)
            + notice[::-1]
        )
    results = collect_by_id(scan_licenses(table(make_document_rows(texts))))
    for doc_id, words in enumerate(texts):
        expected, actual = {}, {}
        for _, label, license_text in TEMPLATES:
            template = split_alphanumeric(license_text)
            score = max_containment(words, template, 1, math.ceil(1.25 * len(template)))
            if score >= 0.8:
                expected[label] = max(score, expected.get(label, 0))
        for notice in results[doc_id].notices:
            actual[notice.label] = max(notice.containment, actual.get(notice.label, 0))
        assert actual == expected
        in_first_block = [notice.first_word < 110 for notice in results[doc_id].notices]
        assert in_first_block.count(True) == in_first_block.count(False)


def test_license_labels_match_known_examples(spark, table, tmp_path):
    mit_text = next(
        license_text
        for _, label, license_text in TEMPLATES
        if license_text.startswith("Permission is")
    )
    cases = {
        None: (0, 0, None, None, "", "", 0.0),
        "Er kam mit dem Zug, by cc": (7, 0, None, None, "", "", 0.0),
        "x MIT-License; apache\nlicense, mit license": (
            7,
            3,
            1,
            5,
            *["apache,mit"] * 2,
            0.5,
        ),
        "Licensed under CC BY-NC 4.0.": (7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc", 1.0),
        "Licensed under CC BY 4.0.": (6, 1, 2, 2, "cc-by", "cc-by", 1.0),
        "licensed under the GNU Lesser General Public License": (
            8,
            0,
            None,
            None,
            "",
            "lgpl",
            1.0,
        ),
        mit_text.replace(" ", "\n * "): (
            len(split_alphanumeric(mit_text)),
            0,
            None,
            None,
            "",
            "mit",
            1.0,
        ),
        PHRASES[0][1]: (4, 1, 0, 0, "gpl", "gpl", 0.5),
    }
    table(make_document_rows(cases)).write.parquet(f"{tmp_path}/documents.parquet")
    actual = license_labels(spark, str(tmp_path)).collect()
    assert [row[1:] for row in sorted(actual)] == list(cases.values())
