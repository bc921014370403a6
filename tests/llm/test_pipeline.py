"""Test each stage's filtering, and how stages and operators handle edge-case and empty input."""

from __future__ import annotations

import os
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from floorcost.llm.corpus import checkpoint
from floorcost.llm.language_model import fit_language_model, score_documents
from floorcost.llm.licenses import scan_licenses
from floorcost.llm.personal_data import find_pii
from floorcost.llm.token_counts import TOKENIZER_FILE, count_tokens
from tests.llm.made_up import random_words

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM, LONG, TEXT, OTHER = (
    " ".join(random_words(n, size)) for n, size in enumerate([30, 60_000, 60, 60])
)
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "web", 0),
    (3, LONG, "en", None, len(LONG)),
    *[(4, TEXT, None, "web", len(TEXT))] * 2,
    (4, OTHER, "en", "web", len(OTHER)),
    (None, TEXT, "en", "web", len(TEXT)),
    (None, ITEM, None, None, len(ITEM)),
]
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = [
    *"document text_hash row node root bucket kept words line removed rest count topic".split(),
    *"n_tokens n_words copies rate score spans signature position _table_doc_id a.b".split(),
]

OPERATORS = {
    "licenses": lambda docs_df: scan_licenses(docs_df).select("doc_id", "n_words"),
    "personal_data": lambda docs_df: find_pii(docs_df).select("doc_id", "redacted"),
    "scores": lambda docs_df: score_documents(
        docs_df, fit_language_model(docs_df, phases=1)
    ).select("doc_id", "n_known"),
    "tokens": lambda docs_df: count_tokens(
        docs_df, f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    ).select("doc_id", "n_bytes"),
}
PER_TEXT = {
    "licenses": lambda text: len(text.split()),
    "personal_data": lambda text: text,
    "scores": lambda text: len(text.split()) + 1,
    "tokens": lambda text: len(text.encode()),
}
# Indices into EDGE_CASE_ROWS of the rows that each filter retains.
EXPECTED_RETAINED_IDS = {
    "quality_rules": [2, 3, 4, 5, 6],
    "line_dedup": [0, 1, 2, 3, 4, 5, 7],
    "near_dedup": [0, 1, 2, 3, 5, 7],
    "decontamination": [0, 1, 2, 3, 4, 5, 6],
}


@pytest.fixture(scope="module")
def source_dir(table, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(None, 1, 0), (1, None, None), *((n, 1, None) for n in range(100, 160))]
    tables = {
        "benchmark": table(
            [(1, ITEM), (None, ITEM), (2, None)], "item_id long, text string"
        ),
        "labels": table(labels * 2, "doc_id long, quality int, toxic int"),
        "documents": table([], DOCUMENT_SCHEMA),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outcomes(spark, table, source_dir):
    """Run all cases concurrently, since each leaves most cores idle on such small tables."""
    edge_case_df = table(EDGE_CASE_ROWS, DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    )
    cases = {("pipeline", "empty"): (run, spark, source_dir)}
    cases |= {
        (name, "odd"): (stage, spark, edge_case_df, source_dir)
        for name, stage in STAGES
    }
    for name, operator in OPERATORS.items():
        cases |= {
            (name, "odd"): (operator, edge_case_df),
            (name, "empty"): (operator, table([], DOCUMENT_SCHEMA)),
        }
    with ThreadPoolExecutor(6) as pool:
        yield {
            key: pool.submit(lambda func, *args: func(*args).collect(), *call)
            for key, call in cases.items()
        }


def test_each_stage_removes_its_target_documents(spark, table, source_dir, outcomes):
    rng = random.Random(1)
    vocabulary = random_words(9, 300)
    texts = {n: " ".join(rng.choices(vocabulary, k=200)) for n in range(100, 220)}
    footer = " ".join(vocabulary[:12])
    texts[101], texts[102] = f"{texts[101]}\n{footer}", f"{texts[102]}\n{footer}."
    # Inject corrupted text, a too-short document, an exact duplicate, a near-duplicate with
    # different line breaks, and benchmark contamination.
    corrupted = {
        n: "### ".join(rng.choices(vocabulary[:30], k=200)) for n in range(300, 320)
    }
    texts |= corrupted | {320: "too short", 330: texts[103]}
    texts[340] = "\n".join(
        " ".join(texts[104].split()[i : i + 20]) for i in range(0, 200, 20)
    )
    texts[105] += f" {ITEM}"
    rows = [
        (n, text, "en", f"site{n % 5 // 4}", len(text)) for n, text in texts.items()
    ]

    docs_df, removed_ids = table(rows, DOCUMENT_SCHEMA), {}
    for name, stage in STAGES:
        input_rows, docs_df = docs_df.collect(), checkpoint(
            stage(spark, docs_df, source_dir)
        )
        assert (
            docs_df.schema.simpleString()
            == table([], DOCUMENT_SCHEMA).schema.simpleString()
        )
        removed_ids[name] = {row.doc_id for row in input_rows} - {
            row.doc_id for row in docs_df.collect()
        }
    assert list(removed_ids.values())[:4] == [{*corrupted, 320}, {330}, {340}, {105}]
    assert 40 < len(removed_ids["source_mixing"]) < 80
    changed = [row[:2] for row in input_rows if row.text != texts[row.doc_id]]
    assert changed == [(102, texts[102].split("\n")[0])]
    assert all(row.n_chars == len(row.text) for row in input_rows)


@pytest.mark.parametrize("name", EXPECTED_RETAINED_IDS)
def test_filters_handle_edge_case_rows(outcomes, name):
    expected = [
        (*EDGE_CASE_ROWS[i], *["mine"] * len(CONFLICTING_COLUMNS))
        for i in EXPECTED_RETAINED_IDS[name]
    ]
    assert Counter(map(tuple, outcomes[name, "odd"].result())) == Counter(expected)


def test_source_mixing_samples_only_unmodified_rows_with_text(outcomes):
    allowed = {
        (*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in EDGE_CASE_ROWS if row[1]
    }
    assert set() < set(map(tuple, outcomes["source_mixing", "odd"].result())) <= allowed


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_return_one_result_per_edge_case_row(outcomes, name):
    expected = [
        (doc_id, PER_TEXT[name](text or "")) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert Counter(map(tuple, outcomes[name, "odd"].result())) == Counter(expected)


@pytest.mark.parametrize("name", ["pipeline", *OPERATORS])
def test_empty_input_returns_no_rows(outcomes, name):
    assert outcomes[name, "empty"].result() == []
