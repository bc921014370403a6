"""Test PII detection against reference regexes. All addresses, numbers and keys are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

from floorcost.llm.personal_data import find_pii, personal_data_spans
from tests.llm.made_up import collect_by_id, make_document_rows, get_executed_plan


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_card(match: str) -> bool:
    reversed_digits = extract_digits(match)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 12 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"a@b.c _x@y.z @ . . - + ( ) 0 7 12 255 256 000000000001 1.2.3.4 +44 𝄞 é version".split(),
    *[
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
        " ",
        " ",
        "\n",
        "99999999999999999999",
    ],
]


def test_base_spans_match_reference_regexes(spark, table, tmp_path, built_in_only):
    rng = random.Random(1)
    texts = [
        None,
        *("".join(rng.choices(TEXT_FRAGMENTS, k=size % 40)) for size in range(1_500)),
    ]
    table(make_document_rows(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = built_in_only(personal_data_spans(spark, str(tmp_path)))
    assert "Exchange" not in get_executed_plan(result_df)
    for text, row in zip(texts, sorted(result_df.collect()), strict=True):
        expected_spans = sorted(
            (match.start(), rank, f"{pii_type}:{match.start()}:{match.end()}")
            for rank, (pii_type, (pattern, is_valid)) in enumerate(
                BASE_DETECTORS.items()
            )
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        )
        span_labels = [label for *_, label in expected_spans]
        assert row[1:5] == tuple(
            sum(span[1] == rank for span in expected_spans) for rank in range(4)
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_labels).encode()).hexdigest()
        )
        assert set(span_labels) <= set(row.spans.split(","))


def test_validators_context_and_redaction(table):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 BIC X": ("pay [IBAN] BIC X", [0.9]),
        "IBAN DE89370400440532013000.": ("IBAN [IBAN].", [1.0]),
        "IBAN DE89370400440532013001.": (None, []),
        "\ufeff𝄞 4111-1111-1111-1111\ufeff": ("\ufeff𝄞 [CARD]\ufeff", [0.7]),
        "Visa 4111111111111111": ("Visa [CARD]", [1.0]),
        "Visa 4111111111111112": (None, []),
        "version 10.2.0.1": ("version [IP]", [0.5]),
        "to root@192.0.2.1 now": ("to [EMAIL] now", [0.9, 0.7]),
        "at 2001:db8::8a2e:370 by 12:30:45": ("at [IPV6] by 12:30:45", [0.7]),
        "SSN: 123-45-6789": ("SSN: [SSN]", [0.6]),
        "part 123-45-6789": (None, []),
        "SSN: 666-45-6789": (None, []),
        "call (555) 010-0199": ("call [LOCAL_PHONE]", [0.6]),
        "call +1 (555) 010-0199": ("call [PHONE]", [1.0]),
        'api_key = "madeup0123456789abcdefXYZ"': ('api_key = "[SECRET]"', [0.6]),
        "commit madeup0123456789abcdefXYZ": (None, []),
    }
    actual = sorted(find_pii(table(make_document_rows(cases))).collect())
    expected = [
        (redacted or text, scores) for text, (redacted, scores) in cases.items()
    ]
    assert [
        (row.redacted, [span.score for span in row.spans]) for row in actual
    ] == expected


def test_handles_long_inputs_and_many_matches(table):
    texts = [
        "1 " * 100_000,
        "a" * 300_000,
        "x@" + "y." * 100_000 + "z",
        "é a@b.cc " * 10_000,
    ]
    actual = collect_by_id(find_pii(table(make_document_rows(texts))))
    assert [len(actual[doc_id].spans) for doc_id in range(4)] == [0, 0, 1, 10_000]
    assert actual[3].redacted == "é [EMAIL] " * 10_000
