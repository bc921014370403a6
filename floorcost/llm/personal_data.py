"""PII detection and redaction using built-in functions, in one pass and without a shuffle.

A regex finds candidate spans, a validator checks them, and nearby context keywords raise or lower
their scores. The patterns use limited backtracking and no recursion, so runtime is linear in the
text length for any input.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcost.llm.columns import bind_once, index_range, running, with_column_no_inline
from floorcost.llm.corpus import with_document_keys, read_table

CONTEXT_CHARS_BEFORE = 40
CONTEXT_CHARS_AFTER = 20
CONTEXT_BOOST = 0.3
CONTEXT_PENALTY = 0.2
# Context keywords suggesting that a number is not PII.
NON_PII_CUES = (
    "version|release|build|isbn|sku|order|invoice|serial|tracking|commit|checksum"
)

# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC|SM",
    28: "AL|AZ|BY|CY|HU|LB|PL",
    29: "BR|EG|QA|UA",
    30: "JO|KW|MU",
    31: "MT",
}


@dataclass(frozen=True)
class Detector:
    """A PII rule: ``pattern`` matches passing ``valid`` get ``score``, boosted by nearby ``cues``."""

    kind: str
    pattern: str
    score: float
    cues: str
    valid: Callable[[Column], Column] = F.isnotnull


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    def add_digit(total: Column, index_from_right: Column) -> Column:
        digit = F.substr(digits, -index_from_right - 1, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(index_from_right % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(index_range(F.length(digits)), F.lit(0), add_digit) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.replace(
        F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4))), F.lit(" ")
    )
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _is_card(match: Column) -> Column:
    return bind_once(
        _extract_digits(match),
        lambda d: F.when(F.length(d).between(12, 19), passes_luhn(d)),
    )


def _is_ipv4(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_ipv6(match: Column) -> Column:
    groups, gaps = (
        F.regexp_count(match, F.lit(pattern)) for pattern in ("[^:]+", "::")
    )
    return (((gaps == 0) & (groups == 8)) | ((gaps == 1) & (groups < 8))) & match.rlike(
        "[0-9]"
    )


_IBAN_PATTERN = "|".join(
    f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)
_HOST_CUES = "ip|address|host|login"
_PHONE_CUES = "phone|telephone|tel|mobile|cell|call|fax|telefon|téléphone|teléfono"

# These detectors score at least 0.5 in any context.
BASE_DETECTORS = (
    Detector(
        "email",
        # Match only at the start of a run of local-part characters or the end of the last match.
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "email|mail|contact|write|courriel|correo",
    ),
    Detector("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.7, _HOST_CUES, _is_ipv4),
    Detector(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.7,
        "card|credit|debit|visa|mastercard|amex|karte|carte|tarjeta",
        _is_card,
    ),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.7,
        _PHONE_CUES,
        lambda match: F.length(_extract_digits(match)).between(9, 15),
    ),
)

DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{_IBAN_PATTERN})(?![A-Za-z0-9])",
        0.9,
        "iban|account|bank|transfer|konto|compte|cuenta",
        passes_mod_97,
    ),
    Detector(
        "ipv6",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?!:?\w)",
        0.7,
        _HOST_CUES,
        _is_ipv6,
    ),
    # The patterns below are too generic to count as PII without a context keyword.
    Detector(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        0.3,
        "ssn|social security",
        lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000"),
    ),
    Detector(
        "local_phone",
        r"(?=[(0-9])(?<![\w+(])(?<![0-9)][ .-])(?:\([0-9]{2,5}\)|[0-9])(?:[ ./-]?[0-9])++(?!\w)",
        0.3,
        _PHONE_CUES,
        lambda match: F.length(_extract_digits(match)).between(9, 11),
    ),
    Detector(
        "secret",
        r"(?<![\w-])[\w-]{20,}+",
        0.3,
        "token|secret|key|apikey|password|passwd|bearer|credential",
        lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
    ),
)


def _score(detector: Detector, before: Column, after: Column) -> Column:
    context = F.concat_ws(
        " ",
        F.right(before, F.lit(CONTEXT_CHARS_BEFORE)),
        F.left(after, F.lit(CONTEXT_CHARS_AFTER)),
    )

    def has_cue(cues: str) -> Column:
        return F.lower(context).rlike(rf"(?<!\p{{L}})(?:{cues})(?!\p{{L}})").cast("int")

    score = (
        detector.score
        + CONTEXT_BOOST * has_cue(detector.cues)
        - CONTEXT_PENALTY * has_cue(NON_PII_CUES)
    )
    return F.round(F.least(score, F.lit(1.0)), 2)


def _detect(text: Column, detector: Detector, rank: int) -> Column:
    """Return spans for valid matches, deriving offsets from cumulative match and gap lengths."""

    def locate_spans(matches: Column, valid_indices: Column, gaps: Column) -> Column:
        def build_span(i: Column, ends: Column) -> Column:
            return F.struct(
                (ends[i] - F.length(matches[i])).alias("start"),
                F.lit(rank).alias("rank"),
                ends[i].alias("end"),
                F.lit(detector.kind).alias("kind"),
                _score(detector, gaps[i], gaps[i + 1]).alias("score"),
            )

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return bind_once(
            running(segment_lengths, lambda a, b: a + b),
            lambda ends: F.transform(valid_indices, lambda i: build_span(i, ends)),
        )

    def extract_valid_spans(matches: Column) -> Column:
        def locate_if_nonempty(indices: Column) -> Column:
            spans = bind_once(
                F.split(text, detector.pattern),
                lambda gaps: locate_spans(matches, indices, gaps),
            )
            return F.when(F.size(indices) > 0, spans).otherwise(F.array())

        valid_indices = F.filter(
            index_range(F.size(matches)), lambda i: detector.valid(matches[i])
        )
        return bind_once(valid_indices, locate_if_nonempty)

    return bind_once(
        F.regexp_extract_all(text, F.lit(detector.pattern), 0), extract_valid_spans
    )


def detect_pii_spans(
    text: Column, detectors: Sequence[Detector] = DETECTORS, min_score: float = 0.5
) -> Column:
    """Return PII spans with ``start``, exclusive ``end`` (in code points), ``kind`` and ``score``.

    Spans are sorted by start, then by the order of ``detectors``; different kinds may overlap.
    Substrings of a match that fails validation are not retried. Null text yields no spans.
    """
    text = F.coalesce(text, F.lit(""))
    candidates = F.concat(
        *(_detect(text, detector, rank) for rank, detector in enumerate(detectors))
    )
    accepted = F.sort_array(F.filter(candidates, lambda span: span.score >= min_score))
    fields = ("start", "end", "kind", "score")
    return F.transform(
        accepted, lambda span: F.struct(*(span[name].alias(name) for name in fields))
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``. Overlapping spans are merged and use the first's kind."""

    def replace_spans(utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Decoding strips one byte order mark, so prepend one to preserve any in the text.
            segment = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

        def redact_segment(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            segment = F.concat(slice_text(max_ends[i], span.start), placeholder)
            return F.when(span.start >= max_ends[i], segment)

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, redact_segment), ""), suffix)

    ends = running(F.array_prepend(spans["end"], 0), lambda a, b: F.greatest(a, b))
    # UTF-32 uses four bytes per character, so slicing does not need to scan from the start.
    redacted = bind_once(
        F.encode(text, "UTF-32"),
        lambda utf32_bytes: bind_once(ends, lambda e: replace_spans(utf32_bytes, e)),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def find_pii(documents: DataFrame, **options) -> DataFrame:
    """Return each row's document keys, ``spans`` from ``detect_pii_spans`` and ``redacted`` text.

    Null text is treated as empty, and long texts are not truncated. Duplicate rows and rows with
    null ids are preserved. Other columns are ignored.
    """
    with_spans = with_column_no_inline(
        with_document_keys(documents),
        "spans",
        detect_pii_spans(F.col("text"), **options),
    )
    return with_spans.withColumn(
        "redacted", redact(F.col("text"), F.col("spans"))
    ).drop("text")


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the spans of email addresses, card numbers and other PII in each document."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    base_kinds = [detector.kind for detector in BASE_DETECTORS]
    return find_pii(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
