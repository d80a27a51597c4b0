"""Detect and redact personally identifiable information (PII).

A regular expression finds candidate spans, a checksum or range check validates them, and context
words raise or lower their scores. Each text is processed within its partition, without a shuffle.
All patterns run in linear time, even on long sequences of letters or digits.
"""

import re
from bisect import bisect
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.llm import checksums
from postsift.llm.arrays import replace_ranges
from postsift.llm.columns import apply_per_slice, sanitize_text, with_struct_fields

MIN_SCORE = 0.5
CONTEXT_WEIGHT = 0.3
CONTEXT_BEFORE, CONTEXT_AFTER = 48, 24

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint, score: double>>"
)
_WORD = re.compile(r"[^\W\d_]+")

Span = tuple[str, int, int, float]


@dataclass(frozen=True)
class Recognizer:
    """Detects one kind of PII.

    ``hint`` is a cheap RE2 prefilter: only texts that match it are searched. The span is the
    ``value`` group of ``pattern`` if it has one, otherwise the full match, and must pass the
    ``confirms`` validator. Nearby words from ``cues`` raise ``score``, and words from ``doubts``
    lower it. If ``always`` is set, spans are reported regardless of score. ``backs_up`` makes this
    a fallback for an earlier kind, reporting only spans that no span of that kind covers.
    """

    kind: str
    hint: str
    pattern: str
    score: float
    confirms: Callable[[str], bool] = bool
    cues: str = ""
    doubts: str = "order invoice serial sku isbn tracking"
    always: bool = False
    backs_up: str | None = None

    def find(self, text: str) -> Iterator[Span]:
        """Yield a scored span for each leftmost non-overlapping match that passes validation."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(match.re.groupindex.get("value", 0))
            if self.confirms(text[start:end]):
                prefix = text[max(start - CONTEXT_BEFORE, 0) : start]
                context = {
                    *_WORD.findall(
                        f"{prefix} {text[end : end + CONTEXT_AFTER]}".lower()
                    )
                }
                polarity = bool(context & {*self.cues.split()}) - bool(
                    context & {*self.doubts.split()}
                )
                score = min(max(self.score + polarity * CONTEXT_WEIGHT, 0), 1)
                yield self.kind, start, end, round(score, 6)


# Country codes by IBAN length.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}
_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_LENGTHS.items()
)
_PHONE_CONTEXT_WORDS = (
    "phone telephone tel mobile cell call fax whatsapp telefon téléphone teléfono"
)
_CARD_CONTEXT_WORDS = (
    "card credit debit visa mastercard amex cvv expires kreditkarte carte tarjeta"
)
_IP_CONTEXT_WORDS = "ip address host client server login"

# Spans with the same start offset are reported in this order.
RECOGNIZERS = (
    Recognizer(
        "email",
        hint="@",
        # Tokens without a domain also match and then fail validation, so each is scanned only once.
        pattern=r"[\w.%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?",
        score=0.8,
        confirms=lambda value: "@" in value,
        cues="email mail contact write from courriel correo",
        doubts="git ssh npm",
        always=True,
    ),
    Recognizer(
        "ip",
        hint=r"\.\d+\.\d+\.\d",
        pattern=r"(?<!\d)\d++(?:\.\d++){3}",
        score=0.6,
        confirms=checksums.is_ipv4,
        cues=_IP_CONTEXT_WORDS,
        doubts="version release build section firmware",
        always=True,
    ),
    Recognizer(
        "card",
        hint=r"\d([ -]?\d){13}",
        pattern=r"\d(?:[ -]?\d)+",
        score=0.7,
        confirms=checksums.is_card,
        cues=_CARD_CONTEXT_WORDS,
        always=True,
    ),
    Recognizer(
        "phone",
        hint=r"\+\d",
        pattern=r"\+\d[ ().\d-]+\d",
        score=0.7,
        confirms=checksums.is_phone,
        cues=_PHONE_CONTEXT_WORDS,
        always=True,
    ),
    # The previous two patterns greedily consume adjacent digits, such as an expiry date, and then
    # fail validation. The next two are fallbacks that match these numbers by their common formats.
    Recognizer(
        "card_number",
        hint=r"\d([ -]?\d){13}",
        pattern=r"\b(?=(?P<value>(?:2[2-7]|[3-6]\d)\d\d(?P<gap>[ -]?)"
        r"(?:\d{4}(?P=gap)\d{4}(?P=gap)\d{4}|\d{6}(?P=gap)\d{4,5}))\b)",
        score=0.6,
        confirms=checksums.is_card,
        cues=_CARD_CONTEXT_WORDS,
        backs_up="card",
    ),
    Recognizer(
        "phone_number",
        hint=r"\+\d",
        pattern=r"(?<!\w)\+[1-9](?:[ ().-]{0,3}\d){9}\d{0,5}\b",
        score=0.6,
        cues=_PHONE_CONTEXT_WORDS,
        backs_up="phone",
    ),
    Recognizer(
        "iban",
        hint=r"[A-Z]{2}\d\d",
        pattern=rf"\b(?:{_IBAN})\b",
        score=0.9,
        confirms=checksums.passes_mod_97,
        cues="iban account bank transfer konto compte cuenta",
    ),
    Recognizer(
        "ipv6",
        hint=r":[0-9A-Fa-f]{0,4}:",
        pattern=r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        score=0.6,
        confirms=checksums.is_ipv6,
        cues=_IP_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        hint=r"\d{3}[ .-]\d{4}",
        pattern=r"(?<![\w+])(?<!\d[ .-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}\b",
        score=0.4,
        cues=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        hint=r"-\d\d-\d{4}",
        pattern=r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])",
        score=0.5,
        confirms=checksums.is_ssn,
        cues="ssn social security taxpayer",
    ),
    Recognizer(
        "sin",
        hint=r"\d{3}[ -]\d{3}[ -]\d{3}",
        pattern=r"(?<![\w-])\d{3}[ -]\d{3}[ -]\d{3}(?![\w-])",
        score=0.3,
        confirms=checksums.passes_luhn,
        cues="sin insurance assurance",
    ),
    Recognizer(
        "nhs_number",
        hint=r"\d{3} ?\d{3} ?\d{4}",
        pattern=r"\b\d{3} ?\d{3} ?\d{4}\b",
        score=0.3,
        confirms=checksums.is_nhs_number,
        cues="nhs patient",
    ),
    Recognizer(
        "routing_number",
        hint=r"\d{9}",
        pattern=r"\b\d{9}\b",
        score=0.3,
        confirms=checksums.is_routing_number,
        cues="routing aba ach",
    ),
    Recognizer(
        "cpf",
        hint=r"\.\d{3}-\d\d",
        pattern=r"\b\d{3}\.\d{3}\.\d{3}-\d\d\b",
        score=0.8,
        confirms=checksums.is_cpf,
        cues="cpf contribuinte",
    ),
    Recognizer(
        "dni",
        hint=r"\d{8}-?[A-Z]",
        pattern=r"\b\d{8}-?[A-Z]\b",
        score=0.5,
        confirms=checksums.is_dni,
        cues="dni nif identidad",
    ),
    Recognizer(
        "access_key",
        hint="AKIA|ASIA|gh[pousr]_|xox[abpr]-",
        pattern=r"\b(?:(?:AKIA|ASIA)[A-Z0-9]{16}\b|gh[pousr]_\w{36}\b|xox[abpr]-[\w-]{20,})",
        score=0.9,
        cues="key token access secret",
        doubts="example",
    ),
    Recognizer(
        "private_key",
        hint="PRIVATE KEY-----",
        pattern=r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+(?:[\w-]{1,20}: .{0,80}\s++){0,4}"
        r"(?:[A-Za-z0-9+/]{40,}+\s*+)++"
        r"(?:[A-Za-z0-9+/=]*+\s*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        score=0.9,
        doubts="example",
    ),
    Recognizer(
        "secret",
        hint="(?i)passw|secret|token|api[_-]?key",
        pattern=r"""(?i)(?:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
        r"""(?P<value>[^\s"']{8,})""",
        score=0.6,
        # Require a digit: a letters-only value is more likely a variable name or ordinary prose.
        confirms=lambda value: bool(checksums.extract_digits(value)),
        cues="user username login admin",
        doubts="example placeholder",
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``spans`` column with the ``kind, start, end, score`` of the PII in each full ``text``.

    Offsets are in code points, and ends are exclusive. Spans of different kinds may overlap; they
    are sorted by start, then by recognizer order. Null and empty texts have no spans. All rows and
    other columns are preserved, including duplicate rows; an existing ``spans`` is overwritten.
    """
    spans_col = apply_per_slice(
        lambda texts: [_find_pii_spans(texts, recognizers, min_score)],
        _SPANS_SCHEMA,
        sanitize_text(),
    )
    return with_struct_fields(docs, spans_col)


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Run the ``find_personal_data`` detection and replace spans with placeholders like ``[EMAIL]``.

    A reported span whose context lowers its score below ``min_score``, as in "version 1.2.3.4", is
    not redacted from ``text``. Overlapping spans share one placeholder, taken from the earliest and
    longest span. A null text remains null.
    """

    def redact(texts: pa.Array) -> tuple[list, list]:
        spans_by_row = _find_pii_spans(texts.fill_null(""), recognizers, min_score)
        replacements = (
            [
                (start, end, f"[{kind.upper()}]")
                for kind, start, end, score in spans
                if score >= min_score
            ]
            for spans in spans_by_row
        )
        return [
            t and replace_ranges(t, r) for t, r in zip(texts.to_pylist(), replacements)
        ], spans_by_row

    return with_struct_fields(
        docs,
        apply_per_slice(
            redact, f"text string, {_SPANS_SCHEMA}", F.make_valid_utf8("text")
        ),
    )


def _find_pii_spans(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> list[list[Span]]:
    spans_by_row = [[] for _ in range(len(texts))]
    find_matching_rows = cache(
        lambda hint: np.flatnonzero(pc.match_substring_regex(texts, hint))
    )
    for recognizer in recognizers:
        threshold = 0 if recognizer.always else min_score
        for row in find_matching_rows(recognizer.hint):
            primary_spans = [
                span for span in spans_by_row[row] if span[0] == recognizer.backs_up
            ]
            candidates = recognizer.find(texts[row].as_py())
            spans_by_row[row] += (
                s
                for s in candidates
                if s[3] >= threshold and not _is_covered(s, primary_spans)
            )
    return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]


def _is_covered(span: Span, sorted_spans: list[Span]) -> bool:
    """Return whether one of ``sorted_spans``, which must be disjoint, fully contains ``span``."""
    idx = bisect(sorted_spans, span[1], key=lambda other: other[1])
    return idx > 0 and sorted_spans[idx - 1][2] >= span[2]
