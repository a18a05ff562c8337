"""Detect and mask PII (email, IP, card and phone identifiers), including obfuscated forms.

The patterns run on the raw text and again on its normalised form (see ``disguises``), whose spans
are mapped back to the original offsets. This takes one pass over the corpus, with no shuffle.
"""

from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from firsttry.llm.disguises import WORD_TO_DIGIT, normalise
from firsttry.llm.frames import pack_columns, unpack_columns
from firsttry.llm.words import with_text_fields, apply_text_udf
from firsttry.operators.in_task import register_pickle_by_value

PII_KINDS = ("email", "ip", "card", "phone")
SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, literal: boolean>>"
)
SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "literal": pa.bool_()}
)

# Every identifier, even if obfuscated, contains one of: a digit or "@", a character outside the
# common Latin letters, a spelled digit, a spelled or bracketed dot or "at", or an upper-case "AT".
PII_PREFILTER_PATTERN = rf"[0-9@]|[^\x00-\x7FÀ-ÿ]|(?i:\b(?:dot|{'|'.join(WORD_TO_DIGIT)})\b|[\[({{<] ?(?:at|\.))| AT "


@dataclass(frozen=True)
class RegexDetector:
    """Finds the leftmost non-overlapping matches of a pattern and drops those failing ``check``."""

    kind: str
    pattern: str
    check: Callable[[str], bool] = bool

    def spans(self, text: str) -> list[tuple[int, int]]:
        matches = regex.finditer(self.pattern, text)
        return [match.span() for match in matches if self.check(match[0])]


def _extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def _is_ip(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= len(_extract_digits(match)) <= 15


# The lookbehinds in the first two patterns do not affect the matches. They stop the search from
# restarting at every character of a long run, which would take quadratic time.
LITERAL_DETECTORS = (
    RegexDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    ),
    RegexDetector("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    RegexDetector("card", r"[0-9](?:[ -]?[0-9]++)++", _is_card),
    RegexDetector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
)
NATIONAL_PHONE_DETECTOR = RegexDetector(
    "phone",
    r"(?<![\w+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?!\w|[.-][0-9])",
)
# Bare digits are ambiguous, so a run of 10 or 11 only counts as a phone number when obfuscated.
OBFUSCATED_PHONE_DETECTOR = RegexDetector(
    "phone", r"(?<![\w+]|[0-9][ .-])[0-9](?:[ -]?[0-9]){9,10}(?![ .-]?[0-9]|\w)"
)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans``: kind, start and exclusive end in code points, sorted by kind and then start.

    A span is ``literal`` if a standard pattern matches it in the raw text. The other spans are
    obfuscated identifiers and national phone numbers. Spans of different kinds may overlap, and a
    literal span is kept even if it is only the unobfuscated part of a longer one. Null or empty
    text has no spans. Every row, including duplicates, is scanned in full in linear time. Other
    columns are preserved.
    """
    return with_text_fields(docs, _find_spans_batch, SPANS_SCHEMA)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``<email>``, preserving nulls.

    Overlapping spans are merged into one placeholder, which takes the kind of the first span.
    """
    packed_df = pack_columns(
        docs, was=col("text"), masked=apply_text_udf(_mask_texts, "text string")
    )
    return unpack_columns(
        packed_df, text=when(col("was").isNotNull(), col("masked.text"))
    )


def find_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """Return the PII spans of a single text, as described in ``find_personal_data``."""
    literal_spans = {
        detector.kind: detector.spans(text) for detector in LITERAL_DETECTORS
    }
    spans_by_kind = {kind: list(spans) for kind, spans in literal_spans.items()}
    normalised, to_source_span = normalise(text)
    all_detectors = (
        *LITERAL_DETECTORS,
        NATIONAL_PHONE_DETECTOR,
        OBFUSCATED_PHONE_DETECTOR,
    )
    for detector in all_detectors if normalised != text else (NATIONAL_PHONE_DETECTOR,):
        candidates = []
        for start, end in detector.spans(normalised):
            span = to_source_span(start, end)
            if (
                detector is not OBFUSCATED_PHONE_DETECTOR
                or text[slice(*span)] != normalised[start:end]
            ):
                candidates.append(span)
        existing = spans_by_kind[detector.kind]
        spans_by_kind[detector.kind] = sorted(
            existing + [s for s in candidates if not _is_covered(s, existing)]
        )
    literal_keys = {
        (kind, span) for kind, spans in literal_spans.items() for span in spans
    }
    return [
        (kind, *span, (kind, span) in literal_keys)
        for kind in PII_KINDS
        for span in spans_by_kind[kind]
    ]


def _is_covered(span: tuple[int, int], spans: list[tuple[int, int]]) -> bool:
    idx = bisect_right(spans, span[0], key=lambda other: other[0])
    return idx > 0 and span[1] <= spans[idx - 1][1]


def _find_spans_per_text(texts: pa.Array) -> list[list]:
    spans_per_text = [[]] * len(texts)
    for idx in np.flatnonzero(pc.match_substring_regex(texts, PII_PREFILTER_PATTERN)):
        spans_per_text[idx] = find_spans(texts[idx].as_py())
    return spans_per_text


def _find_spans_batch(texts: pa.Array) -> dict:
    return {"spans": pa.array(_find_spans_per_text(texts), pa.list_(SPAN_TYPE))}


def _mask_texts(texts: pa.Array) -> dict:
    return {"text": list(map(_mask, texts.to_pylist(), _find_spans_per_text(texts)))}


def _mask(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


register_pickle_by_value(__name__)
