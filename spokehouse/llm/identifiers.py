"""Column expressions that detect well-formed emails, IP addresses, card numbers and phone numbers in text."""

from __future__ import annotations

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokehouse.llm.expressions import all_matches, let, prefix_scan

OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
CODE_POINT_BYTES = 4
BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


class IdentifierFormat(NamedTuple):
    """An identifier's regex, a cheap pre-filter regex that matches any text containing it, and its validator."""

    pattern: str
    hint: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        weighted = digit.cast("int") * (1 + i % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid(digits: Column) -> Column:
        terms = F.transform(all_matches(F.reverse(digits), "."), luhn_term)
        return F.length(digits).between(12, 19) & (
            F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
        )

    return let(_extract_digits(value), is_valid)


# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic backtracking
# and stack overflows on long runs of letters or digits.
FORMATS = {
    "email": IdentifierFormat(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda _value: F.lit(True),
    ),
    "ip": IdentifierFormat(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"\.[0-9]",
        lambda value: value.rlike(rf"\A(?>{OCTET}\.){{3}}{OCTET}\z"),
    ),
    "card": IdentifierFormat(
        r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _is_valid_card_number
    ),
    "phone": IdentifierFormat(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
}


def matches_with_offsets(text: Column, pattern: str) -> Column:
    """Return the matches of a pattern as ``(start, end, value, before, after)``.

    Offsets are zero-based and measured in code points; ``end`` is exclusive. ``before`` and ``after`` hold the text
    up to the neighbouring matches.
    """

    def add_offsets(values: Column, gaps: Column) -> Column:
        def build_structs(ends: Column) -> Column:
            return F.transform(
                values,
                lambda value, i: F.struct(
                    (ends[i] - F.length(value)).alias("start"),
                    ends[i].alias("end"),
                    value.alias("value"),
                    gaps[i].alias("before"),
                    gaps[i + 1].alias("after"),
                ),
            )

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return let(prefix_scan(segment_lengths, operator.add), build_structs)

    def locate_matches(values: Column) -> Column:
        matches = let(F.split(text, pattern), lambda gaps: add_offsets(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(all_matches(text, pattern), locate_matches)


def make_span(start: Column, end: Column, kind: Column, confidence: Column) -> Column:
    """Build a span struct that sorts by start, then by kind, with the ``FORMATS`` kinds first in declaration order."""
    rank = F.coalesce(
        *(F.when(kind == name, i) for i, name in enumerate(FORMATS)),
        F.lit(len(FORMATS)),
    )
    fields = {
        "start": start,
        "rank": rank,
        "kind": kind,
        "end": end,
        "confidence": confidence,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def well_formed_spans(text: Column) -> Column:
    """Return the sorted spans of each format's leftmost, non-overlapping matches that pass validation."""

    def find_spans(kind: str, fmt: IdentifierFormat) -> Column:
        valid = F.filter(
            matches_with_offsets(text, fmt.pattern),
            lambda match: fmt.is_valid(match["value"]),
        )
        spans = F.transform(
            valid,
            lambda match: make_span(
                match["start"], match["end"], F.lit(kind), F.lit(1.0)
            ),
        )
        return F.when(text.rlike(fmt.hint), spans).otherwise(F.array())

    return F.sort_array(
        F.concat(*(find_spans(kind, fmt) for kind, fmt in FORMATS.items()))
    )


def detect_identifier_kind(value: Column) -> Column:
    """Return the first kind in ``FORMATS`` with a valid match in a short string, or null if there is none."""
    return F.coalesce(
        *(
            F.when(F.exists(all_matches(value, fmt.pattern), fmt.is_valid), kind)
            for kind, fmt in FORMATS.items()
        )
    )


def matches_identifier_format(value: Column) -> Column:
    """Return whether the entire value matches the IP address, phone or card number pattern, without validating it."""
    card_pattern = r"[0-9](?:[\x20-]?[0-9]){11,18}"
    return value.rlike(
        rf"\A(?:{FORMATS['ip'].pattern}|{FORMATS['phone'].pattern}|{card_pattern})\z"
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Redact sorted spans with placeholders like ``[EMAIL]``. Overlapping spans merge and use the first span's kind."""

    def redact(utf32_text: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(
                utf32_text,
                CODE_POINT_BYTES * start + 1,
                CODE_POINT_BYTES * (end - start),
            )
            return F.decode(F.concat(F.lit(BYTE_ORDER_MARK), segment), "UTF-32")

        def redact_span(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), placeholder),
            )

        return F.concat_ws(
            "",
            F.transform(spans, redact_span),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    # UTF-32 is fixed-width, so a substring can be extracted without scanning the preceding text.
    redacted = let(
        F.encode(text, "UTF-32"),
        lambda utf32_text: let(
            prefix_scan(spans["end"], F.greatest),
            lambda max_ends: redact(utf32_text, max_ends),
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
