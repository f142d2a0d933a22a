"""Tests for PII detection against a Python regex reference, and for context-based discovery on synthetic data.

All addresses, numbers and codes in these tests are fictitious.
"""

from __future__ import annotations

import hashlib
import random
import re

from spokehouse.llm import queries
from spokehouse.llm.personal_data import redact_personal_data
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    read_stored_rows,
    write_corpus,
)
from tests.support import assert_same_rows, create_df


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_valid_pii_spans(text):
    matches = [
        (match.start(), rank, f"{pii_type}:{match.start()}:{match.end()}")
        for rank, (pii_type, (pattern, is_valid)) in enumerate(PII_FORMATS.items())
        for match in re.finditer(
            pattern, text if text and (pii_type != "email" or "@" in text) else ""
        )
        if is_valid(match.group())
    ]
    return [span for *_, span in sorted(matches)]


def test_detects_valid_pii_in_samples_and_random_fragments(spark, small_dir, tmp_path):
    rng = random.Random(3)
    fragments = [
        "a",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "😀",
        "é",
        "1",
        "0",
        "0255",
        "256",
        "b.c",
        "10.0.0",
        "(55)",
        "4242",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=120)) for _ in range(400)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "+4242 4242 4242",
        "0" * 20,
        "😀 a@b.example " * 3000,
    ]
    rows = [
        *read_stored_rows(small_dir, "documents", "doc_id", "text"),
        *enumerate(texts, 5000),
        *make_edge_case_rows(),
    ]
    actual = queries.personal_data_spans(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()

    expected = []
    for doc_id, text in rows:
        serialized_spans = ",".join(find_valid_pii_spans(text))
        expected.append(
            (
                doc_id,
                *map(serialized_spans.count, PII_FORMATS),
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    assert_same_rows([row[:-1] for row in actual], expected)
    spans = {row.doc_id: set(row.spans.split(",")) for row in actual}
    assert all(
        spans[doc_id] >= set(find_valid_pii_spans(text))
        for doc_id, text in enumerate(texts, 5000)
    )


def test_bootstraps_pii_contexts_iteratively_from_seeds(spark):
    texts = [f"Call me at +1 555 010 {i:04d} today" for i in range(200)]
    texts += [
        f"{prefix} 555-011-{i:04d}"
        for i in range(15)
        for prefix in ("call me at", "Front desk:")
    ]
    texts += [f"Staff badge EMP-{i:04d}" for i in range(12)]
    texts += [
        f"Paid with {card}"
        for card in map(str, range(10**15, 10**15 + 200))
        if passes_luhn(card)
    ]
    cases = {
        "Front desk: 555-012-9999 or nothing": "Front desk: [PHONE] or nothing",
        "Her number is 555-011-0003.": "Her number is [PHONE].",
        "Staff badge XK-77812": "Staff badge [STAFF]",
        "Order 555-013-0000 weighs 1234567 grams": None,
        "Paid with 4242424242424241": None,
        "\ufeff😀 +4242 4242 4242,\ufeffa@b.example10.0.0.1 é": "\ufeff😀 [PHONE],\ufeff[EMAIL] é",
        "": None,
        None: None,
    }
    docs_df = create_documents_df(
        spark, [*((None, text) for text in texts), *enumerate(cases), *enumerate(cases)]
    )
    known_pii_df = create_df(
        spark,
        [(f"EMP-{i:04d}", "staff") for i in range(11)],
        "value string, kind string",
    )
    redacted_df = redact_personal_data(docs_df, known_pii_df)
    assert redacted_df.columns == docs_df.columns
    expected = [
        (doc_id, redacted or original)
        for doc_id, (original, redacted) in enumerate(cases.items())
    ]
    assert_same_rows(
        redacted_df.dropna(subset="doc_id").select("doc_id", "text"), expected * 2
    )
