"""Normalisation of free text: labels, emails and phone numbers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_OR_SEPARATOR = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+"
WORD_START = r"\A[\p{L}\p{Nd}]"

# A French phone number has nine digits after its leading 0 or its country code.
NATIONAL_PHONE_DIGITS = 9


def title_case(text: Column) -> Column:
    """Capitalise each run of letters and digits. Unlike ``initcap``, any other character ends a word."""

    def capitalise(token: Column) -> Column:
        capitalised = F.concat(
            F.upper(F.substring(token, 1, 1)), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(WORD_START), capitalised).otherwise(token)

    return F.array_join(
        F.transform(
            F.regexp_extract_all(text, F.lit(WORD_OR_SEPARATOR), 0), capitalise
        ),
        "",
    )


def normalise_label(text: Column, synonyms: Mapping[str, str]) -> Column:
    """Return the label of the first synonym the text contains (case-insensitive), or else the title-cased text."""
    lowercase_text = F.lower(text)
    matches = [
        F.when(lowercase_text.contains(synonym.lower()), label)
        for synonym, label in synonyms.items()
    ]
    return F.coalesce(*matches, title_case(text))


def comparable_email(text: Column) -> Column:
    """Trim and lowercase an email address, returning null if it has no ``@``."""
    return F.when(text.contains("@"), F.lower(F.trim(text)))


def comparable_phone(text: Column) -> Column:
    """Normalise a phone number to its national digits, returning null if there are too few or all are zero."""
    digits = F.right(
        F.regexp_replace(text, "[^0-9]+", ""), F.lit(NATIONAL_PHONE_DIGITS)
    )
    return F.when(
        (F.length(digits) == NATIONAL_PHONE_DIGITS)
        & (digits != "0" * NATIONAL_PHONE_DIGITS),
        digits,
    )
