"""Expressions that mask, pseudonymise or generalise PII."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokehouse.functions.crypto import text_seed

# Area labels for addresses without a valid postal code.
AREA_PREFIX = "REG_"
UNKNOWN_AREA = "REG_INCONNU"

POSTAL_CODE = r"\A\p{Nd}{5}\z"
DIGIT = r"\p{Nd}"
NEXT_DIGIT = r"\P{Nd}*+\p{Nd}"
VISIBLE_CHARACTER = r"\P{IsWhite_Space}"


def pseudonymise_from_pool(pool: Sequence[str], value: Column) -> Column:
    """Select a pseudonym from ``pool`` by hashing the value, so equal values always get the same one."""
    if not pool:
        raise ValueError("the pool of substitutes is empty")
    return F.get(F.lit(list(pool)), (text_seed(value) % len(pool)).cast("int"))


def hide_digits(value: Column, keep: int = 2) -> Column:
    """Mask all but the last ``keep`` digits with ``X``, preserving the formatting."""
    if keep < 0:
        raise ValueError("the number of digits to keep cannot be negative")
    return F.regexp_replace(
        value.cast("string"), f"{DIGIT}(?={NEXT_DIGIT * keep})", "X"
    )


def generalise_location(
    postal_codes: Sequence[Column], towns: Sequence[Column]
) -> Column:
    """Return the department of the first non-null postal code, falling back to an area label from a town's initial."""
    null_string = F.lit(None).cast("string")
    postal_code = F.coalesce(
        *(code.cast("string") for code in postal_codes), null_string
    )
    town_initial = F.coalesce(
        *(
            F.regexp_substr(town.cast("string"), F.lit(VISIBLE_CHARACTER))
            for town in towns
        ),
        null_string,
    )
    return F.coalesce(
        F.when(postal_code.rlike(POSTAL_CODE), F.substring(postal_code, 1, 2)),
        F.concat(F.lit(AREA_PREFIX), F.upper(town_initial)),
        F.lit(UNKNOWN_AREA),
    )
