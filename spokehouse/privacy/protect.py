"""Detect PII columns by name and apply the appropriate protection to each."""

from __future__ import annotations

import warnings
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from spokehouse.functions.crypto import Key, require_key
from spokehouse.operators import protection
from spokehouse.privacy.names import FIRST_NAMES, LAST_NAMES

# Exact column names recognised for each PII type, in priority order.
LAST_NAME_COLUMNS = ("nom",)
FIRST_NAME_COLUMNS = ("prénom", "prenom")
PHONE_COLUMNS = ("téléphone", "telephone", "tel", "phone")
POSTAL_CODE_COLUMNS = ("code_postal", "CodePostal", "postal_code", "cp")
TOWN_COLUMNS = ("ville_résidence", "ville", "city")
ID_COLUMNS = ("id_client", "client_id", "id")
EMAIL_COLUMNS = ("email", "mail", "courriel")


class MissingPiiColumnWarning(UserWarning):
    """A protection step was skipped because the table has none of its source columns."""


class ProtectionStep(NamedTuple):
    """A PII transformation: candidate source columns, an output column name, and the operator that adds it."""

    sources: Sequence[str]
    output: str
    add: Callable[[DataFrame, str, str], DataFrame]


def protect_table(df: DataFrame, key: Key, drop_source: bool = False) -> DataFrame:
    """Append a protected column for each PII type, warning about types with no matching column.

    Plaintext columns are retained unless ``drop_source`` is set, which drops every recognised one.
    PII under any other column name is not detected.
    """
    steps = _build_protection_steps(require_key(key))
    input_columns = df.columns
    protected_df = df
    for step in steps:
        source_column = next(
            (name for name in step.sources if name in input_columns), None
        )
        if source_column is None:
            warnings.warn(
                f"no column {' or '.join(step.sources)} to protect",
                MissingPiiColumnWarning,
                stacklevel=2,
            )
        else:
            protected_df = step.add(
                protected_df, source_column, step.output.format(source=source_column)
            )
    if drop_source:
        return protected_df.drop(
            *POSTAL_CODE_COLUMNS, *(name for step in steps for name in step.sources)
        )
    return protected_df


def with_generalized_area(
    df: DataFrame, output_column: str = "ville_generalisee"
) -> DataFrame:
    """Add the generalised area from the table's postal code and town columns."""
    return protection.generalize_location(
        df, POSTAL_CODE_COLUMNS, TOWN_COLUMNS, output_column
    )


def _build_protection_steps(key: Key) -> list[ProtectionStep]:
    return [
        ProtectionStep(
            LAST_NAME_COLUMNS,
            "nom_masque",
            partial(protection.substitute_names, pool=LAST_NAMES),
        ),
        ProtectionStep(
            FIRST_NAME_COLUMNS,
            "prenom_masque",
            partial(protection.substitute_names, pool=FIRST_NAMES),
        ),
        ProtectionStep(PHONE_COLUMNS, "{source}_masque", protection.mask_digits),
        ProtectionStep(
            TOWN_COLUMNS,
            "ville_generalisee",
            lambda df, _town, output_column: with_generalized_area(df, output_column),
        ),
        ProtectionStep(
            ID_COLUMNS,
            "id_client_pseudo",
            partial(protection.pseudonymize_ids, key=key),
        ),
        ProtectionStep(
            EMAIL_COLUMNS, "email_hash", partial(protection.hash_column, key=key)
        ),
    ]
