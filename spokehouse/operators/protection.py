"""Column-level data protection steps. All are shuffle-free, support streaming and preserve nulls unless noted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions import crypto, masking
from spokehouse.functions.columns import column

CIPHER_SUFFIX = "_cipher"


def substitute_names(
    df: DataFrame, col: str, out: str, pool: Sequence[str]
) -> DataFrame:
    """Add a deterministic fake name from ``pool``.

    The mapping is unkeyed, so it is open to dictionary attacks, and different names can collide on the
    same substitute. Use it for display only, never as a join key.
    """
    return df.withColumn(out, masking.pseudonymise_from_pool(pool, column(col)))


def mask_digits(df: DataFrame, col: str, out: str, keep: int = 2) -> DataFrame:
    """Add a copy of a column with all but the last ``keep`` digits masked."""
    return df.withColumn(out, masking.hide_digits(column(col), keep))


def generalize_location(
    df: DataFrame, postal_cols: Sequence[str], city_cols: Sequence[str], out: str
) -> DataFrame:
    """Add a coarse-grained, non-null location from whichever of the listed columns exist in ``df``."""
    postal_codes, cities = (
        [column(name) for name in cols if name in df.columns]
        for cols in (postal_cols, city_cols)
    )
    return df.withColumn(out, masking.generalise_location(postal_codes, cities))


def hash_column(df: DataFrame, col: str, out: str, key: crypto.Key) -> DataFrame:
    """Add the HMAC-SHA256 of a column's exact string value."""
    return df.withColumn(out, crypto.hmac_sha256(column(col), key))


def pseudonymize_ids(
    df: DataFrame, col: str, out: str, key: crypto.Key, length: int = 16
) -> DataFrame:
    """Add a truncated HMAC token. Increase ``length`` to avoid collisions beyond a few hundred million distinct ids."""
    if not 1 <= length <= 64:
        raise ValueError("a pseudonym has between 1 and 64 characters")
    return df.withColumn(
        out, F.substring(crypto.hmac_sha256(column(col), key), 1, length)
    )


def encrypt_columns(
    df: DataFrame, cols: Sequence[str], key: bytes | crypto.MountedKey
) -> DataFrame:
    """Replace each listed column with an encrypted ``<name>_cipher`` column."""
    return df.withColumns(
        {name + CIPHER_SUFFIX: crypto.encrypt_text(column(name), key) for name in cols}
    ).drop(*cols)


def decrypt_columns(
    df: DataFrame, cols: Sequence[str], key: bytes | crypto.MountedKey
) -> DataFrame:
    """Add back the plaintext columns that :func:`encrypt_columns` replaced."""
    return df.withColumns(
        {name: crypto.decrypt_text(column(name + CIPHER_SUFFIX), key) for name in cols}
    )
