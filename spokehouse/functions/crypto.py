"""Keyed hashes and authenticated encryption.

A key passed as a string or bytes is embedded in the query plan as a literal. ``session.DEFAULT_SETTINGS``
redacts it from ``explain``, but it can still leak into Spark's event log. If that log is less restricted
than the key, pass a :class:`MountedKey` instead.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors can prepare a mounted key without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHA256_BLOCK_BYTES = 64
AES256_KEY_BYTES = 32

# The inner and outer pad bytes of HMAC (RFC 2104).
INNER_PAD, OUTER_PAD = 0x36, 0x5C


@dataclass(frozen=True)
class MountedKey:
    """A key read verbatim from a file on every executor, such as a mounted secret.

    Only the path is in the query plan. Python reads the file once per batch of rows, and the JVM does the hashing.
    """

    path: str


Key = str | bytes | MountedKey


def require_key(key: Key) -> Key:
    """Return the key, or raise if it is empty. There is no default: a generated key would break joins across runs."""
    if not key:
        raise ValueError("a non-empty secret key is required")
    return key


def hmac_padded_keys(key: str | bytes) -> tuple[bytes, bytes]:
    """Return the inner and outer padded keys for HMAC-SHA-256."""
    key_bytes = key.encode("utf-8") if isinstance(key, str) else key
    if len(key_bytes) > SHA256_BLOCK_BYTES:
        key_bytes = hashlib.sha256(key_bytes).digest()
    block = key_bytes.ljust(SHA256_BLOCK_BYTES, b"\0")
    return bytes(byte ^ INNER_PAD for byte in block), bytes(
        byte ^ OUTER_PAD for byte in block
    )


def hmac_sha256(value: Column, key: Key) -> Column:
    """Return the HMAC-SHA-256 of a value cast to string, as 64 hex characters. Nulls are preserved."""
    if isinstance(key, MountedKey):
        padded_keys = _read_key_on_executors(
            key.path,
            lambda key_bytes: b"".join(hmac_padded_keys(require_key(key_bytes))),
        )
        inner_key, outer_key = (
            F.substring(padded_keys, start, SHA256_BLOCK_BYTES)
            for start in (1, SHA256_BLOCK_BYTES + 1)
        )
    else:
        inner_key, outer_key = map(F.lit, hmac_padded_keys(require_key(key)))
    inner_digest = F.unhex(F.sha2(F.concat(inner_key, _utf8(value)), 256))
    return F.sha2(F.concat(outer_key, inner_digest), 256)


def text_seed(value: Column) -> Column:
    """Return the SHA-256 of a value cast to string, modulo 2^32 (the digest's last eight hex digits)."""
    return F.conv(F.substring(F.sha2(_utf8(value), 256), -8, 8), 16, 10).cast("bigint")


def encrypt_text(value: Column, key: bytes | MountedKey) -> Column:
    """Encrypt with AES-256-GCM, returning a random 12-byte nonce, the ciphertext and a 16-byte tag."""
    return F.aes_encrypt(_utf8(value), _aes_key(key), F.lit("GCM"))


def decrypt_text(ciphertext: Column, key: bytes | MountedKey) -> Column:
    """Decrypt the output of :func:`encrypt_text`. A wrong key or tampered ciphertext fails the query."""
    return F.aes_decrypt(ciphertext, _aes_key(key), F.lit("GCM")).cast("string")


def _aes_key(key: bytes | MountedKey) -> Column:
    error_message = f"an encryption key of exactly {AES256_KEY_BYTES} bytes is required"
    if isinstance(key, MountedKey):
        key_column = _read_key_on_executors(key.path)
        return F.when(F.length(key_column) == AES256_KEY_BYTES, key_column).otherwise(
            F.raise_error(error_message)
        )
    if not isinstance(key, bytes) or len(key) != AES256_KEY_BYTES:
        raise ValueError(error_message)
    return F.lit(key)


def _read_key_on_executors(
    key_path: str, prepare_key: Callable[[bytes], bytes] = bytes
) -> Column:
    @F.arrow_udf("binary")
    def mounted_key(batch: pa.Array) -> pa.Array:
        return pa.repeat(prepare_key(Path(key_path).read_bytes()), len(batch))

    return mounted_key(F.lit(True))


def _utf8(value: Column) -> Column:
    return value.cast("string").cast("binary")
