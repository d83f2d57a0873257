"""Keyed hashing for tokenizing personal data."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import ConfigError
from tallyhouse.session import create_small_df

# SHA-256 block size and the HMAC inner and outer pad bytes (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD, _OUTER_PAD = 0x36, 0x5C


def hmac_sha256(spark: SparkSession, text: Column, secret: bytes) -> Column:
    """Return the hex-encoded HMAC-SHA256 of ``text``, or null for null input.

    The key is passed as a scalar subquery because a literal would be exposed in query plans and event logs.
    """
    if not secret:
        raise ConfigError("tokens need a secret that is not empty")
    key = (
        hashlib.sha256(secret).digest() if len(secret) > _BLOCK_BYTES else secret
    ).ljust(_BLOCK_BYTES, b"\0")

    def digest(pad: int, message: Column) -> Column:
        padded_key = create_small_df(
            spark, [(bytes(byte ^ pad for byte in key),)], "padded_key binary"
        ).scalar()
        return F.sha2(F.concat(padded_key, message), 256)

    return digest(_OUTER_PAD, F.unhex(digest(_INNER_PAD, text.cast("binary"))))
