"""Deterministic field encryption and content digests as Spark expressions.

AES-128 in ECB mode with PKCS#7 padding maps equal plaintexts to equal
ciphertexts, which is what makes encrypted columns joinable and countable.
That same property reveals which rows share a value: this is reversible
pseudonymization, not anonymization. The key is a literal in the query plan,
so plans and event logs of these jobs must be treated as secret.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _key_literal(key: str | bytes) -> Column:
    raw = key.encode("utf-8") if isinstance(key, str) else bytes(key)
    if len(raw) not in (16, 24, 32):
        raise ValueError("AES key must be 16, 24 or 32 bytes long")
    return F.lit(bytearray(raw))


def encrypt_field(value: Column, key: str | bytes) -> Column:
    """Base64 (no line breaks) of AES/ECB/PKCS over the UTF-8 bytes; NULL stays NULL.

    A non-NULL value whose encryption comes back NULL stops the job instead of
    writing a field in clear or empty.
    """
    cipher = F.aes_encrypt(value.cast("binary"), _key_literal(key), F.lit("ECB"), F.lit("PKCS"))
    encoded = F.regexp_replace(F.base64(cipher), "[\\r\\n]", "")
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(encoded, F.raise_error(F.lit("a field could not be encrypted")).cast("string"))
    )


def decrypt_field(token: Column, key: str | bytes) -> Column:
    """Inverse of :func:`encrypt_field`; a token that does not decrypt stops the job."""
    plain = F.aes_decrypt(F.unbase64(token), _key_literal(key), F.lit("ECB"), F.lit("PKCS"))
    return F.when(token.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(plain.cast("string"), F.raise_error(F.lit("a field could not be decrypted")).cast("string"))
    )


def md5_hex(content: Column) -> Column:
    """Lower-case hex MD5 of the exact bytes (the empty input included)."""
    return F.md5(content)
