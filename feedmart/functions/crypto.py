"""Re-encryption of device ids between AES-128-CBC keys, with Spark's AES functions.

Spark's CBC mode prepends the IV to the ciphertext.  Feeds carry bare
ciphertext, so the fixed IV is prepended before decrypting and the first 16
bytes are dropped after encrypting; the result is standard OpenSSL output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fit_key(text: str) -> bytes:
    """A key or IV right-padded with '0' or cut to 16 bytes."""
    raw = text.encode("utf-8")
    return (raw + b"0" * 16)[:16]


def _bin(value: bytes) -> Column:
    return F.lit(bytearray(value))


def decrypt_base64(cipher_b64: Column, key: str, iv: str) -> Column:
    """Plain text of a base64 AES-128-CBC/PKCS5 ciphertext; NULL when it is not
    base64 or does not decrypt with valid padding."""
    cipher = F.try_to_binary(cipher_b64, F.lit("base64"))
    with_iv = F.concat(_bin(fit_key(iv)), cipher)
    plain = F.try_aes_decrypt(with_iv, _bin(fit_key(key)), F.lit("CBC"), F.lit("PKCS"))
    return plain.cast("string")


def encrypt_base64(plain: Column, key: str, iv: str) -> Column:
    """Base64 (standard alphabet, '=' padded) of AES-128-CBC/PKCS5 of UTF-8 text."""
    sealed = F.aes_encrypt(plain.cast("binary"), _bin(fit_key(key)), F.lit("CBC"),
                           F.lit("PKCS"), _bin(fit_key(iv)))
    body = F.substring(sealed, 17, 1 << 30)
    return F.regexp_replace(F.base64(body), "[\\r\\n]", "")


def rekey(cipher_b64: Column, old_key: str, old_iv: str, new_key: str, new_iv: str) -> Column:
    """Decrypt under the old key and encrypt under the new one.

    A NULL, non-base64 or undecryptable id is treated as the empty text.
    """
    plain = F.coalesce(decrypt_base64(cipher_b64, old_key, old_iv), F.lit(""))
    return encrypt_base64(plain, new_key, new_iv)
