"""Base58 text form of 32-byte account keys.

Keys stay binary inside every job and are turned into text only at the
edges.  Both directions are vectorised with NumPy over whole Arrow batches:
a 256-bit key is held as eight 32-bit limbs and divided (or multiplied) by
58 for all rows of a batch at once, so no Python code runs per row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bitcoin/Solana base58 alphabet, digit values 0..57 in order.
ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"

KEY_BYTES = 32
# A 32-byte value needs at most 44 base58 digits.
KEY_DIGITS = 44

_ALPHABET_BYTES = np.frombuffer(ALPHABET.encode("ascii"), dtype=np.uint8)
_DIGIT_OF = np.full(256, 255, dtype=np.uint8)
_DIGIT_OF[_ALPHABET_BYTES] = np.arange(58, dtype=np.uint8)


def encode_keys(keys: list) -> list:
    """Encode a sequence of 32-byte values (None allowed) to base58 text.

    Values of any other length are encoded with the same rule by the
    scalar fallback, so the function is total.
    """
    n = len(keys)
    out: list = [None] * n
    idx = [i for i, k in enumerate(keys) if k is not None and len(k) == KEY_BYTES]
    odd = [i for i, k in enumerate(keys) if k is not None and len(k) != KEY_BYTES]
    for i in odd:
        out[i] = encode_bytes(bytes(keys[i]))
    if not idx:
        return out
    raw = np.frombuffer(b"".join(bytes(keys[i]) for i in idx), dtype=np.uint8)
    raw = raw.reshape(len(idx), KEY_BYTES)
    # Big-endian 32-bit limbs, most significant first.
    limbs = raw.reshape(len(idx), 8, 4).astype(np.uint64)
    limbs = (limbs[:, :, 0] << 24) | (limbs[:, :, 1] << 16) | (limbs[:, :, 2] << 8) | limbs[:, :, 3]
    digits = np.zeros((len(idx), KEY_DIGITS), dtype=np.uint8)
    for pos in range(KEY_DIGITS - 1, -1, -1):
        rem = np.zeros(len(idx), dtype=np.uint64)
        for j in range(8):
            cur = (rem << np.uint64(32)) | limbs[:, j]
            limbs[:, j] = cur // np.uint64(58)
            rem = cur % np.uint64(58)
        digits[:, pos] = rem
    # Significant digits plus one '1' per leading zero byte.
    nonzero_digit = digits != 0
    first_digit = np.where(nonzero_digit.any(axis=1), nonzero_digit.argmax(axis=1), KEY_DIGITS)
    nonzero_byte = raw != 0
    zero_bytes = np.where(nonzero_byte.any(axis=1), nonzero_byte.argmax(axis=1), KEY_BYTES)
    length = (KEY_DIGITS - first_digit) + zero_bytes
    keep = np.arange(KEY_DIGITS)[None, :] >= (KEY_DIGITS - length)[:, None]
    chars = _ALPHABET_BYTES[digits][keep].tobytes().decode("ascii")
    ends = np.cumsum(length)
    starts = ends - length
    for i, s, e in zip(idx, starts.tolist(), ends.tolist()):
        out[i] = chars[s:e]
    return out


def encode_bytes(value: bytes) -> str:
    """Scalar base58 encoding of any byte string."""
    num = int.from_bytes(value, "big")
    text = []
    while num:
        num, r = divmod(num, 58)
        text.append(ALPHABET[r])
    zeros = len(value) - len(value.lstrip(b"\x00"))
    return "1" * zeros + "".join(reversed(text))


def decode_keys(texts: list) -> list:
    """Decode base58 text to 32-byte values; anything that is not exactly
    32 bytes of valid base58 (case-sensitive, no trimming) gives None."""
    n = len(texts)
    out: list = [None] * n
    idx = [i for i, t in enumerate(texts) if t is not None and 0 < len(t) <= KEY_DIGITS]
    if not idx:
        return out
    width = KEY_DIGITS
    enc = [texts[i].encode("utf-8", "replace") for i in idx]
    lens = np.array([len(e) for e in enc])
    buf = np.full((len(idx), width), ord("1"), dtype=np.uint8)
    ok = lens <= width
    for r, e in enumerate(enc):
        if len(e) <= width:
            buf[r, width - len(e):] = np.frombuffer(e, dtype=np.uint8)
    digits = _DIGIT_OF[buf]
    ok &= (digits != 255).all(axis=1)
    digits = np.where(digits == 255, 0, digits).astype(np.uint64)
    # Leading '1' characters of the original text are leading zero bytes.
    pos = np.arange(width)[None, :]
    is_one = (buf == ord("1")) | (pos < (width - lens)[:, None])
    first_other = np.where((~is_one).any(axis=1), (~is_one).argmax(axis=1), width)
    zero_bytes = first_other - (width - lens)
    # Twelve 32-bit limbs leave room to detect values wider than 32 bytes.
    limbs = np.zeros((len(idx), 12), dtype=np.uint64)
    for p in range(width):
        carry = digits[:, p].copy()
        for j in range(11, -1, -1):
            cur = limbs[:, j] * np.uint64(58) + carry
            limbs[:, j] = cur & np.uint64(0xFFFFFFFF)
            carry = cur >> np.uint64(32)
    be = np.zeros((len(idx), 48), dtype=np.uint8)
    for j in range(12):
        for b in range(4):
            be[:, 4 * j + b] = (limbs[:, j] >> np.uint64(8 * (3 - b))) & np.uint64(0xFF)
    nz = be != 0
    value_len = np.where(nz.any(axis=1), 48 - nz.argmax(axis=1), 0)
    ok &= (value_len + zero_bytes) == KEY_BYTES
    for r, i in enumerate(idx):
        if ok[r]:
            out[i] = be[r, 48 - KEY_BYTES:].tobytes()
    return out


def decode_text(text: str) -> bytes | None:
    """Scalar form of decode_keys, for configuration values."""
    return decode_keys([text])[0]


@F.pandas_udf(T.StringType())
def _b58_encode_udf(keys: pd.Series) -> pd.Series:
    return pd.Series(encode_keys(keys.tolist()), dtype=object)


@F.pandas_udf(T.BinaryType())
def _b58_decode_udf(texts: pd.Series) -> pd.Series:
    return pd.Series(decode_keys(texts.tolist()), dtype=object)


def to_base58(col: Column | str) -> Column:
    """Base58 text of a binary key column (null stays null)."""
    return _b58_encode_udf(F.col(col) if isinstance(col, str) else col)


def from_base58(col: Column | str) -> Column:
    """32-byte key of a base58 text column; null when not a valid key."""
    return _b58_decode_udf(F.col(col) if isinstance(col, str) else col)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _b58_encode_array_udf(arrays: pd.Series) -> pd.Series:
    flat, sizes = [], []
    for a in arrays.tolist():
        if a is None:
            sizes.append(-1)
        else:
            items = list(a)
            sizes.append(len(items))
            flat.extend(items)
    encoded = encode_keys(flat)
    out, i = [], 0
    for n in sizes:
        if n < 0:
            out.append(None)
        else:
            out.append(encoded[i : i + n])
            i += n
    return pd.Series(out, dtype=object)


def array_to_base58(col: Column | str) -> Column:
    """Base58 texts of an array of binary keys (null array stays null)."""
    return _b58_encode_array_udf(F.col(col) if isinstance(col, str) else col)
