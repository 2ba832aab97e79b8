"""Program-derived addresses.

An address derived from seeds and a program id is the SHA-256 digest of
``seeds || bump || program id || "ProgramDerivedAddress"`` for the first
bump byte, counting down from 255, whose digest is *not* a valid compressed
Ed25519 point.  The digest is computed by Python's hashlib and the curve
test is one modular exponentiation (Euler's criterion); both run inside an
Arrow-batched UDF, on distinct keys only.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PDA_MARKER = b"ProgramDerivedAddress"

# Curve25519 field prime and the twisted Edwards constant d = -121665/121666.
_P = 2**255 - 19
_D = (-121665 * pow(121666, _P - 2, _P)) % _P
_HALF = (_P - 1) // 2


def is_on_curve(key: bytes) -> bool:
    """True when 32 bytes decode as a compressed Ed25519 point.

    y is the low 255 bits (little-endian); the point exists when
    x^2 = (y^2 - 1) / (d y^2 + 1) has a root, i.e. when u*v is zero or a
    quadratic residue modulo p.  Encodings with y >= p are rejected.
    """
    y = int.from_bytes(key, "little") & ((1 << 255) - 1)
    if y >= _P:
        return False
    yy = y * y % _P
    u = (yy - 1) % _P
    v = (_D * yy + 1) % _P
    uv = u * v % _P
    if uv == 0:
        # x = 0: only the positive sign is a valid encoding.
        return not (key[31] >> 7)
    return pow(uv, _HALF, _P) == 1


def find_program_address(seeds: bytes, program_id: bytes) -> tuple[bytes, int] | tuple[None, None]:
    """Derived address and bump for the concatenated seeds under a program."""
    for bump in range(255, -1, -1):
        digest = hashlib.sha256(seeds + bytes([bump]) + program_id + PDA_MARKER).digest()
        if not is_on_curve(digest):
            return digest, bump
    return None, None


_PDA_TYPE = T.StructType(
    [T.StructField("address", T.BinaryType()), T.StructField("bump", T.IntegerType())]
)


def _pda_batch(seeds: pd.Series, program: pd.Series) -> pd.DataFrame:
    addresses, bumps = [], []
    for s, p in zip(seeds.tolist(), program.tolist()):
        if s is None or p is None:
            addresses.append(None)
            bumps.append(None)
            continue
        a, b = find_program_address(bytes(s), bytes(p))
        addresses.append(a)
        bumps.append(b)
    return pd.DataFrame({"address": addresses, "bump": pd.array(bumps, dtype="Int32")})


# Marked nondeterministic only so that Catalyst never pushes a filter on the
# derived key below an aggregate: derivation must run once per distinct key,
# not once per account version.
_pda_udf = F.pandas_udf(_pda_batch, _PDA_TYPE).asNondeterministic()


def derive_address(program_id: bytes, *seeds: Column | bytes | str) -> Column:
    """Struct<address BINARY, bump INT> of the address derived from the seeds.

    Seeds are binary columns or constant bytes/ASCII words, concatenated in
    order; the program id is a constant.
    """
    parts = []
    for s in seeds:
        if isinstance(s, Column):
            parts.append(s)
        else:
            parts.append(F.lit(bytearray(s.encode("ascii") if isinstance(s, str) else s)))
    return _pda_udf(F.concat(*parts), F.lit(bytearray(program_id)))
