"""Program-derived addresses: the curve test and the derivation rule."""

import hashlib

from conftest import data_dir
from hypothesis import given, settings
from hypothesis import strategies as st

from stakelens.functions.addresses import PDA_MARKER, find_program_address, is_on_curve
from stakelens.plans import tokens as TK

P = 2**255 - 19
D = (-121665 * pow(121666, P - 2, P)) % P


def recover_point(key: bytes) -> bool:
    """RFC 8032 section 5.1.3 point decoding, written out step by step."""
    y = int.from_bytes(key, "little")
    sign = y >> 255
    y &= (1 << 255) - 1
    if y >= P:
        return False
    u, v = (y * y - 1) % P, (D * y * y + 1) % P
    x = (u * pow(v, 3, P) * pow(u * pow(v, 7, P), (P - 5) // 8, P)) % P
    if (v * x * x - u) % P != 0:
        x = x * pow(2, (P - 1) // 4, P) % P
        if (v * x * x - u) % P != 0:
            return False
    if x == 0 and sign == 1:
        return False
    return True


def test_known_points():
    base = (4 * pow(5, P - 2, P)) % P  # y of the Ed25519 base point
    assert is_on_curve(base.to_bytes(32, "little"))
    assert is_on_curve((1).to_bytes(32, "little"))  # the neutral element
    assert not is_on_curve((1).to_bytes(32, "little")[:31] + b"\x80")  # x = 0 with the sign bit set
    assert not is_on_curve((P).to_bytes(32, "little"))  # y not reduced


@settings(max_examples=400, deadline=None)
@given(st.binary(min_size=32, max_size=32))
def test_curve_test_matches_decoding(key):
    assert is_on_curve(key) == recover_point(key)


def test_derivation_rule():
    program = bytes(range(32))
    address, bump = find_program_address(b"sol_vault" + bytes(32), program)
    # The first bump from 255 down whose digest is off the curve.
    for b in range(255, bump, -1):
        assert is_on_curve(hashlib.sha256(b"sol_vault" + bytes(32) + bytes([b]) + program + PDA_MARKER).digest())
    assert address == hashlib.sha256(b"sol_vault" + bytes(32) + bytes([bump]) + program + PDA_MARKER).digest()
    assert not is_on_curve(address)


def test_dsts_sit_at_derived_addresses(spark):
    rows = TK.derive_director_keys(spark, data_dir("sf0.01")).collect()
    at_home = sum(r.address == r.dst_address for r in rows)
    assert at_home >= 0.85 * len(rows)
