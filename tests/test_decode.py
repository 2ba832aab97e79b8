"""Payload decoders on byte layouts built here with struct.pack.

The payloads are made up for the test; keys are arbitrary 32-byte values.
"""

import struct
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stakelens.operators.decode import director_fields, dst_fields, is_pool_record, metadata_columns, pool_fields

K1, K2, K3, K4, K5 = (bytes([i]) * 32 for i in range(1, 6))
U64_MAX = 2**64 - 1


def decode(spark, payloads, fields_fn):
    df = spark.createDataFrame([(p,) for p in payloads], "data binary")
    fields = fields_fn(F.col("data"))
    return [r.asDict() for r in df.select(*[e.alias(k) for k, e in fields.items()]).collect()]


def dst_payload(fee_bytes=b"\x88\x13", extra=b""):
    body = b"\xaa" * 8 + K1 + K2 + K3 + K4
    body += struct.pack("<QQQQ", 1, U64_MAX, 2**53 + 1, 0) + bytes([254, 7]) + fee_bytes + K5
    assert len(body) == 204
    return body + extra


def test_dst_layout(spark):
    rows = decode(spark, [dst_payload(), dst_payload(extra=b"\x01" * 8), dst_payload()[:203], b""], dst_fields)
    full = rows[0]
    assert full["token_mint"] == K1 and full["vsol_reserves"] == K4 and full["pending_operator"] == K5
    assert [full[k] for k in ("lifetime_operator_fees", "unclaimed_operator_fees", "lifetime_partner_fees", "unclaimed_partner_fees")] == [
        Decimal(1), Decimal(U64_MAX), Decimal(2**53 + 1), Decimal(0)]
    assert (full["bump"], full["base_fee"], full["operator_fee"], full["error"]) == (254, 7, 34835, None)
    assert rows[1] == full  # trailing bytes are ignored
    for short in rows[2:]:
        assert short["error"] == "short payload" and short["token_mint"] is None and short["operator_fee"] is None


def test_operator_fee_byte_order_option(spark):
    rows = decode(spark, [dst_payload()], lambda d: dst_fields(d, operator_fee_little_endian=True))
    assert rows[0]["operator_fee"] == 5000


def test_director_layout(spark):
    good = b"\x00" * 8 + K1 + struct.pack("<q", -5)
    rows = decode(spark, [good, good + b"\xff" * 4, good[:40]], director_fields)
    assert rows[0] == {"stake_target": K1, "last_updated_at": -5, "error": None}
    assert rows[1] == rows[0]
    assert rows[2] == {"stake_target": None, "last_updated_at": None, "error": "short payload"}


def pool_payload(tag=bytes.fromhex("f19a6d0411b16dbc")):
    body = tag + K1 + K2 + K3 + K4 + struct.pack("<QQQIIQ", 10**12, 5, U64_MAX, 300, 30, 7)
    body += bytes([3, 255, 254]) + struct.pack("<QQ", 42, 43) + bytes(range(32))
    assert len(body) == 227
    return body


def test_pool_layout(spark):
    df = spark.createDataFrame([(pool_payload(),), (pool_payload()[:226],), (pool_payload(bytes(8)),)], "data binary")
    flags = [r.ok for r in df.select(is_pool_record(F.col("data")).alias("ok")).collect()]
    assert flags == [True, False, False]
    row = decode(spark, [pool_payload()], pool_fields)[0]
    assert row["authority"] == K1 and row["sol_vault"] == K2 and row["lp_mint"] == K3 and row["manager_fee_account"] == K4
    assert (row["total_lp_tokens"], row["total_deactivating_stake"], row["fee_max"], row["fee_min"]) == (
        Decimal(10**12), Decimal(U64_MAX), 300, 30)
    assert (row["manager_fee_pct"], row["bump"], row["sol_vault_bump"]) == (3, 255, 254)
    assert (row["sol_vault_lamports"], row["sol_vault_lamports_cap"]) == (Decimal(42), Decimal(43))
    assert row["reserved"] == bytes(range(32)).hex()


def text(s: bytes) -> bytes:
    return struct.pack("<I", len(s)) + s


def metadata_payload(name=b"Token\0\0", creators=None, count=None, tail=b"\x01\x00"):
    body = b"\x06" + K1 + K2 + text(name) + text(b"TKN\0") + text(b"https://x.invalid/m.json\0\0") + struct.pack("<H", 500)
    if creators is None:
        body += b"\x00"
    else:
        body += b"\x01" + struct.pack("<I", len(creators) if count is None else count)
        for key, verified, share in creators:
            body += key + bytes([verified, share])
    return body + tail


def decode_metadata(spark, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, data binary")
    return [r.asDict() for r in metadata_columns(df).orderBy("i").drop("i", "data").collect()]


def test_metadata_layout(spark):
    two = [(K3, 1, 60), (K4, 0, 40)]
    rows = decode_metadata(spark, [
        metadata_payload(),
        metadata_payload(creators=two, tail=b"\x00\x01" + b"\xee" * 50),
        metadata_payload(creators=[]),
        metadata_payload()[:70],  # cut off
        metadata_payload(creators=two, count=3),  # count runs past the payload
        metadata_payload(name=b"\xff\xfe"),  # not UTF-8
        b"\x04" + K1 + K2 + struct.pack("<I", 2**31) + b"x",  # corrupt length
        metadata_payload(name="Ünïcode ".encode()),
    ])
    plain = rows[0]
    assert plain["key"] == 4 and plain["update_authority"] == K1 and plain["mint"] == K2
    assert (plain["name"], plain["symbol"], plain["uri"]) == ("Token\0\0", "TKN\0", "https://x.invalid/m.json\0\0")
    assert (plain["seller_fee_basis_points"], plain["creators"], plain["primary_sale_happened"], plain["is_mutable"]) == (500, None, 1, 0)
    assert plain["error"] is None
    with_creators = rows[1]
    assert [(c.address, c.verified, c.share) for c in with_creators["creators"]] == two
    assert (with_creators["primary_sale_happened"], with_creators["is_mutable"]) == (0, 1)
    assert rows[2]["creators"] == [] and rows[2]["error"] is None
    for bad in rows[3:7]:
        assert bad["error"] == "malformed"
        assert all(v is None for k, v in bad.items() if k != "error")
    assert rows[7]["name"] == "Ünïcode " and rows[7]["error"] is None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(0, U64_MAX), st.integers(-(2**63), 2**63 - 1), st.integers(0, 2**32 - 1),
                          st.integers(0, 2**16 - 1), st.binary(min_size=0, max_size=5)), min_size=1, max_size=20))
def test_integers_round_trip(spark, values):
    from stakelens.functions.binary import i64, u16, u32, u64

    # Each payload: a random-length prefix, then u64, i64, u32, u16 little-endian.
    rows = [(p + struct.pack("<QqIH", a, b, c, d), len(p)) for a, b, c, d, p in values]
    df = spark.createDataFrame(rows, "data binary, off int")
    out = []
    for off in sorted({len(p) for *_, p in values}):
        h = F.hex(F.col("data"))
        part = df.where(F.col("off") == off).select(
            u64(h, off).alias("a"), i64(h, off + 8).alias("b"), u32(h, off + 16).alias("c"), u16(h, off + 20).alias("d"),
            F.col("data"),
        )
        out += [(int(r.a), r.b, r.c, r.d, bytes(r.data)) for r in part.collect()]
    want = sorted((a, b, c, d, p + struct.pack("<QqIH", a, b, c, d)) for a, b, c, d, p in values)
    assert sorted(out) == want
