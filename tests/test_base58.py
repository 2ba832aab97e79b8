"""Base58 key text: vectorised batches against the scalar rule, and round trips."""

from hypothesis import given, settings
from hypothesis import strategies as st

from stakelens.functions.base58 import ALPHABET, decode_keys, decode_text, encode_bytes, encode_keys, from_base58, to_base58

keys = st.binary(min_size=32, max_size=32)


def scalar_decode(text: str) -> bytes | None:
    if not text or any(c not in ALPHABET for c in text):
        return None
    n = 0
    for c in text:
        n = n * 58 + ALPHABET.index(c)
    zeros = len(text) - len(text.lstrip("1"))
    body = n.to_bytes((n.bit_length() + 7) // 8, "big") if n else b""
    value = b"\x00" * zeros + body
    return value if len(value) == 32 else None


def test_edges():
    assert encode_bytes(bytes(32)) == "1" * 32
    assert encode_keys([bytes(32), bytes(31) + b"\x01", None]) == ["1" * 32, "1" * 31 + "2", None]
    assert decode_text("1" * 32) == bytes(32)
    # Not keys: empty, other lengths, characters outside the alphabet, spaces.
    for bad in ["", "1" * 31, "1" * 33, "0" + "1" * 31, " " + "1" * 32, "I" * 32, "l" * 32, "O" * 32]:
        assert decode_text(bad) is None, bad


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(keys, st.binary(min_size=0, max_size=40), st.none()), max_size=30))
def test_encode_matches_scalar(values):
    assert encode_keys(values) == [None if v is None else encode_bytes(v) for v in values]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(keys.map(encode_bytes), st.text(alphabet=ALPHABET + " 0OIl", max_size=50), st.none()), max_size=30))
def test_decode_matches_scalar(texts):
    assert decode_keys(texts) == [None if t is None else scalar_decode(t) for t in texts]


@settings(max_examples=100, deadline=None)
@given(st.lists(keys, min_size=1, max_size=50))
def test_round_trip(values):
    assert decode_keys(encode_keys(values)) == values


def test_spark_columns(spark):
    rows = [(bytes(32),), (bytes(range(32)),), (None,)]
    df = spark.createDataFrame(rows, "k binary").select("k", to_base58("k").alias("t"))
    df = df.select("k", "t", from_base58("t").alias("back"))
    for r in df.collect():
        assert (r.k is None and r.t is None) or (bytes(r.back) == bytes(r.k) and r.t == encode_bytes(bytes(r.k)))


def test_key_columns_convert_both_ways(spark):
    from pyspark.sql import functions as F

    from stakelens.operators.keys import convert_key_columns, creators_to_text

    rows = [(bytes(range(32)), [(bytes(32), 1, 50), (bytes([9] * 32), 0, 50)]), (bytes([1] * 32), None)]
    df = spark.createDataFrame(rows, "k binary, creators array<struct<address: binary, verified: int, share: int>>")
    text = creators_to_text(convert_key_columns(df, ["k"], "text"))
    got = {r.k: r.creators for r in text.collect()}
    assert got[encode_bytes(bytes(range(32)))][0].address == "1" * 32
    assert got[encode_bytes(bytes([1] * 32))] is None
    back = convert_key_columns(text, ["k"], "bytes").select(F.col("k"))
    assert sorted(bytes(r.k) for r in back.collect()) == sorted(r[0] for r in rows)
