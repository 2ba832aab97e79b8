"""Exact share prices: half-up to 20 places, then to 8, with no float."""

from decimal import Decimal

from brute import exact_price, price
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stakelens.functions.decimals import ASSETS, U64, share_price

U64_MAX = 2**64 - 1


def spark_prices(spark, pairs):
    df = spark.createDataFrame([(Decimal(a), Decimal(s)) for a, s in pairs], "assets decimal(30,0), supply decimal(20,0)")
    out = df.select(share_price(F.col("assets").cast(ASSETS), F.col("supply").cast(U64)).alias("p"))
    assert out.schema["p"].dataType.simpleString() == "decimal(38,8)"
    return [r.p for r in out.collect()]


def test_examples(spark):
    pairs = [(666666670001, 2000000000003), (2, 3), (1, 200000000), (5, 0), (U64_MAX * 2, U64_MAX), (0, 7)]
    got = spark_prices(spark, pairs)
    assert got == [Decimal("0.33333334"), Decimal("0.66666667"), Decimal("0.00000001"), None, Decimal("2"), Decimal("0")]


def test_integer_rule_equals_decimal_rounding():
    for a, s in [(666666670001, 2000000000003), (2, 3), (10**29, 3), (1, U64_MAX), (123456789, 987654321)]:
        assert exact_price(a, s) == price(a, s)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**29), st.integers(0, U64_MAX)), min_size=1, max_size=40))
def test_against_integer_arithmetic(spark, pairs):
    assert spark_prices(spark, pairs) == [exact_price(a, s) for a, s in pairs]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 9 * 10**10), st.integers(0, 10**6), st.sampled_from([-1, 0, 1])), min_size=1, max_size=20))
def test_near_ties(spark, cases):
    # a / s lands exactly on, just below or just above a half at the 8th place.
    near = [(max((2 * j + 1) * k + d, 0), 2 * 10**8 * k) for k, j, d in cases]
    assert spark_prices(spark, near) == [exact_price(a, s) for a, s in near]
