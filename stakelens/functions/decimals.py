"""Exact decimal arithmetic for amounts and prices.

Amounts are never doubles.  Spark narrows the scale of a wide decimal
quotient to fit 38 digits, so the share price is computed by long division
in integers, each step inside Spark's decimal limits:

    q1, r1 = divmod(assets, supply)            integer part (up to 30 digits)
    q2, r2 = divmod(r1 * 10^8, supply)         8 fraction digits
    up     = 2 r2 10^12 >= supply (10^12 - 1)

``up`` is 1 exactly when rounding the quotient half-up to 20 places and
that result half-up to 8 places moves the 8th digit up (the 20-place
rounding can only carry into the 8th place when digits 9..20 are all 9s
after it).  The digits are then assembled into a DECIMAL(38,8).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ASSETS = T.DecimalType(30, 0)
U64 = T.DecimalType(20, 0)
PRICE = T.DecimalType(38, 8)


def _dec(value: str, precision: int, scale: int) -> Column:
    return F.lit(Decimal(value)).cast(T.DecimalType(precision, scale))


def _exact_div(n: Column, d: Column, r: Column, precision: int) -> Column:
    """(n - r) / d for r = n mod d: an exact integer quotient."""
    return ((n - r) / d).cast(T.DecimalType(precision, 0))


def share_price(assets: Column, supply: Column) -> Column:
    """assets / supply rounded half-up to 20 places, then to 8; null for 0."""
    a = assets.cast(ASSETS)
    s = F.nullif(supply.cast(U64), _dec("0", 20, 0))
    r1 = (a % s).cast(U64)
    q1 = _exact_div(a, s, r1, 30)
    f = (r1 * _dec("100000000", 9, 0)).cast(T.DecimalType(30, 0))
    r2 = (f % s).cast(U64)
    q2 = _exact_div(f, s, r2, 9).cast("bigint")
    up = (r2 * _dec("2000000000000", 13, 0)).cast(T.DecimalType(34, 0)) >= (
        s * _dec("999999999999", 12, 0)
    ).cast(T.DecimalType(33, 0))
    e = q2 + F.when(up, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    carry = e >= F.lit(100_000_000)
    whole = (q1 + F.when(carry, _dec("1", 1, 0)).otherwise(_dec("0", 1, 0))).cast(T.DecimalType(31, 0))
    frac = F.when(carry, e - F.lit(100_000_000)).otherwise(e)
    text = F.concat(whole.cast("string"), F.lit("."), F.lpad(frac.cast("string"), 8, "0"))
    return F.when(s.isNotNull(), text.cast(PRICE))


# A plain decimal number: optional sign, digits, optional point and digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
