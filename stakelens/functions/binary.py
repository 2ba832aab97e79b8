"""Native column expressions that read fixed fields out of binary payloads.

Every reader works on the payload's hex text (computed once per row), so
the whole decoder stays inside whole-stage codegen: a little-endian
integer is its byte pairs reordered and passed through ``conv``.  Offsets
are 0-based like the layouts they come from.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

U64 = T.DecimalType(20, 0)


def _pairs(h: Column, offset: int, size: int, little_endian: bool) -> Column:
    order = range(size - 1, -1, -1) if little_endian else range(size)
    return F.concat(*[F.substring(h, 2 * (offset + i) + 1, 2) for i in order])


def unsigned(h: Column, offset: int, size: int, little_endian: bool = True) -> Column:
    """Unsigned integer of ``size`` bytes as a decimal string (exact to 64 bits)."""
    return F.conv(_pairs(h, offset, size, little_endian), 16, 10)


def u8(h: Column, offset: int) -> Column:
    return unsigned(h, offset, 1).cast("int")


def u16(h: Column, offset: int, little_endian: bool = True) -> Column:
    return unsigned(h, offset, 2, little_endian).cast("int")


def u32(h: Column, offset: int) -> Column:
    return unsigned(h, offset, 4).cast("bigint")


def u64(h: Column, offset: int) -> Column:
    return unsigned(h, offset, 8).cast(U64)


def i64(h: Column, offset: int) -> Column:
    """Signed two's-complement 64-bit little-endian integer."""
    return F.conv(_pairs(h, offset, 8, True), 16, -10).cast("bigint")


def key_at(data: Column | str, offset: int, size: int = 32) -> Column:
    """Raw bytes ``offset .. offset+size-1`` of a binary column."""
    data = F.col(data) if isinstance(data, str) else data
    return F.substring(data, offset + 1, size)


def hex_at(h: Column, offset: int, size: int) -> Column:
    """Lower-case hex of a byte range."""
    return F.lower(F.substring(h, 2 * offset + 1, 2 * size))


def has_prefix(data: Column | str, offset: int, pattern: bytes) -> Column:
    """True when the payload holds ``pattern`` at ``offset`` exactly."""
    data = F.col(data) if isinstance(data, str) else data
    return (F.length(data) >= offset + len(pattern)) & (
        F.substring(data, offset + 1, len(pattern)) == F.lit(bytearray(pattern))
    )
