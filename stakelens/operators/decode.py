"""Decoders from raw account payloads to typed columns.

Each decoder is a single ``select`` of native expressions over the payload's
hex text, so it runs inside whole-stage codegen and can be applied to every
version of an account *before* the latest-state shuffle (the shuffle then
carries decoded fields instead of whole payloads).  Keys stay binary; a
nullable ``error`` column marks rows whose payload cannot be decoded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stakelens.functions.binary import hex_at, i64, key_at, u8, u16, u32, u64, unsigned
from stakelens.functions.jsontext import whole_json
from stakelens.sources.programs import POOL_TAG

SHORT = "short payload"
MALFORMED = "malformed"

DST_SIZE = 204
DIRECTOR_SIZE = 48
POOL_SIZE = 227
STAKE_MIN_SIZE = 76
STAKE_POOL_KEY_OFFSET = 44


def _guarded(ok: Column, fields: dict[str, Column], error: str) -> dict[str, Column]:
    out = {name: F.when(ok, expr) for name, expr in fields.items()}
    out["error"] = F.when(~ok, F.lit(error))
    return out


def dst_fields(data: Column, operator_fee_little_endian: bool = False) -> dict[str, Column]:
    """The twelve fields of a directed-stake-token record (204 bytes).

    ``operator_fee`` is stored big-endian, unlike the u64 fields, and is read
    that way unless ``operator_fee_little_endian`` is set.
    """
    h = F.hex(data)
    fields = {
        "token_mint": key_at(data, 8),
        "operator": key_at(data, 40),
        "partner": key_at(data, 72),
        "vsol_reserves": key_at(data, 104),
        "lifetime_operator_fees": u64(h, 136),
        "unclaimed_operator_fees": u64(h, 144),
        "lifetime_partner_fees": u64(h, 152),
        "unclaimed_partner_fees": u64(h, 160),
        "bump": u8(h, 168),
        "base_fee": u8(h, 169),
        "operator_fee": u16(h, 170, little_endian=operator_fee_little_endian),
        "pending_operator": key_at(data, 172),
    }
    return _guarded(F.length(data) >= DST_SIZE, fields, SHORT)


def director_fields(data: Column) -> dict[str, Column]:
    """Director record: 8 header bytes, stake target key, i64 update time."""
    h = F.hex(data)
    fields = {"stake_target": key_at(data, 8), "last_updated_at": i64(h, 40)}
    return _guarded(F.length(data) >= DIRECTOR_SIZE, fields, SHORT)


def is_pool_record(data: Column) -> Column:
    """Pool record: the pool type tag and at least 227 bytes."""
    return (F.length(data) >= POOL_SIZE) & (F.substring(data, 1, 8) == F.lit(bytearray(POOL_TAG)))


def pool_fields(data: Column) -> dict[str, Column]:
    """The sixteen fields of a liquidity-pool record."""
    h = F.hex(data)
    return {
        "authority": key_at(data, 8),
        "sol_vault": key_at(data, 40),
        "lp_mint": key_at(data, 72),
        "manager_fee_account": key_at(data, 104),
        "total_lp_tokens": u64(h, 136),
        "total_accrued_fees": u64(h, 144),
        "total_deactivating_stake": u64(h, 152),
        "fee_max": u32(h, 160),
        "fee_min": u32(h, 164),
        "min_sol_for_min_fee": u64(h, 168),
        "manager_fee_pct": u8(h, 176),
        "bump": u8(h, 177),
        "sol_vault_bump": u8(h, 178),
        "sol_vault_lamports": u64(h, 179),
        "sol_vault_lamports_cap": u64(h, 187),
        "reserved": hex_at(h, 195, 32),
    }


def stake_fields(data: Column, parsed: Column) -> dict[str, Column]:
    """Controlling key at byte 44 and the exact delegated stake.

    The stake is the parsed path info.stake.delegation.stake read as an
    unsigned integer; anything else (missing level, JSON null, bad JSON,
    non-integer text) is null.
    """
    raw = F.get_json_object(whole_json(parsed), "$.info.stake.delegation.stake")
    stake = F.when(raw.rlike(r"^0*[0-9]{1,20}\z"), F.regexp_replace(raw, "^0+(?=[0-9])", "")).try_cast(T.DecimalType(20, 0))
    ok = F.length(data) >= STAKE_MIN_SIZE
    return {
        "pool": F.when(ok, key_at(data, STAKE_POOL_KEY_OFFSET)),
        "stake": stake,
        "has_pool_key": ok,
    }


# Token metadata records hold variable-length parts, so each offset depends
# on the previous length.  The offsets are computed as longs in stages and
# checked against the payload length before anything is sliced.

_CREATORS_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("address", T.BinaryType()),
            T.StructField("verified", T.IntegerType()),
            T.StructField("share", T.IntegerType()),
        ]
    )
)


def _clamp_int(x: Column) -> Column:
    return F.least(x, F.lit(2**31 - 1)).cast("int")


def _le_hex(raw: Column, size: int) -> Column:
    """Reorders the hex text of ``size`` little-endian bytes to big-endian."""
    return F.concat(*[F.substring(raw, 2 * i + 1, 2) for i in range(size - 1, -1, -1)])


def metadata_columns(df, data: str = "data"):
    """Adds the decoded token-metadata fields and ``error`` to ``df``.

    Layout: u8 key (reported as 4), update authority at 1, mint at 33, then
    name, symbol and uri (u32 length + UTF-8 bytes), u16 seller fee, an
    optional creator list (tag byte, u32 count, 34 bytes each), and two u8
    flags.  Later bytes are ignored.  A length or count that runs past the
    payload, or text that is not UTF-8, makes every field null and sets
    ``error`` to 'malformed'.

    Each variable offset is its own column and every read slices the payload
    once, so the generated code stays small.
    """
    d = F.col(data)
    df = df.withColumn("_n", F.length(d).cast("bigint"))
    n = F.col("_n")
    bad = F.lit(1 << 40)

    def read_len(name: str, off: str) -> None:
        nonlocal df
        raw = F.hex(F.substring(d, _clamp_int(F.col(off) + 1), 4))
        df = df.withColumn(
            name, F.when(F.col(off) + 4 <= n, F.conv(_le_hex(raw, 4), 16, 10).cast("bigint")).otherwise(bad)
        )

    def read_text(name: str, off: str, length: str) -> None:
        nonlocal df
        pos = _clamp_int(F.least(F.col(off) + 5, n + 1))
        size = F.greatest(F.least(F.col(length), n), F.lit(0)).cast("int")
        df = df.withColumn(name, F.substring(d, pos, size).cast("string"))

    df = df.withColumn("_o_name", F.lit(65).cast("bigint"))
    read_len("_l_name", "_o_name")
    df = df.withColumn("_o_symbol", F.col("_o_name") + 4 + F.col("_l_name"))
    read_len("_l_symbol", "_o_symbol")
    df = df.withColumn("_o_uri", F.col("_o_symbol") + 4 + F.col("_l_symbol"))
    read_len("_l_uri", "_o_uri")
    df = df.withColumn("_o_fee", F.col("_o_uri") + 4 + F.col("_l_uri"))
    df = df.withColumn("_tail", F.hex(F.substring(d, _clamp_int(F.col("_o_fee") + 1), 3)))
    df = df.withColumn(
        "_tag", F.when(F.col("_o_fee") + 3 <= n, F.conv(F.substring("_tail", 5, 2), 16, 10).cast("int"))
    )
    df = df.withColumn("_o_count", F.col("_o_fee") + 3)
    read_len("_count_raw", "_o_count")
    df = df.withColumn("_count", F.when(F.col("_tag") > 0, F.col("_count_raw")).otherwise(F.lit(0).cast("bigint")))
    df = df.withColumn(
        "_o_flags",
        F.when(F.col("_tag") > 0, F.col("_o_fee") + 7 + 34 * F.col("_count")).otherwise(F.col("_o_fee") + 3),
    )
    df = df.withColumn("_flags", F.hex(F.substring(d, _clamp_int(F.col("_o_flags") + 1), 2)))
    read_text("_name", "_o_name", "_l_name")
    read_text("_symbol", "_o_symbol", "_l_symbol")
    read_text("_uri", "_o_uri", "_l_uri")
    fits = (n >= 69) & (F.col("_o_flags") + 2 <= n) & F.col("_tag").isNotNull()
    df = df.withColumn("_fits", F.coalesce(fits, F.lit(False)))
    ok = (
        F.col("_fits")
        & F.is_valid_utf8(F.col("_name"))
        & F.is_valid_utf8(F.col("_symbol"))
        & F.is_valid_utf8(F.col("_uri"))
    )
    # The always-true partition-id term makes this projection nondeterministic
    # for the optimizer, so a later filter on ``error`` is not pushed down and
    # re-expanded through every chained offset above.
    barrier = F.spark_partition_id() >= 0
    df = df.withColumn("_ok", F.coalesce(ok, F.lit(False)) & barrier)
    # Creator count is only trusted once the whole list is known to fit.
    count = F.when(F.col("_ok"), F.col("_count")).otherwise(F.lit(0).cast("bigint"))
    df = df.withColumn("_n_creators", count)

    def creator(i: Column) -> Column:
        start = F.col("_o_fee") + 7 + 34 * i
        raw = F.substring(d, _clamp_int(start + 1), 34)
        return F.struct(
            F.substring(raw, 1, 32).alias("address"),
            F.conv(F.hex(F.substring(raw, 33, 1)), 16, 10).cast("int").alias("verified"),
            F.conv(F.hex(F.substring(raw, 34, 1)), 16, 10).cast("int").alias("share"),
        )

    creators = F.when(F.col("_tag") == 0, F.lit(None).cast(_CREATORS_TYPE)).otherwise(
        F.when(F.col("_n_creators") == 0, F.array().cast(_CREATORS_TYPE)).otherwise(
            F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("_n_creators") - 1), creator)
        )
    )
    fields = {
        "key": F.lit(4),
        "update_authority": key_at(d, 1),
        "mint": key_at(d, 33),
        "name": F.col("_name"),
        "symbol": F.col("_symbol"),
        "uri": F.col("_uri"),
        "seller_fee_basis_points": F.conv(_le_hex(F.substring("_tail", 1, 4), 2), 16, 10).cast("int"),
        "creators": creators,
        "primary_sale_happened": F.conv(F.substring("_flags", 1, 2), 16, 10).cast("int"),
        "is_mutable": F.conv(F.substring("_flags", 3, 2), 16, 10).cast("int"),
    }
    out = {k: F.when(F.col("_ok"), v) for k, v in fields.items()}
    out["error"] = F.when(~F.col("_ok"), F.lit(MALFORMED))
    df = df.withColumns(out)
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def strip_nul(col: Column | str) -> Column:
    """The string with every U+0000 removed, nothing else changed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, "\u0000", "")


__all__ = [
    "dst_fields",
    "director_fields",
    "pool_fields",
    "is_pool_record",
    "stake_fields",
    "metadata_columns",
    "strip_nul",
    "unsigned",
]
