"""SQL expression text for the DuckDB reference queries of the jobs.

Each job whose result plain SQL can state carries a reference query (a
module constant named after what it computes) that the tests run in DuckDB
over the same tables and compare with the job's output.  The reference
queries share no code with the Spark jobs: they decode payloads from the
hex text of the bytes with these helpers, which build ordinary DuckDB
expressions (lists and lambdas, no extensions).
"""

from __future__ import annotations

from stakelens.functions.base58 import ALPHABET

# Last slot of each day: slot 401000000 starts 2026-03-01 00:00 UTC, 216000 slots a day.
FIRST_SLOT = 401_000_000
SLOTS_PER_DAY = 216_000


def byte_at(hex_text: str, offset: str | int) -> str:
    """The byte at a 0-based offset of a hex text, as an INTEGER."""
    return f"('0x' || substr({hex_text}, (2 * ({offset}) + 1)::BIGINT, 2))::INTEGER"


def b58_of_hex(hex_text: str) -> str:
    """Base58 text of the bytes whose upper-case hex is ``hex_text``.

    Digits are built little-endian: for each byte, every digit is
    multiplied by 256 with the carry pushed up; leading zero bytes print
    as '1'.
    """
    inner = (
        "list_reduce(acc.d, lambda s, dd: {'d': list_append(s.d, (dd * 256 + s.c) % 58), "
        "'c': (dd * 256 + s.c) // 58}, {'d': []::INTEGER[], 'c': b})"
    )
    digits = (
        f"list_reduce(list_transform(range(length({hex_text}) // 2), lambda i: {byte_at(hex_text, 'i')}), "
        f"lambda acc, b: list_transform([{inner}], lambda r: {{'d': CASE WHEN r.c = 0 THEN r.d "
        "WHEN r.c < 58 THEN list_append(r.d, r.c) "
        "ELSE list_append(list_append(r.d, r.c % 58), r.c // 58) END})[1], "
        "{'d': []::INTEGER[]}).d"
    )
    return (
        f"(repeat('1', length(regexp_extract({hex_text}, '^(00)*')) // 2) || "
        f"array_to_string(list_reverse(list_transform({digits}, lambda d: substr('{ALPHABET}', d + 1, 1))), ''))"
    )


def b58(blob: str) -> str:
    """Base58 text of a BLOB expression."""
    return b58_of_hex(f"hex({blob})")


def key_at(hex_text: str, offset: int) -> str:
    """Base58 text of the 32-byte key at ``offset`` of a hex payload."""
    return b58_of_hex(f"substr({hex_text}, {2 * offset + 1}, 64)")


def hex_of_b58(text: str) -> str:
    """Lower-case hex of the 32 bytes a base58 text decodes to, else NULL.

    Only alphabet characters are accepted and the value, with one zero
    byte per leading '1', must be exactly 32 bytes.
    """
    # Little-endian base-256 limbs of the value, built digit by digit.
    inner = (
        "list_reduce(acc.d, lambda s, dd: {'d': list_append(s.d, (dd * 58 + s.c) % 256), "
        "'c': (dd * 58 + s.c) // 256}, {'d': []::INTEGER[], 'c': v})"
    )
    limbs = (
        f"list_reduce(list_transform(range(length({text})), lambda i: instr('{ALPHABET}', substr({text}, i + 1, 1)) - 1), "
        f"lambda acc, v: list_transform([{inner}], lambda r: {{'d': CASE WHEN r.c = 0 THEN r.d "
        "WHEN r.c < 256 THEN list_append(r.d, r.c) "
        "ELSE list_append(list_append(r.d, r.c % 256), r.c // 256) END})[1], "
        "{'d': []::INTEGER[]}).d"
    )
    ones = f"length(regexp_extract({text}, '^1*'))"
    body = f"array_to_string(list_transform(list_reverse({limbs}), lambda x: lower(printf('%02x', x))), '')"
    full = f"(repeat('00', {ones}) || {body})"
    ok = (
        f"({text} IS NOT NULL AND length({text}) BETWEEN 1 AND 64 "
        f"AND regexp_full_match({text}, '[{ALPHABET}]+'))"
    )
    return f"(CASE WHEN {ok} AND length({full}) = 64 THEN {full} END)"


def uint_le(hex_text: str, offset: int, size: int) -> str:
    """Unsigned little-endian integer of ``size`` bytes as DECIMAL(20,0)."""
    pairs = " || ".join(f"substr({hex_text}, {2 * (offset + i) + 1}, 2)" for i in range(size - 1, -1, -1))
    return f"('0x' || {pairs})::UBIGINT::DECIMAL(20,0)"


def int_le(hex_text: str, offset: int, size: int) -> str:
    """Unsigned little-endian integer of up to 4 bytes as BIGINT."""
    pairs = " || ".join(f"substr({hex_text}, {2 * (offset + i) + 1}, 2)" for i in range(size - 1, -1, -1))
    return f"('0x' || {pairs})::UBIGINT::BIGINT"


def i64_le(hex_text: str, offset: int) -> str:
    """Signed two's-complement little-endian 64-bit integer as BIGINT."""
    u = f"{uint_le(hex_text, offset, 8)}::HUGEINT"
    return f"(CASE WHEN {u} >= 9223372036854775808 THEN {u} - 18446744073709551616 ELSE {u} END)::BIGINT"


def program(role: str) -> str:
    """Scalar subquery: the base58 program id of a role."""
    return f"(SELECT program_id FROM programs WHERE role = '{role}')"


def latest_state(where: str = "TRUE", upto_slot: int | None = None) -> str:
    """CTE body: per address the row with the largest slot, live only.

    Exposes address, owner (base58 as owner_b58), lamports, data, parsed,
    slot and h (upper-case hex of data).
    """
    upto = "" if upto_slot is None else f"WHERE slot <= {upto_slot}"
    return (
        "SELECT address, owner, lamports, data, parsed, slot, hex(data) AS h, "
        f"{b58('owner')} AS owner_b58 FROM ("
        "SELECT *, row_number() OVER (PARTITION BY address ORDER BY slot DESC, written_at DESC) AS rn "
        f"FROM account_states {upto}) WHERE rn = 1 AND lamports <> 0 AND ({where})"
    )


def last_slot_of_day_index(day_index: int) -> int:
    return FIRST_SLOT + (day_index + 1) * SLOTS_PER_DAY - 1
