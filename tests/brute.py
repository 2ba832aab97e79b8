"""Plain-Python versions of the jobs, for checking the Spark plans.

They read the Parquet tables with pyarrow and compute row by row, sharing
no code with the library except the derivation of program addresses
(checked on its own in test_addresses.py) and base58 text.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import struct
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow.parquet as pq

from stakelens.functions.addresses import find_program_address
from stakelens.functions.base58 import decode_text, encode_bytes

POOL_TAG = bytes.fromhex("f19a6d0411b16dbc")


def table(root: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def programs(root: str) -> dict[str, tuple[bytes, str | None]]:
    return {r["role"]: (decode_text(r["program_id"]), r["seed"]) for r in table(root, "programs")}


def live_state(root: str, upto_slot: int | None = None, arrived_before: dt.datetime | None = None) -> dict[bytes, dict]:
    best: dict[bytes, dict] = {}
    for r in table(root, "account_states"):
        if upto_slot is not None and r["slot"] > upto_slot:
            continue
        if arrived_before is not None and r["written_at"].replace(tzinfo=None) >= arrived_before:
            continue
        cur = best.get(r["address"])
        if cur is None or (r["slot"], r["written_at"]) > (cur["slot"], cur["written_at"]):
            best[r["address"]] = r
    return {a: r for a, r in best.items() if r["lamports"] != 0}


def stake_of(parsed: str | None) -> Decimal | None:
    try:
        v = json.loads(parsed)["info"]["stake"]["delegation"]["stake"]
    except (TypeError, KeyError, ValueError):
        return None
    if isinstance(v, str) and v.isdigit() and len(v) <= 20:
        return Decimal(v)
    return None


def price(assets: int, supply: int) -> Decimal | None:
    """Half-up to 20 places, then to 8, in decimal arithmetic."""
    if supply == 0:
        return None
    with localcontext() as ctx:
        ctx.prec = 100
        q20 = (Decimal(assets) / Decimal(supply)).quantize(Decimal("1e-20"), rounding=ROUND_HALF_UP)
        return q20.quantize(Decimal("1e-8"), rounding=ROUND_HALF_UP)


def exact_price(assets: int, supply: int) -> Decimal | None:
    """Half-up to 20 places, then to 8, in integers only."""
    if supply == 0:
        return None
    q, r = divmod(assets * 10**20, supply)
    if 2 * r >= supply:
        q += 1
    q8, r8 = divmod(q, 10**12)
    if 2 * r8 >= 10**12:
        q8 += 1
    return Decimal(f"{q8 // 10**8}.{q8 % 10**8:08d}")


def pool_valuation(root: str, upto_slot: int | None = None, arrived_before: dt.datetime | None = None) -> dict[str, tuple]:
    progs = programs(root)
    pool_prog, stake_prog = progs["pool"][0], progs["stake"][0]
    state = live_state(root, upto_slot, arrived_before)
    sums: dict[bytes, list] = {}
    for a, r in state.items():
        if r["owner"] == stake_prog and len(r["data"]) >= 76:
            key = r["data"][44:76]
            s = stake_of(r["parsed"])
            acc = sums.setdefault(key, [0, 0])
            acc[0] += int(s or 0)
            acc[1] += s is None
    out = {}
    for a, r in state.items():
        d = r["data"]
        if r["owner"] != pool_prog or len(d) < 227 or d[:8] != POOL_TAG:
            continue
        vault, _ = find_program_address(b"sol_vault" + a, pool_prog)
        v = state.get(vault)
        vault_lamports = int(v["lamports"]) if v else 0
        delegated, undelegated = sums.get(a, [0, 0])
        supply = struct.unpack_from("<Q", d, 136)[0]
        assets = vault_lamports + delegated
        out[encode_bytes(a)] = (
            Decimal(vault_lamports), Decimal(delegated), undelegated, Decimal(assets), Decimal(supply),
            exact_price(assets, supply),
        )
    return out


def decode_metadata(d: bytes) -> dict | None:
    """The on-chain metadata record, or None when malformed."""
    try:
        pos = 65
        texts = []
        for _ in range(3):
            (n,) = struct.unpack_from("<I", d, pos)
            raw = d[pos + 4 : pos + 4 + n]
            if len(raw) != n:
                return None
            texts.append(raw.decode("utf-8"))
            pos += 4 + n
        (fee,) = struct.unpack_from("<H", d, pos)
        tag = d[pos + 2]
        pos += 3
        creators = None
        if tag:
            (count,) = struct.unpack_from("<I", d, pos)
            pos += 4
            creators = []
            for i in range(count):
                c = d[pos + 34 * i : pos + 34 * i + 34]
                if len(c) != 34:
                    return None
                creators.append({"address": encode_bytes(c[:32]), "verified": c[32], "share": c[33]})
            pos += 34 * count
        flags = d[pos : pos + 2]
        if len(flags) != 2 or len(d) < 69:
            return None
    except (struct.error, IndexError, UnicodeDecodeError):
        return None
    data = {"name": texts[0].replace("\0", ""), "symbol": texts[1].replace("\0", ""), "uri": texts[2].replace("\0", ""),
            "sellerFeeBasisPoints": fee}
    if creators is not None:
        data["creators"] = creators
    return {"key": 4, "updateAuthority": encode_bytes(d[1:33]), "mint": encode_bytes(d[33:65]), "data": data,
            "primarySaleHappened": flags[0], "isMutable": flags[1], "_uri": texts[2].replace("\0", "")}


def parse_json_text(body: str | None):
    """('invalid' | 'object' | 'other', value)."""
    if body is None:
        return "invalid", None
    text = body.strip(" \t\n\r")
    if text.startswith("﻿"):
        text = text[1:].strip(" \t\n\r")

    def no_constants(name):
        raise ValueError(name)

    try:
        value = json.loads(text, parse_constant=no_constants)
    except (ValueError, RecursionError):
        return "invalid", None
    return ("object" if isinstance(value, dict) else "other"), value


def active_pool_mints(root: str, state: dict, progs: dict) -> list[str]:
    out = []
    for role in ("stake_pool_standard", "stake_pool_second"):
        pid = progs[role][0]
        for r in state.values():
            if r["owner"] != pid:
                continue
            kind, v = parse_json_text(r["parsed"])
            account_type = 0
            if kind == "object" and v.get("accountType") is not None:
                try:
                    account_type = int(v["accountType"])
                except (TypeError, ValueError):
                    account_type = 0
            if account_type == 1 and isinstance(v.get("poolMint"), str):
                out.append(v["poolMint"])
    return out


def resolve_metadata(root: str) -> dict[str, tuple[str, dict | None]]:
    progs = programs(root)
    state = live_state(root)
    meta_prog = progs["metadata"][0]
    mints = set(active_pool_mints(root, state, progs))
    for r in state.values():
        if r["owner"] == progs["dst"][0] and len(r["data"]) >= 204:
            mints.add(encode_bytes(r["data"][8:40]))
    docs = {}
    for r in table(root, "offchain_docs"):
        docs.setdefault(r["uri"], r)
    legacy = {}
    for r in sorted(table(root, "legacy_entries"), key=lambda e: e["pos"]):
        kind, v = parse_json_text(r["entry"])
        if kind == "object" and isinstance(v.get("address"), str):
            legacy.setdefault(v["address"], v)
    out = {}
    for mint in mints:
        key = decode_text(mint)
        chain = None
        if key is not None:
            address, _ = find_program_address(b"metadata" + meta_prog + key, meta_prog)
            acc = state.get(address)
            record = decode_metadata(acc["data"]) if acc is not None and acc["owner"] == meta_prog else None
            doc = docs.get(record["_uri"]) if record else None
            if doc is not None and doc["error"] is None and doc["body"] is not None:
                kind, value = parse_json_text(doc["body"])
                if kind != "invalid":
                    chain = {k: v for k, v in record.items() if k != "_uri"}
                    if kind == "object":
                        chain.update(value)
                    chain.pop("decimals", None)
                    mint_acc = state.get(key)
                    if mint_acc is not None:
                        try:
                            dec = json.loads(mint_acc["parsed"])["info"]["decimals"]
                        except (TypeError, KeyError, ValueError):
                            dec = None
                        if isinstance(dec, int) and not isinstance(dec, bool):
                            chain["decimals"] = dec
        if chain is not None:
            out[mint] = ("chain", chain)
        elif mint in legacy:
            out[mint] = ("legacy", legacy[mint])
        else:
            out[mint] = ("none", None)
    return out


FIRST_SLOT, SLOTS_PER_DAY = 401_000_000, 216_000


def log_days(root: str) -> list[tuple[dt.date, int]]:
    """(day, its last slot) of every UTC day from the log's first slot to its last."""
    slots = [r["slot"] for r in table(root, "account_states")]
    days = range((min(slots) - FIRST_SLOT) // SLOTS_PER_DAY, (max(slots) - FIRST_SLOT) // SLOTS_PER_DAY + 1)
    return [(dt.date(2026, 3, 1) + dt.timedelta(days=d), FIRST_SLOT + (d + 1) * SLOTS_PER_DAY - 1) for d in days]


def asset_flows(root: str) -> set[tuple]:
    """Each pool's daily flows, from two whole states a day."""
    progs = programs(root)
    pool_prog, stake_prog = progs["pool"][0], progs["stake"][0]

    def stakes(state: dict) -> dict[bytes, tuple[bytes, int]]:
        return {a: (r["data"][44:76], int(stake_of(r["parsed"]) or 0)) for a, r in state.items() if r["owner"] == stake_prog and len(r["data"]) >= 76}

    out, before = set(), {}
    for day, slot in log_days(root):
        now = live_state(root, slot)
        held, holds = stakes(before), stakes(now)
        for pool, r in now.items():
            if r["owner"] != pool_prog or len(r["data"]) < 227 or r["data"][:8] != POOL_TAG:
                continue
            vault, _ = find_program_address(b"sol_vault" + pool, pool_prog)
            vaults = [int(s[vault]["lamports"]) if vault in s else 0 for s in (before, now)]
            old = {a: n for a, (p, n) in held.items() if p == pool}
            new = {a: n for a, (p, n) in holds.items() if p == pool}
            flows = (
                vaults[0] + sum(old.values()), vaults[1] - vaults[0], sum(n for a, n in new.items() if a not in old),
                sum(n for a, n in old.items() if a not in new), sum(n - old[a] for a, n in new.items() if a in old), vaults[1] + sum(new.values()),
            )
            out.add((day, encode_bytes(pool), *map(Decimal, flows)))
        before = now
    return out


def registry_entries(root: str, slot: int) -> dict[tuple[str, str], object]:
    """What the registries hold at a slot, by dataset and address."""
    progs, state = programs(root), live_state(root, slot)
    out = {}
    for a, r in state.items():
        d = r["data"]
        if r["owner"] == progs["dst"][0] and len(d) >= 204:
            dst, _ = find_program_address(b"dst_info" + d[8:40], progs["dst"][0])
            director = state.get(find_program_address(b"director" + dst, progs["director"][0])[0])
            led = director is not None and director["owner"] == progs["director"][0] and len(director["data"]) >= 48
            out["dst_registry", encode_bytes(a)] = (d[8:204], director["data"][8:48] if led else None)
        for role, name in (("stake_pool_standard", "stake_pools_standard"), ("stake_pool_second", "stake_pools_second")):
            kind, v = parse_json_text(r["parsed"])
            if r["owner"] == progs[role][0] and kind == "object" and v.get("accountType") == 1:
                out[name, encode_bytes(a)] = v
    return out


def registry_changes(root: str) -> set[tuple]:
    """Entries that differ between two whole snapshots, for each day."""
    out, before = set(), {}
    for day, slot in log_days(root):
        now = registry_entries(root, slot)
        for key in before.keys() | now.keys():
            if before.get(key) != now.get(key):
                change = "added" if key not in before else "removed" if key not in now else "changed"
                out.add((day, *key, change))
        before = now
    return out


def registry_lines(root: str) -> dict[tuple[str, str], dict]:
    """The published object of every registry row, by dataset and address."""
    resolved = resolve_metadata(root)
    state, progs = live_state(root), programs(root)
    out = {}
    for (dataset, address), entry in registry_entries(root, 2**62).items():
        if dataset != "dst_registry":
            source, metadata = resolved.get(entry.get("poolMint"), ("none", None))
            out[dataset, address] = entry | {"stakePool": address} | ({} if source == "none" else {"metadata": metadata})
            continue
        d, led = entry
        keys = {name: encode_bytes(d[i : i + 32]) for name, i in (("tokenMint", 0), ("operator", 32), ("partner", 64), ("vsolReserves", 96), ("pendingOperator", 164))}
        fees = ("lifetimeOperatorFees", "unclaimedOperatorFees", "lifetimePartnerFees", "unclaimedPartnerFees")
        amounts = {name: str(n) for name, n in zip(fees, struct.unpack_from("<4Q", d, 128), strict=True)}
        dst, _ = find_program_address(b"dst_info" + d[:32], progs["dst"][0])
        row = {
            "address": address,
            "data": keys | amounts | {"bump": d[160], "baseFee": d[161], "operatorFee": int.from_bytes(d[162:164], "big")},
            "directorAddress": encode_bytes(find_program_address(b"director" + dst, progs["director"][0])[0]),
            "metadata": {k: v for k, v in (resolved[keys["tokenMint"]][1] or {}).items() if k != "createdOn"},
        }
        if led is not None:
            row["director"] = {"stakeTarget": encode_bytes(led[:32]), "lastUpdatedAt": str(int.from_bytes(led[32:40], "little", signed=True))}
        out[dataset, address] = row
    assert len(out) <= len(state)
    return out
