"""Liquidity-pool valuation: what is one LP share of each pool worth?

assets = live balance of the pool's derived vault + exact delegated stake of
the live stake accounts whose controlling key (bytes 44..75) is the pool;
price = assets / total_lp_tokens (see :mod:`stakelens.functions.decimals`).

Plan shape: three narrow latest-state aggregations (pool records, stake
accounts, vault accounts) and two joins against per-pool tables.  Stake is
summed per pool with a partial aggregate before its shuffle, so a pool that
holds a large share of all stake accounts costs one row per map task.  The
vault lookup is a semi-join of the log's narrow columns against the derived
vault keys; AQE broadcasts the keys when their measured size allows.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.functions.addresses import derive_address
from stakelens.functions.decimals import ASSETS, U64, share_price
from stakelens.operators.decode import is_pool_record, pool_fields, stake_fields
from stakelens.session import materialize
from stakelens.sources.accounts import latest_state
from stakelens.sources.programs import Programs


def _zero(t=U64):
    return F.lit(Decimal(0)).cast(t)


def pool_records(log: DataFrame, programs: Programs, upto_slot=None) -> DataFrame:
    """Live pool records (tag and size checked) with their decoded fields."""
    data = F.col("data")
    owners = [programs.id("pool")]
    state = latest_state(
        log,
        {"data": F.when(is_pool_record(data), data)},
        owners=owners,
        upto_slot=upto_slot,
    ).where(F.col("data").isNotNull())
    return state.select("address", *[e.alias(k) for k, e in pool_fields(F.col("data")).items()])


def stake_accounts(log: DataFrame, programs: Programs, upto_slot=None) -> DataFrame:
    """Live stake accounts with at least 76 bytes: address, pool, stake, delegated.

    The pool key and stake are decoded per version before the shuffle, so
    the payload and JSON never travel.
    """
    fields = stake_fields(F.col("data"), F.col("parsed"))
    owners = [programs.id("stake")]
    state = latest_state(log, fields, owners=owners, upto_slot=upto_slot)
    return state.where(F.col("has_pool_key")).select(
        "address", "pool", "stake", F.col("stake").isNotNull().alias("delegated")
    )


def sum_delegated_stake(stakes: DataFrame) -> DataFrame:
    """Per controlling key: exact delegated sum, accounts adding 0, accounts."""
    return stakes.groupBy("pool").agg(
        F.sum(F.coalesce("stake", _zero())).cast(ASSETS).alias("delegated"),
        F.count(F.when(F.col("stake").isNull(), 1)).alias("undelegated_accounts"),
        F.count(F.lit(1)).alias("stake_accounts"),
    )


def with_vault_keys(pools: DataFrame, programs: Programs, lp_mint: bool = False) -> DataFrame:
    """Adds the derived vault (and optionally LP-mint) address and bump."""
    program = programs.id("pool")
    out = pools.withColumn("_vault", derive_address(program, programs.seed("pool", "sol_vault"), F.col("address")))
    out = out.withColumns({"vault": F.col("_vault.address"), "vault_bump": F.col("_vault.bump")}).drop("_vault")
    if lp_mint:
        lp_program = programs.ids.get("pool_lp_mint", program)
        out = out.withColumn(
            "_lp", derive_address(lp_program, programs.seed("pool_lp_mint", "lp_mint"), F.col("address"))
        )
        out = out.withColumns(
            {"lp_mint_key": F.col("_lp.address"), "lp_mint_bump": F.col("_lp.bump")}
        ).drop("_lp")
    return out


def account_lookup(log: DataFrame, keys: DataFrame, key_col: str, upto_slot=None, values=None) -> DataFrame:
    """Live state of just the addresses in ``keys[key_col]``.

    ``values`` are computed per version (default: the payload length), and
    only they and the narrow columns meet the deduplicated keys: a semi-join
    that has to shuffle the log moves no payload and no JSON.
    """
    wanted = keys.select(F.col(key_col).alias("address")).where(F.col("address").isNotNull()).distinct()
    if values is None:
        values = {"data_len": F.length("data").cast("int")}
    if upto_slot is not None:
        log = log.where(F.col("slot") <= upto_slot)
    narrow = log.select("address", "slot", "written_at", "owner", "lamports", *[e.alias(k) for k, e in values.items()])
    return latest_state(narrow.join(wanted, "address", "left_semi"), {k: F.col(k) for k in values})


def pool_assets(pools: DataFrame, vault_state: DataFrame, delegated: DataFrame) -> DataFrame:
    """One row per pool: vault lamports (0 if missing), delegated, assets."""
    v = vault_state.select(F.col("address").alias("vault"), F.col("lamports").alias("_vault_lamports"))
    d = delegated.select(
        F.col("pool").alias("address"), F.col("delegated").alias("_delegated"), "undelegated_accounts"
    )
    out = pools.join(v, "vault", "left").join(d, "address", "left")
    vault_lamports = F.coalesce("_vault_lamports", _zero()).cast(U64)
    delegated_sum = F.coalesce("_delegated", _zero(ASSETS)).cast(ASSETS)
    return out.select(
        F.col("address").alias("pool"),
        vault_lamports.alias("vault_lamports"),
        delegated_sum.alias("delegated"),
        F.coalesce("undelegated_accounts", F.lit(0)).cast("bigint").alias("undelegated_accounts"),
        (vault_lamports + delegated_sum).cast(ASSETS).alias("assets"),
        F.col("total_lp_tokens").cast(U64).alias("total_lp_tokens"),
    )


def with_share_price(assets: DataFrame) -> DataFrame:
    return assets.withColumn("price", share_price(F.col("assets"), F.col("total_lp_tokens")))


def valuation_state(log: DataFrame, programs: Programs, upto_slot=None, payload_of: Iterable[bytes] = ()) -> DataFrame:
    """Live pool-program and stake-program accounts with what valuation
    needs of them, decoded before one aggregation over the log.

    lp: LP supply of a pool record (pool program, tag, size); stake_pool
    and stake: controlling key and exact stake of a stake account (stake
    program, at least 76 bytes).  Jobs that also need the accounts of other
    programs name those in ``payload_of``: their accounts are kept too, and
    columns data and parsed hold their payload and JSON.
    """
    pool_prog, stake_prog = programs.id("pool"), programs.id("stake")
    data = F.col("data")
    is_pool = (F.col("owner") == F.lit(bytearray(pool_prog))) & is_pool_record(data)
    stake = stake_fields(data, F.col("parsed"))
    is_stake = (F.col("owner") == F.lit(bytearray(stake_prog))) & stake["has_pool_key"]
    values = {
        "lp": F.when(is_pool, pool_fields(data)["total_lp_tokens"]),
        "stake_pool": F.when(is_stake, stake["pool"]),
        "stake": F.when(is_stake, stake["stake"]),
    }
    others = list(payload_of)
    if others:
        whole = F.col("owner").isin([F.lit(bytearray(o)) for o in others])
        values |= {c: F.when(whole, F.col(c)) for c in ("data", "parsed")}
    owners = list(dict.fromkeys([pool_prog, stake_prog, *others]))
    return latest_state(log, values, owners=owners, upto_slot=upto_slot)


#: What valuation needs of an account version besides its slot.
NARROW = ["written_at", "lamports", "lp", "stake_pool", "stake"]


def narrow_versions(versions: DataFrame, programs: Programs) -> DataFrame:
    """address, slot and NARROW of every version, decoded without a shuffle.

    lp: LP supply of a live pool record; stake_pool and stake: controlling key
    and exact stake (null if unreadable) of a live stake account.
    """
    data = F.col("data")
    live = F.col("lamports") != 0
    is_pool = live & (F.col("owner") == F.lit(bytearray(programs.id("pool")))) & is_pool_record(data)
    stake = stake_fields(data, F.col("parsed"))
    is_stake = live & (F.col("owner") == F.lit(bytearray(programs.id("stake")))) & stake["has_pool_key"]
    return versions.select(
        "address",
        "slot",
        "written_at",
        "lamports",
        F.when(is_pool, pool_fields(data)["total_lp_tokens"]).alias("lp"),
        F.when(is_stake, stake["pool"]).alias("stake_pool"),
        F.when(is_stake, stake["stake"]).alias("stake"),
    )


def pool_valuation(log: DataFrame, programs: Programs, upto_slot=None, state: DataFrame | None = None) -> DataFrame:
    """Assets and share price of every live pool record (binary pool key).

    The state of the pool and stake programs' accounts is built once and
    stored (:func:`stakelens.session.materialize`); pool records and stake
    sums read it.  A caller that has stored :func:`valuation_state` already
    passes it as ``state``.  Vault balances come from the versions of just
    the derived vault addresses.
    """
    if state is None:
        state = materialize(valuation_state(log, programs, upto_slot))
    pools = with_vault_keys(
        state.where(F.col("lp").isNotNull()).select("address", F.col("lp").alias("total_lp_tokens")), programs
    )
    vaults = account_lookup(log, pools, "vault", upto_slot, values={}).select("address", "lamports")
    stakes = state.where(F.col("stake_pool").isNotNull()).select(
        "address", F.col("stake_pool").alias("pool"), "stake"
    )
    return with_share_price(pool_assets(pools, vaults, sum_delegated_stake(stakes)))


def value_one_pool(log: DataFrame, programs: Programs, pool: bytes | None = None) -> DataFrame:
    """Assets and share price of one live pool (default: the one with the
    largest LP supply, then the smallest key); fails if it isn't there."""
    records = pool_records(log, programs).select("address", "total_lp_tokens")
    if pool is not None:
        records = records.where(F.col("address") == F.lit(bytearray(pool)))
    chosen = records.orderBy(F.desc("total_lp_tokens"), "address").first()
    if chosen is None:
        raise ValueError("no live pool record" + ("" if pool is None else " at the given key"))
    one = materialize(with_vault_keys(log.sparkSession.createDataFrame([chosen], records.schema), programs))
    vault = account_lookup(log, one, "vault", values={}).select("address", "lamports")
    stakes = stake_accounts(log, programs).where(F.col("pool") == F.lit(chosen["address"]))
    return with_share_price(pool_assets(one, vault, sum_delegated_stake(stakes)))
