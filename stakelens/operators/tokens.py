"""Token-side accounts: directed-stake tokens, directors, metadata, stake pools.

All keys stay binary here.  Every job of this side starts from one shared
live state (:func:`token_state`), so a plan shuffles the log once however
many kinds of account it reads.  Address derivation runs on the decoded,
deduplicated rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.functions.addresses import derive_address
from stakelens.functions.base58 import from_base58, to_base58
from stakelens.functions.jsontext import whole_json
from stakelens.operators.decode import director_fields, dst_fields, metadata_columns
from stakelens.operators.valuation import account_lookup
from stakelens.sources.accounts import latest_state
from stakelens.sources.programs import STAKE_POOL_ROLES, Programs


def token_owners(programs: Programs, roles: list[str] | None = None) -> list[bytes]:
    """Ids of the programs in ``roles``; by default of all on the token side."""
    if roles is None:
        roles = ["dst", "director", "metadata", *[r for r in STAKE_POOL_ROLES if r in programs.ids]]
    return list(dict.fromkeys(programs.id(r) for r in roles))


def token_state(
    log: DataFrame, programs: Programs, roles: list[str] | None = None, state: DataFrame | None = None
) -> DataFrame:
    """The live state every token-side job starts from, in one aggregation.

    Per live account of the DST, director, metadata and stake-pool
    programs: slot, owner, lamports, payload and parsed JSON.  Versions of
    other owners are shuffled without payload and JSON.  Jobs
    share this one DataFrame (stored once per plan by the caller).  A job
    about fewer kinds of account passes just their ``roles``.  A stored
    ``state`` that holds these accounts with their payload is read instead of
    the log.
    """
    owners = token_owners(programs, roles)
    if state is not None:
        owned = state.where(F.col("owner").isin([F.lit(bytearray(o)) for o in owners]))
        return owned.select("address", "slot", "owner", "lamports", "data", "parsed")
    values = {"data": F.col("data"), "parsed": F.col("parsed")}
    return latest_state(log, values, owners=owners)


def _owned(state: DataFrame, programs: Programs, role: str) -> DataFrame:
    return state.where(F.col("owner") == F.lit(bytearray(programs.id(role))))


def dst_accounts(state: DataFrame, programs: Programs, operator_fee_little_endian: bool = False) -> DataFrame:
    """Live accounts of the DST program with their twelve decoded fields."""
    values = dst_fields(F.col("data"), operator_fee_little_endian)
    return _owned(state, programs, "dst").select("address", *[e.alias(k) for k, e in values.items()])


def director_accounts(state: DataFrame, programs: Programs) -> DataFrame:
    """Live accounts of the director program: stake target and update time."""
    values = director_fields(F.col("data"))
    return _owned(state, programs, "director").select("address", *[e.alias(k) for k, e in values.items()])


def metadata_accounts(state: DataFrame, programs: Programs) -> DataFrame:
    """Live accounts of the metadata program, decoded."""
    return metadata_columns(_owned(state, programs, "metadata").select("address", "data")).drop("data")


def with_dst_keys(dsts: DataFrame, programs: Programs) -> DataFrame:
    """Adds ``dst_address`` (derived from the mint, wherever the account sits)
    and ``director_address`` (derived from that DST address)."""
    dst_prog, dir_prog = programs.id("dst"), programs.id("director")
    out = dsts.withColumn(
        "dst_address",
        derive_address(dst_prog, programs.seed("dst", "dst_info"), F.col("token_mint"))["address"],
    )
    return out.withColumn(
        "director_address",
        derive_address(dir_prog, programs.seed("director", "director"), F.col("dst_address"))["address"],
    )


def join_directors(dsts: DataFrame, directors: DataFrame) -> DataFrame:
    """Adds the decoded director found at each DST's director address.

    Only directors that decode (at least 48 bytes) count; the director
    address is kept either way.
    """
    found = directors.where(F.col("error").isNull()).select(
        F.col("address").alias("director_address"), "stake_target", "last_updated_at"
    )
    out = dsts.join(found, "director_address", "left")
    return out.withColumn("has_director", F.col("stake_target").isNotNull())


def metadata_address(programs: Programs, mint) -> object:
    """Column: the metadata account address derived for a binary mint."""
    meta = programs.id("metadata")
    return derive_address(meta, programs.seed("metadata", "metadata"), meta, mint)


def stake_pool_fields(parsed: Column) -> dict[str, Column]:
    """accountType (0 when absent, null or not an object), poolMint and the whole
    object of a stake pool's parsed JSON."""
    parsed = whole_json(parsed)
    is_object = F.json_object_keys(parsed).isNotNull()
    mint_type = F.schema_of_variant(F.try_variant_get(F.try_parse_json(parsed), "$.poolMint", "variant"))
    account_type = F.when(is_object, F.get_json_object(parsed, "$.accountType").try_cast("int"))
    return {
        "account_type": F.coalesce(account_type, F.lit(0)),
        "pool_mint": F.when(is_object & (mint_type == "STRING"), F.get_json_object(parsed, "$.poolMint")),
        "fields": F.when(is_object, parsed),
    }


def stake_pool_accounts(state: DataFrame, programs: Programs) -> DataFrame:
    """Live accounts of both stake-pool programs, flattened.

    program is the role; account_type is the parsed accountType (0 when
    absent, null or not an object); pool_mint the parsed poolMint; fields the
    parsed JSON as given when it is an object.
    """
    roles = [r for r in STAKE_POOL_ROLES if r in programs.ids]
    values = stake_pool_fields(F.col("parsed"))
    # Two roles may share one program id; each role gets its row.
    by_role = None
    for r in roles:
        part = _owned(state, programs, r).select(
            F.lit(r).alias("program"), F.col("address").alias("stake_pool"), *[e.alias(k) for k, e in values.items()]
        )
        by_role = part if by_role is None else by_role.unionByName(part)
    return by_role


def active_stake_pools(flat: DataFrame) -> DataFrame:
    return flat.where(F.col("account_type") == 1)


def referenced_mints(dsts: DataFrame, active_pools: DataFrame) -> DataFrame:
    """Distinct mints referenced by decoded DSTs and active stake pools.

    Output: mint (base58 text as referenced) and mint_key (its 32 bytes, null
    when the text is not a key).  DST mints are already bytes and are only
    encoded; pool mints are text and are only decoded.
    """
    dst = dsts.where(F.col("error").isNull()).select("token_mint").distinct()
    dst = dst.select(to_base58("token_mint").alias("mint"), F.col("token_mint").alias("mint_key"))
    pools = active_pools.where(F.col("pool_mint").isNotNull()).select("pool_mint").distinct()
    pools = pools.select(F.col("pool_mint").alias("mint"), from_base58("pool_mint").alias("mint_key"))
    # A mint named by both sides has the same bytes either way.
    return dst.unionByName(pools).dropDuplicates(["mint"])


def mint_decimals(log: DataFrame, mints: DataFrame) -> DataFrame:
    """found and decimals (parsed info.decimals) of each mint's live account.

    The decimals are read before the keyed semi-join, so no payload or JSON is
    shuffled, whatever program owns the mints.
    """
    decimals = F.get_json_object(whole_json(F.col("parsed")), "$.info.decimals").try_cast("int")
    state = account_lookup(log, mints, "mint_key", values={"decimals": decimals})
    found = state.select(F.col("address").alias("mint_key"), F.lit(True).alias("found"), "decimals")
    out = mints.join(found, "mint_key", "left")
    return out.withColumn("found", F.coalesce("found", F.lit(False)))
