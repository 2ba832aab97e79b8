"""Token-side jobs: decoders, derived keys, metadata resolution, registries.

:class:`TokenJobs` builds the shared intermediate tables of one data set
lazily (decoded DSTs, active stake pools, referenced mints, parsed
documents, the first fallback entry per address, mint decimals and the
resolved metadata), so a job only plans what it uses.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.functions import sqltext as Q
from stakelens.functions.base58 import from_base58, to_base58
from stakelens.functions.jsontext import object_text, without_key
from stakelens.operators import metadata as M
from stakelens.operators import tokens as TK
from stakelens.operators.changes import registry_changes
from stakelens.operators.decode import strip_nul
from stakelens.operators.keys import creators_to_text, keys_to_text
from stakelens.session import fresh_dir, materialize
from stakelens.sources.accounts import date_of, ledger_day
from stakelens.sources.tables import Ledger

DST_KEYS = ("address", "token_mint", "operator", "partner", "vsol_reserves", "pending_operator")
DST_COLUMNS = [
    "address", "token_mint", "operator", "partner", "vsol_reserves",
    "lifetime_operator_fees", "unclaimed_operator_fees", "lifetime_partner_fees", "unclaimed_partner_fees",
    "bump", "base_fee", "operator_fee", "pending_operator", "error",
]


STAKE_POOLS = ["stake_pool_standard", "stake_pool_second"]


class TokenJobs:
    """Shared, lazily planned token tables of the data set under ``root``.

    ``roles`` narrows the live state to the accounts of those programs (for
    jobs about one or two kinds of account); ``store`` keeps that state in
    the checkpoint folder, which pays off when several branches read it.
    ``accounts`` is a stored state to take these accounts from, if there is one.
    """

    def __init__(
        self, spark: SparkSession, root: str, roles: list[str] | None = None, store: bool = True, accounts: DataFrame | None = None
    ):
        self.led = Ledger(spark, root)
        self.roles = None if roles is None else [r for r in roles if r in self.led.programs.ids]
        self.store = store
        self.accounts = accounts

    @property
    def log(self) -> DataFrame:
        return self.led.account_log

    @property
    def programs(self):
        return self.led.programs

    @cached_property
    def state(self) -> DataFrame:
        state = TK.token_state(self.log, self.programs, self.roles, self.accounts)
        return materialize(state) if self.store else state

    @cached_property
    def dsts(self) -> DataFrame:
        return TK.dst_accounts(self.state, self.programs)

    @cached_property
    def good_dsts(self) -> DataFrame:
        return self.dsts.where(F.col("error").isNull())

    @cached_property
    def stake_pools(self) -> DataFrame:
        return TK.stake_pool_accounts(self.state, self.programs)

    @cached_property
    def active_pools(self) -> DataFrame:
        return TK.active_stake_pools(self.stake_pools)

    @cached_property
    def mints(self) -> DataFrame:
        # Stored once: several joins read it, and its keys are converted in Python.
        return materialize(TK.referenced_mints(self.dsts, self.active_pools))

    @cached_property
    def documents(self) -> DataFrame:
        return M.parse_documents(self.led.offchain_docs)

    @cached_property
    def legacy(self) -> tuple[DataFrame, DataFrame]:
        return M.read_legacy_tokens(self.led.legacy_entries)

    @cached_property
    def first_legacy(self) -> DataFrame:
        return M.first_legacy_entries(self.legacy[0])

    @cached_property
    def decimals(self) -> DataFrame:
        return TK.mint_decimals(self.log, self.mints)

    @cached_property
    def resolved(self) -> DataFrame:
        # Stored once: both registries, the summary and the attachments read it.
        return materialize(self._resolve())

    def _resolve(self) -> DataFrame:
        return M.resolve_token_metadata(
            self.state, self.mints, self.documents, self.first_legacy, self.decimals, self.programs
        )

    def dst_mint_text(self) -> DataFrame:
        return self.good_dsts.withColumn("mint", to_base58("token_mint"))


def decode_dst_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Every live DST account, decoded; short payloads carry an error."""
    t = TokenJobs(spark, root, ["dst"], store=False)
    return keys_to_text(t.dsts, *DST_KEYS).select(*DST_COLUMNS)


def decode_director_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Every live director account: stake target and last update time."""
    t = TokenJobs(spark, root, ["director"], store=False)
    return keys_to_text(TK.director_accounts(t.state, t.programs), "address", "stake_target").select(
        "address", "stake_target", "last_updated_at", "error"
    )


def decode_metadata_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Every live metadata account decoded into its nested record."""
    t = TokenJobs(spark, root, ["metadata"], store=False)
    md = TK.metadata_accounts(t.state, t.programs)
    md = creators_to_text(keys_to_text(md, "address", "update_authority", "mint"))
    return md.select(
        "address", "key", "update_authority", "mint", "name", "symbol", "uri",
        "seller_fee_basis_points", "creators", "primary_sale_happened", "is_mutable", "error",
    )


def strip_nul_padding(spark: SparkSession, root: str) -> DataFrame:
    """Decoded metadata name, symbol and uri with every NUL removed."""
    t = TokenJobs(spark, root, ["metadata"], store=False)
    md = TK.metadata_accounts(t.state, t.programs).where(F.col("error").isNull())
    return keys_to_text(md, "address").select(
        "address", strip_nul("name").alias("name"), strip_nul("symbol").alias("symbol"), strip_nul("uri").alias("uri")
    )


def derive_metadata_keys(spark: SparkSession, root: str) -> DataFrame:
    """Derived metadata address and bump of every mint the DSTs and stake pools name."""
    t = TokenJobs(spark, root, ["dst", *STAKE_POOLS])
    dst = t.good_dsts.select(F.col("token_mint").alias("mint_key"))
    pools = t.stake_pools.where(F.col("pool_mint").isNotNull()).select(from_base58("pool_mint").alias("mint_key"))
    mints = dst.unionByName(pools).where(F.col("mint_key").isNotNull()).distinct()
    out = mints.withColumn("_pda", TK.metadata_address(t.programs, F.col("mint_key")))
    out = out.select(
        to_base58("mint_key").alias("mint"),
        to_base58(F.col("_pda.address")).alias("metadata_address"),
        F.col("_pda.bump").alias("bump"),
    )
    return out


def derive_director_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each decoded DST's derived DST address and director address."""
    t = TokenJobs(spark, root, ["dst"], store=False)
    out = TK.with_dst_keys(t.good_dsts.select("address", "token_mint"), t.programs)
    return keys_to_text(out, "address", "token_mint", "dst_address", "director_address")


def join_directors(spark: SparkSession, root: str) -> DataFrame:
    """Each decoded DST with the director at its derived director address."""
    t = TokenJobs(spark, root, ["dst", "director"])
    keyed = TK.with_dst_keys(t.good_dsts.select("address", "token_mint"), t.programs)
    out = TK.join_directors(keyed, TK.director_accounts(t.state, t.programs))
    out = keys_to_text(out, "address", "director_address", "stake_target")
    return out.select("address", "director_address", "has_director", "stake_target", "last_updated_at")


def flatten_stake_pools(spark: SparkSession, root: str) -> DataFrame:
    """Stake-pool accounts of both programs with their fields lifted."""
    t = TokenJobs(spark, root, STAKE_POOLS, store=False)
    return keys_to_text(t.stake_pools, "stake_pool").select(
        "program", "stake_pool", "account_type", "pool_mint", "fields"
    )


def filter_stake_pools(spark: SparkSession, root: str) -> DataFrame:
    """Active stake pools (account type 1) with their pool mint."""
    t = TokenJobs(spark, root, STAKE_POOLS, store=False)
    return keys_to_text(t.active_pools, "stake_pool").select("program", "stake_pool", "pool_mint")


def join_mint_decimals(spark: SparkSession, root: str) -> DataFrame:
    """Whether each referenced mint exists, and its decimals."""
    t = TokenJobs(spark, root, ["dst", *STAKE_POOLS])
    return t.decimals.select("mint", "found", "decimals")


def parse_offchain_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each fetched document once per URI, classified and normalised."""
    t = TokenJobs(spark, root)
    return t.documents.select("uri", "fetched", "valid", "is_object", "doc")


def join_offchain_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each decoded metadata account with the document for its cleaned URI."""
    t = TokenJobs(spark, root, ["metadata"], store=False)
    md = TK.metadata_accounts(t.state, t.programs).where(F.col("error").isNull())
    md = md.select("address", "mint", strip_nul("uri").alias("uri"))
    docs = t.documents.select("uri", "status", "doc")
    out = md.join(docs, "uri", "left")
    out = keys_to_text(out, "address", "mint")
    return out.select(
        "address", "mint", "uri", F.coalesce("status", F.lit("missing")).alias("doc_status"), "doc"
    )


def read_legacy_tokens(spark: SparkSession, root: str, quarantine_out: str | None = None) -> DataFrame:
    """The fallback token list as typed rows.

    Entries that are not JSON objects with a string address are written to
    the quarantine table at ``quarantine_out`` (default: a new folder under
    the work folder).
    """
    t = TokenJobs(spark, root)
    tokens, quarantine = t.legacy
    quarantine.write.mode("error").parquet(quarantine_out or fresh_dir(spark, "legacy-quarantine"))
    return tokens.select("pos", "address", "chain_id", "symbol", "name", "decimals", "logo_uri", "tags", "entry")


def legacy_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Fallback-list entries that are not JSON objects with a string address."""
    return TokenJobs(spark, root).legacy[1]


def join_legacy_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Each referenced mint with its first fallback-list entry."""
    t = TokenJobs(spark, root, ["dst", *STAKE_POOLS])
    return M.join_legacy_tokens(t.mints.select("mint"), t.first_legacy).select("mint", "legacy_pos", "legacy_entry")


def merge_metadata(spark: SparkSession, root: str) -> DataFrame:
    """On-chain record overlaid by its document and the mint's decimals, for
    every mint with a decodable metadata account.  Should two accounts name one
    mint, the one with the smaller address counts."""
    t = TokenJobs(spark, root, ["metadata"])
    accounts = TK.metadata_accounts(t.state, t.programs).where(F.col("error").isNull())
    first = accounts.groupBy("mint").agg(F.min("address").alias("address"))
    records = accounts.join(first, ["mint", "address"]).withColumnRenamed("mint", "mint_field")
    records = materialize(records.withColumn("mint", to_base58("mint_field")))
    decimals = TK.mint_decimals(t.log, records.select("mint", F.col("mint_field").alias("mint_key")))
    merged = M.merge_metadata(records, t.documents, decimals)
    return merged.select("mint", object_text(F.col("metadata_fields")).alias("metadata"))


def resolve_token_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Each referenced mint's metadata and where it came from."""
    return TokenJobs(spark, root).resolved.select("mint", "source", "metadata")


def metadata_coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    """How many referenced mints resolve from chain, the fallback list, or not at all."""
    t = TokenJobs(spark, root)
    counts = t.resolved.groupBy("source").agg(F.count(F.lit(1)).alias("mints"))
    sources = spark.createDataFrame([("chain",), ("legacy",), ("none",)], "source STRING")
    return sources.join(counts, "source", "left").select(
        "source", F.coalesce("mints", F.lit(0)).cast("bigint").alias("mints")
    )


def _scrubbed(resolved: DataFrame) -> DataFrame:
    m = F.col("metadata_fields")
    text = F.when(m.isNull(), F.lit("{}")).otherwise(object_text(without_key(m, "createdOn")))
    return resolved.select("mint", text.alias("metadata"))


def scrub_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Each decoded DST's metadata without top-level createdOn; {} when none."""
    t = TokenJobs(spark, root)
    dst = t.dst_mint_text().select("address", "mint")
    out = dst.join(_scrubbed(t.resolved), "mint", "left")
    return keys_to_text(out, "address").select("address", F.coalesce("metadata", F.lit("{}")).alias("metadata"))


def attach_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Resolved metadata attached to every DST and active stake pool by mint."""
    t = TokenJobs(spark, root)
    dst = keys_to_text(t.dst_mint_text(), "address").select(
        F.lit("dst").alias("kind"), F.col("address").alias("id"), "mint"
    )
    pools = keys_to_text(t.active_pools, "stake_pool").select(
        F.col("program").alias("kind"), F.col("stake_pool").alias("id"), F.col("pool_mint").alias("mint")
    )
    rows = dst.unionByName(pools)
    out = rows.join(t.resolved.select("mint", "source", "metadata"), "mint", "left")
    return out.select("kind", "id", "mint", F.coalesce("source", F.lit("none")).alias("source"), "metadata")


def dst_registry_rows(t: TokenJobs) -> DataFrame:
    """The DST registry: one nested row per decodable DST account."""
    keyed = TK.with_dst_keys(t.dst_mint_text(), t.programs)
    out = TK.join_directors(keyed, TK.director_accounts(t.state, t.programs))
    out = keys_to_text(out, "address", "operator", "partner", "vsol_reserves", "pending_operator", "director_address", "stake_target")
    data = F.to_json(
        F.struct(
            F.col("mint").alias("tokenMint"),
            F.col("operator").alias("operator"),
            F.col("partner").alias("partner"),
            F.col("vsol_reserves").alias("vsolReserves"),
            F.col("lifetime_operator_fees").cast("string").alias("lifetimeOperatorFees"),
            F.col("unclaimed_operator_fees").cast("string").alias("unclaimedOperatorFees"),
            F.col("lifetime_partner_fees").cast("string").alias("lifetimePartnerFees"),
            F.col("unclaimed_partner_fees").cast("string").alias("unclaimedPartnerFees"),
            F.col("bump").alias("bump"),
            F.col("base_fee").alias("baseFee"),
            F.col("operator_fee").alias("operatorFee"),
            F.col("pending_operator").alias("pendingOperator"),
        )
    )
    director = F.when(
        F.col("has_director"),
        F.to_json(
            F.struct(
                F.col("stake_target").alias("stakeTarget"),
                F.col("last_updated_at").cast("string").alias("lastUpdatedAt"),
            )
        ),
    )
    out = out.select("address", "mint", data.alias("data"), "director_address", director.alias("director"))
    out = out.join(_scrubbed(t.resolved), "mint", "left")
    return out.select(
        "address", "data", "director_address", "director", F.coalesce("metadata", F.lit("{}")).alias("metadata")
    )


def dst_registry(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One nested row per DST: decoded fields, director target, metadata.

    Under ``out`` (default: a new folder under the work folder) the registry
    is written as JSON lines (``registry``) and the malformed DST accounts
    with their error (``malformed``).  Returns the registry rows.
    """
    from stakelens.operators.publish import dst_registry_lines

    t = TokenJobs(spark, root)
    out = out or fresh_dir(spark, "dst-registry")
    rows = materialize(dst_registry_rows(t))
    dst_registry_lines(rows).select(F.col("json").alias("value")).write.mode("error").text(f"{out}/registry")
    malformed = keys_to_text(t.dsts.where(F.col("error").isNotNull()), "address").select("address", "error")
    malformed.write.mode("error").parquet(f"{out}/malformed")
    return rows


def malformed_dst_accounts(spark: SparkSession, root: str) -> DataFrame:
    """DST accounts left out of the registry, with their decoding error."""
    t = TokenJobs(spark, root)
    return keys_to_text(t.dsts.where(F.col("error").isNotNull()), "address").select("address", "error")


def stake_pool_registry_rows(t: TokenJobs) -> DataFrame:
    pools = keys_to_text(t.active_pools, "stake_pool")
    out = pools.join(
        t.resolved.select(F.col("mint").alias("pool_mint"), "source", "metadata"), "pool_mint", "left"
    )
    return out.select(
        "program", "stake_pool", "pool_mint", "fields", F.coalesce("source", F.lit("none")).alias("source"), "metadata"
    )


def stake_pool_registry(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per active stake pool of both programs, with its metadata.

    One JSON-lines dataset per program is written under ``out`` (default: a
    new folder under the work folder), in a folder named after the role.
    Returns the registry rows.
    """
    from stakelens.operators.publish import stake_pool_lines

    out = out or fresh_dir(spark, "stake-pool-registry")
    rows = materialize(stake_pool_registry_rows(TokenJobs(spark, root)))
    lines = stake_pool_lines(rows).select("program", F.col("json").alias("value"))
    lines.write.mode("error").partitionBy("program").text(out)
    return rows


def registry_daily_changes(spark: SparkSession, root: str) -> DataFrame:
    """Which DSTs and active stake pools entered, left or changed in the registries on
    each UTC day of the account log. Metadata isn't compared."""
    led = Ledger(spark, root)
    changes = keys_to_text(registry_changes(led.account_log, led.programs, ledger_day(F.col("slot"))), "address")
    return changes.select(date_of(F.col("day")).alias("day"), "dataset", F.col("address").alias("id"), "change")


# Reference queries (DuckDB) stating what the jobs above return.

_DST = f"""
SELECT address, h, octet_length(data) >= 204 AS ok
FROM ({Q.latest_state(f"owner_b58 = {Q.program('dst')}")})
"""

DECODE_DST_ACCOUNTS_SQL = f"""
SELECT {Q.b58('address')} AS address,
  CASE WHEN ok THEN {Q.key_at('h', 8)} END AS token_mint,
  CASE WHEN ok THEN {Q.key_at('h', 40)} END AS operator,
  CASE WHEN ok THEN {Q.key_at('h', 72)} END AS partner,
  CASE WHEN ok THEN {Q.key_at('h', 104)} END AS vsol_reserves,
  CASE WHEN ok THEN {Q.uint_le('h', 136, 8)} END AS lifetime_operator_fees,
  CASE WHEN ok THEN {Q.uint_le('h', 144, 8)} END AS unclaimed_operator_fees,
  CASE WHEN ok THEN {Q.uint_le('h', 152, 8)} END AS lifetime_partner_fees,
  CASE WHEN ok THEN {Q.uint_le('h', 160, 8)} END AS unclaimed_partner_fees,
  CASE WHEN ok THEN {Q.int_le('h', 168, 1)}::INTEGER END AS bump,
  CASE WHEN ok THEN {Q.int_le('h', 169, 1)}::INTEGER END AS base_fee,
  CASE WHEN ok THEN ('0x' || substr(h, 341, 4))::INTEGER END AS operator_fee,
  CASE WHEN ok THEN {Q.key_at('h', 172)} END AS pending_operator,
  CASE WHEN ok THEN NULL ELSE 'short payload' END AS error
FROM ({_DST})
"""

DECODE_DIRECTOR_ACCOUNTS_SQL = f"""
SELECT {Q.b58('address')} AS address,
  CASE WHEN octet_length(data) >= 48 THEN {Q.key_at('h', 8)} END AS stake_target,
  CASE WHEN octet_length(data) >= 48 THEN {Q.i64_le('h', 40)} END AS last_updated_at,
  CASE WHEN octet_length(data) >= 48 THEN NULL ELSE 'short payload' END AS error
FROM ({Q.latest_state(f"owner_b58 = {Q.program('director')}")})
"""

_STAKE_POOLS = f"""
SELECT p.role AS program, {Q.b58('s.address')} AS stake_pool,
  coalesce(CASE WHEN json_valid(s.parsed) AND json_type(s.parsed) = 'OBJECT'
    THEN TRY_CAST(json_extract_string(s.parsed, '$.accountType') AS INTEGER) END, 0) AS account_type,
  CASE WHEN json_valid(s.parsed) AND json_type(s.parsed) = 'OBJECT'
    THEN json_extract_string(s.parsed, '$.poolMint') END AS pool_mint,
  CASE WHEN json_valid(s.parsed) AND json_type(s.parsed) = 'OBJECT' THEN s.parsed END AS fields
FROM ({Q.latest_state()}) s JOIN programs p ON s.owner_b58 = p.program_id
WHERE p.role IN ('stake_pool_standard', 'stake_pool_second')
"""

FLATTEN_STAKE_POOLS_SQL = f"SELECT program, stake_pool, account_type, pool_mint, fields FROM ({_STAKE_POOLS})"

FILTER_STAKE_POOLS_SQL = f"SELECT program, stake_pool, pool_mint FROM ({_STAKE_POOLS}) WHERE account_type = 1"

_MINTS = f"""
SELECT {Q.key_at('h', 8)} AS mint FROM ({_DST}) WHERE ok
UNION
SELECT pool_mint AS mint FROM ({_STAKE_POOLS}) WHERE account_type = 1 AND pool_mint IS NOT NULL
"""

JOIN_MINT_DECIMALS_SQL = f"""
WITH m AS ({_MINTS}),
s AS (SELECT {Q.b58('address')} AS mint, parsed FROM ({Q.latest_state()}))
SELECT m.mint, s.mint IS NOT NULL AS found,
  CASE WHEN json_valid(s.parsed) THEN TRY_CAST(json_extract_string(s.parsed, '$.info.decimals') AS INTEGER) END AS decimals
FROM m LEFT JOIN s ON m.mint = s.mint
"""

_LEGACY = """
SELECT pos, entry, json_extract_string(entry, '$.address') AS address FROM legacy_entries
WHERE json_valid(entry) AND json_type(entry) = 'OBJECT' AND json_type(entry, '$.address') = 'VARCHAR'
"""


def _json_int(path: str) -> str:
    return (
        f"CASE WHEN json_type(entry, '{path}') IN ('UBIGINT', 'BIGINT') "
        f"THEN TRY_CAST(json_extract(entry, '{path}') AS INTEGER) END"
    )


def _json_text(path: str) -> str:
    return f"CASE WHEN json_type(entry, '{path}') = 'VARCHAR' THEN json_extract_string(entry, '{path}') END"


READ_LEGACY_TOKENS_SQL = f"""
SELECT pos, address, {_json_int('$.chainId')} AS chain_id, {_json_text('$.symbol')} AS symbol,
  {_json_text('$.name')} AS name, {_json_int('$.decimals')} AS decimals, {_json_text('$.logoURI')} AS logo_uri,
  CASE WHEN json_type(entry, '$.tags') = 'ARRAY'
    AND coalesce(list_bool_and(list_transform(json_extract(entry, '$.tags[*]'), lambda x: json_type(x) = 'VARCHAR')), TRUE)
    THEN json_extract_string(entry, '$.tags[*]') END AS tags,
  entry
FROM ({_LEGACY})
"""

JOIN_LEGACY_TOKENS_SQL = f"""
WITH m AS ({_MINTS}),
f AS (SELECT address, min(pos) AS pos FROM ({_LEGACY}) GROUP BY address),
e AS (SELECT f.address, f.pos, l.entry FROM f JOIN ({_LEGACY}) l ON l.address = f.address AND l.pos = f.pos)
SELECT m.mint, e.pos AS legacy_pos, e.entry AS legacy_entry FROM m LEFT JOIN e ON e.address = m.mint
"""


def _u32_at(off: str) -> str:
    pairs = " || ".join(f"substr(h, (2 * ({off}) + {2 * i + 1})::BIGINT, 2)" for i in range(3, -1, -1))
    return f"(CASE WHEN ({off}) + 4 <= n THEN ('0x' || {pairs})::UBIGINT::BIGINT ELSE 1099511627776 END)"


def _text_at(off: str, length: str) -> str:
    return f"TRY(decode(unhex(substr(h, (2 * ({off}) + 9)::BIGINT, (2 * ({length}))::BIGINT))))"


_METADATA = f"""
WITH s AS (SELECT address, h, octet_length(data)::BIGINT AS n FROM ({Q.latest_state(f"owner_b58 = {Q.program('metadata')}")})),
a AS (SELECT *, {_u32_at('65')} AS l_name FROM s),
b AS (SELECT *, 69 + l_name AS o_sym FROM a),
c AS (SELECT *, {_u32_at('o_sym')} AS l_sym FROM b),
d AS (SELECT *, o_sym + 4 + l_sym AS o_uri FROM c),
e AS (SELECT *, {_u32_at('o_uri')} AS l_uri FROM d),
f AS (SELECT *, o_uri + 4 + l_uri AS o_fee FROM e),
g AS (SELECT *, CASE WHEN o_fee + 3 <= n THEN {Q.byte_at('h', 'o_fee + 2')} END AS tag FROM f),
i AS (SELECT *, CASE WHEN tag > 0 THEN {_u32_at('o_fee + 3')} ELSE 0 END AS cnt FROM g),
j AS (SELECT *, CASE WHEN tag > 0 THEN o_fee + 7 + 34 * cnt ELSE o_fee + 3 END AS o_flags FROM i),
k AS (
  SELECT *, {_text_at('65', 'l_name')} AS name, {_text_at('o_sym', 'l_sym')} AS symbol, {_text_at('o_uri', 'l_uri')} AS uri
  FROM j
),
m AS (
  SELECT *, coalesce(n >= 69 AND o_flags + 2 <= n AND tag IS NOT NULL
    AND name IS NOT NULL AND symbol IS NOT NULL AND uri IS NOT NULL, FALSE) AS ok
  FROM k
)
SELECT {Q.b58('address')} AS address,
  CASE WHEN ok THEN 4 END AS key,
  CASE WHEN ok THEN {Q.key_at('h', 1)} END AS update_authority,
  CASE WHEN ok THEN {Q.key_at('h', 33)} END AS mint,
  CASE WHEN ok THEN name END AS name,
  CASE WHEN ok THEN symbol END AS symbol,
  CASE WHEN ok THEN uri END AS uri,
  CASE WHEN ok THEN ('0x' || substr(h, (2 * o_fee + 3)::BIGINT, 2) || substr(h, (2 * o_fee + 1)::BIGINT, 2))::INTEGER END
    AS seller_fee_basis_points,
  CASE WHEN ok AND tag > 0 THEN list_transform(range(cnt), lambda x: {{
    'address': {Q.b58_of_hex("substr(h, (2 * (o_fee + 7 + 34 * x) + 1)::BIGINT, 64)")},
    'verified': {Q.byte_at('h', 'o_fee + 7 + 34 * x + 32')},
    'share': {Q.byte_at('h', 'o_fee + 7 + 34 * x + 33')}}}) END AS creators,
  CASE WHEN ok THEN {Q.byte_at('h', 'o_flags')} END AS primary_sale_happened,
  CASE WHEN ok THEN {Q.byte_at('h', 'o_flags + 1')} END AS is_mutable,
  CASE WHEN ok THEN NULL ELSE 'malformed' END AS error
FROM m
"""

DECODE_METADATA_ACCOUNTS_SQL = _METADATA

STRIP_NUL_PADDING_SQL = f"""
SELECT address, replace(name, chr(0), '') AS name, replace(symbol, chr(0), '') AS symbol, replace(uri, chr(0), '') AS uri
FROM ({_METADATA}) WHERE error IS NULL
"""
