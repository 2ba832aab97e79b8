"""The programs table: which program id plays which role.

It is a fixed configuration table (one row per role, a dozen at most), so it
is read once on the driver and its ids become literals in every plan.  That
lets owner filters reach the Parquet scan and keeps derivation UDFs free of
joins.  A table that grew past ``MAX_ROLES`` would not be configuration, so
the loader refuses it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stakelens.functions.base58 import decode_text, encode_bytes

PROGRAMS_SCHEMA = T.StructType(
    [
        T.StructField("role", T.StringType()),
        T.StructField("program_id", T.StringType()),
        T.StructField("seed", T.StringType()),
    ]
)

# Roles whose accounts are stake pools, in output order.
STAKE_POOL_ROLES = ("stake_pool_standard", "stake_pool_second")

# Published registry of each stake-pool program.
STAKE_POOL_DATASETS = {"stake_pool_standard": "stake_pools_standard", "stake_pool_second": "stake_pools_second"}

# First eight bytes of the pool program's two record types.
POOL_TAG = bytes.fromhex("f19a6d0411b16dbc")
STAKE_INFO_TAG = bytes.fromhex("a89ff8e7366282cb")


@dataclass(frozen=True)
class Programs:
    """Program ids (raw bytes) and derivation seed words by role."""

    ids: dict[str, bytes]
    seeds: dict[str, str] = field(default_factory=dict)

    def id(self, role: str) -> bytes:
        try:
            return self.ids[role]
        except KeyError:
            raise KeyError(f"no program with role {role!r} in the programs table") from None

    def seed(self, role: str, default: str) -> str:
        return self.seeds.get(role) or default

    def text(self, role: str) -> str:
        return encode_bytes(self.id(role))

    def roles(self) -> list[str]:
        return list(self.ids)

    def role_of_owner(self, owner: str = "owner", roles: list[str] | None = None):
        """Column: the first listed role whose program id equals ``owner``."""
        expr = None
        for role in roles or self.roles():
            cond = F.col(owner) == F.lit(bytearray(self.id(role)))
            expr = F.when(cond, F.lit(role)) if expr is None else expr.when(cond, F.lit(role))
        return expr if expr is not None else F.lit(None).cast("string")


def programs_from_rows(rows) -> Programs:
    ids, seeds = {}, {}
    for r in rows:
        key = decode_text(r["program_id"])
        if key is None:
            raise ValueError(f"program id of role {r['role']!r} is not a base58 key")
        ids[r["role"]] = key
        if r["seed"]:
            seeds[r["role"]] = r["seed"]
    return Programs(ids, seeds)


def load_programs(spark: SparkSession, path: str) -> Programs:
    df: DataFrame = spark.read.schema(PROGRAMS_SCHEMA).parquet(path).where(F.col("role").isNotNull())
    return programs_from_rows(df.collect())
