"""Pool valuation kept current from account versions, by micro-batch or
from stored account states plus only the newer rows.

The state is one table (see :mod:`stakelens.streaming.state`) of narrow versions:
slot, lamports, a pool record's LP supply, and a stake account's controlling key and
stake. The valuation reads each address's latest one, so a stake account that is
closed or moves to another pool leaves its old pool's total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stakelens.operators import valuation as V
from stakelens.session import materialize
from stakelens.sources.programs import Programs
from stakelens.streaming.state import add_batch, latest_per_key, newer_rows, read_table, start_stream


def apply_versions(path: str, versions: DataFrame, programs: Programs, writer: str | None = None, batch: int = 0) -> None:
    """Adds one batch of raw account versions to the state table."""
    narrow = V.narrow_versions(versions, programs)
    add_batch(latest_per_key(narrow, ["address"], V.NARROW), path, writer, batch)


def valuation_from_state(spark: SparkSession, path: str, programs: Programs) -> DataFrame:
    """pool_valuation (binary pool key) from the stored accounts."""
    accounts = latest_per_key(spark.read.parquet(path), ["address"], V.NARROW).where(F.col("lamports") != 0)
    accounts = materialize(accounts)
    pools = accounts.where(F.col("lp").isNotNull()).select("address", F.col("lp").alias("total_lp_tokens"))
    pools = materialize(V.with_vault_keys(pools, programs))
    vaults = accounts.join(pools.select(F.col("vault").alias("address")), "address", "left_semi").select("address", "lamports")
    stakes = accounts.where(F.col("stake_pool").isNotNull()).select("address", F.col("stake_pool").alias("pool"), "stake")
    return V.with_share_price(V.pool_assets(pools, vaults, V.sum_delegated_stake(stakes)))


def start_valuation_stream(versions: DataFrame, programs: Programs, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Starts the query that adds streamed account versions to the state at ``path``."""

    def apply(batch: DataFrame, writer: str, number: int) -> None:
        apply_versions(path, batch, programs, writer, number)

    return start_stream(versions, apply, checkpoint, available_now)


def incremental_valuation(spark: SparkSession, log: DataFrame, programs: Programs, root: str, slot: int) -> DataFrame:
    """The current valuation, from the account states stored under ``root`` and only
    the log rows that they lack: newer ones, and late ones of any slot.

    Where nothing is stored yet, the states at ``slot`` are stored first. Each call
    stores its valuation with the slot that it covers (``covered_slot``). A call that
    was stopped is made good by the next one.
    """
    states, valuations = f"{root}/accounts", f"{root}/valuation"

    def value(versions: DataFrame) -> DataFrame:
        apply_versions(states, versions, programs)
        covered = spark.read.parquet(states).agg(F.max("slot")).first()[0]
        valued = materialize(valuation_from_state(spark, states, programs).withColumn("covered_slot", F.lit(covered).cast("bigint")))
        add_batch(valued, valuations)
        return valued.drop("covered_slot")

    if read_table(spark, states) is None:
        value(log.where(F.col("slot") <= slot))
    return value(newer_rows(log, read_table(spark, states)))
