"""Publishing jobs: the registries' JSON lines, versioned publication, and
the refresh that computes and publishes all four datasets together."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.operators import history as H
from stakelens.operators import publish as P
from stakelens.operators import valuation as V
from stakelens.operators.keys import keys_to_text
from stakelens.operators.tokens import token_owners
from stakelens.plans.tokens import TokenJobs, dst_registry_rows, stake_pool_registry_rows
from stakelens.session import fresh_dir, materialize
from stakelens.sources.programs import STAKE_POOL_DATASETS
from stakelens.sources.tables import Ledger


def registry_json_lines(t: TokenJobs) -> DataFrame:
    """Both registries as JSON lines: dataset, id, json."""
    dst = P.dst_registry_lines(dst_registry_rows(t)).select(F.lit("dst_registry").alias("dataset"), "id", "json")
    pools = P.stake_pool_lines(stake_pool_registry_rows(t))
    names = F.create_map(*[x for r, n in STAKE_POOL_DATASETS.items() for x in (F.lit(r), F.lit(n))])
    pools = pools.select(F.element_at(names, F.col("program")).alias("dataset"), "id", "json")
    return dst.unionByName(pools)


def write_registry_json(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every registry row as its JSON line (keys base58, u64 as strings).

    The lines are written as text under ``out`` (default: a new folder under
    the work folder), one folder per dataset; returns dataset, id, json.
    """
    lines = materialize(registry_json_lines(TokenJobs(spark, root)))
    out = out or fresh_dir(spark, "registries")
    lines.select("dataset", F.col("json").alias("value")).write.mode("error").partitionBy("dataset").text(out)
    return lines


def default_as_of(led: Ledger) -> dt.datetime:
    """When nothing else is given, a run is stamped with the newest export time."""
    newest = led.account_log.agg(F.max(F.unix_micros("written_at"))).first()[0]
    if newest is None:
        raise ValueError("the account log is empty")
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=newest)


class Sources(NamedTuple):
    """What the published datasets are built from, each part computed once and stored."""

    stored: DataFrame
    observed: DataFrame
    valued: DataFrame
    tokens: TokenJobs


def read_sources(spark: SparkSession, root: str) -> Sources:
    """Stored histories, usable price observations, the current valuation's prices
    and the token tables.

    The histories come first: an unreadable document fails the run here.  The
    valuation and the token tables start from one state of all their accounts.
    """
    led = Ledger(spark, root)
    stored = materialize(H.read_price_history(led.history_docs))
    observed = materialize(H.observations_by_day(H.read_price_ticks(led.price_ticks)[0]))
    accounts = materialize(V.valuation_state(led.account_log, led.programs, payload_of=token_owners(led.programs)))
    valuation = keys_to_text(V.pool_valuation(led.account_log, led.programs, state=accounts), "pool")
    return Sources(stored, observed, materialize(valuation.select("pool", "price")), TokenJobs(spark, root, accounts=accounts))


def history_at(sources: Sources, as_of: dt.datetime) -> DataFrame:
    """The stored history, merged with all price observations and with the
    current valuation's prices as observations at ``as_of`` (naive: UTC)."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    at = F.lit(as_of).cast("timestamp")
    run = sources.valued.select("pool", H.utc_day(at).alias("day"), "price", at.alias("observed_at"))
    return H.upsert_daily_price(sources.stored, sources.observed.unionByName(run))


def refresh(spark: SparkSession, out_root: str, as_of: dt.datetime, sources: Sources) -> DataFrame:
    """Computes the four datasets and publishes them as one version.

    ``sources`` have been read and checked before, so an unreadable document
    fails the run before anything is written.  The current valuation's
    prices become observations at ``as_of`` and are merged with the stored
    history and ticks.  Resolved metadata is persisted once and shared by
    both registries.
    """
    lines = registry_json_lines(sources.tokens).persist()
    datasets = {"price_history": history_at(sources, as_of)}
    formats = {}
    for dataset in ["dst_registry", *STAKE_POOL_DATASETS.values()]:
        datasets[dataset] = lines.where(F.col("dataset") == dataset).select(F.col("json").alias("value"))
        formats[dataset] = "text"
    try:
        return P.publish_snapshot(spark, datasets, out_root, as_of, formats)
    finally:
        lines.unpersist()


def refresh_all(spark: SparkSession, root: str, out_root: str | None = None, as_of: dt.datetime | None = None) -> DataFrame:
    """Publishes price history, DST registry and both stake-pool registries.

    Output: one manifest row per dataset (dataset, version, row_count).
    Naive times are taken as UTC.
    """
    led = Ledger(spark, root)
    as_of = as_of or default_as_of(led)
    out_root = out_root or fresh_dir(spark, "publication")
    return refresh(spark, out_root, as_of, read_sources(spark, root)).select("dataset", "version", "row_count")


def publish_snapshot(spark: SparkSession, root: str, out_root: str | None = None, as_of: dt.datetime | None = None) -> DataFrame:
    """Publishes a new price history at ``as_of``, over the registries of the
    day before.

    All four datasets are first published as of the day before; the new
    version's manifest then lists the three registries as carried over.  Both
    histories are merged from the same stored sources.
    Output: that manifest (dataset, version, row_count, carried).
    """
    led = Ledger(spark, root)
    as_of = as_of or default_as_of(led)
    out_root = out_root or fresh_dir(spark, "publication")
    sources = read_sources(spark, root)
    refresh(spark, out_root, as_of - dt.timedelta(days=1), sources)
    return P.publish_snapshot(spark, {"price_history": history_at(sources, as_of)}, out_root, as_of)


__all__ = ["refresh_all", "publish_snapshot", "write_registry_json", "refresh"]
