"""Publishing several datasets as one version."""

import datetime as dt
import json

import brute
import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from stakelens.operators import publish as P
from stakelens.operators import tokens as TK
from stakelens.operators import valuation as V
from stakelens.plans.publish import publish_snapshot, refresh_all, write_registry_json
from stakelens.sources import accounts
from stakelens.sources.tables import Ledger


def test_versions_carry_and_fail_cleanly(spark, tmp_path):
    root = str(tmp_path / "pub")
    a = spark.range(5).toDF("x")
    b = spark.range(3).toDF("y")
    t1 = dt.datetime(2026, 3, 31, 12)
    m1 = {r.dataset: r for r in P.publish_snapshot(spark, {"a": a, "b": b}, root, t1).collect()}
    assert {k: (v.row_count, v.carried) for k, v in m1.items()} == {"a": (5, False), "b": (3, False)}
    assert {v.version for v in m1.values()} == {P.version_of(t1)}

    t2 = t1 + dt.timedelta(days=1)
    m2 = {r.dataset: r for r in P.publish_snapshot(spark, {"a": spark.range(7).toDF("x")}, root, t2).collect()}
    assert {k: (v.row_count, v.carried) for k, v in m2.items()} == {"a": (7, False), "b": (3, True)}
    assert P.read_dataset(spark, root, "b").count() == 3

    # A dataset that fails while being written: nothing of version 3 becomes current.
    broken = spark.range(4).select(F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error(F.lit("boom"))).alias("x"))
    t3 = t2 + dt.timedelta(days=1)
    with pytest.raises(Exception):
        P.publish_snapshot(spark, {"a": spark.range(1).toDF("x"), "c": broken}, root, t3)
    current = P.current_manifest(spark, root)
    assert {r.version for r in current.collect()} == {P.version_of(t2)}
    assert P.read_dataset(spark, root, "a").count() == 7

    # Rerunning the same version after the failure publishes it whole.
    m3 = {r.dataset: r for r in P.publish_snapshot(spark, {"a": spark.range(1).toDF("x"), "c": spark.range(2).toDF("x")}, root, t3).collect()}
    assert {k: (v.row_count, v.carried) for k, v in m3.items()} == {"a": (1, False), "b": (3, True), "c": (2, False)}


def test_version_is_epoch_milliseconds():
    assert P.version_of(dt.datetime(1970, 1, 1, 0, 0, 1, 500000)) == 1500
    assert P.version_of(dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)) == 1772323200000


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_registry_lines_match_a_plain_version(spark, tmp_path, data_set):
    root, out = data_dir(data_set), str(tmp_path / "lines")
    lines = write_registry_json(spark, root, out).collect()
    assert {(r.dataset, r.id): json.loads(r.json) for r in lines} == brute.registry_lines(root)
    written = spark.read.text(out).select("dataset", "value").collect()
    assert sorted(map(tuple, written)) == sorted((r.dataset, r.json) for r in lines)


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_token_accounts_come_whole_from_the_state_that_valuation_uses(spark, data_set):
    led = Ledger(spark, data_dir(data_set))
    shared = V.valuation_state(led.account_log, led.programs, payload_of=TK.token_owners(led.programs)).persist()
    same = lambda df: sorted(repr([bytes(v) if isinstance(v, bytearray) else v for v in r]) for r in df.collect())
    assert same(TK.token_state(led.account_log, led.programs, state=shared)) == same(TK.token_state(led.account_log, led.programs))
    valued = [V.pool_valuation(led.account_log, led.programs, state=state) for state in (shared, None)]
    assert same(valued[0]) == same(valued[1])
    shared.unpersist()


def test_refresh_builds_one_state_of_the_log(spark, tmp_path, monkeypatch):
    built, build = [], accounts.latest_state
    for module in (V, TK):
        monkeypatch.setattr(module, "latest_state", lambda log, *a, **b: built.append(b.get("owners")) or build(log, *a, **b))
    manifest = refresh_all(spark, data_dir("sf0.001"), str(tmp_path / "pub"))
    assert {r.dataset for r in manifest.collect()} == {"price_history", "dst_registry", "stake_pools_standard", "stake_pools_second"}
    # Lookups of single addresses (vaults, mints) name no owners.
    assert len([owners for owners in built if owners]) == 1
