"""Streaming jobs: restart safety, replayed batches, and equality with the
batch jobs over the same rows."""

import datetime as dt
import os

import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from stakelens.plans import history as HP
from stakelens.operators import valuation as VO
from stakelens.sources.accounts import ACCOUNT_SCHEMA, last_slot_of_day
from stakelens.sources.tables import TICKS_SCHEMA, Ledger
from stakelens.streaming import prices as SP
from stakelens.streaming import valuation as SV


def split(df, time_col, folder, days):
    """Writes rows into one folder per arrival day (in arrival order) and
    returns the folders, so a test can feed a stream part by part."""
    out = []
    for i, d in enumerate(days):
        path = f"{folder}/{i:04d}"
        df.where(F.to_date(time_col) == F.lit(d)).coalesce(1).write.parquet(path)
        out.append(path)
    return out


def arrival_days(df, time_col):
    return [r[0] for r in df.select(F.to_date(time_col).alias("d")).distinct().orderBy("d").collect()]


def rows(df):
    return sorted((tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r) for r in df.collect()), key=str)


def run_in_two_parts(spark, df, time_col, schema, tmp_path, start):
    """Feeds the first half of the arrival days, stops, then feeds the rest
    to a restarted query with the same checkpoint."""
    days = arrival_days(df, time_col)
    half = len(days) // 2
    src = tmp_path / "src"
    split(df, time_col, str(src / "a"), days[:half])
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 12).parquet(str(src / "*" / "*"))
    start(stream).awaitTermination()
    split(df, time_col, str(src / "b"), days[half:])
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 12).parquet(str(src / "*" / "*"))
    start(stream).awaitTermination()


def test_price_stream(spark, tmp_path):
    root = data_dir("odd")
    led = Ledger(spark, root)
    hist, quar, ckpt = str(tmp_path / "h"), str(tmp_path / "q"), str(tmp_path / "ckpt")
    run_in_two_parts(spark, led.price_ticks, "received_at", TICKS_SCHEMA, tmp_path,
                     lambda s: SP.start_price_stream(s, led.history_docs, hist, quar, ckpt))
    assert rows(SP.read_history(spark, hist)) == rows(HP.upsert_daily_price(spark, root))
    assert spark.read.parquet(quar).count() == HP.price_tick_quarantine(spark, root).count()


def test_moved_and_closed_stake_leaves_old_pool(spark, tmp_path):
    import json
    import struct
    from decimal import Decimal

    from stakelens.sources.programs import POOL_TAG, Programs

    # Made-up program ids, pools and stake accounts.
    pool_prog, stake_prog, system = bytes([7]) * 32, bytes([8]) * 32, bytes(32)
    programs = Programs({"pool": pool_prog, "stake": stake_prog}, {"pool": "sol_vault"})
    p1, p2, s1, s2 = bytes([1]) * 32, bytes([2]) * 32, bytes([11]) * 32, bytes([12]) * 32

    def pool(addr, slot):
        data = POOL_TAG + bytes(128) + struct.pack("<Q", 1000) + bytes(227 - 144)
        return (slot, addr, pool_prog, Decimal(5), data, None, dt.datetime(2026, 3, 1))

    def stake(addr, pool_key, amount, slot, lamports=Decimal(9)):
        data = bytes(44) + pool_key + bytes(200 - 76)
        parsed = json.dumps({"info": {"stake": {"delegation": {"stake": str(amount)}}}})
        return (slot, addr, stake_prog, lamports, data, parsed, dt.datetime(2026, 3, 1))

    def closed(addr, slot):
        return (slot, addr, system, Decimal(0), b"", None, dt.datetime(2026, 3, 2))

    batches = [
        [pool(p1, 1), pool(p2, 1), stake(s1, p1, 100, 2), stake(s2, p1, 50, 2)],
        [stake(s1, p2, 100, 5), closed(s2, 6), stake(s2, p1, 70, 3)],  # move, close, and a late older version
    ]
    root = str(tmp_path / "state")

    def sums():
        rows = SV.valuation_from_state(spark, root, programs).collect()
        return {bytes(r.pool): r.delegated for r in rows}

    SV.apply_versions(root, spark.createDataFrame(batches[0], ACCOUNT_SCHEMA), programs, "made-up-stream", 0)
    assert sums() == {p1: Decimal(150), p2: Decimal(0)}
    SV.apply_versions(root, spark.createDataFrame(batches[1], ACCOUNT_SCHEMA), programs, "made-up-stream", 1)
    assert sums() == {p1: Decimal(0), p2: Decimal(100)}
    SV.apply_versions(root, spark.createDataFrame(batches[1], ACCOUNT_SCHEMA), programs, "made-up-stream", 1)
    assert sums() == {p1: Decimal(0), p2: Decimal(100)}


VALUES = ["pool", "vault_lamports", "delegated", "assets", "total_lp_tokens", "price"]


def test_incremental_valuation_goes_on_from_the_stored_one(spark, tmp_path):
    led = Ledger(spark, data_dir("sf0.001"))
    log, state = led.account_log, str(tmp_path / "inc")
    first, middle = last_slot_of_day("2026-03-10"), last_slot_of_day("2026-03-20")

    def check(part):
        now = SV.incremental_valuation(spark, part, led.programs, state, first)
        assert rows(now.select(*VALUES)) == rows(VO.pool_valuation(part, led.programs).select(*VALUES))

    arrived = F.col("written_at") < F.lit(dt.datetime(2026, 3, 18))
    check(log.where(arrived & (F.col("slot") <= middle)))
    # A stop after the accounts were stored, before the valuation was.
    SV.apply_versions(f"{state}/accounts", log.where(arrived & (F.col("slot") <= middle + 500)), led.programs)
    # Now also rows that arrived late, below the slots covered before.
    check(log)
    check(log)
    stored = spark.read.parquet(f"{state}/valuation").agg(F.min("covered_slot"), F.max("covered_slot")).first()
    assert stored[0] <= first and stored[1] == log.agg(F.max("slot")).first()[0]


def test_late_rows_below_the_covered_slot_count(spark, tmp_path):
    led = Ledger(spark, data_dir("sf0.001"))
    log = led.account_log
    late = log.where(F.col("owner") == F.lit(bytearray(led.programs.id("stake")))).orderBy("slot").limit(40)
    late = spark.createDataFrame([(*r[:6], dt.datetime(2026, 4, 3)) for r in late.collect()], ACCOUNT_SCHEMA)
    early = log.join(late.select("address", "slot"), ["address", "slot"], "left_anti").select(*log.columns)
    state, slot = str(tmp_path / "inc"), last_slot_of_day("2026-03-10")
    before = SV.incremental_valuation(spark, early, led.programs, state, slot)
    after = SV.incremental_valuation(spark, early.unionByName(late), led.programs, state, slot)
    assert rows(after.select(*VALUES)) == rows(VO.pool_valuation(log, led.programs).select(*VALUES)) != rows(before.select(*VALUES))


def test_jobs_and_streams_share_a_history_table(spark, tmp_path):
    led = Ledger(spark, data_dir("sf0.001"))
    table, quarantine = str(tmp_path / "h"), str(tmp_path / "q")
    days = arrival_days(led.price_ticks, "received_at")
    parts = split(led.price_ticks, "received_at", str(tmp_path / "ticks"), days)
    third = len(parts) // 3

    def stream(number, folders):
        source = tmp_path / f"source{number}"
        source.mkdir()
        for folder in folders:
            (source / os.path.basename(folder)).symlink_to(folder)
        ticks = spark.readStream.schema(TICKS_SCHEMA).parquet(f"{source}/*")
        SP.start_price_stream(ticks, led.history_docs, table, quarantine, str(tmp_path / f"checkpoint{number}")).awaitTermination()

    SP.seed_history(table, led.history_docs)
    SP.add_observations(table, HP.H.read_price_ticks(spark.read.parquet(*parts[:third]))[0])
    # Two streams with checkpoints of their own: both count their batches from 0.
    stream(1, parts[third : 2 * third])
    stream(2, parts[2 * third :])
    assert rows(SP.read_history(spark, table)) == rows(HP.upsert_daily_price(spark, led.root))
