"""Jobs about the past against whole states computed at every day or moment."""

import datetime as dt
import json
import random
import struct
from decimal import Decimal

import brute
import pytest
from conftest import data_dir
from stakelens.operators.valuation import pool_valuation
from stakelens.plans import tokens as TK
from stakelens.sources.programs import POOL_TAG, Programs

DATA_SETS = ["sf0.001", "odd"]


def tuples(df) -> set:
    rows = [tuple(r) for r in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_registry_changes_match_whole_snapshots(spark, data_set):
    root = data_dir(data_set)
    assert tuples(TK.registry_daily_changes(spark, root)) == brute.registry_changes(root)


# Made-up program ids.
PROGRAMS = Programs({"pool": bytes([7]) * 32, "stake": bytes([8]) * 32}, {"pool": "sol_vault"})


def pool_version(pool: bytes, slot: int, supply: int, lamports: int = 5) -> tuple:
    data = POOL_TAG + bytes(128) + struct.pack("<Q", supply) + bytes(83)
    return (slot, pool, PROGRAMS.id("pool"), Decimal(lamports), data, None, dt.datetime(2026, 3, 1))


def stake_version(account: bytes, slot: int, pool: bytes, stake: int, lamports: int = 5) -> tuple:
    parsed = json.dumps({"info": {"stake": {"delegation": {"stake": str(stake)}}}})
    return (slot, account, PROGRAMS.id("stake"), Decimal(lamports), bytes(44) + pool + bytes(124), parsed, dt.datetime(2026, 3, 1))
