"""Daily price history: reading, validating, merging and writing."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from conftest import data_dir
from stakelens.plans import history as HP
from stakelens.sources.tables import TICKS_SCHEMA

T = dt.datetime


def ticks(spark, rows):
    return spark.createDataFrame(rows, TICKS_SCHEMA)


def test_history_documents_round_trip(spark):
    root = data_dir("sf0.01")
    history = {(r.pool, r.day): r.price for r in HP.upsert_daily_price(spark, root).collect()}
    for r in HP.write_price_history(spark, root).collect():
        doc = json.loads(r.json, parse_float=Decimal, parse_int=Decimal)
        assert list(doc) == sorted(doc)
        for day, value in doc.items():
            assert history[(r.pool, dt.date.fromisoformat(day))] == value
        assert "0," not in r.json.replace("0,0", "")  # no trailing zeros before a separator
