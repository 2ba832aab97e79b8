"""Account log jobs on rows built here (made up for the test), odd rows included."""

import datetime as dt
from decimal import Decimal
from stakelens.sources.accounts import ACCOUNT_SCHEMA, latest_state

T0 = dt.datetime(2026, 3, 2)
A1, A2, A3, A4, A5 = (bytes([i]) * 32 for i in range(1, 6))
OWNER = bytes([9]) * 32


def log(spark, rows):
    return spark.createDataFrame(rows, ACCOUNT_SCHEMA)


def test_latest_state_rules(spark):
    rows = [
        (5, A1, OWNER, Decimal(1), b"a", None, T0),
        (7, A1, OWNER, Decimal(2), b"b", None, T0 - dt.timedelta(1)),    # newer slot, arrived earlier
        (7, A1, OWNER, Decimal(3), b"c", None, T0 + dt.timedelta(1)),    # same slot, later delivery wins
        (3, A2, OWNER, Decimal(1), b"", None, T0),
        (4, A2, OWNER, Decimal(0), b"", None, T0),                       # closed
        (9, A3, OWNER, Decimal(4), b"d", None, T0),
    ]
    state = {bytes(r.address): (r.slot, r.lamports) for r in latest_state(log(spark, rows)).collect()}
    assert state == {A1: (7, Decimal(3)), A3: (9, Decimal(4))}
    as_of = {bytes(r.address): r.slot for r in latest_state(log(spark, rows), upto_slot=6).collect()}
    assert as_of == {A1: 5}
