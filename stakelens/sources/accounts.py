"""The account version log and the states derived from it.

``account_states`` holds every version of every account in arrival order.
The state of an address is its version with the largest slot; a state with
zero lamports is a closed account.  Repeated deliveries share address and
slot and differ at most in ``written_at``.

Design for scale
----------------
Finding the latest version is one shuffle by address.  Jobs usually need a
few derived fields of a few kinds of account, so :func:`latest_state` lets a
caller compute those fields *before* the shuffle and blanks them for
versions of other owners.  Versions of other owners still travel, as narrow
``(address, slot, owner, lamports)`` tombstones, because a later version
under another owner (a closed or reassigned account) must win.  The
aggregate is a partial-then-final max of a ``(slot, ...)`` struct, so an
address with very many versions is collapsed map-side.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACCOUNT_SCHEMA = T.StructType(
    [
        T.StructField("slot", T.LongType()),
        T.StructField("address", T.BinaryType()),
        T.StructField("owner", T.BinaryType()),
        T.StructField("lamports", T.DecimalType(20, 0)),
        T.StructField("data", T.BinaryType()),
        T.StructField("parsed", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

# Ledger clock: slot FIRST_SLOT starts 2026-03-01 00:00 UTC, 0.4 s per slot.
FIRST_SLOT = 401_000_000
SLOTS_PER_DAY = 216_000
FIRST_DAY = "2026-03-01"


def read_account_log(spark: SparkSession, path: str) -> DataFrame:
    """The version log with its declared schema (nothing inferred)."""
    return spark.read.schema(ACCOUNT_SCHEMA).parquet(path)


def latest_state(
    log: DataFrame,
    values: Mapping[str, Column] | None = None,
    owners: list[bytes] | None = None,
    upto_slot: int | Column | None = None,
    live: bool = True,
    keep_others: bool = False,
) -> DataFrame:
    """Per address, the fields of its version with the largest slot.

    ``values`` are computed per version before the shuffle (default: the
    stored columns).  With ``owners`` given, only versions owned by one of
    them carry their values and only such states are returned.
    ``upto_slot`` ignores versions above it (the state as of that slot).
    ``live`` drops closed states.  ``keep_others`` keeps the states of
    other owners too, with a null owner and null values, for jobs that
    need to know whether any live account sits at an address.  Output:
    address, slot, owner, lamports and the value columns.
    """
    if values is None:
        values = {"data": F.col("data"), "parsed": F.col("parsed")}
    if upto_slot is not None:
        log = log.where(F.col("slot") <= upto_slot)
    # Ties on slot (repeated deliveries) go to the latest delivery.
    fields = [F.col("slot"), F.col("written_at")]
    if owners is None:
        fields.append(F.col("owner"))
        keep = None
    else:
        # A one-byte owner index instead of the 32-byte owner keeps the
        # shuffled rows narrow; -1 marks a version of another owner.
        index = F.lit(-1)
        for i, o in reversed(list(enumerate(owners))):
            index = F.when(F.col("owner") == F.lit(bytearray(o)), F.lit(i)).otherwise(index)
        fields.append(index.cast("tinyint").alias("owner_index"))
        keep = index >= 0
    fields.append(F.col("lamports"))
    for name, expr in values.items():
        fields.append((expr if keep is None else F.when(keep, expr)).alias(name))
    latest = (
        log.select("address", F.struct(*fields).alias("v"))
        .groupBy("address")
        .agg(F.max("v").alias("v"))
        .select("address", "v.*")
        .drop("written_at")
    )
    if owners is not None:
        owner = F.lit(None).cast("binary")
        for i, o in enumerate(owners):
            owner = F.when(F.col("owner_index") == i, F.lit(bytearray(o))).otherwise(owner)
        if not keep_others:
            latest = latest.where(F.col("owner_index") >= 0)
        latest = latest.select("address", "slot", owner.alias("owner"), "lamports", *values.keys())
    if live:
        latest = latest.where(F.col("lamports") != 0)
    return latest


def ledger_day(slot: Column) -> Column:
    """Days from FIRST_DAY to the UTC day that a slot falls into."""
    return F.floor((slot - F.lit(FIRST_SLOT)) / F.lit(SLOTS_PER_DAY)).cast("int")


def date_of(day: Column) -> Column:
    """The date of a number of days from FIRST_DAY."""
    return F.date_add(F.lit(FIRST_DAY).cast("date"), day)


def slot_at(time: Column) -> Column:
    """The slot that was running at a timestamp."""
    start = F.unix_micros(F.lit(f"{FIRST_DAY} 00:00:00+00:00").cast("timestamp"))
    return F.lit(FIRST_SLOT) + F.floor((F.unix_micros(time) - start) / F.lit(86_400_000_000 // SLOTS_PER_DAY))


def last_slot_of_day(day: str) -> int:
    """The last slot before the UTC midnight that ends ``day``."""
    import datetime as dt

    d = (dt.date.fromisoformat(day) - dt.date.fromisoformat(FIRST_DAY)).days
    return FIRST_SLOT + (d + 1) * SLOTS_PER_DAY - 1
