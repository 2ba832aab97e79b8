"""Price-history jobs over one data set: stored histories, observations,
their daily merge and the per-pool JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakelens.functions.base58 import decode_text
from stakelens.operators import history as H
from stakelens.operators import valuation as V
from stakelens.operators.keys import keys_to_text
from stakelens.session import fresh_dir, materialize
from stakelens.sources.tables import Ledger
from stakelens.streaming import prices as SP


def read_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Stored history documents as rows; fails on an unreadable document."""
    return H.read_price_history(Ledger(spark, root).history_docs)


def read_price_ticks(spark: SparkSession, root: str, quarantine_out: str | None = None) -> DataFrame:
    """Usable price observations, each distinct row once.

    Ticks whose text is not a number are written to the quarantine table at
    ``quarantine_out`` (default: a new folder under the work folder).
    """
    usable, quarantine = H.read_price_ticks(Ledger(spark, root).price_ticks)
    quarantine.write.mode("error").parquet(quarantine_out or fresh_dir(spark, "tick-quarantine"))
    return usable


def price_tick_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Price observations whose text is not a plain decimal number."""
    return H.read_price_ticks(Ledger(spark, root).price_ticks)[1]


def merged_history(led: Ledger) -> DataFrame:
    stored = H.read_price_history(led.history_docs)
    observations = H.observations_by_day(H.read_price_ticks(led.price_ticks)[0])
    return H.upsert_daily_price(stored, observations)


def upsert_daily_price(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Stored history merged with all usable observations, one row per pool and day.

    The history table at ``table`` (default: a new folder under the work
    folder) is seeded with the stored histories; then only the pool-days that
    the observations touch are written. Returns the table.
    """
    led = Ledger(spark, root)
    table = table or fresh_dir(spark, "price-history")
    SP.seed_history(table, led.history_docs)
    SP.add_observations(table, H.read_price_ticks(led.price_ticks)[0])
    return SP.read_history(spark, table)


def write_price_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One date-keyed JSON price document per pool, from the merged history.

    The documents are also written as one text line per pool to ``out``
    (default: a new folder under the work folder).
    """
    docs = materialize(H.price_history_json(merged_history(Ledger(spark, root))))
    H.write_price_history_lines(docs, out or fresh_dir(spark, "price-history-lines"))
    return docs


def pool_yield_history(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Growth and annual yield of each pool's share price since the latest
    priced day at least ``days`` days earlier; null where there is none.

    Days without a price above 0 don't count. One window per pool, over at
    most one row per calendar day.
    """
    prices = merged_history(Ledger(spark, root)).where(F.col("price") > 0).select("pool", "day", "price")
    earlier = Window.partitionBy("pool").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -days)
    based = prices.withColumn("_b", F.last(F.struct("day", "price")).over(earlier))
    ratio = F.col("price").cast("double") / F.col("_b.price").cast("double")
    span = F.date_diff("day", F.col("_b.day"))
    return based.select(
        "pool", "day", "price", F.col("_b.day").alias("base_day"),
        (ratio - 1).alias("growth"), (F.pow(ratio, F.lit(365.0) / span) - 1).alias("apy"),
    )


def single_pool_price_run(
    spark: SparkSession, root: str, pool: str | None = None, day: str = "2026-03-31", out: str | None = None
) -> DataFrame:
    """One pool's price history with its current share price set for ``day``.

    ``pool`` is a base58 key (default: the live pool with the largest LP
    supply). Only that pool is valued. The updated history is also written as
    one date-keyed JSON object to ``out`` (default: a new folder under the work
    folder). Fails if there is no such live pool or its history is unreadable.
    """
    led = Ledger(spark, root)
    valued = V.value_one_pool(led.account_log, led.programs, None if pool is None else decode_text(pool) or b"")
    now = keys_to_text(valued, "pool").select(
        "pool", F.lit(day).cast("date").alias("day"), "price", F.lit(day).cast("timestamp").alias("observed_at")
    )
    now = materialize(now)
    stored = H.read_price_history(led.history_docs.where(F.col("pool") == now.first()["pool"]))
    merged = materialize(H.upsert_daily_price(stored, now))
    H.write_price_history_lines(H.price_history_json(merged), out or fresh_dir(spark, "pool-price-run"))
    return merged.select("pool", "day", "price")


# Reference queries (DuckDB) stating what the jobs above return.

READ_PRICE_HISTORY_SQL = """
WITH k AS (SELECT DISTINCT pool, body, unnest(json_keys(body)) AS day_text FROM history_docs),
v AS (SELECT pool, day_text, json_extract(body, '$."' || day_text || '"') AS value FROM k)
SELECT pool, CAST(day_text AS DATE) AS day,
  CASE WHEN json_type(value) = 'NULL' THEN NULL ELSE CAST(value::VARCHAR AS DECIMAL(38,8)) END AS price,
  NULL::TIMESTAMP AS observed_at
FROM v
"""

READ_PRICE_TICKS_SQL = """
SELECT DISTINCT pool, TRY_CAST(price AS DECIMAL(38,8)) AS price,
  timezone('UTC', observed_at) AS observed_at, timezone('UTC', received_at) AS received_at
FROM price_ticks
WHERE price IS NULL OR (regexp_full_match(price, '[+-]?[0-9]+(\\.[0-9]+)?') AND TRY_CAST(price AS DECIMAL(38,8)) IS NOT NULL)
"""

UPSERT_DAILY_PRICE_SQL = f"""
WITH obs AS (
  SELECT pool, CAST(observed_at AS DATE) AS day, price, observed_at FROM ({READ_PRICE_TICKS_SQL})
),
rows AS (SELECT * FROM ({READ_PRICE_HISTORY_SQL}) UNION ALL SELECT * FROM obs),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pool, day
    ORDER BY observed_at DESC NULLS LAST, price IS NOT NULL DESC, price DESC) AS rn
  FROM rows
)
SELECT pool, day, price, observed_at FROM ranked WHERE rn = 1
"""

WRITE_PRICE_HISTORY_SQL = f"""
SELECT pool, '{{' || string_agg('"' || strftime(day, '%Y-%m-%d') || '":' ||
  coalesce(regexp_replace(regexp_replace(price::VARCHAR, '0+$', ''), '\\.$', ''), 'null'), ',' ORDER BY day) || '}}' AS json
FROM ({UPSERT_DAILY_PRICE_SQL}) GROUP BY pool
"""

POOL_YIELD_HISTORY_SQL = f"""
WITH based AS (
  SELECT pool, day, price, max(day) OVER earlier AS base_day, arg_max(price, day) OVER earlier AS base_price
  FROM ({UPSERT_DAILY_PRICE_SQL}) WHERE price > 0
  WINDOW earlier AS (PARTITION BY pool ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 7 DAY PRECEDING)
)
SELECT pool, day, price, base_day, price::DOUBLE / base_price::DOUBLE - 1 AS growth,
  pow(price::DOUBLE / base_price::DOUBLE, 365.0 / date_diff('day', base_day, day)) - 1 AS apy
FROM based
"""
