"""Daily price history kept current by batch jobs and streams of price observations.

Each batch adds its latest usable observation per pool and day to the history table
(see :mod:`stakelens.streaming.state`); unusable ones go to a quarantine table. Readers
take the day's latest observation, ties going to the larger price, nulls last. That is
a max, so late ticks, repeated ticks and a replayed batch all leave the same history.
The stored histories are a batch of their own, written again at every start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stakelens.operators import history as H
from stakelens.streaming.state import add_batch, start_stream


def seed_history(history_path: str, history_docs: DataFrame) -> None:
    """Adds the stored histories to the table, in place of those added before."""
    add_batch(H.read_price_history(history_docs), history_path, "stored-histories")


def add_observations(history_path: str, usable: DataFrame, writer: str | None = None, batch: int = 0) -> None:
    """Adds a batch of usable observations to the history table."""
    add_batch(H.latest_prices(H.observations_by_day(usable)), history_path, writer, batch)


def start_price_stream(
    ticks: DataFrame,
    history_docs: DataFrame,
    history_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the query that merges streamed ``ticks`` into ``history_path``."""
    seed_history(history_path, history_docs)

    def apply(batch: DataFrame, writer: str, number: int) -> None:
        usable, bad = H.read_price_ticks(batch)
        add_batch(bad, quarantine_path, writer, number)
        add_observations(history_path, usable, writer, number)

    return start_stream(ticks, apply, checkpoint, available_now)


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """One row per pool and day."""
    return H.latest_prices(spark.read.parquet(history_path))
