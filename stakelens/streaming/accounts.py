"""Current account state maintained from a stream of account versions.

Each micro-batch adds its latest version per address to a state table (see
:mod:`stakelens.streaming.state`), and readers take the one with the largest slot:
late rows never undo newer state, and repeated deliveries change nothing. Closed
accounts (lamports 0) stay in the table, which keeps an older late version from
bringing them back; the live view leaves them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stakelens.operators.keys import keys_to_text
from stakelens.streaming.state import add_batch, latest_per_key, start_stream

STATE_VALUES = ["written_at", "owner", "lamports", "data", "parsed"]


def start_account_state_stream(versions: DataFrame, state_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Starts the query that keeps ``state_path`` current from ``versions``.

    ``versions`` is a streaming DataFrame of account_states rows; for
    ``available_now`` see :func:`stakelens.streaming.state.start_stream`.
    """

    def apply(batch: DataFrame, writer: str, number: int) -> None:
        add_batch(latest_per_key(batch, ["address"], STATE_VALUES), state_path, writer, number)

    return start_stream(versions, apply, checkpoint, available_now)


def live_accounts(spark: SparkSession, state_path: str) -> DataFrame:
    """The live accounts of a state table, keys in base58."""
    state = latest_per_key(spark.read.parquet(state_path), ["address"], STATE_VALUES).where(F.col("lamports") != 0)
    return keys_to_text(state, "address", "owner").select("address", "owner", "lamports", "data", "parsed", "slot")
