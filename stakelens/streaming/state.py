"""Tables that several writers add to, safe to interrupt and to replay.

Every write adds one partition, named by its writer and batch number, and nothing
else changes. A stream writes under the id that its checkpoint keeps, so a replayed
batch replaces just its own partition; a batch job is a new writer each time. Readers
take the largest version per key, which doesn't depend on who wrote first: late,
repeated and overlapping rows are harmless.

To shorten a table of very many batches, write what its reader returns to a new one.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import Future

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stakelens.session import work_dir

#: How far arrival times in an account log may be out of order.
ARRIVAL_SLACK = dt.timedelta(hours=1)


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows of a table, or None while nothing is there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def add_batch(rows: DataFrame, path: str, writer: str | None = None, batch: int = 0) -> None:
    """Adds rows as a writer's batch (default: the only one of a new writer)."""
    writer = writer or f"job-{uuid.uuid4().hex}"
    (
        rows.withColumns({"writer": F.lit(writer), "batch": F.lit(batch).cast("bigint")})
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("writer", "batch")
        .parquet(path)
    )


def start_stream(
    rows: DataFrame, apply: Callable[[DataFrame, str, int], None], checkpoint: str, available_now: bool
) -> StreamingQuery:
    """Starts the query that calls ``apply`` with every micro-batch, the stream's
    writer name and the batch's number.

    With ``available_now`` the query processes what is there and stops; without it, it
    keeps running on new input.
    """
    work_dir(rows.sparkSession)
    name: Future[str] = Future()
    writer = rows.writeStream.foreachBatch(lambda batch, number: apply(batch, name.result(), number))
    writer = writer.option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
    # The id persists across restarts from the same checkpoint.
    name.set_result(f"stream-{query.id}")
    return query


def latest_per_key(versions: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per key, the version with the largest slot, then the largest values in order."""
    return versions.groupBy(*keys).agg(F.max(F.struct("slot", *values)).alias("_v")).select(*keys, "_v.*")


def newer_rows(log: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The rows of an account log that a table of its versions may lack: those above
    its largest slot, and late ones, which reached the log after the last row that the
    table knows (or up to :data:`ARRIVAL_SLACK` before it, as clocks differ)."""
    if stored is None:
        return log
    slot, arrived = stored.agg(F.max("slot"), F.max("written_at")).first()
    if slot is None:
        return log
    known: Column = (F.col("slot") <= slot) & (F.col("written_at") < F.lit(arrived - ARRIVAL_SLACK))
    return log.where(~F.coalesce(known, F.lit(False)))
