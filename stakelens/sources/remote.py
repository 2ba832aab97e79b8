"""Reading from remote services in bounded, failure-isolated batches.

Both readers take the request function from the caller, so the library
itself opens no connection.  Requests run inside tasks: the input keys are
deduplicated and spread over ``parallelism`` partitions, and each task
sends its keys in batches.  A failed request turns into error rows for
just the keys it covered; the job goes on.  Because Spark may run a task
more than once, results are written to ``out_path`` and read back, so
every later step sees one fixed answer per key.  ``out_path`` must not
exist yet.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DOCS_SCHEMA = T.StructType(
    [
        T.StructField("uri", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

ACCOUNTS_SCHEMA = T.StructType(
    [
        T.StructField("address", T.BinaryType()),
        T.StructField("found", T.BooleanType()),
        T.StructField("owner", T.BinaryType()),
        T.StructField("lamports", T.DecimalType(20, 0)),
        T.StructField("data", T.BinaryType()),
        T.StructField("parsed", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def _error_text(exc: BaseException) -> str:
    return f"{type(exc).__name__}: {exc}"


def fetch_documents(
    uris: DataFrame, fetch: Callable[[str], str], out_path: str, parallelism: int = 8
) -> DataFrame:
    """Fetches each distinct ``uri`` once: uri, body, error, fetched_at.

    ``fetch(uri)`` returns the response text or raises; a raise gives that
    row an error and a null body.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for uri in batch["uri"].tolist():
                try:
                    body, error = fetch(uri), None
                except Exception as exc:
                    body, error = None, _error_text(exc)
                rows.append((uri, body, error, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))
            yield pd.DataFrame(rows, columns=[f.name for f in DOCS_SCHEMA.fields])

    wanted = uris.select("uri").where(F.col("uri").isNotNull()).distinct().repartition(parallelism)
    wanted.mapInPandas(run, DOCS_SCHEMA).write.mode("error").parquet(out_path)
    return uris.sparkSession.read.schema(DOCS_SCHEMA).parquet(out_path)


def fetch_accounts_batched(
    keys: DataFrame,
    fetch: Callable[[list[bytes]], list[dict | None]],
    out_path: str,
    batch_size: int = 100,
    parallelism: int = 8,
) -> DataFrame:
    """Reads each distinct ``address`` (32-byte key) from a remote node.

    ``fetch(keys)`` answers one request of at most ``batch_size`` keys
    with one entry per key, in order: a dict with owner, lamports, data
    and parsed, or None for an account that does not exist.  A request
    that raises, or answers with the wrong number of entries, gives every
    key of that batch an error row.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be positive")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[bytes] = []

        def answer(chunk: list[bytes]) -> pd.DataFrame:
            try:
                result = list(fetch(chunk))
                if len(result) != len(chunk):
                    raise ValueError(f"{len(result)} answers for {len(chunk)} keys")
                rows = [
                    (k, False, None, None, None, None, None)
                    if a is None
                    else (k, True, a.get("owner"), a.get("lamports"), a.get("data"), a.get("parsed"), None)
                    for k, a in zip(chunk, result)
                ]
            except Exception as exc:
                rows = [(k, None, None, None, None, None, _error_text(exc)) for k in chunk]
            return pd.DataFrame(rows, columns=[f.name for f in ACCOUNTS_SCHEMA.fields])

        for batch in batches:
            pending.extend(bytes(k) for k in batch["address"].tolist())
            while len(pending) >= batch_size:
                chunk, pending = pending[:batch_size], pending[batch_size:]
                yield answer(chunk)
        if pending:
            yield answer(pending)

    wanted = keys.select("address").where(F.col("address").isNotNull()).distinct().repartition(parallelism)
    wanted.mapInPandas(run, ACCOUNTS_SCHEMA).write.mode("error").parquet(out_path)
    return keys.sparkSession.read.schema(ACCOUNTS_SCHEMA).parquet(out_path)
