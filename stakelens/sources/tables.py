"""Input tables of one data set, read with their declared schemas.

A data set is a folder holding one Parquet table per name.  Everything is
lazy except the programs table, which is small configuration.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stakelens.session import configure
from stakelens.sources.accounts import read_account_log
from stakelens.sources.programs import Programs, load_programs

OFFCHAIN_SCHEMA = T.StructType(
    [
        T.StructField("uri", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)
LEGACY_SCHEMA = T.StructType([T.StructField("pos", T.LongType()), T.StructField("entry", T.StringType())])
HISTORY_SCHEMA = T.StructType([T.StructField("pool", T.StringType()), T.StructField("body", T.StringType())])
TICKS_SCHEMA = T.StructType(
    [
        T.StructField("pool", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


class Ledger:
    """The tables of one data set under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    @cached_property
    def programs(self) -> Programs:
        return load_programs(self.spark, self.path("programs"))

    @property
    def account_log(self) -> DataFrame:
        return read_account_log(self.spark, self.path("account_states"))

    @property
    def offchain_docs(self) -> DataFrame:
        return self._read("offchain_docs", OFFCHAIN_SCHEMA)

    @property
    def legacy_entries(self) -> DataFrame:
        return self._read("legacy_entries", LEGACY_SCHEMA)

    @property
    def history_docs(self) -> DataFrame:
        return self._read("history_docs", HISTORY_SCHEMA)

    @property
    def price_ticks(self) -> DataFrame:
        return self._read("price_ticks", TICKS_SCHEMA)
