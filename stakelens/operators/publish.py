"""Publishing datasets together as one version, and the registries' JSON form.

Layout under a publication root::

    <root>/data/<version>/<attempt>/<dataset>/          one folder per dataset
    <root>/manifest/version=<version>/attempt=<attempt>/ that attempt's manifest

A version is the epoch milliseconds of its ``as_of`` time; an attempt is
one run publishing it.  Every dataset of an attempt is written first, into
folders of its own; the manifest rows are appended last.  Readers take the
newest version and, within it, the attempt published last, so they see
either the whole previous publication or the whole new one.  A dataset not
rewritten by a new version is carried over: its manifest row points at its
old location.  If any write fails the manifest is never written and the
previous publication stays current; rerunning publishes a fresh attempt.
Nothing already written is removed.  Assumes one writer per root.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stakelens.functions.jsontext import object_text, overlay, parse_json_document, quoted

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("carried", T.BooleanType()),
        T.StructField("location", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("published_at", T.LongType()),
        T.StructField("version", T.LongType()),
        T.StructField("attempt", T.StringType()),
    ]
)


def version_of(as_of: dt.datetime) -> int:
    """Epoch milliseconds of a UTC time (naive times are taken as UTC)."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (as_of - epoch) // dt.timedelta(milliseconds=1)


def current_manifest(spark: SparkSession, root: str, below: int | None = None) -> DataFrame | None:
    """Rows of the newest complete manifest (of a version less than ``below``,
    if given), or None when there is none."""
    path = f"{root}/manifest"
    try:
        manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(path)
        if below is not None:
            manifest = manifest.where(F.col("version") < below)
        newest = manifest.agg(F.max("version")).first()[0]
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise
    if newest is None:
        return None
    rows = manifest.where(F.col("version") == newest)
    last = rows.orderBy(F.col("published_at").desc(), F.col("attempt").desc()).select("attempt").first()[0]
    return rows.where(F.col("attempt") == last)


def read_dataset(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """The current version of one published dataset."""
    manifest = current_manifest(spark, root)
    row = None if manifest is None else manifest.where(F.col("dataset") == dataset).first()
    if row is None:
        raise KeyError(f"dataset {dataset!r} is not published under {root}")
    reader = spark.read.text if row["format"] == "text" else spark.read.parquet
    return reader(row["location"])


def _write(df: DataFrame, path: str, fmt: str) -> int:
    if fmt == "text":
        df.write.mode("error").text(path)
    else:
        df.write.mode("error").parquet(path)
    spark = df.sparkSession
    # The count reads back what was committed (Parquet footers for tables).
    reader = spark.read.text if fmt == "text" else spark.read.parquet
    return reader(path).count()


def publish_snapshot(
    spark: SparkSession,
    datasets: dict[str, DataFrame],
    root: str,
    as_of: dt.datetime,
    formats: dict[str, str] | None = None,
) -> DataFrame:
    """Publishes ``datasets`` as one version; returns its manifest rows.

    ``formats`` maps a dataset to 'text' (one JSON line per row, from a
    single string column) or 'parquet' (default).  Datasets of the newest
    older version that are not given here are carried over unchanged.  Readers
    go on seeing a newer version, if there is one.
    """
    formats = formats or {}
    version = version_of(as_of)
    attempt = uuid.uuid4().hex
    previous = current_manifest(spark, root, below=version)
    rows = []
    for name, df in datasets.items():
        fmt = formats.get(name, "parquet")
        location = f"{root}/data/{version}/{attempt}/{name}"
        rows.append((name, _write(df, location, fmt), False, location, fmt))
    if previous is not None:
        for r in previous.collect():
            if r["dataset"] not in datasets:
                rows.append((r["dataset"], r["row_count"], True, r["location"], r["format"]))
    published_at = time.time_ns() // 1000
    manifest = spark.createDataFrame(
        [(*r, published_at, version, attempt) for r in rows], MANIFEST_SCHEMA
    )
    manifest.coalesce(1).write.mode("append").partitionBy("version", "attempt").parquet(f"{root}/manifest")
    return manifest.select("dataset", "version", "row_count", "carried")


def dst_registry_lines(registry: DataFrame) -> DataFrame:
    """The DST registry as JSON lines: one nested object per DST.

    Keys: address, data (the decoded record, u64 as strings),
    directorAddress, director (omitted when there is none) and metadata.
    """
    director = F.when(F.col("director").isNotNull(), F.concat(F.lit(',"director":'), F.col("director")))
    line = F.concat(
        F.lit('{"address":'), quoted(F.col("address")),
        F.lit(',"data":'), F.col("data"),
        F.lit(',"directorAddress":'), quoted(F.col("director_address")),
        F.coalesce(director, F.lit("")),
        F.lit(',"metadata":'), F.col("metadata"),
        F.lit("}"),
    )
    return registry.select(F.col("address").alias("id"), line.alias("json"))


def stake_pool_lines(registry: DataFrame) -> DataFrame:
    """Stake-pool registry rows as JSON lines: the pool's fields as given,
    then stakePool (its address) and metadata, which is omitted when the
    mint resolved to nothing."""
    parsed = parse_json_document(F.col("fields"))
    base = F.coalesce(parsed["fields"], F.create_map().cast("map<string,string>"))
    extra = F.map_concat(
        F.create_map(F.lit("stakePool"), quoted(F.col("stake_pool"))),
        F.when(
            F.col("metadata").isNotNull(), F.create_map(F.lit("metadata"), F.col("metadata"))
        ).otherwise(F.create_map().cast("map<string,string>")),
    )
    return registry.select(
        F.col("program"), F.col("stake_pool").alias("id"), object_text(overlay(base, extra)).alias("json")
    )
