"""Session settings the jobs rely on, and the shared work location."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings that make the jobs' plans behave as designed: AQE re-plans joins
# from runtime sizes (a side is broadcast only when its measured size is
# under the threshold) and splits skewed shuffle partitions.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Stored shared states are removed once no DataFrame refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# Runtime settings every job applies to its session.  The runtime
# bloom-filter join rewrite is off: on Spark 4.1 it can copy an Arrow-batched
# UDF that computes a join key (base58 text, derived addresses) into a
# filter subquery that Spark then fails to compile.
RUNTIME_CONF = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Applies :data:`RUNTIME_CONF` to a session (idempotent)."""
    for k, v in RUNTIME_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    return spark


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "stakelens") -> SparkSession:
    """A local session for tests and single-machine runs (UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", os.environ.get("STAKELENS_DRIVER_MEMORY", "16g"))
    )
    for k, v in {**JOB_CONF, **RUNTIME_CONF}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session with
    no such setting gets a fresh private folder, which is then registered as
    the session's checkpoint directory.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if path:
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="stakelens-work-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique location under the work folder for one run's output."""
    import uuid

    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Computes ``df`` once and stores it in the shared checkpoint folder.

    Used for an intermediate table that several branches of one plan read
    (such as the live account state): each branch then reads the stored
    rows instead of repeating the aggregation, and the lineage is cut, so
    a lost executor costs a re-read, not a recomputation from the log.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
