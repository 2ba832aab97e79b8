"""Day-to-day changes of the registries: entries that came, went or differ.

An entry can only differ on a day on which its own account or its director's has a
new version, so only those days are compared, each with the entry's state before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakelens.operators.decode import DIRECTOR_SIZE, DST_SIZE
from stakelens.operators.tokens import stake_pool_fields, with_dst_keys
from stakelens.session import materialize
from stakelens.sources.programs import STAKE_POOL_DATASETS, Programs

DST_REGISTRY = "dst_registry"
#: Not a registry of its own: what a DST's entry says about its director.
DIRECTOR = "director"


def _contents(programs: Programs) -> list[tuple[str, bytes, Column, Column]]:
    """(dataset, owner, whether an account is an entry, what is compared of it)."""
    data = F.col("data")
    parsed = stake_pool_fields(F.col("parsed"))
    # Variants have sorted members and no spacing. They can't hold a repeated member;
    # such a text is compared as it is.
    text = F.coalesce(F.to_json(F.try_parse_json(parsed["fields"])), parsed["fields"]).cast("binary")
    pools = [(dataset, programs.id(r), parsed["account_type"] == 1, text) for r, dataset in STAKE_POOL_DATASETS.items() if r in programs.ids]
    return [
        (DST_REGISTRY, programs.id("dst"), F.length(data) >= DST_SIZE, F.substring(data, 9, DST_SIZE - 8)),
        (DIRECTOR, programs.id("director"), F.length(data) >= DIRECTOR_SIZE, F.substring(data, 9, DIRECTOR_SIZE - 8)),
        *pools,
    ]


def entry_versions(log: DataFrame, programs: Programs, day: Column) -> DataFrame:
    """dataset, address, day and content of every entry at the end of the days with
    new versions of it; content is null on the day on which it is no entry any more."""
    kind, content = F.lit(None).cast("string"), F.lit(None).cast("binary")
    for dataset, owner, is_entry, value in _contents(programs):
        here = (F.col("lamports") != 0) & (F.col("owner") == F.lit(bytearray(owner))) & is_entry
        kind, content = F.when(here, dataset).otherwise(kind), F.when(here, value).otherwise(content)
    last = log.select("address", day.alias("day"), F.struct("slot", "written_at", kind.alias("kind"), content.alias("content")).alias("v"))
    last = last.groupBy("address", "day").agg(F.max("v").alias("v")).select("address", "day", "v.kind", "v.content")
    was = F.lag("kind").over(Window.partitionBy("address").orderBy("day"))
    both = last.withColumn("was", was).where(F.col("kind").isNotNull() | F.col("was").isNotNull())
    now = F.struct(F.col("kind").alias("dataset"), "content")
    gone = F.struct(F.when(~F.col("was").eqNullSafe(F.col("kind")), F.col("was")).alias("dataset"), F.lit(None).cast("binary").alias("content"))
    return both.select("address", "day", F.inline(F.array(now, gone))).where(F.col("dataset").isNotNull())


def with_directors(dsts: DataFrame, directors: DataFrame, programs: Programs) -> DataFrame:
    """DST entries with their director's content as part of their own, on all days on
    which either changed."""
    mint = F.substring("content", 1, 32)
    keys = with_dst_keys(dsts.where(F.col("content").isNotNull()).select(mint.alias("token_mint")).distinct(), programs)
    own = materialize(dsts.withColumn("token_mint", mint).join(keys.select("token_mint", "director_address"), "token_mint", "left"))
    next_day = F.lead("day").over(Window.partitionBy("address").orderBy("day"))
    directors = directors.select(F.col("address").alias("director_address"), F.col("day").alias("since"), next_day.alias("until"), F.col("content").alias("director"))
    directors = materialize(directors)
    led = own.select("address", "director_address").distinct().join(directors, "director_address")
    days = own.select("address", "day").union(led.select("address", "since")).distinct()
    # The entry as it stood on each of these days, then its director on that day.
    version = F.struct(F.col("day").alias("since"), "content", "director_address")
    states = days.join(own.select("address", "day", version.alias("own")), ["address", "day"], "left")
    states = states.withColumn("own", F.max("own").over(Window.partitionBy("address").orderBy("day")))
    states = states.select("address", "day", "own.content", "own.director_address")
    in_time = (F.col("day") >= F.col("since")) & (F.col("until").isNull() | (F.col("day") < F.col("until")))
    states = states.alias("s").join(directors.alias("d"), (F.col("s.director_address") == F.col("d.director_address")) & in_time, "left")
    # A director's content has a fixed length, so the joined bytes differ if a part does.
    content = F.concat("content", F.coalesce("director", F.lit(bytearray())))
    return states.select("address", "day", F.lit(DST_REGISTRY).alias("dataset"), content.alias("content"))


def registry_changes(log: DataFrame, programs: Programs, day: Column) -> DataFrame:
    """day, dataset, address and change ('added', 'removed' or 'changed') of every
    registry entry that differs from its state at the day before's end."""
    versions = materialize(entry_versions(log, programs, day))
    dsts = with_directors(versions.where(F.col("dataset") == DST_REGISTRY), versions.where(F.col("dataset") == DIRECTOR), programs)
    entries = versions.where(~F.col("dataset").isin(DST_REGISTRY, DIRECTOR)).unionByName(dsts)
    before = F.lag("content").over(Window.partitionBy("dataset", "address").orderBy("day"))
    change = (
        F.when(F.col("before").eqNullSafe(F.col("content")), None)
        .when(F.col("before").isNull(), "added")
        .when(F.col("content").isNull(), "removed")
        .otherwise("changed")
    )
    return entries.withColumn("before", before).select("day", "dataset", "address", change.alias("change")).where(F.col("change").isNotNull())
