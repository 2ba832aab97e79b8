"""Secrets in texts, including credentials that only their parts give away.

Some patterns are reliable alone: a value assigned to a name like ``password``, a
cloud access key id, a long hexadecimal string. Others are weak: a bare key of 40
characters, an account name or an address of a service is usually harmless. Such a
part is reported only if the parts that complete a credential lie within its scope,
a stretch of text around it: a key needs an account or access id, an account needs a
secret, and an endpoint needs both.

Everything is native column work. Matches become rows (document, start, end), and the
join of the parts with their scopes is a range frame over a document's rows in the
order of their places: each scope sees its parts without building pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Kind:
    """A kind of part: its pattern, its role in a credential and what a match needs.

    Matches are found from left to right; those whose group ``group`` has fewer than
    ``least`` characters are then dropped. ``needs`` names the roles that must lie
    within the scope of a weak part.
    """

    name: str
    role: str
    pattern: str
    group: int = 0
    least: int = 1
    needs: tuple[str, ...] = ()


KINDS = (
    Kind("assign", "secret", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Kind("access", "account", r"AKIA[A-Z0-9]+", 0, 16),
    # The same matches as all runs of at least one digit of which those under 32 are dropped.
    Kind("hex", "secret", r"[0-9a-f]{32,}", 0, 32),
    Kind("key", "secret", r"(?<![A-Za-z0-9/+])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])", needs=("account",)),
    Kind("account", "account", r"""(?i)\b(?:access_?key_?id|client_?id|account|user_?name|user|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@+-]{3,}""", needs=("secret",)),
    Kind("endpoint", "endpoint", r"""(?i)\b(?:https?|wss?|ftp|s3|jdbc:[a-z0-9]{1,20}|postgres|postgresql|mysql|mongodb|redis|amqp)://[^\s"'<>]+""", needs=("account", "secret")),
)

#: Characters between the starts of two parts of one credential.
SCOPE = 300


def _matches(text: Column, number: int, kind: Kind) -> Column:
    """All matches of a kind: kind, the characters since the match before (gap), its
    characters (size), and those that count towards the least (value)."""
    def lengths(strings: Column) -> Column:
        return F.transform(strings, F.char_length)

    found = F.arrays_zip(
        lengths(F.split(text, kind.pattern, -1)),
        lengths(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))),
        lengths(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group))),
    )
    # The text after the last match has no match of its own.
    found = F.filter(found, lambda m: m["1"].isNotNull())
    found = F.transform(found, lambda m: F.struct(F.lit(number).alias("kind"), m["0"].alias("gap"), m["1"].alias("size"), m["2"].alias("value")))
    return F.when(text.rlike(kind.pattern), found)


def find_secrets(documents: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Every row's doc_id and its secrets, ``spans``: an array of (kind, start, end,
    linked) in the order of start, then of :data:`KINDS`.

    start and end count characters, the end is exclusive; linked marks weak parts that
    others in their scope complete. Weak parts that begin within a reliable one are
    not parts of their own. A null text is empty and has no spans. Repeated rows are
    searched one by one. Other columns of ``documents`` don't matter.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast("array<struct<kind:int,gap:int,size:int,value:int>>")
    matches = F.concat(*(F.coalesce(_matches(text, i, kind), none) for i, kind in enumerate(KINDS)))
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", matches.alias("matches"))
    # A row without matches stays as one row without a kind.
    parts = rows.select("row", "doc_id", F.posexplode_outer("matches").alias("pos", "m")).select("row", "doc_id", "pos", "m.*").repartition("row")

    def of_kind(value: str) -> Column:
        return F.element_at(F.array(*(F.lit(getattr(k, value)) for k in KINDS)), F.col("kind") + 1)

    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("row", "kind").orderBy("pos"))
    parts = parts.withColumn("end", end.cast("int")).withColumn("start", F.col("end") - F.col("size"))
    weak = F.col("kind").isin([i for i, k in enumerate(KINDS) if k.needs])
    places = Window.partitionBy("row").orderBy("start")
    reliable_until = F.max(F.when(F.col("valid") & ~weak, F.col("end"))).over(places.rangeBetween(Window.unboundedPreceding, 0))
    parts = parts.withColumn("valid", F.col("value") >= of_kind("least"))
    parts = parts.withColumn("valid", F.col("valid") & (~weak | F.coalesce(reliable_until <= F.col("start"), F.lit(True))))

    def in_scope(role: str) -> Column:
        return F.max(F.col("valid") & (of_kind("role") == role)).over(places.rangeBetween(-scope, scope))

    near = {role: in_scope(role) for role in ("account", "secret")}
    parts = parts.withColumns({f"near_{role}": found for role, found in near.items()})
    complete = F.lit(False)
    for i, kind in enumerate(KINDS):
        if kind.needs:
            has_all = F.lit(True)
            for role in kind.needs:
                has_all = has_all & F.col(f"near_{role}")
            complete = complete | (F.col("kind") == i) & has_all
    span = F.when(F.col("valid") & (~weak | complete), F.struct("start", "kind", "end", weak.alias("linked")))
    spans = parts.groupBy("row", "doc_id").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    names = F.array(*(F.lit(k.name) for k in KINDS))
    named = F.transform("spans", lambda s: F.struct(F.element_at(names, s["kind"] + 1).alias("kind"), s["start"], s["end"], s["linked"]))
    return spans.select("doc_id", named.alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
