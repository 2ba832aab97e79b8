"""How corpus filters interact: what each removes, in every order they can run in.

A document is removed by the first filter it fails. Which filters it fails doesn't
depend on the order, so one count of documents per set of failed filters (a mask)
tells the outcome of all orders. The orders that begin with the same filters are
neighbours in lexicographic order, and their Lehmer ranks form one interval. A mask
is therefore removed at a step by a filter over a few intervals of ranks: its count is
added where an interval begins and taken off where it ends, and a running sum over
the ranks gives every order's total.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakelens.llm.wordlists import word_lists

#: short: under 100 words; repetitive: under 80 % distinct words; capitals: over 10 %
#: of the characters are A-Z; symbols: any of #$%&*|; copied: an earlier document's text.
FILTERS = {"A": "short", "B": "repetitive", "C": "capitals", "D": "symbols", "E": "copied"}

LETTERS = "".join(FILTERS)
COPIED = 1 << LETTERS.index("E")
ORDERS = ["".join(order) for order in permutations(LETTERS)]

_CAPITALS = bytes(range(65, 91))
_SYMBOLS = b"#$%&*|"
#: Bytes that continue a character in UTF-8.
_LATER_BYTES = bytes(range(0x80, 0xC0))

REPORT = (
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
    "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
)


def failed_filters(text: bytes) -> int:
    """The mask of the filters that a text fails by itself (all but ``copied``)."""
    n_words, distinct = 0, set()
    for words in word_lists(text):
        n_words += len(words)
        distinct.update(words)
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    characters = len(text.translate(None, _LATER_BYTES))
    fails = (n_words < 100, 100 * len(distinct) < 80 * n_words, 100 * capitals > 10 * characters, len(text.translate(None, _SYMBOLS)) < len(text))
    return sum(fail << i for i, fail in enumerate(fails))


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        masks, digests = [], []
        for value in batch.column("text"):
            text = value.as_py() or b""
            masks.append(failed_filters(text))
            digests.append(hashlib.sha256(text).digest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("part"), pa.array(masks, pa.int32()), pa.array(digests, pa.binary())],
            ["doc_id", "part", "mask", "digest"],
        )


def mask_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and set of failed filters: part, mask, docs, good, toxic.

    Of equal texts, the one with the smallest doc_id is the original. Copies are
    counted per text before any text's rows meet, so the most frequent text costs a
    few rows per task.
    """
    texts = documents.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), F.col("text").cast("binary").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    judged = texts.mapInArrow(_judge, f"doc_id {id_type}, part string, mask int, digest binary")
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = judged.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    alike = marked.groupBy("digest", "mask", "part", "good", "toxic").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first"))
    by_age = Window.partitionBy("digest").orderBy(F.asc_nulls_last("first"), "part", "good", "toxic")
    original = (F.row_number().over(by_age) == 1).cast("int")
    counts = alike.select("part", "mask", "good", "toxic", "n", original.alias("original")).select(
        "part", "good", "toxic",
        F.inline(F.array(
            F.struct("mask", F.col("original").cast("bigint").alias("docs")),
            F.struct(F.col("mask").bitwiseOR(COPIED).alias("mask"), (F.col("n") - F.col("original")).alias("docs")),
        )),
    )
    docs = F.col("docs")
    return counts.groupBy("part", "mask").agg(
        F.sum(docs).alias("docs"), F.sum(docs * F.col("good").cast("int")).alias("good"), F.sum(docs * F.col("toxic").cast("int")).alias("toxic")
    )


def lehmer_rank(beginning: tuple[int, ...]) -> int:
    """Rank, in lexicographic order, of the first order with this beginning."""
    rank, unused = 0, list(range(len(LETTERS)))
    for f in beginning:
        place = unused.index(f)
        unused.pop(place)
        rank += place * factorial(len(unused))
    return rank


def removals(mask: int) -> list[tuple[int, int, int]]:
    """(step, first rank, rank after the last) of every run of orders in which the
    mask's documents pass the same filters and then fail the same one."""
    failed = [f for f in range(len(LETTERS)) if mask >> f & 1]
    passed = [f for f in range(len(LETTERS)) if not mask >> f & 1]
    runs = [(*before, f) for n in range(len(passed) + 1) for before in permutations(passed, n) for f in failed]
    return [(len(run) - 1, lehmer_rank(run), lehmer_rank(run) + factorial(len(LETTERS) - len(run))) for run in runs]


#: The removals of every mask.
REMOVALS = [removals(mask) for mask in range(1 << len(LETTERS))]


def order_report(counts: pd.DataFrame) -> pd.DataFrame:
    """The report of one part from its counts, at most one row per mask."""
    masks = counts["mask"].to_numpy()
    numbers = counts[["docs", "good", "toxic"]].to_numpy(np.int64)
    ends = np.zeros((len(LETTERS), len(ORDERS) + 1, 3), np.int64)
    for mask, n in zip(masks.tolist(), numbers, strict=True):
        for step, first, end in REMOVALS[mask]:
            ends[step, first] += n
            ends[step, end] -= n
    removed = ends.cumsum(axis=1)[:, :-1]
    docs = numbers[:, 0]
    fails = np.array([docs[masks >> f & 1 == 1].sum() for f in range(len(LETTERS))])
    alone = np.array([docs[masks == 1 << f].sum() for f in range(len(LETTERS))])
    acting = np.array([[LETTERS.index(f) for f in order] for order in ORDERS]).T
    by_filter = np.array([removed[..., 0][acting == f].sum() for f in range(len(LETTERS))])
    columns = {
        "filter_order": np.tile(ORDERS, len(LETTERS)),
        "step": np.repeat(np.arange(1, len(LETTERS) + 1), len(ORDERS)),
        "kept": (docs.sum() - removed[..., 0].cumsum(axis=0)).ravel(),
        "removed": removed[..., 0].ravel(),
        "redundant": (fails[acting] - removed[..., 0]).ravel(),
        "unique_fails": alone[acting].ravel(),
        "good_lost": removed[..., 1].ravel(),
        "toxic_lost": removed[..., 2].ravel(),
        "shapley": by_filter[acting].ravel(),
    }
    return pd.DataFrame(columns).assign(part=counts["part"].iloc[0])[[c.split()[0] for c in REPORT.split(", ")]]


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes at every step of all 120 orders, per part.

    A part is one value of ``documents.lang`` (null: the empty string). kept: left
    after the step; removed: by the step's filter; redundant: fail it but were gone
    before; unique_fails: fail only it; good_lost and toxic_lost: removed here and
    labelled quality 1 or toxic 1; shapley: the filter's removals over all orders.

    A null text is empty. Of repeated rows all but one are copies; a document without
    doc_id is younger than all others. A document labelled twice counts as good (or
    toxic) if one label says so; one without a label is neither. Other columns don't
    matter. An empty table has no parts and gives no rows.
    """
    return mask_counts(documents, labels).groupBy("part").applyInPandas(order_report, REPORT)
