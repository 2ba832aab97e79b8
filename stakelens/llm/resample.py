"""Importance resampling: draw the documents that look most like a target corpus.

Words and word runs fall into a fixed number of hash buckets. A bucket's gain is
the log ratio of its smoothed shares in the target and in the corpus, and a
document's weight is the sum of the gains of its features, looked up in one array.
Adding Gumbel noise, which depends only on the seed and the document's id, and
taking the highest scores draws without replacement in proportion to the weights'
exponentials.

The draw needs the exact cutoff key among all documents without sorting them all.
Every partition reports the median and the number of its remaining keys. At least a
quarter of all remaining keys lies on either side of the medians' weighted median,
so each round discards that much for certain. Only documents within the cutoff are
then sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.llm.wordlists import word_lists
from stakelens.session import materialize

#: Remaining keys that are fetched and sorted at once, which ends the search.
FEW_KEYS = 10_000

#: Lower-cases ASCII letters and blanks every other ASCII character but digits.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def feature_buckets(text: bytes, longest: int, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """(length of the run, buckets) of a text's word runs, part by part."""
    before: list[bytes] = []
    for words in word_lists(text.translate(_PLAIN)):
        for n in range(1, longest + 1):
            runs = (before + words)[-(len(words) + n - 1) :]
            features = runs if n == 1 else map(b" ".join, zip(*(runs[k:] for k in range(n)), strict=False))
            yield n, np.fromiter(map(crc32, features), np.uint32) % buckets
        before = (before + words)[-(longest - 1) :] if longest > 1 else []


def _count(batches: Iterator[pa.RecordBatch], longest: int, buckets: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(buckets, np.int64)
    for batch in batches:
        for text in batch.column(0):
            for _, found in feature_buckets(text.as_py() or b"", longest, buckets):
                total += np.bincount(found, minlength=buckets)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts of a table's column ``text``."""
    counts = texts.select(F.col("text").cast("binary")).mapInArrow(partial(_count, longest=longest, buckets=buckets), "bucket bigint, n bigint")
    out = np.zeros(buckets, np.int64)
    for bucket, n in counts.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log ratio of every bucket's smoothed shares, rounded down."""
    n = len(corpus)
    s_all, t_all = int(corpus.sum()) + n, int(target.sum()) + n
    return np.array([floor(1000 * log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)])


def _weigh(batches: Iterator[pa.RecordBatch], gains: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.zeros((3, batch.num_rows), np.int64)
        for i, text in enumerate(batch.column("text")):
            for n, found in feature_buckets(text.as_py() or b"", longest, len(gains)):
                rows[:, i] += (len(found) if n == 1 else 0, len(found), gains[found].sum())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, rows)], ["doc_id", "n_words", "n_features", "weight"])


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousand times a standard Gumbel draw that depends on seed and id alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def _sides(batches: Iterator[pa.RecordBatch], low: tuple, high: tuple, pivot: tuple) -> Iterator[pa.RecordBatch]:
    """Number and median of a partition's keys between ``low`` and ``high``: those
    before the pivot (side -1), at it (0) and after it (1). Keys come sorted."""
    columns = [[c.to_numpy() for c in b.columns] for b in batches]
    if not columns:
        return
    first, second = (np.concatenate(c) for c in zip(*columns, strict=True))

    def before(key: tuple) -> np.ndarray:
        return (first < key[0]) | (first == key[0]) & (second < key[1])

    def upto(key: tuple) -> np.ndarray:
        return (first < key[0]) | (first == key[0]) & (second <= key[1])

    left = before(high) & ~upto(low)
    found = []
    for side, keys in ((-1, left & before(pivot)), (0, left & upto(pivot) & ~before(pivot)), (1, left & ~upto(pivot))):
        if (places := np.flatnonzero(keys)).size:
            middle = places[len(places) // 2]
            found.append((side, len(places), int(first[middle]), int(second[middle])))
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["side", "n", "first", "second"])


def kth_key(keys: DataFrame, k: int, few: int = FEW_KEYS) -> tuple[int, int]:
    """The k-th smallest (from 1) of a stored table's keys, pairs of integers that
    are sorted within every partition."""
    low, high = (-(2**63), -(2**63)), (2**63 - 1, 2**63 - 1)
    pivot = low
    while True:
        search = partial(_sides, low=low, high=high, pivot=pivot)
        reports = keys.mapInArrow(search, "side bigint, n bigint, first bigint, second bigint").collect()
        sizes = {side: sum(r.n for r in reports if r.side == side) for side in (-1, 0, 1)}
        if sizes[-1] < k <= sizes[-1] + sizes[0]:
            return pivot
        if k <= sizes[-1]:
            side, high = -1, pivot
        else:
            side, low, k = 1, pivot, k - sizes[-1] - sizes[0]
        if sizes[side] <= few:
            first, second = (F.col(c) for c in keys.columns)
            after = (first > low[0]) | (first == low[0]) & (second > low[1])
            rest = keys.where(after & ((first < high[0]) | (first == high[0]) & (second < high[1])))
            return tuple(sorted(map(tuple, rest.collect()))[k - 1])
        medians = sorted((r.first, r.second, r.n) for r in reports if r.side == side)
        reached = accumulate(n for _, _, n in medians)
        pivot = next(m[:2] for m, so_far in zip(medians, reached, strict=True) if 2 * so_far >= sizes[side])


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """The rows with their place (``rank``, from 1) in a total order."""
    placed = materialize(rows.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()))
    # The high bits of a place name its partition, the low 33 the row in it.
    part = F.shiftright("_place", 33)
    sizes = sorted(placed.groupBy(part.alias("_part")).count().collect())
    starts = [(p, end - n) for (p, n), end in zip(sizes, accumulate(n for _, n in sizes), strict=True)]
    starts = rows.sparkSession.createDataFrame(starts, "_part bigint, _start bigint")
    rank = F.col("_start") + F.col("_place").bitwiseAND(2**33 - 1) + 1
    return placed.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn("rank", rank).drop("_part", "_place", "_start")


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
    longest: int = 1, buckets: int = 10_000, seed: int = 2024, few: int = FEW_KEYS,
) -> DataFrame:
    """Draws ``percent`` of the documents with at least ``least_words`` words, likelier
    the more they look like the texts of ``target``.

    Returns doc_id, n_features, weight, score, rank and n_words of every row of
    ``documents`` (doc_id an integer, text); other columns don't matter. rank counts
    the drawn documents by score, ties by doc_id, and is null for the others. A null
    text is empty: weight 0. A row without doc_id gets no score and is never drawn. Of
    repeated rows each counts; at the cutoff only as many as fit are drawn. Without
    documents the result is empty, and without target texts rare words weigh most.
    """
    corpus = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    gains = bucket_gains(bucket_counts(corpus, longest, buckets), bucket_counts(target, longest, buckets))
    weighed = corpus.mapInArrow(partial(_weigh, gains=gains, longest=longest), "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
    # The score is stored negated, so that keys are in ascending order.
    scored = weighed.withColumn("_key", -(F.col("weight") + gumbel_noise(F.col("doc_id"), seed)))
    scored = materialize(scored.sortWithinPartitions("_key", "doc_id"))
    eligible = F.col("doc_id").isNotNull() & (F.col("n_words") >= least_words)
    draws = scored.where(eligible).count() * percent // 100
    drawn = F.lit(False)
    if draws:
        key, doc_id = kth_key(scored.where(eligible).select("_key", "doc_id"), draws, few)
        drawn = eligible & ((F.col("_key") < key) | (F.col("_key") == key) & (F.col("doc_id") <= doc_id))
    winners = ranked(scored.where(drawn), F.col("_key"), F.col("doc_id"))
    winners = winners.withColumn("rank", F.when(F.col("rank") <= draws, F.col("rank")))
    others = scored.where(~drawn).withColumn("rank", F.lit(None).cast("bigint"))
    return winners.unionByName(others).select("doc_id", "n_features", "weight", (-F.col("_key")).alias("score"), "rank", "n_words")
