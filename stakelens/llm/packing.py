"""Packing documents into fixed-length training sequences, best fit first.

Best-fit decreasing takes pieces from the longest to the shortest and puts
each into the fullest sequence that still has room. Pieces of equal length are
interchangeable, so the whole placement follows from how many pieces there are
of each length: at most one count per length reaches the driver, whatever the
number of documents. The driver lays equal pieces out in runs, and every piece
then finds its place from its length and its rank among the equally long.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakelens.llm.tokens import BytePieces
from stakelens.session import materialize


class OpenSequences:
    """Open sequences by remaining room, with a segment tree over the room
    values that finds the tightest sufficient one in logarithmic time."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.used = np.zeros(2 * self.leaves, np.int64)
        self.spans: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.used[node] += change
            node >>= 1

    def add(self, room: int, first: int, number: int) -> None:
        """``number`` sequences from ``first`` on now have ``room`` left."""
        if number and room:
            self.spans[room].append((first, number))
            self._count(room, 1)

    def take(self, room: int, most: int) -> tuple[int, int]:
        """Removes up to ``most`` neighbouring sequences with exactly ``room``."""
        first, number = self.spans[room].pop()
        self._count(room, -1)
        if number > most:
            self.add(room, first + most, number - most)
        return first, min(number, most)

    def tightest(self, length: int) -> int | None:
        """The least room of any open sequence that takes ``length``."""
        node = length + self.leaves
        if self.used[node]:
            return length
        while node > 1:
            if not node & 1 and self.used[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node + (not self.used[2 * node])
                return node - self.leaves
            node >>= 1
        return None


def plan_runs(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over ``counts`` (pieces by length), in runs.

    Each row is (first piece, first sequence, pieces per sequence, offset of a
    sequence's first piece, length): pieces are numbered from the longest to
    the shortest, and a run fills neighbouring sequences alike.
    """
    rooms, runs, piece, sequence = OpenSequences(capacity), [], 0, 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = rooms.tightest(length)
            fresh = room is None
            room = capacity if fresh else room
            # A sequence that has just been used is the tightest one still,
            # so it takes equal pieces until the next would not fit.
            each = min(room // length, left)
            first, number = (sequence, left // each) if fresh else rooms.take(room, left // each)
            sequence += number * fresh
            runs.append((piece, first, each, capacity - room, length))
            rooms.add(room - each * length, first, number)
            piece += number * each
            left -= number * each
    return np.array(runs, np.int64).reshape(-1, 5)


def _cut(documents: DataFrame, tokenizer: str, capacity: int, end: int, key: str, text: str) -> DataFrame:
    """One row per piece, with its task and its number among that task's
    pieces of the same length."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = BytePieces(tokenizer), TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            rows: list[tuple[int, ...]] = []
            for row, ids in enumerate(encoder.ids(batch.column(1))):
                ids = np.append(ids, np.uint32(end)).astype("<u4")
                short = len(ids) % capacity
                edges = [0, *range(short or capacity, len(ids) + 1, capacity)]
                for number, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                    rows.append((row, number, a, b - a, zlib.crc32(ids[a:b].tobytes()), seen[b - a]))
                    seen[b - a] += 1
            columns = np.array(rows, np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(columns[0])), pa.array(columns[1].astype(np.int32)), *map(pa.array, columns[2:]), pa.array(np.full(len(rows), task, np.int32))],
                names=[key, "piece", "start", "length", "ids_crc32", "nth", "task"],
            )

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(F.col(key), F.col(text)).mapInArrow(pieces, f"`{key}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, nth bigint, task int")


def pack(documents: DataFrame, tokenizer: str, capacity: int = 1024, end: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Packs whole documents into sequences of at most ``capacity`` tokens.

    A document is its token ids followed by ``end``; null and empty texts are
    that one token. Only documents longer than ``capacity`` are cut, into full
    pieces after a first shorter one. Returns one row per piece: ``key``,
    ``piece``, ``start`` (the document's tokens before it), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset`` within the sequence. Repeated
    keys are packed as documents of their own; an empty table gives no rows.

    The texts are read once; what is stored and shuffled is one narrow row per
    piece.
    """
    pieces = materialize(_cut(documents, tokenizer, capacity, end, key, text))
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("number"))
    totals = {r["length"]: r["number"] for r in by_task.groupBy("length").agg(F.sum("number").alias("number")).collect()}
    runs = plan_runs(totals, capacity)
    lengths = sorted(totals, reverse=True)
    before = dict(zip(lengths, np.cumsum([0, *(totals[n] for n in lengths)])[:-1].tolist(), strict=True))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_task.select("length", "task", F.coalesce(F.sum("number").over(earlier), F.lit(0)).alias("earlier"))

    # At most one row per length and a few runs each, whatever the number of
    # pieces, so both tables can be sent to every task. As Arrow tables they reach
    # Spark without Python workers of their own.
    starts = np.append(runs[:, 0], sum(totals.values()))
    first, sequence, each, room_before, length = runs.T
    spark = documents.sparkSession
    table = spark.createDataFrame(pa.table({"length": length, "first": first, "next": starts[1:], "sequence": sequence, "each": each, "room_before": room_before}))
    numbers = spark.createDataFrame(pa.table({"length": pa.array(before.keys(), pa.int64()), "before": pa.array(before.values(), pa.int64())}))
    number = F.col("nth") + F.col("earlier") + F.col("before")
    numbered = pieces.join(ranks.join(F.broadcast(numbers), "length"), ["length", "task"]).withColumn("number", number)
    place = F.col("number") - F.col("first")
    return numbered.join(F.broadcast(table), (numbered["length"] == table["length"]) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("next"))).select(
        key, "piece", "start", numbered["length"], "ids_crc32",
        (F.col("sequence") + (place - place % F.col("each")) / F.col("each")).cast("bigint").alias("sequence_id"),
        (F.col("room_before") + place % F.col("each") * numbered["length"]).alias("offset"),
    )
