"""Nearest vectors by inner product, with one vantage-point tree per shard.

A constant more per vector (the norm it lacks to the shard's largest one)
turns the largest inner product into the least Euclidean distance, so the
triangle inequality can exclude whole branches. A factor below one excludes
more of them than the inequality proves; factor one finds exactly what a full
comparison finds.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakelens.session import materialize

LEAF = 256
#: Rounding slack of distances and of block products.
SLACK = 1e-7


@dataclass
class VantageTree:
    """Distinct vectors in tree order. ``ids`` holds each vector's ids in
    ascending order, from ``firsts`` on. A node is (from, to, vantage vector,
    radius, inner node, outer node); leaves have no radius."""

    vectors: np.ndarray
    lift: np.ndarray
    ids: np.ndarray
    firsts: np.ndarray
    nodes: list[tuple]

    @property
    def reach(self) -> float:
        """The largest norm, squared."""
        return float((self.vectors[0] ** 2).sum() + self.lift[0] ** 2) if len(self.vectors) else 0.0


def build(ids: np.ndarray, vectors: np.ndarray) -> VantageTree:
    """Splits the vectors at the median distance from a vantage vector, again
    and again, down to leaves. Equal vectors are kept once, with all ids."""
    vectors = np.ascontiguousarray(vectors, np.float64) + 0.0
    distinct, group = np.unique(vectors.view(f"V{8 * vectors.shape[1]}").ravel(), return_inverse=True)
    vectors = distinct.view(np.float64).reshape(len(distinct), -1)
    order = np.lexsort((ids, group))
    firsts = np.searchsorted(group[order], np.arange(len(vectors) + 1))
    norms = (vectors**2).sum(axis=1)
    lift = np.sqrt(np.maximum(norms.max() - norms, 0))
    draw, place, nodes = np.random.default_rng(1), np.arange(len(vectors)), []

    def split(a: int, b: int) -> int:
        number = len(nodes)
        nodes.append((a, b, -1, 0.0, -1, -1))
        if b - a > LEAF:
            vantage = int(place[draw.integers(a, b)])
            own = place[a:b]
            far = np.sqrt(((vectors[own] - vectors[vantage]) ** 2).sum(axis=1) + (lift[own] - lift[vantage]) ** 2)
            sorted_ = np.argsort(far, kind="stable")
            place[a:b], middle = own[sorted_], (b - a) // 2
            nodes[number] = (a, b, vantage, float(far[sorted_[middle]]), split(a, a + middle), split(a + middle, b))
        return number

    split(0, len(vectors))
    where = np.empty_like(place)
    where[place] = np.arange(len(place))
    nodes = [(a, b, int(where[v]) if v >= 0 else -1, r, i, o) for a, b, v, r, i, o in nodes]
    sizes = np.diff(firsts)[place]
    starts = np.concatenate(([0], np.cumsum(sizes)))
    moved = np.repeat(firsts[place] - starts[:-1], sizes) + np.arange(starts[-1])
    return VantageTree(vectors[place], lift[place], ids[order][moved], starts, nodes)


def search(tree: VantageTree, queries: np.ndarray, count: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of the ``count`` nearest per query, nearest first, equal
    scores by ascending id; missing places have score minus infinity. Ties
    among equal vectors are complete: of each, the smallest ids take part."""
    best = np.full((len(queries), count), -np.inf)
    found = np.full((len(queries), count), np.iinfo(np.int64).max)
    norms = (queries**2).sum(axis=1)

    def visit_leaf(a: int, b: int, rows: np.ndarray) -> None:
        products = queries[rows] @ tree.vectors[a:b].T
        if b - a > count:
            # What the leaf's own best exclude needn't be sorted.
            least = np.maximum(best[rows, -1], np.partition(products, b - a - count, axis=1)[:, b - a - count])
        else:
            least = best[rows, -1]
        row, at = np.nonzero(products >= (least - SLACK * (1 + np.abs(np.where(np.isfinite(least), least, 0))))[:, None])
        if not len(row):
            return
        # One fixed order of summation, so equal vectors score alike anywhere.
        exact = (queries[rows[row]] * tree.vectors[a + at]).sum(axis=1)
        copies = np.minimum(np.diff(tree.firsts)[a + at], count)
        starts = np.repeat(tree.firsts[a + at] - np.concatenate(([0], np.cumsum(copies)[:-1])), copies)
        new_ids = tree.ids[starts + np.arange(copies.sum())]
        touched, local = np.unique(np.repeat(rows[row], copies), return_inverse=True)
        owner = np.concatenate((local, np.repeat(np.arange(len(touched)), count)))
        score = np.concatenate((np.repeat(exact, copies), best[touched].ravel()))
        name = np.concatenate((new_ids, found[touched].ravel()))
        order = np.lexsort((name, -score, owner))
        owner = owner[order]
        rank = np.arange(len(owner)) - np.searchsorted(owner, np.arange(len(touched)))[owner]
        kept = rank < count
        best[touched] = score[order][kept].reshape(-1, count)
        found[touched] = name[order][kept].reshape(-1, count)

    def visit(number: int, rows: np.ndarray) -> None:
        if not len(rows):
            return
        a, b, vantage, radius, inner, outer = tree.nodes[number]
        if vantage < 0:
            visit_leaf(a, b, rows)
            return
        far = np.sqrt(np.maximum(norms[rows] + tree.reach - 2 * (queries[rows] @ tree.vectors[vantage]), 0))
        near = far <= radius
        visit(inner, rows[near])
        visit(outer, rows[~near])
        limit = np.sqrt(np.maximum(norms[rows] + tree.reach - 2 * best[rows, -1], 0)) * factor + SLACK
        visit(outer, rows[near & (radius - far <= limit)])
        visit(inner, rows[~near & (far - radius <= limit)])

    if len(tree.vectors):
        visit(0, np.arange(len(queries)))
    return found, best


def usable(vector: Column) -> Column:
    """Not null, not zero, and all components present and finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _packed(rows: DataFrame, key: str, vector: str, make) -> DataFrame:
    """One row per partition and vector length: its vectors, as ``make`` packs them."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = defaultdict(list)
        for batch in batches:
            lists = batch.column(1)
            sizes, values, ids = lists.value_lengths().to_numpy(), lists.flatten().to_numpy().astype(np.float64), batch.column(0).to_numpy()
            owner = np.repeat(sizes, sizes)
            for n in np.unique(sizes).tolist():
                parts[n].append((ids[sizes == n], values[owner == n].reshape(-1, n)))
        for n, found in parts.items():
            data = pickle.dumps(make(np.concatenate([i for i, _ in found]), np.concatenate([v for _, v in found])))
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([n]), pa.array([data], pa.binary())], names=["part", "dimensions", "data"])

    return rows.select(F.col(key).cast("bigint"), F.col(vector).cast("array<double>")).mapInArrow(pack, "part bigint, dimensions bigint, data binary")


def nearest(vectors: DataFrame, queries: Column, count: int = 20, factor: float = 0.9, shard_rows: int = 8192, block_rows: int = 2048, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``count`` vectors with the largest inner product for every row that
    meets ``queries``, the row itself excepted.

    Rows are dealt evenly into shards of about ``shard_rows``, each with its
    tree; queries travel in blocks, and every block meets every shard once.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; equal
    scores go by the smaller id. Unusable vectors (see :func:`usable`) take no
    part; vectors of unlike length are not compared. Fewer candidates than
    ``count`` give fewer rows, an empty table none.
    """
    rows = vectors.where(usable(F.col(vector))).select(key, vector)
    asked = rows.where(queries)
    total, asking = vectors.select(F.count("*"), F.count_if(queries)).first()
    shards = materialize(_packed(rows.repartition(-(-total // shard_rows) or 1), key, vector, lambda ids, values: vars(build(ids, values)))).withColumnRenamed("data", "tree")
    blocks = _packed(asked.repartition(-(-asking // block_rows) or 1), key, vector, lambda ids, values: (ids, values))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, block in zip(batch.column(0), batch.column(1), strict=True):
                ids, values = pickle.loads(block.as_py())
                found, score = search(VantageTree(**pickle.loads(tree.as_py())), values, count + 1, factor)
                kept = np.isfinite(score) & (found != ids[:, None])
                owner = np.repeat(ids, found.shape[1]).reshape(found.shape)
                yield pa.RecordBatch.from_arrays([pa.array(owner[kept]), pa.array(found[kept]), pa.array(score[kept])], names=["query_id", "vec_id", "score"])

    parts = shards.select("part", "dimensions").distinct().groupBy("dimensions").agg(F.collect_list("part").alias("parts"))
    sent = blocks.join(parts, "dimensions").select("dimensions", F.explode("parts").alias("part"), "data")
    near = sent.join(shards, ["dimensions", "part"]).select("tree", "data").mapInArrow(compare, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
