"""Text quality from preference pairs (a Bradley-Terry model).

Every pair sets a document that people marked good against one they marked
bad. A linear score is learnt so that the good one wins, by logistic loss on
the difference of the two documents' features. A quantile of the scores then
separates the documents to keep from the rest.

All pairs of all labelled documents count. They are never listed: how often a
document loses depends only on its own score and on how the scores of the other
kind are distributed. So each step of the fit first counts scores, then sums
what every document adds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.llm.resample import kth_key
from stakelens.llm.textarrays import powers, slices, word_hashes
from stakelens.session import materialize

#: Scores at which documents are counted, dense around 0. One between two of them
#: counts for both, by its distance.
NODES = 8 * np.sinh(np.linspace(-6, 6, 2049))
#: The same for the curvature, which only guides the steps.
FEW_NODES = NODES[::16]
#: Scores are ranked as multiples of one part in so many.
SCORE_UNIT = 1 << 32

_PUNCTUATION = [b for b in range(33, 127) if not chr(b).isalnum()]
_CLASSES = 7 + len(_PUNCTUATION)
_CLASS = np.zeros(256, np.int64)
_CLASS[ord("a") : ord("z") + 1] = 1
_CLASS[ord("A") : ord("Z") + 1] = 2
_CLASS[ord("0") : ord("9") + 1] = 3
_CLASS[128:] = 4
_CLASS[[32, 9]] = 5
_CLASS[[10, 13]] = 6
_CLASS[_PUNCTUATION] = np.arange(7, _CLASSES)

FEATURES = _CLASSES + 7


def features(texts: pa.Array) -> np.ndarray:
    """Numbers that describe each whole text: shares of character classes, and
    how its words repeat. A null or empty text gives zeros."""
    out = np.zeros((len(texts), FEATURES))
    for first, last, data, offsets in slices(texts):
        rows, sizes = last - first, np.diff(offsets)
        owner = np.repeat(np.arange(rows), sizes)
        shares = np.bincount(owner * _CLASSES + _CLASS[data], minlength=rows * _CLASSES).reshape(rows, _CLASSES)
        out[first:last, :_CLASSES] = np.sqrt(shares / np.maximum(sizes, 1)[:, None])
        letters = shares[:, 1] + shares[:, 2]
        out[first:last, _CLASSES] = shares[:, 2] / np.maximum(letters, 1)
        words, places = word_hashes(data, offsets)
        triples = np.zeros(max(len(words) - 2, 0), np.uint64)
        for k, factor in enumerate(powers(np.uint64(0x9E3779B97F4A7C15), 3)):
            triples += words[k : k + len(triples)] * factor
        same = np.concatenate(([0], np.cumsum(words[1:] == words[:-1]), [0]))
        for row, (a, b) in enumerate(zip(places[:-1].tolist(), places[1:].tolist(), strict=True), first):
            if b > a:
                n = b - a
                kinds = len(np.unique(words[a:b]))
                out[row, _CLASSES + 1 :] = (
                    kinds / n,
                    kinds / n**0.75,
                    (same[b - 1] - same[a]) / n,
                    1 - len(np.unique(triples[a : b - 2])) / (n - 2) if n > 2 else 0,
                    np.log(sizes[row - first] / n),
                    np.log1p(shares[row - first, 6] / n * 100),
                )
    return out


@dataclass(frozen=True)
class PairwiseModel:
    """A linear score, its scale and the score that splits keep from reject."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float

    def scaled(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) / self.spread

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.scaled(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """0 to 1; 0.5 lies at the threshold."""
        return 1 / (1 + np.exp(-np.clip(self.raw(x) - self.threshold, -30, 30)))


def _beside(nodes: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last node up to each score, and the score's part of the way to the next."""
    at = np.clip(np.searchsorted(nodes, scores, side="right") - 1, 0, len(nodes) - 2)
    return at, np.clip((scores - nodes[at]) / (nodes[at + 1] - nodes[at]), 0, 1)


def _counted(scores: np.ndarray) -> np.ndarray:
    at, part = _beside(NODES, scores)
    return np.bincount(at, 1 - part, len(NODES)) + np.bincount(at + 1, part, len(NODES))


def _shares(scores: np.ndarray) -> np.ndarray:
    """A row per score: its share in each of the few nodes."""
    at, part = _beside(FEW_NODES, scores)
    out = np.zeros((len(scores), len(FEW_NODES)))
    rows = np.arange(len(scores))
    out[rows, at], out[rows, at + 1] = 1 - part, part
    return out


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for good, x in zip(*batch.columns, strict=True):
            yield np.frombuffer(good.as_buffer(), bool), np.frombuffer(x.as_buffer()).reshape(-1, FEATURES)


def _total(rows: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``measure(good, x)`` over all blocks of measured documents."""
    nothing = measure(np.zeros(0, bool), np.zeros((0, FEATURES)))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = nothing
        for good, x in _blocks(batches):
            total = total + measure(good, x)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["total"])

    return sum((np.frombuffer(r["total"]) for r in rows.mapInArrow(summed, "total binary").collect()), nothing)


def _step(rows: DataFrame, model: PairwiseModel, goods: int, bads: int, penalty: float) -> np.ndarray:
    """Newton's step from the model's weights, for the mean loss of all pairs."""

    def count(good: np.ndarray, x: np.ndarray) -> np.ndarray:
        scores = model.raw(x)
        return np.concatenate((_counted(scores[good]) / goods, _counted(scores[~good]) / bads))

    good_at, bad_at = _total(rows, count).reshape(2, -1)
    loses = 1 / (1 + np.exp(np.clip(NODES[:, None] - NODES, -30, 30)))
    good_loses, bad_wins = loses @ bad_at / goods, good_at @ loses / bads
    doubt, few = (loses * (1 - loses))[::16, ::16], _shares(NODES)
    good_bend, bad_bend = doubt @ (bad_at @ few) / goods, doubt @ (good_at @ few) / bads

    def pull(good: np.ndarray, x: np.ndarray) -> np.ndarray:
        z, scores = model.scaled(x), model.raw(x)
        slope = np.where(good, np.interp(scores, NODES, good_loses), -np.interp(scores, NODES, bad_wins)) @ z
        shares = _shares(scores)
        own = (z * np.where(good, shares @ good_bend, shares @ bad_bend)[:, None]).T @ z
        return np.concatenate((slope, own.ravel(), (shares[good].T @ z[good] / goods).ravel(), (shares[~good].T @ z[~good] / bads).ravel()))

    slope, own, good_z, bad_z = np.split(_total(rows, pull), np.cumsum((FEATURES, FEATURES**2, len(FEW_NODES) * FEATURES)))
    both = good_z.reshape(-1, FEATURES).T @ doubt @ bad_z.reshape(-1, FEATURES)
    bend = own.reshape(FEATURES, FEATURES) - both - both.T + penalty * np.eye(FEATURES)
    return np.linalg.solve(bend, slope - penalty * model.weights)


def _split_score(rows: DataFrame, model: PairwiseModel, goods: int, bads: int) -> float:
    """The score that as many documents reach as are good."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, x in _blocks(batches):
            units = np.floor(model.raw(x) * SCORE_UNIT).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(units), pa.array(np.zeros_like(units))], names=["units", "tie"])

    units = materialize(rows.mapInArrow(rank, "units bigint, tie bigint").sortWithinPartitions("units"))
    below, above = (kth_key(units, k)[0] / SCORE_UNIT for k in (bads, bads + 1))
    return below + (above - below) * goods / (goods + bads)


def fit_pairs(rows: DataFrame, penalty: float = 1e-3, steps: int = 25) -> PairwiseModel:
    """Fits the scores by Newton's method on all pairs of a good and a bad document.

    ``rows`` is a stored table of blocks: ``good``, a byte for each document, and
    ``x``, their features. Without a document of both kinds there is nothing to
    compare: all scores are then on the one side that was seen (on the good one
    without any)."""
    goods, bads, *sums = _total(rows, lambda good, x: np.concatenate(([good.sum(), (~good).sum()], x.sum(axis=0))))
    number = max(goods + bads, 1)
    mean = np.array(sums) / number
    spread = np.sqrt(_total(rows, lambda good, x: ((x - mean) ** 2).sum(axis=0)) / number)
    model = PairwiseModel(mean, np.where(spread > 1e-9, spread, 1), np.zeros(FEATURES), 0.0)
    if not goods or not bads:
        return replace(model, threshold=1.0 if bads else -1.0)
    for _ in range(steps):
        step = _step(rows, model, goods, bads, penalty)
        model = replace(model, weights=model.weights + step * min(1, 5 / max(np.abs(step).max(), 1e-12)))
        if np.abs(step).max() < 1e-6:
            break
    return replace(model, threshold=_split_score(rows, model, int(goods), int(bads)))


def fit(documents: DataFrame, labels: DataFrame, usable: Column, key: str = "doc_id", text: str = "text", label: str = "quality") -> PairwiseModel:
    """Learns from all labelled documents whose label row meets ``usable``. Null
    labels are left out."""
    known = labels.where(usable & F.col(label).isNotNull()).select(F.col(key), (F.col(label) == 1).alias("is_good")).dropDuplicates([key])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features(batch.column(1))
            values = pa.array([row.tobytes() for row in x], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), values], names=[key, "x"])

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = np.array(batch.column(0).to_pylist(), bool).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([good]), pa.array([b"".join(batch.column(1).to_pylist())])], names=["good", "x"])

    # Features are far smaller than texts, so they are what is joined. They are stored
    # first: a task that also built the blocks would keep a second Python worker busy,
    # and executors hold on to the memory of every worker they ever needed at once.
    kind = documents.schema[key].dataType.simpleString()
    measured = materialize(documents.select(F.col(key), F.col(text)).mapInArrow(measure, f"`{key}` {kind}, x binary"))
    return fit_pairs(materialize(measured.join(known, key).select("is_good", "x").mapInArrow(block, "good binary, x binary")))


def scored(model: PairwiseModel, text: Column) -> Column:
    """The score of each whole text, 0 to 1. Null and empty texts are scored
    as texts without characters."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(features(texts)))

    return score(text)
