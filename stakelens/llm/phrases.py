"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed as a dictionary compressor would: each phrase is the shortest
run not seen before in this text. Texts that would compress each other well
share many phrases; minimum-hash signatures of the phrase sets tell how many.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakelens.llm.textarrays import mix, powers
from stakelens.session import materialize

#: Parts of the hash range, with one minimum each.
BINS = 128
_BASE = np.uint64(0x9E3779B97F4A7C15)


def parse(data: bytes, known: dict[int, int], ends: list[int], node: int = 0, at: int = 0) -> int:
    """Goes on parsing with ``data``, which begins at ``at``: adds the new
    phrases to ``known`` (a tree of steps) and their ends to ``ends``. Returns
    the place in the tree. A last phrase that repeats an earlier one adds
    nothing to the set and is left out."""
    find = known.get
    for at, byte in enumerate(data, at + 1):
        step = node << 8 | byte
        node = find(step)
        if node is None:
            ends.append(at)
            known[step] = len(ends)
            node = 0
    return node


class Parsed:
    """A text's signature, and its parse up to the last third, from where any
    other ending can be parsed without beginning anew."""

    def __init__(self, text: str):
        kept = len(text) - len(text) // 3
        self.text, self.head, self.known, self.ends = text, text[:kept], {}, []
        self.data = self.head.encode()
        self.node = parse(self.data, self.known, self.ends)
        self.marks = self.with_ending(text[kept:])

    def with_ending(self, ending: str) -> np.ndarray:
        """The signature of the text with another last third."""
        ends, rest, size = self.ends.copy(), ending.encode(), len(self.known)
        parse(rest, self.known, ends, self.node, len(self.data))
        while len(self.known) > size:
            self.known.popitem()
        return _marks(self.data + rest, ends)


def signature(text: str) -> np.ndarray:
    """The signature of one text (see :func:`_marks`)."""
    return Parsed(text).marks


def _marks(data: bytes, phrase_ends: list[int]) -> np.ndarray:
    """One byte of the least phrase hash in each bin, plus one; 0 where a bin
    has no phrase. An empty text has no phrases."""
    ends = np.array(phrase_ends, np.int64)
    out = np.zeros(BINS, np.int16)
    if not len(ends):
        return out
    starts = np.concatenate(([0], ends[:-1]))
    sizes = ends - starts
    within = np.arange(ends[-1]) - np.repeat(starts, sizes)
    letters = np.frombuffer(data, np.uint8)[: ends[-1]].astype(np.uint64) + np.uint64(1)
    hashes = mix(np.add.reduceat(letters * powers(_BASE, int(sizes.max()))[within], starts))
    hashes.sort()
    bins = (hashes >> np.uint64(57)).astype(np.int64)
    found, first = np.unique(bins, return_index=True)
    out[found] = (hashes[first] >> np.uint64(20) & np.uint64(0xFF)).astype(np.int16) + 1
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases, 0 to 1; two empty texts are alike."""
    either = (a > 0) | (b > 0)
    if not either.any():
        return 1.0
    # One in 256 different minima agrees in the kept byte by chance.
    share = float(((a == b) & either).sum() / either.sum())
    return max(0.0, (share - 1 / 256) / (1 - 1 / 256))


def _text_of(signature_: np.ndarray) -> str:
    """Two hexadecimal digits per bin, two dashes for an empty one."""
    return "".join("--" if x == 0 else f"{x - 1:02x}" for x in signature_.tolist())


def _row(own: Parsed, following: Parsed) -> tuple:
    ending = following.text[: len(own.text) // 3]
    changed = own.with_ending(ending)
    digest = hashlib.sha256((own.head + ending).encode()).hexdigest()
    return len(own.text), digest, _text_of(own.marks), _text_of(changed), likeness(own.marks, changed), likeness(own.marks, following.marks)


_COLUMNS = "n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
_TYPES = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]


def compare_neighbours(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints every whole document and its edit, and compares them.

    The edit replaces a document's last third by as much of the start of the
    next document, in descending order of ``key``; the last document is
    followed by the first. Returns ``key``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` (likeness to the
    edit) and ``near_next`` (to the next document). Null texts are empty;
    repeated keys follow each other in the order of their texts; an only
    document follows itself; an empty table gives no rows.

    Texts are shuffled once, into ranges of the key. Only the first and last
    text of each range are stored, to join the ranges' ends.
    """
    kind = documents.schema[key].dataType.simpleString()
    rows = documents.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ranges = rows.repartitionByRange(F.desc(key)).sortWithinPartitions(F.desc(key), F.desc("text"))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            keys, out, at = batch.column(0), [], []
            for i, following in enumerate(batch.column(1)):
                following = Parsed(following.as_py())
                if last is None:
                    yield _edge(keys.slice(i, 1), following.text, "first")
                else:
                    out.append(_row(last[1], following))
                    at.append(last[0])
                last = (keys.slice(i, 1), following)
            if out:
                columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), _TYPES, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.concat_arrays(at), *columns, pa.nulls(len(out), pa.string()), pa.nulls(len(out), pa.string())], names=names)
        if last is not None:
            yield _edge(last[0], last[1].text, "last")

    names = [key, *(c.split(" ")[0] for c in _COLUMNS.split(", ")), "edge", "edge_text"]

    def _edge(key_: pa.Array, text_: str, side: str) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([key_, *(pa.nulls(1, t) for t in _TYPES), pa.array([side]), pa.array([text_])], names=names)

    done = materialize(ranges.mapInArrow(follow, f"`{key}` {kind}, {_COLUMNS}, edge string, edge_text string"))
    # Two rows per range at most, so one task can put them in order: a range's
    # last document is followed by the first one of the next range.
    order = Window.orderBy(F.desc(key), F.desc("edge_text"), "edge")
    all_ = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    edges = done.where("edge is not null").select(
        key, "edge", "edge_text", F.coalesce(F.lead("edge_text").over(order), F.first("edge_text").over(all_)).alias("following")
    )

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [_row(Parsed(a), Parsed(b)) for a, b in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True) if out else [[]] * len(_TYPES), _TYPES, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names[:-2])

    ends = edges.where("edge = 'last'").select(key, "edge_text", "following").mapInArrow(finish, f"`{key}` {kind}, {_COLUMNS}")
    return done.where("edge is null").drop("edge", "edge_text").unionByName(ends)
