"""Near-duplicate documents by the Jaccard similarity of their word shingles.

1. Every document's shingles are hashed with one function; the k smallest
   values are its bottom-k sketch. Documents with equal sets become one class.
2. The retained values form inverted lists. All documents of a list are compared
   by the sketch of their union, and those that are at least vaguely alike are
   tied together: in short lists as neighbours, in long ones block by block.
   What hangs together is a family.
3. Inside a family all full shingle sets are compared exactly.

Long lists and large families are cut into blocks, and every pair of blocks
meets in one task.

No step writes pairs of a whole list or family: steps 2 and 3 return at most a
few links per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.llm.components import components, local_roots
from stakelens.llm.textarrays import mix, shingle_hashes, slices, word_hashes
from stakelens.session import materialize

#: Values that a sketch keeps, and how many of them have inverted lists. Two
#: sets with similarity J share none of the latter with probability (1-J)^12.
SKETCH = 24
LISTS = 12
#: Neighbours in a list that a document is compared with at once, on either
#: side; lists of more than REACH + 1 documents are then compared in blocks.
REACH = 8
#: Estimated similarity from which two documents belong to one family: far below any
#: that counts, for a sketch is a sample. Two sets with similarity 0.75 fall below it
#: with a probability of 4e-8 (at most 5 of 24 values in common, where 18 are expected).
FAMILY = 0.25
#: Documents of one family or long list in a block.
BLOCK = 1024
#: Tasks that the rows of one list are dealt to where they are looked up.
SPREAD = 8
#: Pairs whose sketches are merged at a time.
PAIRS = 1 << 15
#: Bits of the filter that spares the second pass most unlinked documents.
FILTER_BITS = 1 << 24
_PAD = np.uint32(0xFFFFFFFF)


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    for _, _, data, offsets in slices(texts):
        yield from shingle_hashes(*word_hashes(data, offsets), words)


def _sketches(documents: DataFrame, words: int) -> DataFrame:
    """Per document: set size, a 128-bit name of the set, and the sketch."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, marks = [], [], []
            for s in _sets(batch.column(1), words):
                sizes.append(len(s))
                names.append(np.array([s.sum(), mix(s).sum()], np.uint64).tobytes() if len(s) else None)
                marks.append(s[:SKETCH].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(marks, pa.binary())], names=["id", "size", "set", "sketch"])

    return documents.mapInArrow(sketch, "id bigint, size bigint, set binary, sketch binary")


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The inverted lists' entries: retained value, document, set size, and
    the sketch in short form."""
    for batch in batches:
        ids, sizes, marks = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2)
        kept = [np.frombuffer(m.as_py(), np.uint64) for m in marks]
        counts = np.array([min(len(k), LISTS) for k in kept], np.int64)
        short = np.full((len(kept), SKETCH), _PAD, ">u4")
        for row, k in enumerate(kept):
            short[row, : len(k)] = k >> np.uint64(32)
        owner = np.repeat(np.arange(len(kept)), counts)
        values = np.concatenate([k[:LISTS] for k in kept]) if kept else np.zeros(0, np.uint64)
        short = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * SKETCH), len(kept), [None, pa.py_buffer(short.tobytes())]).cast(pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(ids[owner]), pa.array(sizes[owner]), short.take(pa.array(owner))], names=["value", "id", "size", "sketch"])


def union_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, the share of common values in the bottom-k sketch of the
    union of two sets, from their own padded sketches."""
    both = np.sort(np.concatenate((a, b), axis=1), axis=1)
    real = both != _PAD
    again = np.zeros_like(real)
    again[:, 1:] = (both[:, 1:] == both[:, :-1]) & real[:, 1:]
    place = np.cumsum(real & ~again, axis=1)
    return (again & (place <= SKETCH)).sum(axis=1) / np.maximum(np.minimum(place[:, -1], SKETCH), 1)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between documents that stand near each other in a sorted list and
    are vaguely alike, as stars; and in ``open`` the lists that this leaves
    unfinished: long ones, and those that may go on in another task."""

    def unfinished(values: np.ndarray) -> pa.RecordBatch:
        none = pa.nulls(len(values), pa.int64())
        return pa.RecordBatch.from_arrays([none, none, pa.array(values)], names=["a", "b", "open"])

    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        sketch = np.frombuffer(b"".join(batch.column(3).to_pylist()), ">u4").astype(np.uint32).reshape(-1, SKETCH)
        own = [batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_numpy(), sketch]
        if rest is None:
            yield unfinished(own[0][:1])
        value, ids, sizes, sketch = own if rest is None else [np.concatenate(x) for x in zip(rest, own, strict=True)]
        far = REACH + 1
        yield unfinished(np.unique(value[far:][value[far:] == value[:-far]]))
        found = []
        for step in range(1, min(REACH, len(value) - 1) + 1):
            a = np.flatnonzero(value[step:] == value[:-step])
            b = a + step
            alike = np.minimum(sizes[a], sizes[b]) >= FAMILY * np.maximum(sizes[a], sizes[b])
            a, b = a[alike], b[alike]
            alike = union_similarity(sketch[a], sketch[b]) >= FAMILY
            found.append((ids[a[alike]], ids[b[alike]]))
        rest = [x[-far:] for x in (value, ids, sizes, sketch)]
        if found:
            node, root = local_roots(np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found]))
            node, root = node[node != root], root[node != root]
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(root), pa.nulls(len(node), pa.int64())], names=["a", "b", "open"])
    if rest is not None:
        yield unfinished(rest[0][-1:])


def _bits(ids: np.ndarray) -> np.ndarray:
    return (mix(ids.astype(np.uint64)) % np.uint64(FILTER_BITS)).astype(np.int64)


def _filter_of(members: DataFrame) -> np.ndarray:
    """A bit map of the ids, of fixed size: never misses one, and lets others
    through the more the fuller it is."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = _bits(batch.column(0).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(bit >> 5), pa.array(np.int64(1) << (bit & 31))], names=["word", "mask"])

    words = members.select("id").mapInArrow(places, "word bigint, mask bigint").groupBy("word").agg(F.bit_or("mask").alias("mask")).toPandas()
    out = np.zeros(FILTER_BITS >> 5, np.uint32)
    out[words["word"].to_numpy(np.int64)] = words["mask"].to_numpy(np.int64)
    return out


def _common(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The sets' sizes, and how many values each two of them have in common."""
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    step = max(1, min(int(shared.sum()), max(64, (1 << 22) // len(sets))))
    for first in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(column, (first, first + step))
        part = np.zeros((len(sets), step), np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        common += part @ part.T
    return sizes, common.astype(np.float64)


def tied(close: np.ndarray) -> np.ndarray:
    """The least position that each can reach, from a symmetric table of links. Needs
    no list of the links, of which a block of copies has a million."""
    root = np.arange(len(close))
    while True:
        new = np.array([min(root[row].min(initial=i), root[i]) for i, row in enumerate(close)])
        while (new != new[new]).any():
            new = new[new]
        if (new == root).all():
            return root
        root = new


def linked(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that tie together all sets with an intersection of at least ``percent``
    of their union, as two arrays of positions."""
    sizes, common = _common(sets)
    root = tied(100 * common >= percent * (sizes[:, None] + sizes[None] - common))
    return np.arange(len(sets)), root


def vaguely_alike(marks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that tie together all sketches (in short form) whose union shows a
    similarity of at least FAMILY, as two arrays of positions."""
    sketch = np.stack(marks).view(">u4").astype(np.uint32)
    sizes, common = _common([np.unique(s[s != _PAD]) for s in sketch])
    union = sizes[:, None] + sizes[None] - common
    least = FAMILY * np.minimum(union, SKETCH)
    # So many common values are surely among the least ones of the union.
    root = tied(common - np.maximum(union - SKETCH, 0) >= least)
    x, y = np.nonzero(np.triu((common >= least) & (root[:, None] != root[None]), 1))
    close = [union_similarity(sketch[x[i : i + PAIRS]], sketch[y[i : i + PAIRS]]) >= FAMILY for i in range(0, len(x), PAIRS)]
    close = np.concatenate([np.zeros(0, bool), *close])
    return np.concatenate((np.arange(len(marks)), x[close])), np.concatenate((root, y[close]))


def _spread_join(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """Inner join with a table of distinct keys, in which the rows of one key go to
    SPREAD tasks: its row there is repeated for each."""
    repeated = few.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return rows.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SPREAD)).cast("int")).join(repeated, [key, "salt"]).drop("salt")


def _in_blocks(members: DataFrame, group: str) -> DataFrame:
    """The members (``id``, ``group``, ``blocks`` of the group, and others) once
    for each block of their group, with the numbers ``i`` and ``j`` of the two
    blocks that meet there."""
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    met = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    rest = [c for c in members.columns if c not in ("id", group, "blocks")]
    return met.select(group, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", *rest)


def _compare(pairs: Callable[[list[np.ndarray]], tuple[np.ndarray, np.ndarray]]):
    """Applies ``pairs`` to all members of each group (family or list, and two
    blocks); rows arrive sorted by group. Links come back as stars."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            a, b = pairs(sets)
            names = np.array(ids, np.int64)
            node, root = local_roots(names[a], names[b])
            return pa.RecordBatch.from_arrays([pa.array(node[node != root]), pa.array(root[node != root])], names=["a", "b"])

        for batch in batches:
            keys = zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True)
            for key, name, data in zip(keys, batch.column(3).to_pylist(), batch.column(4), strict=True):
                if key != group:
                    if len(sets) > 1:
                        yield links()
                    group, ids, sets = key, [], []
                ids.append(name)
                sets.append(np.frombuffer(data.as_py(), np.uint64))
        if len(sets) > 1:
            yield links()

    return compare


def near_duplicates(documents: DataFrame, percent: int = 75, words: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups documents that are linked by near-equal texts.

    Words are split at ASCII white space, with A-Z in lower case. A document's
    set holds its distinct shingles of ``words`` words (fewer words: the whole
    sequence as one). Documents are linked if their sets' intersection is at
    least ``percent`` of their union. Returns ``key``, ``n_shingles``,
    ``component_id`` (the least key that links lead to, its own included) and
    ``kept`` (whether that is its own).

    Null texts and texts without words have no shingles and no links. Repeated
    keys count as one node of the graph; a row without key has no links and no
    component. An empty table gives no rows. ``key`` must be an integer.
    """
    rows = documents.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    sketches = materialize(_sketches(rows, words))
    classes = materialize(
        sketches.where("set is not null and id is not null").groupBy("set").agg(F.min(F.struct("id", "size", "sketch")).alias("x")).select("set", "x.id", "x.size", "x.sketch")
    )
    lists = classes.select("id", "size", "sketch").mapInArrow(_lists, "value bigint, id bigint, size bigint, sketch binary")
    ranges = lists.repartitionByRange("value", "sketch").sortWithinPartitions("value", "sketch", "id")
    near = materialize(ranges.mapInArrow(_neighbours, "a bigint, b bigint, open bigint"))
    unfinished = near.where("open is not null").select(F.col("open").alias("value")).distinct()
    unfinished = materialize(_spread_join(lists, unfinished, "value").select("value", "id", "sketch"))
    lengths = unfinished.groupBy("value").agg(F.count("*").alias("length")).where("length > 1").select("value", F.ceil(F.col("length") / BLOCK).alias("blocks"))
    met = _in_blocks(_spread_join(unfinished, lengths, "value"), "value").repartition("value", "i", "j").sortWithinPartitions("value", "i", "j")
    far = met.mapInArrow(_compare(vaguely_alike), "a bigint, b bigint")
    family = components(near.where("open is null").select("a", "b").union(far))
    sizes = family.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = materialize(family.join(sizes, "component").select(F.col("node").alias("id"), F.col("component").alias("family"), "blocks"))
    seen = _filter_of(members)

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = _bits(batch.column(0).to_numpy())
            chosen = pa.array((seen[bit >> 5] >> (bit & 31).astype(np.uint32) & 1).astype(bool))
            part = batch.filter(chosen)
            sets = pa.array([s.tobytes() for s in _sets(part.column(1), words)], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column(0), sets], names=["id", "shingles"])

    grouped = _in_blocks(members, "family")
    sets = rows.where("id is not null").mapInArrow(full_sets, "id bigint, shingles binary")
    compared = grouped.join(sets, "id").select("family", "i", "j", "id", "shingles").repartition("family", "i", "j").sortWithinPartitions("family", "i", "j")
    links = components(compared.mapInArrow(_compare(lambda sets: linked(sets, percent)), "a bigint, b bigint"))
    named = classes.select("set", "id").join(links.withColumnRenamed("node", "id"), "id", "left").select("set", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return sketches.select("id", "size", "set").join(named, "set", "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )


def drop_duplicates(documents: DataFrame, percent: int = 75, words: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, with their columns, without those that have a
    near-duplicate with a smaller key (see :func:`near_duplicates`).

    Of rows that share key and text one stays. Rows that share only the key are one
    document, and stay or go together. Rows without key stay. A bit map of the dropped and the repeated keys
    rules out most others; only the remaining rows' texts are shuffled, to be looked up.
    """
    judged = near_duplicates(documents, percent, words, key, text).groupBy(key).agg(F.count("*").alias("rows"), F.min("kept").alias("kept"))
    marked = materialize(judged.where(F.col(key).isNotNull() & F.expr("not kept or rows > 1")).select(F.col(key).alias("id"), "kept"))
    seen = _filter_of(marked)

    @F.arrow_udf("boolean")
    def suspected(ids: pa.Array) -> pa.Array:
        bit = _bits(pc.fill_null(ids, -1).to_numpy())
        return pa.array((seen[bit >> 5] >> (bit & 31).astype(np.uint32) & 1).astype(bool))

    suspect = suspected(F.col(key).cast("bigint"))
    dropped = marked.where("not kept").select(F.col("id").cast(documents.schema[key].dataType).alias(key))
    looked_up = documents.where(suspect).join(dropped, key, "left_anti").dropDuplicates([key, text])
    return documents.where(~suspect).unionByName(looked_up)
