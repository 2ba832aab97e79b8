"""Language identification with bit-sliced Bloom filters of n-grams.

One table serves all languages: each cell is a mask with one bit per language.
An n-gram sets its language's bit in a few cells; looking it up combines those
cells with AND and gives every language that holds it at once. Per document,
each language's hits are counted and reduced by the false positives that its
bits let expect.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.llm.textarrays import mix, slices

#: Bytes of an n-gram, cells of the table, and cells that an n-gram sets.
GRAM = 5
CELLS = 1 << 20
HASHES = 2
#: Documents per language that the filters are built from (an expected number).
TRAINING_ROWS = 3_000
#: An n-gram belongs to a language if its frequency there is at least this
#: part of its frequency in any language, so quotations don't count.
LEAST_PART = 0.25
#: ... and if it occurs in this many of the language's documents.
LEAST_DOCUMENTS = 3

#: Letters in lower case; everything else in ASCII separates words.
_FOLD = np.full(256, 32, np.uint8)
_FOLD[128:] = np.arange(128, 256)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every n-gram of each text as a number, and where each text's begin.
    Separators next to each other hold no n-gram."""
    folded = _FOLD[data].astype(np.uint64)
    count = max(len(data) - GRAM + 1, 0)
    packed = np.zeros(count, np.uint64)
    for k in range(GRAM):
        packed = packed << np.uint64(8) | folded[k : k + count]
    gap = folded == 32
    ends = np.repeat(offsets[1:], np.diff(offsets))[:count]
    kept = (np.arange(count) + GRAM <= ends) & ~(gap[:-1] & gap[1:])[:count] if len(data) > 1 else np.zeros(count, bool)
    return packed[kept], np.concatenate(([0], np.cumsum(kept)))[np.minimum(offsets, count)]


def cells(packed: np.ndarray) -> list[np.ndarray]:
    """The table's cells that belong to each n-gram."""
    mixed = mix(packed)
    return [(mixed >> np.uint64(24 * k)) % np.uint64(CELLS) for k in range(HASHES)]


@dataclass(frozen=True)
class LanguageFilters:
    """``table`` has one row of cells per 63 languages."""

    languages: list[str]
    table: np.ndarray

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Corrected hits per text and language, and a last column of zeros;
        and the number of all n-grams of each text."""
        held = np.array([[(self.table[i // 63] >> np.int64(i % 63) & 1).mean()] for i in range(len(self.languages))])
        wrong = (held**HASHES).ravel() if self.languages else np.zeros(0)
        hits, totals = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for first, last, data, offsets in slices(texts):
            packed, places = grams(data, offsets)
            totals[first:last] = np.diff(places)
            at = cells(packed)
            for word, table in enumerate(self.table):
                found = table[at[0]]
                for more in at[1:]:
                    found = found & table[more]
                for i in range(word * 63, min(len(self.languages), word * 63 + 63)):
                    sums = np.concatenate(([0], np.cumsum(found >> np.int64(i % 63) & 1)))
                    hits[first:last, i] = np.diff(sums[places])
        corrected = np.maximum((hits - totals[:, None] * wrong) / np.maximum(1 - wrong, 1e-9), 0)
        return np.pad(corrected, ((0, 0), (0, 1))), totals


def fit(documents: DataFrame, usable: Column, key: str = "doc_id", text: str = "text", lang: str = "lang", rows: int = TRAINING_ROWS) -> LanguageFilters:
    """Builds the filters from documents that meet ``usable`` and have a
    language. Of a language with more than ``rows`` of them, a sample chosen
    by a hash of the key is used; whole texts count."""
    known = documents.where(usable & F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {r[lang]: r["number"] for r in known.groupBy(lang).agg(F.count("*").alias("number")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageFilters([], np.zeros((1, CELLS), np.int64))
    number = {name: i for i, name in enumerate(languages)}
    share = F.element_at(F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, rows / sizes[name]))]), F.col(lang))
    chosen = known.where(F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 30)) / float(1 << 30) <= share)

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner = np.array([number[x] for x in batch.column(0).to_pylist()], np.int64)
            for first, last, data, offsets in slices(batch.column(1)):
                packed, places = grams(data, offsets)
                for i in np.unique(owner[first:last]).tolist():
                    own = [np.unique(packed[places[r] : places[r + 1]]) for r in np.flatnonzero(owner[first:last] == i)]
                    values, counts = np.unique(np.concatenate(own), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), i)), pa.array(values.astype(np.int64)), pa.array(counts)], names=["language", "gram", "documents"])

    seen = chosen.select(lang, text).mapInArrow(distinct, "language bigint, gram bigint, documents bigint")
    used = F.element_at(F.create_map(*[F.lit(x) for name in languages for x in (number[name], float(min(rows, sizes[name])))]), F.col("language").cast("int"))
    known_in = seen.groupBy("gram", "language").agg(F.sum("documents").alias("documents")).withColumn("frequency", F.col("documents") / used)
    most = known_in.groupBy("gram").agg(F.max("frequency").alias("most"), F.collect_list(F.struct("language", "documents", "frequency")).alias("in"))
    kept = most.select("gram", F.explode("in").alias("x"), "most").where((F.col("x.frequency") >= LEAST_PART * F.col("most")) & (F.col("x.documents") >= F.least(F.lit(LEAST_DOCUMENTS), F.element_at(F.create_map(*[F.lit(x) for name in languages for x in (number[name], min(rows, sizes[name]))]), F.col("x.language").cast("int")))))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = batch.column(0).to_numpy()
            for at in cells(batch.column(1).to_numpy().astype(np.uint64)):
                yield pa.RecordBatch.from_arrays([pa.array(language // 63), pa.array(at.astype(np.int64)), pa.array(np.int64(1) << language % 63)], names=["word", "cell", "mask"])

    masks = kept.select("x.language", "gram").mapInArrow(placed, "word bigint, cell bigint, mask bigint").groupBy("word", "cell").agg(F.bit_or("mask").alias("mask")).toPandas()
    table = np.zeros(((len(languages) + 62) // 63, CELLS), np.int64)
    table[masks["word"].to_numpy(np.int64), masks["cell"].to_numpy(np.int64)] = masks["mask"].to_numpy(np.int64)
    return LanguageFilters(languages, table)


def identified(filters: LanguageFilters, text: Column) -> Column:
    """A struct of ``lang``, ``score``, ``coverage`` and ``grams`` for each whole
    text (0 to 1: the language's part of all corrected hits, and the part of all
    the text's n-grams that the language holds; and the number of the latter).

    Texts that are null or have no letter are ``und`` with score 0. A text with
    letters but without a known n-gram gets the first language, with score 0;
    equal hits go to the first language in alphabetical order.
    """

    @F.arrow_udf("lang string, score double, coverage double, grams double")
    def named(texts: pa.Array, lettered: pa.Array) -> pa.Array:
        known = np.zeros(len(texts), bool) if not filters.languages else pc.fill_null(lettered, False).to_numpy(zero_copy_only=False)
        hits, totals = filters.count(texts)
        best = np.where(known, hits.argmax(axis=1), hits.shape[1] - 1)
        own = hits[np.arange(len(best)), best]
        part, covered = own / np.maximum(hits.sum(axis=1), 1e-9), own / np.maximum(totals, 1)
        names = pa.array([*filters.languages, "und"])
        return pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(np.where(known, part, 0.0)), pa.array(covered), pa.array(totals)], ["lang", "score", "coverage", "grams"])

    return named(text, text.rlike(r"\p{L}"))
