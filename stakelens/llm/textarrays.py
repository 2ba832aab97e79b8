"""Vectorised access to the bytes of Arrow text columns.

Everything here works on one Arrow batch inside a task. Texts are cut into
slices of bounded size first, so memory follows the slice (or the longest
single text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at a time.
SLICE_BYTES = 1 << 19

#: ASCII white space: space, tab, line feed, vertical tab, form feed, return.
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the SplitMix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_LETTER = mix(np.arange(1, 257, dtype=np.uint64))
_POWERS = powers(_ODD, 4096)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and where each begins (one offset more
    than texts). A null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, places, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(places, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, offsets) of consecutive runs of
    texts with at most ``most`` bytes together, or of one longer text."""
    data, offsets = text_buffer(texts)
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word (ASCII letters lower-cased, split at ASCII
    white space), and where each text's words begin."""
    solid = ~_SPACE[data]
    if not solid.any():
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = solid[edges]
    places = np.flatnonzero(solid)
    starts = np.flatnonzero(begins)
    heads = np.flatnonzero(begins[places])
    within = np.arange(len(places)) - np.repeat(heads, np.diff(np.append(heads, len(places))))
    longest = int(within.max()) + 1
    table = _POWERS if longest <= len(_POWERS) else powers(_ODD, longest)
    hashes = np.add.reduceat(_LETTER[_LOWER[data[places]]] * table[within], heads)
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``size`` words as sorted hashes. A text
    with fewer words has its whole word sequence as its one shingle; a text
    without words has none."""
    count = len(words) - size + 1
    rolled = np.zeros(max(count, 0), np.uint64)
    for k, factor in enumerate(powers(_ODD, size)):
        rolled += words[k : k + len(rolled)] * factor
    rolled = mix(rolled)
    out = []
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        if b - a >= size:
            out.append(np.unique(rolled[a : b - size + 1]))
        elif b > a:
            out.append(mix((words[a:b] * powers(_ODD, b - a)).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
