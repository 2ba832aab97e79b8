"""SentencePiece encoding with seeded merge dropout, and lossless decoding.

A merge-type (BPE) model joins neighbouring symbols, best merge first. With
dropout, a keyed hash decides for every candidate merge whether it is skipped,
so one seed always gives the same segmentation and another seed another one.
Every occurrence of a word has draws of its own. Words are encoded apart, since
no piece of such a model reaches over a word's leading space, and occurrences of
one word in a slice of a batch are merged together until their draws differ.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.llm.textarrays import mix, slices, text_buffer

#: Text per dictionary of distinct words.
DICTIONARY_BYTES = 1 << 22
#: Pieces that are turned into text at a time.
DECODED_IDS = 1 << 17
#: Bytes of text, or pieces, of the rows that a task hands back together.
RUN_BYTES, RUN_IDS = 1 << 23, 1 << 20
#: Words up to this many characters are merged side by side, longer ones apart.
LONGEST = 48
_NONE = np.int32(2**31 - 1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = "▁"


class MergePieces:
    """A SentencePiece model of merge type whose text normalisation is the
    identity with a leading space, and that writes unknown letters as bytes."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(self.size)]
        number = {p: i for i, p in enumerate(names) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        if any(_SPACE in p.lstrip(_SPACE) for p in number) or model.encode("  a  b ", out_type=str)[0][0] != _SPACE:
            raise ValueError(f"{path} has pieces that reach over words, or no leading space")
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.letters = np.full(0x110000, -1, np.int32)
        for piece, i in number.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = i
        # A space is the model's space mark; the mark itself goes as bytes.
        self.letters[0x20], self.letters[ord(_SPACE)] = self.letters[ord(_SPACE)], -1
        pairs = {
            number[p[:k]] * self.size + number[p[k:]]: i for p, i in number.items() for k in range(1, len(p)) if p[:k] in number and p[k:] in number
        }
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int32)
        self.order = np.empty(self.size, np.int32)
        self.order[sorted(range(self.size), key=lambda i: -model.get_score(i))] = np.arange(self.size)
        texts = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(_SPACE, " ").encode() if p in number else b"" for i, p in enumerate(names)]
        self.text, self.text_at = np.frombuffer(b"".join(texts), np.uint8), np.concatenate(([0], np.cumsum([len(t) for t in texts])))

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair merges into, or -1."""
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.merged[at], -1)

    def _merge(self, symbols: np.ndarray, at: np.ndarray, names: np.ndarray, seed: int, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merges equally long words side by side: one row of symbols each, and
        in ``at`` the row of every occurrence. Each round takes every row's best
        candidate off its agenda; a row is doubled if only some of its
        occurrences skip the merge. Returns the final rows, with -2 where a
        symbol was merged into its left neighbour, the word of each, and the
        final row of every occurrence."""
        count, width = symbols.shape
        out, words, total = [], [], 0
        final, live = np.empty(len(at), np.int64), np.arange(len(at))
        wide = np.pad(symbols, ((0, 0), (1, 1)), constant_values=-1)
        after = np.tile(np.arange(1, width + 3, dtype=np.int16), (count, 1))
        before = np.tile(np.arange(-1, width + 1, dtype=np.int16), (count, 1))
        joined = np.full((count, width + 2), -1, np.int32)
        joined[:, 1:width] = self._join(wide[:, 1:width], wide[:, 2 : width + 1])
        agenda = np.where(joined >= 0, self.order[joined], _NONE)
        rows = np.arange(count)
        while len(rows):
            best = agenda.argmin(axis=1)
            every = np.arange(len(rows))
            going = agenda[every, best] != _NONE
            if not going.all():
                out.append(wide[~going, 1:-1])
                words.append(rows[~going])
                place, more = np.where(going, np.cumsum(going) - 1, total + np.cumsum(~going) - 1), going[at]
                final[live[~more]] = place[at[~more]]
                live, at, total = live[more], place[at[more]], total + len(words[-1])
                wide, after, before, joined, agenda, rows, best = (x[going] for x in (wide, after, before, joined, agenda, rows, best))
                every = np.arange(len(rows))
                if not len(rows):
                    break
            piece = joined[every, best]
            agenda[every, best] = _NONE
            if limit:
                skips = _draw(names[live], (best - 1)[at], piece[at], seed) < limit
                merged, skipped = np.zeros(len(rows), bool), np.zeros(len(rows), bool)
                merged[at[~skips]], skipped[at[skips]] = True, True
                both = np.flatnonzero(merged & skipped)
                if len(both):
                    place = np.arange(len(rows))
                    place[both] = len(rows) + np.arange(len(both))
                    at = np.where(skips, place[at], at)
                    wide, after, before, joined, agenda, rows = (np.concatenate((x, x[both])) for x in (wide, after, before, joined, agenda, rows))
                every = np.flatnonzero(merged)
                best, piece = best[every], piece[every]
            gone = after[every, best]
            following, previous = after[every, gone], before[every, best]
            wide[every, best], wide[every, gone] = piece, -2
            agenda[every, gone] = _NONE
            after[every, best], before[every, following] = following, best
            for left, right in ((best, following), (previous, best)):
                new = self._join(wide[every, left], wide[every, right])
                joined[every, left] = new
                agenda[every, left] = np.where(new >= 0, self.order[new], _NONE)
        return np.concatenate(out), np.concatenate(words), final

    def _merge_long(self, symbols: np.ndarray, name: np.ndarray, seed: int, limit: int) -> np.ndarray:
        """The same for one word of any length, with a heap as its agenda."""
        ids, n = symbols.tolist(), len(symbols)
        after, before, agenda = list(range(1, n + 1)), list(range(-1, n - 1)), []
        pieces = dict(zip(self.keys.tolist(), self.merged.tolist(), strict=True)) if n > 5000 else None

        def propose(left: int, right: int) -> None:
            if left < 0 or right >= n or ids[left] < 0 or ids[right] < 0:
                return
            key = ids[left] * self.size + ids[right]
            at = int(np.searchsorted(self.keys, key)) if pieces is None else 0
            new = pieces.get(key, -1) if pieces is not None else int(self.merged[at]) if at < len(self.keys) and self.keys[at] == key else -1
            if new >= 0:
                heapq.heappush(agenda, (int(self.order[new]), left, right, ids[left], ids[right], new))

        for i in range(n - 1):
            propose(i, i + 1)
        while agenda:
            _, left, right, a, b, new = heapq.heappop(agenda)
            if ids[left] != a or ids[right] != b or after[left] != right:
                continue
            if limit and _draw(name, np.array([left]), np.array([new]), seed)[0] < limit:
                continue
            ids[left], ids[right], after[left] = new, -2, after[right]
            if after[left] < n:
                before[after[left]] = left
            propose(before[left], left)
            propose(left, after[left])
        return np.array(ids, np.int32)

    def _encode_words(self, words: pa.Array, codes: np.ndarray, names: np.ndarray, seed: int, dropout: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all segmentations end to end, where each one's ids begin, and
        the segmentation of every occurrence, given its word and its name."""
        points = np.frombuffer(text_buffer(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32)
        sizes = pc.utf8_length(words.cast(pa.large_string())).to_numpy().astype(np.int64)
        starts = np.concatenate(([0], np.cumsum(sizes)))
        symbols = self.letters[points]
        limit = np.uint64(min(int(dropout * 2**64), 2**64 - 1))
        lengths, cut, total = sizes[codes], np.empty(len(codes), np.int64), 0
        parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for n in np.unique(sizes[sizes <= LONGEST]).tolist():
            own, found = np.flatnonzero(sizes == n), np.flatnonzero(lengths == n)
            places = starts[own][:, None] + np.arange(n)
            merged, source, final = self._merge(symbols[places], np.searchsorted(own, codes[found]), names[found], seed, limit)
            parts.append((merged.ravel(), points[places[source]].ravel(), np.full(len(merged), n)))
            cut[found] = total + final
            total += len(merged)
        for i in np.flatnonzero(lengths > LONGEST).tolist():
            own = slice(starts[codes[i]], starts[codes[i] + 1])
            parts.append((self._merge_long(symbols[own], names[i : i + 1], seed, limit), points[own], lengths[i : i + 1]))
            cut[i] = total
            total += 1
        symbols, points, sizes = (np.concatenate(x) for x in zip(*parts, strict=True))
        starts = np.concatenate(([0], np.cumsum(sizes)))
        alive = symbols != -2
        unknown = symbols == -1
        length = np.where(unknown, 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF), alive)
        out = np.repeat(symbols, length)
        if unknown.any():
            raw = points[unknown].tobytes().decode("utf-32-le").encode()
            out[out == -1] = self.bytes[np.frombuffer(raw, np.uint8)]
        return out, np.concatenate(([0], np.cumsum(length)))[starts], cut

    def encode(self, texts: pa.Array, keys: np.ndarray, seed: int = 0, dropout: float = 0.0) -> pa.Array:
        """The piece ids of each text as a list array; none for empty texts. A
        text's key and a word's place in it name the word's draws."""
        full = pc.not_equal(pc.fill_null(pc.binary_length(texts), 0), 0)
        texts = pc.if_else(full, pc.binary_join_element_wise(" ", pc.fill_null(texts, ""), ""), "")
        parts, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for first, last, data, offsets in slices(texts, DICTIONARY_BYTES):
            cut = np.zeros(len(data), bool)
            cut[1:] = (data[1:] == 0x20) & (data[:-1] != 0x20)
            cut[offsets[:-1][offsets[:-1] < len(data)]] = True
            cuts = np.flatnonzero(cut)
            if not len(cuts):
                sizes.append(np.zeros(len(offsets) - 1, np.int64))
                continue
            places = np.append(cuts, len(data)).astype(np.int64)
            words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts), [None, pa.py_buffer(places), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
            codes, firsts = words.indices.to_numpy(), np.searchsorted(cuts, offsets)
            if dropout:
                number = np.diff(firsts)
                place = np.arange(len(cuts)) - np.repeat(firsts[:-1], number)
                names = mix(np.repeat(keys[first:last].astype(np.uint64), number) + mix(place) * _BASE)
                ids, starts, codes = self._encode_words(words.dictionary, codes, names, seed, dropout)
            else:
                every = np.arange(len(words.dictionary))
                ids, starts, cut_as = self._encode_words(words.dictionary, every, every.astype(np.uint64), seed, dropout)
                codes = cut_as[codes]
            counts = np.diff(starts)[codes]
            ends = np.concatenate(([0], np.cumsum(counts)))
            parts.append(ids[np.repeat(starts[codes] - ends[:-1], counts) + np.arange(ends[-1])])
            sizes.append(np.diff(ends[firsts]))
        offsets = np.concatenate(([0], np.cumsum(np.concatenate(sizes)))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts)))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The texts that were encoded. Ids that spell no valid UTF-8, such as
        a cut sequence's, give replacement characters there."""
        flat, sizes = ids.flatten().to_numpy(), pc.fill_null(ids.value_lengths(), 0).to_numpy()
        length = np.diff(self.text_at).astype(np.int32)
        ends = np.zeros(len(flat) + 1, np.int64)
        np.cumsum(length[flat], out=ends[1:])
        data = np.empty(ends[-1], np.uint8)
        for first in range(0, len(flat), DECODED_IDS):
            own = flat[first : first + DECODED_IDS]
            at = ends[first : first + len(own) + 1]
            data[at[0] : at[-1]] = self.text[np.repeat(self.text_at[own] - at[:-1], length[own]) + np.arange(at[0], at[-1])]
        offsets = ends[np.concatenate(([0], np.cumsum(sizes)))]
        whole = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        try:
            texts = whole.cast(pa.large_string())
        except pa.ArrowInvalid:
            texts = pa.array([t.decode("utf-8", "replace") for t in whole.to_pylist()], pa.large_string())
        return pc.replace_substring_regex(texts, "^ ", "").cast(pa.string())


def _runs(sizes: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    """(first row, number of rows) of consecutive runs of rows with at most
    ``most`` units together, or of one larger row. A null counts as empty."""
    ends = np.cumsum(pc.fill_null(sizes, 0).to_numpy(), dtype=np.int64)
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most, "right")))
        yield first, last - first
        first = last


def _draw(names: np.ndarray, places: np.ndarray, pieces: np.ndarray, seed: int) -> np.ndarray:
    """A number per candidate merge, keyed by seed, occurrence, place and piece."""
    return mix(names ^ mix(places.astype(np.uint64) << np.uint64(32) | pieces.astype(np.uint64)) ^ mix(np.array([seed], np.uint64)))


def encode(documents: DataFrame, model: str, seed: int = 0, dropout: float = 0.1, text: str = "text", name: str = "pieces", key: str = "doc_id") -> DataFrame:
    """The documents with all their columns and their piece ids in ``name``.

    ``model`` is the path of a merge-type SentencePiece file that every
    executor can open. A merge is skipped with probability ``dropout`` (0: the
    model's own segmentation), drawn anew for every occurrence of a word in
    every document. Null and empty texts have no pieces.
    """

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder = MergePieces(model)
        for batch, keys in batches:
            for run in _runs(pc.binary_length(batch), RUN_BYTES):
                yield encoder.encode(batch.slice(*run), keys.slice(*run).to_numpy(), seed, dropout)

    return documents.withColumn(name, encoded(F.col(text), F.xxhash64(F.col(key))))


def decode(documents: DataFrame, model: str, pieces: str = "pieces", name: str = "decoded") -> DataFrame:
    """The documents with all their columns and the text that ``pieces``
    spells in ``name``; null and empty lists give an empty text."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = MergePieces(model)
        for batch in batches:
            for run in _runs(batch.value_lengths(), RUN_IDS):
                yield encoder.decode(batch.slice(*run))

    return documents.withColumn(name, decoded(F.col(pieces)))
