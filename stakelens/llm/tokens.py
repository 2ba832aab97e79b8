"""Token ids and token counts of whole texts, one encoding per distinct piece.

Texts are cut before every white-space character that follows a solid
character. A byte-level BPE tokenizer never joins anything across such a cut,
so the pieces can be encoded apart. Most pieces repeat: each distinct one is
encoded once per slice of a batch, and a document's count is the sum of its
pieces' counts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.llm.textarrays import slices, text_buffer

#: Text per dictionary of distinct pieces.
DICTIONARY_BYTES = 1 << 22

#: How byte-level BPE splits a text into pre-tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces begin: at each text's first byte, and at ASCII white space
    after a character that is surely not white space (printable ASCII, or a
    two-byte character from U+00C0 on)."""
    solid = (data > 0x20) & (data < 0x7F)
    solid[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    cut = np.zeros(len(data), bool)
    cut[1:] = solid[:-1] & ((data[1:] == 0x20) | ((data[1:] >= 0x09) & (data[1:] <= 0x0D)))
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


class BytePieces:
    """Encodes Arrow text columns exactly as ``tokenizers`` does with a
    byte-level BPE file (no special tokens added; strings of special tokens
    inside a text become those tokens, the library's default)."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.added = [t["content"] for t in spec.get("added_tokens", ())]
        vocabulary, split = spec["model"]["vocab"], spec.get("pre_tokenizer") or {}
        if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in t): i for t, i in vocabulary.items() if t not in self.added}
        merges = [m if isinstance(m, str) else " ".join(m) for m in spec["model"]["merges"]]
        order = [vocabulary[m.replace(" ", "")] for m in merges]
        if order != sorted(order):
            raise ValueError(f"{path}: merges are not in the order of their ids")
        self.fast = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(t) for t in ranks]

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces end to end, and where each piece's ids begin."""
        data, offsets = text_buffer(pieces)
        last = data[offsets[1:] - 1]
        before = data[np.maximum(offsets[1:] - 2, offsets[:-1])]
        # These can be encoded as one text: white space first, a letter last,
        # and no character beyond the Latin ones, on whose class the two
        # libraries' Unicode tables might differ.
        first = data[offsets[:-1]]
        far = np.concatenate(([0], np.cumsum((data >= 0xCA) | (data == 0xC2))))
        plain = ((first == 0x20) | ((first >= 0x09) & (first <= 0x0D))) & (((last > 0x20) & (last < 0x7F)) | ((last >= 0x80) & (before == 0xC3))) & (np.diff(far[offsets]) == 0)
        counts = np.zeros(len(pieces), np.int64)
        joined = text_buffer(pieces.filter(pa.array(plain)))[0]
        ids = self.fast.encode_to_numpy(joined.tobytes().decode(), disallowed_special=()).astype(np.uint32) if len(joined) else np.zeros(0, np.uint32)
        ends = np.cumsum(np.diff(offsets)[plain])
        edges = np.searchsorted(np.cumsum(self.sizes[ids]), ends, "left") + 1
        counts[plain] = np.diff(edges, prepend=0)
        odd = [e.ids for e in self.whole.encode_batch(pieces.filter(pa.array(~plain)).cast(pa.string()).to_pylist(), add_special_tokens=False)]
        counts[~plain] = [len(e) for e in odd]
        starts = np.concatenate(([0], np.cumsum(counts)))
        out = np.empty(starts[-1], np.uint32)
        owner = np.repeat(plain, counts)
        out[owner] = ids
        out[~owner] = np.fromiter((i for e in odd for i in e), np.uint32)
        return out, starts

    def _slices(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Per slice: each occurring piece's code, where each text's codes
        begin, and the distinct pieces' ids with their starts."""
        for _, _, data, offsets in slices(texts, DICTIONARY_BYTES):
            cuts = _cuts(data, offsets)
            places = np.append(cuts, len(data))
            pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts), [None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
            coded = pieces.dictionary_encode()
            ids, starts = self._encode_pieces(coded.dictionary) if len(cuts) else (np.zeros(0, np.uint32), np.zeros(1, np.int64))
            yield coded.indices.to_numpy(), np.searchsorted(cuts, offsets), ids, starts

    def _special(self, texts: pa.Array) -> np.ndarray:
        """Rows whose text holds the string of a special token."""
        found = np.zeros(len(texts), bool)
        for token in self.added:
            found |= pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)
        return np.flatnonzero(found)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; null and empty texts have none."""
        out = []
        for codes, firsts, _, starts in self._slices(texts):
            sums = np.concatenate(([0], np.cumsum(np.diff(starts)[codes])))
            out.append(np.diff(sums[firsts]))
        counts = np.concatenate(out) if out else np.zeros(0, np.int64)
        for i in self._special(texts).tolist():
            counts[i] = len(self.whole.encode(texts[i].as_py(), add_special_tokens=False).ids)
        return counts

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The token ids of each text, in row order."""
        special, row = set(self._special(texts).tolist()), 0
        for codes, firsts, ids, starts in self._slices(texts):
            sizes = np.diff(starts)[codes]
            ends = np.concatenate(([0], np.cumsum(sizes)))
            places = ends[firsts].tolist()
            for k, (a, b) in enumerate(zip(places[:-1], places[1:], strict=True)):
                if row in special:
                    yield np.array(self.whole.encode(texts[row].as_py(), add_special_tokens=False).ids, np.uint32)
                else:
                    own = slice(firsts[k], firsts[k + 1])
                    yield ids[np.repeat(starts[codes[own]] - ends[own], sizes[own]) + np.arange(a, b)]
                row += 1


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 1024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every whole text, without keeping any ids.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can
    open. One pass over the texts, no shuffle. Returns ``key``, ``n_bytes``
    (UTF-8), ``n_tokens`` and ``over_limit`` (more tokens than ``limit``), one
    row per input row, repeated keys included. Null and empty texts have zero
    bytes and tokens.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = BytePieces(tokenizer)
        for batch in batches:
            texts = batch.column(1)
            n = pieces.counts(texts)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(text_buffer(texts)[1])), pa.array(n), pa.array(n > limit)], names=[key, "n_bytes", "n_tokens", "over_limit"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(F.col(key), F.col(text)).mapInArrow(count, f"`{key}` {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean")
