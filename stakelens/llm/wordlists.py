"""The words of a text as byte strings, a bounded part of the text at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator

#: Bytes of text whose words are held at once (a longer single word is held whole).
BLOCK_BYTES = 1 << 20

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_lists(text: bytes, block: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """Consecutive non-empty lists of the text's words, split at ASCII white space."""
    place = 0
    while place < len(text):
        space = _SPACE.search(text, place + block)
        end = space.start() if space else len(text)
        if words := text[place:end].split():
            yield words
        place = end
