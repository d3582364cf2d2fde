"""Whole texts a stretch at a time, so that very long ones need no more memory than others."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa

SPACE = re.compile(rb"[ \t-\r]")

#: Bytes of a stretch; cut into words it takes some 50 times the room.
STRETCH = 1 << 20


def lowered(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text with A-Z lower-cased and nothing else changed; null counts as empty."""
    for text in column.cast(pa.large_binary()):
        yield (text.as_py() or b"").lower()


def stretches(text: bytes, most: int = STRETCH) -> Iterator[bytes]:
    """Cut a text at white space into parts of ``most`` bytes and the rest of the word there."""
    at = 0
    while at < len(text):
        space = SPACE.search(text, at + most)
        end = space.start() if space else len(text)
        yield text[at:end]
        at = end
