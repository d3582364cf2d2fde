"""Words of whole texts as 64-bit hashes, computed a batch at a time.

Texts stay UTF-8 bytes: a word is a run of bytes of a given class, A-Z is
lower-cased and nothing else is changed.  Two different words or word runs
get the same hash with a chance of about 2**-61 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\r\x0b\x0c"

#: Bytes hashed at once, which bounds the arrays beside a text to some 30 MB.
CHUNK = 1 << 20

_rng = np.random.default_rng(20_240_229)
_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C13)  # 3 modulo 8
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def not_white_space() -> np.ndarray:
    """Byte class of words that only white space separates."""
    table = np.ones(256, dtype=bool)
    table[list(WHITE_SPACE)] = False
    return table


def letters_and_digits() -> np.ndarray:
    """Byte class of words made of ASCII letters, digits and all characters beyond ASCII."""
    table = np.zeros(256, dtype=bool)
    for first, last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
        table[first:last + 1] = True
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the input over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * _MIX_1
    h = (h ^ (h >> np.uint64(27))) * _MIX_2
    return h ^ (h >> np.uint64(31))


def _byte_values(is_word: np.ndarray) -> np.ndarray:
    values = _VALUES.copy()
    values[65:91] = values[97:123]  # A-Z hash as a-z
    values[~is_word] = 0
    return values


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_POWERS: dict[int, np.ndarray] = {}


def _cached_powers(base: np.uint64, n: int) -> np.ndarray:
    """Powers of the base; those of ordinary chunks are kept."""
    if n > CHUNK + 1:
        return _powers(base, n)
    if int(base) not in _POWERS:
        _POWERS[int(base)] = _powers(base, CHUNK + 1)
    return _POWERS[int(base)]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its rows; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64, count=texts.offset + len(texts) + 1)[texts.offset:]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, text_column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Split a batch so that each part has about ``most`` bytes of text, or one row."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(text_column))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def word_hashes(texts: pa.Array, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each row the index of its first word (one more at the end)."""
    raw, offsets = text_bytes(texts)
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = is_word[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[rows] = inside[rows]  # a word never runs on into the next text
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, offsets)
    hashes = np.empty(len(starts), np.uint64)
    values = _byte_values(is_word)
    at = 0
    while at < len(starts):
        upto = max(at + 1, int(np.searchsorted(starts, starts[at] + CHUNK)) - 1)
        if starts[-1] < starts[at] + CHUNK and len(raw) - starts[at] <= CHUNK:
            upto = len(starts)
        end = int(starts[upto]) if upto < len(starts) else len(raw)
        begin = int(starts[at])
        terms = values[raw[begin:end]] * _cached_powers(_BASE, end - begin)[:end - begin]
        local = starts[at:upto] - begin
        hashes[at:upto] = np.add.reduceat(terms, local) * _cached_powers(_INVERSE, end - begin)[local]
        at = upto
    return mix(hashes), bounds


def run_hashes(words: np.ndarray, length: int, starts: np.ndarray | None = None) -> np.ndarray:
    """Hash of the ``length`` consecutive words at the given starts (by default at every start)."""
    n = max(0, len(words) - length + 1) if starts is None else len(starts)
    total = np.full(n, length, dtype=np.uint64)
    for k in range(length if n else 0):
        total = total * _BASE + (words[k:k + n] if starts is None else words[starts + k])
    return mix(total)
