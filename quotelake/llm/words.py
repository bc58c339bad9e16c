"""Splitting whole batches of texts into words and hashing them with numpy."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20240614)
_BYTE_VALUE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)

#: Which bytes of UTF-8 text belong to words: all but white space, or only digits, a-z and
#: every character outside ASCII (for texts in lower case).
NOT_BLANK = np.array([b not in b" \t\n\x0b\x0c\r" for b in range(256)])
ALPHANUMERIC = np.array([b >= 128 or chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" for b in range(256)])
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
#: Letters hashed at once; every one takes some 40 bytes while its word is hashed.
BLOCK = 1 << 18


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """Words of several texts in a row; text ``t`` has ``hashes[bounds[t]:bounds[t + 1]]``.

    ``letters`` has the bytes of all words without what separates them, and ``starts`` and
    ``lengths`` say where in it each word is."""

    hashes: np.ndarray
    bounds: np.ndarray
    letters: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def __iter__(self):
        return (self.hashes[a:b] for a, b in zip(self.bounds[:-1], self.bounds[1:]))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts of a column as one byte array and where each starts; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[ends[0]:ends[-1]], ends - ends[0]


def hashed_words(column: pa.Array, kind: np.ndarray = NOT_BLANK, lower: bool = False) -> Words:
    """64-bit hashes of all words of a column of texts, A-Z in lower case if asked."""
    data, ends = text_bytes(column)
    if lower:
        data = _LOWER[data]
    inside = np.concatenate([kind[data], [False]])
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[ends] |= inside[ends]  # a word ends with its text
    letters = data[inside[:-1]]
    starts = np.flatnonzero(first[inside])
    if not len(starts):
        return Words(np.zeros(0, np.uint64), np.zeros(len(ends), np.int64), letters, starts, starts)
    lengths = np.diff(starts, append=len(letters))
    power = np.full(lengths.max(), _BASE)
    power = np.cumprod(power, dtype=np.uint64)
    sums = np.zeros(len(starts), np.uint64)
    blocks = np.flatnonzero(np.diff(starts // BLOCK, prepend=-1)).tolist()
    for a, b in zip(blocks, [*blocks[1:], len(starts)]):
        low, high = starts[a], starts[b - 1] + lengths[b - 1]
        place = np.arange(low, high) - np.repeat(starts[a:b], lengths[a:b])
        sums[a:b] = np.add.reduceat(_BYTE_VALUE[letters[low:high]] * power[place], starts[a:b] - low)
    return Words(mix(sums), np.searchsorted(np.flatnonzero(first), ends), letters, starts, lengths)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words; a shorter text is one run, an empty one none."""
    if not len(words):
        return words
    width = min(width, len(words))
    out = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        out = mix(out + words[k:len(words) - width + 1 + k]) + np.uint64(k + 1)
    return out
