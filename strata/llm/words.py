"""Vectorised hashing of words and word windows in Arrow string columns.

A word is a run of characters other than the ASCII white space 0x20 and
0x09-0x0D.  Hashes are 64-bit polynomial hashes over bytes (or over word
hashes), finished with a mixing step, and agree between processes and runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of letters and digits; all bytes beyond ASCII count as letters.
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_BYTES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES_LOWER = _BYTES.copy()
_BYTES_LOWER[65:91] = _BYTES[97:123]
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))

#: Text bytes hashed at once; one longer text is still hashed whole.
CHUNK_BYTES = 500_000


class Words(NamedTuple):
    """The words of several texts: hashes, byte ranges in ``data``, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # text i has the words first[i]:first[i + 1]
    data: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash's bits over all 64."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES) * 5 // 4  # the next texts may be a little longer
        both = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            both.append(np.cumprod(p))
        _powers = (both[0], both[1])
    return _powers


def range_hasher(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes ``values[start:end]`` for each pair of starts and ends, by prefix sums."""
    power, inverse = _powers_to(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    return lambda starts, ends: mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def hash_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash ``values[start:end]`` for each pair of ``starts`` and ``ends``."""
    return range_hasher(values)(starts, ends)


def byte_values(data: np.ndarray) -> np.ndarray:
    """The numbers that stand for bytes in word hashes."""
    return _BYTES[data]


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets of the texts and their UTF-8 bytes; a null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint8)
    return offsets - offsets[0], np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]


def split_words(texts: pa.Array, lower: bool = False, letters: bool = False) -> Words:
    """Find and hash the words of each text.

    ``lower`` treats A-Z as a-z; ``letters`` takes runs of letters and digits as
    words, so that ASCII punctuation separates them too.
    """
    offsets, data = text_buffers(texts)
    inside = _LETTERS[data] if letters else ~_WHITE[data]
    opens = np.zeros(len(data) + 1, bool)
    opens[offsets] = True  # no word reaches from one text into the next
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | opens[:-1]))
    ends = np.flatnonzero(inside & (~after | opens[1:])) + 1
    hashes = hash_ranges((_BYTES_LOWER if lower else _BYTES)[data], starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data)


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each run of ``length`` words that lies in one text."""
    starts = np.arange(max(0, len(words.hashes) - length + 1))
    text_end = words.first[1:][words.text_of_word()[: len(starts)]]
    starts = starts[starts + length <= text_end]
    return starts, hash_ranges(words.hashes, starts, starts + length)


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds up to ``size`` bytes of text, or a single row."""
    for batch in batches:
        offsets, _ = text_buffers(batch.column(column))
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def signed(values: np.ndarray) -> np.ndarray:
    """The same bits as Spark's signed long."""
    return values.view(np.int64)
