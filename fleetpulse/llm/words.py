"""Words of whole text columns as 64-bit hashes, computed over Arrow buffers with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. None of these occurs inside a multi-byte UTF-8
character, so working on bytes gives the same words as working on characters.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
#: Bytes hashed at once; longer single words are hashed by themselves.
_CHUNK = 1 << 15
_POWERS = np.concatenate([[np.uint64(1)], np.full(_CHUNK, _BASE)]).cumprod(dtype=np.uint64)
_INVERSES = np.concatenate([[np.uint64(1)], np.full(_CHUNK, _INVERSE)]).cumprod(dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Word hashes of several texts, one after the other."""

    hashes: np.ndarray  # uint64, one per word
    first: np.ndarray  # index of each text's first word, and the total at the end
    begin: np.ndarray  # byte position of each word in ``data``
    end: np.ndarray
    data: np.ndarray  # bytes of all texts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_batches(texts: pa.Array | pa.ChunkedArray, most_bytes: int = 1 << 20):
    """Slices ``(start, array)`` of a text column of about ``most_bytes`` each; one text is never cut."""
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        sizes = pc.fill_null(pc.binary_length(chunk), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        group = np.cumsum(sizes) // most_bytes
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(chunk)]
        for a, b in zip(edges, edges[1:], strict=False):
            if b > a:
                yield chunk.slice(a, b - a)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of each text; a null text has none. ``lower`` folds A-Z only."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0] : bounds[-1]] if raw is not None and bounds[-1] > bounds[0] else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    if lower:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    filled = np.flatnonzero(np.diff(bounds))
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    starts[bounds[filled]] = inside[bounds[filled]]
    ends[bounds[filled + 1] - 1] = inside[bounds[filled + 1] - 1]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(_hashes(data, begin, end), np.searchsorted(begin, bounds), begin, end, data)


def _hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    out = np.empty(len(begin), np.uint64)
    a = 0
    while a < len(begin):
        b = max(a + 1, int(np.searchsorted(end, begin[a] + _CHUNK, "right")))
        at, to = begin[a:b] - begin[a], end[a:b] - begin[a]
        if to[-1] > _CHUNK:  # a single very long word
            out[a] = int.from_bytes(hashlib.blake2b(data[begin[a] : end[a]].tobytes(), digest_size=8).digest(), "little")
        else:
            sums = np.zeros(to[-1] + 1, np.uint64)
            np.cumsum(_BYTE_VALUE[data[begin[a] : end[b - 1]]] * _POWERS[: to[-1]], out=sums[1:])
            out[a:b] = mix((sums[to] - sums[at]) * _INVERSES[at] + (to - at).astype(np.uint64))
        a = b
    return out


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every run of ``size`` consecutive words of one text."""
    runs = run_hashes(words.hashes, size)
    at = np.arange(len(runs))
    last = np.repeat(words.first[1:], words.counts)[: len(runs)]
    fits = at + size <= last
    return runs[fits], at[fits]


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` values that start at each position, built by doubling."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    total, done = np.zeros(len(hashes) - size + 1, np.uint64), 0
    block, length = hashes, 1
    while True:
        if size & length:
            total = total * np.uint64(pow(int(_BASE), length, 2**64)) + block[done : done + len(total)]
            done += length
        if done == size:
            return mix(total)
        block = block[: len(block) - length] * np.uint64(pow(int(_BASE), length, 2**64)) + block[length:]
        length *= 2
