"""Stretches of words that repeat over and over, found by internal pattern matching.

A run is a stretch of words in which words ``period`` places apart are identical,
which holds at least three periods and which neither neighbour extends. Texts are
cut into blocks of 8, 16, 32, ... words. A run whose period lies between a block
size and its double holds a whole block of that size, and the block occurs again
exactly one period later. So each block is looked up in the window that follows
it: its occurrences are a range of the text's suffix array, and a wavelet matrix
over the array gives the next of them from any place on. Several occurrences in
one window lie at equal distances, so two of them stand for all. Each distance
is then extended both ways to the whole stretch.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.llm.words import Words, split_words, text_batches, windows

#: Words and periods that a run has at least.
LEAST_WORDS = 24
LEAST_PERIODS = 3

_RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


class WaveletMatrix:
    """Numbers below ``limit`` in a fixed order, for questions about ranges of places."""

    def __init__(self, values: np.ndarray, limit: int) -> None:
        self.bits = range(limit.bit_length() - 1, -1, -1)
        self.zeros = []  # per bit: how many numbers before each place lack it
        for bit in self.bits:
            has = (values >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate([[0], np.cumsum(~has)]))
            values = np.concatenate([values[~has], values[has]])

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray, none: int) -> np.ndarray:
        """The smallest number of at least ``least`` at the places ``low`` to ``high`` (excluded), or ``none``."""
        smaller, a, b = np.zeros(len(low), np.int64), low, high
        for bit, zeros in zip(self.bits, self.zeros, strict=True):
            has = (least >> bit & 1).astype(bool)
            smaller += np.where(has, zeros[b] - zeros[a], 0)
            a, b = (np.where(has, zeros[-1] + x - zeros[x], zeros[x]) for x in (a, b))
        exists = smaller < high - low
        rank, a, b = np.where(exists, smaller, 0), low, high
        value = np.zeros(len(low), np.int64)
        for bit, zeros in zip(self.bits, self.zeros, strict=True):
            lacking = zeros[b] - zeros[a]
            has = rank >= lacking
            rank = np.where(has, rank - lacking, rank)
            value |= has.astype(np.int64) << bit
            a, b = (np.where(has, zeros[-1] + x - zeros[x], zeros[x]) for x in (a, b))
        return np.where(exists, value, none)


def _repeated_blocks(words: Words, size: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """Suffixes in an order that keeps equal beginnings together, and the range of each block's occurrences.

    Only suffixes whose first ``size`` words occur twice in their text are held.
    Each block size doubles the one before: a suffix is then ranked by its rank
    and by that of the suffix one block later. The ranges stay valid, as later
    sizes change the order only within them.
    """
    n, owner = len(words.hashes), words.owner
    blocks, at = windows(words, size)
    order = np.lexsort((blocks, owner[at]))
    blocks, at = blocks[order], at[order]
    like_last = np.zeros(len(at) + 1, bool)
    like_last[1:-1] = (blocks[1:] == blocks[:-1]) & (owner[at[1:]] == owner[at[:-1]])
    repeated = like_last[:-1] | like_last[1:]
    suffixes, new = at[repeated], ~like_last[:-1][repeated]
    rank = np.arange(n + 1) + len(suffixes)  # different for all suffixes that are not held
    longest, levels = int(words.counts.max(initial=0)), []
    while len(suffixes):
        head = np.flatnonzero(new)
        counts = np.diff(np.append(head, len(suffixes)))
        low, high = np.repeat(head, counts), np.repeat(head + counts, counts)
        rank[suffixes] = low
        block = (high - low > 1) & (suffixes % size == 0)
        levels.append((size, suffixes[block], low[block], high[block]))
        if counts.max() == 1 or 2 * size * LEAST_PERIODS > longest:
            break
        key = low * (n + len(suffixes) + 1) + rank[np.minimum(suffixes + size, n)]
        order = np.argsort(key, kind="stable")
        suffixes, key = suffixes[order], key[order]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        size *= 2
    return suffixes, levels


class _Stretches:
    """Longest stretches with a given period around given places, each computed once."""

    def __init__(self, words: Words) -> None:
        self.hashes, self.first = words.hashes, words.first
        self.known: dict[int, tuple[list[int], list[int]]] = {}

    def around(self, at: int, period: int, covered: int) -> tuple[int, int]:
        """Start and end of the stretch that holds the ``covered`` words from ``at`` on."""
        starts, ends = self.known.setdefault(period, ([], []))
        i = bisect_right(starts, at)
        if i and ends[i - 1] >= at + covered:
            return starts[i - 1], ends[i - 1]
        text = int(np.searchsorted(self.first, at, "right"))
        start, end = self._back(at, period, int(self.first[text - 1])), self._forth(at, period, int(self.first[text]))
        i = bisect_right(starts, start)
        starts.insert(i, start)
        ends.insert(i, end)
        return start, end

    def _forth(self, at: int, period: int, stop: int) -> int:
        width = 64
        while (width := min(width, stop - period - at)) > 0:
            same = self.hashes[at : at + width] == self.hashes[at + period : at + period + width]
            if not same.all():
                return at + period + int(same.argmin())
            at, width = at + width, 2 * width
        return min(at + period, stop)

    def _back(self, at: int, period: int, stop: int) -> int:
        width = 64
        while (width := min(width, at - stop)) > 0:
            same = self.hashes[at - width : at] == self.hashes[at - width + period : at + period]
            if not same.all():
                return at - int(same[::-1].argmin())
            at, width = at - width, 2 * width
        return at


def find_runs(words: Words, least: int = LEAST_WORDS) -> np.ndarray:
    """Rows of first word, length and smallest period of all runs, in this order.

    ``least`` is the length in words that a run has at least (three or more). A
    run never reaches over the end of a text.
    """
    smallest = 1 << ((least // LEAST_PERIODS).bit_length() - 1)
    suffixes, levels = _repeated_blocks(words, smallest)
    n = len(words.hashes)
    occurrences = WaveletMatrix(suffixes, 2 * n + 1)
    stretches, runs = _Stretches(words), {}

    def add(at: int, period: int, covered: int) -> None:
        start, end = stretches.around(at, period, covered)
        if end - start >= max(least, LEAST_PERIODS * period):
            runs[start, end] = min(period, runs.get((start, end), period))

    for size, at, low, high in levels:
        if size == smallest:  # periods up to the block's own size
            following = occurrences.successor(low, high, at + 1, 2 * n)
            near = following < at + size
            for a, b in zip(at[near].tolist(), following[near].tolist(), strict=True):
                add(a, b - a, b - a + size)
        first = occurrences.successor(low, high, at + size, 2 * n)
        near = first < at + 2 * size
        at, low, high, first = at[near], low[near], high[near], first[near]
        second = occurrences.successor(low, high, first + 1, 2 * n)
        for a, b, c in zip(at.tolist(), first.tolist(), second.tolist(), strict=True):
            if c >= a + 2 * size:
                add(a, b - a, b - a + size)
                continue
            # The block itself has the period c - b. Where that ends, the longer period shows.
            start, end = stretches.around(a, c - b, size)
            later_start, later_end = stretches.around(b, c - b, size)
            for period in {later_start - start, later_end - end}:
                if b <= a + period <= later_end - size and (a + period - b) % (c - b) == 0:  # the block occurs there
                    add(a, period, period + size)
    found = [(start, end - start, period) for (start, end), period in runs.items()]
    return np.array(sorted(found, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


def collapse_repetitions(
    docs: DataFrame, least: int = LEAST_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """All runs of each text, and the text with one period left of each.

    Words are separated by spaces, tabs and line breaks. Returns the id,
    ``n_words``, ``runs`` (structs of ``start``, the word's number from 0,
    ``length`` and ``period``, ordered by start and period), ``strongest`` (the run
    with the most periods; ties go to the smaller start, then period; null without
    runs) and ``collapsed``: the words that no run holds after its first period,
    joined by single spaces. A null text counts as empty. Ids may be null or
    repeat; every row gives one row. Words are compared by 64-bit hashes.
    """
    schema = T.StructType(
        [T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(_RUN))]
        + [T.StructField("strongest", _RUN), T.StructField("collapsed", T.StringType())]
    )

    def collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_batches(batch.column("text")):
                columns = [batch.column("id").slice(done, len(texts)), *_collapsed(texts, least)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)
                done += len(texts)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(collapse, schema)


def _collapsed(texts: pa.Array, least: int) -> list[pa.Array]:
    words = split_words(texts)
    runs = find_runs(words, least)
    depth = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    stays = np.cumsum(depth)[:-1] == 0
    bounds = np.searchsorted(runs[:, 0], words.first)
    own = runs.copy()
    own[:, 0] -= np.repeat(words.first[:-1], np.diff(bounds))
    strongest, left = [], []
    for i, text in enumerate(texts.to_pylist()):
        pieces = (text or "").encode().split()
        if bounds[i] == bounds[i + 1]:
            strongest.append(None)
            left.append(b" ".join(pieces))
            continue
        listed = own[bounds[i] : bounds[i + 1]].tolist()
        best = max(listed, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]))
        strongest.append(dict(zip(_RUN.names, best, strict=True)))
        left.append(b" ".join(compress(pieces, stays[words.first[i] : words.first[i + 1]].tolist())))
    fields = pa.struct([(name, pa.int64()) for name in _RUN.names])
    lists = pa.StructArray.from_arrays([pa.array(own[:, k]) for k in range(3)], _RUN.names)
    return [
        pa.array(words.counts.astype(np.int64)),
        pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), lists),
        pa.array(strongest, fields),
        pa.array(left, pa.binary()).cast(pa.string()),
    ]
