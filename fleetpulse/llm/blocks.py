"""Dealing whole texts to blocks, so that tables about their words can meet them there."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20


def in_blocks(docs: DataFrame, text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add the number of a ``block`` to each row of ``docs``, to group by.

    Blocks hold about ``block_bytes`` of text each; their number grows with the
    input. Rows are dealt by a hash of all columns but long texts, which no hot
    source or frequent text can concentrate unless whole rows repeat.
    """
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = 1 + total // block_bytes
    keys = [c for c in docs.columns if c != text_col]
    block = F.pmod(F.xxhash64(*keys, F.length(text_col)), F.lit(blocks)).cast("int")
    return docs.withColumn("block", block)


class Tally:
    """Sums of counts per 64-bit key, held as sorted arrays."""

    def __init__(self, most: int = 1_000_000) -> None:
        self.most, self.size, self.parts = most, 0, []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((keys, counts))
        self.size += len(keys)

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate([k for k, _ in self.parts] or [np.zeros(0, np.uint64)])
        counts = np.concatenate([c for _, c in self.parts] or [np.zeros(0, np.int64)])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
        return keys[first], np.add.reduceat(counts, first) if len(first) else counts

    def flush(self, last: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The sums, when memory asks for it or at the end; several parts may then hold the same key."""
        if self.size > self.most or last and self.size:
            keys, counts = self.merged()
            if last or len(keys) > self.most // 2:
                self.parts, self.size = [], 0
                yield keys, counts
            else:
                self.parts, self.size = [(keys, counts)], len(keys)
